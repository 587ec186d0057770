"""Test suite for martwright."""
