"""Data profiling for finding quality issues that no rule covers yet."""
