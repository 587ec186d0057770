"""Cleansing and repair of invalid order lines, with reconciliation of every dropped row."""
