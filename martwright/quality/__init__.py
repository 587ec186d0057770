"""Data quality rules for order lines, and the reports built from their findings."""
