"""The nine-table warehouse: creating, loading, auditing, updating and querying it."""
