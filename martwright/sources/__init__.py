"""Data ingestion from stored tables and directories of delimited files."""
