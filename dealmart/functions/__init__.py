"""Column expressions for parsing IDs, timestamps, JSON options and CSV lines from raw strings."""
