"""Incremental table updates from batches of new and late-arriving rows, without full rebuilds."""
