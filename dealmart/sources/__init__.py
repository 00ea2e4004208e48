"""I/O layer: raw schemas, CSV exports and warehouse tables."""
