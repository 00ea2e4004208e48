"""Sales reports over the warehouse models."""
