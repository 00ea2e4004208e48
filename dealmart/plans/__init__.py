"""End-to-end pipelines: loading the raw layer and building a warehouse from it."""
