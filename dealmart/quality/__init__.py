"""Data quality: assertions, quarantine, profiling and audits."""
