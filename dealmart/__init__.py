"""A Spark sales warehouse that transforms raw CRM exports into a star schema with full history and reports."""

__version__ = "0.1.0"
