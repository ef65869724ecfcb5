"""Repository star analytics on Spark: ingest star events, publish derived tables and analyse them."""

__version__ = "0.1.0"
