"""Incremental layered loads on Spark: landing CSV to bronze, silver and a type 2 gold dimension."""

__version__ = "0.1.0"
