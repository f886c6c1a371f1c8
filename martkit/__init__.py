"""Load, clean and report on a bank's data warehouse with Spark."""

__version__ = "0.1.0"
