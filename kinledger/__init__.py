"""Customer identity resolution on Spark: cleanse and match records, and maintain a master table."""

__version__ = "0.1.0"
