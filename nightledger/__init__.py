"""Card-transaction warehousing and fraud detection on Apache Spark."""

__version__ = "0.1.0"
