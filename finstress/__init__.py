"""Financial-stress analytics for bank transactions, built on PySpark."""

__version__ = "0.1.0"
