"""Lastro: a PySpark data warehouse for financial institution data, from raw feeds to a star schema."""

__version__ = "0.1.0"
