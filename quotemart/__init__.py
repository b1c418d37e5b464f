"""Equity price marts on Spark: from landed quote responses to validated, published tables."""

__version__ = "0.1.0"
