"""Tidemark: analytics for weekly search-interest scores by term and market, on Apache Spark."""

__version__ = "0.1.0"
