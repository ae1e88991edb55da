"""Spark jobs that turn hotel search and booking logs into analysis-ready tables."""

__version__ = "0.1.0"
