"""Ardoise: Spark jobs that build, maintain and serve a restaurant directory."""

__version__ = "0.1.0"
