"""Spark jobs for processing a telecom operator's call, web and customer logs."""

__version__ = "0.1.0"
