"""Spark jobs that measure driver versus team contributions to race results."""

__version__ = "0.1.0"
