"""Tillbook: commerce analytics on Spark, from CSV exports to marts, checks, streams and models."""

__version__ = "0.1.0"
