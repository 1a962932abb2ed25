"""Keyword analytics over place-tagged event listings, written as Spark jobs."""

__version__ = "0.1.0"
