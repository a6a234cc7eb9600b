"""Spark jobs that ingest, store, validate and analyse electricity-grid snapshots."""

__version__ = "0.1.0"
