"""Batch jobs that move data between stores. Each job takes its stores as arguments and can be rerun."""
