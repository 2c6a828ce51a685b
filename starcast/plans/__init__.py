"""Batch jobs that read input paths or tables, combine operators and models, and write the results."""
