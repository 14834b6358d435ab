"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, updates its output table, and returns
that table. Rerun it with the same ``output_dir`` to resume from its checkpoint.
"""
