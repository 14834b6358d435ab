"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its main result. Jobs that also
write results take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
