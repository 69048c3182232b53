"""Batch jobs.

Each job is a function that takes a SparkSession and a source (see `tidyacre.sources.catalog`) and
returns a DataFrame. Jobs that write tables accept an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`.
"""
