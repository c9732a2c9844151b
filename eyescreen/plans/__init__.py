"""Batch jobs composed from sources and operators.

Each job takes ``(spark, data_dir)``, reads the service's tables from that directory and returns its result. Jobs that
also write data accept an optional output path, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
