"""Streaming ingestion of the CSV files delivered by clinics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eyescreen.plans.deliveries import delivery_report, cast_records
from eyescreen.sources.exam_csv import copy_hidden_csv_files, stream_exam_csv
from eyescreen.sources.folders import Folder
from eyescreen.streaming.running import start

_SECONDS_BETWEEN_COPIES = 60


def _copy_new_files(spark: SparkSession, source_dir: str, checkpoint: str) -> Folder:
    staging_dir = Folder.create(spark, f"{checkpoint}/copies")
    copy_hidden_csv_files(spark, source_dir, staging_dir)
    return staging_dir


def start_exam_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends typed records from new files under ``source_dir`` to a Parquet table, exactly once.

    Each file name is read only once, so files must arrive complete, by rename or atomic upload. Files that Spark
    treats as hidden, such as ``_north.csv``, are picked up each time the query starts.
    """
    records = cast_records(
        stream_exam_csv(
            spark, source_dir, _copy_new_files(spark, source_dir, checkpoint)
        ),
        "source_file",
    )
    return start(
        spark,
        records.writeStream.format("parquet").option("path", table_path),
        checkpoint,
        every,
    )


def ingest_new_deliveries(
    spark: SparkSession, source_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest files delivered since the last run into ``output`` and return a report on all files ingested so far.

    While the query runs, this also polls once a minute for hidden files that Spark ignores.
    """
    table_path = f"{output}/records"
    checkpoint = f"{output}/checkpoint"
    query = start_exam_ingest(spark, source_dir, table_path, checkpoint, every)
    while not query.awaitTermination(_SECONDS_BETWEEN_COPIES):
        _copy_new_files(spark, source_dir, checkpoint)
    records = spark.read.schema(
        cast_records(stream_exam_csv(spark, source_dir), "source_file").schema
    ).parquet(table_path)
    return delivery_report(records, "source_file")
