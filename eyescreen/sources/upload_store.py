"""Storage for uploaded files, shared by both web forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.operators.intake import REQUEST_SLOT
from eyescreen.operators.joins import broadcast_if_small
from eyescreen.runtime import run_concurrently
from eyescreen.sources.tables import KeyedTable


class UploadStore:
    """Stores the latest upload for each stored name.

    File contents are stored in Parquet to avoid creating many small files. A second, narrow table records every
    distinct upload, so the counts per name stay correct when uploads are replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = KeyedTable(spark, f"{path}/files", "stored_name")
        self._receipts = KeyedTable(spark, f"{path}/receipts", "upload_id")

    def upsert(self, uploads: DataFrame) -> None:
        """Upsert uploads, skipping those with a null stored name. Idempotent and order-independent."""
        named_uploads = uploads.filter("stored_name IS NOT NULL")
        upload_id = F.concat_ws(":", "slot", "form_id").alias("upload_id")
        upload_records = named_uploads.select(upload_id, "stored_name").distinct()
        files = named_uploads.select(
            "stored_name", "slot", "form_id", "uploaded_at", "file_bytes"
        )
        version = F.struct(
            "uploaded_at",
            "form_id",
            (F.col("slot") == REQUEST_SLOT).alias("is_request"),
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: self._receipts.append(upload_records),
            lambda: self._files.upsert(files, version),
        )

    def files(self) -> DataFrame:
        """Return the latest upload for each stored name."""
        return self._files.read()

    def files_with_counts(self) -> DataFrame:
        """Return :meth:`files` with the number of distinct uploads for each stored name."""
        counts = (
            self._receipts.read()
            .groupBy("stored_name")
            .agg(F.count("*").alias("upload_count"))
        )
        # Most names are uploaded once. Excluding them usually allows a broadcast join, so the files are not shuffled.
        reused_names = broadcast_if_small(counts.filter("upload_count > 1"))
        joined_df = (
            self.files()
            .join(reused_names, "stored_name", "left")
            .fillna(1, ["upload_count"])
        )
        return joined_df.select(
            "stored_name",
            "slot",
            "form_id",
            "uploaded_at",
            "upload_count",
            "file_bytes",
        )
