"""Schemas and readers for the service's input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eyescreen.diagnoses import FLAG_COLUMNS

SCHEMAS = {
    "exams": (
        "exam_id bigint, patient_id bigint, patient_age string, patient_sex string, "
        "left_fundus string, right_fundus string, left_keywords string, right_keywords string, "
        + "".join(f"{flag} string, " for flag in FLAG_COLUMNS)
        + "diagnostic_label string, label_vector string, eye string"
    ),
    "exam_files": "file_id bigint, file_name string, exported_at timestamp_ntz, csv_text string",
    "fundus_images": (
        "image_id bigint, folder_name string, file_name string, modified_at timestamp_ntz, file_bytes binary"
    ),
    "camera_photos": "photo_id bigint, file_name string, file_bytes binary",
    "submissions": (
        "submission_id bigint, submitted_at timestamp_ntz, patient_age string, "
        "left_upload_name string, left_upload_bytes binary, right_upload_name string, right_upload_bytes binary, "
        "left_diagnosis string, right_diagnosis string, left_notes string, right_notes string, "
        "verification_code string"
    ),
    "prediction_requests": (
        "request_id bigint, requested_at timestamp_ntz, upload_name string, upload_bytes binary, "
        "diagnostic_text string, eye string"
    ),
    "verification_codes": "verification_code string",
    "word_vectors": "token string, word_vector array<double>",
    "saved_models": (
        "model_name string, input_width int, weights array<double>, biases array<double>, "
        "class_names array<string>, scaler_offsets array<double>, scaler_scales array<double>"
    ),
}

# CSV options that escape quotes by doubling. Without the second option, Spark drops NUL characters from such fields.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Process a backlog in micro-batches of about this size, so that little work is lost on a restart.
BYTES_PER_TRIGGER = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the schema of input table ``name``. Raises ``ValueError`` on missing columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if missing_columns := sorted(
        set(df.columns) - set(spark.read.parquet(path).columns)
    ):
        raise ValueError(
            f"{path} is no {name} table: it lacks {', '.join(missing_columns)}."
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream(
    spark: SparkSession, schema: str, bytes_per_trigger: int
) -> DataStreamReader:
    """Create a streaming file reader that, unlike Spark's default, also picks up files more than a week old."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_trigger, maxFileAge="36500d"
    )


def stream_input(
    spark: SparkSession,
    path: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with the schema of input table ``name``."""
    # The file source rejects a single file unless given as a glob; "{exams.parquet}" matches a file or a folder.
    pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return file_stream(spark, SCHEMAS[name], bytes_per_trigger).parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the input table ``name`` from ``data_dir``."""
    return stream_input(spark, table_path(data_dir, name), name)
