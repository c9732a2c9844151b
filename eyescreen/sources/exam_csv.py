"""Readers for the exam CSV files that clinics deliver: a header line, then one record per line.

Folders, streams and tables share one parser. LF and CRLF are the only line terminators, only empty lines are skipped,
and a line may have any number of fields. Fields are delimited by commas outside double quotes. Whitespace is not
trimmed, and empty fields become null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eyescreen.diagnoses import LETTERS, flag_column_name
from eyescreen.operators.joins import join_lookup, materialize_and_measure
from eyescreen.runtime import ship_package, repartition_if_small
from eyescreen.sources import folders
from eyescreen.sources.filesystem import escape_glob, relative_file_path
from eyescreen.sources.folders import Folder
from eyescreen.sources.inputs import BYTES_PER_TRIGGER, file_stream

# The columns of the standard layout, in order, mapped to their accepted header names.
_STANDARD_HEADINGS = {
    "patient_id": ("ID",),
    "patient_age": ("Patient Age", "Age"),
    "patient_sex": ("Patient Sex", "Sex"),
    "left_fundus": ("Left_Fundus",),
    "right_fundus": ("Right_Fundus",),
    "left_keywords": ("Left Diagnostic Keywords",),
    "right_keywords": ("Right Diagnostic Keywords",),
    **{flag_column_name(letter): (letter,) for letter in LETTERS},
    "diagnostic_label": ("Diagnostic Label",),
}
FIELDS = tuple(_STANDARD_HEADINGS)
HEADINGS = {"exam_id": ("Exam",), **_STANDARD_HEADINGS, "label_vector": ("Labels",)}

_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
# Hidden files that do not match this pattern are assumed to be uploads in progress.
_COMMITTED_CSV_PATTERN = r"(?is)\A(?!(.*/)?_temporary/).*\.csv\z"


def _with_fields(lines: DataFrame) -> DataFrame:
    line = F.col("record_text")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )
    # explode() blocks predicate pushdown, which would split the line again for every filter on its fields.
    return lines.withColumn("_fields", F.explode(F.array(fields)))


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%"' THEN {unquoted} ELSE {field} END"""


def _parse_records(
    lines: DataFrame, positions: Mapping[str, int | str], num_fields: int | str
) -> DataFrame:
    """Add a column for each of ``positions``, and flag lines without ``num_fields`` fields as ``is_malformed``."""
    field_exprs = (
        f"{_unquote_sql(f'get(_fields, {position})')} AS {name}"
        for name, position in positions.items()
    )
    records = _with_fields(lines.filter("NOT is_header AND record_text <> ''"))
    return records.selectExpr(
        "*", *field_exprs, f"size(_fields) <> {num_fields} AS is_malformed"
    ).drop("_fields", "is_header")


def _parse_by_position(lines: DataFrame) -> DataFrame:
    return _parse_records(
        lines, {name: position for position, name in enumerate(FIELDS)}, len(FIELDS)
    )


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        f"if(endswith({column}, chr(13)), left({column}, length({column}) - 1), {column}) AS record_text"
    )


def _mark_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep ``is_header`` set only on the first line of each file's first split. Relies on tasks reading in order."""
    previous_file = pa.array([""])
    for batch in batches:
        files = pa.concat_arrays(
            [
                previous_file,
                pc.if_else(batch["is_header"], batch["source_file"], "").cast(
                    pa.string()
                ),
            ]
        )
        is_first_line = np.asarray(pc.not_equal(files[1:], files[:-1])) & np.asarray(
            batch["is_header"]
        )
        previous_file = files[-1:]
        yield batch.set_column(0, "is_header", pa.array(is_first_line))


def _read_lines(
    spark: SparkSession,
    make_reader: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    staging: Folder | None,
) -> DataFrame:
    """Read the lines in ``folder`` and its staged copies as ``record_text``, with ``source_file`` and ``is_header``."""

    def scan_folder(path: str, source_file: Column) -> DataFrame:
        raw_lines = (
            make_reader()
            .options(**folders.SOURCE_OPTIONS, lineSep="\n")
            .text(escape_glob(path))
        )
        in_first_split = F.col("_metadata.file_block_start") == 0
        lines = raw_lines.select(
            in_first_split.alias("is_header"),
            source_file.alias("source_file"),
            _strip_carriage_return("value"),
        )
        return lines.mapInArrow(
            _mark_headers, "is_header boolean, source_file string, record_text string"
        )

    ship_package(spark)
    lines = scan_folder(folder, relative_file_path(spark, folder))
    return (
        lines.union(
            scan_folder(
                staging.path,
                folders.original_path(relative_file_path(spark, staging.path)),
            )
        )
        if staging
        else lines
    )


def copy_hidden_csv_files(spark: SparkSession, folder: str, staging: Folder) -> int:
    """Copy CSV files that Spark treats as hidden, such as ``_north.csv``, to ``staging`` and return the file count."""
    source = Folder(spark, folder)
    hidden_files = folders.list_files(spark, source).filter(
        folders.is_hidden_path() & F.col("path").rlike(_COMMITTED_CSV_PATTERN)
    )
    return folders.copy_files(hidden_files, source, staging)


def _read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    staging = Folder.create(spark)
    return _read_lines(
        spark,
        lambda: spark.read,
        folder,
        staging if copy_hidden_csv_files(spark, folder, staging) else None,
    )


def read_exam_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under a folder, mapping fields by position to the string columns in :data:`FIELDS`.

    Each record includes its ``source_file``, raw ``record_text``, and an ``is_malformed`` flag for a wrong field count.
    Large files are split across tasks.
    """
    return _parse_by_position(_read_all_lines(spark, folder))


def read_exam_csv_by_heading(
    spark: SparkSession,
    folder: str,
    header_aliases: Mapping[str, Sequence[str]] = HEADINGS,
) -> DataFrame:
    """Like :func:`read_exam_csv`, but resolve columns per file using the first match in ``header_aliases``.

    Unknown headers are ignored, and missing columns are null.
    """
    lines = _read_all_lines(spark, folder)
    header_names = F.expr(f"transform(_fields, heading -> {_unquote_sql('heading')})")
    field_indices = [
        F.coalesce(
            *(
                F.nullif(F.array_position("_names", alias), F.lit(0))
                for alias in aliases
            )
        ).cast("int")
        - 1
        for aliases in header_aliases.values()
    ]
    headers = _with_fields(lines.filter("is_header")).withColumn("_names", header_names)
    layouts = headers.select(
        "source_file",
        F.array(*field_indices).alias("_places"),
        F.size("_names").alias("_width"),
    )
    positions = {name: f"_places[{index}]" for index, name in enumerate(header_aliases)}
    return _parse_records(
        join_lookup(lines, materialize_and_measure(layouts), "source_file"),
        positions,
        "_width",
    ).drop("_places", "_width")


def stream_exam_csv(
    spark: SparkSession,
    folder: str,
    staging: Folder | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream existing and new files from ``folder`` and ``staging``, parsed as in :func:`read_exam_csv`."""
    return _parse_by_position(
        _read_lines(
            spark,
            lambda: file_stream(spark, "value string", bytes_per_trigger),
            folder,
            staging,
        )
    )


def parse_exam_files(files: DataFrame, text_column: str = "csv_text") -> DataFrame:
    """Parse the CSV content in ``text_column`` into one row per record, keeping each file's other columns."""
    other_columns = [name for name in files.columns if name != text_column]
    lines = repartition_if_small(
        files.select(
            *other_columns,
            F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"),
        )
    )
    return _parse_by_position(
        lines.select(
            *other_columns,
            (F.col("line_no") == 0).alias("is_header"),
            _strip_carriage_return("line"),
        )
    )
