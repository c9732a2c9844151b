"""The append-only CSV log of accepted submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.operators.joins import semi_join_on_key
from eyescreen.operators.repeats import deduplicate_by_id
from eyescreen.runtime import materialize
from eyescreen.sources.commits import Commit, CommitFolder
from eyescreen.sources.filesystem import escape_glob
from eyescreen.sources.inputs import DOUBLED_QUOTES

# The header of every log file.
LOG_COLUMNS = (
    "timestamp",
    "patient_age",
    "left_eye_filename",
    "right_eye_filename",
    "left_diagnosis",
    "right_diagnosis",
    "left_notes",
    "right_notes",
    "verification_code",
)

# Standard CSV that round-trips text: quotes are doubled, and surrounding whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    **DOUBLED_QUOTES,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The leading underscore hides this folder from CSV readers.
_IDS_PATH = "_logged/submission_ids"
_HAS_ALL_IDS = "has_all_ids"


class SubmissionLog:
    """A CSV log with an id index. Log records have no id column, so each append stores their ids in the same commit.

    Every ``compaction_interval`` appends, all earlier ids are compacted into the new commit. This bounds the number of
    folders a lookup reads, however long a stream has been running.
    """

    def __init__(self, spark: SparkSession, path: str, compaction_interval: int = 64):
        self._spark = spark
        self._commits = CommitFolder(spark, path)
        self._index_every = compaction_interval
        self._compared_with: Commit | None = None

    def unlogged(self, entries: DataFrame) -> DataFrame:
        """Deduplicate entries by ``submission_id`` and return those not yet in the log."""
        self._compared_with = self._commits.latest()
        deduplicated = materialize(deduplicate_by_id(entries, "submission_id"))
        folders = self._id_folders()
        if not folders:
            return deduplicated
        # Ids increase over time, so this lower bound lets the scan skip most of the log's history.
        [(min_id,)] = deduplicated.agg(F.min("submission_id")).collect()
        recent_ids = self._ids(folders).filter(F.col("submission_id") >= F.lit(min_id))
        return materialize(
            deduplicated.join(
                semi_join_on_key(recent_ids, deduplicated, "submission_id"),
                "submission_id",
                "left_anti",
            )
        )

    def append(self, new_entries: DataFrame) -> None:
        """Append the entries returned by :meth:`unlogged`. Fails if another job has appended since that call."""
        folders = self._id_folders()
        ids = new_entries.select("submission_id")
        metadata = {}
        if folders and new_entries.isEmpty():
            return
        if len(folders) >= self._index_every:
            ids = ids.union(self._ids(folders))
            metadata = {_HAS_ALL_IDS: True}
        with self._commits.commit(
            full=False, after=self._compared_with, note=metadata
        ) as commit:
            new_entries.select(*LOG_COLUMNS).write.options(**_CSV_OPTIONS).csv(
                commit.path
            )
            ids.write.parquet(f"{commit.path}/{_IDS_PATH}")

    def read(self) -> DataFrame:
        """Read all log records. Empty strings are read as null."""
        schema = ", ".join(f"`{name}` string" for name in LOG_COLUMNS)
        folders = [escape_glob(commit.path) for commit in self._commits.live()]
        return self._spark.read.schema(schema).options(**_CSV_OPTIONS).csv(folders)

    def _id_folders(self) -> list[str]:
        folders = []
        for commit in self._commits.newest_first():
            folders.append(f"{escape_glob(commit.path)}/{_IDS_PATH}")
            if _HAS_ALL_IDS in self._commits.note(commit):
                break
        return folders

    def _ids(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema("submission_id bigint").parquet(*folders)
