"""Incrementally update the published summary of patient diagnoses by age group from the exam stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eyescreen.diagnoses import FLAG_COLUMNS, TOTAL_COLUMNS
from eyescreen.operators.exams import patients, typed
from eyescreen.runtime import materialize, scratch_path
from eyescreen.sources.inputs import stream_table
from eyescreen.sources.summary_stores import FolderStore, SummaryStore
from eyescreen.sources.tables import KeyedTable, Table
from eyescreen.streaming.running import start

LIVE_SUMMARY = "patient_diagnoses_by_age"


def _count_deltas(patients_df: DataFrame, sign: int) -> DataFrame:
    """Return the age group count deltas for adding (``sign=1``) or retracting (``sign=-1``) each patient.

    Non-null flags are also counted, because a total reverts to null when its last non-null flag is retracted.
    """
    return patients_df.selectExpr(
        "age_group",
        f"{sign}L AS patient_count",
        *(f"{sign}L * {flag} AS {flag}_sum" for flag in FLAG_COLUMNS),
        *(f"if({flag} IS NULL, 0, {sign}L) AS {flag}_known" for flag in FLAG_COLUMNS),
    )


class CohortSummary:
    """Tracks each patient's earliest exam row and maintains running aggregates of those rows by age group."""

    def __init__(self, spark: SparkSession, path: str):
        self._patients = KeyedTable(spark, f"{path}/patients", "patient_id")
        self._tallies = Table(spark, f"{path}/tallies")

    def apply(self, exams: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of raw exam rows. A late-arriving earlier exam retracts the row it replaces.

        The aggregates are committed first, with the batch ID. If the job fails between the two writes, the replay
        computes the same changes, skips the aggregates and writes the patient rows.
        """
        first_exams = materialize(
            patients(typed(exams)).select(
                "patient_id", "exam_id", "age_group", *FLAG_COLUMNS
            )
        )
        changes = materialize(
            self._patients.winners(first_exams, version=F.bitwise_not("exam_id"))
        )
        retractions = changes.filter("replaced IS NOT NULL").select("replaced.*")
        counts = _count_deltas(changes, 1).unionByName(_count_deltas(retractions, -1))
        if self._tallies.exists():
            counts = counts.unionByName(self._tallies.read())
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in counts.columns
            if name != "age_group"
        ]
        self._tallies.replace(counts.groupBy("age_group").agg(*sum_exprs), batch_id)
        self._patients.append(changes.drop("replaced"))

    def summary(self) -> DataFrame:
        total_exprs = [
            f"if({flag}_known > 0, {flag}_sum, NULL) AS {total}"
            for flag, total in zip(FLAG_COLUMNS, TOTAL_COLUMNS, strict=True)
        ]
        return (
            self._tallies.read()
            .filter("patient_count > 0")
            .selectExpr("age_group", "patient_count", *total_exprs)
        )


def start_cohort_summary(
    exams: DataFrame, store: SummaryStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that overwrites the ``LIVE_SUMMARY`` table in ``store`` after each micro-batch of exams."""
    cohort = CohortSummary(exams.sparkSession, f"{checkpoint}/cohort")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cohort.apply(batch_df, batch_id)
        store.replace(LIVE_SUMMARY, cohort.summary())

    projected_df = exams.select(
        "exam_id", "patient_id", "patient_age", "patient_sex", *FLAG_COLUMNS
    )
    return start(
        exams.sparkSession,
        projected_df.writeStream.foreachBatch(process_batch),
        f"{checkpoint}/query",
        every,
    )


def cohort_summary_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream exams into the published summary under ``output`` and return the summary."""
    output = output or scratch_path(spark, "cohort-summary")
    exams = stream_table(spark, data_dir, "exams")
    store = FolderStore(spark, f"{output}/published")
    start_cohort_summary(exams, store, f"{output}/checkpoint", every).awaitTermination()
    return store.read(LIVE_SUMMARY)
