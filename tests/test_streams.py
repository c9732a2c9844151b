"""Tests that streams match their batch jobs after incremental input, a failed micro-batch and a restart."""

import os

import pytest
from numpy.testing import assert_allclose

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.operators.repeats import deduplicate_by_id
from eyescreen.plans import intake_sql, prediction
from eyescreen.sources.inputs import read_table, stream_input, stream_table, table_path
from eyescreen.sources.tables import KeyedTable
from eyescreen.streaming import results_sql
from eyescreen.streaming.cohort import cohort_summary_stream
from eyescreen.streaming.intake import (
    start_submission_volume,
    submission_intake_stream,
    submission_volume_stream,
)
from eyescreen.streaming.prediction import classify_requests_stream
from eyescreen.streaming.running import start
from tests.awkward_tables import fixed_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    stop_before_commit,
    table_rows,
    write_rows,
)


class IncrementalFileSource:
    """A data directory in which one table receives new files incrementally."""

    def __init__(self, base_dir, name):
        self.data_dir = str(base_dir / "data")
        self.output = base_dir / "output"
        self.name = name
        self.files = 0
        for table, rows in fixed_tables().items():
            write_rows(table_path(self.data_dir, table), table, rows)

    def deliver(self, rows):
        self.files += 1
        path = f"{table_path(self.data_dir, self.name)}/{self.files}.parquet"
        write_rows(path, self.name, rows)
        return path

    def forget_that_the_last_batch_finished(self):
        """Delete the latest checkpoint commit to simulate a crash between the sink write and the batch commit."""
        last_commit = max(self.output.glob("checkpoint/**/commits/[0-9]*"))
        for path in last_commit.parent.glob(f"*{last_commit.name}*"):
            path.unlink()


def run_stream_with_restarts(spark, job, name, input_dir, base_dir, commits=0):
    source = IncrementalFileSource(base_dir, name)
    rows = table_rows(input_dir, name)

    def resume():
        return job(spark, source.data_dir, str(source.output))

    source.deliver(rows[0::3])
    resume()
    source.deliver(rows[1::3])
    with stop_before_commit(commits):
        resume()
    resume()
    source.forget_that_the_last_batch_finished()
    os.utime(source.deliver(rows[2::3]), (10**9, 10**9))
    return resume()


def test_submission_intake(spark, awkward_dir, tmp_path):
    log_df = run_stream_with_restarts(
        spark, submission_intake_stream, "submissions", awkward_dir, tmp_path, commits=2
    )
    assert_matches_sql(log_df, intake_sql.SUBMISSION_INTAKE, awkward_dir)


def test_submission_volume(spark, awkward_dir, tmp_path, any_size):
    hourly_df = run_stream_with_restarts(
        spark, submission_volume_stream, "submissions", awkward_dir, tmp_path
    )
    assert_matches_sql(hourly_df, results_sql.HOURLY_SUBMISSION_VOLUME, awkward_dir)


@pytest.mark.parametrize("commits", range(3))
def test_cohort_summary(spark, awkward_dir, tmp_path, commits):
    summary_df = run_stream_with_restarts(
        spark, cohort_summary_stream, "exams", awkward_dir, tmp_path, commits
    )
    assert_matches_sql(summary_df, results_sql.COHORT_SUMMARY, awkward_dir)


def test_late_arriving_earlier_exam_reassigns_patient_cohort(spark, tmp_path):
    source = IncrementalFileSource(tmp_path, "exams")
    null_flags = [None] * len(FLAG_COLUMNS)
    source.deliver(
        [
            {"exam_id": 7, "patient_id": 1, "patient_age": "25", "flag_n": "1"},
            {"exam_id": 8, "patient_id": 2, "patient_age": "25"},
            {"exam_id": 9, "patient_id": None, "patient_age": "35"},
        ]
    )
    cohort_summary_stream(spark, source.data_dir, str(source.output))
    source.deliver(
        [
            {"exam_id": 1, "patient_id": 1, "patient_age": "75"},
            {"exam_id": 2, "patient_age": "75"},
        ]
    )
    summary_df = cohort_summary_stream(spark, source.data_dir, str(source.output))
    assert_same_rows(
        summary_df.collect(), [("21-30", 1, *null_flags), ("71-80", 2, *null_flags)]
    )


def test_streaming_predictions_match_batch(spark, awkward_dir, tmp_path):
    result = run_stream_with_restarts(
        spark, classify_requests_stream, "prediction_requests", awkward_dir, tmp_path
    )
    timestamps = {
        row["request_id"]: row["requested_at"]
        for row in table_rows(awkward_dir, "prediction_requests")
    }
    batch_df = prediction.classify_requests(spark, awkward_dir).selectExpr(
        "request_id", "status", "model_name", "class_name", "array_max(probabilities)"
    )
    assert_same_rows(
        result.collect(),
        [(id_, timestamps[id_], *rest) for id_, *rest in batch_df.collect()],
    )


def test_running_query_picks_up_new_files(spark, awkward_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, "submissions")
    rows = table_rows(awkward_dir, "submissions")
    source.deliver(rows[:50])
    stream_df = stream_input(
        spark,
        table_path(source.data_dir, "submissions"),
        "submissions",
        bytes_per_trigger=1,
    )
    codes_df = read_table(spark, awkward_dir, "verification_codes")
    sink = KeyedTable(spark, str(source.output), "hour_start")
    query = start_submission_volume(
        stream_df,
        codes_df,
        sink,
        str(tmp_path / "checkpoint"),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "next.parquet", "submissions", rows[50:])
        (tmp_path / "next.parquet").rename(
            f"{table_path(source.data_dir, 'submissions')}/next.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(sink.read(), results_sql.HOURLY_SUBMISSION_VOLUME, awkward_dir)


def test_duplicate_requests_are_dropped_before_state_store(spark, tmp_path):
    source = IncrementalFileSource(tmp_path, "prediction_requests")
    source.deliver([{"request_id": 0}] * 5000 + [{"request_id": 1}])
    deduplicated_df = deduplicate_by_id(
        stream_table(spark, source.data_dir, "prediction_requests"), "request_id"
    )
    query = start(
        spark,
        deduplicated_df.writeStream.format("noop"),
        str(source.output),
        every=None,
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


@pytest.mark.parametrize(
    "job",
    [
        submission_intake_stream,
        submission_volume_stream,
        cohort_summary_stream,
        classify_requests_stream,
    ],
)
def test_empty_stream_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
