"""Tests for the stores backing the two forms. All submissions and verification codes are synthetic."""

import csv
import itertools
from datetime import datetime

import pytest
from eyescreen.plans import features, features_sql, intake, intake_sql
from eyescreen.sources.inputs import read_table
from eyescreen.sources.submission_log import LOG_COLUMNS, SubmissionLog
from eyescreen.sources.upload_store import UploadStore
from tests.awkward_tables import CODES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_input_frame,
    stop_before_commit,
    table_rows,
)

NOON = datetime(2025, 5, 2, 12)


@pytest.fixture
def codes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "verification_codes")


@pytest.fixture
def log(spark, tmp_path):
    return SubmissionLog(spark, str(tmp_path / "log"))


@pytest.fixture
def store(spark, tmp_path):
    return UploadStore(spark, str(tmp_path / "uploads"))


def make_overlapping_batches(spark, data_dir, table_name):
    rows = table_rows(data_dir, table_name)
    return [
        make_input_frame(spark, table_name, batch)
        for batch in (rows[70:], rows[:40], rows[30:90])
    ]


def submission(row_id, **fields):
    return {
        "submission_id": row_id,
        "submitted_at": NOON,
        "verification_code": CODES[0],
        **fields,
    }


def test_log_round_trips_special_characters_with_spark_and_python_csv_readers(
    spark, codes, log, store, tmp_path
):
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "a",
        "\0",
        "\ufeff",
        "\u2028",
        "null",
        "#",
    ]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(fragments, repeat=length)
    ]
    submissions = [
        submission(i, patient_age=text, right_notes=text)
        for i, text in enumerate(texts)
    ]
    intake.ingest_submissions(
        make_input_frame(spark, "submissions", submissions), codes, log, store
    )
    assert_same_rows(
        log.read().select("patient_age", "right_notes").collect(),
        zip(texts, texts, strict=True),
    )

    records = []
    for path in tmp_path.glob("log/*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert tuple(header) == LOG_COLUMNS
        records += data_rows
    assert sorted(record[1] for record in records) == sorted(texts)


def test_rejected_submissions_are_not_logged_or_stored(spark, codes, log, store):
    invalid_codes = [None, "", CODES[0].lower(), f" {CODES[0]}"]
    submissions = [
        submission(i, verification_code=code, left_upload_name="a.png")
        for i, code in enumerate(invalid_codes)
    ]
    intake.ingest_submissions(
        make_input_frame(spark, "submissions", submissions), codes, log, store
    )
    assert log.read().collect() == store.files().collect() == []


@pytest.mark.parametrize("commits", range(3))
def test_log_is_append_only_and_exactly_once_across_failures(
    spark, awkward_dir, codes, log, store, tmp_path, commits
):
    first_batch, *later_batches = make_overlapping_batches(
        spark, awkward_dir, "submissions"
    )
    intake.ingest_submissions(first_batch, codes, log, store)
    initial_files = {path: path.read_bytes() for path in tmp_path.glob("log/*/*.csv")}
    with stop_before_commit(commits):
        intake.ingest_submissions(later_batches[0], codes, log, store)
    for batch in later_batches:
        intake.ingest_submissions(batch, codes, log, store)

    assert_matches_sql(log.read(), intake_sql.SUBMISSION_INTAKE, awkward_dir)
    assert initial_files and all(
        path.read_bytes() == content for path, content in initial_files.items()
    )
    logged_names = {name for row in log.read().collect() for name in row[2:4] if name}
    assert {row.stored_name for row in store.files().collect()} == logged_names


def test_case_table_merge_tolerates_reordering_duplicates_and_failures(
    spark, awkward_dir, codes, tmp_path
):
    table = features.CaseTable(spark, str(tmp_path))
    table.start(features.labelled_photos(spark, awkward_dir))
    batches = make_overlapping_batches(spark, awkward_dir, "submissions")
    with stop_before_commit(0):
        table.merge(batches[1], codes)
    for batch in batches:
        table.merge(batch, codes)
    assert_matches_sql(table.read(), features_sql.CASE_TABLE_MERGE, awkward_dir)


def test_submitted_case_replaces_archive_case_with_same_file_name(
    spark, codes, pixels_of, tmp_path
):
    name = "left_20250502120000_a.png"
    table = features.CaseTable(spark, str(tmp_path))
    table.start(
        spark.sql(
            f"SELECT '{name}' AS file_name, 99L AS exam_id, 'right' AS eye, 5 AS age, 'old' AS keywords"
        )
    )
    new_submission = submission(
        1,
        left_upload_name="a.png",
        left_upload_bytes=next(iter(pixels_of)),
        left_diagnosis="new",
    )
    table.merge(make_input_frame(spark, "submissions", [new_submission]), codes)
    assert table.read().collect() == [(name, "submission", 1, "left", None, "new")]
