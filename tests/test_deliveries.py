"""Tests for reading, storing, merging and publishing exam CSV files. All records are synthetic."""

import json

import pytest

from eyescreen.diagnoses import FLAG_COLUMNS
from eyescreen.plans import cohort, deliveries, deliveries_sql, publishing
from eyescreen.runtime import local_frame
from eyescreen.sources.exam_csv import (
    parse_exam_files,
    read_exam_csv,
    read_exam_csv_by_heading,
)
from eyescreen.sources.summary_stores import FolderStore, open_store
from eyescreen.streaming.deliveries import ingest_new_deliveries
from tests.awkward_tables import HEADER
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    setting,
    stop_before_commit,
    write_files,
)

PLAIN_CSV_LINE = "1,69.5,Female,l.png,r.png,cataract,,0,0,0,1,0,0,0,0,C"
QUOTED_CSV_LINE = '2, 30 ,"", l.png ,r\\,"a, b","said ""ok""",1,yes,0,0,0,0,0,2,"N"'
CSV_FILES = {
    "first file.csv": f"{HEADER}\r\n{PLAIN_CSV_LINE}\r\n\r\n{QUOTED_CSV_LINE}\r\n{PLAIN_CSV_LINE}",
    "site/second.csv": f"{HEADER}\n1,25,Male\n{PLAIN_CSV_LINE},surplus\n",
    "header.csv": HEADER,
    "empty.csv": "",
}
TYPED_PLAIN_ROW = (
    "1",
    69,
    "61-70",
    "Female",
    "l.png",
    "r.png",
    "cataract",
    None,
    0,
    0,
    0,
    1,
    0,
    0,
    0,
    0,
    "C",
)
TYPED_QUOTED_ROW = (
    "2",
    30,
    "21-30",
    None,
    " l.png ",
    "r\\",
    "a, b",
    'said "ok"',
    1,
    None,
    0,
    0,
    0,
    0,
    0,
    2,
    "N",
)
EXPECTED_RECORDS = [
    ("first file.csv", *TYPED_PLAIN_ROW, False),
    ("first file.csv", *TYPED_PLAIN_ROW, False),
    ("first file.csv", *TYPED_QUOTED_ROW, False),
    ("site/second.csv", "1", 25, "21-30", "Male", *[None] * 13, True),
    ("site/second.csv", *TYPED_PLAIN_ROW, True),
]
NO_TOTALS = [None] * 8
QUOTED_TOTALS = [1, None, 0, 0, 0, 0, 0, 2]
EXPECTED_SUMMARIES = [
    ("distinct_patients_by_sex", "Male", 1, *NO_TOTALS),
    ("distinct_patients_by_sex", None, 1, *NO_TOTALS),
    ("distinct_diagnosis_by_sex", "Male", None, *NO_TOTALS),
    ("distinct_diagnosis_by_sex", None, None, *QUOTED_TOTALS),
    ("distinct_diagnosis_by_age_group", "21-30", None, *QUOTED_TOTALS),
    ("diagnosis_by_age_group", "21-30", None, *QUOTED_TOTALS),
    ("diagnosis_by_age_group", "61-70", None, 0, 0, 0, 3, 0, 0, 0, 0),
]


def deliver(folder, files):
    return write_files(folder, {name: text.encode() for name, text in files.items()})


@pytest.fixture
def folder(tmp_path):
    return deliver(tmp_path / "deliveries [new]", CSV_FILES)


@pytest.fixture
def database(spark, tmp_path):
    """Return a store backed by embedded, in-memory Derby, which ships with Spark and needs no server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return open_store(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


def test_ingest_casts_types_flags_malformed_records_and_is_idempotent(
    spark, folder, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            deliveries.ingest_exam_csv(
                spark, folder, str(tmp_path / "records")
            ).collect(),
            EXPECTED_RECORDS,
        )


def test_folder_stream_and_table_readers_agree_on_edge_case_lines_and_file_names(
    spark, tmp_path
):
    line_with_cr = PLAIN_CSV_LINE.replace("cataract", '"a\rb"')
    files = {
        "lone return.csv": f"{HEADER}\n{line_with_cr}\r\n",
        "spaces.csv": f"{HEADER}\n   \n",
        "empty first line.csv": f"\n{PLAIN_CSV_LINE}\n",
        "wide.csv": f"{HEADER}\n{PLAIN_CSV_LINE}{',x' * 21_000}\n{QUOTED_CSV_LINE}{',x' * 21_000}",
        "_north.csv": f"{HEADER}\n{PLAIN_CSV_LINE}",
        f"_batch/{'é' * 110}.csv": f"{HEADER}\n{PLAIN_CSV_LINE}",
        "sent 08:04.csv": f"{HEADER}\n{PLAIN_CSV_LINE}",
    }
    expected = [
        ("lone return.csv", *TYPED_PLAIN_ROW[:6], "a\rb", *TYPED_PLAIN_ROW[7:], False),
        ("spaces.csv", "   ", None, "81+", *[None] * 14, True),
        ("wide.csv", *TYPED_PLAIN_ROW, True),
        ("wide.csv", *TYPED_QUOTED_ROW, True),
        *(
            (name, *TYPED_PLAIN_ROW, False)
            for name in ("empty first line.csv", *list(files)[-3:])
        ),
    ]
    folder = deliver(
        tmp_path / "deliveries",
        files | {".upload.csv.part": f"{HEADER}\n{PLAIN_CSV_LINE}"},
    )
    files_df = local_frame(
        spark, list(files.items()), "source_file string, csv_text string"
    )
    for records_df in (read_exam_csv(spark, folder), parse_exam_files(files_df)):
        assert_same_rows(
            deliveries.cast_records(records_df, "source_file").collect(), expected
        )
    for _ in range(2):
        ingest_new_deliveries(spark, folder, str(tmp_path / "store"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/store/records").collect(), expected
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a.csv": '\ufeffSex,Exam,Notes,"Age",Labels\r\n F ,1,x,69.5,"[0,0,1,0,0,0,0,0]"\r\n',
        "b.csv": "Diagnostic Label,C,Exam,Age,Patient Age,ID\n"
        + "c,1,2,5,40,007\n" * 500
        + "N,,3",
    }
    folder = deliver(tmp_path / "mixed", files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        stored_df = deliveries.harmonise_exam_csv(
            spark, folder, str(tmp_path / "records")
        )
    assert_same_rows(
        stored_df.groupBy(
            "exam_id", "patient_id", "age", "sex", "flag_c", "label_index"
        )
        .count()
        .collect(),
        [
            (1, None, 69, " F ", None, 2, 1),
            (2, "007", 40, None, 1, 3, 500),
            (3, None, None, None, None, 0, 1),
        ],
    )
    assert (
        read_exam_csv_by_heading(spark, folder)
        .filter("is_malformed")
        .first()
        .record_text
        == "N,,3"
    )


def test_malformed_flag_is_unaffected_by_column_pruning(spark, folder):
    rows = read_exam_csv(spark, folder).select("patient_id", "is_malformed").collect()
    assert_same_rows(rows, [(record[1], record[-1]) for record in EXPECTED_RECORDS])


def test_large_file_is_split_across_partitions(spark, tmp_path):
    input_dir = deliver(
        tmp_path, {"large.csv": "\n".join([HEADER, *[QUOTED_CSV_LINE] * 2000])}
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        records_df = read_exam_csv(spark, input_dir)
        assert records_df.rdd.getNumPartitions() > 4
        assert records_df.groupBy(
            "right_keywords", "is_malformed"
        ).count().collect() == [('said "ok"', False, 2000)]


def test_stream_ingests_each_file_exactly_once(spark, tmp_path):
    folder = tmp_path / "deliveries"
    output_dir = str(tmp_path / "store")
    folder.mkdir()
    assert ingest_new_deliveries(spark, str(folder), output_dir).collect() == []
    for name, text in CSV_FILES.items():
        report_df = ingest_new_deliveries(
            spark, deliver(folder, {name: text}), output_dir
        )
    assert_same_rows(
        report_df.collect(),
        [("first file.csv", 3, 0, 0, 2), ("site/second.csv", 2, 2, 0, 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/records").collect(), EXPECTED_RECORDS
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publishing_removes_stale_rows(spark, folder, tmp_path, request, kind):
    store = (
        request.getfixturevalue(kind)
        if kind == "database"
        else open_store(spark, str(tmp_path / "published"))
    )
    publishing.publish_cohort_statistics(
        spark, deliver(tmp_path / "old", {"a.csv": f"{HEADER}\n9,5,Other"}), store
    )
    assert_same_rows(
        publishing.publish_cohort_statistics(spark, folder, store).collect(),
        EXPECTED_SUMMARIES,
    )
    assert store.read("distinct_diagnosis_by_sex").columns == [
        "Patient Sex",
        *(f"Total_{x}" for x in "NDGCAHMO"),
    ]
    records = [
        json.loads(row.record_json) for row in publishing.page_records(store).collect()
    ]
    assert {"Patient Sex": None, "count": 1} in records


def test_publishing_recovers_from_failure_before_commit(spark, folder, tmp_path):
    store = FolderStore(spark, str(tmp_path / "published"))
    with stop_before_commit(2):
        publishing.publish_cohort_statistics(spark, folder, store)
    assert_same_rows(
        publishing.publish_cohort_statistics(spark, folder, store).collect(),
        EXPECTED_SUMMARIES,
    )


def test_jdbc_read_is_partitioned(spark, awkward_dir, database):
    patients_df = cohort.patient_table(spark, awkward_dir).select(
        "patient_id", "sex", *FLAG_COLUMNS
    )
    database.replace("patients", patients_df)
    loaded_df = database.read(
        "patients",
        partitionColumn="patient_id",
        lowerBound=0,
        upperBound=90,
        numPartitions=3,
    )
    assert loaded_df.rdd.getNumPartitions() == 3
    assert_same_rows(loaded_df.collect(), patients_df.collect())


def test_patient_register_merge_tolerates_reordering_duplicates_and_failures(
    spark, awkward_dir, tmp_path
):
    register = deliveries.PatientRegister(spark, str(tmp_path))
    register.start(cohort.patient_table(spark, awkward_dir))
    records_df = deliveries.delivered_records(spark, awkward_dir)
    register.merge(records_df.filter("file_id >= 8"))
    with stop_before_commit(1):
        register.merge(records_df)
    register.merge(records_df.filter("file_id < 6"))
    register.merge(records_df.filter("file_id >= 5"))
    assert_matches_sql(register.read(), deliveries_sql.PATIENT_TABLE_MERGE, awkward_dir)

    quarantine_sql = f"""SELECT DISTINCT *, CASE WHEN is_malformed THEN 'malformed' ELSE 'unusable_id' END
        FROM ({deliveries_sql.DELIVERED_RECORDS})
        WHERE is_malformed OR regexp_full_match(patient_id, '[0-9]{{1,18}}') IS NOT TRUE"""
    assert_same_rows(
        register.set_aside().collect(), run_sql(quarantine_sql, awkward_dir).fetchall()
    )
