import json
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eyescreen.runtime import local_frame
from eyescreen.sources.commits import CommitFolder, WriteConflict
from eyescreen.sources.tables import KeyedTable, Table
from tests.helpers import assert_same_rows, executed_plan, setting, stop_before_commit


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table [1]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert ids(table) == [0, 0, 1]
    table.replace(spark.range(7, 8))
    assert ids(table) == [7]


def test_uncommitted_write_is_invisible_and_no_files_are_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with stop_before_commit(0):
        table.replace(spark.range(5))
    assert ids(table) == [0]

    before = set(tmp_path.rglob("*"))
    table.replace(spark.range(2))
    assert ids(table) == [0, 1]
    assert before < set(tmp_path.rglob("*"))
    assert [Path(folder).name for folder in table.commits.obsolete()] == [
        "00000001-full",
        "00000002-full",
    ]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table) == [0, 1]


def test_upserts_keep_highest_version_across_compaction(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, str(tmp_path), "key")
    for _ in range(11):
        rows = [
            (rng.choice([None, 0, 0, 0, *range(30)]), rng.randrange(1000))
            for _ in range(12)
        ]
        table.upsert(local_frame(spark, rows, "key int, version int"), F.col("version"))
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.commits.live()) < 8 and table.commits.live()[0].is_full


def test_upsert_writes_only_changed_rows(spark, tmp_path, any_size):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(1000).selectExpr("id", "5 AS version"))
    table.upsert(
        spark.range(998, 1001).selectExpr("id", "int(id - 993) AS version"),
        F.col("version"),
    )
    assert_same_rows(
        spark.read.parquet(table.commits.latest().path).collect(), [(999, 6), (1000, 7)]
    )
    assert ids(table) == list(range(1001))


def read_current_snapshot_folders(path):
    """Return the folders listed in the latest commit manifest, as an external reader would see them."""
    return list(json.loads(max(path.glob("*/_COMMITTED")).read_text())["folders"])


def create_versioned_df(spark, keys, version):
    return local_frame(spark, [(key, version) for key in keys], "id long, version int")


def test_external_reader_finds_live_files_in_manifest(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(50, 53))
    table.replace(spark.range(1))
    for batch_id in range(1, 10):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert len(read_current_snapshot_folders(tmp_path)) == 3
    snapshot_ids = [
        row["id"]
        for folder in read_current_snapshot_folders(tmp_path)
        for row in pq.read_table(tmp_path / folder).to_pylist()
    ]
    assert sorted(snapshot_ids) == ids(table) == list(range(10))


def test_conflicting_upsert_fails_and_can_be_retried(spark, tmp_path):
    writer_a, writer_b = (KeyedTable(spark, str(tmp_path), "id") for _ in range(2))
    stale_df = writer_a.winners(
        create_versioned_df(spark, [1, 2], 1), F.col("version")
    ).drop("replaced")
    writer_b.upsert(create_versioned_df(spark, [1], 2), F.col("version"))
    with pytest.raises(WriteConflict):
        writer_a.append(stale_df)
    writer_a.upsert(create_versioned_df(spark, [1, 2], 1), F.col("version"))
    assert_same_rows(writer_b.read().collect(), [(1, 2), (2, 1)])


def test_conflicting_write_is_not_committed(spark, tmp_path):
    slow_writer, fast_writer = (Table(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(WriteConflict), slow_writer.commits.commit(
        full=True, after=None
    ):
        fast_writer.replace(spark.range(2))
    assert ids(slow_writer) == [0, 1] and len(list(tmp_path.glob("*/_COMMITTED"))) == 1


def test_small_upserts_leave_other_buckets_untouched(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", bucket_count=4)
    for version in range(8):
        table.append(create_versioned_df(spark, range(100), version).coalesce(1))
    before = set(read_current_snapshot_folders(tmp_path))
    assert (
        len(before) == 4
        and len(
            table.winners(
                create_versioned_df(spark, [7], 9), F.col("version")
            ).inputFiles()
        )
        == 1
    )
    for version in range(8, 16):
        table.append(create_versioned_df(spark, [7], version))
    assert (
        len(read_current_snapshot_folders(tmp_path)) == 4
        and len(before & set(read_current_snapshot_folders(tmp_path))) == 3
    )
    assert_same_rows(
        table.read().collect(), [(key, 15 if key == 7 else 7) for key in range(100)]
    )


def test_small_updates_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(50_000).selectExpr("id", "0 AS version"))
    for version in range(1, 9):
        table.append(create_versioned_df(spark, [7], version))
    assert (
        read_current_snapshot_folders(tmp_path)[0] == "00000001-full"
        and len(read_current_snapshot_folders(tmp_path)) == 3
    )
    assert table.read().agg(F.count("*"), F.sum("version")).first() == (50_000, 8)


def get_max_shuffle_rows(df):
    """Execute the DataFrame and return the largest row count of any shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\([^)]*rowCount=([^)]+)\)", plan
    )
    assert row_counts or "ShuffleQueryStage" not in executed_plan(df)
    return max(map(float, row_counts), default=0)


def test_upsert_and_read_do_not_shuffle_unchanged_rows(spark, tmp_path, any_size):
    table = KeyedTable(spark, str(tmp_path), "id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.replace(spark.range(20_000).selectExpr("id", "0 AS version"))
        table.append(create_versioned_df(spark, range(100), 1))
        assert (
            get_max_shuffle_rows(
                table.winners(
                    create_versioned_df(spark, range(50, 150), 2), F.col("version")
                )
            )
            < 400
        )
        assert get_max_shuffle_rows(table.read()) < 400
        assert table.read().agg(F.count("*"), F.sum("version")).first() == (20_000, 100)


def test_reader_sees_previously_pending_write_after_commit(spark, tmp_path):
    writer, reader = (CommitFolder(spark, str(tmp_path)) for _ in range(2))
    for commit_number in (1, 2):
        with writer.commit(full=True, after=writer.latest()):
            assert reader.latest() == writer.latest()
        assert reader.latest().number == commit_number


def test_empty_table_stays_readable_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    for _ in range(8):
        table.append(create_versioned_df(spark, [], 0))
    assert ids(table) == []
    table.upsert(create_versioned_df(spark, [1], 0), F.col("version"))
    assert ids(table) == [1]
