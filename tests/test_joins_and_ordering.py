import numpy as np
import pytest
from pyspark.sql import functions as F

from eyescreen.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    fits_broadcast,
    join_lookup,
    semi_join_on_key,
)
from eyescreen.operators.metrics import roc_auc
from eyescreen.operators.ordering import (
    keep_first,
    take_lowest_by_id,
    nulls_last,
    with_row_number,
)
from tests import brute_force
from tests.helpers import assert_same_rows, executed_plan, setting


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    df = spark.range(20_000, numPartitions=8)
    return df.selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 900 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(600).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, lookup, any_size, how):
    expected_df = skewed.join(lookup, "key", how)
    assert_same_rows(
        join_lookup(skewed, lookup, "key", how).collect(), expected_df.collect()
    )


def test_hot_key_does_not_skew_partitions_when_lookup_exceeds_broadcast_limit(
    skewed, lookup, no_broadcast, many_partitions
):
    joined_df = join_lookup(skewed, lookup, "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in executed_plan(joined_df)
    assert max(partition_sizes) < 2 * np.mean(partition_sizes)


def test_broadcast_check_counts_bytes_not_rows(spark):
    with setting(spark, BROADCAST_LIMIT_CONF_KEY, "10000"):
        assert fits_broadcast(spark.range(100))
        for large_value_expr in [
            "repeat('x', 20000)",
            "array_repeat(1d, 2000)",
            "struct(repeat('x', 20000))",
        ]:
            assert not fits_broadcast(
                spark.range(1).selectExpr(f"{large_value_expr} AS value")
            )


def test_semi_join_is_null_safe(spark, any_size):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    assert_same_rows(
        semi_join_on_key(df, df.filter("NOT key <=> 1"), "key").collect(),
        [(2,), (None,)],
    )


def test_keep_first_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, None), (1, 5, "z"), (None, 9, "b")]
    df = spark.createDataFrame(rows, "key int, x int, y string")
    assert_same_rows(
        keep_first(df, "key", nulls_last("x", "y")).collect(),
        [(1, 5, "z"), (None, 9, "b")],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(spark.range(5000), "position", F.desc("id"))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df.collect(), [(i, 5000 - i) for i in range(5000)])


@pytest.mark.parametrize("offset", [-500_000, 2**63 - 200_000])
def test_take_lowest_by_id_is_exact_with_quantile_cutoffs(spark, offset):
    permuted_df = spark.range(100_000).selectExpr(
        f"id * 7919 % 100000 + {offset} AS id"
    )
    lowest_df = take_lowest_by_id(permuted_df, "id", 20, direct_rows=50)
    assert [row.id for row in lowest_df.collect()] == list(range(offset, offset + 20))


def test_auc_is_exact_for_high_cardinality_scores(spark, many_partitions):
    rng = np.random.default_rng(2)
    outcomes = rng.random(3000) < 0.3
    scores = np.where(rng.random(3000) < 0.33, 0.5, rng.normal(outcomes))
    rows = [
        *zip(scores.tolist(), outcomes.tolist(), strict=True),
        (None, True),
        (1.0, None),
    ]
    auc_row = roc_auc(
        spark.createDataFrame(rows, "score double, outcome boolean"),
        "score",
        F.col("outcome"),
    ).first()
    assert auc_row == pytest.approx(
        (outcomes.sum(), (~outcomes).sum(), brute_force.auc(scores, outcomes)),
        abs=1e-12,
    )
