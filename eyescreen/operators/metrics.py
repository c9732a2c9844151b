"""Classification metrics: ROC AUC, precision, recall, F1, accuracy and confusion matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.functions.labels import encode_label
from eyescreen.functions.numbers import ratio_or_zero
from eyescreen.operators.reports import fill_missing_groups
from eyescreen.runtime import materialize, partition_count

OVERALL = "overall"
SCORES = ("precision_score", "recall_score", "f1_score")
_CLASS_COUNTS = ("true_count", "predicted_count", "correct_count")
# Score ranges are hash-partitioned for ranking. Several ranges per partition reduce skew from hash collisions.
_RANGES_PER_PARTITION = 4


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive score ranges, counting each positive paired with a lower range's negative as concordant."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_negatives = F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    ).cast("double")
    return (
        ranges_df.withColumn(
            "wins", F.col("wins") + F.col("positives") * lower_negatives
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def roc_auc_from_counts(
    counts: DataFrame, score: Column | str, *keys: str
) -> DataFrame:
    """Compute the exact ROC AUC per group from pre-aggregated ``positives`` and ``negatives`` counts.

    Tied scores count as half, and the AUC is null unless both classes are present. Distinct scores are
    range-partitioned, ranked in parallel and then merged, so no task sorts a whole group even if every score is unique.
    """
    per_score = materialize(
        counts.withColumn("_score", F.col(score) if isinstance(score, str) else score)
        .groupBy(*keys, "_score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    if (num_partitions := partition_count(per_score)) > 1:
        per_score = per_score.repartitionByRange(
            _RANGES_PER_PARTITION * num_partitions, *keys, "_score"
        )
    per_score = per_score.filter("_score IS NOT NULL").selectExpr(
        "*", "spark_partition_id() AS _range", "positives * (negatives / 2) AS wins"
    )
    per_range = _merge_score_ranges(per_score, [*keys, "_range"], "_score")
    return _merge_score_ranges(per_range, keys, "_range").selectExpr(
        *keys,
        "positives AS positive_count",
        "negatives AS negative_count",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def roc_auc(
    df: DataFrame, score: Column | str, is_positive: Column, *keys: str
) -> DataFrame:
    """Apply :func:`roc_auc_from_counts` to one sample per row, ignoring rows with a null score or outcome."""
    outcomes = {
        "positives": is_positive.eqNullSafe(True),
        "negatives": is_positive.eqNullSafe(False),
    }
    counts = df.withColumns(
        {name: outcome.cast("int") for name, outcome in outcomes.items()}
    )
    return roc_auc_from_counts(counts, score, *keys)


def one_vs_rest_auc(
    df: DataFrame, label_col: str, probability_col: str, class_names: Sequence[str]
) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each ``class_name`` from its predicted probability."""
    per_class = F.explode(
        F.map_from_arrays(F.lit(list(class_names)), probability_col)
    ).alias("class_name", "score")
    auc_df = roc_auc(
        df.select(label_col, per_class),
        "score",
        F.col(label_col) == F.col("class_name"),
        "class_name",
    )
    return fill_missing_groups(
        auc_df, ["positive_count", "negative_count"], class_name=class_names
    )


def _with_class_scores(class_counts: DataFrame) -> DataFrame:
    true_count, predicted_count, correct_count = map(F.col, _CLASS_COUNTS)
    return class_counts.withColumns(
        {
            "precision_score": ratio_or_zero(correct_count, predicted_count),
            "recall_score": ratio_or_zero(correct_count, true_count),
            "f1_score": ratio_or_zero(2 * correct_count, true_count + predicted_count),
        }
    )


def _weighted_scores() -> list[Column]:
    return [
        ratio_or_zero(
            F.sum(F.col("true_count") * F.col(name)), F.sum("true_count")
        ).alias(name)
        for name in SCORES
    ]


def _accuracy() -> Column:
    return ratio_or_zero(F.sum("correct_count"), F.sum("true_count")).alias("accuracy")


def class_metrics(
    df: DataFrame, label_col: str, prediction_col: str, class_names: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1 per class, plus an ``overall`` row with support-weighted scores.

    Only the overall row has an ``accuracy``. Undefined ratios are reported as 0.
    """
    confusion = df.groupBy(
        F.col(label_col).alias("truth"), F.col(prediction_col).alias("prediction")
    ).count()
    counts = (
        confusion.withColumn("class_name", F.explode(F.lit(list(class_names))))
        .groupBy("class_name")
        .agg(
            F.expr("sum(count) FILTER (WHERE truth = class_name) AS true_count"),
            F.expr(
                "sum(count) FILTER (WHERE prediction = class_name) AS predicted_count"
            ),
            F.expr(
                "sum(count) FILTER (WHERE truth = class_name AND prediction = class_name) AS correct_count"
            ),
        )
    )
    class_scores = _with_class_scores(
        fill_missing_groups(counts, _CLASS_COUNTS, class_name=class_names)
    )
    # Weighting leaves the per-class rows unchanged: a class with zero support scores 0 either way.
    report = class_scores.rollup("class_name").agg(
        *(F.sum(name).alias(name) for name in _CLASS_COUNTS),
        *_weighted_scores(),
        _accuracy(),
    )
    accuracy = F.when(F.col("class_name").isNull(), F.col("accuracy"))
    return report.withColumn("accuracy", accuracy).fillna(
        OVERALL, subset=["class_name"]
    )


def confusion_report(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    class_names: Sequence[str],
    *keys: str,
) -> DataFrame:
    """Compute ``test_count``, the row-major ``confusion`` matrix, ``accuracy`` and weighted scores per group.

    Precision, recall and F1 are support-weighted averages of the per-class values, which are 0 where undefined.
    """
    num_classes = len(class_names)
    cell = encode_label(F.col(label_col), class_names) * num_classes + encode_label(
        F.col(prediction_col), class_names
    )
    # Each group has at most num_classes * num_classes cells, so collect_list is safe.
    matrices = (
        df.groupBy(*keys, cell.alias("cell"))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("test_count"),
            F.expr("map_from_entries(collect_list((cell, count))) AS cells"),
        )
        .withColumn(
            "confusion",
            F.expr(
                f"transform(sequence(0, {num_classes * num_classes - 1}), i -> coalesce(cells[i], 0L))"
            ),
        )
    )
    class_counts = matrices.withColumn(
        "k", F.explode(F.lit(list(range(num_classes))))
    ).selectExpr(
        "*",
        f"aggregate(slice(confusion, k * {num_classes} + 1, {num_classes}), 0L, (sum, n) -> sum + n) AS true_count",
        f"aggregate(filter(confusion, (n, i) -> i % {num_classes} = k), 0L, (sum, n) -> sum + n) AS predicted_count",
        f"confusion[k * {num_classes} + k] AS correct_count",
    )
    return (
        _with_class_scores(class_counts)
        .groupBy(*keys, "test_count", "confusion")
        .agg(_accuracy(), *_weighted_scores())
    )
