"""Mix sources to target weights using capped water-filling.

The sampling plan has one row per source and is built from aggregates only. Documents are joined to it by source and
get their repeat counts from a seeded hash, so no source is ever collected into one task and reruns are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.llm.columns import unique_column_name, sanitized_text
from eyescreen.llm.texts import WORD_PATTERN
from eyescreen.operators.joins import join_lookup
from eyescreen.operators.ordering import with_row_number
from eyescreen.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Sampling hashes have 63 bits. Dropping this many leaves 4,096 buckets (slots); only one per source needs sorting.
_SLOT_BITS = 51


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _word_count() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))
    weight_array = F.lit([float(weight) for weight in weights])
    indexed = with_row_number(sources, "place", F.asc_nulls_last("source"), start=0)
    return indexed.withColumn(
        "weight", F.get(weight_array, F.col("place") % len(weights))
    ).drop("place")


def water_fill(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, computed from its ``source_size`` and ``weight``.

    A budget of ``budget_ratio`` times the total size is allocated by weight. Sources that would exceed ``max_epochs``
    times their size are capped, and the remainder is redistributed until none exceeds its cap. If the budget cannot be
    met, all sources are capped.
    """
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level > capacity
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(
            level, (budget_ratio * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _cumulative_word_counts(hashed_docs: DataFrame, order_col: str) -> DataFrame:
    """Sum ``words`` by source and ``order_col``, and add the exclusive running total per source as ``before``."""
    totals = hashed_docs.groupBy("key", order_col).agg(F.sum("size").alias("words"))
    return totals.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("key").orderBy(order_col))
        - F.col("words"),
    )


def _sampling_cutoffs(hashed_docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's hash cutoff, ``last_draw``, at which the cumulative word count is closest to ``wanted``."""
    hashed_docs = hashed_docs.withColumn("slot", F.shiftright("draw", _SLOT_BITS))
    words_needed = F.col("wanted") - F.col("before")
    boundary_slots = materialize(
        _cumulative_word_counts(hashed_docs, "slot")
        .join(remainders, "key")
        .filter((words_needed > 0) & (words_needed <= F.col("words")))
        .select("key", F.col("slot").alias("last_slot"), words_needed.alias("wanted"))
    )
    boundary_docs = join_lookup(hashed_docs, boundary_slots, "key", "inner").filter(
        F.col("slot") == F.col("last_slot")
    )
    max_sampled_hash = F.max(F.when(words_needed >= F.col("words") / 2, F.col("draw")))
    return (
        _cumulative_word_counts(boundary_docs, "draw")
        .join(boundary_slots, "key")
        .groupBy("key")
        .agg(
            F.coalesce(
                max_sampled_hash, F.shiftleft(F.max("last_slot"), _SLOT_BITS) - 1
            ).alias("last_draw")
        )
    )


def with_repeat_counts(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix, based on its ``doc_id``, ``source`` and ``text``.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence assigned round-robin to
    the sources in code point order, nulls last. The word budget is ``budget_ratio`` times the corpus word count. Each
    document appears once per full epoch of its source, and a seeded sample appears once more to bring the source within
    half a document of its target.

    Adds ``size`` (in words), ``source_size``, the source's ``target``, ``repeats`` and ``taken`` (``repeats * size``).
    A null source is treated as its own source, and a row with a null id is sampled by its text. Documents without words
    are never sampled, and long documents are never truncated. Duplicate rows each count and share one sampling hash.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, budget_ratio, max_epochs)
    ):
        raise ValueError(
            "Give at least one weight; weights, share and max_epochs must be finite and not negative."
        )
    hashed_docs = materialize(
        docs.select(
            _source_key().alias("key"),
            _word_count().alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    sources = (
        hashed_docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.when(F.col("key") != "", F.substr("key", F.lit(2))))
    )
    targets = water_fill(
        _with_weights(sources, weights), budget_ratio, float(max_epochs)
    )
    targets = targets.withColumn(
        "epochs", F.floor(F.try_divide("target", "source_size"))
    )
    remainders = targets.select(
        "key",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("wanted"),
    )
    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    plans = targets.join(
        _sampling_cutoffs(hashed_docs, remainders), "key", "left"
    ).select(
        F.col("key").alias(key_col),
        F.struct("source_size", "target", "epochs", "last_draw").alias(plan_col),
    )
    extra_repeat = F.when(
        _sampling_hash(seed) <= F.col(plan_col).last_draw, 1
    ).otherwise(0)
    keyed_docs = docs.drop(
        "size", "source_size", "target", "repeats", "taken"
    ).withColumn(key_col, _source_key())
    return (
        join_lookup(keyed_docs, materialize(plans), key_col)
        .withColumns(
            {
                "size": _word_count(),
                "source_size": F.col(plan_col).source_size,
                "target": F.col(plan_col).target,
            }
        )
        .withColumn(
            "repeats",
            F.when(
                F.col("text").rlike(WORD_PATTERN), F.col(plan_col).epochs + extra_repeat
            ).otherwise(0),
        )
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .drop(key_col, plan_col)
    )


def repeated(docs: DataFrame) -> DataFrame:
    """Build the mix by replicating each row from :func:`with_repeat_counts` ``repeats`` times."""
    copy_col = unique_column_name(docs, "copy")
    return docs.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    ).drop(copy_col)
