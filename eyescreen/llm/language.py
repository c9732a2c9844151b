"""Language identification with interpolated Kneser-Ney models of character 4-grams.

Spark counts the 4-grams in all labelled texts and builds one model per language. Each text is assigned the language
with the lowest cross-entropy in bits per character. Confidence scores and rejection thresholds are calibrated on a 10%
holdout of the labelled texts, scored by models trained without it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eyescreen.llm.columns import (
    Fields,
    summarize_texts,
    unique_column_name,
    sanitized_text,
)
from eyescreen.llm.kneser_ney import BroadcastModels, TableModels, hash_ngrams
from eyescreen.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_TEMPERATURES = 2.0 ** np.arange(-3, 6)
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the cross-entropy thresholds above which a prediction is rejected."""

    models: BroadcastModels | TableModels
    limits: dict[str, float] = field(default_factory=dict)
    temperature: float = 1.0


def _count_ngrams(batch: pa.RecordBatch) -> Fields:
    parts = []
    for group in (
        pa.table(batch).group_by(["lang", "calibrates"]).aggregate([]).to_pylist()
    ):
        in_group = pc.and_(
            pc.equal(batch["lang"], group["lang"]),
            pc.equal(batch["calibrates"], group["calibrates"]),
        )
        ngrams, counts = np.unique(
            hash_ngrams(batch["text"].filter(in_group))[0], return_counts=True
        )
        labels = {name: pa.repeat(value, len(ngrams)) for name, value in group.items()}
        parts.append(
            pa.record_batch({**labels, "gram": ngrams.view(np.int64), "n": counts})
        )
    return {
        name: pa.concat_arrays([part[name] for part in parts])
        for name in parts[0].schema.names
    }


def _models(
    counts_df: DataFrame, count_col: str, max_broadcast_ngrams: int
) -> BroadcastModels | TableModels:
    counts_df = counts_df.select("lang", "gram", F.col(count_col).alias("n")).filter(
        "n > 0"
    )
    model_sizes = dict(counts_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(model_sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values; it should name languages."
        )
    if sum(model_sizes.values()) <= max_broadcast_ngrams:
        return BroadcastModels(counts_df, sorted(model_sizes))
    return TableModels(counts_df, sorted(model_sizes), max_broadcast_ngrams)


def _with_min_cross_entropy(
    docs: DataFrame, models: BroadcastModels | TableModels, cost_col: str
) -> DataFrame:
    """Add each text's costs as ``cost_col`` and its minimum ``cross_entropy`` (null if no letters or no languages)."""
    cost = F.col(cost_col)
    return models.with_costs(docs, cost_col).withColumn(
        "cross_entropy", F.try_divide(F.array_min(cost.bits), cost.symbols)
    )


def _log_odds(cost: Column, bits: Column, temperature: float) -> Column:
    """Return the log odds of a language costing ``bits`` versus the best one. Margins count more in longer texts."""
    return (
        (F.col("cross_entropy") - bits / cost.symbols)
        * F.sqrt(cost.symbols)
        / temperature
    )


def _total_odds(cost: Column, temperature: float) -> Column:
    return F.aggregate(
        cost.bits,
        F.lit(0.0),
        lambda acc, bits: acc + F.exp(_log_odds(cost, bits, temperature)),
    )


def _evaluate_holdout(
    holdout_df: DataFrame, models: BroadcastModels | TableModels, rejection_rate: float
) -> list[Row]:
    """Return the rejection threshold (``limit``) and per-temperature log ``losses`` per ``lang`` with enough texts."""
    if not models.languages:
        return []
    cost = F.col("cost")
    label_bits = F.element_at(
        cost.bits, F.array_position(F.lit(models.languages), F.col("lang")).cast("int")
    )
    losses = (
        F.sum(F.log(_total_odds(cost, t)) - _log_odds(cost, label_bits, t))
        for t in _TEMPERATURES.tolist()
    )
    return (
        _with_min_cross_entropy(
            holdout_df.filter(F.col("lang").isin(models.languages)), models, "cost"
        )
        .filter(cost.symbols > 0)
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            F.percentile_approx(label_bits / cost.symbols, 1 - rejection_rate).alias(
                "limit"
            ),
            F.array(*losses).alias("losses"),
        )
        .filter(F.col("texts") >= _MIN_CALIBRATION_TEXTS)
        .collect()
    )


def train_language_models(
    docs: DataFrame, max_broadcast_ngrams: int = 2_000_000, rejection_rate: float = 0.01
) -> LanguageModels:
    """Train a model for each non-null ``lang`` on all of its texts that contain a letter, including duplicate rows.

    ``max_broadcast_ngrams`` caps the 4-grams collected and broadcast across all languages. It does not affect results:
    the rest are looked up with a join. Each threshold is set to reject a ``rejection_rate`` fraction of the language's
    own holdout texts. A language with too few holdout texts has no threshold and rejects nothing.
    """
    is_holdout = (F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias(
        "calibrates"
    )
    valid_df = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled_df = valid_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text"), is_holdout
    )
    counts_df = materialize(
        summarize_texts(
            labelled_df,
            _count_ngrams,
            "lang string, calibrates boolean, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("calibrates"), 0).otherwise(F.col("n"))).alias(
                "n_trial"
            ),
        )
    )
    metrics = _evaluate_holdout(
        labelled_df.filter("calibrates"),
        _models(counts_df, "n_trial", max_broadcast_ngrams),
        rejection_rate,
    )
    models = _models(counts_df, "n", max_broadcast_ngrams)
    if not metrics:
        return LanguageModels(models)
    # Break ties with the highest temperature, which gives the most conservative confidence scores.
    losses = np.sum([row.losses for row in metrics], axis=0).round(3)
    temperature = float(_TEMPERATURES[losses == losses.min()][-1])
    return LanguageModels(models, {row.lang: row.limit for row in metrics}, temperature)


def with_language(docs: DataFrame, classifier: LanguageModels) -> DataFrame:
    """Predict one language per document, using only its ``text``.

    Adds ``lang_pred``, the language with the lowest ``cross_entropy`` in bits per character, with ties broken by name;
    ``score``, its calibrated confidence from 0 to 1; and ``rejected``, true if the cross-entropy exceeds that
    language's threshold. If the text is null, empty or has no letters, or no language was trained, the prediction is
    ``und`` and rejected, with score 0 and a null cross-entropy. Duplicate rows get the same prediction.
    """
    cost_col = unique_column_name(docs, "cost")
    languages = [*classifier.models.languages, UNDETERMINED]
    cost = F.col(cost_col)
    is_scored = F.isnotnull("cross_entropy")
    best = F.when(
        is_scored, F.array_position(cost.bits, F.array_min(cost.bits)).cast("int")
    ).otherwise(len(languages))
    threshold = F.element_at(
        F.lit([classifier.limits.get(lang, math.inf) for lang in languages]), best
    )
    prediction_cols = {
        "lang_pred": F.element_at(F.lit(languages), best),
        "score": F.when(
            is_scored, 1 / _total_odds(cost, classifier.temperature)
        ).otherwise(0.0),
        "rejected": ~is_scored | (F.col("cross_entropy") > threshold),
    }
    scored_df = _with_min_cross_entropy(
        docs.drop("cross_entropy", *prediction_cols), classifier.models, cost_col
    )
    return scored_df.withColumns(prediction_cols).drop(cost_col)
