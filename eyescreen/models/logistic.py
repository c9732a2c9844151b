"""Batched fitting of many small, unpenalised logistic regressions.

MLlib fits one model per call, so 40 models would need 40 series of jobs over the same rows. Here a single aggregation
computes each Newton step for all models and also yields the information matrix needed for confidence intervals.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_MAX_STEPS = 100
# A model has converged when a further step would lower its mean log loss by less than this.
_TOLERANCE = 1e-14


def _lookup_model_vector(vectors: Mapping[str, np.ndarray], model: Column) -> Column:
    """Look up a model's vector. All vectors share one literal so new values don't make Spark compile new code."""
    vectors_json = json.dumps(
        {name: vector.tolist() for name, vector in vectors.items()}
    )
    return F.try_element_at(
        F.from_json(F.lit(vectors_json), "map<string, array<double>>"), model
    )


def _margin(coefficients: Column, features: Sequence[str]) -> Column:
    return sum(
        (coefficients[i] * F.col(name) for i, name in enumerate(features, start=1)),
        coefficients[0],
    )


def summed_log_loss(margin: str) -> Column:
    """Build an overflow-safe aggregate of the total log loss, weighted by ``positives`` and ``negatives``."""
    return F.expr(
        f"""sum((positives + negatives) * log1p(exp(-abs({margin})))
                + positives * greatest(-{margin}, 0d) + negatives * greatest({margin}, 0d))"""
    )


@dataclass(frozen=True)
class LogisticModels:
    """Fitted models keyed by name. The intercept comes first in every vector; unknown model names yield null."""

    features: tuple[str, ...]
    weights: dict[str, np.ndarray]
    errors: dict[str, np.ndarray]

    def coefficients(self, model: Column) -> Column:
        return _lookup_model_vector(self.weights, model)

    def standard_errors(self, model: Column) -> Column:
        return _lookup_model_vector(self.errors, model)

    def margin(self, model: Column) -> Column:
        """Return the log odds of a positive outcome."""
        return _margin(self.coefficients(model), self.features)

    def probability(self, model: Column) -> Column:
        return 1 / (1 + F.exp(-self.margin(model)))


def _build_evaluator(
    counts: DataFrame, features: Sequence[str]
) -> Callable[[Mapping[str, np.ndarray]], list[Row]]:
    """Build a function that maps per-model coefficients to each model's loss, gradient and information matrix."""
    terms = ["1d", *(f"double(`{name}`)" for name in features)]
    residual = "positives / (1 + exp(z)) - negatives / (1 + exp(-z))"
    weight = "(positives + negatives) / (2 + 2 * cosh(z))"
    gradient = ", ".join(f"sum(residual * {term})" for term in terms)
    information = ", ".join(
        f"sum(weight * {min(a, b)} * {max(a, b)})" for a in terms for b in terms
    )
    aggs = [
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        summed_log_loss("z").alias("loss"),
        F.expr(f"array({gradient}) AS gradient"),
        F.expr(f"array({information}) AS information"),
    ]
    model = F.col("model")
    margin = " + ".join(f"point[{i}] * {term}" for i, term in enumerate(terms))
    valid_df = counts.select("model", "positives", "negatives", *features).dropna()

    def evaluate(coefs: Mapping[str, np.ndarray]) -> list[Row]:
        scored_df = valid_df.withColumn(
            "point", _lookup_model_vector(coefs, model)
        ).selectExpr("*", f"{margin} AS z")
        totals = (
            scored_df.selectExpr("*", f"{residual} AS residual", f"{weight} AS weight")
            .groupBy(model)
            .agg(*aggs)
        )
        return [
            row
            for row in totals.collect()
            if row.model in coefs and row.positives and row.negatives
        ]

    return evaluate


def _pseudo_inverse(information: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse, which tolerates constant features, rescaling so that feature units don't matter."""
    scale = np.sqrt(np.diag(information))
    scale[scale == 0] = 1
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(information / scale_matrix, 1e-13, hermitian=True) / scale_matrix
    )


def fit_logistic_models(
    counts: DataFrame, names: Sequence[str], features: Sequence[str]
) -> LogisticModels:
    """Fit a maximum-likelihood model with an intercept for each of ``names``.

    Each row of ``counts`` holds a ``model`` name and the number of ``positives`` and ``negatives`` sharing the same
    feature values. ``counts`` is scanned once per iteration, so it should be materialized. Models with no positives or
    no negatives are omitted.
    """
    n_coefs = len(features) + 1
    evaluate = _build_evaluator(counts, features)
    candidates = {name: np.zeros(n_coefs) for name in names}
    best_coefs, best_loss, std_errors = {}, {}, {}
    for _ in range(_MAX_STEPS):
        coefs, candidates = candidates, {}
        for row in evaluate(coefs):
            name = row.model
            if row.loss > best_loss.get(name, math.inf) * (1 + 1e-12):
                candidates[name] = (coefs[name] + best_coefs[name]) / 2
                continue
            cov = _pseudo_inverse(np.reshape(row.information, (n_coefs, n_coefs)))
            step = cov @ row.gradient
            best_coefs[name], best_loss[name], std_errors[name] = (
                coefs[name],
                row.loss,
                np.sqrt(np.abs(np.diag(cov))),
            )
            if step @ row.gradient > _TOLERANCE * (row.positives + row.negatives):
                candidates[name] = coefs[name] + step
            else:
                best_coefs[name] = coefs[name] + step
        if not candidates:
            break
    else:
        warnings.warn(
            f"Not converged after {_MAX_STEPS} steps: {', '.join(sorted(candidates))}.",
            stacklevel=2,
        )
    return LogisticModels(tuple(features), best_coefs, std_errors)
