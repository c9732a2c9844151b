"""Logistic regression models for the risk of each diagnosis given age and sex.

The models cannot distinguish rows with the same age and sex, so the exams are aggregated into counts per age and sex
in a single scan. All fitting and evaluation runs on those counts and gives the same results as on the original rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS
from eyescreen.functions.demographics import SEXES, is_plausible_age
from eyescreen.models.logistic import (
    LogisticModels,
    fit_logistic_models,
    summed_log_loss,
)
from eyescreen.operators.cohort import flag_counts
from eyescreen.operators.encoding import fit_category_order, with_category_index
from eyescreen.operators.metrics import roc_auc_from_counts
from eyescreen.operators.reports import fill_missing_groups
from eyescreen.runtime import materialize

FEATURES = ("age", "sex_index")
# A diagnosis is predicted when its risk exceeds this threshold.
THRESHOLD = 0.5
# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def risk_features(exams: DataFrame, sex_order: DataFrame) -> DataFrame:
    """Add ``sex_index`` and the feature vector ``[age, sex_index]`` to typed exams, dropping rows with a null age."""
    indexed_df = with_category_index(exams.filter("age IS NOT NULL"), sex_order, "sex")
    return indexed_df.withColumn("features", F.array(*FEATURES).cast("array<double>"))


def _indexed_counts(exams: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Return flag counts per age, sex and ``keys`` with ``sex_index``, and the sex category order fitted on all rows."""
    counts = materialize(flag_counts(exams, "age", "sex", *keys))
    sex_order = fit_category_order(counts, "sex", F.col("row_count"))
    return materialize(with_category_index(counts, sex_order, "sex")), sex_order


@dataclass(frozen=True)
class RiskModels:
    """One fitted model per diagnosis, with the sex category order and the counts used for training."""

    models: LogisticModels
    sex_order: DataFrame
    counts: DataFrame

    @classmethod
    def fit(cls, exams: DataFrame) -> RiskModels:
        """Fit on all typed exam rows that have an age and a flag of 0 or 1."""
        counts, sex_order = _indexed_counts(exams)
        models = fit_logistic_models(
            counts.withColumn("model", F.col("diagnosis")), LETTERS, FEATURES
        )
        return cls(models, sex_order, counts)

    def report(self) -> DataFrame:
        """Return the used and dropped row counts, coefficients and training AUC for each diagnosis."""
        diagnosis = F.col("diagnosis")
        row_counts = self.counts.groupBy("diagnosis").agg(
            F.expr("sum(if(age IS NULL, 0, positives + negatives)) AS rows_used"),
            F.expr("sum(row_count) AS row_count"),
        )
        auc_df = roc_auc_from_counts(
            self.counts, self.models.margin(diagnosis), "diagnosis"
        )
        report = fill_missing_groups(
            row_counts.join(auc_df, "diagnosis", "left"),
            ["rows_used", "row_count"],
            diagnosis=LETTERS,
        )
        coefficients = self.models.coefficients(diagnosis)
        return report.select(
            "diagnosis",
            "rows_used",
            (F.col("row_count") - F.col("rows_used")).alias("rows_dropped"),
            *(
                coefficients[i].alias(name)
                for i, name in enumerate(["intercept", "coef_age", "coef_sex"])
            ),
            "auc",
        )

    def score(self, exams: DataFrame) -> DataFrame:
        """Return the risk of each diagnosis and the ``predicted`` letters for each typed exam row that has an age."""
        columns = {letter: f"risk_{letter.lower()}" for letter in LETTERS}
        risks = [
            self.models.probability(F.lit(letter)).alias(name)
            for letter, name in columns.items()
        ]
        predicted = F.concat_ws(
            "",
            *(
                F.when(F.col(name) > THRESHOLD, letter)
                for letter, name in columns.items()
            ),
        )
        return (
            risk_features(exams, self.sex_order)
            .select("exam_id", *risks)
            .withColumn("predicted", predicted)
        )


def score_auc(exams: DataFrame, score_column: str) -> DataFrame:
    """Compute the exact AUC per diagnosis for a numeric column of the typed exams, regardless of its cardinality."""
    auc_df = roc_auc_from_counts(
        flag_counts(exams, score_column), score_column, "diagnosis"
    )
    return fill_missing_groups(
        auc_df, ["positive_count", "negative_count"], diagnosis=LETTERS
    )


def cross_validate(exams: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation grouped by patient, returning the test log loss and AUC per diagnosis and fold."""
    counts, _ = _indexed_counts(
        exams.withColumn("own_fold", F.pmod("patient_id", F.lit(num_folds))), "own_fold"
    )
    splits_df = (
        counts.filter("age IS NOT NULL AND own_fold IS NOT NULL")
        .withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
        .withColumns(
            {
                "model": F.concat_ws("-", "diagnosis", "fold"),
                "is_test": F.col("fold") == F.col("own_fold"),
            }
        )
    )
    model_names = [
        f"{letter}-{fold}" for letter in LETTERS for fold in range(num_folds)
    ]
    models = fit_logistic_models(splits_df.filter("NOT is_test"), model_names, FEATURES)
    scored_df = splits_df.withColumn(
        "margin", F.when(F.col("is_test"), models.margin(F.col("model")))
    )
    losses = scored_df.groupBy("diagnosis", "fold").agg(
        F.expr("sum(positives + negatives) FILTER (WHERE NOT is_test) AS train_count"),
        F.expr("sum(positives + negatives) FILTER (WHERE is_test) AS test_count"),
        summed_log_loss("margin").alias("loss"),
    )
    metrics = losses.join(
        roc_auc_from_counts(scored_df, "margin", "diagnosis", "fold"),
        ["diagnosis", "fold"],
        "left",
    )
    report = fill_missing_groups(
        metrics, ["train_count", "test_count"], diagnosis=LETTERS, fold=range(num_folds)
    )
    log_loss = F.when(
        F.col("auc").isNotNull(), F.try_divide("loss", "test_count")
    ).alias("log_loss")
    return report.select(
        "diagnosis", "fold", "train_count", "test_count", log_loss, "auc"
    )


def odds_ratios(patients: DataFrame) -> DataFrame:
    """Compute odds ratios per diagnosis for a ten-year age increase and for female sex, each adjusted for the other.

    Only patients with a plausible age and a valid sex are included. Confidence intervals are 95% Wald intervals.
    """
    terms = {
        "age_decade": F.col("age") / 10,
        "female": (F.col("sex") == "Female").cast("int"),
    }
    valid_df = patients.filter(is_plausible_age() & F.col("sex").isin(*SEXES))
    counts = materialize(
        flag_counts(valid_df, "age", "sex").withColumns(
            {**terms, "model": F.col("diagnosis")}
        )
    )
    models = fit_logistic_models(counts, LETTERS, list(terms))
    patient_counts = counts.groupBy("diagnosis").agg(
        F.expr("sum(positives + negatives) AS patient_count")
    )
    terms_df = fill_missing_groups(
        patient_counts, ["patient_count"], diagnosis=LETTERS
    ).select("*", F.posexplode(F.lit(list(terms))).alias("term_no", "term"))
    estimate = F.get(models.coefficients(F.col("diagnosis")), F.col("term_no") + 1)
    half_width = _Z_95 * F.get(
        models.standard_errors(F.col("diagnosis")), F.col("term_no") + 1
    )
    return terms_df.select(
        "diagnosis",
        "term",
        "patient_count",
        F.exp(estimate).alias("odds_ratio"),
        F.exp(estimate - half_width).alias("ci_low"),
        F.exp(estimate + half_width).alias("ci_high"),
    )
