"""Risk model jobs that estimate the probability of each diagnosis from age and sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.operators import risk
from eyescreen.operators.encoding import fit_category_order
from eyescreen.plans.cohort import patient_table, typed_exams


def risk_model_features(
    spark: SparkSession, data_dir: str, sex_order: DataFrame | None = None
) -> DataFrame:
    """Build the risk model features (age and frequency-indexed sex) for each exam row with a non-null age.

    To encode new rows consistently with the training data, pass the ``sex_order`` from ``fit_category_order``.
    """
    exams = typed_exams(spark, data_dir)
    features = risk.risk_features(
        exams, fit_category_order(exams, "sex") if sex_order is None else sex_order
    )
    return features.select("exam_id", "age", "sex", "sex_index", "features")


def risk_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the eight risk models and report their coefficients and ranking performance on the training data."""
    return risk.RiskModels.fit(typed_exams(spark, data_dir)).report()


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each diagnosis for every exam row."""
    exams = typed_exams(spark, data_dir)
    return risk.RiskModels.fit(exams).score(exams)


def risk_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk models on unseen patients using five-fold cross-validation."""
    return risk.cross_validate(typed_exams(spark, data_dir))


def risk_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age and sex odds ratios for each diagnosis, with confidence intervals."""
    return risk.odds_ratios(patient_table(spark, data_dir))


def age_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of age alone for each diagnosis, as a baseline for the risk models."""
    return risk.score_auc(typed_exams(spark, data_dir), "age")
