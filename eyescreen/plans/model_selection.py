"""Feature and model selection: correlations, feature importances, hyperparameter tuning and classifier comparison."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS
from eyescreen.models.training import (
    KINDS,
    LOGISTIC_REGRESSION,
    Classifier,
    TrainingSet,
)
from eyescreen.operators.associations import feature_correlations
from eyescreen.operators.metrics import confusion_report
from eyescreen.operators.text import TextModel
from eyescreen.plans.training import (
    HISTOGRAMS,
    histogram_examples,
    histogram_training_set,
)
from eyescreen.runtime import parallel_map, local_frame, materialize, scratch_path
from eyescreen.sources.inputs import read_table
from eyescreen.sources.tables import Table

PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 3
# Penalties can be compared only between models that have converged.
_CONVERGENCE_PARAMS = {"maxIter": 200, "tol": 1e-5}
# The L1 term prevents features that only fit noise from receiving weight.
_ELASTIC_NET_PARAMS = {"elasticNetParam": 0.3}


def image_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each colour and texture feature and each diagnosis over the labelled photos."""
    examples = histogram_examples(spark, data_dir)
    correlations = feature_correlations(
        examples, F.concat(*HISTOGRAMS), sum(HISTOGRAMS.values())
    )
    return correlations.withColumnRenamed("pair_count", "photo_count")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the colour, texture, age and sex features by importance for each classifier type."""
    training_set = histogram_training_set(histogram_examples(spark, data_dir))

    def rank_features(kind: str) -> list[tuple]:
        classifier = training_set.fit(
            kind, **(_ELASTIC_NET_PARAMS if kind == LOGISTIC_REGRESSION else {})
        )
        importances = dict(
            zip(
                training_set.layout.names,
                training_set.importances(classifier),
                strict=True,
            )
        )
        sorted_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        return [
            (kind, feature, importances[feature], rank)
            for rank, feature in enumerate(sorted_features, start=1)
        ]

    rankings = parallel_map(
        spark, rank_features, KINDS if len(training_set.label_counts) > 1 else ()
    )
    schema = "model_kind string, feature string, importance double, importance_rank int"
    return local_frame(spark, [row for ranking in rankings for row in ranking], schema)


def _fit_with_penalty(training_set: TrainingSet, penalty: float) -> Classifier:
    return training_set.fit(
        LOGISTIC_REGRESSION, regParam=penalty, **_CONVERGENCE_PARAMS
    )


def _fold_accuracies(
    df: DataFrame, sizes: dict[int, int]
) -> dict[tuple[float, int], Fraction]:
    """Compute the out-of-fold accuracy for each (penalty, fold) pair. Fractions keep ties exact."""
    spark = df.sparkSession
    training_sets = {
        fold: TrainingSet.of(df.filter(F.col("fold") != fold), LETTERS, HISTOGRAMS)
        for fold in sizes
    }

    def evaluate_trial(trial: tuple[float, int]) -> Fraction:
        penalty, fold = trial
        scored = _fit_with_penalty(training_sets[fold], penalty).predict(
            df.filter(F.col("fold") == fold)
        )
        return Fraction(
            scored.select(
                F.count_if(F.col("predicted_label") == F.col("label"))
            ).first()[0],
            sizes[fold],
        )

    trials = list(product(PENALTIES, sorted(sizes)))
    return dict(zip(trials, parallel_map(spark, evaluate_trial, trials), strict=True))


def tune_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the logistic regression penalty by cross-validation, then refit with the best value and save the model.

    Folds are grouped by patient to prevent leakage between a patient's two eyes. Ties go to the larger penalty.
    """
    schema = "penalty double, fold int, test_count bigint, accuracy double, mean_accuracy double, is_best boolean"
    examples = histogram_examples(spark, data_dir)
    train_examples = examples.filter("NOT held_out").withColumn(
        "fold", F.pmod("patient_id", F.lit(FOLDS))
    )
    fold_sizes = dict(train_examples.groupBy("fold").count().collect())
    if len(fold_sizes) < FOLDS:
        return local_frame(spark, [], schema)

    accuracies = _fold_accuracies(train_examples, fold_sizes)
    mean_accuracies = {
        penalty: sum(accuracies[penalty, fold] for fold in fold_sizes) / FOLDS
        for penalty in PENALTIES
    }
    best_penalty = max(
        PENALTIES, key=lambda penalty: (mean_accuracies[penalty], penalty)
    )
    best_model = _fit_with_penalty(
        TrainingSet.of(train_examples, LETTERS, HISTOGRAMS), best_penalty
    )
    best_model.save(spark, output or scratch_path(spark, "classifier"))
    report = [
        (
            penalty,
            fold,
            fold_sizes[fold],
            float(accuracy),
            float(mean_accuracies[penalty]),
            penalty == best_penalty,
        )
        for (penalty, fold), accuracy in accuracies.items()
    ]
    return local_frame(spark, report, schema)


def compare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each classifier type with and without diagnostic text on held-out patients and save the report.

    The text usually names the disease, so gains from it reflect label leakage, not information missing from the photos.
    """
    text_model = TextModel(read_table(spark, data_dir, "word_vectors"))
    examples = materialize(
        text_model.embed(histogram_examples(spark, data_dir), "keywords")
    )
    test_examples = examples.filter("held_out")
    training_sets = {
        False: histogram_training_set(examples),
        True: histogram_training_set(examples, text_vector=text_model.width),
    }

    def fit_and_predict(model_config: tuple[str, bool]) -> DataFrame:
        kind, with_text = model_config
        scored = (
            training_sets[with_text]
            .fit(kind)
            .predict(test_examples)
            .select("train_count", "label", "predicted_label")
        )
        # Materialize separately so each model is serialized only with its own tasks, not those of all six models.
        return materialize(scored).withColumns(
            {"model_kind": F.lit(kind), "with_text": F.lit(with_text)}
        )

    scored = reduce(
        DataFrame.unionByName,
        parallel_map(spark, fit_and_predict, product(KINDS, training_sets)),
    )
    report = confusion_report(
        scored,
        "label",
        "predicted_label",
        LETTERS,
        "model_kind",
        "with_text",
        "train_count",
    )
    return Table(spark, output or scratch_path(spark, "model-comparison")).replace(
        report
    )
