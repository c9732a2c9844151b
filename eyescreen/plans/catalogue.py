"""The catalogue backing a search site: metadata, predicted class and features for each labelled eye."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.functions.vectors import zeros
from eyescreen.models.serving import IMAGE, ServingModels
from eyescreen.operators import cases, inference
from eyescreen.operators.encoding import with_demographic_features
from eyescreen.operators.photos import extract_selected_photo_features
from eyescreen.operators.text import TextModel
from eyescreen.plans.photos import saved_models
from eyescreen.runtime import materialize, scratch_path
from eyescreen.sources.inputs import read_table
from eyescreen.sources.summary_stores import FolderStore, SummaryStore

_METADATA_COLUMNS = (
    "file_name",
    "patient_id",
    "image_id",
    "eye",
    "age",
    "sex",
    "keywords",
    "label",
)
# Some databases cannot compare long text, and others compare it case-insensitively. Store a checksum of each
# searchable column for predicate pushdown, and do the exact comparison in Spark.
_SEARCHABLE_COLUMNS = ("sex", "label", "predicted_class")


def build_catalogue_rows(
    exams: DataFrame, archive: DataFrame, models: ServingModels, word_vectors: DataFrame
) -> DataFrame:
    """Build one catalogue row per labelled eye.

    ``features`` concatenates the image, text and demographic vectors. Missing text embeddings are filled with zeros.
    """
    classifier = models.classifiers[IMAGE]
    text_model = TextModel(word_vectors)
    eyes = text_model.embed(
        cases.labelled_eyes(exams, cases.latest_files(archive)), "keywords"
    )
    scored = extract_selected_photo_features(
        archive, eyes, inference.features_and_probabilities(models.features, classifier)
    )
    features = F.concat(
        "features",
        F.coalesce("text_vector", zeros(text_model.width)),
        "demographic_features",
    )
    return with_demographic_features(
        inference.with_class(scored, classifier.class_names)
    ).select(
        *_METADATA_COLUMNS,
        F.col("class_name").alias("predicted_class"),
        inference.confidence(),
        features.alias("features"),
    )


class EyeCatalogue:
    """Stores and queries the output of :func:`build_catalogue_rows` in any summary store.

    Features are serialized as JSON if the store does not support array columns.
    """

    def __init__(self, store: SummaryStore, name: str = "eye_catalogue"):
        self._store = store
        self._name = name

    def replace(self, eyes: DataFrame) -> DataFrame:
        """Overwrite the catalogue with ``eyes`` and read it back."""
        df = eyes.withColumns(
            {f"{name}_crc": F.crc32(name) for name in _SEARCHABLE_COLUMNS}
        )
        if not self._store.has_list_columns:
            # Connection limits restrict database writes to a few tasks. Materialize first so that feature extraction
            # uses the whole cluster.
            df = materialize(df).withColumn("features", F.to_json("features"))
        self._store.replace(self._name, df)
        return self.find()

    def find(
        self,
        *,
        min_age: int | None = None,
        max_age: int | None = None,
        sex: str | None = None,
        label: str | None = None,
        predicted_class: str | None = None,
    ) -> DataFrame:
        """Return the catalogue rows matching all given filters, which are pushed down to the store."""
        df = self._store.read(self._name)
        if min_age is not None:
            df = df.filter(F.col("age") >= min_age)
        if max_age is not None:
            df = df.filter(F.col("age") <= max_age)
        for name, value in zip(
            _SEARCHABLE_COLUMNS, (sex, label, predicted_class), strict=True
        ):
            if value is not None:
                is_exact_match = F.col(name).cast("binary") == F.lit(value.encode())
                df = df.filter(
                    (F.col(f"{name}_crc") == zlib.crc32(value.encode()))
                    & is_exact_match
                )
        if not self._store.has_list_columns:
            df = df.withColumn("features", F.from_json("features", "array<double>"))
        return df.select(
            *_METADATA_COLUMNS, "predicted_class", "confidence", "features"
        )


def eye_catalogue_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every labelled eye with its predicted class and combined features, and read the catalogue back."""
    eyes = build_catalogue_rows(
        read_table(spark, data_dir, "exams"),
        read_table(spark, data_dir, "fundus_images"),
        saved_models(spark, data_dir),
        read_table(spark, data_dir, "word_vectors"),
    )
    return EyeCatalogue(
        FolderStore(spark, output or scratch_path(spark, "catalogue"))
    ).replace(eyes)
