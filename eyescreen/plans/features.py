"""Training data jobs: encoded exam rows, labelled photos, the combined feature table and the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS
from eyescreen.functions.labels import encode_label
from eyescreen.models.features import ImageFeatures
from eyescreen.operators import cases
from eyescreen.operators.encoding import with_demographic_features, with_label_index
from eyescreen.operators.intake import verified
from eyescreen.operators.photos import extract_selected_photo_features, vector_extractor
from eyescreen.operators.text import TextModel
from eyescreen.plans.cohort import typed_exams
from eyescreen.plans.photos import saved_models
from eyescreen.runtime import materialize, scratch_path
from eyescreen.sources.inputs import read_table
from eyescreen.sources.tables import KeyedTable, Table


def encode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each exam row's sex and 20-year age band as integer codes and one-hot features."""
    encoded = with_demographic_features(typed_exams(spark, data_dir))
    return encoded.selectExpr(
        "exam_id", "sex_code", "age_band", "demographic_features AS features"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each exam row's diagnosis as a label index, from both its letter code and its one-hot vector."""
    encoded = with_label_index(read_table(spark, data_dir, "exams"))
    return encoded.select(
        "exam_id", "letter_index", "list_index", "label_index", "is_conflict"
    )


def labelled_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled eye with its latest photo and whether its patient is held out for evaluation."""
    return cases.labelled_photos(
        read_table(spark, data_dir, "exams"),
        read_table(spark, data_dir, "fundus_images"),
    )


def store_eye_features(
    exams: DataFrame,
    archive: DataFrame,
    extractor: ImageFeatures,
    word_vectors: DataFrame,
    output: str,
) -> DataFrame:
    """Overwrite the output table with each labelled eye's image, text and demographic features, and read it back."""
    eyes = TextModel(word_vectors).embed(
        cases.labelled_eyes(exams, cases.latest_files(archive)), "keywords"
    )
    extracted = extract_selected_photo_features(
        archive, eyes.drop("keywords"), vector_extractor("image_features", extractor)
    )
    features_df = with_demographic_features(extracted).select(
        "file_name",
        "patient_id",
        "exam_id",
        "image_id",
        encode_label(F.col("label"), LETTERS).alias("label_index"),
        "image_features",
        F.col("text_vector").alias("text_features"),
        "demographic_features",
    )
    return Table(exams.sparkSession, output).replace(features_df)


def eye_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the features of every labelled eye for model training."""
    return store_eye_features(
        read_table(spark, data_dir, "exams"),
        read_table(spark, data_dir, "fundus_images"),
        saved_models(spark, data_dir).features,
        read_table(spark, data_dir, "word_vectors"),
        output or scratch_path(spark, "eye-features"),
    )


class CaseTable:
    """The persisted training cases for the prediction model, keyed by photo file name."""

    def __init__(self, spark: SparkSession, path: str):
        self._cases = KeyedTable(spark, path, "file_name")

    def start(self, labelled_df: DataFrame) -> None:
        """Overwrite the table with the archive's labelled photos."""
        self._cases.replace(cases.archive_cases(labelled_df))

    def merge(self, submissions: DataFrame, codes: DataFrame) -> None:
        """Upsert the diagnosed eyes from verified submissions. The merge is idempotent and order-independent."""
        self._cases.upsert(
            materialize(cases.submitted_cases(verified(submissions, codes))),
            cases.case_version(),
        )

    def read(self) -> DataFrame:
        return self._cases.read().drop("submitted_at")


def case_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the case table from the archive, merge the submitted cases into it, and read it back."""
    table = CaseTable(spark, output or scratch_path(spark, "cases"))
    table.start(labelled_photos(spark, data_dir))
    table.merge(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "verification_codes"),
    )
    return table.read()
