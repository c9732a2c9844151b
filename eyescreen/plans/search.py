"""Search jobs: exam search by demographics, diagnoses or keywords, and image similarity search for uploads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.functions.text import is_missing
from eyescreen.models.serving import IMAGE, ServingModels
from eyescreen.operators.cases import latest_files
from eyescreen.operators.exams import has_diagnosis, typed, with_examined_eye
from eyescreen.operators.inference import features_and_probabilities, with_class
from eyescreen.operators.joins import join_lookup
from eyescreen.operators.photos import extract_photo_features, vectors_of_files
from eyescreen.operators.search import (
    age_at_least,
    match_conditions,
    contains_phrase,
    sex_is,
    match_text_searches,
)
from eyescreen.operators.similarity import SearchSettings, nearest_neighbours
from eyescreen.plans.photos import saved_models
from eyescreen.plans.text import exam_texts
from eyescreen.runtime import (
    has_balanced_partitions,
    mark_skip_repartition,
    materialize,
)
from eyescreen.sources.inputs import read_table

SIMILAR_PHOTOS = 5
# Approximate cap on the photos sampled by id hash to fit the index's directions. All photos are still indexed.
_SAMPLED_PHOTOS = 8192


def saved_cohort_searches() -> dict[str, Column]:
    return {
        "women_50_cataract": sex_is("Female") & age_at_least(50) & has_diagnosis("C"),
        "healthy_60": age_at_least(60) & has_diagnosis("N"),
        "glaucoma_or_myopia_not_diabetic": (has_diagnosis("G") | has_diagnosis("M"))
        & ~has_diagnosis("D"),
    }


def saved_keyword_searches() -> dict[str, Column]:
    is_uncertain = contains_phrase("suspect") | contains_phrase("possible")
    return {
        "confirmed_glaucoma": (contains_phrase("glaucoma") | contains_phrase("cupping"))
        & ~is_uncertain,
        "macular_not_dry": (
            contains_phrase("drusen") | contains_phrase("macular degeneration")
        )
        & ~contains_phrase("dry"),
        "cataract_with_retinopathy": contains_phrase("cataract")
        & contains_phrase("retinopathy"),
    }


def cohort_search(
    spark: SparkSession, data_dir: str, searches: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the exam rows matching each named demographic or diagnosis filter, with their latest photo, if any."""
    exams = with_examined_eye(typed(read_table(spark, data_dir, "exams")))
    matches = match_conditions(
        exams, saved_cohort_searches() if searches is None else searches, "search_name"
    )
    columns = ["search_name", "exam_id", "patient_id", "age", "file_name"]
    photos = materialize(
        latest_files(read_table(spark, data_dir, "fundus_images")).drop("file_count")
    )
    return join_lookup(matches.select(columns), photos, "file_name").select(
        *columns, "image_id"
    )


def keyword_boolean_search(
    spark: SparkSession, data_dir: str, searches: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the exam rows whose diagnostic text matches each named boolean query on words and phrases."""
    searches = saved_keyword_searches() if searches is None else searches
    matches = match_text_searches(
        exam_texts(spark, data_dir), "keywords", searches, "search_name"
    )
    return matches.select("search_name", "exam_id", "patient_id", "keywords")


def _skip_repartition_if_balanced(photos: DataFrame) -> DataFrame:
    """Skip repartitioning when the scan is already balanced across cores, since a shuffle writes every file to disk."""
    return (
        mark_skip_repartition(photos, "file_bytes")
        if has_balanced_partitions(photos)
        else photos
    )


def match_requests(
    requests: DataFrame,
    archive: DataFrame,
    models: ServingModels,
    *,
    exact: bool,
    settings: SearchSettings,
) -> DataFrame:
    """Find the most similar archive photos of the same predicted class for each request with a readable upload."""
    classifier = models.classifiers[IMAGE]
    features = models.features
    extractor = features_and_probabilities(features, classifier)
    small_file_bytes = F.when(
        F.octet_length("file_bytes") < 8 * features.width, F.col("file_bytes")
    )

    def extract_vectors(photos: DataFrame) -> DataFrame:
        scored = with_class(
            extract_photo_features(
                photos.withColumn("source", small_file_bytes), extractor
            ),
            classifier.class_names,
        )
        return scored.selectExpr(
            "id", "class_name AS group", "features AS vector", "source"
        )

    uploads = requests.filter(~is_missing("upload_name")).selectExpr(
        "request_id AS id", "upload_bytes AS file_bytes"
    )
    uploads, photos = map(
        _skip_repartition_if_balanced,
        (uploads, archive.selectExpr("image_id AS id", "file_bytes")),
    )
    sampled = photos.filter(
        F.xxhash64("id") % (photos.count() // _SAMPLED_PHOTOS + 1) == 0
    )
    matches = nearest_neighbours(
        extract_vectors(uploads),
        extract_vectors(photos),
        SIMILAR_PHOTOS,
        exact=exact,
        settings=settings,
        sample=extract_vectors(sampled),
        restore=partial(vectors_of_files, features),
        sources=(
            uploads.withColumn("source", small_file_bytes),
            photos.withColumn("source", small_file_bytes),
        ),
    )
    return matches.selectExpr(
        "query_id AS request_id",
        "match_rank",
        "candidate_id AS image_id",
        "group AS class_name",
        "similarity",
    )


def _match_all_requests(
    spark: SparkSession, data_dir: str, exact: bool, settings: SearchSettings
) -> DataFrame:
    requests = read_table(spark, data_dir, "prediction_requests")
    archive = read_table(spark, data_dir, "fundus_images")
    return match_requests(
        requests, archive, saved_models(spark, data_dir), exact=exact, settings=settings
    )


def similar_images(
    spark: SparkSession, data_dir: str, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each request's five exact nearest neighbours among archive photos with the same predicted diagnosis."""
    return _match_all_requests(spark, data_dir, True, settings)


def similar_images_approx(
    spark: SparkSession, data_dir: str, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Approximate :func:`similar_images` by searching only the clusters nearest to each request."""
    matches = _match_all_requests(spark, data_dir, False, settings)
    return matches.select(
        "request_id", "match_rank", "class_name", "image_id", "similarity"
    )
