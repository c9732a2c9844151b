"""Feature extraction jobs for the diagnostic text of each exam row's examined eye."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.operators import text
from eyescreen.operators.exams import examined_eye_column
from eyescreen.runtime import scratch_path, repartition_if_small
from eyescreen.sources.inputs import read_table
from eyescreen.sources.tables import Table


def exam_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam id, patient id and examined eye's ``keywords`` for each exam row."""
    exams = read_table(spark, data_dir, "exams")
    return repartition_if_small(
        exams.select(
            "exam_id", "patient_id", examined_eye_column("keywords").alias("keywords")
        )
    )


def keyword_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exam rows and patients for each diagnostic phrase."""
    return text.phrase_counts(exam_texts(spark, data_dir), "keywords")


def keyword_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each token in each exam row."""
    return text.tfidf(exam_texts(spark, data_dir), "keywords", "exam_id")


def keyword_word2vec(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word vectors on the diagnostic text and save them as a table for use with :func:`text_vectors`."""
    vectors = text.learn_word_vectors(exam_texts(spark, data_dir), "keywords")
    return Table(spark, output or scratch_path(spark, "word-vectors")).replace(vectors)


def text_vectors(
    spark: SparkSession, data_dir: str, word_vectors: DataFrame | None = None
) -> DataFrame:
    """Compute the mean word vector of each exam row's text, using the saved word vectors by default."""
    if word_vectors is None:
        word_vectors = read_table(spark, data_dir, "word_vectors")
    embedded = text.TextModel(word_vectors).embed(
        exam_texts(spark, data_dir), "keywords"
    )
    return embedded.select("exam_id", "token_count", "known_count", "text_vector")


def language_model_embeddings(
    spark: SparkSession, data_dir: str, encoder: text.TextEncoder
) -> DataFrame:
    """Embed each exam row's text with a pretrained language model, such as an ``OnnxTextEncoder``."""
    embedded = text.with_text_embedding(
        exam_texts(spark, data_dir), "keywords", encoder
    )
    return embedded.select("exam_id", "embedding")
