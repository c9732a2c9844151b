"""Corpus pipeline from raw documents to training token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output. All but the last return :data:`DOCUMENT_COLUMNS`; any other column is
dropped. Every stage handles nulls in any column, texts of any length, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.llm import bpe, jobs, mixing, near_duplicates, pii, quality
from eyescreen.llm.vocabulary import read_vocabulary, tokenizer_path
from eyescreen.runtime import scratch_path
from eyescreen.sources.filesystem import escape_glob

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; duplicates pass or fail together."""
    return (
        quality.with_quality(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group. Rows without words are kept."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return pii.redact(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-3 times so that every source, including null, meets its weight. Drop rows without words."""
    repeat_counts_df = mixing.with_repeat_counts(
        docs.select(DOCUMENT_COLUMNS), jobs.SOURCE_WEIGHTS
    )
    return mixing.repeated(repeat_counts_df).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's nullable ``text`` with ``n_tokens``, ``token_ids`` and the ``decoded`` tokens."""
    vocabulary = read_vocabulary(spark, tokenizer_path(jobs.ENCODING_TOKENIZER))
    return bpe.decode(
        bpe.encode(docs.select(DOCUMENT_COLUMNS), vocabulary).drop("text"), vocabulary
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>``, which must not exist yet, and then read
    back. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = f"{output_dir.rstrip('/')}/{name}"
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(escape_glob(path))
    return docs
