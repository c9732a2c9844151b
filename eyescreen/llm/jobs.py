"""Jobs that run the operators on a data directory. Each reports per-row results, with digests instead of full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.llm import bpe, language, mixing, pii, quality, top_k
from eyescreen.llm.near_duplicates import with_near_duplicates
from eyescreen.llm.pii_labelers import BASE_KINDS
from eyescreen.llm.repeated_bytes import without_repeated_bytes
from eyescreen.llm.repeated_windows import without_repeated_windows
from eyescreen.llm.texts import WORD_PATTERN
from eyescreen.llm.token_counts import with_token_counts
from eyescreen.llm.vocabulary import read_vocabulary, tokenizer_path
from eyescreen.runtime import repartition_if_small
from eyescreen.sources.inputs import table_path

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"

# Repartition only tables that are too small to give every core an input split.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")),
        _REPARTITION_THRESHOLD_BYTES_PER_CORE,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return with_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in repeated 35-word windows, and hash the remaining words."""
    kept_words = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), " "
    )
    cleaned_df = without_repeated_windows(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that fall in repeated 200-byte substrings, and hash the remaining bytes."""
    return without_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances to the nearest language, and whether it is kept."""
    return quality.with_quality(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def source_mix(
    spark: SparkSession, data_dir: str, weights: mixing.Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized mixture, capped at three epochs."""
    plan_df = mixing.with_repeat_counts(read_documents(spark, data_dir), weights)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% ``held_out`` split and rows with a null id."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    models = language.train_language_models(docs.filter(fold != 0))
    texts_df = docs.select("doc_id", fold.eqNullSafe(0).alias("held_out"), "text")
    predictions_df = language.with_language(texts_df, models)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a model's token ``limit``."""
    vocabulary = read_vocabulary(
        spark, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts_df = with_token_counts(read_documents(spark, data_dir), vocabulary)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_step``.

    Components are first quantized as ``floor(64 * x)``. Vectors with a null or non-finite component are excluded.
    """

    def quantize(value: Column) -> Column:
        return F.when(F.abs(value) < 2.0**56, F.floor(64 * value.cast("double")))

    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k.top_inner_products(
        vectors_df.filter(F.col("vec_id") % query_step == 0), vectors_df, k
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the high-confidence ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = read_vocabulary(
        spark, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
