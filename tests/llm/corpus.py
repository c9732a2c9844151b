"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a\0b",
    "Ünï çödé 漢字 😀   \x1c",
    "12 34 !?",
    "a" * 3000,
]
_SYLLABLES = {
    "aa": "ka lo mi tu re sa no vi",
    "bb": "sch ber ung ei pf tz öl auf",
    "cc": "жи ла мо ту не ск ва пр",
}


def generate_text(seed, n_words, lang="aa"):
    """Generate sentences in a synthetic language. About a third of the words are one-syllable stop words."""
    rng = random.Random(f"{seed}{lang}")
    syllables = _SYLLABLES[lang].split()
    words = [
        "".join(
            rng.choices(syllables, k=1 if rng.random() < 0.35 else rng.randint(3, 5))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows, *extra_columns):
    """Create a documents DataFrame from dicts, adding a ``row`` index and ``extra_columns`` to test name collisions."""
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA).append_column(
        "row", pa.array(range(len(rows)), pa.int64())
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in (*extra_columns, "odd.name")}
    )


def collect_in_input_order(df):
    """Collect rows in input order, asserting that column names are unique and ``odd.name`` is preserved."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row"])
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row["odd.name"] == "extra" for row in rows)
    return rows


def write_documents(directory, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), directory / "documents.parquet"
    )
    return str(directory)


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
