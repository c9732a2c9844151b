"""Compressed corpus shards and duplicate fingerprint detection across them.

Each shard sends every distinct 8-byte fingerprint to its hash bucket once and receives one duplicate flag for it.
Positions are never shuffled, because a shard can recompute its fingerprints in the same order. This limits skew: even a
passage shared by a third of all documents adds only eight bytes per shard to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eyescreen.llm.arrays import run_start_mask
from eyescreen.llm.columns import Fields, as_batch, summarize_texts
from eyescreen.llm.texts import TextBatch
from eyescreen.runtime import materialize

SHARD_BYTES = 8 * 2**20

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_MIN_GROUPS_PER_PARTITION = 2


@dataclass(frozen=True)
class Shard:
    """A deserialized shard within a task: its id, its rows, and the messages routed to it."""

    number: int
    rows: pa.RecordBatch
    messages: pa.Table | None

    def addressed(self, count: int) -> np.ndarray:
        return np.full(count, self.number)


def _serialize_shard(rows: pa.RecordBatch) -> Fields:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return {
        "content": [sink.getvalue().to_pybytes()],
        "text_bytes": [len(TextBatch.of(rows["text"]).data)],
    }


def _flag_duplicate_fingerprints(questions: pa.Table) -> pa.Table:
    fingerprints = TextBatch.of(questions["fingerprints"])
    _, inverse, counts = np.unique(
        fingerprints.data.view(np.uint64), return_inverse=True, return_counts=True
    )
    flags = (
        TextBatch((counts > 1)[inverse].view(np.uint8), fingerprints.offsets // 8)
        .to_arrow()
        .cast(pa.binary())
    )
    return questions.drop_columns("fingerprints").append_column("flags", flags)


class Shards:
    """The rows of ``docs``, serialized into shards without a shuffle and materialized to shared storage for reuse."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        docs = docs.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
        # Arrow UDFs mishandle dots in column names, so give every column except text a positional name.
        renamed_df = docs.toDF(
            *(
                name if name == "text" else f"c{index}"
                for index, name in enumerate(docs.columns)
            )
        )
        shards_df = summarize_texts(
            renamed_df, _serialize_shard, "content binary, text_bytes long", shard_bytes
        )
        shards_df = materialize(
            shards_df.withColumn("shard", F.monotonically_increasing_id())
        )
        self.spark = docs.sparkSession
        self._schema = docs.schema
        self._packed = shards_df.select("shard", "content")
        self.text_bytes = shards_df.agg(F.sum("text_bytes")).first()[0] or 0

    def group_count(self, text_bytes_per_group: int = _TEXT_BYTES_PER_BUCKET) -> int:
        """Return a group count proportional to the corpus size, and high enough to use the whole cluster."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(
            self.text_bytes // text_bytes_per_group,
            _MIN_GROUPS_PER_PARTITION * shuffle_partitions,
        )

    def map(
        self,
        func: Callable[[Shard], Fields],
        schema: str | StructType,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard, cogrouped with any ``messages`` on the ``shard`` column.

        Within a query, Spark shuffles the shards only once, no matter how many times they are cogrouped.
        """
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def process_shards(
            serialized: pa.RecordBatch | pa.Table,
            shard_messages: pa.Table | None = None,
        ):
            for shard_id, content in zip(
                serialized["shard"], serialized["content"], strict=True
            ):
                rows = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
                yield as_batch(
                    func(Shard(shard_id.as_py(), rows, shard_messages)), arrow_schema
                )

        if messages is None:
            return self._packed.mapInArrow(
                lambda batches: (
                    out for batch in batches for out in process_shards(batch)
                ),
                schema,
            )
        cogrouped = self._packed.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda serialized, shard_messages: pa.Table.from_batches(
                process_shards(serialized, shard_messages), arrow_schema
            ),
            schema,
        )

    def with_fields(
        self, func: Callable[[Shard], Fields], schema: str, messages: DataFrame
    ) -> DataFrame:
        """Return the corpus with the columns in ``schema`` added, as computed by ``func`` for each row."""
        added_schema = StructType.fromDDL(schema)
        passthrough_fields = {
            index: field
            for index, field in enumerate(self._schema)
            if field.name.lower() not in added_schema.names
        }

        def append_columns(shard: Shard) -> Fields:
            return {
                field.name: shard.rows.column(index)
                for index, field in passthrough_fields.items()
            } | func(shard)

        return self.map(
            append_columns,
            StructType([*passthrough_fields.values(), *added_schema]),
            messages,
        )

    def ask(
        self,
        fingerprint_func: Callable[[Shard], ShardFingerprints],
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Find fingerprints that occur in multiple shards and return the duplicate flags as per-shard messages."""
        fingerprints_df = self.map(
            lambda shard: fingerprint_func(shard).questions(shard),
            "shard long, bucket long, fingerprints binary",
            messages,
        )
        return fingerprints_df.groupBy("bucket").applyInArrow(
            _flag_duplicate_fingerprints, "shard long, bucket long, flags binary"
        )


class ShardFingerprints:
    """One shard's fingerprints, grouped by bucket.

    ``bucket_hashes`` are hashes of the same items, used to assign buckets. If they are independent of the fingerprints,
    a false positive requires both to collide, and the per-item false positive rate does not grow with the corpus.
    """

    def __init__(
        self, fingerprints: np.ndarray, bucket_hashes: np.ndarray, bucket_count: int
    ):
        self._distinct, self._which, self._counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        self._buckets = np.zeros(len(self._distinct), np.min_scalar_type(bucket_count))
        self._buckets[self._which] = bucket_hashes % np.uint64(bucket_count)
        self._order = np.argsort(self._buckets, kind="stable")

    def questions(self, shard: Shard) -> Fields:
        buckets = self._buckets[self._order]
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        packed = TextBatch(
            self._distinct[self._order].view(np.uint8),
            8 * np.append(bucket_starts, len(buckets)),
        )
        return {
            "shard": shard.addressed(len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "fingerprints": packed.to_arrow(),
        }

    def repeated(self, duplicate_flags: pa.Table) -> np.ndarray:
        """Return a mask of the fingerprints that occur more than once, within this shard or across shards."""
        is_repeated = self._counts > 1
        is_repeated[self._order] |= TextBatch.of(
            duplicate_flags.sort_by("bucket")["flags"]
        ).data.view(bool)
        return is_repeated[self._which]
