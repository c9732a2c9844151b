"""Exact substring deduplication using suffix arrays.

A single suffix array over the whole corpus would have to be built on one machine. Instead, windows of the target length
are partitioned by their anchor (minimizer), the short substring with the smallest hash, so identical windows always
land in the same group. Adjacent windows with the same anchor are shuffled as one fragment, and fragments whose anchor
occurs only once are filtered out before the shuffle. Each group's fragments are concatenated, and repeated windows
appear in the resulting suffix array as adjacent entries with a long common prefix (LCP).

To limit skew, hot anchors are avoided whenever a window has an alternative, so even a line shared by a third of all
documents does not create a hot key. Groups that are still large are sorted on disk by
:mod:`eyescreen.llm.induced_sort`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.llm import arrays
from eyescreen.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from eyescreen.llm.columns import Fields
from eyescreen.llm.induced_sort import MAX_LCP, descending_suffixes
from eyescreen.llm.shards import SHARD_BYTES, ShardFingerprints, Shard, Shards
from eyescreen.llm.spilling import SpooledArray, blocks, spillable_zeros
from eyescreen.llm.texts import TextBatch
from eyescreen.runtime import broadcast_model

_BYTE_HASHES = arrays.mix64(np.arange(256))
_HASH_CHUNK_SIZE = 2**15
# Candidate anchors are counted in _SLOTS hash slots. A slot is hot if its count exceeds _CROWDED times the mean.
_SLOTS, _CROWDED = 2**20, 4
_MIN_HOT_SLOT_COUNT = 16
_MAX_WINDOWS_PER_FRAGMENT = 1024
_TEXT_BYTES_PER_GROUP = 2 * 2**20
# 0xFF never occurs in UTF-8. It stops runs of the same byte from merging across fragments, which matters because an
# induced-sort pass processes such runs one position at a time.
_SEPARATOR = 0xFF
_OCCURRENCE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shard", "start", "offset", "windows")]
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"


def _anchor_length(length: int) -> int:
    return (length + 5) // 6


def _anchor_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and hash slot of the candidate anchor at each position."""
    hashes = arrays.window_hashes(_BYTE_HASHES.take(data), _anchor_length(length))
    return hashes, hashes.view(np.int64) & (_SLOTS - 1)


def _find_hot_slots(length: int, shard: Shard) -> Fields:
    data = TextBatch.of(shard.rows["text"]).data
    counts = np.zeros(_SLOTS, np.int32)
    for start, end in blocks(len(data), _HASH_CHUNK_SIZE):
        np.add.at(
            counts,
            _anchor_hashes(data[start : end + length], length)[1][: end - start],
            np.int32(1),
        )
    slots = np.flatnonzero(
        counts > max(_CROWDED * len(data) // _SLOTS, _MIN_HOT_SLOT_COUNT)
    )
    return {"slot": slots, "n": counts[slots]}


@dataclass(frozen=True)
class _FragmentRouter:
    length: int
    is_crowded: Broadcast[np.ndarray]
    bucket_count: int
    group_count: int

    def _runs(self, texts: TextBatch) -> tuple[np.ndarray, ...]:
        """Find runs of consecutive windows with the same anchor hash.

        Returns each run's start, window count, anchor hash, and whether the anchor repeats within the run.
        """
        is_valid_start = arrays.valid_window_mask(texts.offsets, self.length)
        run_chunks = [np.empty((4, 0), np.int64)]
        for start, end in blocks(len(texts.data), _HASH_CHUNK_SIZE):
            hashes, slots = _anchor_hashes(
                texts.data[start : end + self.length], self.length
            )
            priorities = hashes >> np.uint64(1) | self.is_crowded.value.take(
                slots
            ) << np.uint64(63)
            anchor_positions = arrays.sliding_argmin(
                priorities, self.length - _anchor_length(self.length) + 1
            )
            anchor_positions = np.where(
                is_valid_start[start:end], anchor_positions[: end - start], -1
            )
            boundaries = np.flatnonzero(run_start_mask(anchor_positions))
            anchors = hashes.view(np.int64)[anchor_positions[boundaries]]
            is_window = anchor_positions[boundaries] >= 0
            is_run_start = (
                run_start_mask(anchors)
                | run_start_mask(is_window)
                | run_start_mask(boundaries // _MAX_WINDOWS_PER_FRAGMENT)
            )
            run_starts = np.flatnonzero(is_run_start)
            window_counts = np.diff(boundaries[run_starts], append=end - start)
            anchor_repeats = np.diff(run_starts, append=len(boundaries)) > 1
            run_chunks.append(
                np.stack(
                    (
                        start + boundaries[run_starts],
                        window_counts,
                        anchors[run_starts],
                        anchor_repeats,
                    )
                )[:, is_window[run_starts]]
            )
        starts, window_counts, anchors, anchor_repeats = np.hstack(run_chunks)
        return starts, window_counts, anchors.view(np.uint64), anchor_repeats > 0

    def census(self, shard: Shard) -> ShardFingerprints:
        anchors = self._runs(TextBatch.of(shard.rows["text"]))[2]
        return ShardFingerprints(anchors, anchors, self.bucket_count)

    def fragments(self, shard: Shard) -> Fields:
        """Return one row per distinct fragment with a repeated anchor, listing all its start offsets in the shard."""
        texts = TextBatch.of(shard.rows["text"])
        starts, window_counts, anchors, anchor_repeats = self._runs(texts)
        is_candidate = anchor_repeats | ShardFingerprints(
            anchors, anchors, self.bucket_count
        ).repeated(shard.messages)
        starts, ends, content = (
            starts[is_candidate],
            (starts + window_counts + self.length - 1)[is_candidate],
            texts.data.tobytes(),
        )
        fragment_bytes = [
            content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        encoded = pa.array(fragment_bytes, pa.binary()).dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy())
        offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy()))
        return {
            "group": (
                anchors[is_candidate][order[offsets[:-1]]] % np.uint64(self.group_count)
            ).view(np.int64),
            "shard": shard.addressed(len(encoded.dictionary)),
            "fragment": encoded.dictionary,
            "starts": pa.ListArray.from_arrays(offsets, starts[order]),
        }


def _find_repeated_windows(
    text: np.ndarray, copy_counts: np.ndarray, length: int, budget: int
) -> np.ndarray:
    """Flag positions where a repeated window starts. ``copy_counts`` is how many windows each position represents."""
    is_repeated = spillable_zeros(len(text), bool, budget)
    last_position, last_run_id, run_id = 0, -1, 0
    for positions, lcp in descending_suffixes(text, length, budget):
        run_ids = run_id + np.cumsum(lcp < length)
        is_window = copy_counts[positions] > 0
        run_id = run_ids[-1]
        positions = np.append(last_position, positions[is_window])
        run_ids = np.append(last_run_id, run_ids[is_window])
        is_unique = (
            run_start_mask(run_ids)
            & run_start_mask(run_ids[::-1])[::-1]
            & (copy_counts[positions] < 2)
        )
        is_repeated[positions[~is_unique]] = True
        last_position = positions[-1]
        last_run_id = run_ids[-1]
    return is_repeated


def _group_spans(
    length: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shard byte ranges covered by one group's repeated windows."""
    text = SpooledArray(np.uint8, budget)
    copy_counts = SpooledArray(np.uint8, budget)
    occurrences = SpooledArray(_OCCURRENCE_DTYPE, budget)
    for batch in batches:
        encoded = batch["fragment"].dictionary_encode()
        parent_rows = pc.list_parent_indices(batch["starts"]).to_numpy()
        fragments = TextBatch.of(encoded.dictionary)
        fragment_ids = encoded.indices.to_numpy()[parent_rows]
        window_counts = np.diff(fragments.offsets) - length + 1
        offsets = text.count + lengths_to_offsets(window_counts + length)
        columns = (
            batch["shard"].to_numpy()[parent_rows],
            batch["starts"].flatten().to_numpy(),
            offsets[fragment_ids],
            window_counts[fragment_ids],
        )
        occurrences.append(np.rec.fromarrays(columns, dtype=_OCCURRENCE_DTYPE))
        text.append(np.insert(fragments.data, fragments.offsets[1:], _SEPARATOR))
        batch_copy_counts = np.repeat(
            np.minimum(np.bincount(fragment_ids), 2).astype(np.uint8),
            window_counts + length,
        )
        copy_counts.append(
            batch_copy_counts
            * arrays.valid_window_mask(offsets - offsets[0], length + 1)
        )
    is_repeated = _find_repeated_windows(
        text.finish(), copy_counts.finish(), length, budget
    )
    occurrences = occurrences.finish()
    for block_start, block_end in blocks(len(occurrences), budget // length + 1):
        block = occurrences[block_start:block_end]
        offsets = lengths_to_offsets(block["windows"])
        starts, ends = arrays.find_runs(
            is_repeated[concat_ranges(block["offset"], block["windows"])], offsets
        )
        occurrence_ids = offsets.searchsorted(starts, "right") - 1
        shift = block["start"][occurrence_ids] - offsets[occurrence_ids]
        yield pa.record_batch(
            {
                "shard": block["shard"][occurrence_ids],
                "start": starts + shift,
                "end": ends + shift + length - 1,
            }
        )


def _remove_repeated_spans(shard: Shard) -> Fields:
    texts = TextBatch.of(shard.rows["text"])
    drop_mask = arrays.interval_mask(
        shard.messages["start"].to_numpy(),
        shard.messages["end"].to_numpy(),
        len(texts.data),
    )
    starts, ends = arrays.find_runs(drop_mask, texts.offsets)
    offsets = starts.searchsorted(texts.offsets)
    doc_starts = texts.offsets[arrays.row_indices(offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": arrays.row_sums(ends - starts, offsets),
        "spans": pa.ListArray.from_arrays(offsets, spans),
        "kept_bytes": texts.without(drop_mask).to_arrow(),
    }


def without_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    memory_items: int = 2**20,
) -> DataFrame:
    """Remove every ``length``-byte substring of ``text`` that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the removed ranges as ``start`` and ``end`` byte offsets) and
    ``kept_bytes``, which may contain partial UTF-8 characters. Substrings are compared byte for byte and never cross
    document boundaries. All occurrences are removed, including the first and any that overlap within a text. Each row
    is a separate document regardless of its id, so duplicate rows match each other. Null texts are treated as empty,
    and texts shorter than ``length`` are unchanged.

    Each task holds ``shard_bytes`` of text (or a single longer text) in memory, and about ``memory_items`` items per
    array or queue while sorting.
    """
    if not 1 <= length <= MAX_LCP:
        raise ValueError(f"The length must be from 1 to {MAX_LCP} bytes.")
    shards = Shards(docs, shard_bytes)
    slot_counts_df = (
        shards.map(partial(_find_hot_slots, length), "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    is_hot_slot = np.zeros(_SLOTS, bool)
    is_hot_slot[
        slot_counts_df.filter(F.col("n") > _CROWDED * shards.text_bytes // _SLOTS)
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    router = _FragmentRouter(
        length,
        broadcast_model(shards.spark, is_hot_slot),
        shards.group_count(),
        shards.group_count(_TEXT_BYTES_PER_GROUP),
    )

    def find_group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _group_spans(length, memory_items, batches)

    fragments_df = shards.map(
        router.fragments,
        "group long, shard long, fragment binary, starts array<int>",
        shards.ask(router.census),
    )
    spans_df = fragments_df.groupBy("group").applyInArrow(
        find_group_spans, "shard long, start long, end long"
    )
    return shards.with_fields(_remove_repeated_spans, _RESULT_SCHEMA, spans_df)
