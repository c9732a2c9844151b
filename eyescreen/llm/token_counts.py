"""Exact token counts from a byte-level BPE tokenizer compiled into two deterministic finite-state transducers.

The first pre-tokenizes text into pieces. It processes all chunks of a batch at once: each chunk is reduced to a map
from entry state to exit state, and a parallel prefix scan composes those maps to find each chunk's actual entry state.
The second consumes the bytes of a piece, and each transition emits the number of tokens finalized by that byte. The
token list is never materialized.
"""

from __future__ import annotations

import math
import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eyescreen.llm.arrays import row_sums
from eyescreen.llm.columns import Fields, sanitized_text, with_fields
from eyescreen.llm.pretokenize import BYTE_LEVEL_PATTERN, class_members, piece_pattern
from eyescreen.llm.texts import TextBatch
from eyescreen.llm.vocabulary import Vocabulary, token_bytes
from eyescreen.runtime import broadcast_model

# Character classes and matcher states for BYTE_LEVEL_PATTERN.
Char = IntEnum(
    "Char", "OTHER APOSTROPHE DIGIT SPACE BLANK END LETTER S_T_M_D R_V E L", start=0
)
State = IntEnum(
    "State",
    "START LETTERS DIGITS OTHERS SPACE BLANK APOSTROPHE WANTS_E WANTS_L",
    start=0,
)
_NO_CUT, _CUT_HERE, _CUT_BEFORE_PREVIOUS = 0, 1, 2
_NAMED_CHARS = {
    Char.APOSTROPHE: b"'",
    Char.SPACE: b" ",
    Char.S_T_M_D: b"stmd",
    Char.R_V: b"rv",
    Char.E: b"e",
    Char.L: b"l",
}
_RUN_STATES = {
    Char.OTHER: State.OTHERS,
    Char.APOSTROPHE: State.OTHERS,
    Char.DIGIT: State.DIGITS,
    Char.SPACE: State.SPACE,
    Char.BLANK: State.BLANK,
    Char.END: State.START,
}
_CONTRACTION_TRANSITIONS = {
    (State.APOSTROPHE, Char.S_T_M_D): State.START,
    (State.APOSTROPHE, Char.R_V): State.WANTS_E,
    (State.APOSTROPHE, Char.L): State.WANTS_L,
    (State.WANTS_E, Char.E): State.START,
    (State.WANTS_L, Char.L): State.START,
}
_CHUNK_SIZE = 256
_BATCH_SIZE = 2**22


def _split_step(state: State, char: Char) -> tuple[State, int]:
    """Return the splitter's next state and split flags. Lookahead in the pattern delays a split by one character."""
    run_state = _RUN_STATES.get(char, State.LETTERS)
    new_state = State.APOSTROPHE if char == Char.APOSTROPHE else run_state
    if (state, char) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char], _NO_CUT
    if state in (State.WANTS_E, State.WANTS_L):
        next_state, split_flags = _split_step(State.LETTERS, char)
        return next_state, split_flags | _CUT_BEFORE_PREVIOUS
    if state == State.START or char == Char.END:
        return new_state, _CUT_HERE
    if state in (State.SPACE, State.BLANK):
        if run_state in (State.SPACE, State.BLANK):
            return run_state, _NO_CUT
        return (
            (run_state, _CUT_BEFORE_PREVIOUS)
            if state == State.SPACE
            else (new_state, _CUT_BEFORE_PREVIOUS | _CUT_HERE)
        )
    continues_run = run_state == (State.OTHERS if state == State.APOSTROPHE else state)
    return (run_state, _NO_CUT) if continues_run else (new_state, _CUT_HERE)


def entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Compute each chunk's entry state with a Hillis-Steele prefix scan over the per-chunk state maps."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return np.concatenate(([State.START], state_maps[:-1, State.START])).astype(
        np.uint8
    )


class Splitter:
    """Transducer that pre-tokenizes text into pieces. BPE merges never cross piece boundaries."""

    def __init__(self):
        transitions = np.array(
            [_split_step(state, char) for char in Char for state in State], np.uint8
        )
        self._following, self._cuts = transitions.T.copy()
        self._chars = np.zeros(sys.maxunicode + 1, np.uint8)
        for char, pattern in (
            (Char.LETTER, r"\p{L}"),
            (Char.DIGIT, r"\p{N}"),
            (Char.BLANK, r"\s"),
        ):
            self._chars[class_members(pattern)] = char
        for char, members in _NAMED_CHARS.items():
            self._chars[list(members)] = char

    def piece_starts(self, texts: TextBatch) -> np.ndarray:
        """Return the starting byte offset of every piece in the batch."""
        code_points, offsets = texts.characters()
        chars = np.insert(self._chars[code_points], offsets[1:], Char.END)
        chars = np.pad(chars, (0, -len(chars) % _CHUNK_SIZE), constant_values=Char.END)
        transition_indices = np.ascontiguousarray(
            chars.reshape(-1, _CHUNK_SIZE).T
        ) * np.uint8(len(State))
        state_maps = np.arange(len(State), dtype=np.uint8)[:, None]
        for indices in transition_indices:
            state_maps = self._following.take(state_maps + indices)
        states = entry_states(state_maps.T)
        for indices in transition_indices:
            indices += states
            states = self._following.take(indices)
        split_flags = self._cuts[transition_indices.T.ravel()]
        split_flags[:-1] |= split_flags[1:] >> 1
        is_start = (split_flags & _CUT_HERE).view(bool)[chars != Char.END]
        return np.flatnonzero(texts.data & 0xC0 != 0x80)[is_start]


class _CounterState(dict):
    """A ``TokenCounter`` state and its transitions: byte -> (next state, number of tokens emitted).

    ``text`` holds the pending bytes, whose tokenization may still change. For each prefix of it, ``last`` holds the
    start offset of the last token if the piece ended there. ``open`` lists the candidate start offsets of a token that
    extends past the end of ``text``.
    """

    __slots__ = ("final_count", "last", "open", "text")


class TokenCounter:
    """Transducer that counts the tokens in a piece. Transitions are compiled lazily and cached.

    The cache is cleared between pieces once it reaches ``max_transitions``. This bounds memory without changing counts.
    """

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_transitions: int = 400_000
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            is_new = (
                left in self._origins
                and right in self._origins
                and left + right not in self._origins
            )
            if not (is_new and self._stay_apart(left, right, rank)):
                raise ValueError(
                    f"Merge {rank} is out of order or can never apply, so the merges cannot be compiled."
                )
            self._origins[left + right] = rank, left, right
        self._prefixes = {
            token[:length] for token in self._origins for length in range(len(token))
        }
        self._max_transitions = max_transitions
        self._transitions = 0
        self._states: dict[bytes, _CounterState] = {}

    def _stay_apart(
        self, left: bytes, right: bytes, rank_limit: float = math.inf
    ) -> bool:
        """Check whether two adjacent tokens form before any merge across their boundary, by undoing their merges."""
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _state(
        self,
        text: bytes,
        last_starts: tuple[int, ...],
        open_starts: list[int],
        finalized: int,
    ) -> _CounterState:
        """Get or create the state for the text remaining after the first ``finalized`` bytes."""
        state = self._states.get(pending := text[finalized:])
        if state is None:
            state = self._states[pending] = _CounterState()
            state.text, state.last = pending, tuple(
                [start - finalized for start in last_starts[finalized:]]
            )
            state.open, state.final_count, end = (
                tuple([start - finalized for start in open_starts]),
                0,
                len(text),
            )
            while end > finalized:
                state.final_count, end = state.final_count + 1, last_starts[end]
        return state

    def _compile(self, state: _CounterState, byte: int) -> tuple[_CounterState, int]:
        text = state.text + bytes((byte,))
        last_starts = state.last
        for start in state.open:
            token = text[start:]
            if token in self._origins and (
                not start or self._stay_apart(text[last_starts[start] : start], token)
            ):
                last_starts += (start,)
                break
        open_starts = [
            start for start in state.open if text[start:] in self._prefixes
        ] + [len(text)]
        # Every continuation has a token starting at an open offset, so a boundary shared by the tokenizations up to
        # all open offsets is final.
        finalized = open_starts[0]
        for pos in open_starts[1:]:
            while finalized and pos != finalized:
                finalized, pos = (
                    (finalized, last_starts[pos])
                    if pos > finalized
                    else (last_starts[finalized], pos)
                )
        n_emitted, end = 0, finalized
        while end:
            n_emitted, end = n_emitted + 1, last_starts[end]
        self._transitions += 1
        state[byte] = self._state(text, last_starts, open_starts, finalized), n_emitted
        return state[byte]

    def count(self, piece: bytes) -> int:
        if self._transitions >= self._max_transitions:
            for state in self._states.values():
                state.clear()
            self._states, self._transitions = {}, 0
        state, total = self._state(b"", (0,), [0], 0), 0
        for byte in piece:
            state, n_emitted = state.get(byte) or self._compile(state, byte)
            total += n_emitted
        return total + state.final_count


class _CompiledTokenizer:
    def __init__(self, vocabulary: Vocabulary):
        uses_default_pattern = piece_pattern(vocabulary.steps) == {
            "Regex": BYTE_LEVEL_PATTERN
        }
        if (
            not uses_default_pattern
            or vocabulary.steps["normalizer"]
            or vocabulary.word_end
        ):
            raise ValueError(
                "Only a tokenizer with the plain byte-level split and no normalizer can be compiled."
            )
        self._special = vocabulary.special
        self._splitter = Splitter()
        self._counter = TokenCounter(
            [
                (token_bytes(left), token_bytes(right))
                for left, right in vocabulary.merges
            ]
        )

    def __call__(self, column: pa.Array) -> Fields:
        segments = pa.array(
            [self._special.split(text)[::2] for text in column.to_pylist()],
            pa.list_(pa.string()),
        )
        texts = TextBatch.of(segments.values)
        segment_offsets = segments.offsets.to_numpy()
        starts = self._splitter.piece_starts(texts)
        pieces = (
            TextBatch(texts.data, np.append(starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        counts = np.fromiter(
            map(self._counter.count, pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        n_ordinary = row_sums(
            counts[pieces.indices.to_numpy()],
            starts.searchsorted(texts.offsets[segment_offsets]),
        )
        n_special = np.diff(segment_offsets) - 1
        return {
            "n_bytes": np.diff(TextBatch.of(column).offsets),
            "n_tokens": n_ordinary + n_special,
        }


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 length of the full ``text``, and ``n_tokens``, its token count.

    Texts are not truncated and no special tokens are added, but a special token already in the text counts as one
    token. Both counts are 0 for null or empty text, and duplicate rows are preserved. No shuffle is required.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, _CompiledTokenizer(vocabulary))
    schema = "n_bytes long, n_tokens long"
    return with_fields(
        docs,
        sanitized_text(),
        lambda texts: tokenizer_bc.value(texts),
        schema,
        _BATCH_SIZE,
    )
