"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

from eyescreen.sources.filesystem import Location

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@cache
def byte_letters() -> str:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to successive characters from U+0100."""
    fallbacks = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallbacks))
        for byte in range(256)
    )


@cache
def _char_to_byte_map() -> dict[int, int]:
    return {ord(char): byte for byte, char in enumerate(byte_letters())}


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    return token.translate(_char_to_byte_map()).encode("latin-1")


class SpecialTokens:
    """Strings that are encoded as a single token wherever they occur."""

    def __init__(self, ids: dict[str, int]):
        self.ids = ids
        longest_first = sorted(ids, key=len, reverse=True)
        self._pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str]:
        """Split into alternating ordinary text and special tokens, starting and ending with (possibly empty) text."""
        return self._pattern.split(text)


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merges in rank order, and the normalizer, pre-tokenizer and decoder configs in ``steps``."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    special: SpecialTokens
    steps: dict[str, dict | None]


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return f"{directory.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file from any file system available to the session.

    Raises ``ValueError`` for unsupported options that would change the tokenization.
    """
    config = json.loads(Location(spark, path).read())
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token.get(option) for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"{path} uses options that are not supported: {', '.join(unsupported)}."
        )
    word_suffix = model.get("end_of_word_suffix") or ""
    base_tokens = {
        char + suffix for char in byte_letters() for suffix in ("", word_suffix)
    }
    if model.get("type") != "BPE" or not base_tokens <= model["vocab"].keys():
        raise ValueError(f"{path} is no byte-level BPE tokenizer.")
    return Vocabulary(
        ids=model["vocab"],
        merges=[
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ],
        word_end=word_suffix,
        special=SpecialTokens(
            {token["content"]: token["id"] for token in added_tokens}
        ),
        steps={
            step: config.get(step)
            for step in ("normalizer", "pre_tokenizer", "decoder")
        },
    )
