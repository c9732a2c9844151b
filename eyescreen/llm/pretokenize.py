"""Normalize and pre-tokenize text before BPE merging, as configured in a tokenizer file.

Character classes, composition and case mapping depend on the Unicode version, so the tables for non-ASCII characters
come from the ``tokenizers`` library, which defines the file format.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
from tokenizers import Regex, normalizers

from eyescreen.llm.texts import code_points

# The built-in split pattern of a ByteLevel pre-tokenizer with ``use_regex`` enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNICODE_CLASS = r"\\p\{\w+\}|\\[sSdDwW]"
_SURROGATES = slice(0xD800, 0xE000)


@cache
def class_members(name: str) -> np.ndarray:
    """Return the sorted code points of a character class written in ``tokenizers`` regex syntax."""
    all_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    filter_members = normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str
    return code_points(
        "".join(
            filter_members(str(chunk, "utf-32-le"))
            for chunk in np.array_split(all_points, 64)
        )
    )


def _expand_unicode_class(name: re.Match) -> str:
    members = class_members(name[0])
    runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def _compile(pattern: dict) -> re.Pattern:
    """Compile a tokenizer file's pattern to a Python regex, expanding character classes into explicit ranges."""
    if "String" in pattern:
        return re.compile(re.escape(pattern["String"]))
    atom_pattern = rf"({_UNICODE_CLASS})|\\.|\[(?:\\.|[^\]\\])*\]"
    bracketed = re.sub(
        atom_pattern,
        lambda atom: f"[{atom[1]}]" if atom[1] else atom[0],
        pattern["Regex"],
    )
    return re.compile(re.sub(_UNICODE_CLASS, _expand_unicode_class, bracketed))


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step.get("normalizers", step.get("pretokenizers"))
        for leaf in _flatten_steps(child)
    ]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Replace":
        return partial(
            _compile(step["pattern"]).sub, step["content"].replace("\\", r"\\")
        )
    if step["type"] not in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase"):
        raise ValueError(f"The normalizer {step['type']} is not supported.")
    normalize_ascii = str.lower if step["type"] == "Lowercase" else str
    normalizer = getattr(normalizers, step["type"])()
    return lambda text: (
        normalize_ascii(text) if text.isascii() else normalizer.normalize_str(text)
    )


def piece_pattern(steps: dict) -> dict:
    """Return the pre-tokenizer's split pattern. Each match is one piece."""
    match _flatten_steps(steps["pre_tokenizer"]):
        case [
            {"type": "ByteLevel", "add_prefix_space": False} as byte_level
        ] if byte_level.get("use_regex", True):
            return {"Regex": BYTE_LEVEL_PATTERN}
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Only a byte-level pre-tokenizer is supported, alone or after a split that keeps its matches."
    )


class PreTokenizer:
    """Normalizes text and splits it into pieces. The text must not contain special tokens."""

    def __init__(self, steps: dict):
        self._normalizers = [
            _build_normalizer(step) for step in _flatten_steps(steps["normalizer"])
        ]
        self._pattern = _compile(piece_pattern(steps))
        if self._pattern.groups:
            raise ValueError("A split pattern with capturing groups is not supported.")

    def __call__(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)
