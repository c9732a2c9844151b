"""Rule-based PII detection: high-confidence base patterns, candidate patterns and weak-supervision labelers.

A labeler votes on one candidate span: positive (+1), negative (-1) or abstain (0). No labeler is reliable on its own;
:mod:`eyescreen.llm.pii` estimates the reliability of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CONTEXT_CHARS = 48

# Gazetteers: common given names and surnames in English, German, French and Spanish, and words that mark a
# capitalised phrase as a place, an organisation or ordinary prose.
_PERSON_NAMES = frozenset(
    """alejandro alice andreas anna antonio barbara carlos carmen catherine charles daniel david elizabeth emily emma
    francisco hans isabel jacques james jane javier jean jennifer john jose josé joseph juan julia klaus laura linda
    manuel maria maría marie mary michael michel monika nathalie patricia paul peter philippe pierre richard robert
    sabine sarah sophie stefan susan thomas ursula william wolfgang
    becker bernard brown davis dubois dupont fernández fischer garcia garcía gonzález johnson jones lópez martin
    martínez meyer miller moreau müller rodríguez schmidt schneider smith taylor wagner weber williams wilson""".split()
)
_NON_PERSON_WORDS = frozenset(
    """airport avenue bank city college commons company county foundation gmbh hospital inc institute lake license ltd
    museum new north park river road saint san south states street the united university""".split()
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)changeme|placeholder|redacted|your[_-]|xxxx|\*{4}|^\$\{?[a-z_]+\}?$|^[<{].*[>}]$|\b([^\W\d]+) \1\b"
)
_NEGATIVE_CUE_PATTERN = re.compile(
    r"(?i)\b(?:build|checksum|commit|invoice|isbn|md5|order|part|published|release|revision|serial|sha\d*|sku|updated"
    r"|version)\W+(?:\w{1,6}\W+)?$"
)


class Span(NamedTuple):
    """A range of text in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII whose candidates are classified from labeler votes.

    ``pattern`` generates candidates, using its last matched group if it has one. It runs only on lines that match the
    cheaper prefilter named by ``hint``. ``strict`` matches a high-precision format, ``known`` matches typical
    substrings, and ``cue`` matches keywords that precede such a span.
    """

    hint: str
    pattern: str
    strict: str = "(?!)"
    known: str = "(?!)"
    cue: str = "(?!)"


_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_PREFILTER_PATTERNS = {
    "sign": re.compile(r"[0-9:=(\[]"),
    "capitals": re.compile(rf"{_CAPITALISED} [A-ZÀ-ÖØ-Þ]"),
}
KINDS = {
    "secret": PiiKind(
        "sign",
        r"(?i:password|passwd|passwort|pwd|secret|token|key)[\"']? ?[:=] ?[\"']?([^\s\"']{5,}[^\s\"'.,;])"
        r"|(?<![A-Za-z0-9_-])((?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,})",
        strict=r"(?=.*[0-9].*[0-9].*[0-9])(?=(?:.*?[a-z][A-Z]){3})[A-Za-z0-9]{24,64}",
        known=r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[ps]k_(?:live|test)_|xox[abp]-)",
        cue=r"password|passwd|passwort|pwd|secret|token|bearer|(?:access|api|private|secret)[ _-]?key",
    ),
    # A card number next to other digits, such as its expiry date, which the base pattern reads as one long number.
    "listed_card": PiiKind(
        "sign", r"(?<![\w.-])[2-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![\w-])"
    ),
    "national_id": PiiKind(
        "sign",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        strict=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cue=r"ssn|social security|tax id|passport",
    ),
    "iban": PiiKind(
        "sign",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        known=r"^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        cue=r"iban|account|konto|compte|cuenta",
    ),
    "local_phone": PiiKind(
        "sign",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![\w-])",
        strict=r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}",
        cue=r"call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    ),
    "spelled_email": PiiKind(
        "sign",
        r"(?i)(?<![\w.+-])[\w.+-]+ ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+",
        strict=r"(?i).*[(\[]dot[)\]] ?[a-z]{2,6}",
        known=r"(?i)\b(?:com|de|edu|es|fr|gov|net|org|uk)$",
        cue=r"contact|e?mail|write",
    ),
    "birth_date": PiiKind(
        "sign",
        r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
        cue=r"born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    "address": PiiKind(
        "sign",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b|\b{_CAPITALISED}(?:straße|strasse|weg|platz) [0-9]{{1,4}}\b",
        known=r" (?:Avenue|Ave|Boulevard|Drive|Lane|Road|Street)$|(?:straße|strasse|weg|platz) [0-9]",
        cue=r"address|adresse|dirección|lives?|resides?|wohnt",
    ),
    "name": PiiKind(
        "capitals",
        r"\b(?:(?:Contact|Dear|Dr|Frau|Herr|Madame|Monsieur|Mrs?|Ms|Patient|Señora?) )?"
        rf"({_CAPITALISED}(?: {_CAPITALISED}){{1,2}})\b",
        cue=r"contact|dear|dr|frau|herr|madame|monsieur|mrs?|ms|named?|patient|señora?|signed",
    ),
}
_CANDIDATE_PATTERNS = {name: re.compile(kind.pattern) for name, kind in KINDS.items()}
_STRICT_PATTERNS = {name: re.compile(kind.strict) for name, kind in KINDS.items()}
_KNOWN_PATTERNS = {name: re.compile(kind.known) for name, kind in KINDS.items()}
_CUE_PATTERNS = {
    name: re.compile(
        rf"(?i)(?<![^\W_])(?:{kind.cue})\W+(?:(?:am|at|is|ist|me|no|number|on|to|us)\W+){{0,2}}$"
    )
    for name, kind in KINDS.items()
}


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``, since trying every start is quadratic in long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def find_base_spans(text: str) -> list[Span]:
    """Return the spans detected by format alone, ordered by kind, then start. Spans of different kinds may overlap."""
    spans = list(_find_emails(text))
    if not any(digit in text for digit in digits):
        return spans
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD_PATTERN.finditer(text):
        if 13 <= len(number := _extract_digits(match[0])) <= 19 and _passes_luhn(
            number
        ):
            spans.append(Span("card", *match.span()))
    spans += [
        Span("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    ]
    return spans


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := pattern.search(text, end):
        end = text.find("\n", match.end()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def find_candidate_spans(text: str, base_spans: list[Span]) -> Iterator[Span]:
    """Yield the spans for the labelers to vote on: matches of any kind's pattern that do not overlap a base span."""
    covered = bytearray(len(text) if base_spans else 0)
    for _, start, end in base_spans:
        covered[start:end] = b"\1" * (end - start)
    line_ranges = {
        name: list(_find_matching_lines(pattern, text))
        for name, pattern in _PREFILTER_PATTERNS.items()
    }
    for name, kind in KINDS.items():
        for line_range in line_ranges[kind.hint]:
            for match in _CANDIDATE_PATTERNS[name].finditer(text, *line_range):
                start, end = match.span(match.lastindex or 0)
                if 1 not in covered[start:end]:
                    yield Span(name, start, end)


class Candidate(NamedTuple):
    """Labeler input: a span's kind, text and surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> Candidate:
        kind, start, end = span
        return cls(
            kind,
            text[start:end],
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + 2],
        )


def strict_form(candidate: Candidate) -> int:
    """Regex labeler: +1 if the value matches its kind's strict format. Cards and IBANs get +1 or -1 by checksum."""
    if candidate.kind == "listed_card":
        return 1 if _passes_luhn(_extract_digits(candidate.value)) else -1
    if candidate.kind == "iban":
        iban = candidate.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return int(bool(_STRICT_PATTERNS[candidate.kind].fullmatch(candidate.value)))


def variety(candidate: Candidate) -> int:
    """Regex labeler: -1 for placeholders, doubled words and values with fewer than four distinct characters."""
    return -int(
        len(set(candidate.value)) < 4
        or bool(_PLACEHOLDER_PATTERN.search(candidate.value))
    )


def gazetteer(candidate: Candidate) -> int:
    """Gazetteer labeler: +1 for known names, key prefixes, countries, TLDs, streets; -1 for places or organisations."""
    if candidate.kind != "name":
        return int(bool(_KNOWN_PATTERNS[candidate.kind].search(candidate.value)))
    words = set(candidate.value.lower().split())
    return -1 if words & _NON_PERSON_WORDS else int(bool(words & _PERSON_NAMES))


def cue_words(candidate: Candidate) -> int:
    """Context labeler: +1 after a cue word for the span's kind; -1 after a negative cue like "version" or "order"."""
    return (
        1
        if _CUE_PATTERNS[candidate.kind].search(candidate.before)
        else -int(bool(_NEGATIVE_CUE_PATTERN.search(candidate.before)))
    )


def surroundings(candidate: Candidate) -> int:
    """Context labeler: -1 if the span looks like part of a path, currency amount or formula."""
    return -int(
        candidate.before.endswith(tuple("/\\$€#"))
        or candidate.after.startswith(tuple("/\\€="))
    )


LABELERS = (strict_form, variety, gazetteer, cue_words, surroundings)


def extract_traits(candidate: Candidate) -> tuple[bool, ...]:
    """Return boolean features that no labeler votes on. The classifier learns their weights."""
    value = candidate.value
    left_context = candidate.before.rstrip(" \"'")
    return (
        len(value) >= 16,
        value.islower(),
        any(map(str.isdigit, value)),
        left_context.endswith((":", "=")),
        left_context.endswith((".", "!", "?", "\n")) or not left_context,
    )
