"""Regex recognizers for candidate PII spans, with checksum and range validators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from meterbook.llm.texts import TextBuffer


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return "".join(character for character in value if "0" <= character <= "9")


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10 == 0


def _is_card(value: str) -> bool:
    return 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class PatternRecognizer(NamedTuple):
    """A regex for one PII kind. If ``certain`` is set, matches that pass ``test`` are accepted regardless of votes.

    ``run`` is the pattern's leading character class. If a match fails at the start of a run of these
    characters, the rest of the run is skipped. This keeps the search linear without changing results.
    """

    kind: str
    pattern: str
    test: Callable[[str], bool] | None = None
    certain: bool = False
    run: str = ""


_LOCAL_PART = r"[A-Za-z0-9._%+-]"

RECOGNIZERS = (
    PatternRecognizer(
        "email",
        rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        certain=True,
        run=_LOCAL_PART,
    ),
    PatternRecognizer(
        "ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip, certain=True, run="[0-9]"
    ),
    PatternRecognizer("card", r"[0-9](?:[\x20-]?[0-9])+", _is_card, certain=True),
    PatternRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
        certain=True,
    ),
    PatternRecognizer(
        "email",
        rf"{_LOCAL_PART}+ ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+",
        run=_LOCAL_PART,
    ),
    PatternRecognizer("phone", r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b"),
    PatternRecognizer(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b", _is_iban
    ),
    PatternRecognizer(
        "national_id", r"\b\d{3}-\d{2}-\d{4}\b", _is_social_security_number
    ),
    PatternRecognizer(
        "birth_date", r"\b(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})\b"
    ),
    PatternRecognizer("address", r"\b\d{1,5}(?: [A-Z][a-z]+){2,4}\b"),
    PatternRecognizer("secret", r"\b[A-Za-z0-9][\w-]{19,}"),
    PatternRecognizer("name", r"\b[A-Z][a-z]+(?: [A-Z][a-z]+){1,2}\b"),
)

PII_KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))


class CandidateSpan(NamedTuple):
    """A candidate PII span with code point offsets and its validation result (``None`` if there is no validator)."""

    kind: str
    start: int
    end: int
    value: str
    passes: bool | None
    certain: bool


def find_candidates(
    texts: TextBuffer,
) -> Iterator[tuple[int, str, list[CandidateSpan]]]:
    """Return (index, text, candidates) for each matching text. Each pattern's matches are leftmost and non-overlapping.

    Arrow's regex engine prefilters the input, so each pattern only scans the few texts it matches.
    """
    column = pa.array(list(texts), pa.large_binary())
    combined_pattern = "|".join(recognizer.pattern for recognizer in RECOGNIZERS)
    text_indices = np.flatnonzero(pc.match_substring_regex(column, combined_pattern))
    column = column.take(text_indices)
    decoded = [text.decode() for text in column.to_pylist()]
    candidates: list[list[CandidateSpan]] = [[] for _ in decoded]
    for kind, pattern, validator, certain, leading_class in RECOGNIZERS:
        compiled_pattern = regex.compile(
            rf"(?:\G|(?<!{leading_class})){pattern}" if leading_class else pattern,
            regex.ASCII,
        )
        for index in np.flatnonzero(pc.match_substring_regex(column, pattern)):
            for match in compiled_pattern.finditer(decoded[index]):
                is_valid = validator(match[0]) if validator else None
                candidates[index].append(
                    CandidateSpan(
                        kind,
                        *match.span(),
                        match[0],
                        is_valid,
                        certain and is_valid is not False,
                    )
                )
    return zip(text_indices.tolist(), decoded, candidates)
