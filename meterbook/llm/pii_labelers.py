"""Labeling functions: cheap, noisy heuristics for whether a candidate span is PII.

Each votes 1 (PII), -1 (not PII) or 0 (abstain), based on the span and the preceding words.
"""

from __future__ import annotations

import re

from meterbook.llm.pii_patterns import CandidateSpan, passes_luhn

# The standard format of each PII kind, stricter than its recognizer pattern.
_FORMAT_PATTERNS = {
    "email": r".{1,64}(@|[\[(]at[\])]).{1,255}[A-Za-z]{2}",
    "ip": r"((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}",
    "phone": r"(\+\d{1,3}[ .-]?)?(\(\d{2,4}\) ?|\d{2,4}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}( ?\d){7,12}",
    "iban": r".{15,42}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "secret": r"[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?=.*\d)(?=.*[A-Z]).{20,128}",
}

# Common given names and surnames in English, German, French and Spanish.
_GIVEN_NAMES = frozenset(
    """Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura
    Linda Lucia Manuel Maria Marie Mark Mary Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
)
_SURNAMES = frozenset(
    """Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernandez Fischer Garcia Gomez Gonzalez Hernandez Hoffmann
    Jackson Johnson Jones Laurent Lee Leroy Lopez Martin Martinez Meyer Miller Moore Moreau Mueller Perez Petit
    Rodriguez Sanchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber White Williams Wilson""".split()
)

# Known components of real values: top-level domains, card issuer prefixes, calling codes,
# IBAN country codes, street types, and published access key prefixes.
_GAZETTEER_PATTERNS = {
    "email": r"\b(com|de|edu|es|fr|gov|io|net|org|uk)$",
    "card": r"^(3[47]|4\d|5[1-5]|6[025])[\d -]{13}",
    "phone": r"^\+(1|7|33|34|39|44|49|52|55|61|81|86|91)",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "address": r" (Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|Street|Terrace|Way)\b",
    "secret": r"^(AIza|AKIA|ghp_|github_pat_|glpat-|hf_|sk-|sk_live_|xoxb-|xoxp-)",
}

# Context keywords that indicate each PII kind, and those that indicate non-sensitive numbers and names.
_POSITIVE_KEYWORDS = {
    "email": "contact email mail write",
    "ip": "address client host ip login",
    "card": "amex card credit debit mastercard visa",
    "phone": "call cell fax mobile phone tel telephone",
    "iban": "account bank iban transfer",
    "national_id": "security social ssn taxpayer",
    "birth_date": "birth birthday born dob",
    "address": "address deliver lives living resides ship",
    "secret": "apikey bearer key passwd password secret token",
    "name": "dear dr mr mrs ms name named patient prof regards sincerely",
}
_NEGATIVE_KEYWORDS = frozenset(
    "build checksum commit digest hash invoice isbn order release serial sha sku version".split()
)


def usual_form(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote 1 if the value matches its kind's standard format and -1 if not; abstain if none is defined."""
    pattern = _FORMAT_PATTERNS.get(candidate.kind)
    return 0 if pattern is None else 1 if re.fullmatch(pattern, candidate.value) else -1


def checksum(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote 1 if the value passed its recognizer's validator and -1 if it failed; abstain if there is none."""
    return 0 if candidate.passes is None else 1 if candidate.passes else -1


def gazetteer(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote 1 if the value contains a gazetteer entry. Names require a given name followed by a surname.

    Many numbers match a card issuer prefix by chance, so cards must also pass the Luhn check.
    """
    if candidate.kind == "card" and not passes_luhn(candidate.value):
        return 0
    if candidate.kind == "name":
        words = candidate.value.split()
        return int(
            any(
                first in _GIVEN_NAMES and last in _SURNAMES
                for first, last in zip(words, words[1:])
            )
        )
    return int(
        candidate.kind in _GAZETTEER_PATTERNS
        and bool(re.search(_GAZETTEER_PATTERNS[candidate.kind], candidate.value))
    )


def cue(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote 1 if the preceding words include a positive keyword for the candidate's kind."""
    return int(
        any(word in before for word in _POSITIVE_KEYWORDS[candidate.kind].split())
    )


def counter_cue(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote -1 if the preceding words include a keyword that indicates non-sensitive data."""
    return -int(not _NEGATIVE_KEYWORDS.isdisjoint(before))


def monotony(candidate: CandidateSpan, before: list[str]) -> int:
    """Vote -1 on placeholders and repetitive values: at most two distinct alphanumerics, or one repeated word."""
    words = candidate.value.split()
    return -int(
        len(set(filter(str.isalnum, candidate.value))) <= 2
        or len(set(words)) == 1 < len(words)
    )


LABELING_FUNCTIONS = (usual_form, checksum, gazetteer, cue, counter_cue, monotony)
