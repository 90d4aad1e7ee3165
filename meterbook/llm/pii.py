"""PII detection and redaction using weak supervision instead of manual labels.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
A label model, fitted by expectation-maximisation on the whole corpus, estimates each function's accuracy
and provides training labels for the final classifier. Well-formed email addresses, IP addresses, card
numbers and international phone numbers are reported regardless of the classifier's score.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.pii_labelers import LABELING_FUNCTIONS
from meterbook.llm.pii_patterns import PII_KINDS, CandidateSpan, find_candidates
from meterbook.llm.sampling import sample_within_budget
from meterbook.llm.tasks import Columns, map_batches, apply_text_udf, expand_struct
from meterbook.llm.texts import TextBuffer, blocks
from meterbook.llm.weak_supervision import (
    NUM_HASH_FEATURES,
    SpanClassifier,
    fit_label_model,
    fit_span_classifier,
)
from meterbook.session import materialize

_BLOCK_BYTES = 8 * 2**20
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_NUM_FEATURES = 5

_SHAPE_TRANSLATION = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, certain: boolean, score: double>>"


def _featurize_candidate(
    text: str, candidate: CandidateSpan
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return a candidate's votes and the hashed feature indices for its shape, length and context."""
    start, end = candidate.start, candidate.end
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    right_context = text[end : end + _CONTEXT_CHARS].lower()
    before = re.findall(r"[^\W\d_]+", left_context)[-_CONTEXT_WORDS:]
    after = re.findall(r"[^\W\d_]+", right_context)
    shape = re.sub(r"(.)\1+", r"\1", candidate.value.translate(_SHAPE_TRANSLATION))
    features = (
        shape,
        len(candidate.value),
        before[-1:],
        after[:1],
        left_context[-2:].translate(_SHAPE_TRANSLATION),
    )
    feature_names = (
        f"{candidate.kind} {index} {feature}" for index, feature in enumerate(features)
    )
    votes = tuple(labeler(candidate, before) for labeler in LABELING_FUNCTIONS)
    return votes, tuple(
        zlib.crc32(name.encode()) % NUM_HASH_FEATURES for name in feature_names
    )


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in blocks(batch["text"], _BLOCK_BYTES):
            counts = Counter(
                _featurize_candidate(text, candidate)
                for _, text, candidates in find_candidates(texts)
                for candidate in candidates
            )
            yield {
                "votes": [votes for votes, _ in counts],
                "features": [features for _, features in counts],
                "n": [*counts.values()],
            }


def _to_matrix(rows: list[list[int]], width: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, width)


def fit_pii_classifier(
    docs: DataFrame, *, prior: float = 0.3, sample_spans: int = 20_000
) -> SpanClassifier:
    """Fit a classifier on unlabelled ``docs``; ``prior`` is a span's PII probability when all labeling functions abstain.

    Labeling function accuracies are estimated from all spans, aggregated into at most 729 vote patterns.
    The classifier is fitted on a random sample of at most ``sample_spans`` distinct spans. If there are
    no spans, all labeling functions are weighted equally.
    """
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    examples = materialize(
        map_batches(
            texts,
            _extract_examples,
            "votes array<tinyint>, features array<int>, n long",
        ),
        "votes",
    )
    vote_patterns = sorted(examples.groupBy("votes").sum("n").collect())
    counts = np.array([count for _, count in vote_patterns], float)
    label_model = fit_label_model(
        _to_matrix([votes for votes, _ in vote_patterns], len(LABELING_FUNCTIONS)),
        counts,
        prior,
    )
    sample = sorted(
        sample_within_budget(examples.drop("n"), F.lit(1), sample_spans).collect()
    )
    votes = [row.votes for row in sample]
    features = [row.features for row in sample]
    return fit_span_classifier(
        label_model,
        _to_matrix(votes, len(LABELING_FUNCTIONS)),
        _to_matrix(features, _NUM_FEATURES),
    )


def _accepted_spans(
    texts: TextBuffer, classifier: SpanClassifier, min_score: float
) -> Iterator[tuple[int, str, list[dict]]]:
    """Yield (index, text, accepted spans sorted by start) per text with candidates. Nested uncertain spans are dropped."""
    for text_index, text, candidates in find_candidates(texts):
        candidates.sort(
            key=lambda candidate: (
                candidate.start,
                -candidate.end,
                not candidate.certain,
            )
        )
        votes, features = map(
            np.array,
            zip(*(_featurize_candidate(text, candidate) for candidate in candidates)),
        )
        spans, max_end = [], 0
        for (kind, start, end, _, _, certain), score in zip(
            candidates, classifier.probabilities(votes, features)
        ):
            if certain or (score >= min_score and end > max_end):
                spans.append(
                    {
                        "kind": kind,
                        "start": start,
                        "end": end,
                        "certain": certain,
                        "score": score,
                    }
                )
                max_end = max(max_end, end)
        yield text_index, text, spans


def find_pii(
    docs: DataFrame, classifier: SpanClassifier, *, min_score: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each row's full text, without a shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's ``score``,
    and a ``certain`` flag set when the pattern match alone is sufficient. Spans are sorted by kind, in
    ``PII_KINDS`` order, then by start; spans of different kinds may overlap. Null or empty texts have no spans.
    Duplicate rows and null ids are preserved, and an existing ``spans`` column is overwritten.
    """

    def find_spans(texts: TextBuffer) -> Columns:
        spans_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_index, _, spans in _accepted_spans(texts, classifier, min_score):
            spans_by_text[text_index] = sorted(
                spans, key=lambda span: PII_KINDS.index(span["kind"])
            )
        return {"spans": spans_by_text}

    return expand_struct(docs, apply_text_udf(find_spans, _SPANS_SCHEMA, _BLOCK_BYTES))


def redact_pii(
    docs: DataFrame, classifier: SpanClassifier, *, min_score: float = 0.5
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without PII, including nulls,
    and all other columns are unchanged.
    """

    def redact(texts: TextBuffer) -> Columns:
        redacted: list[str | None] = [None] * len(texts)
        for text_index, text, spans in _accepted_spans(texts, classifier, min_score):
            parts, max_end = [], 0
            for span in spans:
                if span["start"] >= max_end:
                    parts += [
                        text[max_end : span["start"]],
                        f"[{span['kind'].upper()}]",
                    ]
                max_end = max(max_end, span["end"])
            redacted[text_index] = "".join([*parts, text[max_end:]]) if spans else None
        return {"redacted": redacted}

    return docs.withColumn(
        "text",
        F.coalesce(
            apply_text_udf(redact, "redacted string", _BLOCK_BYTES)["redacted"], "text"
        ),
    )
