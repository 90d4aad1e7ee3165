"""Tests for PII pattern matching, the label model and detected spans. All personal data here is synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.pii import find_pii, fit_pii_classifier, redact_pii
from meterbook.llm.pii_patterns import RECOGNIZERS, find_candidates
from meterbook.llm.texts import TextBuffer
from meterbook.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    fit_span_classifier,
)
from tests.llm.corpora import documents, make_edge_case_documents, prose

FRAGMENTS = [
    "a",
    "1",
    "25",
    ".",
    "@",
    "-",
    "+",
    " ",
    "_",
    "(",
    "é",
    "a@b.c",
    "1.2.3.4",
    "+1 555",
    "\n",
]

# Synthetic input sentences mapped to their expected redacted output.
SENTENCES = {
    "é🙂 mail ann.lee@example.com now": "é🙂 mail [EMAIL] now",
    "from 192.0.2.7, not 192.0.2.256": "from [IP], not 192.0.2.256",
    "pay 4111 1111 1111 1111 today": "pay [CARD] today",
    "my card 4111 1111 1111 1234 has a typo": "my card [CARD] has a typo",
    "pay 3782 822463 10005 today": "pay [CARD] today",
    "parcel 4000123456789011 is late": "parcel 4000123456789011 is late",
    "order 9876543210987655 has shipped": "order 9876543210987655 has shipped",
    "ring +1 (202) 555-0143 or call (202) 555-0178": "ring [PHONE] or call [PHONE]",
    "write ann [at] example [dot] org": "write [EMAIL]",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "see commit 89abcdef0123456789abcdef01234567": "see commit 89abcdef0123456789abcdef01234567",
    "ask Jane Doe, born 1980-02-03, of 12 Maple Street": "ask [NAME], born [BIRTH_DATE], of [ADDRESS]",
    "the Apache License of 2004-01-01": "the Apache License of 2004-01-01",
    "use GB82 WEST 1234 5698 7654 32 and ssn 123-45-6789": "use [IBAN] and ssn [NATIONAL_ID]",
}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*enumerate(SENTENCES), *make_edge_case_documents()])


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_pii_classifier(docs)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_candidates_match_reference_regex_search(text):
    actual = [
        candidate[:3]
        for _, _, candidates in find_candidates(TextBuffer.of([text]))
        for candidate in candidates
    ]
    assert actual == [
        (recognizer.kind, *match.span())
        for recognizer in RECOGNIZERS
        for match in re.finditer(recognizer.pattern, text, re.ASCII)
    ]


def test_candidate_search_handles_long_character_runs():
    text = "x" * 300_000 + " " + "7" * 300_000 + ".1.1.1 a@b.org 000000001.2.3.4"
    ((_, _, candidates),) = find_candidates(TextBuffer.of([text]))
    assert [candidate.value for candidate in candidates if candidate.certain] == [
        "a@b.org",
        "000000001.2.3.4",
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), prior=0.3)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)


def test_classifier_uses_features_when_all_labelling_functions_abstain():
    votes = np.repeat([[1, 1], [-1, -1]], 500, axis=0)
    features = np.repeat([[1], [2]], 500, axis=0)
    classifier = fit_span_classifier(
        LabelModel(np.array([0.8, 0.8]), 0.3), votes, features
    )
    positive_prob, negative_prob, unseen_prob = classifier.probabilities(
        np.zeros((3, 2)), np.array([[1], [2], [3]])
    )
    assert positive_prob > 0.5 > unseen_prob > negative_prob


def test_redacts_pii_and_preserves_other_content(docs, classifier):
    redacted_df = redact_pii(docs, classifier)
    assert redacted_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in redacted_df.collect()] == [
        *enumerate(SENTENCES.values()),
        *make_edge_case_documents(),
    ]


def test_spans_use_code_point_offsets_and_are_ordered_by_kind(spark, classifier):
    filler = prose(1, 5000)
    text = "🙂 192.0.2.7 " + filler + " a@example.org"
    pii_row, null_row = find_pii(
        documents(spark, [(1, text), (None, None)]), classifier
    ).collect()
    assert [span[:4] for span in pii_row.spans] == [
        ("email", len(text) - 13, len(text), True),
        ("ip", 2, 11, True),
    ]
    assert null_row.spans == []


def test_empty_input_returns_no_rows(spark):
    assert (
        find_pii(
            documents(spark, []), fit_pii_classifier(documents(spark, []))
        ).collect()
        == []
    )
