"""Tests for text statistics, monotonic tree constraints and quality filtering of unseen documents."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.boosted_trees import fit_forest
from meterbook.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_rules,
    compute_text_statistics,
)
from meterbook.llm.texts import TextBuffer
from tests.llm.corpora import (
    to_multiset,
    documents,
    junk,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "b ", "a\n", "\n", " ", "é#", "\r"]
LABELS = "doc_id long, label int"


def plain_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join), max_size=4
    ),
)
def test_statistics_match_reference_counts(texts):
    stats = compute_text_statistics(TextBuffer.of(texts))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == [
        plain_counts(text) for text in texts
    ]


def test_forest_enforces_monotonicity_only_on_constrained_features():
    features = np.random.default_rng(1).random((2000, 3))
    labels = (
        features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 4 > 0
    ).astype(int)
    forest = fit_forest(features, labels, np.array([1, -1, 0]))
    assert np.mean((forest.probabilities(features) > 0.5) == labels) > 0.85
    increasing, decreasing, unconstrained = (
        forest.probabilities(features + 0.05 * step) - forest.probabilities(features)
        for step in np.eye(3)
    )
    assert (
        increasing.min() >= -1e-12
        and decreasing.max() <= 1e-12
        and unconstrained.min() < 0 < unconstrained.max()
    )


def test_classifies_unseen_and_edge_case_documents(spark):
    rows, labels = make_labelled_corpus()
    forest = fit_quality_rules(
        documents(spark, rows + make_edge_case_documents()),
        spark.createDataFrame(labels, LABELS).coalesce(1),
    )
    unseen = [(seed, (junk, prose)[seed % 2](seed, 150)) for seed in range(500, 540)]
    result_df = apply_quality_rules(
        documents(spark, unseen + make_edge_case_documents()), forest
    )
    passing_ids = {*range(501, 540, 2), 9005, 9006, 9007, None}
    assert to_multiset(result_df, "doc_id", "kept", *COUNT_COLUMNS) == Counter(
        (doc_id, doc_id in passing_ids and text is not None, *plain_counts(text))
        for doc_id, text in unseen + make_edge_case_documents()
    )


def test_without_labels_only_base_rules_apply_with_inclusive_thresholds(spark):
    forest = fit_quality_rules(
        documents(spark, []), spark.createDataFrame([], LABELS).coalesce(1)
    )
    words = [f"w{i}" for i in range(50)]
    texts = [words[:49], words, words[:25] + ["x"] * 25, words[:24] + ["x"] * 26]
    rows = apply_quality_rules(
        documents(spark, enumerate(map(" ".join, texts))), forest
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]
    assert apply_quality_rules(documents(spark, []), forest).collect() == []
