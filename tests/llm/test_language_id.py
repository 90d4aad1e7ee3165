"""Test Kneser-Ney probabilities, and language identification accuracy and rejection on synthetic languages."""

import math
from collections import Counter

import numpy as np
import pytest

from meterbook.llm import kneser_ney, language_id
from meterbook.llm.language_id import fit_language_identifier, identify_language
from meterbook.llm.texts import TextBuffer
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    documents,
    make_edge_case_documents,
    prose,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ka", "ol", "im", "ner", "sut", "ü", "av"),
    "cc": ("ко", "ла", "ми", "ten", "so"),
}
SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, lang, prose(seed, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(60)
    ]
    rows += [(None, None, "no language"), (1, "aa", None), (2, "dd", "123"), rows[0]]
    return fit_language_identifier(spark.createDataFrame(rows, SCHEMA).coalesce(2))


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.UNICODE_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 3
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_kneser_ney_probabilities_match_recursive_definition():
    text = prose(1, 100)
    counts = Counter(text[pos : pos + 3] for pos in range(len(text) - 2))
    model = kneser_ney.estimate_levels(
        np.array([list(map(ord, ngram)) for ngram in counts]),
        np.array(list(counts.values())),
    )
    queries = [*list(counts)[:20], "zzz", "kaz", "zka"]
    (actual,) = kneser_ney.compute_surprisals(
        [model], np.array([list(map(ord, ngram)) for ngram in queries])
    )
    assert actual == pytest.approx(
        [-math.log2(reference_probability(counts, ngram)) for ngram in queries]
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    cases = [
        (lang, prose(seed, 25, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(100, 130)
    ]
    unknown_texts = [
        prose(seed, 25, ("qu", "zy", "wh", "ka", "xo")) for seed in range(10)
    ]
    texts = [text.upper() for _, text in cases] + unknown_texts
    rows = (
        identify_language(documents(spark, enumerate(texts)), identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows[: len(cases)]] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(
        row.rejected and row.lang_pred in LANGUAGES for row in rows[len(cases) :]
    )


def test_cross_entropies_are_independent_of_chunking(identifier, monkeypatch):
    texts = TextBuffer.of([prose(1, 40), "", prose(2, 3), "42", prose(3, 90)])
    expected = np.concatenate(
        [identifier.cross_entropies(TextBuffer.of([text]))[0] for text in texts]
    )
    monkeypatch.setattr(language_id, "_WINDOWS_AT_ONCE", 50)
    assert identifier.cross_entropies(texts)[0] == pytest.approx(expected)


def test_scores_all_edge_cases_and_returns_und_only_for_text_without_letters(
    spark, identifier
):
    input_rows = [*make_edge_case_documents(), (1, "12 + 3 \u0301")]
    rows = identify_language(documents(spark, input_rows), identifier).collect()
    assert identifier.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for _, text in input_rows
    ]
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "training, expected", [([], "und"), ([(1, "aa", "kalo miren")], "aa")]
)
def test_fits_on_zero_or_one_language(spark, training, expected):
    identifier = fit_language_identifier(
        spark.createDataFrame(training, SCHEMA).coalesce(1)
    )
    assert to_multiset(
        identify_language(documents(spark, [(1, "kalo")]), identifier), "lang_pred"
    ) == {(expected,): 1}
    assert identify_language(documents(spark, []), identifier).collect() == []
