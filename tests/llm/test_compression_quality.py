"""Test the compression-based quality classifier on unseen text."""

import numpy as np
import pytest

from meterbook.llm.compression_quality import fit_compression_classifier, score_quality
from tests.llm.corpora import (
    documents,
    junk,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
)

LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def classifier(spark):
    rows, labels = make_labelled_corpus()
    labels = spark.createDataFrame([*labels, (9001, 0), (9002, 0)], LABELS).coalesce(1)
    return fit_compression_classifier(
        documents(spark, rows + make_edge_case_documents()),
        labels,
        dictionary_bytes=8192,
    )


def test_separates_unseen_high_and_low_quality_texts(classifier):
    good_texts, bad_texts = (
        [generate(seed, 200).encode() for seed in range(500, 560)]
        for generate in (prose, junk)
    )
    assert (
        classifier.probabilities(good_texts).min()
        > 0.5
        > classifier.probabilities(bad_texts).max()
    )


def test_low_quality_text_scores_low_despite_high_quality_prefix(classifier):
    assert (
        classifier.probabilities([(prose(1, 200) + " " + junk(1, 3000)).encode()])[0]
        < 0.5
    )


@pytest.mark.parametrize(("write", "seed"), [(prose, 600), (junk, 600), (junk, 601)])
def test_long_text_and_its_prefix_have_similar_log_odds(classifier, write, seed):
    text = write(seed, 150_000).encode()
    probabilities = classifier.probabilities([text[:20_000], text])
    prefix_log_odds, full_log_odds = np.log(probabilities / (1 - probabilities))
    assert full_log_odds == pytest.approx(prefix_log_odds, rel=0.05)
    assert (full_log_odds > 0) == (write is prose)


def test_scores_all_edge_cases_and_treats_null_as_empty(spark, classifier):
    rows = score_quality(
        documents(spark, make_edge_case_documents()), classifier
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    assert all(0 <= row.score <= 1 and row.spans == "extra" for row in rows)
    assert rows[0].score == rows[1].score


def test_empty_training_set_gives_neutral_scores(spark):
    classifier = fit_compression_classifier(
        documents(spark, []), spark.createDataFrame([], LABELS).coalesce(1)
    )
    assert classifier.probabilities([b"", b"some text"]).tolist() == [0.5, 0.5]
    assert score_quality(documents(spark, []), classifier).collect() == []
