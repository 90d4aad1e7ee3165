"""Test the built-in jobs on a realistic corpus against reference implementations and held-out labels."""

import math
import zlib
from collections import Counter
from hashlib import sha256

import pandas as pd
import pytest

from meterbook.llm import jobs
from tests.llm.corpora import to_multiset
from tests.llm.test_jaccard_join import reference_clusters
from tests.llm.test_quality_rules import COUNT_COLUMNS, plain_counts
from tests.llm.test_substring_dedup import reference_dedup


@pytest.fixture(scope="module")
def corpus(sample) -> pd.DataFrame:
    documents, labels = (
        pd.read_parquet(sample.table_path(name)) for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left")


@pytest.fixture
def result(sample, corpus):
    def run_job(job) -> pd.DataFrame:
        pdf = job(sample.spark, sample.path).toArrow().to_pandas()
        assert sorted(pdf.doc_id) == sorted(corpus.doc_id)
        return corpus.merge(pdf)

    return run_job


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(result):
    pdf = result(jobs.suffix_tree_scores)
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in pdf.doc_id
    ]
    tokens = pdf.text.map(lambda text: [*text.encode().lower().split(), None])
    counts = Counter(
        token for doc_tokens in tokens[~pdf.held_out] for token in doc_tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    baseline_scores = [
        sum(math.log10((counts[token] + 0.5) / total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    assert pdf.base_score.tolist() == pytest.approx(baseline_scores, rel=1e-10)
    assert pdf.score[pdf.held_out].sum() > pdf.base_score[pdf.held_out].sum()


def test_identifies_language_of_held_out_documents(result):
    pdf = result(jobs.language_id).query("held_out")
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98 and pdf.rejected.mean() < 0.05


def test_predicts_quality_of_held_out_documents(result):
    pdf = result(jobs.compression_quality).query("held_out")
    assert (
        pdf.predicted[pdf.quality == 1].mean() > 0.98
        and pdf.predicted[pdf.quality == 0].mean() < 0.2
    )


def test_rules_keep_high_quality_and_drop_low_quality_documents(result):
    pdf = result(jobs.boosted_quality_rules)
    assert list(pdf[list(COUNT_COLUMNS)].itertuples(index=False)) == list(
        map(plain_counts, pdf.text)
    )
    assert pdf.kept[(pdf.quality == 1) & ~pdf.base_failed].mean() > 0.99
    assert pdf.kept[pdf.quality == 0].mean() < 0.05


def test_detects_spans_only_in_documents_with_pii(result):
    pdf = result(jobs.personal_data)
    assert (pdf.n_email == pdf.text.str.count("@")).all()
    assert (
        pdf.spans.str.count("secret:") == pdf.text.str.lower().str.count('token = "')
    ).all()
    assert (pdf.spans[~pdf.text.str.contains(r"\d\d")] == "").all()


def test_substring_dedup_matches_brute_force(sample, corpus):
    expected = reference_dedup(list(zip(corpus.doc_id, corpus.text)), 200)
    actual = to_multiset(
        jobs.repeated_passages(sample.spark, sample.path),
        "doc_id",
        "n_bytes",
        "n_spans",
        "kept_sha256",
    )
    assert actual == Counter(
        (*fields, sha256(deduplicated).hexdigest())
        for *fields, deduplicated in expected
    )


def test_jaccard_clusters_match_brute_force(sample, corpus):
    actual = to_multiset(
        jobs.jaccard_classes(sample.spark, sample.path), "doc_id", "class_id", "n_links"
    )
    assert actual == Counter(reference_clusters(list(zip(corpus.doc_id, corpus.text))))
