"""Tests for the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterbook.llm.context_branches import BranchShard, ShardRouter
from meterbook.llm.context_tree import END_TOKEN, ContextTree, Predictor, Tokens
from meterbook.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from meterbook.llm.texts import TextBuffer
from meterbook.session import session_settings
from tests.llm.corpora import documents, make_edge_case_documents

DEPTH = 3
LEAST = 10
DIVERGENCE = 0.05
DISCOUNT = 0.85


def events(text):
    """Yield each token with its contexts, shortest first. None marks the start and end of the text."""
    tokens = [None, *(text or "").encode().lower().split(), None]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - depth : i]) for depth in range(min(DEPTH, i) + 1)
        ]


class ReferenceTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in events(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }
        self.retained = {()}
        for context in sorted(self.after, key=len):
            if (
                context
                and self.totals[context] >= LEAST
                and self.divergence(context) >= DIVERGENCE
            ):
                self.retained.add(context)

    def fallback(self, context):
        return next(
            context[start:]
            for start in range(1, len(context) + 1)
            if context[start:] in self.retained
        )

    def chance(self, token, context, held_out=0):
        count = self.after[context][token] - held_out
        total = self.totals[context] - held_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(self.after[()]) + 1))
        n_distinct = len(self.after[context]) - (held_out and not count)
        return (
            max(count - DISCOUNT, 0)
            + DISCOUNT
            * n_distinct
            * self.chance(token, self.fallback(context), held_out)
        ) / total

    def divergence(self, context):
        likelihood_ratios = {
            token: self.chance(token, context, 1)
            / self.chance(token, self.fallback(context), 1)
            for token in self.after[context]
        }
        return (
            sum(
                count * math.log(likelihood_ratios[token])
                for token, count in self.after[context].items()
            )
            / self.totals[context]
        )

    def score(self, text):
        token_contexts = [
            (token, [context for context in contexts if context in self.retained][-1])
            for token, contexts in events(text)
        ]
        return (
            len(token_contexts),
            sum(token in self.after[()] for token, _ in token_contexts),
            sum(math.log10(self.chance(token, ())) for token, _ in token_contexts),
            sum(
                math.log10(self.chance(token, context))
                for token, context in token_contexts
            ),
        )


def generate_phrases(seed):
    """Generate synthetic text with dependencies on one to three preceding words and one high-frequency word."""
    choices = [
        "the",
        "the",
        "the",
        "New York",
        "a b c",
        "x b y",
        "p q r s",
        "t q r u",
        f"rare{seed}",
    ]
    return " ".join(random.Random(seed).choices(choices, k=30))


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_text(spark):
    train_rows = [
        (seed, generate_phrases(seed)) for seed in range(60)
    ] + make_edge_case_documents()[:4]
    eval_rows = [
        (seed, generate_phrases(seed)) for seed in range(55, 70)
    ] + make_edge_case_documents()
    reference = ReferenceTree(text for _, text in train_rows)
    model = fit_suffix_tree(documents(spark, train_rows))
    rows = score_texts(documents(spark, eval_rows), model).collect()

    assert max(map(len, reference.retained)) == DEPTH
    n_retained, n_candidates = model.count_contexts()
    assert len(reference.retained) == n_retained < n_candidates
    assert model.train_tokens == reference.totals[()]
    expected = sorted(
        (doc_id or 0, *reference.score(text)) for doc_id, text in eval_rows
    )
    actual = sorted((row.doc_id or 0, *row[1:]) for row in rows)
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    assert all(
        row.score > row.base_score for row in rows if row.doc_id in range(60, 70)
    )


def assert_matches_reference_tree(spark, model, train_texts, eval_texts):
    reference = ReferenceTree(train_texts)
    rows = sorted(score_texts(documents(spark, enumerate(eval_texts)), model).collect())
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.score(text), rel=1e-9) for text in eval_texts
    ]
    assert model.count_contexts() == (
        len(reference.retained),
        sum(total >= LEAST for total in reference.totals.values()),
    )


def test_context_at_min_count_is_included_in_large_corpus(spark):
    train_texts = (
        ["filler " * 100_000] * 11
        + ["p q r s", "t q r u"] * LEAST
        + ["too seldom"] * (LEAST - 1)
    )
    model = fit_suffix_tree(documents(spark, enumerate(train_texts)))
    assert_matches_reference_tree(
        spark,
        model,
        train_texts,
        ["p q r s", "t q r s", "q r filler new", "too seldom"],
    )
    assert len(model.router.trunk.keys) == DEPTH + 1


def test_scores_are_independent_of_trunk_shard_boundary(spark):
    train_texts = [generate_phrases(seed) for seed in range(60)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        model = fit_suffix_tree(documents(spark, enumerate(train_texts)))
    assert (
        model.router.trunk.depth == DEPTH
        and model.router.trunk.retained.sum() < model.count_contexts()[0]
    )
    assert_matches_reference_tree(
        spark, model, train_texts, [generate_phrases(seed) for seed in range(55, 70)]
    )


def test_empty_input_produces_empty_model_and_no_rows(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert tuple(score_texts(documents(spark, [(1, "two words")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_word_unseen_in_branch_requires_single_lookup(monkeypatch):
    router = ShardRouter(
        ContextTree(DISCOUNT), max_depth=1, shards=1, common_words=np.array([END_TOKEN])
    )

    def make_shard_payload(*texts):
        return dict(router.cells(Tokens.of(TextBuffer.of(list(texts)))))[0]

    shard = BranchShard.grow(router, [make_shard_payload(*["p q"] * LEAST)], LEAST)
    shard.tree.retained[:] = True
    lookups, original_counts = [], Predictor.counts

    def spy_counts(predictor, words, states):
        lookups.extend(words)
        return original_counts(predictor, words, states)

    monkeypatch.setattr(Predictor, "counts", spy_counts)
    corrections = shard.corrections(*router.read(make_shard_payload("q p"))[1:])
    assert corrections.tolist() == pytest.approx([math.log10(DISCOUNT / LEAST)] * 3)
    assert len(lookups) == 3
