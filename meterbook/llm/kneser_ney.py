"""A character-level interpolated Kneser-Ney model, stored as sorted arrays of n-gram hashes.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), with one discount per order. Each n-gram is a row of code points in text order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterbook.llm.arrays import combine_hashes, lookup_sorted

UNICODE_SIZE = 0x110000


def suffix_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Hash every suffix of each row, from the empty suffix up to the full row."""
    hashes = [np.zeros(len(ngrams), np.uint64)]
    for column in ngrams.T[::-1]:
        hashes.append(combine_hashes(hashes[-1], column))
    return hashes


@dataclass(frozen=True)
class NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for a single order."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


def _build_level(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[NgramLevel, np.ndarray]:
    """Build one level from n-gram counts and return it with the deduplicated n-grams."""
    hashes, first_indices, ngram_ids = np.unique(
        suffix_hashes(ngrams)[-1], return_index=True, return_inverse=True
    )
    ngrams = ngrams[first_indices]
    counts = np.bincount(ngram_ids, counts)
    n1 = np.sum(counts == 1) + 1
    n2 = np.sum(counts == 2) + 1
    discount = n1 / (n1 + 2 * n2)
    contexts, context_ids = np.unique(
        suffix_hashes(ngrams[:, :-1])[-1], return_inverse=True
    )
    totals = np.bincount(context_ids, counts)
    backoff_weights = discount * np.bincount(context_ids) / totals
    return (
        NgramLevel(
            hashes, (counts - discount) / totals[context_ids], contexts, backoff_weights
        ),
        ngrams,
    )


def estimate_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Estimate all levels, lowest order first, from highest-order n-gram counts. Duplicate n-grams are allowed.

    Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        level, distinct_ngrams = _build_level(ngrams, counts)
        levels.append(level)
        ngrams = distinct_ngrams[:, 1:]
        counts = np.ones(len(distinct_ngrams))
    return levels[::-1]


def compute_surprisals(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """For each model and n-gram, return the surprisal in bits of the last character given its context."""
    ngram_hashes = suffix_hashes(ngrams)[1:]
    context_hashes = suffix_hashes(ngrams[:, :-1])
    probs = np.full((len(models), len(ngrams)), 1 / UNICODE_SIZE)
    for levels, query_ngrams, query_contexts in zip(
        zip(*models), ngram_hashes, context_hashes
    ):
        # Deduplicate and sort the hashes so lookups read each array in a single forward pass.
        query_ngrams, ngram_ids = np.unique(query_ngrams, return_inverse=True)
        query_contexts, context_ids = np.unique(query_contexts, return_inverse=True)
        for model_probs, level in zip(probs, levels):
            model_probs *= lookup_sorted(
                level.contexts, level.leftovers, query_contexts, 1.0
            )[context_ids]
            model_probs += lookup_sorted(
                level.grams, level.probabilities, query_ngrams, 0.0
            )[ngram_ids]
    return -np.log2(probs)
