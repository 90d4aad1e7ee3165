"""Word shingling, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from meterbook.llm.arrays import (
    combine_hashes,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from meterbook.llm.texts import TextBuffer

_SEED = 5
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values. Two sets are candidates if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves at least ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class Shingles:
    """The 64-bit hashes of each text's word n-grams, including duplicates, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, size: int) -> Shingles:
        """Shingle texts, lowercasing A-Z and splitting on ASCII whitespace. Fewer than ``size`` words form one n-gram."""
        words = texts.lowered().split()
        codes, vocabulary = words.hashed()
        counts = words.counts()
        padding = np.maximum(size - counts, 0)
        padded = np.insert(vocabulary[codes], np.repeat(words.offsets[1:], padding), 0)
        num_windows = max(len(padded) - size + 1, 0)
        hashes = padded[:num_windows]
        for shift in range(1, size):
            hashes = combine_hashes(hashes, padded[shift : shift + num_windows])
        lengths = np.where(counts > 0, counts + padding - size + 1, 0)
        return cls(
            hashes[expand_ranges(lengths_to_offsets(counts + padding)[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return one row of band hashes for each text that has an n-gram. Different bands never share a hash."""
        starts = self.offsets[:-1][np.diff(self.offsets) > 0]
        factors = (
            np.random.RandomState(_SEED).randint(
                2**32, size=(banding.rows, banding.bands), dtype=np.uint32
            )
            | 1
        )
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        bands = np.repeat(
            np.arange(banding.bands, dtype=np.uint64)[:, None], len(starts), axis=1
        )
        for row in factors:
            min_hashes = [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in row
            ]
            bands = combine_hashes(bands, np.array(min_hashes))
        return np.ascontiguousarray(bands.T).view(np.int64)

    def similarities(self) -> np.ndarray:
        """Return exact pairwise Jaccard similarities, valid off the diagonal only. Every text must have an n-gram."""
        num_texts = len(self.offsets) - 1
        memberships = pd.unique(
            pd.factorize(self.hashes)[0] * num_texts
            + offsets_to_segment_ids(self.offsets)
        )
        shingle_ids, text_ids = np.divmod(np.sort(memberships), num_texts)
        set_sizes = np.bincount(text_ids, minlength=num_texts)
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_ids = text_ids[is_shared[shingle_ids]]
        intersections = np.zeros((num_texts, num_texts))
        num_shared = int(is_shared.sum())
        chunk_size = math.ceil(_MATRIX_CELLS / num_texts)
        for start in range(0, num_shared, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (num_texts, min(chunk_size, num_shared - start)), np.float32
            )
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            intersections += incidence @ incidence.T
        return intersections / (set_sizes[:, None] + set_sizes - intersections)
