"""The two parts of a probabilistic suffix tree: its contexts and its sharded next-word counts.

The *trunk* is the set of contexts too frequent for a single shard. It is small, so every task gets a full copy.
Its counts grow with the vocabulary and are sharded by the *next* word, so a single shard holds all trunk
counts for a given word. All other contexts are handled in :mod:`meterbook.llm.context_branches`.
Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd

from meterbook.llm.arrays import (
    combine_hashes,
    offsets_to_segment_ids,
    run_offsets,
    runs,
)
from meterbook.llm.tasks import serialize_arrays, unpack
from meterbook.llm.texts import TextBuffer

ROOT = 0
NO_STATE = -1

# End-of-text token. It also serves as the start-of-text marker in a context.
END_TOKEN = np.uint64(0)

_STATE_BITS = 32
_MIN_MERGE_SIZE = 2**20
_TEST_BATCH_SIZE = 2**17

# Start the hash table small and let it grow with the distinct words so it stays in the CPU cache.
_DISTINCT_HINT = 2**16


def assign_shards(words: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition word hashes and return their shard ids, preserving hash order."""
    return ((words >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


@dataclass(frozen=True)
class Tokens:
    """A block's lowercased words as indices into a sorted vocabulary, with ``END_TOKEN`` after each text."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Tokens:
        """Tokenize texts on ASCII whitespace."""
        words = texts.lowered().split()
        codes, hashes = pd.factorize(words.fingerprints(), size_hint=_DISTINCT_HINT)
        vocabulary, vocab_indices = np.unique(
            np.append(hashes, END_TOKEN), return_inverse=True
        )
        terminated_codes = np.insert(
            vocab_indices[codes], words.offsets[1:], vocab_indices[-1]
        )
        return cls(
            vocabulary, terminated_codes, words.offsets + np.arange(len(words.offsets))
        )


@dataclass(frozen=True)
class WordStateEntries:
    """(word, state, value) triples, sorted by word and state. The value is usually a count."""

    words: np.ndarray
    states: np.ndarray
    values: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> WordStateEntries:
        return WordStateEntries(
            self.words[index], self.states[index], self.values[index]
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct words and a bit-packed (word index, state) key for each entry."""
        offsets = run_offsets(self.words)
        return (
            self.words[offsets[:-1]],
            offsets_to_segment_ids(offsets) << _STATE_BITS | self.states,
        )

    def payload(self) -> bytes:
        """Serialize the entries into a cell payload, run-length encoding the words."""
        offsets = run_offsets(self.words)
        arrays = (np.diff(offsets), self.states, self.values)
        downcast = (
            array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
        )
        return serialize_arrays(self.words[offsets[:-1]], *downcast)

    def cells(self, shard_ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Group the entries by their shard ids and yield a (shard, payload) pair per shard."""
        order = np.argsort(shard_ids, kind="stable")
        return (
            (shard, self[order[rows]].payload())
            for shard, rows in runs(shard_ids[order])
        )

    @classmethod
    def read(cls, payload: bytes) -> WordStateEntries:
        """Deserialize entries from a payload."""
        words, run_lengths, states, values = unpack(payload)
        return cls(
            np.repeat(words, run_lengths.astype(np.int64)),
            states.astype(np.int64),
            values.astype(np.int64),
        )

    @classmethod
    def count(
        cls, vocabulary: np.ndarray, codes: np.ndarray, states: np.ndarray
    ) -> WordStateEntries:
        """Count how often each word follows each state. ``codes`` are indices into the sorted vocabulary."""
        keys, counts = np.unique(codes << _STATE_BITS | states, return_counts=True)
        return cls(vocabulary[keys >> _STATE_BITS], keys & (2**_STATE_BITS - 1), counts)

    @classmethod
    def total(cls, parts: Iterable[WordStateEntries]) -> WordStateEntries:
        """Sum partial counts incrementally, so memory scales with distinct entries, not the number of parts."""
        pending = [
            cls(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        size = 0
        for part in parts:
            pending.append(part)
            size += len(part.words)
            if size > max(_MIN_MERGE_SIZE, len(pending[0].words)):
                pending, size = [cls._add(pending)], 0
        return cls._add(pending)

    @classmethod
    def _add(cls, parts: list[WordStateEntries]) -> WordStateEntries:
        part_words, keys = zip(*(part.keys() for part in parts))
        vocabulary = np.sort(np.concatenate(part_words))
        vocabulary = vocabulary[run_offsets(vocabulary)[:-1]]
        codes = [
            np.searchsorted(vocabulary, words)[packed >> _STATE_BITS]
            for words, packed in zip(part_words, keys)
        ]
        keys = np.concatenate(codes) << _STATE_BITS | np.concatenate(
            [part.states for part in parts]
        )
        # Each part is already sorted, so the stable sort only has to merge them.
        order = np.argsort(keys, kind="stable")
        keys, values = (
            keys[order],
            np.concatenate([part.values for part in parts])[order],
        )
        run_starts = run_offsets(keys)[:-1]
        keys = keys[run_starts]
        return cls(
            vocabulary[keys >> _STATE_BITS],
            keys & (2**_STATE_BITS - 1),
            np.add.reduceat(values, run_starts),
        )


@dataclass(frozen=True)
class ContextTree:
    """Candidate contexts, numbered so that parents precede their children. State 0 is the empty context.

    In the trunk, a context's key is the hash of its last word and the state of the preceding words. Its
    parent is the context without its first word, and its fallback is its longest retained proper suffix.
    ``totals`` and ``kinds`` hold the number of tokens and of distinct words that follow it.
    """

    discount: float
    keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    depths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    parents: np.ndarray = field(default_factory=lambda: np.array([ROOT]))
    fallbacks: np.ndarray = field(default_factory=lambda: np.array([ROOT]))
    retained: np.ndarray = field(default_factory=lambda: np.array([True]))
    totals: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    kinds: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @property
    def depth(self) -> int:
        """The number of words in the longest candidate context."""
        return int(self.depths.max())

    def retained_suffixes(self, states: np.ndarray) -> np.ndarray:
        """Map each state to itself if it is retained, otherwise to its fallback."""
        return np.where(self.retained[states], states, self.fallbacks[states])

    def appended(self, **arrays: np.ndarray) -> ContextTree:
        """Return a copy of the tree with new contexts appended, given as one array per field."""
        return replace(
            self,
            **{
                name: np.concatenate([getattr(self, name), values])
                for name, values in arrays.items()
            },
        )

    def extended(
        self,
        keys: np.ndarray,
        parents: np.ndarray,
        totals: np.ndarray,
        kinds: np.ndarray,
    ) -> ContextTree:
        """Return a copy of the tree with new candidates, initially marked as not retained."""
        return self.appended(
            keys=keys,
            depths=self.depths[parents] + 1,
            parents=parents,
            fallbacks=self.retained_suffixes(parents),
            retained=np.zeros(len(keys), bool),
            totals=totals,
            kinds=kinds,
        )

    def deepened(self, states: np.ndarray, words: np.ndarray) -> ContextTree:
        """Return the trunk with a new level of candidates, formed by appending each word to its context."""
        suffix_keys = combine_hashes(words, self.parents[states])
        parents = np.where(
            states == ROOT, ROOT, pd.Index(self.keys).get_indexer(suffix_keys)
        )
        zeros = np.zeros(len(states), np.int64)
        return self.extended(
            combine_hashes(words, states), parents, totals=zeros, kinds=zeros
        )

    def longest(self, tokens: Tokens) -> np.ndarray:
        """Return the longest candidate context in the trunk that precedes each token."""
        index = pd.Index(self.keys)
        num_tokens = len(tokens.codes)
        positions = np.arange(num_tokens)
        states = np.full(num_tokens, ROOT)
        longest = np.full(num_tokens, ROOT)
        for level in range(self.depth):
            if level:
                states = index.get_indexer(
                    combine_hashes(tokens.vocabulary[tokens.codes[positions]], states)
                )
            else:
                states = index.get_indexer(
                    combine_hashes(tokens.vocabulary, np.array([ROOT]))
                )[tokens.codes]
            matched = np.flatnonzero(states != NO_STATE)
            # Wrap around: the block's final END_TOKEN is also the start marker for its first text.
            positions = (positions[matched] + 1) % num_tokens
            states = states[matched]
            longest[positions] = states
        return longest


class Predictor:
    """Smoothed next-word probabilities for the words in one shard.

    The empty context uses add-0.5 smoothing, with one extra slot for all out-of-vocabulary words. Every
    other context uses absolute discounting and redistributes the freed mass by its fallback's probabilities.
    """

    def __init__(self, tree: ContextTree, counts: WordStateEntries) -> None:
        # Missing pairs resolve to index -1, which points at the appended zero count.
        self._tree = tree
        self._counts = np.append(counts.values, 0)
        self._pairs = pd.Index(combine_hashes(counts.words, counts.states))

    def counts(self, words: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the training count of each (word, state) pair."""
        return self._counts[self._pairs.get_indexer(combine_hashes(words, states))]

    def _smoothed(
        self, counts: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted probability and the backoff weight for each (count, state) pair."""
        tree, counts = self._tree, counts - left_out
        totals = tree.totals[states] - left_out
        num_distinct = tree.kinds[states] - left_out * (counts == 0)
        return (
            np.maximum(counts - tree.discount, 0) / totals,
            tree.discount * num_distinct / totals,
        )

    def probabilities(
        self, words: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return P(word | state) for each pair. Pass ``left_out=1`` for leave-one-out estimates."""
        tree = self._tree
        counts = self.counts(words, states)
        probs = (counts - left_out + 0.5) / (
            tree.totals[ROOT] - left_out + 0.5 * (tree.kinds[ROOT] + 1)
        )
        if len(non_root := np.flatnonzero(states != ROOT)):
            discounted, weights = self._smoothed(
                counts[non_root], states[non_root], left_out
            )
            probs[non_root] = discounted + weights * self.probabilities(
                words[non_root], tree.fallbacks[states[non_root]], left_out
            )
        return probs

    def lifts(
        self, words: np.ndarray, states: np.ndarray, first_state: int
    ) -> np.ndarray:
        """Return P(word | state) / P(word | fallback), using the longest fallback numbered below ``first_state``."""
        discounted, weights = self._smoothed(self.counts(words, states), states)
        states = self._tree.fallbacks[states]
        while len(active := np.flatnonzero(states >= first_state)):
            level_probs, level_weights = self._smoothed(
                self.counts(words[active], states[active]), states[active]
            )
            discounted[active] += weights[active] * level_probs
            weights[active] *= level_weights
            states[active] = self._tree.fallbacks[states[active]]
        seen = np.flatnonzero(discounted)
        weights[seen] += discounted[seen] / self.probabilities(
            words[seen], states[seen]
        )
        return weights

    def gains(self, entries: WordStateEntries) -> np.ndarray:
        """Return each state's log-likelihood gain over its fallback, in nats, on the tokens counted in ``entries``.

        Uses leave-one-out estimates. Otherwise, the many words that follow a context only once, by
        chance, would make every context look informative.
        """
        log_ratios = np.zeros(len(entries.words))
        for start in range(0, len(log_ratios), _TEST_BATCH_SIZE):
            batch = entries[start : start + _TEST_BATCH_SIZE]
            discounted, weights = self._smoothed(batch.values, batch.states, left_out=1)
            fallback_probs = self.probabilities(
                batch.words, self._tree.fallbacks[batch.states], left_out=1
            )
            log_ratios[start : start + _TEST_BATCH_SIZE] = np.log(
                discounted / fallback_probs + weights
            )
        return np.bincount(
            entries.states, entries.values * log_ratios, len(self._tree.keys)
        )
