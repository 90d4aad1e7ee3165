"""Sharded branches of a probabilistic suffix tree, covering all contexts outside the shared trunk.

A branch is a context whose parent is in the trunk, plus every longer context that has it as a suffix.
Branches are hash-partitioned by that context, so one shard has all of a branch's tokens and can count,
prune and score it locally. A shard only lacks the trunk counts for its words, which it fetches once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd

from meterbook.llm.arrays import combine_hashes, offsets_to_segment_ids, runs
from meterbook.llm.context_tree import (
    END_TOKEN,
    NO_STATE,
    ROOT,
    ContextTree,
    WordStateEntries,
    Predictor,
    Tokens,
    assign_shards,
)
from meterbook.llm.tasks import serialize_arrays, unpack

_CONTEXT_FIELDS = (
    "keys",
    "depths",
    "parents",
    "fallbacks",
    "retained",
    "totals",
    "kinds",
)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _pack_payloads(payloads: Iterable[bytes]) -> bytes:
    return serialize_arrays(*(np.frombuffer(payload, np.uint8) for payload in payloads))


def _unpack_payloads(payload: bytes) -> list[bytes]:
    return [part.tobytes() for part in unpack(payload)]


@dataclass(frozen=True)
class ShardRouter:
    """Routes each token and its preceding words to the shard that owns its branch.

    To keep payloads small, ``common_words`` are dictionary-encoded and all other words are sent as hashes.
    """

    trunk: ContextTree
    max_depth: int
    shards: int
    common_words: np.ndarray

    @cached_property
    def _numbered_words(self) -> np.ndarray:
        # Id 0 is reserved for words sent as full hashes.
        return np.append(END_TOKEN, self.common_words)

    @cached_property
    def _common_index(self) -> pd.Index:
        return pd.Index(self.common_words)

    def cells(self, tokens: Tokens) -> Iterator[tuple[int, bytes]]:
        """Yield each shard id with its serialized tokens, skipping tokens whose contexts are all in the trunk."""
        # Each shard gathers from these arrays by random access, which is faster with narrow dtypes.
        trunk_states = _downcast(self.trunk.longest(tokens))
        text_ids = _downcast(offsets_to_segment_ids(tokens.offsets))
        lengths = np.full(
            len(text_ids), self.max_depth, np.min_scalar_type(self.max_depth)
        )
        for length in range(self.max_depth - 1, 0, -1):
            lengths[
                tokens.offsets[:-1][np.diff(tokens.offsets) >= length] + length - 1
            ] = length
        depths = _downcast(self.trunk.depths).take(trunk_states)
        positions = np.flatnonzero(lengths > depths)
        # Index -1 wraps to the block's final END token, which also serves as the first text's start marker.
        branch_keys = combine_hashes(
            tokens.vocabulary[tokens.codes[positions - depths[positions] - 1]],
            trunk_states[positions],
        )
        shard_ids = assign_shards(branch_keys, self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        word_ids = (self._common_index.get_indexer(tokens.vocabulary) + 1).astype(
            np.uint32
        )[tokens.codes]
        for shard_id, shard_slice in runs(shard_ids[order]):
            shard_positions = positions[order[shard_slice]]
            shard_depths = depths[shard_positions]
            shard_lengths = lengths[shard_positions]
            branch_starts, branch_lengths = (
                shard_positions - shard_depths - 1,
                shard_lengths - shard_depths,
            )
            word_positions = np.concatenate(
                [
                    shard_positions,
                    *(
                        branch_starts[branch_lengths > step] - step
                        for step in range(self.max_depth)
                    ),
                ]
            )
            shard_word_ids = word_ids[word_positions]
            arrays = (
                trunk_states[shard_positions],
                shard_lengths,
                np.diff(text_ids[shard_positions], prepend=0),
                shard_word_ids & 255,
                shard_word_ids >> 8 & 255,
                shard_word_ids >> 16,
                tokens.vocabulary[tokens.codes[word_positions[shard_word_ids == 0]]],
            )
            # These arrays have very different distributions, so they compress better separately.
            yield shard_id, _pack_payloads(
                serialize_arrays(_downcast(array)) for array in arrays
            )

    def read(self, payload: bytes) -> tuple[np.ndarray, ...]:
        """Deserialize each token's text id, longest trunk context, context length beyond the trunk, and words.

        Row 0 of the words array is the token itself; later rows are the words before its trunk context, nearest first.
        """
        (
            trunk_states,
            lengths,
            text_id_deltas,
            low_bits,
            middle_bits,
            high_bits,
            rare_hashes,
        ) = (unpack(part)[0] for part in _unpack_payloads(payload))
        word_ids = (
            high_bits.astype(np.uint32) << 16
            | middle_bits.astype(np.uint16) << 8
            | low_bits
        )
        hashes = self._numbered_words.take(word_ids)
        hashes[np.flatnonzero(word_ids == 0)] = rare_hashes
        branch_lengths = (lengths - self.trunk.depths.take(trunk_states)).astype(
            lengths.dtype
        )
        words = np.zeros((self.max_depth + 1, len(trunk_states)), np.uint64)
        words[
            np.arange(len(words), dtype=branch_lengths.dtype)[:, None] <= branch_lengths
        ] = hashes
        return (
            np.cumsum(text_id_deltas, dtype=np.int32),
            trunk_states,
            branch_lengths,
            words,
        )


@dataclass(frozen=True)
class BranchShard:
    """One shard's context tree and counts. ``tree`` holds the trunk, then the branches starting at state ``first``.

    Each branch context is keyed by the hash of its earliest word and its parent state.
    """

    tree: ContextTree
    first: int
    counts: WordStateEntries

    @classmethod
    def grow(
        cls, router: ShardRouter, payloads: Iterable[bytes], min_count: int
    ) -> BranchShard:
        """Build a shard from the contexts that occur at least ``min_count`` times, with their next-word counts."""
        _, states, branch_lengths, words = (
            np.concatenate(parts, axis=-1) for parts in zip(*map(router.read, payloads))
        )
        codes, vocabulary = pd.factorize(words[0], sort=True)
        tree = router.trunk
        positions = np.arange(len(states))
        level_counts = []
        for step in range(1, len(words)):
            active = branch_lengths[positions] >= step
            positions = positions[active]
            states = states[active]
            context_ids, keys = pd.factorize(
                combine_hashes(words[step][positions], states)
            )
            totals = np.bincount(context_ids)
            parents = np.zeros(len(keys), np.int64)
            parents[context_ids] = states
            is_frequent = totals >= min_count
            num_states = len(tree.keys)
            active = np.flatnonzero(is_frequent[context_ids])
            positions = positions[active]
            states = (num_states + np.cumsum(is_frequent) - 1)[context_ids[active]]
            level_counts.append(
                WordStateEntries.count(vocabulary, codes[positions], states)
            )
            distinct_counts = np.bincount(level_counts[-1].states - num_states)
            tree = tree.extended(
                keys[is_frequent],
                parents[is_frequent],
                totals=totals[is_frequent],
                kinds=distinct_counts,
            )
        del words, codes
        return cls(tree, len(router.trunk.keys), WordStateEntries.total(level_counts))

    def payload(self) -> bytes:
        """Serialize the branches and their counts, excluding the trunk."""
        contexts = serialize_arrays(
            *(getattr(self.tree, name)[self.first :] for name in _CONTEXT_FIELDS)
        )
        return _pack_payloads([contexts, self.counts.payload()])

    @classmethod
    def read(cls, trunk: ContextTree, payload: bytes) -> BranchShard:
        """Deserialize the branches in ``payload`` and attach them to ``trunk``."""
        contexts, counts = _unpack_payloads(payload)
        tree = trunk.appended(**dict(zip(_CONTEXT_FIELDS, unpack(contexts))))
        return cls(tree, len(trunk.keys), WordStateEntries.read(counts))

    def lacking(self) -> WordStateEntries:
        """Return the (word, trunk context) pairs whose counts these branches need for backoff."""
        pairs = self.counts[self.tree.parents[self.counts.states] < self.first]
        parts = []
        while len(pairs.words):
            parts.append(
                WordStateEntries(
                    pairs.words,
                    self.tree.fallbacks[pairs.states],
                    np.zeros_like(pairs.values),
                )
            )
            pairs = parts[-1][parts[-1].states != ROOT]
        return WordStateEntries.total(parts)

    def tested(self, min_divergence: float) -> BranchShard:
        """Return a shard retaining only contexts that meet ``min_divergence``, and their counts.

        The trunk counts listed by :meth:`lacking` must already be present.
        """
        tree = replace(
            self.tree,
            fallbacks=self.tree.fallbacks.copy(),
            retained=self.tree.retained.copy(),
        )
        predictor = Predictor(tree, self.counts)
        is_branch = np.arange(len(tree.keys)) >= self.first
        for depth in range(1, tree.depth + 1):
            level_mask = is_branch & (tree.depths == depth)
            tree.fallbacks[level_mask] = tree.retained_suffixes(
                tree.parents[level_mask]
            )
            gains = predictor.gains(self.counts[level_mask[self.counts.states]])
            tree.retained[level_mask] = (
                gains[level_mask] / tree.totals[level_mask] >= min_divergence
            )
        return BranchShard(
            tree, self.first, self.counts[tree.retained[self.counts.states]]
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tree.keys[self.first :])

    @cached_property
    def _predictor(self) -> Predictor:
        return Predictor(self.tree, self.counts)

    def corrections(
        self, trunk_states: np.ndarray, branch_lengths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each token's log10 probability under its longest retained context minus that under the trunk.

        Trunk counts may be missing for a word that never occurred in its branch. In that case the trunk
        probability is just a factor of the branch probability and cancels out.
        """
        positions = np.arange(len(trunk_states))
        states = trunk_states.astype(np.int64)
        for step in range(1, len(words)):
            positions = positions[branch_lengths[positions] >= step]
            context_ids = self._index.get_indexer(
                combine_hashes(words[step][positions], states[positions])
            )
            active = np.flatnonzero(context_ids != NO_STATE)
            positions = positions[active]
            states[positions] = self.first + context_ids[active]
        states = self.tree.retained_suffixes(states)
        positions = np.flatnonzero(states >= self.first)
        corrections = np.zeros(len(trunk_states))
        corrections[positions] = np.log10(
            self._predictor.lifts(words[0][positions], states[positions], self.first)
        )
        return corrections
