"""Variable-order word language model (probabilistic suffix tree), trained and scored on Spark.

Implements Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context that meets a fixed minimum
count is retained if its next-word distribution diverges enough from that of its longest retained
suffix. Each token is scored using its longest retained context.

The trunk holds the few contexts too frequent for a single shard and is built one level per pass over
the corpus. One more pass builds the remaining contexts as branches, sharded by context hash. The
trunk/branch boundary only determines where a context is stored and does not affect scores.

Branches and next-word counts cover the whole corpus and stay distributed. During scoring, each block
of texts shuffles its tokens to the shards holding their word counts and branches, which return
per-document partial sums. Hot words are replicated across several shards to mitigate skew.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    expand_ranges,
    lookup_sorted,
    offsets_to_segment_ids,
    run_offsets,
)
from meterbook.llm.context_branches import BranchShard, ShardRouter
from meterbook.llm.context_tree import (
    END_TOKEN,
    ROOT,
    ContextTree,
    WordStateEntries,
    Predictor,
    Tokens,
    assign_shards,
)
from meterbook.llm.tasks import (
    Columns,
    repartition_by_modulo,
    map_batches,
    map_groups,
    map_shards,
    single_row_batch,
    serialize_arrays,
    iter_rows,
    shard_count,
    unpack,
)
from meterbook.llm.texts import blocks
from meterbook.session import materialize, session_settings

_BLOCK_BYTES = 4 * 2**20
_SHARD_BYTES = 32 * 2**20

# A word gets one replica for each multiple of this fraction of the average shard load.
_HOT_WORD_FRACTION = 0.25

# Contexts that reach this fraction of the average shard load are stored in the trunk instead of a branch.
_TRUNK_FRACTION = 0.25

# Words that reach this fraction of all tokens are sent to branch shards as compact ids instead of hashes.
_COMMON_WORD_FRACTION = 2**-22

# Scoring is split into this many sequential passes so that only one pass's tokens are on disk at a time.
_SCORING_PASSES = 2

_CELL_SCHEMA = "shard int, payload binary"
_SHARD_EXCHANGE_SCHEMA = "shard int, sender int, payload binary"
_BRANCH_SCHEMA = "shard int, payload binary, candidates long, retained long"
_LEVEL_SCHEMA = (
    "shard int, payload binary, sums array<binary>, "
    "frequent_states array<long>, frequent_words array<long>, frequent_counts array<long>"
)
_MESSAGE_SCHEMA = "shard int, block long, payload binary, doc_ids array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """Fitted model: materialized trunk ``counts`` and ``branches``, plus relative frequencies of trunk words."""

    router: ShardRouter
    counts: DataFrame
    branches: DataFrame
    frequent_words: np.ndarray
    frequent_shares: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.router.trunk.totals[ROOT])

    def count_contexts(self) -> tuple[int, int]:
        """Return the numbers of retained and candidate contexts, including the empty context."""
        trunk, (retained, candidates) = (
            self.router.trunk,
            self.branches.groupBy().sum("retained", "candidates").first(),
        )
        return int(trunk.retained.sum()) + (retained or 0), len(trunk.keys) + (
            candidates or 0
        )


def _materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and let Spark clean up its upstream shuffle files, which are not read again."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def _partial_sums_by_state(sums: np.ndarray, num_shards: int) -> list[bytes]:
    """Partition a shard's partial sums (one column per state) into one payload per reducer."""
    states = np.flatnonzero(sums.any(axis=0))
    num_reducers = math.isqrt(num_shards)
    return [
        serialize_arrays(bucket, *sums[:, bucket])
        for bucket in (
            states[states % num_reducers == reducer] for reducer in range(num_reducers)
        )
    ]


def _sum_by_state(
    cells_df: DataFrame, num_shards: int, shape: tuple[int, int]
) -> np.ndarray:
    """Sum :func:`_partial_sums_by_state` across shards, collecting only the totals to the driver."""

    def sum_payloads(payloads: Iterable[bytes]) -> np.ndarray:
        sums = np.zeros(shape)
        for states, *values in map(unpack, payloads):
            sums[:, states] += values
        return sums

    def reduce_shard(cells: Iterator[dict]) -> Iterator[Columns]:
        yield {
            "payload": _partial_sums_by_state(
                sum_payloads(cell["payload"] for cell in cells), 1
            )
        }

    return sum_payloads(
        row.payload
        for row in map_shards(
            cells_df, math.isqrt(num_shards), reduce_shard, "payload binary"
        ).collect()
    )


def _count_level(
    docs: DataFrame, tree: ContextTree, num_shards: int, min_count: int
) -> DataFrame:
    """Count next words for the deepest contexts and materialize one row per shard.

    Each row holds the counts, their per-state sums, and the entries with a count of at least ``min_count``.
    """

    def count_next_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, texts in blocks(batch["text"], _BLOCK_BYTES):
                tokens = Tokens.of(texts)
                states = tree.longest(tokens)
                is_deepest = tree.depths[states] == tree.depth
                counts = WordStateEntries.count(
                    tokens.vocabulary, tokens.codes[is_deepest], states[is_deepest]
                )
                for shard, payload in counts.cells(
                    assign_shards(counts.words, num_shards)
                ):
                    yield single_row_batch(shard=shard, payload=payload)

    def merge_counts(cells: Iterator[dict]) -> Iterator[Columns]:
        counts = WordStateEntries.total(
            WordStateEntries.read(cell["payload"]) for cell in cells
        )
        state_stats = np.array(
            [np.bincount(counts.states, counts.values), np.bincount(counts.states)]
        )
        frequent = counts[counts.values >= min_count]
        yield single_row_batch(
            shard=int(assign_shards(counts.words[:1], num_shards)[0]),
            payload=counts.payload(),
            sums=_partial_sums_by_state(state_stats, num_shards),
            frequent_states=frequent.states,
            frequent_words=frequent.words.view(np.int64),
            frequent_counts=frequent.values,
        )

    return _materialize_and_free_shuffles(
        map_shards(
            map_batches(docs, count_next_words, _CELL_SCHEMA),
            num_shards,
            merge_counts,
            _LEVEL_SCHEMA,
        ),
        "next-words",
    )


def _with_totals(
    tree: ContextTree, level_df: DataFrame, num_shards: int
) -> ContextTree:
    cells_df = level_df.select(F.posexplode("sums").alias("shard", "payload"))
    totals, distinct_counts = _sum_by_state(
        cells_df, num_shards, (2, len(tree.keys))
    ).astype(np.int64)
    return replace(
        tree, totals=tree.totals + totals, kinds=tree.kinds + distinct_counts
    )


def _collect_frequent_pairs(level_df: DataFrame, min_count: int) -> WordStateEntries:
    pairs_df = level_df.select(
        F.inline(F.arrays_zip("frequent_words", "frequent_states", "frequent_counts"))
    )
    words, states, counts = (
        column.to_numpy()
        for column in pairs_df.filter(F.col("frequent_counts") >= min_count).toArrow()
    )
    entries = WordStateEntries(words.view(np.uint64), states, counts)
    return entries[np.lexsort((entries.states, entries.words))]


def _kl_divergences(
    tree: ContextTree, counts_df: DataFrame, num_shards: int, first_state: int
) -> np.ndarray:
    """Return the KL divergence, in nats, of each context from its backoff context, starting at ``first_state``."""

    def compute_gains(cells: Iterator[dict]) -> Iterator[Columns]:
        entries = WordStateEntries.total(
            WordStateEntries.read(cell["payload"]) for cell in cells
        )
        gains = Predictor(tree, entries).gains(entries[entries.states >= first_state])
        payloads = _partial_sums_by_state(gains[None], num_shards)
        yield {"shard": range(len(payloads)), "payload": payloads}

    (gains,) = _sum_by_state(
        map_shards(counts_df, num_shards, compute_gains, _CELL_SCHEMA),
        num_shards,
        (1, len(tree.keys)),
    )
    return gains[first_state:] / tree.totals[first_state:]


def _fit_branches(
    docs: DataFrame,
    router: ShardRouter,
    counts_df: DataFrame,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Build branches, test their divergence using the trunk's ``counts_df``, and materialize one row per shard."""
    trunk, num_shards = router.trunk, router.shards

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, texts in blocks(batch["text"], _BLOCK_BYTES):
                yield from (
                    single_row_batch(shard=shard, payload=payload)
                    for shard, payload in router.cells(Tokens.of(texts))
                )

    def build_candidates(cells: Iterator[dict]) -> Iterator[Columns]:
        first = next(cells)
        branches = BranchShard.grow(
            router,
            (cell["payload"] for cell in itertools.chain([first], cells)),
            min_count,
        )
        yield single_row_batch(
            shard=first["shard"], sender=None, payload=branches.payload()
        )
        missing = branches.lacking()
        for shard, payload in missing.cells(assign_shards(missing.words, num_shards)):
            yield single_row_batch(shard=shard, sender=first["shard"], payload=payload)

    def lookup_trunk_counts(cells: Iterator[dict]) -> Iterator[Columns]:
        predictor = Predictor(trunk, WordStateEntries.total([]))
        for is_counts_group, group in itertools.groupby(
            cells, lambda cell: cell["sender"] is None
        ):
            if is_counts_group:
                predictor = Predictor(
                    trunk,
                    WordStateEntries.total(
                        WordStateEntries.read(cell["payload"]) for cell in group
                    ),
                )
            else:
                for cell in group:
                    request = WordStateEntries.read(cell["payload"])
                    response = replace(
                        request, values=predictor.counts(request.words, request.states)
                    )
                    yield single_row_batch(
                        shard=cell["sender"],
                        sender=cell["shard"],
                        payload=response.payload(),
                    )

    def select_contexts(cells: Iterator[dict]) -> Iterator[Columns]:
        branch_cell = next(cells)
        branches = BranchShard.read(trunk, branch_cell["payload"])
        trunk_counts = (WordStateEntries.read(cell["payload"]) for cell in cells)
        branches = replace(
            branches,
            counts=WordStateEntries.total(
                itertools.chain(trunk_counts, [branches.counts])
            ),
        )
        branches = branches.tested(min_divergence)
        is_retained = branches.tree.retained[branches.first :]
        yield single_row_batch(
            shard=branch_cell["shard"],
            payload=branches.payload(),
            candidates=len(is_retained),
            retained=int(is_retained.sum()),
        )

    # A shard's own data has a null sender, so it sorts ahead of messages from other shards.
    candidates_df = _materialize_and_free_shuffles(
        map_shards(
            map_batches(docs, route_tokens, _CELL_SCHEMA),
            num_shards,
            build_candidates,
            _SHARD_EXCHANGE_SCHEMA,
        ),
        "candidates",
    )
    requests_df = candidates_df.filter(F.isnotnull("sender")).unionByName(
        counts_df, allowMissingColumns=True
    )
    responses_df = map_shards(
        requests_df,
        num_shards,
        lookup_trunk_counts,
        _SHARD_EXCHANGE_SCHEMA,
        order=["sender"],
    )
    combined_df = candidates_df.filter(F.isnull("sender")).union(responses_df)
    return _materialize_and_free_shuffles(
        map_shards(
            combined_df, num_shards, select_contexts, _BRANCH_SCHEMA, order=["sender"]
        ),
        "branches",
    )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 10,
    min_divergence: float = 0.05,
    discount: float = 0.85,
) -> SuffixTreeModel:
    """Fit the model on the full text of every row in ``docs``.

    Null texts are treated as empty, and rows are not deduplicated.

    A context of up to ``max_depth`` words is a candidate if it precedes at least ``min_count`` tokens,
    regardless of corpus size. It is retained if it diverges from its backoff context by at least
    ``min_divergence`` nats. A model fitted on an empty corpus assigns probability 1 to every token.
    """
    if min_count < 2 or not 0 < discount < 1:
        raise ValueError("min_count must be at least 2 and discount between 0 and 1.")
    docs = docs.select("text")
    num_shards = shard_count(docs, _SHARD_BYTES)
    tree = ContextTree(discount)
    level_df = _count_level(docs, tree, num_shards, min_count)
    tree = _with_totals(tree, level_df, num_shards)
    counts_df = level_df.select("shard", "payload")
    num_tokens = int(tree.totals[ROOT])
    common_unigrams = _collect_frequent_pairs(
        level_df, math.ceil(_COMMON_WORD_FRACTION * num_tokens)
    )
    min_trunk_count = max(
        min_count, math.ceil(_TRUNK_FRACTION * num_tokens / num_shards)
    )
    trunk_unigrams = _collect_frequent_pairs(level_df, min_trunk_count)
    for depth in range(max_depth):
        pairs = (
            _collect_frequent_pairs(level_df, min_trunk_count)
            if depth
            else trunk_unigrams
        )
        # Contexts must not cross document boundaries.
        pairs = pairs[(pairs.words != END_TOKEN) | (pairs.states == ROOT)]
        if not len(pairs.words):
            break
        prev_retained = tree.retained
        tree = tree.deepened(pairs.states, pairs.words)
        level_df = _count_level(docs, tree, num_shards, min_trunk_count)
        tree = _with_totals(tree, level_df, num_shards)
        counts_df = counts_df.union(level_df.select("shard", "payload"))
        is_divergent = (
            _kl_divergences(tree, counts_df, num_shards, len(prev_retained))
            >= min_divergence
        )
        tree = replace(tree, retained=np.concatenate([prev_retained, is_divergent]))
    router = ShardRouter(
        tree,
        max_depth,
        num_shards,
        common_unigrams.words[np.argsort(-common_unigrams.values, kind="stable")],
    )
    branches_df = _fit_branches(docs, router, counts_df, min_count, min_divergence)
    return SuffixTreeModel(
        router,
        counts_df,
        branches_df,
        trunk_unigrams.words,
        trunk_unigrams.values / max(num_tokens, 1),
    )


@dataclass(frozen=True)
class _Scorer:
    """The four scoring stages: distribute counts, route requests, score them, and aggregate the results.

    ``hot_spreads`` holds each hot word's replica count. Replicas occupy consecutive shards starting at
    the word's primary shard. Branch shards are numbered after word shards.
    """

    router: ShardRouter
    hot_words: np.ndarray
    hot_spreads: np.ndarray

    @property
    def tree(self) -> ContextTree:
        """The trunk of the context tree."""
        return self.router.trunk

    @property
    def shards(self) -> int:
        """The number of word shards, which equals the number of branch shards."""
        return self.router.shards

    def _spreads(self, words: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.hot_words, self.hot_spreads, words, 1)

    def serve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Replicate the counts of retained contexts to every shard that serves their word."""
        for cell in iter_rows(batches):
            counts = WordStateEntries.read(cell["payload"])
            counts = counts[self.tree.retained[counts.states]]
            replica_counts = self._spreads(counts.words)
            target_shards = (
                expand_ranges(assign_shards(counts.words, self.shards), replica_counts)
                % self.shards
            )
            for shard, payload in counts[
                np.repeat(np.arange(len(replica_counts)), replica_counts)
            ].cells(target_shards):
                yield single_row_batch(
                    shard=shard, block=None, payload=payload, doc_ids=None
                )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Route each token to its word shard and branch shard. Only a block's first cell carries ``doc_ids``."""
        for batch in batches:
            for row_slice, texts in blocks(batch["text"], _BLOCK_BYTES):
                block_id = batch["row"][row_slice.start].as_py()
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                tokens = Tokens.of(texts)
                states = self.tree.retained_suffixes(self.tree.longest(tokens))
                order = np.argsort(tokens.codes * len(self.tree.keys) + states)
                salts = int(
                    np.random.default_rng(block_id).integers(2**31)
                ) % self._spreads(tokens.vocabulary)
                target_shards = (
                    assign_shards(tokens.vocabulary, self.shards) + salts
                ) % self.shards
                codes = tokens.codes[order]
                requests = WordStateEntries(
                    tokens.vocabulary[codes],
                    states[order],
                    offsets_to_segment_ids(tokens.offsets)[order],
                )
                branch_cells = (
                    (self.shards + shard, payload)
                    for shard, payload in self.router.cells(tokens)
                )
                for shard, payload in itertools.chain(
                    requests.cells(target_shards[codes]), branch_cells
                ):
                    yield single_row_batch(
                        shard=shard, block=block_id, payload=payload, doc_ids=doc_ids
                    )
                    doc_ids = None

    def answer(self, cells: Iterator[dict]) -> Iterator[Columns]:
        """Load a shard's counts or branches, which sort first, then score each block's requests."""
        first = next(cells)
        if first["shard"] < self.shards:
            yield from self._answer_from_trunk(itertools.chain([first], cells))
        elif first["block"] is None:
            branches = BranchShard.read(self.tree, first["payload"])
            for cell in cells:
                yield single_row_batch(
                    **cell
                    | {
                        "payload": _partial_corrections(
                            self.router, branches, cell["payload"]
                        )
                    }
                )

    def _answer_from_trunk(self, cells: Iterator[dict]) -> Iterator[Columns]:
        predictor = Predictor(self.tree, WordStateEntries.total([]))
        for is_counts_group, group in itertools.groupby(
            cells, lambda cell: cell["block"] is None
        ):
            if is_counts_group:
                predictor = Predictor(
                    self.tree,
                    WordStateEntries.total(
                        WordStateEntries.read(cell["payload"]) for cell in group
                    ),
                )
            else:
                yield from (
                    single_row_batch(
                        **cell
                        | {"payload": _partial_score_sums(predictor, cell["payload"])}
                    )
                    for cell in group
                )

    @staticmethod
    def add_up(cells: Iterator[dict]) -> Iterator[Columns]:
        """Aggregate a block's partial sums by document. The cell carrying ``doc_ids`` must come first."""
        first = next(cells)
        sums = np.zeros((4, len(first["doc_ids"])))
        for cell in itertools.chain([first], cells):
            doc_indices, *partial_sums = unpack(cell["payload"])
            # Branch shards return only the last metric, the score.
            sums[-len(partial_sums) :, doc_indices] += partial_sums
        token_counts, known_counts = sums[:2].astype(np.int64)
        yield {
            "doc_id": first["doc_ids"],
            "n_tokens": token_counts,
            "n_known": known_counts,
            "base_score": sums[2],
            "score": sums[3],
        }


def _partial_score_sums(predictor: Predictor, payload: bytes) -> bytes:
    """Return a cell's per-document token count, known-token count, and unigram and trunk log probabilities."""
    requests = WordStateEntries.read(payload)
    offsets = run_offsets(requests.keys()[1])
    distinct = requests[offsets[:-1]]
    run_lengths = np.diff(offsets)
    root_states = np.full(len(run_lengths), ROOT)
    metrics = (
        predictor.counts(distinct.words, root_states) > 0,
        np.log10(predictor.probabilities(distinct.words, root_states)),
        np.log10(predictor.probabilities(distinct.words, distinct.states)),
    )
    token_counts = np.bincount(requests.values)
    doc_indices = np.flatnonzero(token_counts)
    known_counts, base_scores, trunk_scores = (
        np.bincount(requests.values, np.repeat(metric, run_lengths))[doc_indices]
        for metric in metrics
    )
    return serialize_arrays(
        *(
            array.astype(np.uint32)
            for array in (doc_indices, token_counts[doc_indices], known_counts)
        ),
        base_scores,
        trunk_scores,
    )


def _partial_corrections(
    router: ShardRouter, branches: BranchShard, payload: bytes
) -> bytes:
    """Return a cell's per-document branch corrections to the trunk log probability."""
    token_doc_indices, *token_arrays = router.read(payload)
    corrections = np.bincount(token_doc_indices, branches.corrections(*token_arrays))
    doc_indices = np.flatnonzero(corrections)
    return serialize_arrays(doc_indices.astype(np.uint32), corrections[doc_indices])


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score every row of ``docs``, including duplicates and null ids. Only ``doc_id`` and ``text`` are read.

    Texts are split on ASCII whitespace, ASCII-lowercased, and given an end-of-text token, which is the
    only token of a null or empty text. The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``base_score`` (unigram log10 probability) and ``score`` (log10 probability under the
    tree). Scores are computed eagerly and materialized in the shared directory.
    """
    bucket = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), F.lit(_SCORING_PASSES)
    )
    score_dfs = (
        _materialize_and_free_shuffles(
            _compute_scores(docs.filter(bucket == pass_index), model), "scores"
        )
        for pass_index in range(_SCORING_PASSES)
    )
    return functools.reduce(DataFrame.union, score_dfs)


def _compute_scores(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    num_shards = model.router.shards
    replica_counts = np.minimum(
        np.ceil(model.frequent_shares * num_shards / _HOT_WORD_FRACTION), num_shards
    ).astype(np.int64)
    scorer = _Scorer(
        model.router,
        model.frequent_words[replica_counts > 1],
        replica_counts[replica_counts > 1],
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    sorted_df = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    requests_df = map_batches(
        sorted_df.withColumn("row", F.monotonically_increasing_id()),
        scorer.ask,
        _MESSAGE_SCHEMA,
    )
    messages_df = map_batches(model.counts, scorer.serve, _MESSAGE_SCHEMA).union(
        requests_df
    )
    branches_df = model.branches.select(
        (F.col("shard") + num_shards).alias("shard"), "payload"
    )
    messages_df = messages_df.unionByName(branches_df, allowMissingColumns=True)
    responses_df = map_shards(
        messages_df, num_shards, scorer.answer, _MESSAGE_SCHEMA, order=["block"]
    )
    # A block id encodes the partition id in its high bits and the block's first row in its low bits.
    by_block_df = repartition_by_modulo(
        responses_df, F.shiftright("block", 33) + F.col("block") % 2**33, num_shards
    )
    return map_groups(
        by_block_df,
        ["block"],
        scorer.add_up,
        _SCORE_SCHEMA,
        [F.isnull("doc_ids"), "shard"],
    )
