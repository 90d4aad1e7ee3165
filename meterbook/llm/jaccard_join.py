"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one *node*, so each distinct text is compared only once.
2. Nodes are shuffled on their band hashes, and single-node buckets are dropped.
3. The remaining nodes are partitioned into bounded-size *blocks*, co-locating nodes from the same bucket.
   Two blocks that share a bucket form a *tile*, which receives only the nodes with a candidate pair in it.
   Tiles are assigned to tasks round-robin, largest first, to avoid skew.
4. Each tile verifies its candidate pairs on their full n-gram sets and emits a count and one edge per
   node. Pairs are never materialized as rows, and a very large bucket is spread over many tiles.
5. The connected components of those edges are the clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.graphs.components import connected_components
from meterbook.llm.arrays import lengths_to_offsets
from meterbook.llm.minhash import Banding, Shingles
from meterbook.llm.tasks import (
    Columns,
    repartition_by_modulo,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from meterbook.llm.texts import TextBuffer, blocks
from meterbook.operators.joins import join_summary
from meterbook.session import materialize

_BLOCK_BYTES = 2 * 2**20

# Approximate upper bound on the number of tiles per window partition when ranking by size.
_TILES_PER_GROUP = 1_000_000


def _with_digest(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("digest", F.substring(F.unhex(F.sha2(text, 256)), 1, 16))


def _compute_signatures(docs: DataFrame, ngram: int, banding: Banding) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in blocks(batch["text"]):
                shingles = Shingles.of(texts, ngram)
                offsets = lengths_to_offsets(
                    (np.diff(shingles.offsets) > 0) * banding.bands
                )
                bands = pa.ListArray.from_arrays(
                    offsets, shingles.band_hashes(banding).ravel()
                )
                keys = {name: batch[name][rows] for name in ("doc_id", "digest")}
                yield keys | {"bytes": np.diff(texts.offsets), "bands": bands}

    return map_batches(
        docs, hash_batches, "doc_id long, digest binary, bytes long, bands array<long>"
    )


def schedule_tiles(members: DataFrame, group_size: int = _TILES_PER_GROUP) -> DataFrame:
    """Assign a round-robin index, ``turn``, to each tile (``low``, ``high``), given one row per tile and member.

    Within each group of up to about ``group_size`` tiles, indices are consecutive in descending order of tile size.
    """
    num_groups = math.ceil(members.count() / group_size) or 1
    sizes = (
        members.groupBy("low", "high")
        .count()
        .withColumn("group", F.pmod(F.xxhash64("low", "high"), F.lit(num_groups)))
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("count"), "low", "high")
    )
    return sizes.select(
        "low", "high", (F.hash("group").cast("long") + rank).alias("turn")
    )


def _assign_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """For each node that shares a bucket, return its ``block`` and the ``tiles`` that hold its candidate pairs."""
    entries = nodes.select("node", "bytes", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("leader")
    )
    entries = materialize(
        join_summary(entries, buckets.filter("members > 1").drop("members"), "bucket"),
        "buckets",
    )

    leaders = entries.groupBy("node", "bytes").agg(F.min("leader").alias("leader"))
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("bytes") / _BLOCK_BYTES)
    )
    with_block_counts = join_summary(
        leaders, leaders.groupBy("leader").agg(num_blocks.alias("blocks")), "leader"
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.col("blocks")))
    assigned = entries.join(
        with_block_counts.select("node", block_id.alias("block")), "node"
    )
    assigned = materialize(assigned.select("node", "block", "bucket"), "blocks")

    neighbors = join_summary(
        assigned,
        assigned.groupBy("bucket").agg(F.collect_set("block").alias("partners")),
        "bucket",
    )
    neighbors = neighbors.groupBy("node", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
    )
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    members = materialize(
        neighbors.withColumn("partner", F.explode("partners")).select(
            "node", "block", *tile_key
        ),
        "seats",
    )
    members = members.join(schedule_tiles(members), ["low", "high"])
    return members.groupBy("node", "block").agg(
        F.collect_list(F.struct("low", "high", "turn")).alias("tiles")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _verify_tile(
    members: Iterator[dict], ngram: int, threshold: float
) -> Iterator[Columns]:
    """Verify a tile's candidate pairs and yield each linked node's similar-document count and root in the tile."""
    members = list(members)
    nodes, block_ids, copies, bands = (
        np.array([member[name] for member in members])
        for name in ("node", "block", "copies", "bands")
    )
    # Each pair belongs only to the tile of its two blocks, so it is counted exactly once.
    sides = nodes if members[0]["low"] == members[0]["high"] else block_ids
    adjacency = (sides[:, None] != sides) & (bands[:, None] == bands).any(axis=2)
    if adjacency.any():
        adjacency &= (
            Shingles.of(
                TextBuffer.of([member["text"] for member in members]), ngram
            ).similarities()
            >= threshold
        )
        matched = adjacency.any(axis=1)
        yield {
            "node": nodes[matched],
            "links": (adjacency @ copies)[matched],
            "peer": nodes[_find_component_roots(adjacency)][matched],
        }


def _build_clusters(
    docs: DataFrame,
    *,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``class_id``, ``n_links`` and whether its text represents the cluster."""
    docs = _with_digest(docs.select("doc_id", "text"))
    banding = Banding.for_recall(threshold, recall, max_hashes)
    # Materialize the generated row ids so they stay stable across downstream reads.
    with_row_ids = _compute_signatures(docs, ngram, banding).withColumn(
        "row", F.monotonically_increasing_id()
    )
    signatures = materialize(with_row_ids, "signatures")
    texts = signatures.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    texts = materialize(texts, "texts")
    nodes = signatures.withColumnRenamed("row", "node").join(
        texts.select("node", "copies"), "node"
    )

    candidates = nodes.join(_assign_tiles(nodes, block_size), "node")
    candidates = materialize(
        candidates.withColumnRenamed("doc_id", "source_id"), "candidates"
    )
    joined = docs.join(
        candidates,
        [
            docs.digest == candidates.digest,
            docs.doc_id.eqNullSafe(candidates.source_id),
        ],
    )
    members = joined.select(
        "node", "block", "copies", "bands", "text", "tiles"
    ).dropDuplicates(["node"])
    tiles = repartition_by_modulo(
        members.select("*", F.inline("tiles")).drop("tiles"),
        F.col("turn"),
        get_shuffle_partitions(docs),
    )
    verified = map_groups(
        tiles,
        ["low", "high"],
        lambda tile: _verify_tile(tile, ngram, threshold),
        "node long, links long, peer long",
        ["node"],
    )
    verified = materialize(verified, "links")

    roots = connected_components(verified.select("node", "peer"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    texts = (
        texts.join(links, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    texts = materialize(texts, "classes")
    representative = F.min(
        F.struct(F.isnull("first_id"), F.col("first_id").alias("class_id"), "digest")
    )
    texts = join_summary(
        texts, texts.groupBy("root").agg(representative.alias("first")), "root"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    is_representative = F.col("digest") == F.col("first.digest")
    texts = texts.select(
        "digest",
        "first.class_id",
        n_links.alias("n_links"),
        is_representative.alias("leads"),
    )
    return signatures.select("doc_id", "digest").join(texts, "digest")


def cluster_similar_documents(docs: DataFrame, **options: float) -> DataFrame:
    """Return each row's ``doc_id``, cluster id (``class_id``) and number of other similar rows (``n_links``).

    Two rows are linked if their sets of word n-grams (``ngram=5``) have a Jaccard similarity of at least
    ``threshold`` (0.8). A cluster is a connected component, identified by its smallest id. There are no
    false positives. Bands and rows are chosen within ``max_hashes`` (128) so that a pair exactly at the
    threshold is found with probability ``recall`` (0.9999). ``block_size`` (256) controls the tile size.

    A text with fewer than ``ngram`` words is a single n-gram. Null texts are treated as empty, and a text
    with no words links only to its exact duplicates. Duplicate rows link to each other. ``class_id`` is
    null only if every id in the cluster is null. Other columns are ignored.
    """
    return _build_clusters(docs, **options).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by :func:`cluster_similar_documents`.

    Ties on id are broken by the smallest text digest. Among duplicate rows, an arbitrary one is kept.
    """
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    key = F.concat(
        "digest", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ).alias("key")
    duplicate_keys = materialize(
        _build_clusters(docs, **options).filter(~is_representative).select(key),
        "losers",
    )
    keyed_docs = _with_digest(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    ).select("row", key)
    # Deduplication and the anti join use the same key, so they share a single shuffle.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(duplicate_keys, "key", "anti")
        .select("row.*")
    )
