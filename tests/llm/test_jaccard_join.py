"""Test near-duplicate clusters and link counts against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest

from meterbook.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_similar_documents,
    schedule_tiles,
)
from meterbook.llm.minhash import Banding, Shingles
from meterbook.llm.texts import TextBuffer
from tests.llm.corpora import to_multiset, documents, make_edge_case_documents, prose


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def corpus():
    """Build a corpus of near and exact duplicates, a transitive chain, pairs at and just below the threshold, and edge cases."""
    rng = random.Random(1)
    base_words = prose(1, 120).split()
    near_duplicates = [
        " ".join(word if rng.random() > 0.01 else f"edit{i}" for word in base_words)
        for i in range(60)
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 60, 8)]
    boundary_texts = [
        make_numbered_words(0, 104, "a"),
        make_numbered_words(0, 84, "A"),
        make_numbered_words(0, 104, "b"),
        make_numbered_words(0, 83, "b"),
    ]
    texts = [
        *near_duplicates,
        *[prose(2, 50)] * 20,
        *chain,
        *boundary_texts,
        "One",
        "one two",
        "one  two",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def ngrams(text):
    words = (text or "").encode().lower().split()
    return (
        {b" ".join(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def are_similar(left, right):
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def reference_clusters(rows):
    shingles = [ngrams(text) for _, text in rows]
    adjacency = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if 0.75 < len(shingles[i]) / len(shingles[j]) < 1.3 and are_similar(
            shingles[i], shingles[j]
        ):
            adjacency[i].add(j)
            adjacency[j].add(i)
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[j] for j in component))
        ) != component:
            component = expanded
        yield doc_id, min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        ), len(neighbors) - 1


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_at_threshold_matches_theory():
    texts = TextBuffer.of(
        [
            make_numbered_words(0, stop, f"p{pair}_")
            for pair in range(400)
            for stop in (104, 84)
        ]
    )
    bands = Shingles.of(texts, 5).band_hashes(Banding(24, 5))
    collisions = bands[::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.02)
    assert collisions.any(axis=1).all()


def test_clusters_and_links_match_brute_force_when_bucket_spans_many_tiles(spark):
    actual_df = cluster_similar_documents(documents(spark, corpus()), block_size=8)
    assert to_multiset(actual_df, "doc_id", "class_id", "n_links") == Counter(
        reference_clusters(corpus())
    )


def test_schedules_all_tiles_consecutively_by_descending_size(spark):
    sizes = {
        tile: 2 + sum(tile) % 7 for tile in combinations_with_replacement(range(12), 2)
    }
    assignments_df = spark.createDataFrame(
        list(Counter(sizes).elements()), "low long, high long"
    )
    schedule = schedule_tiles(assignments_df).orderBy("turn").collect()
    assert [row.turn - schedule[0].turn for row in schedule] == list(range(78))
    assert [sizes[row.low, row.high] for row in schedule] == sorted(
        sizes.values(), reverse=True
    )
    assert to_multiset(
        schedule_tiles(assignments_df, group_size=50), "low", "high"
    ) == Counter(sizes.keys())


def test_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        (2, make_numbered_words(0, 100)),
        (1, make_numbered_words(1, 100)),
        (3, make_numbered_words(0, 100)),
        (None, make_numbered_words(2, 100)),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicates = Counter(
        [rows[0], rows[2], rows[3], (9002, ""), (None, None), (9006, prose(9006, 70))]
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(rows) - duplicates


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
