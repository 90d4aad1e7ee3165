"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "é", "va", "on", "ber", "sh")

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "row",
    "digest",
    "owner",
    "piece",
    "length",
    "kept",
    "n_words",
    "item_ids",
    "part",
)


def prose(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random words with occasional line breaks."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 11 + [".\n"]) for word in random_words
    ).rstrip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text that is symbol-heavy, uppercase or repetitive, depending on the seed."""
    base_words = prose(seed, words).split()
    variants = (
        [word + "#*$"[len(word) % 3] * 3 for word in base_words],
        [word.upper() + "!!" for word in base_words],
        [word for word in base_words[: words // 20] for _ in range(20)],
    )
    return " ".join(variants[seed % 3])


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty, blank and very long text, special characters, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "Ünï\x00cödé 🙂 漢字\u00a0x\u2028y"),
        (9005, prose(9005, 20_000)),
        (9006, prose(9006, 70)),
        (9006, prose(9006, 70)),
        (9007, prose(9007, 60)),
        (9007, prose(9008, 60)),
        (None, prose(9009, 60)),
        (None, None),
        (-(2**62), "one"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of document ids and texts, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions),
        "doc_id long, text string",
    )
    return with_conflicting_columns(df)


def make_labelled_corpus(
    num_docs: int = 150,
) -> tuple[list[Document], list[tuple[int | None, int | None]]]:
    """Return alternating low- and high-quality documents and their labels, including null and duplicate labels."""
    rows = [
        (doc_id, (junk, prose)[doc_id % 2](doc_id, 80 + doc_id))
        for doc_id in range(num_docs)
    ]
    return rows, [(doc_id, doc_id % 2) for doc_id in range(num_docs)] + [
        (None, 1),
        (3, None),
        (1, 1),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
