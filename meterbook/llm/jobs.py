"""Predefined jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Each job applies one operator to the whole table and returns metrics and digests that can be compared
across runs. Jobs that train on the corpus hold out one fold and flag the held-out rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.datasets import DataCatalog
from meterbook.llm.compression_quality import (
    CompressionClassifier,
    fit_compression_classifier,
    score_quality,
)
from meterbook.llm.decontamination import mark_contamination
from meterbook.llm.jaccard_join import cluster_similar_documents
from meterbook.llm.language_id import fit_language_identifier, identify_language
from meterbook.llm.packing import tokenize_and_split, pack_pieces
from meterbook.llm.pii import find_pii, fit_pii_classifier
from meterbook.llm.quality_rules import apply_quality_rules, fit_quality_rules
from meterbook.llm.sampling import assign_fold
from meterbook.llm.substring_dedup import remove_repeated_passages
from meterbook.llm.suffix_tree_lm import fit_suffix_tree, score_texts

MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(DataCatalog(spark, data_dir).table_path(table_name))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(assign_fold(5) != 0)
        .select("doc_id", F.col("quality").alias("label"))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the compression classifier on 80% of the labels in the data directory."""
    return fit_compression_classifier(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram and suffix tree log10 probabilities, training on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 1
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with character-level models trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, with a count and digest of the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compression classifier's quality probability and predicted label for each document."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_classifier(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte passages, with a digest of the remainder."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-grams, Jaccard threshold 0.8)."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def boosted_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the boosted trees."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(
        docs, fit_quality_rules(docs, _read_training_labels(spark, data_dir))
    ).drop("text")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those confirmed by pattern matching alone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(docs, fit_pii_classifier(docs)).select(
        "doc_id",
        *(
            _count_spans(certain_spans, kind)
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
