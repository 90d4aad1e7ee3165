"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing ``documents``, ``labels`` and ``benchmark``. Every stage but the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.compression_quality import score_quality
from meterbook.llm.decontamination import remove_contaminated
from meterbook.llm.jaccard_join import drop_near_duplicates
from meterbook.llm.jobs import MIN_QUALITY, quality_classifier, read_table
from meterbook.llm.packing import tokenize_and_split, pack_pieces
from meterbook.llm.pii import fit_pii_classifier, redact_pii
from meterbook.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the compression quality classifier, unchanged. Null text is scored as empty."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), "text"),
        quality_classifier(spark, sf_dir),
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing any text window from a benchmark item. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in every row and recompute ``n_chars``. Null text stays null."""
    return redact_pii(docs, fit_pii_classifier(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text is treated as empty."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
