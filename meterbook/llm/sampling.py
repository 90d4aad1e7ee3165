"""Fold assignment and bounded sampling for classifier training. Both are deterministic regardless of row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.session import materialize

MAX_STRATA = 1000

# Per-row overhead added to the text size, so that a byte budget also limits the row count.
ROW_BYTES = 64

# The cheap first pass oversamples by this factor; the second pass trims to the budget.
_OVERSAMPLING_FACTOR = 1.25


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. Null ids map to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def lot(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_within_budget(
    df: DataFrame, cost: Column, budget: int, by: Column | None = None
) -> DataFrame:
    """Randomly sample distinct rows up to a total ``cost`` of ``budget``, plus at most one row per stratum.

    The string column ``by`` defines the strata. Each gets an equal share of the budget and at least one row.
    Rows with a null stratum are dropped. The sample is materialized, so it is cheap to reuse.
    """
    tagged_df = df.withColumns(
        {
            "_class": F.lit("") if by is None else by,
            "_cost": cost,
            "_lot": lot(*df.columns),
        }
    )
    stratum_stats = (
        tagged_df.dropna(subset="_class")
        .groupBy("_class")
        .agg(F.sum("_cost"), F.min("_lot"))
        .take(MAX_STRATA + 1)
    )
    if len(stratum_stats) > MAX_STRATA:
        raise ValueError(f"There are more than {MAX_STRATA} classes to learn.")
    if not stratum_stats:
        return df.limit(0)
    stratum_budget = budget / len(stratum_stats)
    fractions = {
        stratum: max(_OVERSAMPLING_FACTOR * stratum_budget / total_cost, min_hash)
        for stratum, total_cost, min_hash in stratum_stats
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("_class")]
    oversampled_df = tagged_df.filter(F.col("_lot") <= fraction).distinct()
    preceding_cost = F.sum("_cost").over(
        Window.partitionBy("_class").orderBy("_lot")
    ) - F.col("_cost")
    return materialize(
        oversampled_df.withColumn("_spent", preceding_cost)
        .filter(F.col("_spent") < stratum_budget)
        .select(df.columns),
        "sample",
    )


def text_cost() -> Column:
    """Return a row's cost in bytes: the size of its ``text`` plus the per-row overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a random sample of the documents labelled 0 or 1.

    The labels are first downsampled to ``max_rows``, so they can be broadcast to avoid shuffling the corpus.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = F.broadcast(sample_within_budget(valid_labels, F.lit(1), max_rows))
    return sample_within_budget(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        text_cost(),
        max_bytes,
    )
