"""The payment type lookup table and its CSV reader and writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.schemas import PAYMENT_LOOKUP
from meterbook.session import create_literal_df

# Payment codes used when a run does not specify a lookup file. All cash and card metrics depend on
# them, so verify them against your data provider's codes.
DEFAULT_PAYMENT_TYPES = {
    1: "Cash",
    2: "Credit card",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads fields equal to nullValue as null, and the default is the empty string. With a Unicode
# noncharacter instead, a quoted "" stays an empty label and only an unquoted empty field is null.
_NULL_MARKER = "\uffff"


def default_lookup(spark: SparkSession) -> DataFrame:
    """Return the default payment type lookup table."""
    rows = (
        dict(zip(PAYMENT_LOOKUP.names, entry))
        for entry in DEFAULT_PAYMENT_TYPES.items()
    )
    return create_literal_df(spark, rows, PAYMENT_LOOKUP)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header, preserving labels as is. A header mismatch or malformed ID fails the read."""
    return spark.read.csv(
        path,
        schema=PAYMENT_LOOKUP,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=_NULL_MARKER,
        **_CSV_OPTIONS,
    )


def write_lookup_csv(lookup_df: DataFrame, path: str) -> None:
    """Write a lookup table to a new directory in the format expected by :func:`read_lookup_csv`."""
    lookup_df.select(*PAYMENT_LOOKUP.names).write.csv(path, **_CSV_OPTIONS)
