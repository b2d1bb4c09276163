"""Tables the corpus operators share: the input, and results kept between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.sources.storage import stored as kept
from loantape.sources.tables import read_table

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` with a ``row_key`` that tells all rows apart, also those with a repeated or no doc_id."""
    return kept(df.withColumn("row_key", F.monotonically_increasing_id()), name)


def whole_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as ``row`` (all its columns, whatever they are called) with a ``row_key``, for stages that drop or repeat rows."""
    return with_row_keys(df.select(F.struct(*df.columns).alias("row")), name)


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
