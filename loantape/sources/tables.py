"""Readers for the stored tables.

Every table is a Parquet dataset named ``<base>/<name>.parquet``.  Readers return
lazy DataFrames: projections and filters written later reach the Parquet scan
(column pruning, pushed filters), so callers never need to pre-select columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_RECORDS = "loan_records"
FILING_CHUNKS = "filing_chunks"
FILINGS = "filings"
DEALS = "deals"
FIELD_MAPPING = "field_mapping"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_pools(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by deal and reporting period, these two columns first.

    Their values are folder names; without types of their own, a deal called ``007`` would turn into a number.
    """
    stored = spark.read.parquet(path).schema
    pool = [T.StructField("deal_id", T.StringType()), T.StructField("reporting_period", T.DateType())]
    schema = T.StructType(pool + [field for field in stored if field.name not in ("deal_id", "reporting_period")])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def loan_records(spark: SparkSession, base: str) -> DataFrame:
    """Staged asset records: file metadata plus the mapped source fields as raw text."""
    return read_table(spark, base, LOAN_RECORDS)


def filing_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Raw XML of EX-102 documents, one chunk per asset record (seq order)."""
    return read_table(spark, base, FILING_CHUNKS)


def filings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FILINGS)


def deals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DEALS)


def field_mapping(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FIELD_MAPPING)


INVENTORY_SCHEMA = (
    "source_field string, records_sampled bigint, field_present_count bigint, non_null_count bigint, "
    "presence_pct double, non_null_pct double, sample_value_1 string, sample_value_2 string, sample_value_3 string"
)


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """A field-inventory CSV report (with header) read back with its declared types."""
    return spark.read.option("header", True).schema(INVENTORY_SCHEMA).csv(path)


def stream_reader(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A streaming Parquet scan of ``path``: a folder of arriving files, or one table file.

    A single file is watched through its folder with a file-name filter, so new
    files dropped next to it under the same name pattern are not mixed in.
    """
    import os

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
