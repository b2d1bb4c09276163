"""Streaming ingestion of raw XML filing documents into the staging table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loantape.sources import filing_xml, sinks, storage, tables
from loantape.streaming.merge import merge_partitions


def staging_columns(fields: list[str]) -> list[str]:
    return ["filing_id", "record_no", "deal_id", "reporting_period", *fields]


def staging_schema(fields: list[str]) -> T.StructType:
    longs = {"filing_id", "record_no"}
    return T.StructType(
        [T.StructField(c, T.LongType() if c in longs else T.StringType()) for c in staging_columns(fields)]
    )


def _dedupe_records(rows: DataFrame) -> DataFrame:
    """One row per (filing_id, record_no): a replayed document adds nothing."""
    return rows.dropDuplicates(["filing_id", "record_no"])


def run_xml_stream(
    spark: SparkSession,
    chunk_source: str,
    filings: DataFrame,
    fields: list[str],
    staging_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Parse every chunk file available under ``chunk_source`` (whole documents
    per file) into the staging table and stop; restarts resume from ``checkpoint``."""
    stream = tables.stream_reader(spark, chunk_source, spark.read.parquet(chunk_source).schema, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and stored: the merge and the quarantine both read it.
        parsed = storage.stored(filing_xml.parse_records(batch, fields), "stream-records")
        staging, quarantine = filing_xml.split_records(parsed, filings, fields)
        merge_partitions(spark, staging, staging_path, _dedupe_records, staging_columns(fields))
        # Quarantine partitions are whole documents, so overwriting them is idempotent.
        if not quarantine.isEmpty():
            sinks.write_partitioned(quarantine, quarantine_path, ["filing_id"])

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_filing_xml(spark: SparkSession, base: str) -> DataFrame:
    """Stream ``filing_chunks`` into a staging table; return the final staging rows."""
    storage.checkpoint_root(spark)
    work = storage.new_work_dir(spark, "stream_filing_xml")
    fields = [r.source_field for r in tables.field_mapping(spark, base).select("source_field").collect()]
    staging_path = os.path.join(work, "staging")
    run_xml_stream(
        spark,
        tables.table_path(base, tables.FILING_CHUNKS),
        tables.filings(spark, base),
        fields,
        staging_path,
        os.path.join(work, "quarantine"),
        os.path.join(work, "checkpoint"),
    )
    return spark.read.schema(staging_schema(fields)).parquet(staging_path).select(*staging_columns(fields))
