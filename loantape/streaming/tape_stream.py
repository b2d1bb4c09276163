"""Streaming jobs over staged loan records: the current tape and live delinquency KPIs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loantape.operators.curate import MappedField, curate, mapped_fields
from loantape.operators.upsert import latest_versions
from loantape.plans.pool import delinquency_kpis
from loantape.operators.joins import semi_join_keys
from loantape.sources import storage, tables
from loantape.streaming.merge import PARTITIONS, merge_partitions, replace_pools


def _record_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return tables.stream_reader(spark, source, spark.read.parquet(source).schema, files_per_batch)


def merge_into_tape(spark: SparkSession, batch: DataFrame, fields: list[MappedField], tape_path: str) -> DataFrame:
    """Curate a batch of staged records and merge it into the tape; returns touched pools."""
    curated = curate(batch, fields)
    return merge_partitions(spark, curated, tape_path, latest_versions, curated.columns, pools_apart=True)


def run_tape_stream(
    spark: SparkSession,
    source: str,
    fields: list[MappedField],
    tape_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    kpi_path: str | None = None,
) -> None:
    """Consume every staged-record file available under ``source`` and stop.

    Each micro-batch is merged into the tape at ``tape_path``; when ``kpi_path``
    is given, the delinquency KPIs of the pools the batch touched are recomputed
    from the merged tape and replaced there.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_into_tape(spark, batch, fields, tape_path)
        if kpi_path is not None:
            tape = semi_join_keys(tables.read_pools(spark, tape_path), touched, PARTITIONS)
            replace_pools(spark, delinquency_kpis(tape), touched, kpi_path)

    query = (
        _record_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_loan_tape(spark: SparkSession, base: str) -> DataFrame:
    """Build the tape by streaming ``loan_records`` through the merge; return the final tape."""
    work = storage.new_work_dir(spark, "stream_loan_tape")
    tape_path = os.path.join(work, "tape")
    fields = mapped_fields(tables.field_mapping(spark, base))
    run_tape_stream(spark, tables.table_path(base, tables.LOAN_RECORDS), fields, tape_path, os.path.join(work, "checkpoint"))
    return tables.read_pools(spark, tape_path)


def stream_delinquency_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Stream ``loan_records`` and maintain delinquency KPIs per pool; return the final KPIs."""
    work = storage.new_work_dir(spark, "stream_delinquency_monitor")
    kpi_path = os.path.join(work, "kpis")
    run_tape_stream(
        spark,
        tables.table_path(base, tables.LOAN_RECORDS),
        mapped_fields(tables.field_mapping(spark, base)),
        os.path.join(work, "tape"),
        os.path.join(work, "checkpoint"),
        kpi_path=kpi_path,
    )
    return tables.read_pools(spark, kpi_path)
