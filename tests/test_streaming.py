"""Streaming jobs: any batching and restart gives the batch result; replays add nothing."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from loantape import jobs
from loantape.sources import tables
from loantape.streaming import xml_stream


def _split_by_arrival(spark, base, folder, parts):
    """Write loan_records as several files in arrival order (one file per micro-batch)."""
    recs = tables.loan_records(spark, base)
    ranked = recs.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at", "filing_id", "record_no")))
    for b in range(1, parts + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part_{b}"))
    return [os.path.join(folder, f"part_{b}") for b in range(1, parts + 1)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_xml_stream_equals_batch_ingest(spark, scratch):
    base = data_dir("sf0.001")
    chunks = tables.filing_chunks(spark, base)
    ids = sorted(r.filing_id for r in chunks.select("filing_id").distinct().collect())
    inbox = os.path.join(scratch, "chunks")
    half = len(ids) // 2
    fields = jobs.mapped_source_fields(spark, base)
    staging, quarantine, ckpt = (os.path.join(scratch, x) for x in ("staging", "quarantine", "ckpt"))
    for n, group in enumerate([ids[:half], ids[half:]]):
        chunks.filter(F.col("filing_id").isin(group)).coalesce(1).write.parquet(os.path.join(inbox, f"batch={n}"))
        src = os.path.join(inbox, f"batch={n}")
        xml_stream.run_xml_stream(spark, src, tables.filings(spark, base), fields, staging, quarantine, ckpt + str(n))
    # a replayed document is merged again without duplicating rows
    xml_stream.run_xml_stream(spark, os.path.join(inbox, "batch=0"), tables.filings(spark, base), fields, staging, quarantine, ckpt + "replay")
    got = spark.read.schema(xml_stream.staging_schema(fields)).parquet(staging).select(*xml_stream.staging_columns(fields))
    assert _same(got, jobs.ingest_filing_xml(spark, base))
