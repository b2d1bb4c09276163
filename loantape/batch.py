"""Batch jobs that build and maintain stored tables.

Where ``loantape.jobs`` returns DataFrames, these write them: the staging table
parsed from XML filings (with its quarantine), the curated tape, merges of new
and amended records into the tape, CSV profile reports, the base cube, and
the tape assertions that stop a run when a check fails.  Every table write is
partitioned by (deal_id, reporting_period), replaces only the partitions it
writes, and is verified by reading the row count back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loantape import jobs
from loantape.operators.curate import MappedField, curate
from loantape.plans import cube, profile, quality, reports
from loantape.sources import filing_xml, sinks, storage, tables
from loantape.streaming.tape_stream import merge_into_tape


def ingest_filings(spark: SparkSession, base: str, staging_path: str, quarantine_path: str) -> int:
    """Parse every filing document into the staging table; quarantine malformed records."""
    fields = jobs.mapped_source_fields(spark, base)
    staging, quarantine = filing_xml.staging_records(
        tables.filing_chunks(spark, base), tables.filings(spark, base), fields
    )
    quarantine.write.mode("overwrite").option("compression", "zstd").parquet(quarantine_path)
    return sinks.write_verified(spark, staging, staging_path, ["deal_id", "reporting_period"])


def build_curated_tape(spark: SparkSession, staging: DataFrame, fields: list[MappedField], path: str) -> int:
    """Curate staged records (repeats included) into a partitioned Parquet table."""
    return sinks.write_verified(spark, curate(staging, fields), path, ["deal_id", "reporting_period"])


def merge_records(spark: SparkSession, records: DataFrame, fields: list[MappedField], tape_path: str) -> DataFrame:
    """Merge new or amended staged records into the stored tape; returns touched pools."""
    return merge_into_tape(spark, records, fields, tape_path)


def save_base_cube(spark: SparkSession, base: str, path: str) -> int:
    return sinks.write_verified(spark, cube.base_cube(jobs.tape(spark, base)), path, ["deal_id", "reporting_period"])


def write_field_inventory(spark: SparkSession, base: str, path: str) -> None:
    """Field inventory of every record as a CSV report (header, sorted by field)."""
    inv = profile.field_inventory(tables.filing_chunks(spark, base))
    sinks.write_csv_report(inv.orderBy("source_field"), path)


def write_reconciliation_candidates(spark: SparkSession, base: str, path: str) -> None:
    inv = profile.field_inventory(tables.filing_chunks(spark, base))
    sinks.write_csv_report(profile.reconciliation_field_candidates(inv), path)


def write_first_records_sample(spark: SparkSession, base: str, path: str, n: int = 100) -> None:
    sinks.write_parquet(jobs.first_records_sample(spark, base, n), path, compression="snappy")


def mapping_status(issues: DataFrame) -> str:
    """'PASS' when the mapping validation found no issue, else 'FAIL'."""
    return "PASS" if issues.isEmpty() else "FAIL"


def validate_mapping(spark: SparkSession, base: str) -> tuple[DataFrame, str]:
    issues = jobs.mapping_validation(spark, base)
    return issues, mapping_status(issues)


def check_tape(spark: SparkSession, base: str) -> DataFrame:
    """Run the tape assertions and raise when any check fails; returns the assertions."""
    assertions = jobs.tape_assertions(spark, base)
    quality.raise_on_failed_assertions(assertions)
    return assertions


def write_reports(spark: SparkSession, base: str, out_dir: str, names: list[str] | None = None) -> dict[str, int]:
    """Build the tape once and write many reports from that one snapshot.

    The merged tape is checkpointed under ``spark.checkpoint.dir`` (cutting its
    lineage, so no report re-reads or re-merges the raw records and a lost
    executor does not force a rebuild), then each report is written as Parquet
    under ``out_dir/<name>``, partitioned by deal and period.  Returns the
    number of rows written per report.
    """
    plans = reports.chosen(names)
    storage.checkpoint_root(spark)
    snapshot = jobs.tape(spark, base).checkpoint(eager=True)
    written = {}
    for name, plan in plans.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        written[name] = sinks.write_verified(spark, plan(snapshot), path, ["deal_id", "reporting_period"])
    return written
