"""Table-writing jobs: partition-scoped overwrite, read-back checks, reports, assertions."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loantape import batch, jobs
from loantape.plans import quality
from loantape.sources import tables


def test_ingest_then_curate_round_trip(spark, scratch):
    base = data_dir("sf0.001")
    staging_path, quarantine_path, tape_path = (os.path.join(scratch, x) for x in ("staging", "quarantine", "tape"))
    n = batch.ingest_filings(spark, base, staging_path, quarantine_path)
    assert n == jobs.ingest_filing_xml(spark, base).count()
    quarantined = spark.read.parquet(quarantine_path)
    assert set(quarantined.columns) == {"filing_id", "seq", "chunk"}
    staged = spark.read.parquet(staging_path)
    assert dict(staged.dtypes)["reporting_period"] in ("string", "date")
    # staged records carry no lineage timestamp; curate them with the file as arrival time
    staged = staged.withColumn("reporting_period", F.date_format("reporting_period", "yyyy-MM-dd")).withColumn(
        "received_at", F.lit("2025-01-01 00:00:00").cast("timestamp")
    )
    assert batch.build_curated_tape(spark, staged, jobs.mapping(spark, base), tape_path) == n


def test_curated_rebuild_replaces_only_its_partitions(spark, scratch):
    base = data_dir("sf0.001")
    records = tables.loan_records(spark, base)
    path = os.path.join(scratch, "tape")
    total = batch.build_curated_tape(spark, records, jobs.mapping(spark, base), path)
    one_deal = records.filter(F.col("deal_id") == records.first().deal_id)
    batch.build_curated_tape(spark, one_deal, jobs.mapping(spark, base), path)
    assert spark.read.parquet(path).count() == total


def test_merge_records_applies_amendments_in_place(spark, scratch):
    base = data_dir("odd")
    records = tables.loan_records(spark, base)
    path = os.path.join(scratch, "tape")
    first, later = records.randomSplit([0.6, 0.4], seed=11)
    batch.merge_records(spark, first, jobs.mapping(spark, base), path)
    batch.merge_records(spark, later, jobs.mapping(spark, base), path)
    batch.merge_records(spark, later, jobs.mapping(spark, base), path)
    got = spark.read.parquet(path).withColumn("reporting_period", F.col("reporting_period").cast("date"))
    want = jobs.tape(spark, base)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_written_as_csv(spark, scratch):
    base = data_dir("sf0.001")
    path = os.path.join(scratch, "inventory")
    batch.write_field_inventory(spark, base, path)
    back = tables.read_inventory_csv(spark, path)
    inv = jobs.field_inventory(spark, base)
    assert back.exceptAll(inv).count() == 0 and inv.exceptAll(back).count() == 0
    cpath = os.path.join(scratch, "candidates")
    batch.write_reconciliation_candidates(spark, base, cpath)
    names = [r.source_field for r in spark.read.option("header", True).csv(cpath).collect()]
    assert names == sorted(names) and all(any(t in n.lower() for t in ["balance", "principal", "original", "amount", "beginning", "ending", "cutoff"]) for n in names)


def test_mapping_status_fails_on_faulty_mapping(spark):
    issues, status = batch.validate_mapping(spark, data_dir("sf0.001"))
    got = {(r.source_field, r.issue) for r in issues.collect()}
    assert ("vehicleColorCode", "not_in_documents") in got
    assert ("servicingFeePercentage", "incomplete_definition") in got
    assert ("originatorName", "duplicate_curated_name") in got and ("vehicleModelName", "duplicate_curated_name") in got
    assert status == "FAIL"


def test_tape_assertions_raise_and_pass(spark):
    base = data_dir("sf0.01")
    with pytest.raises(quality.TapeAssertionError):
        batch.check_tape(spark, base)
    clean = jobs.tape(spark, base).filter(
        "current_balance >= 0 AND asset_id IS NOT NULL AND original_first_payment_date IS NOT NULL"
    )
    rf = quality.pool_rollforward_reconciliation(clean).filter("status = 'PASS'").select("deal_id", "reporting_period")
    records = tables.loan_records(spark, base)
    checks = quality.tape_assertions(records, clean.join(rf, ["deal_id", "reporting_period"], "left_semi"))
    by_check = {r.check: r for r in checks.filter("check != 'row_count'").groupBy("check").agg(F.min(F.col("passed").cast("int")).alias("ok")).withColumnRenamed("ok", "passed").collect()}
    assert by_check["no_negative_balances"].passed == 1 and by_check["rollforward"].passed == 1


def test_rollforward_fail_on_edited_balance(spark):
    tape = jobs.tape(spark, data_dir("sf0.001"))
    pools = quality.pool_rollforward_reconciliation(tape).filter("status = 'PASS'").limit(1).collect()
    assert pools, "expected at least one reconciling pool"
    deal, period = pools[0].deal_id, pools[0].reporting_period
    target = tape.filter((F.col("deal_id") == deal) & (F.col("reporting_period") == period)).orderBy("asset_id").first().asset_id
    edited = tape.withColumn(
        "current_balance",
        F.when((F.col("deal_id") == deal) & (F.col("reporting_period") == period) & (F.col("asset_id") == target),
               F.col("current_balance") + F.lit(0.02)).otherwise(F.col("current_balance")).cast("decimal(18,2)"),
    )
    row = quality.pool_rollforward_reconciliation(edited).filter((F.col("deal_id") == deal) & (F.col("reporting_period") == period)).first()
    assert row.status == "FAIL" and float(row.difference) == pytest.approx(-0.02)


def test_file_manifest_hashes_files(spark, scratch):
    import hashlib

    from loantape.sources.files import file_manifest

    # made-up document bodies for the test
    bodies = {"a.xml": b"<assetData/>", "b.xml": "<x>é</x>".encode()}
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(body)
    got = {r.file_name: r for r in file_manifest(spark, scratch, "*.xml").collect()}
    assert set(got) == set(bodies)
    for name, body in bodies.items():
        assert got[name].byte_size == len(body) and got[name].sha256 == hashlib.sha256(body).hexdigest()


def test_display_order(spark):
    from loantape.operators.share import display_order

    rows = display_order(jobs.credit_risk_matrix(spark, data_dir("sf0.001"))).collect()
    first_pool = [r.credit_score_band for r in rows if (r.deal_id, r.reporting_period) == (rows[0].deal_id, rows[0].reporting_period)]
    ranks = ["<500", "500-549", "550-599", "600-649", "650-699", "700+", "Unknown"]
    assert first_pool == sorted(first_pool, key=ranks.index)


def test_write_reports_from_one_snapshot(spark, scratch):
    base = data_dir("sf0.001")
    names = ["delinquency_kpis", "credit_risk_matrix", "roll_rate_matrix"]
    counts = batch.write_reports(spark, base, os.path.join(scratch, "reports"), names)
    for name in names:
        direct = getattr(jobs, name)(spark, base)
        back = spark.read.schema(direct.schema).parquet(os.path.join(scratch, "reports", name)).select(*direct.columns)
        assert counts[name] == direct.count()
        assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
