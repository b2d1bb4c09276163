"""Curation and the latest-version merge against brute force on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loantape import jobs
from loantape.operators.curate import MappedField, curate, rejected_values
from loantape.operators.upsert import latest_versions
from loantape.plans import quality

FIELDS = [
    MappedField("assetNumber", "asset_id", "string"),
    MappedField("reportingPeriodActualEndBalanceAmount", "current_balance", "decimal"),
    MappedField("currentDelinquencyStatus", "current_delinquency_days", "integer"),
]
SOURCE_FIELDS = [f.source for f in FIELDS]


def _record(filing_id, record_no, received, deal, period, asset, balance, days):
    row = {f: None for f in SOURCE_FIELDS}
    row.update(
        filing_id=filing_id, record_no=record_no, received_at=received, deal_id=deal, reporting_period=period,
        assetNumber=asset, reportingPeriodActualEndBalanceAmount=balance, currentDelinquencyStatus=days,
    )
    return row


def _frame(spark, rows):
    cols = ["filing_id", "record_no", "received_at", "deal_id", "reporting_period"] + SOURCE_FIELDS
    schema = "filing_id bigint, record_no bigint, received_at timestamp, deal_id string, reporting_period string, " + ", ".join(
        f"{c} string" for c in SOURCE_FIELDS
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_latest_version_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        asset = rnd.choice(["007", "7", "0007", None, "A1", "a1"])  # leading zeros and case are distinct ids
        received = base + dt.timedelta(days=rnd.randint(0, 5))
        rows.append(_record(rnd.randint(1, 6), i, received, rnd.choice(["d1", "d2"]), "2024-01-31", asset,
                            str(rnd.randint(0, 999)), str(rnd.randint(0, 90))))
    rows += rows[:50]  # exact repeats
    got = latest_versions(curate(_frame(spark, rows), FIELDS))
    got_keys = sorted((r.deal_id, r.asset_id or "", r.filing_id, r.record_no) for r in got.collect())

    unique = {(r["filing_id"], r["record_no"]): r for r in rows}.values()
    best = {}
    anonymous = set()
    for r in unique:
        if r["assetNumber"] is None:
            anonymous.add((r["deal_id"], "", r["filing_id"], r["record_no"]))
            continue
        k = (r["deal_id"], r["assetNumber"])
        v = (r["received_at"], r["filing_id"], r["record_no"])
        if k not in best or v > best[k]:
            best[k] = v
    expected = sorted([(k[0], k[1], v[1], v[2]) for k, v in best.items()] + list(anonymous))
    assert got_keys == expected


def test_latest_versions_idempotent_and_order_free(spark):
    cur = jobs.curated_records(spark, data_dir("odd"))
    once = latest_versions(cur)
    twice = latest_versions(once.unionByName(cur.sample(0.5, seed=3)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    key_counts = once.filter(F.col("asset_id").isNotNull()).groupBy("deal_id", "reporting_period", "asset_id").count()
    assert key_counts.filter("count > 1").count() == 0


def test_a_changed_mapping_row_changes_tape_and_rejects(spark):
    rows = [
        _record(1, 1, None, "d", "2024-01-31", "007", "12.345", "30.0"),
        _record(1, 2, None, "d", "2024-01-31", "8", "n/a", "x"),
        _record(1, 2, None, "d", "2024-01-31", "8", "n/a", "x"),  # a copy counts once
        _record(1, 3, None, "d", "2024-01-31", None, " ", None),
        _record(1, 4, None, "e", "2024-02-29", "a", "n/a", "99999999999"),
    ]
    staging = _frame(spark, rows)

    def rejects(fields):
        found = quality.rejected_value_counts(rejected_values(staging, fields)).collect()
        return {(r.deal_id, str(r.reporting_period), r.source_field, r.raw_value, r.curated_name): r.records for r in found}

    balance, days = SOURCE_FIELDS[1:]
    assert dict(curate(staging, FIELDS).dtypes)["current_balance"] == "decimal(18,2)"
    assert rejects(FIELDS) == {
        ("d", "2024-01-31", balance, "n/a", "current_balance"): 1,
        ("d", "2024-01-31", balance, " ", "current_balance"): 1,
        ("e", "2024-02-29", balance, "n/a", "current_balance"): 1,
        ("d", "2024-01-31", days, "x", "current_delinquency_days"): 1,
        ("e", "2024-02-29", days, "99999999999", "current_delinquency_days"): 1,
    }
    changed = [MappedField("assetNumber", "loan_no", "integer"), MappedField(balance, "balance_text", "string"),
               MappedField("notStaged", "nothing", "integer"), MappedField(days, "balance_text", "integer")]
    assert dict(curate(staging, changed).dtypes) == {
        "deal_id": "string", "reporting_period": "date", "loan_no": "int", "balance_text": "string",
        "filing_id": "bigint", "record_no": "bigint", "received_at": "timestamp",
    }
    assert rejects(changed) == {
        ("e", "2024-02-29", "assetNumber", "a", "loan_no"): 1,
        ("d", "2024-01-31", days, "x", "balance_text"): 1,
        ("e", "2024-02-29", days, "99999999999", "balance_text"): 1,
    }
    assert rejects(changed[1:2]) == {}
    with pytest.raises(ValueError, match="unknown type"):
        curate(staging, [MappedField(days, "days", "number")])
