"""Reports without reference SQL, checked by brute force or by their error bounds."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from loantape import jobs
from loantape.plans import quality, waterfall
from loantape.sources import tables


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_amendment_changes_brute_force(spark):
    base = data_dir("odd")
    curated = jobs.curated_records(spark, base)
    fields = [c for c in curated.columns if c not in ("deal_id", "reporting_period", "asset_id", "filing_id", "record_no", "received_at")]
    rows = {(r.filing_id, r.record_no): r for r in curated.filter("asset_id IS NOT NULL").collect()}
    groups = defaultdict(list)
    for r in rows.values():
        groups[(r.deal_id, r.reporting_period, r.asset_id)].append(r)
    expected = set()
    for key, rs in groups.items():
        if len({r.filing_id for r in rs}) < 2:
            continue
        first = min(rs, key=lambda r: (r.received_at, r.filing_id, r.record_no))
        last = max(rs, key=lambda r: (r.received_at, r.filing_id, r.record_no))
        for c in fields:
            if first[c] != last[c]:
                expected.add((*key, c, _as_text(first[c]), _as_text(last[c]), first.filing_id, last.filing_id))
    got = {tuple(r) for r in jobs.amendment_changes(spark, base).collect()}
    assert got == expected
    assert expected, "the odd tables hold amended assets"


def test_approx_distinct_within_bound(spark):
    base = data_dir("sf0.01")
    approx = jobs.approx_distinct_assets(spark, base)
    exact = tables.loan_records(spark, base).groupBy("deal_id", "reporting_period").agg(
        F.count_distinct("assetNumber").alias("n")
    )
    for r in approx.join(exact, ["deal_id", "reporting_period"]).collect():
        if r.n <= 20:
            assert r.approx_unique_assets == r.n
        else:
            assert abs(r.approx_unique_assets - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    tape = jobs.tape(spark, base)
    values = defaultdict(list)
    for r in tape.filter("payment_to_income IS NOT NULL").select("deal_id", "reporting_period", "payment_to_income").collect():
        values[(r.deal_id, r.reporting_period)].append(float(r.payment_to_income))
    got = jobs.approx_pti_quantiles(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.deal_id, r.reporting_period)])
        n = len(vs)
        assert r.populated == n
        for q, v in [(0.25, r.p25_pti), (0.5, r.median_pti), (0.75, r.p75_pti), (0.95, r.p95_pti)]:
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (q, v)


def _compact(v):
    if v is None:
        return "N/A"
    a = abs(v)
    if a >= 1e9:
        return f"${v / 1e9:,.3f}B"
    if a >= 1e6:
        return f"${v / 1e6:,.2f}M"
    if a >= 1e3:
        return f"${v / 1e3:,.1f}K"
    return f"${v:,.2f}"


def test_control_register_texts(spark):
    summary = quality.quality_summary(jobs.tape(spark, data_dir("sf0.01")))
    reg = quality.control_register(summary)
    assert reg.groupBy("deal_id", "reporting_period").count().filter("count != 6").count() == 0
    rows = {(r.deal_id, r.reporting_period): r for r in summary.collect()}
    for r in reg.filter("control = 'Pool balance roll-forward'").collect():
        d = rows[(r.deal_id, r.reporting_period)].difference
        if d is None:
            assert r.result == "N/A" and r.status == "FAIL"
        else:
            text = f"${abs(d):,.2f}"
            assert r.result == ("-" + text if d < 0 else text)
            assert r.status == ("PASS" if abs(d) < Decimal("0.01") else "FAIL")
    for r in reg.filter("control = 'First-payment date parsing'").collect():
        assert r.threshold == f"{rows[(r.deal_id, r.reporting_period)].records:,} populated"


def test_candidate_fields_rank(spark):
    inv = jobs.field_inventory(spark, data_dir("sf0.001")).collect()
    words = ["asset", "balance", "principal", "interest", "payment", "credit", "score", "income", "employment",
             "geographic", "vehicle", "manufacturer", "model", "term", "origination", "original", "delinquen",
             "days", "charge", "loss", "recover", "repossess", "extension", "maturity"]
    keep = [r for r in inv if any(w in r.source_field.lower() for w in words)]
    keep.sort(key=lambda r: (-r.presence_pct, -r.non_null_pct, r.source_field))
    got = jobs.candidate_fields(spark, data_dir("sf0.001")).orderBy("rank_no").collect()
    assert [(r.rank_no, r.source_field) for r in got] == [(i + 1, r.source_field) for i, r in enumerate(keep)]


def test_first_records_sample_is_ingest_prefix(spark):
    base = data_dir("sf0.001")
    sample = jobs.first_records_sample(spark, base, 7).collect()
    full = sorted(jobs.ingest_filing_xml(spark, base).collect(), key=lambda r: (r.filing_id, r.record_no))
    assert [tuple(r) for r in sample] == [tuple(r) for r in full[:7]]


def test_catalog_views(spark):
    base = data_dir("sf0.001")
    desc = jobs.curated_schema_description(spark, base).collect()
    assert (desc[0].column_name, desc[0].data_type) == ("deal_id", "string")
    assert ("current_balance", "decimal(18,2)") in {(r.column_name, r.data_type) for r in desc}
    check = {r.source_field: r.status for r in jobs.staging_column_check(spark, base).collect()}
    assert check["assetNumber"] == "FOUND" and check["vehicleColorCode"] == "NOT FOUND"
    peek = jobs.staging_peek(spark, base).collect()
    assert len(peek) == 10 and peek[0].total_records == tables.loan_records(spark, base).count()


def test_risk_heatmap_cells_brute_force(spark):
    base = data_dir("sf0.01")
    cohorts = jobs.underwriting_cohorts(spark, base)
    from loantape.plans import banded

    got = {(r.deal_id, r.reporting_period, r.credit_score_band): r for r in banded.risk_heatmap(cohorts, min_loans=3).collect()}
    pools = {(r.deal_id, r.reporting_period) for r in cohorts.select("deal_id", "reporting_period").collect()}
    assert len(got) == 6 * len(pools)
    cells = {}
    for r in cohorts.collect():
        if r.loan_count >= 3 and r.credit_score_band != "Unknown":
            cells[(r.deal_id, r.reporting_period, r.credit_score_band, r.pti_band)] = r.delinquency_30_plus_pct
    bands = ["<10%", "10-14.99%", "15-19.99%", "20-24.99%", "25-29.99%", "30%+"]
    columns = ["pti_under_10", "pti_10_to_15", "pti_15_to_20", "pti_20_to_25", "pti_25_to_30", "pti_30_plus"]
    filled = 0
    for key, row in got.items():
        for band, col in zip(bands, columns):
            assert row[col] == cells.get((*key, band)), (key, band)
            filled += row[col] is not None
    assert filled > 0


def test_waterfall_makes_up_a_shortfall_before_releasing_cash(spark):
    # Made-up deal: notes of 900 on a pool of 1000; the second month collects nothing.
    tape = spark.createDataFrame(
        [("d", "2024-01-31", 1000, 900, 10, 100, 0), ("d", "2024-02-29", 900, 800, 0, 0, 0), ("d", "2024-03-31", 800, 700, 50, 190, 0)],
        "deal_id string, reporting_period string, beginning_loan_balance int, current_balance int, interest_collected int, "
        "principal_collected int, charged_off_principal int",
    ).selectExpr("deal_id", "date(reporting_period) reporting_period", *[
        f"cast({c} as decimal(18,2)) {c}" for c in
        ("beginning_loan_balance", "current_balance", "interest_collected", "principal_collected", "charged_off_principal")
    ])
    terms = spark.sql("select 'd' deal_id, 0.012 servicing_fee_rate, 0.1 target_oc_ratio, 0.5 loss_trigger_ratio")
    notes = spark.sql("select 'd' deal_id, 1L class_rank, 'A' class_name, 0.9 initial_balance_ratio, 0.12 note_rate")
    recoveries = spark.sql("select 'd' deal_id, date'2024-03-10' reporting_period, 5.00 recovered_amount")
    rows = waterfall.credit_enhancement_waterfall(tape, terms, notes, recoveries).orderBy("reporting_period").collect()
    got = [[float(x) for x in (r.opening_balance, r.interest_due, r.interest_paid, r.principal_paid, r.closing_balance, r.servicing_fee_paid, r.released)] for r in rows]
    assert got == [
        [900, 9, 9, 90, 810, 1, 10],
        [810, 8.1, 0, 0, 810, 0, 0],
        [810, 16.2, 16.2, 180, 630, 1.7, 47.1],
    ]
    assert [r.enhancement_pct for r in rows] == [10, -1.25, 10]


def test_waterfall_never_releases_cash_while_principal_is_owed(spark):
    for r in jobs.credit_enhancement_waterfall(spark, data_dir("sf0.001")).collect():
        assert r.closing_balance == r.opening_balance - r.principal_paid >= 0
        assert r.released == 0 or r.interest_paid == r.interest_due
        assert not (r.released and r.trigger_hit and r.closing_balance)
