"""Field drift against plain counting; laws of the cash flow forecast; loan exceptions worked out by hand."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from loantape import jobs
from loantape.plans import drift, forecast, loans


def _distance(now, before, ordered):
    """The greatest gap between cumulative shares, or half of all differences in share."""
    if not now or not before:
        return None
    share = lambda values, test: sum(map(test, values)) / len(values)
    every = set(now) | set(before)
    if ordered:
        return max(abs(share(now, lambda x: x <= v) - share(before, lambda x: x <= v)) for v in every)
    return sum(abs(share(now, lambda x: x == v) - share(before, lambda x: x == v)) for v in every) / 2


def test_field_drift_brute_force(spark):
    tape = jobs.tape(spark, data_dir("sf0.001")).cache()
    names = [n for n in tape.columns if n not in ("deal_id", "reporting_period", "asset_id", "filing_id", "record_no", "received_at")]
    pools = defaultdict(list)
    for row in tape.collect():
        pools[row.deal_id, row.reporting_period].append(row)
    found = {(r.deal_id, r.reporting_period, r.column_name): tuple(r)[3:] for r in drift.field_drift_report(tape).collect()}
    expected = {}
    for (deal, period), rows in pools.items():
        earlier = pools.get((deal, period.replace(day=1) - dt.timedelta(days=1)))
        for name in names if earlier else ():
            now, before = ([r[name] for r in part if r[name] is not None] for part in (rows, earlier))
            nulls = [100 * (len(part) - len(values)) / len(part) for part, values in ((earlier, before), (rows, now))]
            expected[deal, period, name] = (*nulls, _distance(now, before, dict(tape.dtypes)[name] not in ("string", "boolean")))
    assert found.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def test_equal_and_disjoint_months(spark):
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    rows = [("d", january, 1, "a", 1), ("d", january, 2, "b", 1), ("d", february, 1, "c", 7)] + [("d", february, 2, "c", None)] * 3 + [("d", february, 1, "c", 9)] * 2
    frame = spark.createDataFrame(rows, "deal_id string, reporting_period date, same int, text string, number int")
    found = {r.column_name: r.distance for r in drift.field_drift_report(frame).collect()}
    assert found == {"same": 0.0, "text": 1.0, "number": 1.0}


def test_drift_keeps_the_last_cent_apart(spark):
    """Also of amounts that have too many digits for a double."""
    amount = lambda cents: Decimal(f"9999999999999999.{cents}")
    rows = [("d", dt.date(2024, 1, 31), amount(98)), ("d", dt.date(2024, 2, 29), amount(99))]
    frame = spark.createDataFrame(rows, "deal_id string, reporting_period date, amount decimal(18,2)")
    assert [r.distance for r in drift.field_drift_report(frame).collect()] == [1.0]


def test_drift_moves_records_once_and_counts_once(spark):
    plan = jobs.field_drift_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_drift_holds_values_once_where_months_meet(spark):
    """Rows double there, so they go to twice the tasks, and no grouping by value keeps a second copy."""
    plan = jobs.field_drift_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    met, dealt = plan.split("Exchange hashpartitioning", 1)
    assert not re.search(r"Aggregate\(keys=\[[^]]*number#", met) and met.count("+- Window ") == 1
    assert int(re.match(r"\(deal_id#\d+, field#\d+, (\d+)\)", dealt)[1]) == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_drift_with_missing_values_deals_and_periods(spark):
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    schema = "deal_id string, reporting_period date, number int, text string, gone int"
    rows = [
        ("d", january, 1, "a", 5), ("d", january, 1, "a ", 5), ("d", january, None, None, 5), ("d", january, 3, "a", None),
        ("d", february, 1, "a", None), ("d", february, None, "", None), ("d", None, 1, "a", 1),
        (None, january, 1, None, 1), (None, february, 1, None, 2), (None, february, 1, None, 1),
    ]
    report = lambda rows: drift.field_drift_report(spark.createDataFrame(rows, schema)).collect()
    found = {(r.deal_id, r.reporting_period, r.column_name): tuple(r)[3:] for r in report(rows)}
    assert found == {
        ("d", february, "number"): (25.0, 50.0, pytest.approx(1 / 3)), ("d", february, "text"): (25.0, 0.0, pytest.approx(1 / 2)),
        ("d", february, "gone"): (25.0, 100.0, None), (None, february, "number"): (0.0, 0.0, 0.0),
        (None, february, "text"): (100.0, 100.0, None), (None, february, "gone"): (0.0, 0.0, 0.5),
        **{("d", None, name): (0.0, 0.0, 0.0) for name in ("number", "text", "gone")},  # no month: compared with itself
    }
    assert report([]) == []

def test_drift_takes_two_dates_of_a_month_together(spark):
    middle, january, february = dt.date(2024, 1, 15), dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    rows = [("d", middle, 1, "a"), ("d", january, 1, "a"), ("d", january, 2, "b"), ("d", february, 2, "b"), ("d", february, 3, "c")]
    frame = spark.createDataFrame(rows, "deal_id string, reporting_period date, number int, text string")
    found = {r.column_name: r.distance for r in drift.field_drift_report(frame).collect()}
    assert found == {"number": pytest.approx(2 / 3), "text": pytest.approx(2 / 3)}


def test_forecast_pays_back_every_loan(spark):
    flows = forecast.pool_cashflow_forecast(jobs.tape(spark, data_dir("sf0.01"))).toPandas().sort_values(["deal_id", "month"])
    for _, deal in flows.groupby("deal_id"):
        assert list(deal.month) == list(range(1, len(deal) + 1)) and deal.ending_balance.iloc[-1] == 0
        assert deal.principal.sum() + deal.charged_off.sum() == pytest.approx(deal.beginning_balance.iloc[0])
        assert deal.beginning_balance.iloc[1:].to_numpy() == pytest.approx(deal.ending_balance.iloc[:-1].to_numpy())


def test_loan_exceptions_by_hand(spark):
    end = [None, dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 5, 31)]
    row = lambda asset, month, opening, balance, term=60: ("d", asset, end[month], Decimal(opening), Decimal(balance), Decimal(100), term, None)
    tape = spark.createDataFrame([
        row("steady", 1, 100, 90), row("steady", 2, 90, 80), row("steady", 3, 80, 70), row("steady", 4, 1, 1),  # April is not reported
        row("break", 2, 50, 40), row("break", 3, 41, 30, term=72),
        row("away", 1, 20, 10), row("away", 3, 9, 0),
        row("repaid", 1, 5, 0), row(None, 1, 5, 5),
    ], "deal_id string, asset_id string, reporting_period date, beginning_loan_balance decimal(18,2), current_balance decimal(18,2), "
       "original_loan_amount decimal(18,2), original_loan_term int, original_interest_rate_pct decimal(10,6)")
    found = sorted((r.reporting_period.month, r.asset_id, r.exception, r.previous_balance, r.beginning_balance) for r in loans.loan_continuity_exceptions(tape).collect())
    assert found == [
        (2, "away", "vanished", 10, None), (3, "away", "returned", None, 9),
        (3, "break", "balance_break", 40, 41), (3, "break", "terms_changed", 40, 41),
    ]
