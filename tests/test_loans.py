"""Loan histories, static pools and filing coverage worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from loantape.plans import loans

# Month ends of the first half of 2024, by number.
END = {1: dt.date(2024, 1, 31), 2: dt.date(2024, 2, 29), 3: dt.date(2024, 3, 31), 4: dt.date(2024, 4, 30), 5: dt.date(2024, 5, 31)}
TAPE = ("deal_id string, asset_id string, reporting_period date, current_delinquency_days int, current_balance decimal(18,2), "
        "charged_off_principal decimal(18,2), original_first_payment_date date, original_loan_amount decimal(18,2)")


def _month(asset, month, days, balance, lost=None, first=None, amount=None, deal="d"):
    money = lambda v: None if v is None else Decimal(v)
    return (deal, asset, END[month], days, money(balance), money(lost), first, money(amount))


@pytest.fixture(scope="module")
def tape(spark):
    spring, autumn = dt.date(2023, 4, 1), dt.date(2023, 11, 1)
    rows = [
        _month("gap", 1, 0, "90", first=spring, amount="100"), _month("gap", 2, 29, "85"), _month("gap", 5, 0, "70"),
        _month("lost", 1, 30, "50", amount=None), _month("lost", 2, 60, "50", "0", first=spring, amount="60"),
        _month("lost", 3, 95, "0", "40.50", first=autumn, amount="61"),
        _month("paid", 2, -1, "10", first=autumn, amount="20"), _month("paid", 3, None, "0"),
        _month("gone", 1, 0, "10"), _month("gone", 2, 0, None, "0"),
        _month("007", 5, 1, "5"), _month("7", 5, 0, "5"),  # two loans
        _month(None, 4, 0, "5", "9"),  # no loan, but April is a period of the deal
        _month("gap", 3, 0, "1", deal="e"),
    ]
    return spark.createDataFrame(rows, TAPE).cache()


def test_payment_histories(tape):
    found = {(r.deal_id, r.asset_id): r for r in loans.loan_performance_history(tape).collect()}
    assert {key: (r.payment_history, r.outcome) for key, r in found.items()} == {
        ("d", "gap"): ("C1--C", "Active"), ("d", "lost"): ("369", "Charged Off"), ("d", "paid"): ("UU", "Paid Off"),
        ("d", "gone"): ("CC", "Unexplained"), ("d", "007"): ("1", "Active"), ("d", "7"): ("C", "Active"), ("e", "gap"): ("C", "Active"),
    }
    lost, paid = found["d", "lost"], found["d", "paid"]
    assert (lost.first_period, lost.last_period, lost.periods_reported) == (END[1], END[3], 3)
    assert (lost.worst_days, lost.first_60_plus, lost.charged_off) == (95, END[2], Decimal("40.50"))
    assert (paid.worst_days, paid.first_60_plus, paid.charged_off) == (-1, None, 0)


def test_static_pools_keep_periods_without_loans(spark, tape):
    recoveries = spark.createDataFrame(
        [("d", END[4], "lost", Decimal("10.25")), ("d", END[5], "lost", None), ("d", END[5], "lost", Decimal("-0.25")),
         ("d", END[2], "unknown", Decimal("3")), ("x", END[2], "lost", Decimal("3"))],
        "deal_id string, reporting_period date, asset_number string, recovered_amount decimal(18,2)",
    )
    found = {(r.deal_id, r.vintage, r.reporting_period.month): r for r in loans.static_pool_net_loss(tape, recoveries).collect()}
    amounts = {key: (r.original_amount, r.cumulative_charged_off, r.cumulative_recovered) for key, r in found.items()}
    spring = lambda month: amounts["d", "2023 Q2", month]
    assert [spring(m) for m in END] == [
        (160, 0, 0), (160, 0, 0), (160, Decimal("40.50"), 0), (160, Decimal("40.50"), Decimal("10.25")), (160, Decimal("40.50"), 10),
    ]
    # The only autumn loan is paid off in March; its vintage goes on to the deal's last period.
    assert [amounts["d", "2023 Q4", m] for m in (2, 3, 4, 5)] == [(20, 0, 0)] * 4 and ("d", "2023 Q4", 1) not in amounts
    assert [amounts["d", None, m] for m in END] == [(None, 0, 0)] + [(None, 0, 3)] * 4
    assert found["d", "2023 Q2", 5].net_loss_pct == pytest.approx(100 * 30.5 / 160) and found["d", None, 5].net_loss_pct is None
    assert {key[0] for key in found} == {"d", "e"}
