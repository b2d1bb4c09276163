"""The late-payment scorecard on months it never saw; note payoffs worked out by hand."""

import datetime as dt

import pytest

from conftest import data_dir
from loantape import jobs
from loantape.plans import early_warning, waterfall

TAPE = "deal_id string, asset_id string, reporting_period date, current_balance decimal(18,2), obligor_credit_score int, " \
       "current_delinquency_days int, charged_off_principal decimal(18,2)"


def test_scores_separate_late_loans(spark):
    rows = jobs.delinquency_early_warning(spark, data_dir("sf0.1")).toPandas()
    known = rows[rows.became_late.notna()].sort_values("risk_score")
    late = known.became_late.astype(float)
    fifth = len(known) // 5
    assert late.sum() >= 1000 and rows.risk_score.between(0, 1).all()
    assert late.iloc[-fifth:].mean() >= 1.5 * late.iloc[:fifth].mean()
    assert 0.7 <= known.risk_score.mean() / late.mean() <= 1.3


def _months(first, count):
    starts = [dt.date(2023 + (first + m) // 12, (first + m) % 12 + 1, 1) for m in range(count + 1)]
    return [s - dt.timedelta(days=1) for s in starts[1:]]


def test_outcomes_by_hand_and_scores_without_later_rows(spark):
    # Made-up loans over ten month ends; loan "gap" has no row in the ninth.
    ends = _months(0, 10)
    rows = [("d", a, end, 100 if (a, m) != ("paid", 9) else 0, score, 45 if a == "bad" and m % 2 else 0, 5 if (a, m) == ("lost", 8) else None)
            for a, score in (("bad", 500), ("good", 800), ("lost", None), ("paid", 0), ("gap", 700), (None, 700)) for m, end in enumerate(ends)
            if (a, m) != ("gap", 8)]
    frame = lambda picked: spark.createDataFrame([(*r[:3], *r[3:]) for r in picked], TAPE.replace("decimal(18,2)", "int"))
    found = {(r.asset_id, ends.index(r.reporting_period)): r for r in early_warning.delinquency_early_warning(frame(rows)).collect()}
    assert len(found) == 5 * 7 - 2
    late = {k: r.became_late for k, r in found.items()}
    assert [late["bad", m] for m in range(3, 10)] == [False, True, False, True, False, True, None]
    assert late["lost", 7] is True and late["lost", 8] is False and late["gap", 7] is None and late["gap", 9] is None
    assert found["bad", 4].risk_score > found["good", 4].risk_score
    # Nothing that happens after the first scored month end changes its scores.
    changed = [(*r[:5], 90, r[6]) if r[2] > ends[3] else r for r in rows]
    again = {r.asset_id: r.risk_score for r in early_warning.delinquency_early_warning(frame(changed)).collect() if r.reporting_period == ends[3]}
    assert again == pytest.approx({a: r.risk_score for (a, m), r in found.items() if m == 3})


def test_scores_are_null_without_earlier_outcomes(spark):
    rows = [("d", "a", end, 1, 700, 0, None) for end in _months(0, 3)]
    # The latest month end is less than six months after the first.
    found = early_warning.delinquency_early_warning(spark.createDataFrame(rows, TAPE.replace("decimal(18,2)", "int"))).collect()
    assert len(found) == 3 and {r.risk_score for r in found} == {None}
    assert early_warning.delinquency_early_warning(spark.createDataFrame([], TAPE)).count() == 0


def test_note_payoffs_by_hand(spark):
    # Made-up deal: one loan without interest, 300 left in three payments; class A of 150, class B of 120.
    tape = spark.sql("""select 'd' deal_id, 'a' asset_id, date'2024-01-31' reporting_period, 300.00 beginning_loan_balance, 300.00 current_balance,
        0.00 interest_collected, 0.00 principal_collected, 0.00 scheduled_principal, 0.00 charged_off_principal,
        0.000000 original_interest_rate_pct, 3 remaining_term_months""")
    terms = spark.sql("select 'd' deal_id, 0.0 servicing_fee_rate, 0.0 target_oc_ratio, 0.5 loss_trigger_ratio")
    notes = spark.sql("select * from values ('d', 1L, 'A', 0.5, 0.0), ('d', 2L, 'B', 0.4, 0.0) as t(deal_id, class_rank, class_name, initial_balance_ratio, note_rate)")
    # Money recovered after the last reported month is not part of a forecast.
    recoveries = spark.sql("select 'd' deal_id, date'2024-02-29' reporting_period, 500.00 recovered_amount")
    found = waterfall.note_payoff_forecast(tape, terms, notes, recoveries).orderBy("class_rank").collect()
    # Notes of 270 on a pool of 200, 100 and 0: 70, 100 and 100 are owed.
    assert [(float(r.note_balance), r.payoff_period) for r in found] == [(150, dt.date(2024, 3, 31)), (120, dt.date(2024, 4, 30))]
    assert found[0].average_life_years == pytest.approx((70 * 1 + 80 * 2) / 150 / 12)
    assert found[1].average_life_years == pytest.approx((20 * 2 + 100 * 3) / 120 / 12)
    assert [(r.future_interest, r.unpaid_balance, r.trigger_hit) for r in found] == [(0, 0, False)] * 2


def test_payoffs_continue_the_waterfall(spark):
    base = data_dir("sf0.01")
    past = jobs.credit_enhancement_waterfall(spark, base).toPandas().sort_values("reporting_period").groupby(["deal_id", "class_rank"]).last()
    found = jobs.note_payoff_forecast(spark, base).toPandas().set_index(["deal_id", "class_rank"])
    assert len(found) == len(past) and (found.note_balance == past.closing_balance.reindex(found.index)).all()
    assert (found.payoff_period.isna() == (found.unpaid_balance > 0)).all() and (found.average_life_years.dropna() > 0).all()
