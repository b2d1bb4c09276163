"""Sequential-pay waterfall of each deal's notes, from the tape, the deals' terms and recoveries.

Each period's collections pay the servicing fee, then note interest and note principal by
rank; what is left is released.  Unpaid fees and interest stay due, and principal is paid until
the notes are down to the pool balance less the overcollateralisation aimed at, so a
shortfall is made up before any cash is released.  Once losses pass the deal's trigger, all
cash goes to the notes.

Spark sums loans per deal and period.  A deal's periods depend on each other and are folded in
order; that takes one small row per month, whatever the number of loans.  The forecast folds
the months expected of the loans still outstanding after those that were reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.plans.forecast import pool_cashflow_forecast

_MONEY = ["opening_balance", "interest_due", "interest_paid", "principal_paid", "closing_balance"]
SCHEMA = (
    "deal_id string, reporting_period date, class_rank bigint, class_name string, "
    + ", ".join(f"{c} decimal(28,2)" for c in _MONEY)
    + ", enhancement_pct double, servicing_fee_paid decimal(28,2), released decimal(28,2), trigger_hit boolean"
)
PAYOFF_SCHEMA = (
    "deal_id string, class_rank bigint, class_name string, note_balance decimal(28,2), payoff_period date, "
    "average_life_years double, future_interest double, unpaid_balance double, trigger_hit boolean"
)
_TYPES = {"decimal(28,2)": pa.decimal128(28, 2), "string": pa.string(), "date": pa.date32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
_ZERO = Decimal("0.00")
_HALF_CENT = Decimal("0.005")


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split(" ") for column in schema.split(", "))])


def _cents(amount: Decimal) -> Decimal:
    return amount.quantize(_ZERO, ROUND_HALF_UP)


def _amount(value: Decimal | None) -> Decimal:
    """NULL and negative sums count as 0."""
    return max(value or _ZERO, _ZERO)


def deal_periods(periods: list[dict]) -> list[dict]:
    """Rows of one deal in date order -> one row per period and note class.

    Rows without ``is_period`` hold recoveries dated between periods; they join the next one.
    Rows with a ``month`` are forecast: their amounts keep all decimals and nothing is recovered.
    """
    out, notes, pool = [], None, _ZERO
    fee_unpaid = lost = recovered = _ZERO
    hit = False
    for row in periods:
        recovered += row["recovered"] or _ZERO
        if not row["is_period"]:
            continue
        beginning, current, interest, principal, charged_off = (
            _amount(row[c]) for c in ("beginning", "current", "interest", "principal", "charged_off")
        )
        forecast = row["month"] is not None
        due = (lambda amount: amount) if forecast else _cents
        recovery, recovered = _ZERO if forecast else _amount(recovered), _ZERO
        if notes is None:
            pool = beginning
            notes = [{**n, "closing_balance": _cents((n["initial_balance_ratio"] or _ZERO) * pool), "unpaid": _ZERO} for n in row["notes"]]
        lost += charged_off - recovery
        hit = hit or lost > _cents((row["loss_trigger_ratio"] or _ZERO) * pool)
        funds = interest + principal + recovery

        def pay(owing: Decimal) -> Decimal:
            nonlocal funds
            paid = min(owing, funds)
            funds -= paid
            return paid

        fee = fee_unpaid + due((row["servicing_fee_rate"] or _ZERO) * beginning / 12)
        fee_paid = pay(fee)
        fee_unpaid = fee - fee_paid
        for n in notes:
            n["opening_balance"] = n["closing_balance"]
            n["interest_due"] = n["unpaid"] + due((n["note_rate"] or _ZERO) * n["opening_balance"] / 12)
            n["interest_paid"] = pay(n["interest_due"])
            n["unpaid"] = n["interest_due"] - n["interest_paid"]
        aim = _ZERO if hit else due(current * (1 - (row["target_oc_ratio"] or _ZERO)))
        owed = max(sum(n["opening_balance"] for n in notes) - aim, _ZERO)
        for n in notes:
            n["principal_paid"] = pay(min(owed, n["opening_balance"]))
            owed -= n["principal_paid"]
            left = n["opening_balance"] - n["principal_paid"]
            n["closing_balance"] = left if left >= _HALF_CENT else _ZERO
        senior = _ZERO
        for n in notes:
            senior += n["closing_balance"]
            out.append({
                "deal_id": row["deal_id"], "reporting_period": row["reporting_period"], "month": row["month"], "class_rank": n["class_rank"], "class_name": n["class_name"],
                **{c: n[c] for c in _MONEY}, "enhancement_pct": float(100 * (current - senior) / current) if current else None,
                "servicing_fee_paid": fee_paid, "released": funds, "trigger_hit": hit,
            })
    return out


def payoffs(rows: list[dict]) -> list[dict]:
    """Reported and forecast rows of `deal_periods` -> when and how each note class is paid off."""
    classes, out = defaultdict(list), []
    for row in rows:
        classes[row["class_rank"]].append(row)
    for periods in classes.values():
        future = [r for r in periods if r["month"] is not None]
        principal = sum(r["principal_paid"] for r in future)
        out.append({
            **periods[-1],
            "note_balance": periods[-1 - len(future)]["closing_balance"],
            "payoff_period": next((r["reporting_period"] for r in periods if not r["closing_balance"]), None),
            "average_life_years": float(sum(r["month"] * r["principal_paid"] for r in future) / principal / 12) if principal else None,
            "future_interest": float(sum(r["interest_paid"] for r in future)),
            "unpaid_balance": float(periods[-1]["closing_balance"]),
        })
    return out


def _folded(rows: DataFrame, terms: DataFrame, notes: DataFrame, schema: str, result: Callable[[list[dict]], list[dict]]) -> DataFrame:
    """Fold every deal that has terms and notes, and return what ``result`` makes of its periods."""
    classes = notes.groupBy("deal_id").agg(
        F.sort_array(F.collect_list(F.struct("class_rank", "class_name", "initial_balance_ratio", "note_rate"))).alias("notes")
    )

    def fold(deal: pa.Table) -> pa.Table:
        with localcontext() as context:
            context.prec = 60
            in_order = sorted(deal.to_pylist(), key=lambda r: (r["month"] or 0, r["reporting_period"], r["is_period"]))
            return pa.Table.from_pylist(result(deal_periods(in_order)), _arrow(schema))

    return rows.join(terms, "deal_id").join(classes, "deal_id").groupBy("deal_id").applyInArrow(fold, schema)


def _reported(tape: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Sums per deal and period, and recoveries in rows of their own."""
    sums = {
        "beginning": "beginning_loan_balance", "current": "current_balance", "interest": "interest_collected",
        "principal": "principal_collected", "charged_off": "charged_off_principal",
    }
    key = ["deal_id", F.col("reporting_period").cast("date").alias("reporting_period")]
    periods = tape.where("reporting_period is not null").groupBy(*key).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    later = recoveries.where("reporting_period is not null").groupBy(*key).agg(F.sum("recovered_amount").alias("recovered"))
    rows = periods.withColumn("is_period", F.lit(True)).unionByName(later.withColumn("is_period", F.lit(False)), allowMissingColumns=True)
    return rows.withColumn("month", F.lit(None).cast("int"))


def credit_enhancement_waterfall(tape: DataFrame, terms: DataFrame, notes: DataFrame, recoveries: DataFrame) -> DataFrame:
    """One row per deal, period and note class, for deals that have terms and notes."""
    return _folded(_reported(tape, recoveries), terms, notes, SCHEMA, lambda rows: rows)


def note_payoff_forecast(tape: DataFrame, terms: DataFrame, notes: DataFrame, recoveries: DataFrame) -> DataFrame:
    """When each note class is paid off, its average life, and what stays unpaid once the last loan has ended."""
    amount = lambda column: F.col(column).cast("decimal(38,12)")
    expected = pool_cashflow_forecast(tape).select(
        "deal_id", "month", F.col("payment_period").alias("reporting_period"), F.lit(True).alias("is_period"),
        amount("beginning_balance").alias("beginning"), amount("ending_balance").alias("current"),
        amount("interest").alias("interest"), amount("principal").alias("principal"), amount("charged_off").alias("charged_off"),
    )
    return _folded(_reported(tape, recoveries).unionByName(expected, allowMissingColumns=True), terms, notes, PAYOFF_SCHEMA, payoffs)
