"""Cash flows of the loans still outstanding, month by month until the last one ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions.measures import ratio
from loantape.plans.surveillance import prepayment_speeds

LONGEST_TERM = 600


def deal_speeds(tape: DataFrame) -> DataFrame:
    """Monthly charge-off and prepayment rates of each deal over all of its periods, within 0 and 1."""
    within = lambda rate: F.coalesce(F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    sums = tape.groupBy("deal_id").agg(
        F.sum("charged_off_principal").alias("lost"), F.sum("beginning_loan_balance").alias("held"), F.max("reporting_period").alias("latest")
    )
    prepaid = prepayment_speeds(tape).groupBy("deal_id").agg(F.sum("unscheduled_principal").alias("early"), F.sum("scheduled_balance").alias("due"))
    return sums.join(prepaid, "deal_id").select(
        "deal_id", "latest",
        within(F.when(F.col("held") > 0, ratio("lost", "held"))).alias("loss_rate"),
        within(F.when(F.col("due") > 0, ratio("early", "due"))).alias("prepay_rate"),
    )


def pool_cashflow_forecast(tape: DataFrame) -> DataFrame:
    """Interest, principal, losses and balance of each deal's open loans at its own speeds so far.

    Every loan repays its balance in equal monthly payments.  Schedules are in proportion to
    the balance, so loans of a deal with equal rate and remaining term are summed first.
    """
    speeds = deal_speeds(tape)
    rate = F.greatest(F.coalesce(F.col("original_interest_rate_pct").cast("double"), F.lit(0.0)), F.lit(0.0)) / 12
    term = F.when(F.col("remaining_term_months").between(1, LONGEST_TERM), F.col("remaining_term_months")).otherwise(1)
    open_loans = tape.where("current_balance > 0").join(speeds, "deal_id").where(F.col("reporting_period") == F.col("latest"))
    alike = open_loans.groupBy("deal_id", rate.alias("rate"), term.alias("term")).agg(F.sum("current_balance").cast("double").alias("balance"))
    months = alike.select("*", F.explode(F.sequence(F.lit(0), "term")).alias("month"))
    growth = lambda periods: F.pow(1 + F.col("rate"), periods)
    left = F.when(F.col("month") >= F.col("term"), 0.0).when(F.col("rate") == 0, 1 - F.col("month") / F.col("term")).otherwise(
        (growth(F.col("term")) - growth(F.col("month"))) / (growth(F.col("term")) - 1)
    )
    # A month's closing balances are the opening balances of the next.
    closing = F.struct(F.col("month"), F.lit(0.0).alias("opening"), F.col("left").alias("closing"), F.lit(0.0).alias("interest"))
    opening = F.struct((F.col("month") + 1).alias("month"), F.col("left").alias("opening"), F.lit(0.0).alias("closing"), (F.col("rate") * F.col("left")).alias("interest"))
    scheduled = months.withColumn("left", F.col("balance") * left).select("deal_id", "term", F.inline(F.array(closing, opening)))
    totals = scheduled.where("month between 1 and term").groupBy("deal_id", "month").agg(*[F.sum(c).alias(c) for c in ("opening", "closing", "interest")])
    rows = totals.join(speeds, "deal_id")
    kept = (1 - F.col("loss_rate")) * (1 - F.col("prepay_rate"))
    started = F.pow(kept, F.col("month") - 1)
    beginning, ending = started * F.col("opening"), F.pow(kept, F.col("month")) * F.col("closing")
    lost = F.col("loss_rate") * beginning
    return rows.select(
        "deal_id", "month", F.last_day(F.add_months("latest", F.col("month"))).alias("payment_period"),
        beginning.alias("beginning_balance"), ((1 - F.col("loss_rate")) * started * F.col("interest")).alias("interest"),
        (beginning - lost - ending).alias("principal"), lost.alias("charged_off"), ending.alias("ending_balance"),
    )
