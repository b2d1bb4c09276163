"""Open loans likely to be late next month, by a scorecard learned from earlier months.

The scorecard is a logistic regression over a few facts known at the month end.  Loans alike in
all of them are counted first, so it is fitted to a few thousand weighted rows whatever the
number of loans, and the scores are a plain expression over the columns.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.functions.bands import is_delinquent
from loantape.sources.storage import stored

TEST_MONTHS = 6
FACTS = ["score", "no_score", "overdue", "late", "very_late", "was_late"]


def loan_months(tape: DataFrame) -> DataFrame:
    """Loans per month end with the scorecard's facts and ``became_late``, NULL without a row a month later."""
    loan = Window.partitionBy("deal_id", "asset_id").orderBy("reporting_period")
    bad = is_delinquent(30) | F.coalesce(F.col("charged_off_principal") > 0, F.lit(False))
    month = F.struct("reporting_period", bad.alias("bad"))
    month_end = lambda months: F.last_day(F.add_months("reporting_period", months))
    known = F.col("obligor_credit_score").between(300, 850)  # the range of the usual scores
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    rows = tape.where("asset_id is not null").withColumns({"next": F.lead(month).over(loan), "previous": F.lag(month).over(loan)})
    return rows.select(
        "deal_id", "reporting_period", "asset_id", "current_balance",
        F.when(F.col("next.reporting_period") == month_end(1), F.col("next.bad")).alias("became_late"),
        # In hundreds from 600, to the nearest ten points.
        F.when(known, F.round(F.col("obligor_credit_score") / 10) / 10 - 6).otherwise(0.0).alias("score"),
        (1 - flag(known)).alias("no_score"),
        flag(is_delinquent(1)).alias("overdue"), flag(is_delinquent(30)).alias("late"), flag(is_delinquent(90)).alias("very_late"),
        flag((F.col("previous.reporting_period") == month_end(-1)) & F.col("previous.bad")).alias("was_late"),
    )


def scorecard(known: DataFrame) -> Column:
    """Chance of becoming late as an expression over FACTS, fitted to loan months whose outcome is known; NULL without any."""
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.count_if("became_late").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.count_if(~F.col("became_late")).cast("double").alias("weight")),
    )
    alike = known.groupBy(*FACTS).agg(outcomes.alias("outcomes")).select(*FACTS, F.inline("outcomes")).where("weight > 0")
    counts = stored(alike, "late-payment-counts").coalesce(1)
    seen = {r["label"] for r in counts.select("label").distinct().collect()}
    if len(seen) < 2:  # always or never late so far
        return F.lit(seen.pop() if seen else None).cast("double")
    rows = VectorAssembler(inputCols=FACTS, outputCol="features").transform(counts)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    odds = F.lit(float(model.intercept))
    for fact, weight in zip(FACTS, model.coefficients):
        odds = odds + float(weight) * F.col(fact)
    return 1 / (1 + F.exp(-odds))


def delinquency_early_warning(tape: DataFrame) -> DataFrame:
    """Every open loan of the last months with its chance of being 30 days late or charged off a month later.

    Only outcomes known TEST_MONTHS before the tape's last month end are learned from, so
    ``became_late`` of the returned rows tests the scores on months that the scorecard never saw.
    """
    months = stored(loan_months(tape), "loan-months")
    latest = months.agg(F.max("reporting_period")).first()[0]
    start = F.last_day(F.add_months(F.lit(latest).cast("date"), -TEST_MONTHS))
    still_open = months.where("current_balance > 0")
    learned = still_open.where(F.col("became_late").isNotNull() & (F.col("reporting_period") < start))
    return still_open.where(F.col("reporting_period") >= start).select(
        "deal_id", "reporting_period", "asset_id", scorecard(learned).alias("risk_score"), "became_late"
    )
