"""Reports that follow single loans through all reporting periods of their deal.

Each loan's rows are brought together once, in a hash aggregate by deal and asset whose lists
are no longer than the deal's calendar.  The calendar, the periods in which a deal has tape
rows, is one short list per deal; it fills in the periods in which a loan or a vintage has no
rows of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.functions.measures import months_between_boundaries, pct
from loantape.plans.surveillance import next_month_end, previous_month_end
from loantape.sources import storage

LOAN = ["deal_id", "asset_id"]
AMOUNT = "decimal(28,2)"


def deal_calendars(tape: DataFrame) -> DataFrame:
    """deal_id and ``periods``, the sorted reporting periods in which the deal has tape rows.

    Stored, so that joins know how small it is.
    """
    periods = tape.groupBy("deal_id").agg(F.sort_array(F.collect_set("reporting_period")).alias("periods"))
    return storage.stored(periods, "deal-calendars")


def _history_code(days: F.Column) -> F.Column:
    """One character for a month's days past due."""
    steps = F.when(days >= 90, "9").when(days >= 60, "6").when(days >= 30, "3").when(days >= 1, "1")
    return steps.when(days == 0, "C").otherwise("U")


def loan_performance_history(tape: DataFrame) -> DataFrame:
    """Every loan's payment history as text, its worst delinquency, charge-offs and outcome.

    The history has a character per period of the deal from the loan's first to its last, ``-``
    where the loan was not reported.
    """
    days, period = F.col("current_delinquency_days"), F.col("reporting_period")
    loans = tape.where("asset_id is not null").groupBy(*LOAN).agg(
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count("*").alias("periods_reported"),
        F.map_from_entries(F.collect_list(F.struct(period, _history_code(days)))).alias("codes"),
        F.max(days).alias("worst_days"),
        F.min(F.when(days >= 60, period)).alias("first_60_plus"),
        F.coalesce(F.sum("charged_off_principal"), F.lit(0)).cast(AMOUNT).alias("charged_off"),
        F.max_by("current_balance", period).alias("last_balance"),
    )
    own_periods = F.filter("periods", lambda p: p.between(F.col("first_period"), F.col("last_period")))
    history = F.transform(own_periods, lambda p: F.coalesce(F.try_element_at("codes", p), F.lit("-")))
    outcome = (
        F.when(F.col("charged_off") > 0, "Charged Off").when(F.col("last_balance") == 0, "Paid Off")
        .when(F.col("last_period") == F.array_max("periods"), "Active").otherwise("Unexplained")
    )
    return loans.join(deal_calendars(tape), "deal_id").select(
        *LOAN, "first_period", "last_period", "periods_reported", F.array_join(history, "").alias("payment_history"),
        "worst_days", "first_60_plus", "charged_off", outcome.alias("outcome"),
    )


def static_pool_net_loss(tape: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Charge-offs less recoveries to date per deal and first-payment quarter, as a percent of the loans' original amount.

    A loan's quarter and amount come from its earliest period that has them.  A vintage has a
    row for every period of its deal from its first loan or recovery on, also when no loan is left.
    """
    period, first_payment = F.col("reporting_period"), F.col("original_first_payment_date")

    def earliest(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), period))

    loss = F.when(F.col("charged_off_principal") != 0, F.struct(period, F.col("charged_off_principal").alias("charged_off")))
    loans = tape.where("asset_id is not null").groupBy(*LOAN).agg(
        earliest("original_first_payment_date").alias("first_payment"),
        earliest("original_loan_amount").alias("original_amount"),
        F.min(period).alias("reporting_period"),
        F.collect_list(loss).alias("losses"),
    )
    quarter = F.concat_ws(" Q", F.year("first_payment"), F.quarter("first_payment"))
    loans = storage.stored(loans.withColumn("vintage", F.when(F.col("first_payment").isNotNull(), quarter)), "loan-vintages")
    vintage = ["deal_id", "vintage"]
    started = loans.select(*vintage, "reporting_period", "original_amount")
    lost = loans.select(*vintage, F.inline("losses"))
    recovered = recoveries.withColumnRenamed("asset_number", "asset_id").join(loans.select(*LOAN, "vintage"), LOAN, "left").select(
        *vintage, "reporting_period", F.col("recovered_amount").alias("recovered")
    )
    moves = started.unionByName(lost, allowMissingColumns=True).unionByName(recovered, allowMissingColumns=True)
    # Summed per period first, so that no vintage's list is longer than its calendar.
    moves = moves.groupBy(*vintage, "reporting_period").agg(*[F.sum(c).alias(c) for c in ("original_amount", "charged_off", "recovered")])
    vintages = moves.groupBy(*vintage).agg(
        F.sum("original_amount").cast(AMOUNT).alias("original_amount"),
        F.min("reporting_period").alias("start"),
        F.collect_list(F.struct("reporting_period", "charged_off", "recovered")).alias("moves"),
    )
    months = vintages.join(deal_calendars(tape), "deal_id").select(
        *vintage, F.explode(F.filter("periods", lambda p: p >= F.col("start"))).alias("reporting_period"), "original_amount", "moves"
    )

    def to_date(amount: str) -> F.Column:
        so_far = F.filter("moves", lambda move: move["reporting_period"] <= F.col("reporting_period"))
        return F.aggregate(so_far, F.lit(0).cast(AMOUNT), lambda total, move: (total + F.coalesce(move[amount], F.lit(0))).cast(AMOUNT))

    rows = months.withColumns({"cumulative_charged_off": to_date("charged_off"), "cumulative_recovered": to_date("recovered")})
    net = F.col("cumulative_charged_off") - F.col("cumulative_recovered")
    return rows.drop("moves").withColumn("net_loss_pct", pct(net, F.col("original_amount")))


def loan_continuity_exceptions(tape: DataFrame) -> DataFrame:
    """Loans whose balance or terms don't carry over from the month before, that vanish, or that return.

    One pass: each row is compared with its loan's rows before and after it.  Only months that
    follow another month of the deal are checked.
    """
    period, balance, opening = F.col("reporting_period"), F.col("current_balance"), F.col("beginning_loan_balance")
    terms = ["original_loan_amount", "original_loan_term", "original_interest_rate_pct"]
    by_loan = Window.partitionBy(*LOAN).orderBy(period)
    rows = tape.where("asset_id is not null").select(
        *LOAN, period, balance, opening, *terms,
        F.lag(F.struct(period, balance, *terms)).over(by_loan).alias("before"),
        F.lead(period).over(by_loan).alias("next_reported"),
    ).join(deal_calendars(tape), "deal_id")
    last_month, next_month = previous_month_end(period), next_month_end(period)
    continued = F.col("before.reporting_period") == last_month
    changed = [F.coalesce(F.col(term) != F.col(f"before.{term}"), F.lit(False)) for term in terms]

    def found(when: F.Column, name: str, month: F.Column, previous: F.Column, beginning: F.Column) -> F.Column:
        return F.when(when, F.struct(
            month.alias("reporting_period"), F.lit(name).alias("exception"),
            previous.cast("decimal(18,2)").alias("previous_balance"), beginning.cast("decimal(18,2)").alias("beginning_balance"),
        ))

    reported = lambda month: F.array_contains("periods", month)
    exceptions = F.array_compact(F.array(
        found(continued & (opening != F.col("before.current_balance")), "balance_break", period, F.col("before.current_balance"), opening),
        found(continued & (changed[0] | changed[1] | changed[2]), "terms_changed", period, F.col("before.current_balance"), opening),
        found((F.col("before.reporting_period") < last_month) & reported(last_month), "returned", period, F.lit(None), opening),
        found(
            (balance > 0) & reported(next_month) & ~F.col("next_reported").eqNullSafe(next_month), "vanished", next_month, balance, F.lit(None)
        ),
    ))
    return rows.select(*LOAN, F.inline(exceptions)).select(
        "deal_id", "reporting_period", "asset_id", "exception", "previous_balance", "beginning_balance"
    )


def recovery_curve(tape: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Share of charged-off principal recovered by months since the charge-off, per deal.

    A month counts only loans charged off that long ago.  Recoveries find their loan by its
    number, or by the number without leading zeros where the deal has one such loan.  Loans
    charged off in the same month are summed before anything is spread over months.
    """
    unpadded = lambda number: F.regexp_replace(number, "^0+", "")
    lost = F.col("charged_off_principal") > 0
    alike = Window.partitionBy("deal_id", "unpadded")
    loans = tape.where(lost & F.col("asset_id").isNotNull()).groupBy(*LOAN).agg(
        F.min("reporting_period").alias("charged_off_in"), F.sum("charged_off_principal").alias("loss")
    ).withColumn("unpadded", unpadded("asset_id")).withColumn("alike", F.count("*").over(alike))
    latest = tape.groupBy("deal_id").agg(F.max("reporting_period").alias("latest"))
    loans = storage.stored(loans.join(latest, "deal_id").withColumn("age", months_between_boundaries("charged_off_in", "latest")), "charged-off-loans")
    repaid = recoveries.withColumn("unpadded", unpadded("asset_number")).join(loans, ["deal_id", "unpadded"]).where(
        (F.col("asset_id") == F.col("asset_number")) | (F.col("alike") == 1)
    )
    after = F.greatest(months_between_boundaries("charged_off_in", "reporting_period"), F.lit(0))
    cohorts = loans.groupBy("deal_id", "age").agg(F.count("*").alias("loans"), F.sum("loss").alias("charged_off")).withColumn("start", F.lit(0))
    returns = repaid.groupBy("deal_id", "age", after.alias("start")).agg(F.sum("recovered_amount").alias("recovered")).where("start <= age")
    months = F.explode(F.sequence("start", "age")).alias("months_since_charge_off")
    spread = cohorts.unionByName(returns, allowMissingColumns=True).select("deal_id", months, "loans", "charged_off", "recovered")
    curve = spread.groupBy("deal_id", "months_since_charge_off").agg(
        F.sum("loans").alias("loans"), F.sum("charged_off").cast(AMOUNT).alias("charged_off"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast(AMOUNT).alias("recovered"),
    )
    return curve.withColumn("recovery_pct", pct("recovered", "charged_off"))
