"""Data-quality controls, the pool roll-forward reconciliation and their registers.

The roll-forward says: beginning balance − ending balance should equal
principal collected + charged-off principal + other principal adjustments.
Sums stay exact decimals; a sum over no value is NULL and makes the difference
NULL, which a control reports as FAIL.

Long-form registers (control register, completeness, statement, waterfall)
are produced from one wide aggregate row per pool with ``inline`` over a fixed
array of structs — a projection, not a join or a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.functions.bands import DLQ_THRESHOLDS
from loantape.functions.formats import fmt_count, fmt_signed_money
from loantape.functions.measures import count_if, dlq_balance, pct

POOL = ["deal_id", "reporting_period"]
TOLERANCE = 0.01
AMOUNT = "decimal(38,2)"


def status(difference) -> F.Column:
    """'PASS' when |difference| < 0.01, else 'FAIL' (NULL fails)."""
    d = F.col(difference) if isinstance(difference, str) else difference
    return F.when(F.abs(d) < F.lit(TOLERANCE), F.lit("PASS")).otherwise(F.lit("FAIL"))


def _rollforward_difference(beg, end, prin, co, adj) -> F.Column:
    return ((beg - end) - (prin + co + adj)).cast(AMOUNT)


def staging_quality_checks(records: DataFrame) -> DataFrame:
    """Records, distinct assets, missing ids and balances on the raw staged text."""
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return records.groupBy("deal_id", "reporting_period").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("assetNumber").alias("unique_assets"),
        count_if(blank("assetNumber")).alias("missing_asset_ids"),
        count_if(blank("reportingPeriodActualEndBalanceAmount")).alias("missing_balances"),
    )


def _basic_counts():
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("asset_id").alias("unique_assets"),
        count_if(F.col("asset_id").isNull()).alias("missing_asset_ids"),
        count_if(F.col("current_balance").isNull()).alias("missing_balances"),
        count_if(F.col("current_balance") < 0).alias("negative_balances"),
    ]


def curated_quality_checks(tape: DataFrame) -> DataFrame:
    """Records, unique assets, missing ids, missing and negative balances."""
    return tape.groupBy(*POOL).agg(*_basic_counts())


def _rollforward_sums():
    return [
        F.sum("beginning_loan_balance").alias("beginning_balance"),
        F.sum("current_balance").alias("ending_balance"),
        F.sum("principal_collected").alias("principal_collected"),
        F.sum("charged_off_principal").alias("charged_off_principal"),
        F.sum("other_principal_adjustment").alias("other_principal_adjustment"),
    ]


def pool_rollforward_reconciliation(tape: DataFrame) -> DataFrame:
    """Balance reduction vs principal, charge-offs and adjustments, with PASS/FAIL."""
    agg = tape.groupBy(*POOL).agg(*_rollforward_sums())
    beg, end = F.col("beginning_balance"), F.col("ending_balance")
    prin, co, adj = F.col("principal_collected"), F.col("charged_off_principal"), F.col("other_principal_adjustment")
    out = agg.select(
        *POOL,
        beg.cast(AMOUNT).alias("beginning_balance"),
        end.cast(AMOUNT).alias("ending_balance"),
        (beg - end).cast(AMOUNT).alias("balance_reduction"),
        prin.cast(AMOUNT).alias("principal_collected"),
        co.cast(AMOUNT).alias("charged_off_principal"),
        adj.cast(AMOUNT).alias("other_principal_adjustment"),
        (prin + co + adj).cast(AMOUNT).alias("explained_reduction"),
        _rollforward_difference(beg, end, prin, co, adj).alias("difference"),
    )
    return out.withColumn("status", status("difference"))


PROBE_FIELDS = ["beginning_loan_balance", "current_balance", "principal_collected", "charged_off_principal", "other_principal_adjustment"]


def reconciliation_probe(tape: DataFrame) -> DataFrame:
    """Roll-forward inputs with populated counts, original loan total and difference."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in PROBE_FIELDS:
        aggs += [F.count(f).alias(f"populated_{f}"), F.sum(f).alias(f"sum_{f}")]
    aggs.append(F.sum("original_loan_amount").alias("sum_original_loan_amount"))
    agg = tape.groupBy(*POOL).agg(*aggs)
    diff = _rollforward_difference(*[F.col(f"sum_{f}") for f in PROBE_FIELDS])
    return agg.withColumn("difference", diff).withColumn("status", status("difference"))


def overview_quality(tape: DataFrame) -> DataFrame:
    """Basic counts plus the roll-forward difference as a double."""
    agg = tape.groupBy(*POOL).agg(*_basic_counts(), *_rollforward_sums())
    diff = _rollforward_difference(
        F.col("beginning_balance"), F.col("ending_balance"), F.col("principal_collected"),
        F.col("charged_off_principal"), F.col("other_principal_adjustment"),
    )
    return agg.select(
        *POOL, "records", "unique_assets", "missing_asset_ids", "missing_balances", "negative_balances",
        diff.cast("double").alias("rollforward_difference"),
    )


def quality_summary(tape: DataFrame) -> DataFrame:
    """The 16-metric summary that feeds the control register and reconciliation views."""
    agg = tape.groupBy(*POOL).agg(
        *_basic_counts(),
        F.count("beginning_loan_balance").alias("populated_beginning_balance"),
        F.count("original_first_payment_date").alias("populated_first_payment_date"),
        F.count("obligor_credit_score").alias("populated_credit_score"),
        F.count("payment_to_income").alias("populated_pti"),
        F.count("original_interest_rate_pct").alias("populated_interest_rate"),
        *_rollforward_sums(),
    ).withColumnRenamed("other_principal_adjustment", "other_adjustments")
    diff = _rollforward_difference(
        F.col("beginning_balance"), F.col("ending_balance"), F.col("principal_collected"),
        F.col("charged_off_principal"), F.col("other_adjustments"),
    )
    return agg.withColumn("difference", diff)


def _stack(df: DataFrame, keys: list[str], rows: list[F.Column]) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*rows)))


def control_register(summary: DataFrame) -> DataFrame:
    """Six controls per pool: result text, threshold text and PASS/FAIL."""
    r, u = F.col("records"), F.col("unique_assets")

    def row(name, result, threshold, passed):
        return F.struct(
            F.lit(name).alias("control"),
            result.alias("result"),
            threshold.alias("threshold"),
            F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        )

    d = F.col("difference")
    rows = [
        row("Asset ID completeness", fmt_count("missing_asset_ids"), F.lit("0 missing"), F.col("missing_asset_ids") == 0),
        row("Asset ID uniqueness", fmt_count(r - u), F.lit("0 duplicates"), r == u),
        row("Current balance completeness", fmt_count("missing_balances"), F.lit("0 missing"), F.col("missing_balances") == 0),
        row("Negative current balances", fmt_count("negative_balances"), F.lit("0 negative"), F.col("negative_balances") == 0),
        row(
            "First-payment date parsing",
            fmt_count("populated_first_payment_date"),
            F.concat(fmt_count(r), F.lit(" populated")),
            F.col("populated_first_payment_date") == r,
        ),
        row("Pool balance roll-forward", fmt_signed_money(d), F.lit("< $0.01 absolute difference"), F.coalesce(F.abs(d) < TOLERANCE, F.lit(False))),
    ]
    return _stack(summary, POOL, rows)


# Completeness rows: display label and curated column.
COMPLETENESS_FIELDS = [
    ("Asset ID", "asset_id"),
    ("Current Balance", "current_balance"),
    ("Beginning Balance", "beginning_loan_balance"),
    ("First-Payment Date", "original_first_payment_date"),
    ("Credit Score", "obligor_credit_score"),
    ("Payment-to-Income", "payment_to_income"),
    ("Interest Rate", "original_interest_rate_pct"),
]


def field_completeness(tape: DataFrame) -> DataFrame:
    """Seven key fields: populated count and completeness percent."""
    agg = tape.groupBy(*POOL).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_p{i}") for i, (_, c) in enumerate(COMPLETENESS_FIELDS)]
    )
    rows = [
        F.struct(
            F.lit(label).alias("field"),
            F.col(f"_p{i}").alias("populated"),
            pct(f"_p{i}", "_rows").alias("completeness_pct"),
        )
        for i, (label, _) in enumerate(COMPLETENESS_FIELDS)
    ]
    return _stack(agg, POOL, rows)


def rollforward_statement(summary: DataFrame) -> DataFrame:
    """Eight-line reconciliation statement (measure, amount)."""
    beg, end = F.col("beginning_balance"), F.col("ending_balance")
    prin, co, adj = F.col("principal_collected"), F.col("charged_off_principal"), F.col("other_adjustments")
    lines = [
        ("Beginning pool balance", beg),
        ("Ending pool balance", end),
        ("Beginning - ending", beg - end),
        ("Principal collections", prin),
        ("Charged-off principal", co),
        ("Other principal adjustments", adj),
        ("Total principal movement", prin + co + adj),
        ("Reconciliation difference", F.col("difference")),
    ]
    rows = [F.struct(F.lit(m).alias("measure"), v.cast(AMOUNT).alias("amount")) for m, v in lines]
    return _stack(summary, POOL, rows)


def rollforward_steps(summary: DataFrame) -> DataFrame:
    """Five-step balance waterfall: beginning, signed moves, ending."""
    steps = [
        (1, "Beginning Balance", "absolute", F.col("beginning_balance")),
        (2, "Principal Collected", "relative", -F.col("principal_collected")),
        (3, "Charge-Offs", "relative", -F.col("charged_off_principal")),
        (4, "Other Adjustments", "relative", -F.col("other_adjustments")),
        (5, "Ending Balance", "total", F.col("ending_balance")),
    ]
    rows = [
        F.struct(F.lit(n).alias("step_no"), F.lit(s).alias("step"), F.lit(k).alias("kind"), v.cast(AMOUNT).alias("amount"))
        for n, s, k, v in steps
    ]
    return _stack(summary, POOL, rows)


def date_parse_diagnostic(records: DataFrame, tape: DataFrame, samples: int = 20) -> DataFrame:
    """Raw first-payment text (populated, distinct, smallest samples) vs parsed dates."""
    raw = F.col("originalFirstPaymentDate")
    keys = ["deal_id", "reporting_period"]
    counts = records.groupBy(*keys).agg(F.count(raw).alias("raw_populated"), F.count_distinct(raw).alias("raw_distinct"))
    distinct_values = records.filter(raw.isNotNull()).select(*keys, raw.alias("v")).distinct()
    w = Window.partitionBy(*keys).orderBy("v")
    smallest = (
        distinct_values.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= samples)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("v")).alias("raw_samples"))
    )
    fpd = F.col("original_first_payment_date")
    parsed = tape.groupBy(F.col("deal_id"), F.date_format("reporting_period", "yyyy-MM-dd").alias("reporting_period")).agg(
        F.count(fpd).alias("parsed_populated"), F.min(fpd).alias("earliest_parsed"), F.max(fpd).alias("latest_parsed")
    )
    out = counts.join(smallest, keys, "left").join(parsed, keys, "left")
    return out.select(
        *keys,
        "raw_populated",
        "raw_distinct",
        F.coalesce("raw_samples", F.array().cast("array<string>")).alias("raw_samples"),
        F.coalesce("parsed_populated", F.lit(0).cast("bigint")).alias("parsed_populated"),
        "earliest_parsed",
        "latest_parsed",
    )


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Exact repeats and multi-version assets among the staged records.

    Records equal in (filing_id, record_no) are copies of one filed record, so
    distinct rows are counted on that key: three chained hash aggregates on
    narrow keys instead of a shuffle of whole rows.
    """
    keys = ["deal_id", "reporting_period"]
    per_record = records.groupBy(*keys, "assetNumber", "filing_id", "record_no").agg(F.count(F.lit(1)).alias("copies"))
    per_asset = per_record.groupBy(*keys, "assetNumber").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    asset = F.col("assetNumber")
    return per_asset.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("records"),
        F.sum("versions").cast("bigint").alias("distinct_records"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeat_rows"),
        count_if(asset.isNotNull() & (F.col("versions") >= 2)).alias("assets_with_versions"),
        F.coalesce(F.sum(F.when(asset.isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_asset_rows"),
    )


def rejected_value_counts(rejected: DataFrame) -> DataFrame:
    """Records per pool, field and rejected text (exact: case and white space kept)."""
    keys = ["deal_id", "reporting_period", "source_field", "raw_value", "curated_name", "data_type"]
    return rejected.groupBy(*keys).agg(F.count("*").alias("records"))


def amendment_changes(curated: DataFrame) -> DataFrame:
    """Each curated field an amendment changed: old (first filing) and new (kept) value.

    Amended assets are found first with a narrow hash aggregate (min and max
    filing id per deal, period and asset).  Only their rows go on to the wide
    step, which picks the first row (earliest received, then smaller filing id
    and record) and the last row (the version the tape keeps) as min/max of an
    ordered struct.  The amended key set is stored first, so adaptive execution
    knows its size when it picks the join.
    """
    from loantape.sources import storage

    keys = ["deal_id", "reporting_period", "asset_id"]
    order = ["received_at", "filing_id", "record_no"]
    rows = curated.filter(F.col("asset_id").isNotNull())
    storage.checkpoint_root(curated.sparkSession)
    amended = (
        rows.groupBy(*keys)
        .agg(F.min("filing_id").alias("_fmin"), F.max("filing_id").alias("_fmax"))
        .filter(F.col("_fmin") != F.col("_fmax"))
        .select(*keys)
        .checkpoint(eager=True)
    )
    # Exact repeats need no removal first: min and max over identical copies pick the same row.
    versions = rows.join(amended, keys, "left_semi")
    compared = [c for c in curated.columns if c not in keys + order]
    payload = F.struct(*order, *compared)
    grouped = versions.groupBy(*keys).agg(F.min(payload).alias("first"), F.max(payload).alias("last"))
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"first.{c}").cast("string").alias("old_value"),
                F.col(f"last.{c}").cast("string").alias("new_value"),
                (~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}"))).alias("changed"),
            )
            for c in compared
        ]
    )
    out = grouped.select(
        *keys,
        F.col("first.filing_id").alias("first_filing_id"),
        F.col("last.filing_id").alias("last_filing_id"),
        F.inline(F.filter(changes, lambda s: s["changed"])),
    )
    return out.select(*keys, "column_name", "old_value", "new_value", "first_filing_id", "last_filing_id")


# Checks asserted on the tape, in report order.
ASSERTION_CHECKS = [
    "row_count", "unique_ids", "no_missing_ids", "no_missing_balances",
    "no_negative_balances", "dates_parsed", "rollforward", "severity_monotonic",
]


def tape_assertions(records: DataFrame, tape: DataFrame) -> DataFrame:
    """Expected tape properties per pool: passed flag and the observed count or amount."""
    expected_keys = ["deal_id", "reporting_period"]
    # Expected tape rows: distinct asset numbers plus distinct anonymous records
    # (copies share filing_id and record_no).
    anonymous = F.when(F.col("assetNumber").isNull(), F.struct("filing_id", "record_no"))
    expected = records.groupBy(
        F.col("deal_id"), F.to_date("reporting_period").alias("reporting_period")
    ).agg((F.count_distinct("assetNumber") + F.count_distinct(anonymous)).alias("expected_rows"))
    agg = tape.groupBy(*POOL).agg(
        *_basic_counts(),
        count_if(F.col("original_first_payment_date").isNull()).alias("unparsed_dates"),
        *_rollforward_sums(),
        *[dlq_balance(n).alias(f"b{n}") for n in DLQ_THRESHOLDS],
    )
    diff = _rollforward_difference(
        F.col("beginning_balance"), F.col("ending_balance"), F.col("principal_collected"),
        F.col("charged_off_principal"), F.col("other_principal_adjustment"),
    )
    agg = agg.withColumn("difference", diff).join(expected, expected_keys, "left")
    r, u, m = F.col("records"), F.col("unique_assets"), F.col("missing_asset_ids")
    duplicates = r - u - m

    def row(check, passed, observed):
        return F.struct(
            F.lit(check).alias("check"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
            observed.cast("string").alias("observed"),
        )

    monotonic = (F.col("b90") <= F.col("b60")) & (F.col("b60") <= F.col("b30"))
    rows = [
        row("row_count", r == F.col("expected_rows"), r),
        row("unique_ids", duplicates == 0, duplicates),
        row("no_missing_ids", m == 0, m),
        row("no_missing_balances", F.col("missing_balances") == 0, F.col("missing_balances")),
        row("no_negative_balances", F.col("negative_balances") == 0, F.col("negative_balances")),
        row("dates_parsed", F.col("unparsed_dates") == 0, F.col("unparsed_dates")),
        row("rollforward", F.abs(F.col("difference")) < TOLERANCE, F.col("difference")),
        row("severity_monotonic", monotonic, F.concat_ws(" <= ", F.col("b90").cast("string"), F.col("b60").cast("string"), F.col("b30").cast("string"))),
    ]
    return _stack(agg, POOL, rows)


class TapeAssertionError(AssertionError):
    """Raised when a tape assertion fails."""


def raise_on_failed_assertions(assertions: DataFrame, show: int = 20) -> None:
    """Fail the job when any check is false, naming up to ``show`` failures."""
    failed = assertions.filter(~F.col("passed"))
    examples = failed.orderBy(*POOL, "check").limit(show).collect()
    if examples:
        n = failed.count()
        lines = [f"{r.deal_id} {r.reporting_period} {r.check}: observed {r.observed}" for r in examples]
        raise TapeAssertionError(f"{n} tape assertion(s) failed, e.g.\n" + "\n".join(lines))
