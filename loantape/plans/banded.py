"""Banded reports: the pool sliced by credit score, PTI, delinquency bucket,
geography or vehicle model.

Each is one hash aggregate on (deal, period, band...) — with partial
aggregation before the shuffle — followed by share-of-pool windows over the
few aggregated rows of each pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions.bands import (
    DLQ_THRESHOLDS,
    PTI_BANDS,
    SCORE_BANDS,
    UNKNOWN,
    dlq_bucket,
    dlq_bucket_order,
    pti_band,
    pti_pct,
    score_band,
    score_band_order,
)
from loantape.functions.measures import dlq_balance, pct, pct_rounded, ratio, ratio_rounded
from loantape.operators.share import POOL, top_k, with_share



def with_bands(tape: DataFrame) -> DataFrame:
    """Tape plus credit_score_band, pti_pct and pti_band."""
    return (
        tape.withColumn("credit_score_band", score_band("obligor_credit_score"))
        .withColumn("pti_pct", pti_pct("payment_to_income"))
        .withColumn("pti_band", pti_band("pti_pct"))
    )


def _dlq_pcts_rounded(df: DataFrame, balance: str, digits: int = 4, levels=DLQ_THRESHOLDS) -> list:
    return [pct_rounded(f"_b{n}", balance, digits).alias(f"delinquency_{n}_plus_pct") for n in levels]


def credit_risk_matrix(tape: DataFrame) -> DataFrame:
    """Balance, pool share and 30+/60+/90+ balance-weighted delinquency by score band."""
    keys = [*POOL, "credit_score_band"]
    agg = with_bands(tape).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("current_balance")).alias("total_balance"),
        *[dlq_balance(n).alias(f"_b{n}") for n in DLQ_THRESHOLDS],
    )
    agg = with_share(agg, "total_balance", "pool_balance_share_pct", digits=2)
    return agg.select(*keys, "loan_count", "total_balance", "pool_balance_share_pct", *_dlq_pcts_rounded(agg, "total_balance"))


def credit_score_bands(tape: DataFrame) -> DataFrame:
    """Loan and balance distribution, simple average score and 30+ rate by score band."""
    keys = [*POOL, "credit_score_band"]
    score = F.col("obligor_credit_score")
    agg = with_bands(tape).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("current_balance")).alias("current_balance"),
        F.sum(score).alias("_score_sum"),
        F.count(score).alias("_score_n"),
        dlq_balance(30).alias("_b30"),
    )
    agg = with_share(agg, "loan_count", "loan_share_pct", digits=2, scale=0)
    agg = with_share(agg, "current_balance", "balance_share_pct", digits=2)
    return agg.select(
        *keys,
        "loan_count",
        "current_balance",
        "loan_share_pct",
        "balance_share_pct",
        ratio_rounded("_score_sum", "_score_n", 1, 0, 0).alias("average_credit_score"),
        pct_rounded("_b30", "current_balance", 4).alias("delinquency_30_plus_pct"),
    )


def _bucket_table(tape: DataFrame, current_label: str) -> DataFrame:
    keys = [*POOL, "delinquency_bucket"]
    return tape.withColumn("delinquency_bucket", dlq_bucket("current_delinquency_days", current_label)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum(F.col("current_balance")).alias("current_balance")
    )


def delinquency_buckets(tape: DataFrame) -> DataFrame:
    """Loan count, balance and (rounded) shares by days-past-due bucket."""
    agg = _bucket_table(tape, "Current")
    agg = with_share(agg, "loan_count", "loan_share_pct", digits=2, scale=0)
    agg = with_share(agg, "current_balance", "balance_share_pct", digits=2)
    return agg.select(*POOL, "delinquency_bucket", "loan_count", "current_balance", "loan_share_pct", "balance_share_pct")


def delinquency_distribution(tape: DataFrame) -> DataFrame:
    """Overview bucket table: counts, balances (double) and unrounded balance shares."""
    agg = with_share(_bucket_table(tape, "Current / 0 days"), "current_balance", "balance_share_pct")
    return agg.select(
        *POOL, "delinquency_bucket", "loan_count", F.col("current_balance").cast("double").alias("current_balance"), "balance_share_pct"
    )


def performance_delinquency(tape: DataFrame) -> DataFrame:
    """Bucket table with display order, as the credit-performance view shows it."""
    label = "Current / 0 Days"
    agg = with_share(_bucket_table(tape, label), "current_balance", "balance_share_pct")
    return agg.select(
        *POOL,
        "delinquency_bucket",
        dlq_bucket_order("delinquency_bucket", label).alias("bucket_order"),
        "loan_count",
        F.col("current_balance").cast("double").alias("current_balance"),
        "balance_share_pct",
    )


def credit_score_exposure(tape: DataFrame) -> DataFrame:
    """Counts, balances and unrounded balance shares by score band."""
    keys = [*POOL, "credit_score_band"]
    agg = with_bands(tape).groupBy(*keys).agg(F.count(F.lit(1)).alias("loan_count"), F.sum(F.col("current_balance")).alias("current_balance"))
    agg = with_share(agg, "current_balance", "balance_share_pct")
    return agg.select(*keys, "loan_count", F.col("current_balance").cast("double").alias("current_balance"), "balance_share_pct")


def performance_by_score(tape: DataFrame) -> DataFrame:
    """Unrounded 30+ delinquency rate by score band with display order."""
    keys = [*POOL, "credit_score_band"]
    agg = with_bands(tape).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum(F.col("current_balance")).alias("_bal"), dlq_balance(30).alias("_b30")
    )
    return agg.select(
        *keys,
        score_band_order("credit_score_band").alias("band_order"),
        "loan_count",
        F.col("_bal").cast("double").alias("current_balance"),
        pct("_b30", "_bal").alias("delinquency_30_plus_pct"),
    )


def _cohort_aggregate(tape: DataFrame) -> DataFrame:
    keys = [*POOL, "credit_score_band", "pti_band"]
    p = F.col("pti_pct")
    return with_bands(tape).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("current_balance")).alias("_bal"),
        F.sum(p).alias("_pti_sum"),
        F.count(p).alias("_pti_n"),
        *[dlq_balance(n).alias(f"_b{n}") for n in DLQ_THRESHOLDS],
    )


COHORT_KEYS = [*POOL, "credit_score_band", "pti_band"]


def underwriting_risk_matrix(tape: DataFrame) -> DataFrame:
    """Full score x PTI band grid (Unknown kept) with average PTI, share and 30+/60+ rates."""
    agg = with_share(_cohort_aggregate(tape), "_bal", "balance_share_pct", digits=2)
    return agg.select(
        *COHORT_KEYS,
        "loan_count",
        F.col("_bal").alias("current_balance"),
        ratio_rounded("_pti_sum", "_pti_n", 2, 6, 0).alias("average_pti_pct"),
        "balance_share_pct",
        *_dlq_pcts_rounded(agg, "_bal", levels=(30, 60)),
    )


def underwriting_cohorts(tape: DataFrame) -> DataFrame:
    """Unrounded score x PTI cohort table: average PTI, 30+ balance, share, rates."""
    agg = with_share(_cohort_aggregate(tape), "_bal", "balance_share_pct")
    return agg.select(
        *COHORT_KEYS,
        "loan_count",
        F.col("_bal").cast("double").alias("cohort_balance"),
        ratio("_pti_sum", "_pti_n").alias("average_pti_pct"),
        F.col("_b30").cast("double").alias("balance_30_plus"),
        "balance_share_pct",
        *[pct(f"_b{n}", "_bal").alias(f"delinquency_{n}_plus_pct") for n in DLQ_THRESHOLDS],
    )


def _risk_order():
    return [
        F.col("balance_30_plus").desc_nulls_last(),
        F.col("delinquency_30_plus_pct").desc_nulls_last(),
        F.col("credit_score_band").asc(),
        F.col("pti_band").asc(),
    ]


def top_risk_cohorts(tape: DataFrame, min_loans: int = 100, k: int = 15) -> DataFrame:
    """Material cohorts (>= min_loans) ranked by 30+ balance; shares taken before filtering."""
    agg = with_share(_cohort_aggregate(tape), "_bal", "pool_share_pct", digits=2)
    rows = agg.select(
        *COHORT_KEYS,
        "loan_count",
        F.col("_bal").alias("cohort_balance"),
        "pool_share_pct",
        F.col("_b30").alias("balance_30_plus"),
        *_dlq_pcts_rounded(agg, "_bal"),
    ).filter(F.col("loan_count") >= min_loans)
    return top_k(rows, k, _risk_order())


def material_risk_contributors(cohorts: DataFrame, min_loans: int = 100, k: int = 10) -> DataFrame:
    """Top cohorts with loan_count >= min_loans and positive 30+ balance, labelled."""
    rows = cohorts.filter((F.col("loan_count") >= min_loans) & (F.col("balance_30_plus") > 0))
    rows = top_k(rows, k, _risk_order())
    return rows.select(
        *POOL,
        F.concat_ws(" | ", "credit_score_band", "pti_band").alias("cohort_label"),
        "credit_score_band",
        "pti_band",
        "loan_count",
        "cohort_balance",
        "balance_30_plus",
        *[f"delinquency_{n}_plus_pct" for n in DLQ_THRESHOLDS],
    )


# Heat-map columns, one per PTI band in display order.
HEATMAP_COLUMNS = ["pti_under_10", "pti_10_to_15", "pti_15_to_20", "pti_20_to_25", "pti_25_to_30", "pti_30_plus"]


def risk_heatmap(cohorts: DataFrame, min_loans: int = 100) -> DataFrame:
    """Fixed 6x6 grid of 30+ rates (score band rows x PTI band columns), material cells only.

    Cells are a conditional aggregate (a pivot with fixed columns) per pool and
    score band; each pool then gathers its at most seven band rows into a map
    and emits the six grid rows from the fixed band list — one chain, no join
    and no cross product.
    """
    material = F.col("loan_count") >= min_loans
    cells = cohorts.groupBy(*POOL, "credit_score_band").agg(
        *[
            F.max(F.when((F.col("pti_band") == band) & material, F.col("delinquency_30_plus_pct"))).alias(col)
            for band, col in zip(PTI_BANDS, HEATMAP_COLUMNS)
        ]
    )
    per_pool = cells.groupBy(*POOL).agg(
        F.map_from_entries(
            F.collect_list(F.struct("credit_score_band", F.struct(*HEATMAP_COLUMNS).alias("cells")))
        ).alias("_by_band")
    )
    grid = per_pool.select(
        *POOL, "_by_band", F.explode(F.array(*[F.lit(b) for b in SCORE_BANDS])).alias("credit_score_band")
    )
    row = F.col("_by_band")[F.col("credit_score_band")]
    return grid.select(*POOL, "credit_score_band", *[row[c].alias(c) for c in HEATMAP_COLUMNS])


def geographic_concentration(tape: DataFrame, k: int = 15) -> DataFrame:
    """Top states by balance; rows without a state are excluded, also from the share base."""
    keys = [*POOL, "obligor_geography"]
    agg = tape.filter(F.col("obligor_geography").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum(F.col("current_balance")).alias("current_balance")
    )
    agg = with_share(agg, "current_balance", "balance_share_pct", digits=2)
    return top_k(agg, k, [F.col("current_balance").desc_nulls_last(), F.col("obligor_geography").asc()])


def vehicle_model_concentration(tape: DataFrame, k: int = 10) -> DataFrame:
    """Top vehicle models by balance; a missing model is its own group."""
    keys = [*POOL, "vehicle_model"]
    agg = tape.groupBy(*keys).agg(F.count(F.lit(1)).alias("loan_count"), F.sum(F.col("current_balance")).alias("balance"))
    agg = with_share(agg, "balance", "balance_share_pct", digits=2)
    return top_k(agg, k, [F.col("balance").desc_nulls_last(), F.col("vehicle_model").asc_nulls_last()])




def pool_stratification(tape: DataFrame) -> DataFrame:
    """Loans and balance of each pool by original term, model year and whole percent of interest, with their shares.

    A loan counts once in every dimension; loans without the value form a stratum of their own.
    """
    strata = {
        "original_term": F.col("original_loan_term"),
        "model_year": F.col("vehicle_model_year"),
        "apr_band": F.floor(F.col("original_interest_rate_pct") * 100).cast("int"),
    }
    member = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("stratum")) for name, value in strata.items()])
    rows = tape.select(*POOL, "current_balance", F.inline(member)).groupBy(*POOL, "dimension", "stratum").agg(
        F.count("*").alias("loan_count"), F.sum("current_balance").alias("current_balance")
    )
    whole = [*POOL, "dimension"]
    return with_share(with_share(rows, "loan_count", "loan_share_pct", whole), "current_balance", "balance_share_pct", whole)
