"""Share of total and per-group top-k over already aggregated report rows.

Both run after the group-by, on rows whose count is bounded by
(deals x periods x bands), so the window partitions are small; they are
partitioned by the group keys so no step gathers all groups into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.functions.measures import pct, pct_rounded

POOL = ["deal_id", "reporting_period"]


def group_total(value: str, keys: Sequence[str] = POOL) -> Column:
    """SUM(value) over the rows of the same pool (deal and period)."""
    return F.sum(F.col(value)).over(Window.partitionBy(*keys))


def with_share(
    df: DataFrame,
    value: str,
    out: str,
    keys: Sequence[str] = POOL,
    digits: int | None = None,
    scale: int = 2,
) -> DataFrame:
    """Add out = 100 * value / total of value within keys (rounded if digits is set)."""
    total = group_total(value, keys)
    if digits is None:
        return df.withColumn(out, pct(F.col(value), total))
    return df.withColumn(out, pct_rounded(F.col(value), total, digits, scale, scale))


def top_k(df: DataFrame, k: int, order: Sequence[Column], keys: Sequence[str] = POOL) -> DataFrame:
    """Keep the first k rows per keys under a total order.

    ``row_number() <= k`` is planned as a WindowGroupLimit, so partial limits run
    before the shuffle and each task sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def display_order(df: DataFrame) -> DataFrame:
    """Sort a report the way it is shown: by pool, then by band display order.

    Score bands run <500 .. 700+ then Unknown, PTI bands <10% .. 30%+ then
    Unknown, delinquency buckets Current .. 90+ then Unknown; other keys sort
    ascending with NULLs last.
    """
    from loantape.functions import bands

    order = [F.col(c).asc_nulls_last() for c in POOL if c in df.columns]
    if "credit_score_band" in df.columns:
        order.append(bands.score_band_order("credit_score_band"))
    if "pti_band" in df.columns:
        order.append(F.array_position(F.array(*[F.lit(b) for b in bands.PTI_BANDS + [bands.UNKNOWN]]), F.col("pti_band")))
    if "delinquency_bucket" in df.columns:
        labels = ["Current", "Current / 0 days", "Current / 0 Days"] + bands.DLQ_BUCKETS_AFTER_CURRENT + [bands.UNKNOWN]
        order.append(F.array_position(F.array(*[F.lit(b) for b in labels]), F.col("delinquency_bucket")))
    for c in ("first_payment_year", "first_payment_quarter", "from_bucket", "to_bucket"):
        if c in df.columns:
            order.append(F.col(c).asc_nulls_last())
    return df.orderBy(*order)
