"""Risk bands, delinquency buckets and their display order.

Every report that slices the pool by credit score, payment-to-income or days
past due uses these expressions, so a band means the same thing everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit-score bands in display order; a NULL score is 'Unknown' (shown last).
SCORE_BANDS = ["<500", "500-549", "550-599", "600-649", "650-699", "700+"]
UNKNOWN = "Unknown"

# Payment-to-income bands (on the percent scale) in display order.
PTI_BANDS = ["<10%", "10-14.99%", "15-19.99%", "20-24.99%", "25-29.99%", "30%+"]

# Exact type of pti_pct: ratios up to 1 become at most 100, percents stay < 10,000.
PTI_PCT_TYPE = "decimal(12,6)"

# Days-past-due buckets in display order; the label of the zero-day bucket
# differs between reports, so it is a parameter.
DLQ_BUCKETS_AFTER_CURRENT = ["1-29 Days", "30-59 Days", "60-89 Days", "90+ Days"]
CURRENT = "Current"

# Cumulative delinquency thresholds (days past due) reported as 30+, 60+, 90+.
DLQ_THRESHOLDS = (30, 60, 90)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_band(score="obligor_credit_score") -> Column:
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(UNKNOWN))
        .when(s < 500, F.lit("<500"))
        .when(s < 550, F.lit("500-549"))
        .when(s < 600, F.lit("550-599"))
        .when(s < 650, F.lit("600-649"))
        .when(s < 700, F.lit("650-699"))
        .otherwise(F.lit("700+"))
    )


def score_band_order(band="credit_score_band") -> Column:
    """1..6 for the score bands, 7 for Unknown."""
    labels = SCORE_BANDS + [UNKNOWN]
    return F.array_position(F.array(*[F.lit(x) for x in labels]), _col(band)).cast("int")


def pti_pct(pti="payment_to_income") -> Column:
    """Payment-to-income on the percent scale: ratios (<= 1) are multiplied by 100.

    Deals report the field either as a ratio (0.1376) or as a percent (13.76);
    a value of exactly 1 is read as a ratio.
    """
    p = _col(pti)
    return F.when(p <= 1, p * 100).otherwise(p).cast(PTI_PCT_TYPE)


def pti_band(pct) -> Column:
    p = _col(pct)
    return (
        F.when(p.isNull(), F.lit(UNKNOWN))
        .when(p < 10, F.lit("<10%"))
        .when(p < 15, F.lit("10-14.99%"))
        .when(p < 20, F.lit("15-19.99%"))
        .when(p < 25, F.lit("20-24.99%"))
        .when(p < 30, F.lit("25-29.99%"))
        .otherwise(F.lit("30%+"))
    )


def dlq_bucket(days="current_delinquency_days", current_label: str = CURRENT) -> Column:
    """Days past due -> bucket; NULL or negative days are 'Unknown'."""
    d = _col(days)
    return (
        F.when(d.isNull() | (d < 0), F.lit(UNKNOWN))
        .when(d == 0, F.lit(current_label))
        .when(d < 30, F.lit("1-29 Days"))
        .when(d < 60, F.lit("30-59 Days"))
        .when(d < 90, F.lit("60-89 Days"))
        .otherwise(F.lit("90+ Days"))
    )


def dlq_bucket_order(bucket, current_label: str = CURRENT) -> Column:
    """Current 1, 1-29 2, 30-59 3, 60-89 4, 90+ 5, Unknown 6."""
    labels = [current_label] + DLQ_BUCKETS_AFTER_CURRENT + [UNKNOWN]
    return F.array_position(F.array(*[F.lit(x) for x in labels]), _col(bucket)).cast("int")


def is_delinquent(n: int, days="current_delinquency_days") -> Column:
    """True when days past due >= n; NULL days count as not delinquent."""
    return F.coalesce(_col(days) >= n, F.lit(False))
