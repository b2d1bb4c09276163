"""Latest-version merge: curated rows -> the tape (one row per deal, period, asset).

Filings are re-delivered (exact repeats) and amended (``ABS-EE/A`` re-reports an
asset with changed values and a later ``received_at``).  The tape keeps, per
(deal_id, reporting_period, non-null asset_id), the row received last — ties go
to the larger filing_id, then the larger record_no — and keeps every distinct
row whose asset_id is NULL.

Plan: one scan and one hash shuffle on the asset (or record) followed by a
``row_number() = 1`` window.  Spark plans that filter as a *WindowGroupLimit*
applied before the shuffle too, so each map task ships at most one row per key
and a heavily amended deal does not inflate the exchange.  Groups are single
assets, so a hot deal or period never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["deal_id", "reporting_period", "asset_id"]
VERSION_COLUMNS = ["received_at", "filing_id", "record_no"]


def anonymous_record() -> list[Column]:
    """Keys that keep rows without an asset apart.

    Records equal in (filing_id, record_no) are copies of one filed record, so these two
    columns are enough, and with them the version order is total up to identical rows.
    """
    return [F.when(F.col("asset_id").isNull(), F.col(c)) for c in ("filing_id", "record_no")]


def latest_versions(curated: DataFrame) -> DataFrame:
    """Drop exact repeats and keep the latest version of each identified asset.

    Idempotent and order-independent: applying it to its own output, or to the
    union of any batches of the same rows, gives the same result.
    """
    w = Window.partitionBy(*KEY, *anonymous_record()).orderBy(*[F.col(c).desc() for c in VERSION_COLUMNS])
    return curated.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*curated.columns)
