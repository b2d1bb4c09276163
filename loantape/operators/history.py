"""Every version of every loan record, with the time during which it was the one to use.

A version is valid from when it was received until the next version of the same deal, period
and asset was.  The table is stored by deal and period: versions that arrive late are merged
into the pools they belong to, closing earlier ones there, and no other pool is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantape.operators.upsert import KEY, VERSION_COLUMNS, anonymous_record
from loantape.streaming.merge import merge_partitions

VALIDITY = ["version_no", "valid_to"]


def version_history(curated: DataFrame) -> DataFrame:
    """Number the versions of each record and close each one at the next one's arrival.

    Copies of a record count once.  Applied to its own result together with other rows, it
    gives the history of all of them, whatever the order in which they came.
    """
    # Both steps name the keys as columns: expressions would be new keys to the second, and a new shuffle.
    anonymous = {f"_anonymous_{i}": key for i, key in enumerate(anonymous_record())}
    rows = curated.drop(*VALIDITY).withColumns(anonymous)
    versions = Window.partitionBy(*KEY, *anonymous).orderBy(*VERSION_COLUMNS)
    record = F.struct("filing_id", "record_no")
    # Copies stand next to each other in this order, so one shuffle and sort serves both steps.
    single = rows.withColumn("_copy", record.eqNullSafe(F.lag(record).over(versions))).where("not _copy").drop("_copy")
    return single.withColumns({
        "version_no": F.row_number().over(versions).cast("bigint"),
        "valid_to": F.lead("received_at").over(versions),
    }).drop(*anonymous)


def merge_versions(spark: SparkSession, curated: DataFrame, path: str) -> DataFrame:
    """Add curated records to the stored history at ``path``; returns the pools that it rewrote."""
    batch = curated.withColumns({"version_no": F.lit(None).cast("bigint"), "valid_to": F.lit(None).cast("timestamp")})
    return merge_partitions(spark, batch, path, version_history, batch.columns)


def as_known_on(history: DataFrame, time: Column) -> DataFrame:
    """The tape as it stood at ``time``: what had been received by then and not been replaced."""
    known = (F.col("received_at") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(known).drop(*VALIDITY)
