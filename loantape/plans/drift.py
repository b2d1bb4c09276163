"""How far the values of each loan field moved since the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loantape.functions.measures import pct
from loantape.operators.curate import LINEAGE, POOL
from loantape.plans.surveillance import next_month_end


def _whole(column: F.Column, kind: T.DataType) -> F.Column:
    """A number or date as a whole number in the same order: days, or units of the last decimal place."""
    if isinstance(kind, T.DateType):
        column = F.unix_date(column)
    elif isinstance(kind, T.DecimalType):
        column = column * F.lit(10**kind.scale)
    return column.cast("long")


def field_drift_report(tape: DataFrame) -> DataFrame:
    """Share of NULLs and distance between the values of a month and those of the month before.

    For numbers and dates the distance is the greatest gap between the two cumulative
    distributions, for texts and flags half the sum of all differences in share: 0 for equal
    distributions, 1 for disjoint ones.  A tape dealt out by pool is counted where it lies, and
    only the distinct values of each pool move, once, to those of the deal's other months.
    """
    fields = [f for f in tape.schema.fields if f.name not in (*POOL, "asset_id", *LINEAGE)]

    def value(place: int, field: T.StructField) -> F.Column:
        is_text = isinstance(field.dataType, (T.StringType, T.BooleanType))
        number = F.lit(None).cast("long") if is_text else _whole(F.col(field.name), field.dataType)
        text = F.col(field.name).cast("string") if is_text else F.lit(None).cast("string")
        return F.struct(F.lit(place).alias("field"), number.alias("number"), text.alias("text"))

    keys = ["deal_id", "reporting_period", "field"]
    values = tape.select(*POOL, F.inline(F.array(*[value(i, f) for i, f in enumerate(fields)])))
    counts = values.groupBy(*keys, "number", "text").agg(F.count("*").alias("n"))
    # Every month is compared twice: with the month before, and as the month before the next.
    # Rows double where they arrive, so they are dealt out to twice the usual number of tasks.
    tasks = 2 * int(tape.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.repartition(tasks, "deal_id", "field")
    now = F.struct(F.col("reporting_period"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    later = F.struct(next_month_end("reporting_period").alias("reporting_period"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    both = counts.select("deal_id", "field", "number", "text", F.inline(F.array(now, later)))

    # A value of both months has a row for each.  Frames by range take equal values together, so
    # the two rows needn't be merged first, which would hold all values of a task once more.
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    group = Window.partitionBy(*keys, present).orderBy("number", "text")
    up_to = group.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = group.rangeBetween(Window.currentRow, Window.currentRow)
    every = group.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = both.withColumns({
        "sum_now": F.sum("now").over(up_to), "sum_before": F.sum("before").over(up_to),
        "all_now": F.sum("now").over(every), "all_before": F.sum("before").over(every), "same_before": F.sum("before").over(equal),
    })
    share = lambda part, month: F.try_divide(F.col(part), F.col(f"all_{month}"))
    gap = F.abs(share("sum_now", "now") - share("sum_before", "before"))
    # Shares add up to 1 in both months, so half of all differences is what this month has more of.
    more = share("now", "now") - share("same_before", "before")
    numbers = F.max(F.when(F.col("number").isNotNull(), gap))
    texts = F.sum(F.when(F.col("text").isNotNull(), F.when(more > 0, more).when(more <= 0, 0.0)))
    nulls = lambda month: pct(F.sum(F.when(~present, F.col(month)).otherwise(0)), F.sum(month))
    drift = rows.groupBy(*keys).agg(
        nulls("before").alias("previous_null_pct"), nulls("now").alias("null_pct"), F.coalesce(numbers, texts).alias("distance"),
        F.sum("now").alias("now"), F.sum("before").alias("before"),
    ).where("now > 0 and before > 0")
    names = F.array(*[F.lit(f.name) for f in fields])
    return drift.select(*POOL, F.get(names, "field").alias("column_name"), "previous_null_pct", "null_pct", "distance")
