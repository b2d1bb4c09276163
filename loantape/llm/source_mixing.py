"""Mix document sources to target weights by capped water-filling.

Each source gets words in proportion to its weight until it reaches a maximum number
of passes over its documents; what it cannot take is shared among the others by weight.
A source's target then becomes whole repetitions of all its documents and one fractional
repetition: its documents in a seeded order, up to the words still missing.

The source table is small (one row per source); documents are only aggregated and then
compared with their source's cut, so a source holding most rows needs no task of its own.

Defined cases: NULL text has size 0 and is taken 0 times beyond whole repetitions; a NULL
source is a source of its own, last in order; an empty table gives an empty mix; in a plan,
rows that repeat a doc_id are drawn together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.tables import kept, text_of, whole_rows, word_count

DRAW_BUCKET_BITS = 12  # a source's fractional repetition is located by this many leading bits first


def source_targets(sizes: DataFrame, total_share: float, max_repeats: float, weights: Sequence[float]) -> DataFrame:
    """Water-filled word targets from one row per source (source, source_size).

    ``weights`` repeat over the sources in code point order, NULL last.  Sources are sorted by
    the fill level at which they reach their cap; the ones below the common level stop there.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_level = Window.orderBy("cap_level", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("capped_before", F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("cap_level") * F.col("weight_left") <= F.col("total") - F.col("capped_before"))
        .withColumn("shared", F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
        .withColumn("sharing", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    )
    target = F.when(F.col("full"), F.col("cap")).otherwise(
        F.col("shared") * F.col("weight") / F.nullif(F.col("sharing"), F.lit(0.0))
    )
    return filled.select("source", "source_size", "weight", target.alias("target"))


def mixing_plan(
    docs: DataFrame,
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    weights: Sequence[float] = (3, 1, 2),
    seed: int = 17,
    drawn_by: Column | None = None,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, source, size, source_size, target, repeats (whole copies) and part (words of
    one further, partial copy).  Summed over a source, repeats * size + part is its target,
    rounded.  Documents are drawn by a hash of ``drawn_by``, the doc_id if not given.
    """
    drawn = kept(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(text_of()).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col("doc_id") if drawn_by is None else drawn_by, F.lit(seed)), 1).alias("draw"),
        ),
        "source-mixing",
    )
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    plan = source_targets(sizes, total_share, max_repeats, weights).withColumn(
        "repeats", F.coalesce(passes, F.lit(0))
    ).withColumn("missing", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
    plan = kept(plan, "source-targets")

    # The bucket of draws in which the fractional repetition ends, then the document there.
    bucket = F.shiftright("draw", 63 - DRAW_BUCKET_BITS)
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends_in = (
        drawn.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
        .where("before < missing and missing <= before + words")
        .select("b.source", "bucket", "before", "missing")
    )
    inside = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        drawn.withColumn("bucket", bucket).alias("d")
        .join(ends_in.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bucket") == F.col("e.bucket")))
        .select("d.source", "draw", "doc_id", "size", "before", "missing")
        .withColumn("before", F.col("before") + F.sum("size").over(inside) - F.col("size"))
        .where("before < missing and missing <= before + size")
        .select("source", F.struct("draw", "doc_id").alias("cut"), (F.col("missing") - F.col("before")).alias("cut_words"))
    )
    ends = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.source", "source_size", "target", "repeats", "cut", "cut_words"
    )
    place = F.struct("draw", "doc_id")
    part = F.when(place < F.col("cut"), F.col("size")).when(place == F.col("cut"), F.col("cut_words")).otherwise(0)
    return drawn.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target", "repeats", part.cast("long").alias("part")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as planned, columns unchanged.

    Documents stay whole: a partial copy becomes a whole one from half its words on.  Every row
    counts by itself, also where doc_ids are missing or repeated.
    """
    rows = whole_rows(docs, "source-mixing-rows")
    keyed = rows.select(F.struct("row.doc_id", "row_key").alias("doc_id"), "row.source", "row.text")
    # The key tells equal rows apart but takes no part in the draw, so that reruns agree.
    plan = mixing_plan(keyed, drawn_by=F.xxhash64("doc_id.doc_id", "text"), **options)
    copies = F.col("repeats") + F.when(F.col("part") * 2 >= F.greatest("size", F.lit(1)), 1).otherwise(0)
    taken = plan.select("doc_id.row_key", copies.cast("int").alias("copies")).where("copies > 0")
    repeated = rows.join(taken, "row_key").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return repeated.select("row.*")
