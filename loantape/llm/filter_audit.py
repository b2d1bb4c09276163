"""What each quality filter removes, in every order the filters can be applied.

Every document gets a mask of the filters that it fails.  All questions about orders,
overlaps and fair shares are then sums over the masks of a part of the corpus, so the texts
are read once and never again per order.

The one filter that looks at other documents, repeated texts, is answered in two steps.  A
counting Bloom sketch of all texts (counters that stop at two) is merged from counts made
next to the data; a text with a counter still at one is certainly unique.  Only the others
are shuffled and grouped by their full text to find the smallest doc_id of each.

Defined cases: a NULL text is an empty one, a NULL source belongs to the part with the empty
name; rows with the same doc_id and text are each counted and none is a copy of the other; a
row without doc_id comes after all numbered ones; repeated labels of a document count once;
an empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.tables import kept, text_of

# Each filter's letter is also its bit in a document's mask, A being 1.
FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"

COUNTERS_PER_TEXT = 8
COUNTERS_OF_A_TEXT = 3
# One bit of each counter travels to the tasks: 64 MB at most.  Beyond some 60 million texts more
# unique ones are taken for possible repeats, which costs shuffling but changes no result.
MOST_COUNTERS = 1 << 29
_BITS_PER_ROW = 32_768  # of Spark's bitmap functions


def own_failures(text: Column) -> list[Column]:
    """The filters that look at nothing but the text: few words, repetitive, capitals, symbols."""
    # White space at either end leaves an empty piece there.
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    length = F.length(text).cast("long")
    capitals = length - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITAL_PERCENT * length,
        text.rlike(SYMBOLS),
    ]


def sketch_counters(texts: int) -> int:
    """Counters for so many texts: a power of two, within the limit."""
    return min(MOST_COUNTERS, 1 << max(15, (COUNTERS_PER_TEXT * texts - 1).bit_length()))


def _places(digest: Column, counters: int) -> list[Column]:
    """The counters of a text: equal steps from a start, both taken from its 64-bit digest."""
    start, step = digest.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(digest, 32).bitwiseOR(F.lit(1))
    return [(start + i * step).bitwiseAND(F.lit(counters - 1)) for i in range(COUNTERS_OF_A_TEXT)]


def repeated_counters(digests: DataFrame, counters: int) -> np.ndarray:
    """One bit per counter of the merged sketch, set where it was reached at least twice.

    ``digests`` has one column ``digest``.  Counts are summed in every task before they are merged.
    """
    reached = digests.select(F.explode(F.array(*_places(F.col("digest"), counters))).alias("place"))
    twice = reached.groupBy("place").count().where("count > 1")
    number = F.col("place") + 1  # Spark's bitmaps start at 1
    rows = twice.groupBy(F.bitmap_bucket_number(number).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    sketch = np.zeros((counters // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for row in rows.collect():  # no more than the sketch's size
        sketch[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return sketch.ravel()


def possible_repeat(digest: Column, sketch, counters: int) -> Column:
    """False only for texts that occur once.  ``sketch`` is a broadcast of ``repeated_counters``."""

    @F.pandas_udf("boolean")
    def all_repeated(*places: pd.Series) -> pd.Series:
        bits = sketch.value
        return pd.Series(np.logical_and.reduce([bits[p.to_numpy() >> 3] >> (p.to_numpy() & 7) & 1 for p in places]).astype(bool))

    return all_repeated(*_places(digest, counters))


def failure_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part and mask (a bit per failed filter) of every row."""
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_of().alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    counters = sketch_counters(docs.count())
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_counters(rows.select("digest"), counters))
    own = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(own_failures(F.col("text")))), F.lit(0))
    maybe = possible_repeat(F.col("digest"), sketch, counters)
    masks = kept(rows.select("doc_id", "part", "digest", own.alias("own"), maybe.alias("maybe")), "filter-masks")
    # The smallest doc_id of each text that may repeat; the text's digest tells repeated doc_ids apart.
    firsts = rows.where(maybe).groupBy("text").agg(F.min("doc_id").alias("first_id")).select(
        "first_id", F.xxhash64("text").alias("first_digest")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copy = F.col("maybe") & F.col("first_digest").isNull()
    return masks.join(firsts, is_first, "left").select(
        "doc_id", "part", (F.col("own") + F.when(copy, 1 << REPEATED).otherwise(0)).alias("mask")
    )


def _sums_without(measure: str) -> Column:
    """For every set of filters (its number is the place): the sum over documents that fail none of them."""
    free = lambda filters: F.col("mask").bitwiseAND(F.lit(filters)) == 0
    return F.array(*[F.sum(F.when(free(s), F.col(measure)).otherwise(0)) for s in range(1 << len(FILTERS))])


def order_audit(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: documents kept, removed, redundant,
    failing this filter only, labelled ones lost, and the filter's share over all orders."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"),
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"),
    )
    measures = ("docs", "good", "toxic")
    only = F.array(*[F.sum(F.when(F.col("mask") == 1 << bit, F.col("docs")).otherwise(0)) for bit in range(len(FILTERS))])
    parts = counts.groupBy("part").agg(*[_sums_without(m).alias(m) for m in measures], only.alias("only"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    rows = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", steps)
    number = lambda letters: sum((F.when(F.contains(letters, F.lit(f)), 1 << bit).otherwise(0) for bit, f in enumerate(FILTERS)), F.lit(0))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    rows = rows.select(
        "*", number(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"), number(letter).alias("filter"),
        F.instr(F.lit(FILTERS), letter).alias("place"),
    )
    at = lambda measure, filters: F.get(measure, filters)
    lost = lambda measure: at(measure, F.col("before")) - at(measure, F.col("before") + F.col("filter"))
    failing = at("docs", F.lit(0)) - at("docs", F.col("filter"))
    rows = rows.select(
        "part", "filter_order", "step", "filter",
        at("docs", F.col("before") + F.col("filter")).alias("kept"),
        lost("docs").alias("removed"),
        (failing - lost("docs")).alias("redundant"),
        F.element_at("only", F.col("place")).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    all_orders = Window.partitionBy("part", "filter")
    return rows.withColumn("shapley", F.sum("removed").over(all_orders)).drop("filter")
