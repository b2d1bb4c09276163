"""Document fingerprints by winnowing, in built-in Spark functions only.

Hashes of every ``GRAM`` consecutive words roll over the text; of every ``WINDOW`` consecutive
hashes the smallest is chosen, the rightmost of equal ones, with its position.  Two texts
that share GRAM + WINDOW - 1 consecutive words therefore share a chosen hash.

Defined cases: an empty or NULL text has an empty fingerprint; a text of fewer words than a
gram is one gram, fewer hashes than a window are one window; two empty fingerprints are
alike (1.0), an empty and another one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.tables import kept, text_of

GRAM, WINDOW = 4, 8  # powers of two: both are built by doubling
IDS_PER_BLOCK = 256
_POSITION_BITS = 30
_SPACE = "[\\x20\\x09-\\x0D]+"


def _next(values: Column, step: int) -> Column:
    """The values ``step`` places further on, as far as there are any."""
    return F.slice(values, F.lit(step + 1), F.greatest(F.size(values) - step, F.lit(0)))


def _cut(values: Column, step: int) -> Column:
    return F.slice(values, F.lit(1), F.greatest(F.size(values) - step, F.lit(0)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: array<struct<hash bigint, position int>> of the chosen word grams, in text order."""
    words, grams, low = f"_{name}_words", f"_{name}_grams", f"_{name}_low"
    # Leading white space would make an empty first word.
    df = df.withColumn(words, F.transform(F.filter(F.split(F.col(text), _SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)))
    df = df.withColumn(grams, F.col(words))
    step = 1
    while step < GRAM:
        rolled = F.zip_with(_cut(F.col(grams), step), _next(F.col(grams), step), lambda a, b: F.xxhash64(a, b))
        df = df.withColumn(grams, rolled)
        step *= 2
    short = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(words)))
    df = df.withColumn(grams, F.when(F.size(words) < GRAM, short).otherwise(F.col(grams)))
    # One number per gram: high bits of its hash, then how far it is from the end, so that of
    # equal hashes the rightmost is the smallest.
    last = (1 << _POSITION_BITS) - 1
    df = df.withColumn(
        low,
        F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, _POSITION_BITS + 1), _POSITION_BITS).bitwiseOR(F.lit(last) - i)),
    )
    step = 1
    while step < WINDOW:
        smaller = F.zip_with(_cut(F.col(low), step), _next(F.col(low), step), lambda a, b: F.least(a, b))
        df = df.withColumn(low, F.when(F.size(grams) < WINDOW, F.col(low)).otherwise(smaller))
        step *= 2
    chosen = F.when(F.size(grams) == 0, F.array().cast("array<bigint>")).when(
        F.size(grams) < WINDOW, F.array(F.array_min(low))
    ).otherwise(F.array_distinct(low))
    position = lambda v: (F.lit(last) - v.bitwiseAND(F.lit(last))).cast("int")
    found = F.transform(F.col(low), lambda v: F.struct(F.element_at(F.col(grams), position(v) + 1).alias("hash"), position(v).alias("position")))
    return df.withColumn(low, chosen).withColumn(name, found).drop(words, grams, low)


def fingerprint_text(fingerprint: Column) -> Column:
    """The chosen hashes in text order, as hexadecimal words."""
    return F.array_join(F.transform(fingerprint["hash"], lambda h: F.lower(F.hex(h))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct chosen hashes that two fingerprints have in common (0 to 1)."""
    x, y = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    both = F.size(F.array_intersect(x, y))
    union = F.size(x) + F.size(y) - both
    return F.when(union == 0, 1.0).otherwise(both / F.greatest(union, F.lit(1)))


def with_next_in_block(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) into blocks of neighbouring ids, each with the document that follows it.

    The next document is the one with the next smaller doc_id; after the smallest comes the
    largest.  Each block ends with a copy of its successor's first document, marked ``guest``.
    """
    ids = docs.select("doc_id")
    low, high, n = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    width = max(1, (high - low + 1) * IDS_PER_BLOCK // n) if n else 1
    block = F.floor((F.col("doc_id") - F.lit(low)) / F.lit(width)).cast("long")
    blocks = kept(ids.groupBy(block.alias("block")).agg(F.max("doc_id").alias("top_id")), "id-blocks")
    # One row per block; its guest is the top document of the block below, of the lowest block the very top.
    below = Window.orderBy("block")
    guests = blocks.select(
        "block",
        F.coalesce(F.lag("top_id").over(below), F.lit(high)).alias("guest_id"),
    )
    own = docs.withColumns({"block": block, "guest": F.lit(False)})
    visiting = docs.join(guests, F.col("doc_id") == F.col("guest_id")).select(
        "doc_id", "text", "block", F.lit(True).alias("guest")
    )
    return own.select("doc_id", "text", "block", "guest").union(visiting)


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next document, and compare them.

    The edited copy replaces the last half of the text's characters by as many from the
    start of the next document.
    """
    rows = with_next_in_block(docs.where("doc_id is not null").select("doc_id", text_of().alias("text")))
    order = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.lead("text").over(order), F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    rows = with_fingerprint(with_fingerprint(rows, "text", "fingerprint"), "edited", "edited_fingerprint")
    rows = rows.select(
        "doc_id", "guest", "block", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
    )
    return rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
