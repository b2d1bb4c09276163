"""A Merkle manifest of a documents table: a digest per row, one per language, one for all.

Rows are numbered within their language in order of doc_id.  Level by level, conditional
aggregates spread the children of each parent into one column per slot: all columns joined
and hashed are the parent, all but a child's own slot are its siblings.  A row keeps the
siblings on its way to the root, so any copy of it can be checked without the others.

Ten levels at a time run within blocks of neighbouring rows, over one shuffle and one sort;
the next ten start from one row per block.  A block holds the same number of rows whatever
the size of its language.

Defined cases: a NULL value is not an empty one; a language with one row has that row's
digest; rows without doc_id come first; repeated rows are leaves of their own; an empty table
gives an empty result.  Only the columns of ``FIELDS`` count, others may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.tables import kept

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 10
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front, so that none run together."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's group (``tree``, ascending as the groups), its size and the row's place in it.

    Rows are sorted over all tasks by ranges; only the counts per range and group are summed up.
    """
    ranges = kept(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("row_no", F.monotonically_increasing_id()),
        "merkle-order",
    )
    task = F.shiftright("row_no", 33)
    runs = ranges.groupBy(group, task.alias("task")).agg(F.min("row_no").alias("run_start"), F.count("*").alias("run_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("run_group"), "task", "run_start",
        F.coalesce(F.sum("run_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("run_rows").over(whole).alias("nodes"),
        F.min("run_start").over(whole).alias("tree"),
    )
    same_run = (task == F.col("task")) & F.col(group).eqNullSafe(F.col("run_group"))
    place = F.col("rows_before") + F.col("row_no") - F.col("run_start")
    return ranges.join(runs, same_run).select(*rows.columns, "tree", "nodes", place.alias("place"))


def _climbed(nodes: DataFrame, fanout: int) -> DataFrame:
    """Up to ``BLOCK_LEVELS`` levels: each node's block, its siblings on the way and the block's digest."""
    digits = [F.floor(F.col("place") / fanout**level) % fanout for level in range(BLOCK_LEVELS)]
    block = F.floor(F.col("place") / fanout**BLOCK_LEVELS).cast("long")
    rows = nodes.withColumns({"block": block, "top": F.col("digest"), "level_nodes": F.col("nodes")} | {f"slot_{i}": d for i, d in enumerate(digits)})
    rows = rows.repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        # Sorted by all slots from the highest, every parent's rows lie together at every level.
        parent = Window.partitionBy("tree", "block", *[f"slot_{i}" for i in range(BLOCK_LEVELS - 1, level, -1)])
        own = F.col(f"slot_{level}")
        rows = rows.withColumns({f"child_{i}": F.max(F.when(own == i, F.col("top"))).over(parent) for i in range(fanout)})
        children = [F.col(f"child_{i}") for i in range(fanout)]
        others = lambda kept_slots: F.concat_ws("", *[F.when(kept_slots(i), child) for i, child in enumerate(children)])
        many = F.col("level_nodes") > 1
        rows = rows.withColumns({
            f"step_{level}": F.when(many, F.struct(others(lambda i: own > i).alias("before"), others(lambda i: own < i).alias("after"))),
            "top": F.when(many, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("top")),
            "level_nodes": F.ceil(F.col("level_nodes") / fanout),
        })
    steps = F.filter(F.array(*[f"step_{level}" for level in range(BLOCK_LEVELS)]), lambda step: step.isNotNull())
    return rows.select(*nodes.columns, "block", "top", "level_nodes", steps.cast(_PATH).alias("path"))


def with_paths(nodes: DataFrame, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` (siblings before and after, from the node up), ``subroot`` and ``root``.

    ``nodes`` has tree, nodes (how many the tree has), place and digest.  ``finish`` adds the
    columns once every tree has a single node left.
    """
    if (nodes.agg(F.max("nodes")).first()[0] or 1) == 1:
        return finish(nodes)
    climbed = _climbed(nodes, fanout)
    blocks = climbed.where(F.col("place") % fanout**BLOCK_LEVELS == 0).select(
        "tree", F.col("level_nodes").alias("nodes"), F.col("block").alias("place"), F.col("top").alias("digest")
    )
    above = with_paths(kept(blocks, "merkle-blocks"), fanout, finish).select(
        "tree", F.col("place").alias("block"), F.col("path").alias("upper_path"), "subroot", "root"
    )
    return climbed.join(above, ["tree", "block"]).select(*nodes.columns, F.concat("path", "upper_path").alias("path"), "subroot", "root")


def _single_root(node: DataFrame) -> DataFrame:
    return node.select("*", F.array().cast(_PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _joined_subroots(subroots: DataFrame, fanout: int) -> DataFrame:
    """The roots of all trees are, in order of the trees, the leaves of one more."""
    leaves = numbered(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("subtree"), "digest"), "all", "subtree")
    found = with_paths(leaves, fanout, _single_root).select(F.col("subtree").alias("tree"), "path", "root")
    return subroots.withColumn("subroot", F.col("digest")).join(found, "tree")


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """doc_id, leaf, path, subroot (of the row's language), root, and received_leaf.

    ``received`` gives the values under which some columns of ``docs`` arrived elsewhere;
    received_leaf is the digest of the row with them, to be checked by ``folded``.
    """
    arrived = {name: F.col(name) for name in FIELDS} | (received or {})
    leaves = kept(
        docs.select("doc_id", "lang", leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
                    leaf_digest([arrived[f] for f in FIELDS]).alias("received_leaf")),
        "merkle-leaves",
    )
    rows = with_paths(numbered(leaves, "lang", "doc_id", "digest"), fanout, lambda subroots: _joined_subroots(subroots, fanout))
    return rows.select("doc_id", F.col("digest").alias("leaf"), "received_leaf", "path", "subroot", "root")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
