"""Exact de-duplication of texts against immutable snapshots screened by binary-fuse filters.

A snapshot's digests are split into buckets, each with a static filter of about nine bits
per digest.  Incoming digests, grouped among themselves first, ask the filter of their
bucket; only the ones it may know are joined with the snapshot, where the texts themselves
are compared.  Groups are always distinct digests, so thousands of copies of one text weigh
as much as one.

Defined cases: a NULL text equals an empty one; repeated rows are copies; a row without
doc_id belongs to its text's group but is never the one that stays unless the whole group
has none; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm.tables import kept, text_of, whole_rows, with_row_keys

DIGESTS_PER_FILTER = 20_000
_HEADER = struct.Struct("<QQQ")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, span: int) -> np.ndarray:
    """Three places per key, in neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _marks(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A static 8-bit filter that holds every one of these 64-bit keys.

    Keys alone in a place are peeled off layer by layer; the marks are then set in reverse,
    so that the three places of each key combine to its mark.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
    span = max(1, -(-room // segment) - 2) * segment
    for seed in range(1, 200):
        h = _mixed(keys, seed)
        slots = _slots(h, segment, span)
        size = span + 2 * segment
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # xor of the keys' numbers in each place
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        layers, left = [], len(keys)
        while left:
            single = np.flatnonzero(count == 1)
            peeled, at = np.unique(owner[single], return_index=True)
            if not len(peeled):
                break
            layers.append((peeled, single[at]))
            left -= len(peeled)
            for row in slots[:, peeled]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owner, row, peeled)
        if not left:
            table, marks = np.zeros(size, np.uint8), _marks(h)
            for peeled, place in reversed(layers):
                a, b, c = table[slots[:, peeled]]
                table[place] = marks[peeled] ^ a ^ b ^ c  # the place itself is still 0
            return _HEADER.pack(seed, segment, span) + table.tobytes()
    raise ValueError("no seed gives a filter for these keys")


def maybe_holds(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    seed, segment, span = _HEADER.unpack_from(filter_bytes)
    h = _mixed(keys.astype(np.uint64), seed)
    a, b, c = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.size)[_slots(h, segment, span)]
    return (a ^ b ^ c) == _marks(h)


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One filter per bucket from distinct digests (bucket, digest_key)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [build_filter(rows["digest_key"].to_numpy())]})

    return digests.groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The incoming digests (bucket, digest_key, text_sha256) that a snapshot may hold."""

    def ask(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or found.empty:
            return rows[["text_sha256"]].iloc[:0]
        return rows.loc[maybe_holds(found["filter"].iloc[0], rows["digest_key"].to_numpy()), ["text_sha256"]]

    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(ask, "text_sha256 string")


def confirmed_matches(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Digests whose snapshot and incoming texts are the same bytes.

    ``candidates`` has text_sha256 and the ids of one text on each side.
    """
    sides = candidates.select("text_sha256", F.explode(F.array("known_id", "new_id")).alias("compared_id"))
    texts = docs.select(F.col("doc_id").alias("compared_id"), text_of().alias("text"))
    return (
        texts.join(sides.hint("merge"), "compared_id").groupBy("text_sha256")
        .agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low = high").select("text_sha256")
    )


def _row_groups(stored: DataFrame) -> DataFrame:
    """Like ``exact_groups`` for rows with a row_key; doc_id and keep_id are structs (doc_id, row_key).

    One half of the rows, by a hash of both, is the snapshot; the other arrives as a batch.
    """
    # These are never NULL and never repeated; without a doc_id they come before all others.
    docs = stored.select(F.struct("doc_id", "row_key").alias("doc_id"), "text")
    rows = kept(
        docs.select(
            "doc_id",
            F.sha2(text_of(), 256).alias("text_sha256"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("stored"),
        ),
        "exact-dedup",
    )
    buckets = max(1, -(-rows.count() // (2 * DIGESTS_PER_FILTER)))
    key = F.xxhash64("text_sha256")
    sides = kept(
        rows.groupBy("text_sha256", "stored").agg(F.count("*").alias("copies"), F.max("doc_id").alias("last_id"))
        .withColumn("digest_key", key).withColumn("bucket", F.pmod(key, F.lit(buckets))),
        "exact-dedup-digests",
    )
    known, new = sides.where("stored"), sides.where("not stored")
    passed = screen(new.select("bucket", "digest_key", "text_sha256"), snapshot_filters(known.select("bucket", "digest_key")))
    candidates = kept(
        passed.join(new.select("text_sha256", F.col("copies").alias("new_copies"), F.col("last_id").alias("new_id")), "text_sha256")
        .join(known.select("text_sha256", F.col("copies").alias("known_copies"), F.col("last_id").alias("known_id")), "text_sha256"),
        "exact-dedup-candidates",
    )
    merged = candidates.join(confirmed_matches(docs, candidates), "text_sha256").select(
        "text_sha256",
        (F.col("new_copies") + F.col("known_copies")).alias("all_copies"),
        F.greatest("new_id", "known_id").alias("all_last_id"),
    )
    groups = sides.join(merged, "text_sha256", "left").select(
        "text_sha256",
        "stored",
        F.coalesce("all_last_id", "last_id").alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
    )
    return rows.join(groups, ["text_sha256", "stored"]).select("doc_id", "keep_id", "group_size", "text_sha256")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id (the largest), group_size, text_sha256."""
    groups = _row_groups(with_row_keys(docs.select("doc_id", "text"), "exact-dedup-rows"))
    return groups.select("doc_id.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each text stays, the one with the largest doc_id; columns unchanged."""
    rows = whole_rows(docs, "exact-dedup-rows")
    dropped = _row_groups(rows.select("row_key", "row.doc_id", "row.text")).where("doc_id <> keep_id").select("doc_id.row_key")
    return rows.join(dropped, "row_key", "left_anti").select("row.*")
