"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each of ``TREES`` trees orders all documents by its own sequence of minimum hashes.
Documents that share a tree's first ``BASE_DEPTH`` values form a region; inside a region they
stay sorted by the deeper values, so where many documents agree, neighbours are those
with the longest common prefix.

Candidates whose signatures agree well enough are confirmed on their full shingle sets.  A first
pass cuts the sorted orders into ranges of rows and links every document to one close
neighbour in its ranges.  After it, everything in a region that is still in different
components is compared.  Regions are dealt into blocks for that, and blocks are compared with
each other, so a region that holds a third of all rows spreads over many tasks and no pair
depends on where the rows were cut.  In regions of more than ``BLOCK`` documents a pass in between
links each document outside the largest component to the most linked and to the most alike
document that is close.

The last pass leaves no pair out and still returns few rows: signatures first tell which
documents have a close one in another component, then these are compared on their full sets
inside the tasks, which return only links that join two components not joined there before.
A pair at the threshold shares a region in at least one tree with a probability of 0.99997.

Defined cases: documents without words (NULL, empty or white space) have no shingles and are
linked with nothing; fewer words than a shingle make one shingle of all of them; equal
sets are one document until the end; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.llm.components import components
from loantape.llm.tables import kept, text_of, whole_rows

TREES, TREE_DEPTH, BASE_DEPTH = 20, 12, 4
HASHES = TREES * TREE_DEPTH
SURE = 0.93  # signatures this alike belong to linked documents
BLOCK = 1_000  # documents of a region that are compared with as many others at once
BLOCK_SHINGLES = 500_000  # and no more shingles than these, where full sets are compared
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 500
_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(1, 2**63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _draw.integers(0, 2**63, HASHES).astype(np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(hashes: WordHashes, text: str, words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; only A-Z are lower-cased."""
    found = text.encode().lower().split()
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if not len(h):
        return h
    size = min(words, len(h))
    rolled = np.full(len(h) - size + 1, size, np.uint64)
    for at in range(size):
        rolled = mixed(rolled + h[at : at + len(rolled)])
    return np.unique(rolled)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingle_set), 2048):
        low = np.minimum(low, (shingle_set[at : at + 2048, None] * _FACTORS + _OFFSETS).min(axis=0))
    return low


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            sets = [shingles(hashes, text, words) for text in batch.column(1).to_pylist()]
            lows = np.array([signature(s) for s in sets], np.uint64).reshape(len(sets), TREES, TREE_DEPTH)
            region = np.arange(TREES, dtype=np.uint64)[None, :]
            for depth in range(BASE_DEPTH):
                region = mixed(region + lows[:, :, depth])
            marks = mixed(lows).astype(np.uint8).reshape(len(sets), HASHES)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(list(region.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_id", "regions", "marks"],
            )

    return run


def _close_neighbours(least_alike: float):
    """Rows sorted by (region, deeper, doc_id) -> for each document that has a close one: a, b and how alike they are.

    The other document is its smallest surely linked neighbour (alike 1), else the one most alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, ids = (batch.column(n).to_numpy() for n in ("region", "doc_id"))
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, HASHES)
            partner = ids.copy()
            rank = np.zeros(len(ids))
            lag, left = 1, np.arange(len(ids) - 1)
            while len(left := left[left + lag < len(ids)]) and len(left := left[region[left] == region[left + lag]]):
                alike = np.concatenate([(marks[some] == marks[some + lag]).mean(axis=1) for some in np.array_split(left, len(left) // 20_000 + 1)])
                a, alike = left[alike >= least_alike], alike[alike >= least_alike]
                sure = np.where(alike >= SURE, 1.0, alike)
                for here, there in ((a, a + lag), (a + lag, a)):
                    better = (sure > rank[here]) | ((sure == rank[here]) & (ids[there] < partner[here]))
                    rank[here[better]], partner[here[better]] = sure[better], ids[there[better]]
                lag += 1
            linked = partner != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(partner[linked]), pa.array(rank[linked])], names=["a", "b", "alike"])

    return run


def _blocks(rows: DataFrame, size: str, name: str, columns: list[str]) -> DataFrame:
    """(region, ``name``_block, ``name``): each region's rows, ``size`` being their weight, as blocks of about BLOCK."""
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / BLOCK)).alias(name + "_block")
    listed = F.collect_list(F.struct(*columns))
    return rows.groupBy("region", block).agg(F.struct(*[listed[c].alias(c) for c in columns]).alias(name))


def compared_blocks(rows: DataFrame, columns: list[str], compare, schema: str) -> DataFrame:
    """Compare the documents of each region that are outside its largest component with everyone in it.

    ``rows`` has region, doc_id, component, weight and ``columns``.  ``compare`` maps batches of
    (region, strangers, everyone), one pair of blocks a row, to rows of ``schema``.
    """
    columns = ["doc_id", "component", *columns]
    split = (
        rows.groupBy("region", "component").agg(F.sum("weight").alias("n"))
        .groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("n"), F.sum("n").alias("whole"), F.count("*").alias("parts"))
        .where("parts > 1").select("region", (F.col("whole") - F.col("n")).alias("outside"), "whole", "largest")
    )
    rows = rows.join(split, "region")
    numbers = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / BLOCK) - 1))
    pairs = (
        split.withColumn("strangers_block", numbers("outside")).withColumn("everyone_block", numbers("whole"))
        .select("region", "strangers_block", "everyone_block")
        .join(_blocks(rows.where("component <> largest"), "outside", "strangers", columns), ["region", "strangers_block"])
        .join(_blocks(rows, "whole", "everyone", columns), ["region", "everyone_block"])
    )
    # Few bytes make much work here, so the number of tasks is fixed.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.repartition(tasks, "region", "strangers_block", "everyone_block")
    return dealt.select("region", "strangers", "everyone").mapInArrow(compare, schema)


def _numbers(block: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [block[name].values.to_numpy() for name in names]


def _marks(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(b"".join(block["marks"].values.to_pylist()), np.uint8).reshape(-1, HASHES)


def _closest(least_alike: float):
    """For each stranger, the close documents of other components with the most links so far and most alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strangers, everyone in zip(batch.column(1), batch.column(2)):
                ids, names = _numbers(strangers, "doc_id", "component")
                others, other_names, links = _numbers(everyone, "doc_id", "component", "links")
                other_marks = _marks(everyone)
                found = []
                for doc_id, name, mark in zip(ids, names, _marks(strangers)):
                    near = np.flatnonzero(other_names != name)
                    alike = (other_marks[near] == mark).mean(axis=1)
                    near, alike = near[alike >= least_alike], alike[alike >= least_alike]
                    if len(near):
                        for best in (np.lexsort((others[near], -alike, -links[near]))[0], np.lexsort((others[near], -alike))[0]):
                            found.append((doc_id, others[near[best]], links[near[best]], alike[best]))
                a, b, degree, alike = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(degree, pa.int64()), pa.array(alike, pa.float64())],
                    names=["a", "b", "links", "alike"],
                )

    return run


def _close_to_strangers(least_alike: float):
    """(region, doc_id) of the documents, strangers or not, that have a close one in another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, strangers, everyone in zip(batch.column(0), batch.column(1), batch.column(2)):
                ids, names = _numbers(strangers, "doc_id", "component")
                others, other_names = _numbers(everyone, "doc_id", "component")
                other_marks, touched, touching = _marks(everyone), np.zeros(len(others), bool), np.zeros(len(ids), bool)
                for at, (name, mark) in enumerate(zip(names, _marks(strangers))):
                    near = np.flatnonzero(other_names != name)
                    near = near[(other_marks[near] == mark).mean(axis=1) >= least_alike]
                    touched[near] = True
                    touching[at] = len(near) > 0
                found = np.union1d(ids[touching], others[touched])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), region.as_py())), pa.array(found)], names=["region", "doc_id"])

    return run


def _joining_links(similarity: float):
    """Links between shingle sets that are alike enough, but only those that join components not joined here before."""
    percent = round(similarity * 100)

    def sets(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        listed = block["shingles"].values
        return listed.flatten().to_numpy(), listed.value_lengths().to_numpy().astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strangers, everyone in zip(batch.column(1), batch.column(2)):
                ids, names = _numbers(strangers, "doc_id", "component")
                others, other_names = _numbers(everyone, "doc_id", "component")
                (own, own_sizes), (values, sizes) = sets(strangers), sets(everyone)
                known, numbers = np.unique(values, return_inverse=True)
                starts = np.cumsum(sizes) - sizes
                joined: dict[int, int] = {}

                def group(name: int) -> int:
                    while name in joined:
                        name = joined[name]
                    return name

                found = []
                for doc_id, name, shingle_set in zip(ids, names, np.split(own, np.cumsum(own_sizes)[:-1])):
                    place = np.minimum(np.searchsorted(known, shingle_set), len(known) - 1)
                    held = np.zeros(len(known), bool)
                    held[place[known[place] == shingle_set]] = True
                    both = np.add.reduceat(held[numbers], starts, dtype=np.int64)
                    linked = both * 100 >= (len(shingle_set) + sizes - both) * percent
                    for other in np.flatnonzero(linked & (other_names != name)):
                        here, there = group(int(name)), group(int(other_names[other]))
                        if here != there:
                            joined[max(here, there)] = min(here, there)
                            found.append((doc_id, others[other]))
                a, b = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                sets = [shingles(hashes, text, words).view(np.int64) for text in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) per document.

    Two documents are linked if their sets of ``words``-word shingles have at least this
    Jaccard similarity.  doc_id must be a whole number; rows without one are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    signed = kept(
        texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_id binary, regions array<long>, marks binary"),
        "signatures",
    )
    # One document stands for all with the same set.
    sets = kept(
        signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "shingle-set-ids",
    )
    firsts = signed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id")
    places = firsts.select("doc_id", F.posexplode("regions").alias("tree", "region"))
    shared = places.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    deeper = F.substring("marks", F.col("tree") * TREE_DEPTH + BASE_DEPTH + 1, TREE_DEPTH - BASE_DEPTH)
    members = kept(
        places.join(shared, "region").join(firsts.select("doc_id", "marks"), "doc_id")
        .select("region", "members", deeper.alias("deeper"), "doc_id", "marks"),
        "forest-regions",
    )
    # 3.5 standard deviations below the threshold: signatures of linked documents agree at least this much.
    least_alike = similarity - 3.5 * (similarity * (1 - similarity) / HASHES) ** 0.5

    ordered = members.repartitionByRange("region", "deeper", "doc_id").sortWithinPartitions("region", "deeper", "doc_id")
    neighbours = ordered.drop("members").mapInArrow(_close_neighbours(least_alike), "a long, b long, alike double")
    # One link per document over all trees is enough here: what it leaves apart is compared below.
    nearest = neighbours.groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b"))
    first_pairs = kept(nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "close-pairs")

    full = None

    def shingle_sets_of(involved: DataFrame) -> DataFrame:
        """The full sets of at least these documents; those not needed before are made now."""
        nonlocal full
        if full is not None:
            involved = involved.join(full.select("doc_id"), "doc_id", "left_anti")
        made = kept(
            texts.join(involved.distinct().hint("merge"), "doc_id").mapInArrow(_shingle_sets(words), "doc_id long, shingles array<long>"),
            "shingle-sets",
        )
        full = made if full is None else full.union(made)
        return full

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose shingle sets are alike enough."""
        sets = shingle_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
        other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        union = F.size("x") + F.size("y") - both
        return pairs.join(one, "a").join(other, "b").where(both * 100 >= union * round(similarity * 100)).select("a", "b")

    def with_components(links: DataFrame) -> DataFrame:
        names = components(links).withColumnRenamed("node", "doc_id")
        rows = members.join(names, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        return rows.select("region", "members", "doc_id", "component", "marks", F.lit(1).alias("weight"))

    links = kept(confirmed(first_pairs), "links")
    named = with_components(links)
    if not members.where(F.col("members") > BLOCK).isEmpty():
        degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
        rows = named.where(F.col("members") > BLOCK).join(degrees, "doc_id", "left").fillna(0, ["links"])
        found = compared_blocks(rows, ["links", "marks"], _closest(least_alike), "a long, b long, links long, alike double")
        best = lambda *order: F.max_by("b", F.struct(*order, -F.col("b")))
        found = found.groupBy("a").agg(F.array(best("links", "alike"), best("alike")).alias("b")).select("a", F.explode("b").alias("b"))
        pairs = kept(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "close-pairs")
        links = kept(links.union(confirmed(pairs)), "links")
        named = with_components(links)
    named = kept(named, "forest-components")
    close = kept(
        compared_blocks(named, ["marks"], _close_to_strangers(least_alike), "region long, doc_id long").distinct(), "close-documents"
    )
    sets_there = shingle_sets_of(close.select("doc_id"))
    weight = F.greatest(F.lit(1), F.size("shingles") * BLOCK / BLOCK_SHINGLES)
    rows = close.join(named.select("region", "doc_id", "component"), ["region", "doc_id"]).join(sets_there, "doc_id").withColumn("weight", weight)
    rest = compared_blocks(rows, ["shingles"], _joining_links(similarity), "a long, b long")
    joined = components(links.union(rest))
    groups = sets.join(joined, F.col("first_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each component, the one with the smallest doc_id (none comes last); columns unchanged."""
    rows = whole_rows(docs, "near-copies-rows")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), words, similarity)
    named = rows.select("row_key", "row.doc_id").join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    stays = named.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(stays, "row_key", "left_semi").select("row.*")
