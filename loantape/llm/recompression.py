"""Remove long passages that an earlier document already has, by recompression.

Each text's words are renamed in rounds: first runs of one word, then neighbouring pairs.
Whether a pair is named depends only on its two symbols, and a name is a hash of what it
stands for, so equal passages get the same inner symbols in every document without a
shared dictionary.

Long repeats show as blocks: several symbols of the last round in a row that an earlier document
has too.  What blocks leave open are the edges of repeats and short ones.  There, symbols
of a middle round that one document alone still has open rule out every window that determines
them; the few windows left are compared themselves.  The first document of a repeat keeps it
open, so every later one finds it.

Spark groups blocks, symbols and windows by name; one that very many documents share
adds one row per document and task and is joined as any other skewed key.

Defined cases: a NULL text has no words; documents shorter than a window lose nothing; of
repeated rows with one doc_id none is earlier than the other; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.lsh_forest import WordHashes, mixed
from loantape.llm.tables import kept, text_of
from loantape.sources.storage import release

ROUNDS = 6  # symbols of about 6 words
BLOCK_ROUNDS, BLOCK_SYMBOLS = 10, 6  # symbols of about 18 words, six in a row
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())


def word_hashes(hashes: WordHashes, words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def paired(symbol: np.ndarray, opens: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: the new symbols, which old ones they begin at, and which old ones lead.

    ``opens`` marks each text's first symbol; pairs never cross texts.
    """
    leads = (mixed(symbol + np.uint64(level)) & np.uint64(1)).astype(bool)
    joins = np.append(leads[:-1] & ~leads[1:] & ~opens[1:], False)  # with the next symbol
    begins = np.concatenate([[True], ~joins[:-1]])
    following = np.append(symbol[1:], np.uint64(0))
    return np.where(joins, mixed(mixed(symbol) + following), symbol)[begins], begins, leads


def named_symbols(h: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbols after ``ROUNDS`` of one or more texts in a row, which end before the words ``ends``.

    Returns names, which symbols open a text, first words, and the words [low, high) that
    determine a symbol.  Those reach beyond a text's ends where its neighbours there count: other
    texts may go on.
    """
    new = np.concatenate([[True], h[1:] != h[:-1]])
    new[ends[:-1]] = True
    first = np.flatnonzero(new)
    opens = np.isin(first, np.append(0, ends[:-1]))
    end = np.append(first[1:], len(h))
    symbol = mixed(h[first] + (end - first).astype(np.uint64))
    low, high = first - 1, end + 1  # a run ends where its neighbours differ
    for level in range(ROUNDS):
        after, before = np.append(high[1:], len(h) + 1), np.concatenate([[-1], low[:-1]])
        symbol, begins, leads = paired(symbol, opens, level)
        joins = np.append(~begins[1:], False)
        high = np.where(joins | leads, np.maximum(high, after), high)[begins]
        low = np.where(leads, low, np.minimum(low, before))[begins]
        first, opens = first[begins], opens[begins]
    return symbol, opens, first, low, high


def blocks(symbol: np.ndarray, opens: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name and words [from, to) of every ``BLOCK_SYMBOLS`` last-round symbols in a row, or of all a text has if fewer."""
    for level in range(ROUNDS, BLOCK_ROUNDS):
        symbol, begins, _ = paired(symbol, opens, level)
        first, opens = first[begins], opens[begins]
    start = np.flatnonzero(opens)
    count = np.diff(np.append(start, len(symbol)))
    size = np.repeat(np.minimum(count, BLOCK_SYMBOLS), count)
    at = np.flatnonzero(np.arange(len(symbol)) + size <= np.repeat(start + count, count))
    size = size[at]
    name = size.astype(np.uint64)
    for step in range(BLOCK_SYMBOLS):
        name = np.where(step < size, mixed(name + symbol[np.minimum(at + step, len(symbol) - 1)]), name)
    return name, first[at], np.append(first, n)[at + size]


def window_hashes(h: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` consecutive words."""
    powers = np.cumprod(np.full(len(h), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers)])
    back = np.cumprod(np.full(len(h) - window + 1, _INVERSE))
    return mixed((sums[window:] - sums[:-window]) * back)


def marked(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in one of the ranges [begin, end)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def _profiles(window: int):
    """(doc_id, text_id, text) -> word count, digest, blocks, and the symbols that can rule out windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n, digest, found = [], [], []
                for text in batch.column(2).to_pylist():
                    words = text.encode().split()
                    n.append(len(words))
                    digest.append(hashlib.sha256(b" ".join(words)).digest())
                    if len(words) >= window:
                        found.append(word_hashes(hashes, words))
                columns = [np.empty(0, np.int64)] * 6
                name_rows = symbol_rows = np.empty(0, np.int64)
                if found:
                    rows = np.flatnonzero(np.array(n) >= window)
                    ends = np.cumsum([len(h) for h in found])
                    starts = np.append(0, ends[:-1])
                    symbol, opens, first, low, high = named_symbols(np.concatenate(found), ends)
                    name, begin, end = blocks(symbol, opens, first, ends[-1])
                    long = end - begin >= window
                    name, begin, end = name[long], begin[long], end[long]
                    of = np.searchsorted(ends, begin, "right")
                    name_rows, begin, end = rows[of], begin - starts[of], end - starts[of]
                    of = np.cumsum(opens) - 1
                    # Half of all symbols, by name, are enough.
                    use = ((symbol >> np.uint64(7)) & np.uint64(1) == 0) & (high - low <= window) & (low >= starts[of]) & (high <= ends[of])
                    symbol, low, high, of = symbol[use], low[use], high[use], of[use]
                    symbol_rows = rows[of]
                    columns = name.view(np.int64), begin, end, symbol.view(np.int64), low - starts[of], high - starts[of]
                kinds = (pa.int64(), pa.int32(), pa.int32()) * 2
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(n) + 1)), pa.int32()), pa.array(values, kind))
                    for values, kind, of in zip(columns, kinds, [name_rows] * 3 + [symbol_rows] * 3)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), *lists],
                    names=["doc_id", "text_id", "n_words", "digest", "blocks", "block_from", "block_to", "symbols", "low", "high"],
                )

    return run


def _numbers(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's list as an array; NULL as an empty one."""
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int64)


def _open_parts(window: int):
    """Profiles and the blocks known from earlier documents -> what is known, and symbols outside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(5)]
            columns = ("blocks", "block_from", "block_to", "symbols", "low", "high", "known")
            for n, name, begin, end, symbol, low, high, known in zip(
                batch.column("n_words").to_pylist(), *[_numbers(batch.column(c)) for c in columns]
            ):
                repeated = np.isin(name, known)
                begin, end = begin[repeated], end[repeated]
                if len(symbol):
                    starts = n - window + 1
                    still = np.concatenate([[0], np.cumsum(~marked(starts, begin, end - window + 1))])
                    # Windows that hold all that determines the symbol start from high - window to low.
                    use = still[np.minimum(low + 1, starts)] > still[np.maximum(high - window, 0)]
                    symbol, low, high = symbol[use], low[use], high[use]
                for column, values in zip(found, (begin, end, symbol, low, high)):
                    column.append(values)
            kinds = (_INTS, _INTS, _LONGS, _INTS, _INTS)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "text_id", "n_words", "digest")],
                 *[pa.array(column, kind) for column, kind in zip(found, kinds)]],
                names=["doc_id", "text_id", "n_words", "digest", "known_from", "known_to", "symbols", "low", "high"],
            )

    return run


def _candidates(window: int):
    """Open parts and the symbols other documents have open too -> starts of windows to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            columns = ("known_from", "known_to", "symbols", "low", "high", "shared")
            for n, begin, end, symbol, low, high, shared in zip(
                batch.column("n_words").to_pylist(), *[_numbers(batch.column(c)) for c in columns]
            ):
                alone = ~np.isin(symbol, shared)
                starts = max(n - window + 1, 0)
                done = marked(
                    starts,
                    np.concatenate([begin, np.maximum(high[alone] - window, 0)]).astype(np.int64),
                    np.concatenate([end - window + 1, np.minimum(low[alone] + 1, starts)]).astype(np.int64),
                )
                found.append(np.flatnonzero(~done))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), pa.array(found, _INTS)], names=["doc_id", "text_id", "starts"])

    return run


def _windows(window: int):
    """(doc_id, text_no, text, starts) -> the hash of each of these windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                starts = batch.column(3)
                found = [np.empty(0, np.int64)]
                for text, begin in zip(batch.column(2).to_pylist(), _numbers(starts)):
                    found.append(window_hashes(word_hashes(hashes, text.encode().split()), window)[begin].view(np.int64))
                same = pc.list_parent_indices(starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), starts.flatten(), pa.array(np.concatenate(found))],
                    names=["doc_id", "text_no", "start", "window"],
                )

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_id, text, begin, end of repeated ranges) -> what stays."""
    for batch in batches:
        left, n = [], []
        for text, begin, end in zip(batch.column(2).to_pylist(), _numbers(batch.column(3)), _numbers(batch.column(4))):
            words = text.encode().split()
            stays = np.flatnonzero(~marked(len(words), begin, end))
            n.append((len(words), len(words) - len(stays)))
            left.append(b" ".join([words[i] for i in stays.tolist()]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([each[i] for each in n], pa.int64()) for i in (0, 1)], pa.array(left, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _elsewhere(names: DataFrame, name: str) -> DataFrame:
    """Names (doc_id, name) that several documents have, with the first of these."""
    return names.groupBy(name).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(name, "first")


def repeated_passages_removed(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, where words were removed, kept_text.

    Removed are all words in windows of ``window`` words that also start in a document with
    a smaller doc_id.  doc_id must be a whole number; rows without one are left out.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of()).alias("text_id"), text_of().alias("text")
    )
    row = "doc_id long, text_id long, n_words long, digest binary"
    spans = "symbols array<long>, low array<int>, high array<int>"
    profiles = kept(
        texts.mapInArrow(_profiles(window), f"{row}, blocks array<long>, block_from array<int>, block_to array<int>, {spans}"),
        "passage-profiles",
    )
    # Lists gathered per document are as long as the document itself has blocks, symbols or windows.
    block = profiles.select("doc_id", F.explode("blocks").alias("block"))
    known = block.join(_elsewhere(block, "block"), "block").where("first < doc_id").groupBy("doc_id").agg(F.collect_set("block").alias("known"))
    parts = kept(
        profiles.join(known, "doc_id", "left").mapInArrow(_open_parts(window), f"{row}, known_from array<int>, known_to array<int>, {spans}"),
        "passage-open-parts",
    )
    release(profiles)
    symbol = parts.select("doc_id", F.explode("symbols").alias("symbol"))
    shared = symbol.join(_elsewhere(symbol, "symbol"), "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("shared"))
    key = ["doc_id", "text_id"]
    # Texts of one doc_id are told apart by a number that is 0 for all but repeated ids, so it costs no space.
    text_no = F.col("text_id").bitwiseXOR(F.min("text_id").over(Window.partitionBy("doc_id"))).alias("text_no")
    starts = kept(
        parts.where(F.col("n_words") >= window).join(shared, "doc_id", "left")
        .mapInArrow(_candidates(window), "doc_id long, text_id long, starts array<int>").where(F.size("starts") > 0)
        .dropDuplicates(key).select(*key, text_no, "starts"),
        "passage-starts",
    )
    windows = kept(
        texts.join(starts.hint("merge"), key).select("doc_id", "text_no", "text", "starts")
        .mapInArrow(_windows(window), "doc_id long, text_no long, start int, window long"),
        "passage-windows",
    )
    repeated = (
        windows.join(_elsewhere(windows, "window"), "window").where("first < doc_id").groupBy("doc_id", "text_no")
        .agg(F.collect_list("start").alias("begin"), F.collect_list(F.col("start") + window).alias("end"))
        .join(starts.select(*key, "text_no"), ["doc_id", "text_no"]).select(*key, "begin", "end")
    )
    ranges = kept(
        parts.where(F.size("known_from") > 0).select(*key, "known_from", "known_to")
        .union(repeated)
        .groupBy(*key).agg(F.flatten(F.collect_list("known_from")).alias("begin"), F.flatten(F.collect_list("known_to")).alias("end")),
        "passage-ranges",
    )
    release(windows, starts)
    cut = texts.join(ranges.hint("merge"), key).mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_text string")
    whole = parts.join(ranges.select(*key), key, "left_anti")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "kept_text").union(
        whole.select("doc_id", "n_words", F.lit(0).cast("long"), F.lower(F.hex("digest")), F.lit(None).cast("string"))
    )
