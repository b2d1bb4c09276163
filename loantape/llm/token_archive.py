"""Token ids in compressed blocks, by a static range asymmetric numeral system (rANS).

One frequency table, counted over all documents, serves every block.  Blocks follow each other
in ascending doc_id order, hold about ``BLOCK_TOKENS`` ids and are decoded on their own: the
ids are dealt over ``LANES`` interleaved coder states that numpy advances together.  Every
``CHECKPOINT_STEPS`` steps the states and the place in the stream are stored, so that a
block can also be decoded in parts; a checksum covers the ids.

Blocks are rows of a Parquet folder: part and number give their order, followed by n_tokens,
ids_crc32, doc_ids, doc_tokens, states, places, stream (see `encode_block`); the frequency
table lies beside them.

Defined cases: an empty or NULL text holds only its end id; rows without doc_id are left
out; repeated rows are stored each time; an empty table gives an empty archive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantape.llm.piece_tokenizer import piece_tokenizer
from loantape.llm.tables import kept, text_of

LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1_000_000
TOTAL_BITS = 20
_LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
_WORD = np.uint64(32)
_BITS = np.uint64(TOTAL_BITS)
BLOCK_SCHEMA = (
    "part int, number int, n_tokens long, ids_crc32 long, doc_ids binary, doc_tokens binary, states binary, places binary, stream binary"
)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2^TOTAL_BITS, at least 1 for every id that occurs."""
    total = 1 << TOTAL_BITS
    used = counts > 0
    if not used.any():
        return counts.astype(np.uint64)
    shares = counts * ((total - used.sum()) / counts.sum())
    frequencies = np.where(used, 1 + np.floor(shares), 0).astype(np.int64)
    frequencies[np.argmax(frequencies)] += total - frequencies.sum()
    return frequencies.astype(np.uint64)


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(states, places, stream): at each checkpoint the lanes' states and the next word of the stream."""
    below, others = np.cumsum(frequencies) - frequencies, np.uint64(1 << TOTAL_BITS) - frequencies
    x = np.full(LANES, _LOW, np.uint64)
    words, written, states, places = [], 0, [], []
    steps = -(-len(ids) // LANES)
    for step in range(steps - 1, -1, -1):  # the decoder runs forward, so the coder runs backward
        some = ids[step * LANES : (step + 1) * LANES].astype(np.int64)
        f, lane = frequencies[some], x[: len(some)]
        full = np.flatnonzero(lane >= f << np.uint64(63 - TOTAL_BITS))
        high = lane[full]
        words.append(high.astype("<u4"))
        written += len(full)
        lane[full] = high >> _WORD
        # The quotient moves up by TOTAL_BITS and the remainder stays: one division does for both.
        lane += lane // f * others[some] + below[some]
        if step % CHECKPOINT_STEPS == 0:
            states.append(x.copy())
            places.append(written)
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    starts = written - np.array(places[::-1], np.int64)
    return np.array(states[::-1], np.uint64).tobytes(), starts.tobytes(), stream.tobytes()


def decode_block(n_tokens: int, states: bytes, places: bytes, stream: bytes, table: "DecodingTable", checkpoint: int = 0, parts: int | None = None) -> np.ndarray:
    """The ids from one checkpoint on, of all later parts or only of the next ``parts``."""
    words = np.frombuffer(stream, "<u4")
    x = np.frombuffer(states, np.uint64).reshape(-1, LANES)
    if not len(x):
        return np.empty(0, np.uint32)
    x, at = x[checkpoint].copy(), int(np.frombuffer(places, np.int64)[checkpoint])
    first = checkpoint * CHECKPOINT_STEPS
    last = -(-n_tokens // LANES) if parts is None else min(-(-n_tokens // LANES), first + parts * CHECKPOINT_STEPS)
    out = []
    for step in range(first, last):
        lane = x[: min(LANES, n_tokens - step * LANES)]
        slot = lane & np.uint64((1 << TOTAL_BITS) - 1)
        out.append(table.ids[slot.view(np.int64)])  # numpy converts indices of other types first
        ids = out[-1].astype(np.int64)
        lane >>= _BITS
        lane *= table.frequencies[ids]
        lane += slot
        lane -= table.below[ids]
        low = np.flatnonzero(lane < _LOW)
        lane[low] = lane[low] << _WORD | words[at : at + len(low)]
        at += len(low)
    return np.concatenate(out)


class DecodingTable:
    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies
        self.below = np.cumsum(frequencies) - frequencies
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))


def halves(ids: bytes) -> tuple[bytes, bytes | None]:
    """The lower and upper 16 bits of 32-bit ids; no upper ones where all are 0, as in most vocabularies."""
    both = np.frombuffer(ids, "<u2")
    return both[::2].tobytes(), both[1::2].tobytes() if both[1::2].any() else None


def whole_ids(low: bytes, high: bytes | None) -> np.ndarray:
    ids = np.frombuffer(low, "<u2").astype("<u4")
    return ids if high is None else ids | np.frombuffer(high, "<u2").astype("<u4") << np.uint32(16)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id and ids (the end id last, in `halves`) per document."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = zip(*[halves(found + end) for found in tokenizer.encode(batch.column(1).to_pylist())])
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(half, pa.binary()) for half in ids]], names=["doc_id", "low", "high"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(encode, "doc_id long, low binary, high binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; the result ends at the largest id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [whole_ids(*row) for row in zip(*[c.to_pylist() for c in batch.columns])]
            seen = np.bincount(np.concatenate([np.empty(0, np.uint32), *ids]))
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"id": used, "n": seen[used]})

    rows = tokens.select("low", "high").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([0, *(r["id"] for r in rows)]) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every document, with ``end_id`` after each, into blocks in ascending doc_id order."""
    tokens = kept(token_ids(docs.where("doc_id is not null"), tokenizer_file, end_id), "token-ids")
    frequencies = scaled(id_counts(tokens))
    docs.sparkSession.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary").write.parquet(f"{path}/table")

    def block(number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        joined = np.concatenate(ids)
        states, places, stream = encode_block(joined, frequencies)
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "number": number, "n_tokens": len(joined), "ids_crc32": zlib.crc32(joined),
            "doc_ids": np.array(doc_ids, np.int64).tobytes(), "doc_tokens": np.array([len(i) for i in ids], np.int64).tobytes(),
            "states": states, "places": places, "stream": stream,
        }], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, doc_ids, ids = 0, 0, [], []
        for batch in batches:
            for doc_id, low, high in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                doc_ids.append(doc_id)
                ids.append(whole_ids(low.as_py(), high.as_py()))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block(number, doc_ids, ids)
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield block(number, doc_ids, ids)

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        *[(c, pa.binary()) for c in ("doc_ids", "doc_tokens", "states", "places", "stream")]])
    # Ranges of doc_id are numbered in ascending order, as the tasks that write them are.
    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and tokens (32-bit ids) per document.

    Everything is decoded either way; without tokens they stay in the tasks and the column is NULL.
    """
    frequencies = np.frombuffer(spark.read.parquet(f"{path}/table").first()["frequencies"], "<u4").astype(np.uint64)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = DecodingTable(frequencies)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = decode_block(row["n_tokens"], row["states"], row["places"], row["stream"], table).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"block {row['number']} of part {row['part']} of {path} does not match its checksum")
                lengths = np.frombuffer(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                tokens = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.full(len(lengths), row[c], np.int32)) for c in ("part", "number")],
                     pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(t) for t in tokens], pa.int64()),
                     pa.array(tokens, pa.binary()) if with_tokens else pa.nulls(len(tokens), pa.binary())],
                    names=["part", "number", "doc_id", "inside", "n_tokens", "ids_crc32", "tokens"],
                )

    def before(order: Window) -> Column:
        return F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")

    # Where a block begins: ids of all parts before its own (one row per part), then of the blocks before it there.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("earlier"))
    begins = blocks.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("before")).join(parts, "part")
    found = blocks.mapInArrow(decode, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long, tokens binary")
    return found.join(begins, ["part", "number"]).select(
        "doc_id", (F.col("earlier") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "tokens"
    )
