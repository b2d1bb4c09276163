"""Pack documents into training sequences by power-of-two decomposition.

A document's token count is split into full-length pieces and the powers of two of the rest,
largest first.  Every piece is a sequence of its own in the bucket of its length, so no
sequence crosses documents and none needs padding.  Each document is cut on its own:
nothing is shuffled, whatever its source or length.

Defined cases: a NULL or empty text is one piece holding only the end token; repeated rows
are packed each time; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm.piece_tokenizer import piece_tokenizer
from loantape.llm.tables import text_of

DOCUMENTS_AT_ONCE = 500
_BUCKET_SHIFT = 59  # sequence ids: the bucket above this bit, a number within it below


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full pieces, then the binary digits of the remainder in descending order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def packed_sequences(docs: DataFrame, tokenizer_file: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per sequence: doc_id, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset (always 0) and tokens (little-endian unsigned 32-bit ids).

    ``longest`` is a power of two.  The ids of equally long sequences form one range of sequence_id.
    """
    if longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    end = end_id.to_bytes(4, "little")
    source = docs.select("doc_id", text_of().alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                rows, starts, lengths, totals, tokens = [], [], [], [], []
                for row, ids in enumerate(tokenizer.encode(batch.column(1).to_pylist())):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(total)
                        tokens.append(ids[4 * start : 4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "tokens"],
                )

    pieces = source.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, tokens binary")
    bucket = F.log2("length").cast("long")
    return pieces.withColumn(
        "sequence_id", F.shiftleft(bucket, _BUCKET_SHIFT) + F.monotonically_increasing_id()
    ).withColumn("offset", F.lit(0).cast("long"))


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences by length, so that a training batch reads one length."""
    sequences.write.partitionBy("length").parquet(path)
