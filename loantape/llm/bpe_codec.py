"""Byte-pair encoding and decoding of whole texts, from a tokenizers file.

Every part of a text is merged by rank: its bytes form a doubly linked list of symbols, a
queue holds the possible merges with the lowest rank first (leftmost on a tie), and entries
whose symbols have changed since are skipped.  Long parts therefore take n log n steps.
Decoding joins the vocabulary's byte strings.

Each document is handled on its own: nothing is shuffled.  Words repeat far more than texts
do, so every worker remembers the ids of a bounded number of short ones.

Defined cases: a NULL text is an empty one and has no ids; an added token in a text, such as
an end mark, is that token; repeated rows are encoded each time; an empty table gives an
empty one.  Bytes that are no valid UTF-8 once joined are decoded as U+FFFD.
"""

from __future__ import annotations

import functools
import heapq
import json
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm.piece_tokenizer import _byte_characters
from loantape.llm.tables import text_of

DOCUMENTS_AT_ONCE = 200
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 30
REMEMBERED_PARTS = 50_000

# How byte-level vocabularies cut a text into parts; merges never cross them.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space within or at the end of a longer run of white space: the run decides how it is cut.
_INNER_SPACE = regex.compile(r"\s (?:\s|\Z)")


class BytePairCodec(dict):
    """Maps a word that follows a space to its ids (little-endian unsigned 32-bit)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        cut, model = settings["pre_tokenizer"], settings["model"]
        if settings["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"]:
            raise ValueError(f"{path} does not describe a plain byte-level vocabulary")
        ids, added = model["vocab"], {token["content"]: token["id"] for token in settings["added_tokens"]}
        byte_of = {character: byte for byte, character in _byte_characters().items()}
        self._strings = {
            **{token: bytes(byte_of[ord(c)] for c in text) for text, token in ids.items() if text not in added},
            **{token: text.encode() for text, token in added.items()},
        }
        self._byte_ids = [ids[chr(character)] for _, character in sorted(_byte_characters().items())]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._added = added
        self._split_added = regex.compile("|".join(f"({regex.escape(t)})" for t in sorted(added, key=len, reverse=True)) or r"(?!)").split
        self._parts = regex.compile(PARTS).findall
        self._short_part_ids = functools.lru_cache(maxsize=REMEMBERED_PARTS)(self._merged)

    def merge(self, part: bytes) -> list[int]:
        """The ids of one part after all merges."""
        symbols: list[int | None] = [self._byte_ids[byte] for byte in part]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        merge_of = self._merges.get
        queue = [(merge[0], at) for at, merge in enumerate(map(merge_of, zip(symbols, symbols[1:]))) if merge]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            right = after[at]
            merge = merge_of((symbols[at], symbols[right])) if right < end else None
            if merge is None or merge[0] != rank:
                continue  # one of the two symbols has been merged since
            symbol = symbols[at] = merge[1]
            symbols[right] = None
            after[at] = right = after[right]
            if right < end:
                before[right] = at
                if merge := merge_of((symbol, symbols[right])):
                    heapq.heappush(queue, (merge[0], at))
            left = before[at]
            if left >= 0 and (merge := merge_of((symbols[left], symbol))):
                heapq.heappush(queue, (merge[0], left))
        return [symbol for symbol in symbols if symbol is not None]

    def _merged(self, part: str) -> bytes:
        return array("I", self.merge(part.encode())).tobytes()

    def _cut_and_merged(self, text: str) -> bytes:
        short, long = self._short_part_ids, self._merged
        return b"".join([short(part) if len(part) <= REMEMBERED_LENGTH else long(part) for part in self._parts(text)])

    def __missing__(self, word: str) -> bytes:
        found = self._cut_and_merged(" " + word)
        if len(word) <= REMEMBERED_LENGTH and len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        out = []
        for section in self._split_added(text):
            if section in self._added:
                out.append(self._added[section].to_bytes(4, "little"))
            elif _INNER_SPACE.search(section):
                out.append(self._cut_and_merged(section))
            elif section:
                first, *words = section.split(" ")
                out.append(self._cut_and_merged(first))
                out.extend(map(self.__getitem__, words))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text whose ids these are."""
        return b"".join(map(self._strings.__getitem__, array("I", ids))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def byte_pair_codec(path: str) -> BytePairCodec:
    """The worker's codec for this file."""
    return BytePairCodec(path)


def _mapped(df: DataFrame, convert, name: str, kind: pa.DataType) -> DataFrame:
    """Replace the last column by ``convert(value)``, a few documents at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                *others, values = whole.slice(at, DOCUMENTS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([*others, pa.array((convert(v.as_py()) for v in values), kind)], names=names)

    names = [*df.columns[:-1], name]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields[:-1]]
    return df.mapInArrow(run, ", ".join([*fields, f"{name} {'binary' if kind == pa.binary() else 'string'}"]))


def encoded_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token_ids (little-endian unsigned 32-bit) of every whole text."""
    texts = docs.select("doc_id", text_of().alias("text"))
    return _mapped(texts, lambda text: byte_pair_codec(tokenizer_file).encode(text), "token_ids", pa.binary())


def decoded_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The columns of ``encoded`` and the text that its token_ids stand for."""
    ids = encoded.select("*", F.col("token_ids").alias("text"))
    return _mapped(ids, lambda tokens: byte_pair_codec(tokenizer_file).decode(tokens), "text", pa.string())
