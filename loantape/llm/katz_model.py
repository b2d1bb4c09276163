"""Katz backoff language model over words, with Good-Turing discounts.

A text is a sequence of words and one end; a model gives each token's probability after the
one before it.  A pair seen in training keeps its discounted share of the pairs that begin
alike; what the discounts free goes to all other tokens in proportion to how common they
are, by a backoff weight that makes the probabilities after each word add up to one exactly.
Single words are discounted alike; what that frees is the probability of a word never seen.

All words and pairs of all training texts count, whatever their frequency.  Texts are read as
numbers, about ``CHUNK`` tokens to a row.  Each chunk sends every word and pair it has once, with
its own count, to the task that adds up this key, and gets the total back; then it does the same
for what stands before a token.  So a frequent word or pair costs a chunk no more than a rare
one, and no row is made per token.

Defined cases: a NULL or empty text is one end; repeated rows count each time; without
training texts every token is an unseen word; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.llm.tables import kept, text_of
from loantape.sources.storage import release

RARE = 5  # Good-Turing discounts apply up to this count; only words above it get small numbers
FREQUENT_WORDS = 50_000
FREQUENT_PAIRS = 500_000  # a trained model holds the gains of so many keys itself
CHUNK = 1_000_000  # tokens in a row of numbered texts, and about as many in a task that adds up counts
END = b" end"  # no word holds a space
REST, BEGIN = 0, 1  # no token at all; what stands before a text
_SHIFT = 20
_ASKED = "chunk long, part int, keys binary, sums binary"
_TOTALS = "chunk long, part int, sums binary, times array<long>"


class WordNumbers(dict):
    """A small number for each frequent word; for all others a hash, which is negative."""

    def __missing__(self, word: bytes) -> int:
        return ~(xxhash.xxh3_64_intdigest(word) >> 1)


def words_of(text: str) -> list[bytes]:
    """Lower-cased words (only A-Z) and the end."""
    return [*text.encode().lower().split(), END]


def numbers_of(known: WordNumbers, words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def pair_keys(before: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per pair, above those of words: exact for two frequent words, else a 62-bit hash."""
    h = before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = ((h ^ (h >> np.uint64(29))) + second.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    h = ((h ^ (h >> np.uint64(32))) >> np.uint64(2)).astype(np.int64) | (1 << 62)
    return np.where((before >= 0) & (second >= 0), before << _SHIFT | second, h)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def good_turing(count_of_counts: dict[int, int]) -> np.ndarray:
    """The share that each count up to RARE keeps, by count; 0.5 to 1, whatever the counts of counts are."""
    n = [count_of_counts.get(r, 0) for r in range(RARE + 2)]
    share = np.full(RARE + 1, 0.99)
    if not n[1]:
        return share
    lost = (RARE + 1) * n[RARE + 1] / n[1]
    for r in range(1, RARE + 1):
        raw = ((r + 1) * n[r + 1] / (r * n[r]) - lost) / (1 - lost) if n[r] and lost < 1 else 0.9
        share[r] = min(max(raw, 0.5), 0.99)
    return share


def kept_counts(share: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What counts keep after the discounts."""
    return n * np.append(share, 1.0)[np.minimum(n, RARE + 1).astype(np.int64)]


@dataclass
class Discounts:
    """What the word counts add up to, and what they keep."""

    total: int
    freed: float
    share: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Discounts:
        few = F.when(F.col("n") <= RARE + 1, F.col("n"))
        rows = counts.groupBy(few.alias("r")).agg(F.count("*").alias("times"), F.sum("n").alias("n")).collect()
        times = {r["r"]: r["times"] for r in rows}
        share = good_turing(times)
        freed = sum(r * (1 - share[r]) * times.get(r, 0) for r in range(1, RARE + 1))
        return cls(sum(r["n"] for r in rows), freed, share)

    def chance(self, n: np.ndarray) -> np.ndarray:
        """Probability of single words by their counts; one count more is there for words never seen."""
        return np.where(n > 0, kept_counts(self.share, n), self.freed + 1) / (self.total + 1)


def packed(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.float64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * 8
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind)


def numbered_texts(rows: DataFrame, numbers: WordNumbers) -> DataFrame:
    """Texts as numbers, in chunks; ``rows`` has doc_id, text and held_out."""
    shared = rows.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, start, size = [], 0, 0
            for end, text in enumerate(batch.column(1), 1):
                found.append(numbers_of(shared.value, words_of(text.as_py())))
                size += len(found[-1])
                if size >= CHUNK or end == batch.num_rows:
                    of_docs = [pa.ListArray.from_arrays([0, end - start], pa.concat_arrays([batch.column(c).slice(start, end - start)])) for c in (0, 2)]
                    lengths = np.array([len(n) for n in found], np.int64)
                    blobs = [pa.array([packed(values)], pa.binary()) for values in (lengths, np.concatenate(found))]
                    yield pa.RecordBatch.from_arrays([*of_docs, *blobs, pa.array([size])], names=["doc_id", "held_out", "lengths", "numbers", "tokens"])
                    found, start, size = [], end, 0

    kind = rows.schema["doc_id"].dataType.simpleString()
    chunks = rows.select("doc_id", "text", "held_out").mapInArrow(number, f"doc_id array<{kind}>, held_out array<boolean>, lengths binary, numbers binary, tokens long")
    return kept(chunks.withColumn("chunk", F.monotonically_increasing_id()), "katz-texts")


class Chunk:
    """The tokens of a chunk, its distinct words and pairs, and what stands before tokens."""

    def __init__(self, row: pa.Table | pa.RecordBatch, parts: int):
        self.id, self.parts = row["chunk"][0].as_py(), parts
        self.docs, self.held_out = row["doc_id"][0].values, row["held_out"][0].values
        self.lengths = unpacked(row["lengths"][0].as_py(), np.int64)
        self.second = unpacked(row["numbers"][0].as_py(), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.before = np.roll(self.second, 1)
        self.before[self.starts] = BEGIN
        self.trains = np.repeat(~self.held_out.fill_null(True).to_numpy(zero_copy_only=False), self.lengths).astype(float)
        words, self.word = np.unique(self.second, return_inverse=True)
        pairs, self.pair = np.unique(pair_keys(self.before, self.second), return_inverse=True)
        self.keys, self.pair = np.concatenate([words, pairs]), self.pair + len(words)
        self.befores, self.before_at = np.unique(self.before, return_inverse=True)

    def _dealt(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(self.parts)
        return np.argsort(part.astype(np.int32), kind="stable"), np.bincount(part.astype(np.int64), minlength=self.parts)

    def ask(self, keys: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
        """What this chunk adds to the totals of its keys, a row for each task that adds them up."""
        order, sizes = self._dealt(keys)
        rows, end = [], 0
        for part in np.flatnonzero(sizes).tolist():
            at = order[end : end + sizes[part]]
            end += sizes[part]
            rows.append((self.id, part, packed(np.diff(keys[at], prepend=0)), packed(np.concatenate([s[at] for s in sums]))))
        chunk, part, found, added = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk, pa.int64()), pa.array(part, pa.int32()), pa.array(found, pa.binary()), pa.array(added, pa.binary())],
            names=["chunk", "part", "keys", "sums"],
        )

    def answers(self, keys: np.ndarray, totals: pa.Table) -> np.ndarray:
        """The totals of ``keys``, a row for each sum."""
        order, _ = self._dealt(keys)
        found = [unpacked(s.as_py()) for s in totals.sort_by("part")["sums"]]
        width = sum(map(len, found)) // len(keys)
        result = np.empty((width, len(keys)))
        result[:, order] = np.concatenate([f.reshape(width, -1) for f in found], axis=1)
        return result


def backoffs(totals: list[np.ndarray]) -> list[np.ndarray]:
    """What stands before tokens: what its pairs' counts are parts of, and its log10 backoff weight.

    The totals are of the pairs that begin with it: their counts, what these keep, and the
    probabilities of their second tokens alone.
    """
    n, keep, likely = totals
    # Pairs never take everything after a word: one more is counted there for the backoff,
    # unless every word has been seen after it.
    every = 1 - likely < 1e-9
    alike = np.where(every, keep, n + 1)
    return [alike, np.log10(np.where(every, 1, 1 - keep / alike) / np.where(every, 1, 1 - likely))]


def totals_of(asked: DataFrame, name: str, answer: Callable[[list[np.ndarray]], list[np.ndarray]] = list) -> DataFrame:
    """Add up the sums of each key over all chunks and answer every chunk in its own order.

    ``times`` says how many pairs have a total of 0, 1, 2 and so on; the last number is of all above RARE + 1.
    """

    def add(table: pa.Table) -> pa.Table:
        keys = [unpacked(k.as_py(), np.int64).cumsum() for k in table["keys"]]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        sums = [unpacked(s.as_py()).reshape(-1, len(k)) for s, k in zip(table["sums"], keys)]
        totals = [np.bincount(at, weights=column) for column in np.concatenate(sums, axis=1)]
        answers = [np.split(values[at], ends) for values in answer(totals)]
        few = np.minimum(totals[0][found >= 1 << _SHIFT], RARE + 2).astype(np.int64)
        times = [np.bincount(few, minlength=RARE + 3).tolist(), *[[]] * (len(keys) - 1)]
        return pa.table({
            "chunk": table["chunk"], "part": table["part"],
            "sums": pa.array([packed(np.concatenate(columns)) for columns in zip(*answers)], pa.binary()), "times": pa.array(times, pa.list_(pa.int64())),
        })

    return kept(asked.groupBy("part").applyInArrow(add, _TOTALS), name)


@dataclass
class Chances:
    """What a chunk's tokens need for their log10 probabilities."""

    n: np.ndarray  # in training, by the chunk's keys
    single: np.ndarray  # by token
    alike: np.ndarray  # what counts of pairs are parts of, by the chunk's befores
    backoff: np.ndarray  # by the chunk's befores
    seen: np.ndarray  # by token: its probability if its pair was seen in training


@dataclass
class Fitted:
    """Numbered texts, and the totals of their words and pairs over the training texts."""

    numbers: WordNumbers
    of_words: Discounts
    share: np.ndarray  # that counts of pairs keep
    parts: int
    chunks: DataFrame
    counts: DataFrame
    backoffs: DataFrame

    def each_chunk(self, result: Callable[[Chunk, Chances], pa.Table], schema: str) -> DataFrame:
        of_words, share, parts = self.of_words, self.share, self.parts

        def chances(row: pa.Table, totals: pa.Table) -> pa.Table:
            chunk = Chunk(row, parts)
            n = chunk.answers(chunk.keys, totals.filter(pc.field("counts")))[0]
            alike, backoff = chunk.answers(chunk.befores, totals.filter(~pc.field("counts")))
            seen = np.log10(kept_counts(share, np.maximum(n[chunk.pair], 1)) / alike[chunk.before_at])
            return result(chunk, Chances(n, np.log10(of_words.chance(n[chunk.word])), alike, backoff, seen))

        totals = self.counts.select("chunk", "part", "sums", F.lit(True).alias("counts")).union(self.backoffs.select("chunk", "part", "sums", F.lit(False)))
        return self.chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(chances, schema)


def fit(rows: DataFrame, words: DataFrame) -> Fitted:
    """Fit a model to the rows (doc_id, text, held_out) that are not held out and their word counts (word, n)."""
    common = words.where(F.col("n") > RARE).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    numbers = WordNumbers({w: i for i, w in enumerate(common["word"].to_pylist(), BEGIN + 1)})
    of_words = Discounts.of(words)
    chunks = numbered_texts(rows, numbers)
    parts = (chunks.agg(F.sum("tokens")).first()[0] or 0) // CHUNK + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                chunk = Chunk(batch.slice(at, 1), parts)
                n = sum(np.bincount(where, chunk.trains, len(chunk.keys)) for where in (chunk.word, chunk.pair))
                yield chunk.ask(chunk.keys, n)

    counts = totals_of(chunks.mapInArrow(count, _ASKED), "katz-counts")
    times = counts.select(F.posexplode("times").alias("n", "times")).groupBy("n").agg(F.sum("times").alias("times")).collect()
    share = good_turing({r["n"]: r["times"] for r in times})

    def follow(row: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = Chunk(row, parts)
        n = chunk.answers(chunk.keys, totals)[0]
        pair_n = np.maximum(n[chunk.pair], 1)
        once = chunk.trains / pair_n  # adds up to one for each pair seen in training
        sums = (chunk.trains, once * kept_counts(share, pair_n), once * of_words.chance(n[chunk.word]))
        return pa.Table.from_batches([chunk.ask(chunk.befores, *(np.bincount(chunk.before_at, s, len(chunk.befores)) for s in sums))])

    asked = chunks.groupBy("chunk").cogroup(counts.select("chunk", "part", "sums").groupBy("chunk")).applyInArrow(follow, _ASKED)
    return Fitted(numbers, of_words, share, parts, chunks, counts, totals_of(asked, "katz-backoffs", backoffs))


@dataclass
class KatzModel:
    """What it takes to score any text: gains of the most frequent keys are here, others in a table."""

    numbers: WordNumbers
    unseen: float  # log10 probability of a word never seen
    frequent: np.ndarray  # sorted keys
    gains: np.ndarray

    def score(self, numbers: np.ndarray) -> tuple[float, np.ndarray]:
        """log10 probability of a text as if the keys also returned were never seen; each one's gain is to be added."""
        before = np.concatenate([[BEGIN], numbers[:-1]])
        keys = np.concatenate([numbers, pair_keys(before, np.full(len(before), REST)), pair_keys(before, numbers)])
        at = np.searchsorted(self.frequent, keys)
        here = np.append(self.frequent, -1)[at] == keys
        here &= at < len(self.frequent)
        return len(numbers) * self.unseen + float(self.gains[at[here]].sum()), keys[~here]


def train(texts: DataFrame, words: DataFrame) -> tuple[KatzModel, DataFrame]:
    """Fit a model that scores other texts to ``texts`` and their word counts (word, n).

    Also returns (key, n, gain) of the words and pairs that the model does not hold itself.
    """
    fitted = fit(texts.select(F.lit(0).alias("doc_id"), "text", F.lit(False).alias("held_out")), words)
    unseen = math.log10(fitted.of_words.chance(np.zeros(1))[0])

    def gains(chunk: Chunk, chances: Chances) -> pa.Table:
        gain = np.empty(len(chunk.keys))
        gain[chunk.word] = chances.single - unseen
        gain[chunk.pair] = chances.seen - chances.single - chances.backoff[chunk.before_at]
        keys = np.concatenate([chunk.keys, pair_keys(chunk.befores, np.full(len(chunk.befores), REST))])
        n = np.concatenate([chances.n, np.ceil(chances.alike)])
        return pa.table({"key": keys, "n": n.astype(np.int64), "gain": np.concatenate([gain, chances.backoff])}).filter(pa.array(n > 0))

    found = kept(fitted.each_chunk(gains, "key long, n long, gain double").dropDuplicates(["key"]), "katz-gains")
    ranked = found.orderBy(F.desc("n"), "key")
    frequent = ranked.limit(FREQUENT_PAIRS).toArrow().sort_by("key")
    model = KatzModel(fitted.numbers, unseen, frequent["key"].to_numpy(), frequent["gain"].to_numpy())
    return model, ranked.offset(FREQUENT_PAIRS)


def scored_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigrams) and score, both log10.
    """
    rows = docs.select("doc_id", text_of().alias("text"), held_out.alias("held_out"))
    words = kept(word_counts(rows.where("not held_out")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    fitted = fit(rows, words)
    release(words)
    each = math.log10(total + distinct + 1)

    def score(chunk: Chunk, chances: Chances) -> pa.Table:
        word_n = chances.n[chunk.word]
        token = np.where(chances.n[chunk.pair] > 0, chances.seen, chances.backoff[chunk.before_at] + chances.single)
        of_text = lambda values: np.add.reduceat(values, chunk.starts)
        return pa.table({
            "doc_id": chunk.docs, "held_out": chunk.held_out, "n_tokens": chunk.lengths, "n_known": of_text((word_n > 0).astype(np.int64)),
            "train_tokens": np.full(len(chunk.lengths), total, np.int64), "base_score": of_text(np.log10(word_n + 1) - each), "score": of_text(token),
        })

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return fitted.each_chunk(score, schema)
