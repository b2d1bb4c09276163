"""Toxicity by a weighted finite-state pattern grammar.

Four small transducers read a clause word by word: negation, reported speech and a target
each open a state for some words; an insult or a threat then emits its weight, scaled by
the states open at that point.  A document is scored on what its matched clauses emit.

The closed classes below are fixed; the insult lexicon (words and word stems with weights)
and the final calibration are learned from labelled documents.  The learning sample is
bounded by ``max_examples``; every document is scored over its whole text.

Defined cases: NULL and empty texts get the score of a document without matches; repeated
rows get equal scores; without labelled toxic documents the lexicon is empty and every
score is 0.5 or less; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantape.llm.tables import kept, text_of

NEGATIONS = "not never no none isn't aren't don't doesn't nicht kein keine keiner nie ne pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called calls wrote quote quoted claims claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
TARGETS = "you your you're u he she they them him her du dich ihr euch sie tu toi vous ils elle tú usted ellos ella".split()
THREATS = "kill hurt destroy shoot stab burn attack töten umbringen verletzen tuer frapper détruire matar golpear destruir".split()

# Each transducer: how many further words its state stays open (a clause end closes all), and
# what it does to the weight emitted by an insult or a threat meanwhile.
OPEN_WORDS = {"negation": 3, "report": 12, "target": 4}
FACTORS = {"negation": 0.3, "report": 0.5, "target": 1.3}
THREAT_WEIGHT = 3.0  # only with a target

STEM_LENGTHS = range(4, 9)
MIN_EXAMPLES = 5  # toxic documents that a lexicon entry occurs in
MIN_LOG_ODDS = 2.3
REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 500
_EDGES = re.compile(r"^\W+|\W+$")
_CLAUSE_ENDS = tuple(".!?;:")


def entries_of(word: str) -> list[str]:
    """The lexicon entries a word can match: itself, then its stems, longest first."""
    return [word + "$"] + [word[:n] + "*" for n in reversed(STEM_LENGTHS) if n < len(word)]


class WordClasses(dict):
    """Word form as written (lower case, with punctuation) -> (class, weight, ends clause), or None."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults
        self.closed = {w: c for c, ws in (("negation", NEGATIONS), ("report", REPORTS), ("target", TARGETS), ("threat", THREATS)) for w in ws}

    def __missing__(self, form: str):
        word, ends = _EDGES.sub("", form), form.endswith(_CLAUSE_ENDS)
        weight = next((self.insults[e] for e in entries_of(word) if e in self.insults), 0.0)
        kind = "insult" if weight else self.closed.get(word)
        found = (kind, weight, ends) if kind or ends else None
        if len(self) < REMEMBERED_WORDS:
            self[form] = found
        return found


def clause_weights(classes: WordClasses, text: str) -> tuple[float, int, int]:
    """What the grammar emits for a text: summed weight, number of matches, number of words."""
    forms = text.lower().split()
    read = list(map(classes.__getitem__, forms))
    if not any(r is not None and r[0] in ("insult", "threat") for r in read):
        return 0.0, 0, len(forms)
    total, matches = 0.0, 0
    open_until = dict.fromkeys(OPEN_WORDS, -1)
    threat_at = -1  # a threat waits for its target
    for at, entry in enumerate(read):
        if entry is None:
            continue
        kind, weight, ends = entry
        if kind in open_until:
            open_until[kind] = at + OPEN_WORDS[kind]
        emitted = weight if kind == "insult" else 0.0
        if kind == "threat":
            threat_at = at + OPEN_WORDS["target"]
        if threat_at >= at and open_until["target"] >= at:
            emitted, threat_at = emitted + THREAT_WEIGHT, -1
        if emitted:
            for state, until in open_until.items():
                emitted *= FACTORS[state] if until >= at else 1.0
            total, matches = total + emitted, matches + 1
        if ends:
            open_until, threat_at = dict.fromkeys(OPEN_WORDS, -1), -1
    return total, matches, len(forms)


@dataclass
class ToxicityModel:
    insults: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)


def features(total: float, matches: int, words: int) -> list[float]:
    return [1.0, math.log1p(total), min(matches, 3), 100.0 * matches / (words + 50)]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000) -> ToxicityModel:
    """Learn lexicon and calibration from at most ``max_examples`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1).  The sample is the first rows by a hash of doc_id.
    """
    chosen = (
        labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("is_toxic"))
        .groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_of().alias("text"))
    # At most max_examples small rows, so the broadcast is bounded.
    sample = kept(texts.join(F.broadcast(chosen), "doc_id").select("text", "is_toxic"), "toxicity-sample")
    sizes = {r["is_toxic"]: r["count"] for r in sample.groupBy("is_toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()

    def documents_with(known: Broadcast | None = None):
        """Rows (text) -> entries, or those of them that are ``known``, and how many texts have them."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    words = {_EDGES.sub("", form) for form in set(text.lower().split())}
                    found = {e for word in words if word for e in entries_of(word)}
                    seen.update(found if known is None else found & known.value)
            entries = list(seen)
            for at in range(0, len(entries), 50_000):
                some = entries[at : at + 50_000]
                yield pa.RecordBatch.from_pydict({"entry": some, "n": [seen[e] for e in some]})

        return run

    def counted(toxic: int, name: str, known: Broadcast | None = None) -> DataFrame:
        texts = sample.where(F.col("is_toxic") == toxic).select("text")
        return texts.mapInArrow(documents_with(known), "entry string, n long").groupBy("entry").agg(F.sum("n").alias(name))

    # Only entries of enough toxic documents can be chosen, so only these are counted in all clean ones.
    often = kept(counted(1, "t").where(F.col("t") >= MIN_EXAMPLES), "toxic-entries")
    known = docs.sparkSession.sparkContext.broadcast(frozenset(often.select("entry").toArrow()["entry"].to_pylist()))
    counts = often.join(counted(0, "c", known), "entry", "left").fillna(0, ["c"])
    log_odds = F.log((F.col("t") + 0.5) / (sizes[1] + 1)) - F.log((F.col("c") + 0.5) / (sizes[0] + 1))
    found = (
        counts.withColumn("log_odds", log_odds).where(F.col("log_odds") >= MIN_LOG_ODDS)
        .orderBy(F.desc(F.col("log_odds") * F.sqrt("t")), "entry").collect()
    )
    insults = {r["entry"]: float(r["log_odds"]) for r in found}
    measured = sample.select("is_toxic", "text").mapInArrow(_measure(insults), "is_toxic int, total double, matches long, words long").collect()
    x = np.array([features(r["total"], r["matches"], r["words"]) for r in measured])
    return ToxicityModel(insults, tuple(_logistic(x, np.array([r["is_toxic"] for r in measured], float))))


def _measure(insults: dict[str, float]):
    """Rows (anything, text), or whole rows with a text among their values -> the same first column and the text's clause weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(insults)
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            texts = batch.column(1) if batch.num_columns > 1 else batch.column(0).field("text")
            found = [clause_weights(classes, text or "") for text in texts.to_pylist()]
            total, matches, words = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.float64()), pa.array(matches, pa.int64()), pa.array(words, pa.int64())],
                names=[batch.schema.names[0], "total", "matches", "words"],
            )

    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    return _scored(docs.select("doc_id", text_of().alias("text")), model)


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    schema = StructType([rows.schema["doc_id"]]).add("total", "double").add("matches", "long").add("words", "long")
    measured = rows.mapInArrow(_measure(model.insults), schema)
    a, b, c, d = model.weights
    z = (
        F.lit(float(a)) + F.log1p("total") * float(b) + F.least("matches", F.lit(3)) * float(c)
        + F.col("matches") * 100.0 / (F.col("words") + 50) * float(d)
    )
    return measured.select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    # Whole rows take the place of the id, so each is judged by its own text, whatever its doc_id,
    # and is sent to the workers once.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"))
    return _scored(rows, learn(docs, labels)).where(F.col("score") < threshold).select("doc_id.*")
