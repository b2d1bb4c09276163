"""Corpus operators against brute force on small tables with nulls, repeats, ties and long texts."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from loantape.llm import exact_dedup, katz_model, lsh_forest, piece_tokenizer, recompression, sequence_packing, source_mixing, token_archive
from loantape.llm import token_rollup, toxicity_grammar, winnowing
from loantape.llm.piece_tokenizer import PieceTokenizer
from loantape.sources import storage

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, size long, draw string"


def _texts():
    """Invented texts: unrelated ones, exact and near copies, a shared passage, odd rows."""
    pick = random.Random(5)
    prose = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    passage, family = prose(70), prose(120)
    texts = [" ".join(prose(90)) for _ in range(12)]
    texts += [" ".join(prose(20) + passage + prose(20)) for _ in range(4)]
    for at in range(6):
        near = list(family)
        near[at * 7] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0], texts[0], texts[3], None, None, "", "  \n ", "one", "one", "Two  words", "two words", "x " * 3000, "é ß " * 9]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 + 1, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "d") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_caps(docs, empty):
    plan = source_mixing.mixing_plan(docs).toPandas()
    plan["taken"] = plan.repeats * plan["size"] + plan.part
    assert (plan.taken <= 2 * plan["size"]).all()
    for _, group in plan.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 1
    assert abs(plan.groupby("source", dropna=False).target.first().sum() - 1.5 * plan["size"].sum()) < 1
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixing_plan(empty).count() == 0


def test_exact_groups(docs, rows, empty):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(docs).collect()}
    for i, text, *_ in rows:
        same = [j for j, other, *_ in rows if (other or "") == (text or "")]
        assert found[i] == (max(same), len(same))
    assert exact_dedup.without_copies(docs).count() == len({t or "" for _, t, *_ in rows})
    assert exact_dedup.exact_groups(empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 20_000])
def test_filters_hold_their_keys(n):
    draw = np.random.default_rng(n)
    keys, others = draw.integers(0, 2**63, n), draw.integers(0, 2**63, 50_000)
    built = exact_dedup.build_filter(keys)
    assert exact_dedup.maybe_holds(built, keys).all()
    assert exact_dedup.maybe_holds(built, others).mean() < 0.01


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_components(docs, rows, words):
    sets = {}
    for i, text, *_ in rows:
        found = (text or "").lower().split()
        size = min(words, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in lsh_forest.near_duplicates(docs, words).collect()}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}


def test_copies_alike_only_to_their_original(spark, monkeypatch):
    # Made-up texts: each copy changes eight words of one original, so two copies are less than 0.8 alike.
    pick = random.Random(7)
    original = [f"w{n}" for n in range(200)]
    texts = [" ".join(original)]
    for copy in range(150):
        edited = list(original)
        for at in pick.sample(range(1, 199, 2), 8):
            edited[at] = f"c{copy}-{at}"
        texts.append(" ".join(edited))
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(lsh_forest, "BLOCK", 20, raising=False)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        found = {r.component_id for r in lsh_forest.near_duplicates(docs, words=2).collect()}
        monkeypatch.setattr(lsh_forest, "BLOCK", 1000)  # whole regions, over many batches
        assert found == {r.component_id for r in lsh_forest.near_duplicates(docs, words=2).collect()} == {850}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_repeated_passages(docs, rows, empty):
    seen, window = set(), 50
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in recompression.repeated_passages_removed(docs).collect()}
    for i, text, *_ in rows:
        words = (text or "").split()
        grams = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, g in enumerate(grams) if g in seen for j in range(window)}
        left = [w for k, w in enumerate(words) if k not in gone]
        assert got[i] == (len(words), len(gone), hashlib.sha256(" ".join(left).encode()).hexdigest())
        seen.update(grams)
    assert recompression.repeated_passages_removed(empty).count() == 0


def test_fingerprints(docs, rows, empty):
    found = {r.doc_id: r for r in winnowing.compared_with_edits(docs).collect()}
    ordered = sorted(rows, reverse=True, key=lambda r: r[0])
    for at, (i, text, *_) in enumerate(ordered):
        text, following = text or "", ordered[(at + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        places = [f.position for f in found[i].fingerprint]
        grams = len(text.split()) - winnowing.GRAM + 1
        assert places == sorted(places)
        if grams >= winnowing.WINDOW:  # no window without a chosen gram
            assert max(b - a for a, b in zip([-1, *places], [*places, grams])) <= winnowing.WINDOW
    assert winnowing.compared_with_edits(empty).count() == 0


def test_rightmost_of_equal_hashes(spark):
    df = winnowing.with_fingerprint(spark.createDataFrame([("a " * 20,)], "text string"), "text", "f")
    assert [f.position for f in df.first().f] == list(range(winnowing.WINDOW - 1, 17))


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 300_000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(1).geometric(0.02, n), 900).astype(np.uint32)
    frequencies = token_archive.scaled(np.bincount(ids, minlength=3))
    block, table = token_archive.encode_block(ids, frequencies), token_archive.DecodingTable(frequencies)
    assert (token_archive.decode_block(n, *block, table) == ids).all()
    if n > 2**18:
        assert (token_archive.decode_block(n, *block, table, checkpoint=1) == ids[2**18 :]).all()


@needs_tokenizers
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_whole_text_encoding(spark, docs, rows, scratch, file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 300)  # several blocks in each part

    path = os.path.join(TOKENIZERS, file)
    whole = Tokenizer.from_file(path)
    texts = [t or "" for _, t, *_ in rows] + ["a  b ", " \n\n x", "it's  's", "ΑΣ Σ İ", "x İ. aİ!? İ", "a　 b", "e ́x"]
    texts += ["end <|endoftext|> go", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> x"]  # made up: marks inside texts
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert PieceTokenizer(path).encode(texts) == want
    token_archive.write_archive(docs, scratch + "/archive", path, end_id=2)
    start = 0
    for r, ids in zip(token_archive.read_archive(spark, scratch + "/archive").orderBy("doc_id").collect(), want):
        ids += (2).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    packed = sequence_packing.packed_sequences(docs, path).orderBy("doc_id", "start").toPandas()
    assert packed.sequence_id.is_unique and set(packed.length) <= {1 << b for b in range(11)}
    assert b"".join(packed.tokens) == b"".join(ids + bytes(4) for ids in want[: len(rows)])


@needs_tokenizers
def test_equal_pieces_are_tokenized_once(monkeypatch):
    """Also across texts, in any case and around line breaks, and when the memory for pieces is full."""
    monkeypatch.setattr(piece_tokenizer, "REMEMBERED_PIECES", 0)
    tokenized = []

    class Counting(PieceTokenizer):
        def __missing__(self, piece):
            tokenized.append(piece)
            return super().__missing__(piece)

    tokenizer = Counting(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    one, many = tokenizer.encode(["loan", " ".join(["loan Loan\nloan"] * 50)])
    assert many == one * 150
    assert tokenized == ["loan"]


def test_rollup_batches_count_once(spark, scratch):
    counts = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "de", "v1", 2)], "source string, lang string, tokenizer_version string, tokens long")
    for _ in range(2):  # a retried batch
        token_rollup.commit(token_rollup.inserted(counts), scratch + "/t", "1")
    token_rollup.commit(token_rollup.revised(counts.where("tokens = 5"), counts.where("tokens = 5").selectExpr("source", "lang", "'v2' tokenizer_version", "6L tokens")), scratch + "/t", "2")
    token_rollup.commit(token_rollup.deleted(counts.where("source is null")), scratch + "/t", "3")
    got = {(r.source, r.tokenizer_version, r.documents, r.tokens) for r in token_rollup.totals(spark, scratch + "/t").collect()}
    assert got == {("a", "v1", 1, 7), ("a", "v2", 1, 6)}


@pytest.mark.parametrize("frequent", [50_000, 1])
def test_language_model_adds_up_to_one(docs, monkeypatch, frequent):
    monkeypatch.setattr(katz_model, "FREQUENT_WORDS", frequent)
    texts = docs.selectExpr("coalesce(text, '') text")
    words = katz_model.word_counts(texts)
    model, others = katz_model.train(texts, words)
    gains = {r.key: r.gain for r in others.collect()}
    counts, discounts = words.toPandas(), katz_model.Discounts.of(words)
    new = model.numbers[b"never seen"]
    numbers = [*katz_model.numbers_of(model.numbers, [bytes(w) for w in counts.word]).tolist(), new]
    kept = [n * (discounts.share[n] if n <= katz_model.RARE else 1) for n in counts.n] + [discounts.freed + 1]
    single = dict(zip(numbers, np.log10(np.array(kept) / (discounts.total + 1))))
    assert abs(sum(10**p for p in single.values()) - 1) < 1e-9

    def score(*found):
        shorter, keys = model.score(np.array(found))
        return shorter + sum(gains.get(key, 0) for key in keys.tolist())

    # With a new word at the end, scores differ by single probabilities and backoff weights.
    backoff = {w: score(new, w, new) - score(new, new) - single[w] for w in numbers}
    assert abs(sum(10 ** (score(w, new) - backoff[w] - single[new]) for w in numbers) - 1) < 1e-9
    for before in numbers:
        start = score(before, new) - backoff[before]
        assert abs(sum(10 ** (score(before, w, new) - start - backoff[w]) for w in numbers) - 1) < 1e-9


def test_scores_do_not_depend_on_what_travels_to_the_tasks(docs, rows, empty, monkeypatch):
    held_out = F.col("doc_id") % 4 == 0
    twice = docs.union(docs)  # repeated rows
    before = {r.doc_id: r for r in katz_model.scored_documents(twice, held_out).collect()}
    monkeypatch.setattr(katz_model, "FREQUENT_PAIRS", 3)
    monkeypatch.setattr(katz_model, "FREQUENT_WORDS", 30)
    after = katz_model.scored_documents(twice, held_out).collect()
    words = {i: [*(t or "").encode().lower().split(), b"end"] for i, t, *_ in rows}
    counts = Counter(w for i, found in words.items() if i % 4 for w in found * 2)
    n = sum(counts.values())
    assert len(after) == 2 * len(rows)
    for r in after:
        found = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(w in counts for w in found), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in found))
        assert r.score == pytest.approx(before[r.doc_id].score) and r.score < 0
    assert katz_model.scored_documents(empty, held_out).count() == 0


def test_language_model_stores_little_per_word(spark):
    """Nearly all pairs of these made-up texts occur once, so tables with a row per pair would be larger than the texts."""
    pick = random.Random(6)
    rows = [(i, " ".join(f"word{pick.randrange(3000)}" for _ in range(400))) for i in range(400)]
    stored = lambda: sum(f.stat().st_size for f in Path(storage.checkpoint_root(spark)).rglob("*.parquet"))
    before = stored()
    scores = katz_model.scored_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
    assert scores.count() == len(rows)
    assert 2 * (stored() - before) < sum(len(text) for _, text in rows)


def test_toxicity_grammar_reads_clauses():
    classes = toxicity_grammar.WordClasses({"idiot$": 4.0, "clow*": 3.0})
    weight = lambda text: toxicity_grammar.clause_weights(classes, text)[0]
    assert weight("a quiet day") == 0
    assert weight("You idiot!") > weight("an idiot.") > weight("He said: nothing. He said an idiot.") > 0
    assert weight("not an idiot") < weight("an idiot")
    assert weight("clowns, all") == 3.0
    assert weight("I will hurt you") > 0 and weight("that will hurt. You know") == 0


def test_toxicity_is_learned(spark):
    # Made-up rows: one invented insult marks the toxic half.
    pick = random.Random(2)
    rows = [(i, " ".join([f"w{pick.randrange(50)}" for _ in range(30)] + ["grobnik"] * (i % 2 * 3)), i % 2) for i in range(80)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_grammar.toxicity_scores(docs, toxicity_grammar.learn(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows) and scores[99] < 0.5


def test_insults_do_not_depend_on_partitions(spark):
    # Made-up rows: one invented insult marks the toxic texts; all other words are ordinary.
    pick = random.Random(3)
    rows = [(i, " ".join([f"w{pick.randrange(90)}" for _ in range(30)] + ["grobnik"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # each stored file is a task of its own
    try:
        few, many = (toxicity_grammar.learn(docs.repartition(n), labels).insults for n in (1, 200))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert few == many and set(few) == {"grobnik$", "grob*", "grobn*", "grobni*"}


def test_stages_judge_rows_with_repeated_or_no_ids(spark):
    # Made-up rows: one invented insult marks the toxic texts.
    pick = random.Random(4)
    prose = lambda: " ".join(f"w{pick.randrange(900)}" for _ in range(60))
    same, near, other = prose(), prose(), prose()
    rows = [(5, same), (5, same), (None, same), (7, near), (7, near + " more"), (None, near + " end"), (None, other), (None, other), (7, other + " " + prose())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    texts = {text for _, text in rows}
    assert found(exact_dedup.without_copies(docs)) == sorted((max(i or 0 for i, t in rows if t == text), text) for text in texts)
    groups = exact_dedup.exact_groups(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in groups) == [(0, 1), (0, 2), (0, 2), *[(5, 3)] * 3, *[(7, 1)] * 3]
    left = found(lsh_forest.without_near_copies(docs))
    assert [i for i, _ in left] == [0, 5, 7, 7] and {(0, other), (5, same), rows[-1]} < set(left)

    learned = [(i, prose() + " grobnik" * (i % 2 * 3)) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in learned], "doc_id long, toxic int")
    docs = spark.createDataFrame([*learned, (None, same + " grobnik grobnik grobnik"), (None, same)], "doc_id long, text string")
    assert found(toxicity_grammar.without_toxic(docs, labels)) == sorted([(0, same), *learned[::2]])


def test_stages_keep_columns_of_any_name(spark):
    rows = [(1, "one two three", "mine", 7), (2, "one two three", "mine", 8), (3, "four five six", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, row int")
    for stage, left in ((exact_dedup.without_copies, rows[1:]), (lsh_forest.without_near_copies, rows[::2])):
        assert sorted(map(tuple, stage(docs).collect())) == left
    one_source = docs.withColumn("source", F.lit("s"))
    mixed = source_mixing.mixed_documents(one_source, total_share=2.0)
    assert mixed.columns == one_source.columns and sorted(tuple(r)[:4] for r in mixed.collect()) == sorted(rows * 2)


def test_mix_without_unique_ids_meets_its_target(spark):
    text = lambda n: " ".join(f"w{n}-{i}" for i in range(20))
    rows = [(None if i % 2 else 5, text(i % 150), "ab"[i % 3 == 0]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = sum(len(r.text.split()) for r in source_mixing.mixed_documents(docs).collect())
    assert abs(words - 1.5 * 300 * 20) <= 2 * 20
    again = source_mixing.mixed_documents(docs.repartition(7))
    assert abs(again.count() - words // 20) <= 1


def test_a_zero_byte_is_a_word_like_any_other(spark):
    """The text's end is a token of its own: a made-up text of the byte 0 does not count as one."""
    docs = spark.createDataFrame([(1, "a \0"), (2, "a")], "doc_id long, text string")
    scores = {r.doc_id: r for r in katz_model.scored_documents(docs, F.lit(False)).collect()}
    tokens, distinct = 5, 3  # a twice, the byte once, the end twice
    expected = sum(math.log10((count + 1) / (tokens + distinct + 1)) for count in (2, 1, 2))
    assert scores[1].base_score == pytest.approx(expected)
