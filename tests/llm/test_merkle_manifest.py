"""The Merkle manifest against a plain recursive tree over small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loantape.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, *_ = row
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves, fanout):
    """The root and, for each leaf, the siblings on its way there."""
    paths, below = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), fanout)
        for start in runs:
            run = range(start, min(start + fanout, len(leaves)))
            for own in run:
                for i in below[own]:
                    paths[i] += "".join(leaves[other] for other in run if other != own)
        below = [sum(below[start : start + fanout], []) for start in runs]
        leaves = [digest("".join(leaves[start : start + fanout])) for start in runs]
    return leaves[0], paths


def expected(rows, fanout):
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for v in languages]
    trees = [tree([leaf(r) for r in group], fanout) for group in groups]
    root, last = tree([subroot for subroot, _ in trees], fanout)
    return sorted(
        (str(r[0]), leaf(r), subroot, root, digest(path + end))
        for group, (subroot, paths), end in zip(groups, trees, last) for r, path in zip(group, paths)
    )


def found(docs, fanout):
    rows = merkle_manifest.manifest(docs, fanout=fanout).withColumns({
        "proof": merkle_manifest.proof_digest(F.col("path")), "folded": merkle_manifest.folded(F.col("leaf"), F.col("path")),
    }).collect()
    assert all(r.folded == r.root for r in rows)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in rows)


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    languages = ["en"] * 23 + ["é"] * 8 + [None] * 5 + ["", "z", "de", "de"]
    rows = [(i * 13 % 100, f"text {i}" * (i % 4), lang, None if i % 5 == 0 else "s", i, "x", 1) for i, lang in enumerate(languages)]
    rows += [rows[3], rows[3], (None, None, "en", "", None, None, None), (None, "long é" * 50_000, "en", "", 1, None, None)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout) == expected(rows, fanout)


def test_one_row_one_language_and_none(spark):
    row = (1, "a", "en", None, 1, "x", 1)
    assert found(spark.createDataFrame([row], SCHEMA), 2) == expected([row], 2)
    pair = [row, (2, "b", "en", None, 1, "x", 1)]
    assert found(spark.createDataFrame(pair, SCHEMA), 2) == expected(pair, 2)
    assert found(spark.createDataFrame([], SCHEMA), 2) == []


def test_a_changed_value_is_found(spark):
    rows = [(i, "text", "en", "s", 4 if i % 4 else None, "x", 1) for i in range(40)]
    received = {"n_chars": F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    checked = merkle_manifest.manifest(spark.createDataFrame(rows, SCHEMA), received)
    intact = checked.where(merkle_manifest.folded(F.col("received_leaf"), F.col("path")) == F.col("root"))
    assert {r.doc_id for r in intact.collect()} == {i for i in range(40) if i % 5 or i % 4 == 0}
