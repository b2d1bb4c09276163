"""The filter audit against plain SQL over the same rows, and its sketch against counting."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import compare
from conftest import data_dir
from loantape.llm import filter_audit, queries

SQL = os.path.join(os.path.dirname(filter_audit.__file__), "filter_audit.sql")


def by_sql(base):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        path = os.path.join(base, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    with open(SQL, encoding="utf-8") as file:
        found = con.execute(file.read())
    return [c[0] for c in found.description], found.fetchall()


def assert_equal_to_sql(spark, base):
    found = queries.audit_filters(spark, base)
    problems = compare.diff_rows(found.columns, [tuple(r) for r in found.collect()], *by_sql(base))
    assert not problems, problems


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_sql(spark, folder):
    assert_equal_to_sql(spark, data_dir(folder))


def test_small_rows(spark, scratch):
    prose = " ".join(f"w{i}" for i in range(60))
    texts = [prose, prose, prose, None, "", " \n", "A" * 60, "a |", "word " * 70, f"\t{prose}\x0b", "é" * 40_000, prose + " #"]
    rows = [(i * 7 % 40, text, None if i % 3 == 0 else "" if i % 3 == 1 else "s", "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(0, 1, 0), (7, 1, 1), (14, None, 1), (999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert_equal_to_sql(spark, scratch)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "same", "s"), (1, "same", "s"), (1, "other", "s"), (None, "same", "s"), (2, "other", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masks = filter_audit.failure_masks(docs).collect()
    copies = Counter(r.doc_id for r in masks if r["mask"] >> filter_audit.REPEATED)
    assert len(masks) == 5 and copies == {None: 1, 2: 1}
    assert filter_audit.failure_masks(docs.limit(0)).count() == 0


def test_sketch_clears_only_unique_texts(spark):
    counters = filter_audit.sketch_counters(4000)
    texts = spark.range(5000).select(F.xxhash64(F.col("id") % 4000).alias("digest"))
    sketch = spark.sparkContext.broadcast(filter_audit.repeated_counters(texts, counters))
    maybe = filter_audit.possible_repeat(F.col("digest"), sketch, counters)
    flagged = texts.groupBy("digest").count().select("count", maybe.alias("maybe")).groupBy("count", "maybe").count().collect()
    found = {(row[0], row.maybe): row[2] for row in flagged}
    assert found[2, True] == 1000 and (2, False) not in found
    assert found[1, True] < 300 < found[1, False]
