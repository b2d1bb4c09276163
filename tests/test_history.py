"""The stored version history: late arrivals, any load order, the tape as known on a past date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loantape import jobs
from loantape.operators.history import as_known_on, merge_versions, version_history
from loantape.operators.upsert import latest_versions
from loantape.sources import tables

SCHEMA = ("deal_id string, reporting_period date, asset_id string, current_balance int, "
          "filing_id bigint, record_no bigint, received_at timestamp")
JANUARY = dt.date(2024, 1, 31)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _day(n):
    return dt.datetime(2024, 2, n)


def _validity(history):
    return {(r.filing_id, r.record_no): (r.version_no, r.valid_to and r.valid_to.day) for r in history.collect()}


def test_late_versions_close_earlier_ones_in_place(spark, scratch):
    path = os.path.join(scratch, "history")
    load = lambda *rows: merge_versions(spark, spark.createDataFrame(rows, SCHEMA), path).count()
    first = ("d", JANUARY, "007", 100, 1, 1, _day(5))
    load(first, first, ("d", JANUARY, None, 1, 1, 2, _day(5)), ("d", JANUARY, None, 1, 1, 3, _day(5)), ("e", JANUARY, "007", 7, 2, 1, _day(6)))
    assert _validity(tables.read_pools(spark, path)) == {(1, 1): (1, None), (1, 2): (1, None), (1, 3): (1, None), (2, 1): (1, None)}
    other_pool = os.path.join(path, "deal_id=e", "reporting_period=2024-01-31")
    untouched = os.listdir(other_pool)
    assert load(("d", JANUARY, "007", 90, 4, 1, _day(20))) == 1
    load(("d", JANUARY, "007", 95, 3, 1, _day(9)))  # filed between the two others, loaded last
    assert _validity(tables.read_pools(spark, path)) == {
        (1, 1): (1, 9), (3, 1): (2, 20), (4, 1): (3, None), (1, 2): (1, None), (1, 3): (1, None), (2, 1): (1, None),
    }
    assert os.listdir(other_pool) == untouched
    known = as_known_on(tables.read_pools(spark, path), F.lit(_day(9)))
    assert sorted((r.deal_id, r.asset_id or "", r.current_balance) for r in known.collect()) == [("d", "", 1), ("d", "", 1), ("d", "007", 95), ("e", "007", 7)]


@pytest.fixture(scope="module")
def curated(spark):
    return jobs.curated_records(spark, data_dir("odd")).cache()


def test_any_load_order_gives_one_history(spark, scratch, curated):
    path = os.path.join(scratch, "history")
    for part in curated.randomSplit([0.5, 0.3, 0.2], seed=4)[::-1]:
        merge_versions(spark, part, path)
    assert _same(tables.read_pools(spark, path), version_history(curated))


def test_every_past_date_equals_a_rebuild(spark, curated):
    history = version_history(curated).cache()
    assert _same(history.where("valid_to is null").drop("version_no", "valid_to"), latest_versions(curated))
    first, last = curated.agg(F.min("received_at"), F.max("received_at")).first()
    for share in (0, 0.3, 0.8):
        time = F.lit(first + (last - first) * share)
        assert _same(as_known_on(history, time), latest_versions(curated.where(F.col("received_at") <= time)))


def test_history_moves_and_sorts_records_once(spark):
    curated = jobs.curated_records(spark, data_dir("sf0.001"))
    history = version_history(curated)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1
    assert history.columns == [*curated.columns, "version_no", "valid_to"]
