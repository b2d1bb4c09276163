"""Every report with reference SQL equals it, on a scale folder and on the odd tables.

The reference is DuckDB over the same Parquet tables; rows are compared
ignoring order, decimals exactly (as numbers) and doubles to 1e-9 relative.
The curated records and the tape of each folder are built once and cached for
these comparisons (the reports' own plans still run in full on top of them).
"""

import pytest

import compare
from conftest import data_dir
from loantape import jobs
from loantape.plans import oracles

NAMES = oracles.reference_names()


@pytest.fixture(scope="module")
def cached_inputs(spark):
    cache = {}
    real_curated, real_tape = jobs.curated_records, jobs.tape

    def curated(s, base):
        key = ("curated", base)
        if key not in cache:
            cache[key] = real_curated(s, base).cache()
        return cache[key]

    def tape(s, base):
        key = ("tape", base)
        if key not in cache:
            cache[key] = real_tape(s, base).cache()
        return cache[key]

    jobs.curated_records, jobs.tape = curated, tape
    yield
    jobs.curated_records, jobs.tape = real_curated, real_tape
    for df in cache.values():
        df.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, cached_inputs, name, folder):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = compare.duckdb_rows(base, oracles.reference_sql(name))
    problems = compare.diff_rows(df.columns, rows, ref_cols, ref_rows)
    assert not problems, "\n".join(problems)
