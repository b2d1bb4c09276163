"""The monthly cycle: runs repeated, split, reordered and stopped give the tables of a single run."""

import os

import pytest

from conftest import data_dir
from loantape import jobs
from loantape.__main__ import main
from loantape.sources import tables

REPORTS = ["delinquency_kpis", "pool_rollforward_reconciliation", "control_register", "top_risk_cohorts"]
BASE = data_dir("sf0.001")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(store):
    return {os.path.join(folder, f) for folder, _, files in os.walk(store) for f in files if "unindexed" not in folder}


def test_reports_from_the_stored_tape_on_the_command_line(spark, scratch):
    tape, out = os.path.join(scratch, "tape"), os.path.join(scratch, "kpis")
    main(["merge", BASE, "--out", tape])
    main(["delinquency_kpis", BASE, "--tape", tape, "--out", out])
    assert _same(tables.read_pools(spark, out), jobs.delinquency_kpis(spark, BASE))
    with pytest.raises(SystemExit):
        main(["deal_directory", BASE, "--tape", tape])
