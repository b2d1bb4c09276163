"""The command line writes a report the same as the job returns it."""

import os

from conftest import data_dir
from loantape import jobs
from loantape.__main__ import main


def test_cli_writes_report(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "kpis")
    main(["delinquency_kpis", base, "--out", out])
    direct = jobs.delinquency_kpis(spark, base)
    back = spark.read.schema(direct.schema).parquet(out).select(*direct.columns)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
