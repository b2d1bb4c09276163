"""Band, bucket and rounding expressions against hand-written expectations."""

from decimal import Decimal

from pyspark.sql import functions as F

from loantape.functions import bands, measures


def _one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_score_band_edges(spark):
    scores = [None, 0, 499, 500, 549, 550, 599, 600, 649, 650, 699, 700, 850]
    got = _one(spark, "s int", [(s,) for s in scores], bands.score_band("s"))
    assert got == ["Unknown", "<500", "<500", "500-549", "500-549", "550-599", "550-599",
                   "600-649", "600-649", "650-699", "650-699", "700+", "700+"]


def test_pti_pct_and_band(spark):
    vals = [None, Decimal("0.05"), Decimal("0.1"), Decimal("0.1499"), Decimal("1"), Decimal("1.5"), Decimal("13.76"), Decimal("30")]
    df = spark.createDataFrame([(v,) for v in vals], "p decimal(10,6)").select(bands.pti_pct("p").alias("pct"))
    rows = df.select("pct", bands.pti_band("pct").alias("band")).collect()
    assert [r.band for r in rows] == ["Unknown", "<10%", "10-14.99%", "10-14.99%", "30%+", "<10%", "10-14.99%", "30%+"]
    assert rows[4].pct == Decimal("100.000000")  # exactly 1 is read as a ratio


def test_dlq_bucket_and_order(spark):
    days = [None, -1, 0, 1, 29, 30, 59, 60, 89, 90, 400]
    got = _one(spark, "d int", [(d,) for d in days], bands.dlq_bucket("d"))
    assert got == ["Unknown", "Unknown", "Current", "1-29 Days", "1-29 Days", "30-59 Days", "30-59 Days",
                   "60-89 Days", "60-89 Days", "90+ Days", "90+ Days"]
    order = _one(spark, "b string", [(b,) for b in ["Current", "90+ Days", "Unknown"]], bands.dlq_bucket_order("b"))
    assert order == [1, 5, 6]


def test_pct_rounded_is_exact_half_away_from_zero(spark):
    # 1/8 = 12.5 % exactly -> 13 at 0 places would need half away; 1/3 = 33.333..%
    rows = [(Decimal("1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("3.00")), (Decimal("-1.00"), Decimal("8.00")),
            (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    got = _one(spark, "a decimal(28,2), b decimal(28,2)", rows, measures.pct_rounded("a", "b", 0))
    assert got == [13.0, 33.0, -13.0, None, None]
    got4 = _one(spark, "a decimal(28,2), b decimal(28,2)", rows[:2], measures.pct_rounded("a", "b", 4))
    assert got4 == [12.5, 33.3333]
    # Just below a tie, on it, and on it below zero.
    ties = [(Decimal("1.00"), Decimal("2000000.01")), (Decimal("1.00"), Decimal("2000000.00")), (Decimal("-1.00"), Decimal("2000000.00"))]
    assert _one(spark, "a decimal(28,2), b decimal(28,2)", ties, measures.pct_rounded("a", "b", 4)) == [0.0, 0.0001, -0.0001]


def test_month_boundaries(spark):
    df = spark.createDataFrame([("2024-12-31", "2025-01-01"), ("2025-01-01", "2024-12-31")], "a string, b string")
    got = [r[0] for r in df.select(measures.months_between_boundaries(F.to_date("a"), F.to_date("b"))).collect()]
    assert got == [1, -1]
