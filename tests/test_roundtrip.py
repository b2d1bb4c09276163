"""Round trips: staged records written as XML and read back; number parsing vs Decimal."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from loantape.functions import parse


def _escape(c):
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def _py_money(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def _py_whole(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = int(d.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
    return q if -(2 ** 31) <= q < 2 ** 31 else None


numbers = st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=6, allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=30), st.sampled_from(["", " ", "\t"]))
def test_money_and_whole_match_decimal_rounding(spark, values, pad):
    texts = [f"{pad}{v}{pad}" for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", parse.money("s").alias("m"), parse.whole("s").alias("w")).orderBy("i").collect()
    for t, r in zip(texts, rows):
        assert r.m == _py_money(t), t
        assert r.w == _py_whole(t), t
