"""Ratios, percentages and aggregate building blocks.

Two flavours of percentage are needed:

* ``pct`` — an unrounded double, NULL when the denominator is 0 or NULL;
* ``pct_rounded`` / ``ratio_rounded`` — the exact decimal quotient rounded half
  away from zero.  The last digit comes from the remainder of a whole division, so
  a quotient just below a tie is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape.functions.bands import is_delinquent


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _narrow(c, scale: int) -> Column:
    return _col(c).cast(f"decimal({20 + scale},{scale})")


def _rounded(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero, decided by the remainder of an exact whole division."""
    size = F.abs(den)
    units = F.abs(num) * F.lit(10**digits)
    rest = units % F.when(size > 0, size)
    whole = ((units - rest) / F.when(size > 0, size)).cast("decimal(38,0)")
    up = F.when(rest * 2 >= size, 1).otherwise(0)
    sign = F.when((num < 0) != (den < 0), -1.0).otherwise(1.0)
    value = (whole + up).cast("double") / F.lit(float(10**digits))
    return F.when(value == 0, 0.0).otherwise(sign * value)


def ratio_rounded(num, den, digits: int, num_scale: int = 2, den_scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``digits``, as double; NULL when den is 0 or NULL."""
    return _rounded(_narrow(num, num_scale), _narrow(den, den_scale), digits)


def pct_rounded(num, den, digits: int, num_scale: int = 2, den_scale: int = 2) -> Column:
    """100 * num / den rounded half away from zero to ``digits``, as double; NULL when den is 0 or NULL."""
    return _rounded(_narrow(num, num_scale) * F.lit(100), _narrow(den, den_scale), digits)


def ratio(num, den) -> Column:
    """Unrounded double num / den; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """Unrounded double 100 * num / den; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def sum_if(pred: Column, value) -> Column:
    """SUM of value over rows where pred holds; 0 (not NULL) when none do, NULL-safe."""
    return F.sum(F.when(pred, _col(value)).otherwise(F.lit(0)))


def count_if(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint")


def dlq_balance(n: int, balance="current_balance", days="current_delinquency_days") -> Column:
    """Balance of loans n+ days past due (cumulative, not disjoint), 0 when none."""
    return F.coalesce(
        F.sum(F.when(is_delinquent(n, days), _col(balance))),
        F.lit(0).cast("decimal(28,2)"),
    )


def weight_where_present(value, weight="current_balance") -> Column:
    """Σ weight over rows whose value is not NULL (denominator of a weighted mean)."""
    return F.sum(F.when(_col(value).isNotNull(), _col(weight)))


def month_index(d) -> Column:
    """year*12 + month, so month differences ignore the day of month."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c)


def months_between_boundaries(start, end) -> Column:
    """Calendar-month boundaries crossed from start to end (may be negative)."""
    return (month_index(end) - month_index(start)).cast("int")
