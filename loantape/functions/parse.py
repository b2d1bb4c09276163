"""Text-to-type conversions used by curation.

Staged records hold every field as the raw text of the filing. These helpers
turn that text into typed values without ever raising: anything that does not
fit the expected shape becomes NULL, so one bad value never fails a job.
All of them are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATIO = "decimal(10,6)"

# Text values accepted as booleans (compared after lower-casing, never trimmed).
TRUE_TEXTS = ["true", "t", "yes", "y", "1"]
FALSE_TEXTS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def decimal_of(c, decimal_type: str) -> Column:
    """Number text (blanks around it, sign, exponent allowed) -> rounded decimal.

    Rounds half away from zero to the type's scale; non-numbers and overflow give NULL.
    """
    return _col(c).try_cast(decimal_type)


def money(c) -> Column:
    """Amount text -> decimal(18,2)."""
    return decimal_of(c, MONEY)


def ratio(c) -> Column:
    """Ratio text (e.g. 0.2256) -> decimal(10,6); values are never rescaled."""
    return decimal_of(c, RATIO)


def whole(c) -> Column:
    """Integer text that may carry decimals or an exponent -> int, half away from zero.

    The text is read as a wide decimal first so ``2021.0``, ``1e2`` and ``-2.5`` all
    round the way a person would, then narrowed to int (overflow gives NULL).
    """
    wide = _col(c).try_cast("decimal(38,18)")
    return F.round(wide, 0).try_cast("int")


def any_case(words: list[str]) -> list[str]:
    """Every upper/lower-case spelling of the words ('yes' -> 'yes', 'yeS', ..., 'YES')."""
    return sorted({"".join(chars) for w in words for chars in product(*[(ch.lower(), ch.upper()) for ch in w])})


def flag(c) -> Column:
    """Boolean text: true/t/yes/y/1 or false/f/no/n/0 in any case, no padding.

    Matched against every case spelling of the accepted words (a hash-set
    lookup), which avoids lower-casing each value.
    """
    s = _col(c)
    return F.when(s.isin(any_case(TRUE_TEXTS)), F.lit(True)).when(s.isin(any_case(FALSE_TEXTS)), F.lit(False))


def month_year_date(c) -> Column:
    """``M/YYYY`` or ``MM/YYYY`` -> first day of that month; anything else NULL.

    Built from integer parts rather than a date formatter: the shape is checked
    by a regex, the month range explicitly, so no parse ever fails.
    """
    s = _col(c)
    parts = F.split(s, "/")
    month = F.try_element_at(parts, F.lit(1)).try_cast("int")
    year = F.try_element_at(parts, F.lit(2)).try_cast("int")
    ok = s.rlike(r"^[0-9]{1,2}/[0-9]{4}$") & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def us_date(c) -> Column:
    """``M-D-YYYY`` or ``MM-DD-YYYY`` -> date; impossible dates (02-30) give NULL."""
    s = _col(c)
    parts = F.split(s, "-")
    month, day, year = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    shape = s.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$") & month.between(1, 12)
    month_start = F.when(shape, F.make_date(year, month, F.lit(1)))
    ok = shape & (day >= 1) & (day <= F.dayofmonth(F.last_day(month_start)))
    return F.when(ok, F.make_date(year, month, day))


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` period text -> date."""
    return F.to_date(_col(c), "yyyy-MM-dd")


def local_name(c) -> Column:
    """Drop a namespace prefix (``ad:assets`` -> ``assets``, ``{urn}x`` -> ``x``)."""
    return F.regexp_replace(_col(c), r"^.*[}:]", "")
