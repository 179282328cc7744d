"""Period keys and calendar arithmetic as native column expressions.

Period keys are integers: month = year*100 + month, quarter = year*100 +
quarter number, half-year = year*100 + half.  Shifts go through a dense
ordinal (``year * k + period - 1`` with ``k`` periods a year), so they carry
and borrow years: 202301 - 1 quarter = 202204, 202304 + 1 quarter = 202401.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS_PER_YEAR = {"quarter": 4, "half": 2, "month": 12}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(c: str | Column, k: int) -> Column:
    """Integer division for non-negative integer columns."""
    return F.floor(_col(c) / F.lit(k)).cast("int")


def month_key(date: str | Column) -> Column:
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def quarter_key(date: str | Column) -> Column:
    d = _col(date)
    return (F.year(d) * 100 + F.quarter(d)).cast("int")


def end_of_quarter_flag(date: str | Column) -> Column:
    return F.when(F.month(_col(date)).isin(3, 6, 9, 12), 1).otherwise(0).cast("int")


def period_ordinal(key: str | Column, unit: str = "quarter") -> Column:
    k = PERIODS_PER_YEAR[unit]
    c = _col(key)
    return (idiv(c, 100) * k + F.pmod(c, F.lit(100)) - 1).cast("int")


def ordinal_to_period(ordinal: str | Column, unit: str = "quarter") -> Column:
    k = PERIODS_PER_YEAR[unit]
    o = _col(ordinal)
    return (idiv(o, k) * 100 + F.pmod(o, F.lit(k)) + 1).cast("int")


def shift_period(key: str | Column, n: int | Column, unit: str = "quarter") -> Column:
    """``key`` moved by ``n`` periods; NULL stays NULL."""
    shift = n if isinstance(n, Column) else F.lit(n)
    return ordinal_to_period(period_ordinal(key, unit) + shift, unit)


def shift_key(key: int, n: int, unit: str = "quarter") -> int:
    """The same shift on a Python integer, for parameters such as T - 3."""
    k = PERIODS_PER_YEAR[unit]
    o = (key // 100) * k + key % 100 - 1 + n
    return (o // k) * 100 + o % k + 1


def quarter_start(key: int) -> "date":
    import datetime

    return datetime.date(key // 100, 3 * (key % 100) - 2, 1)


def quarter_end(key: int) -> "date":
    import datetime

    nxt = shift_key(key, 1)
    return quarter_start(nxt) - datetime.timedelta(days=1)


def quarter_end_date(key: str | Column) -> Column:
    """Last calendar day of the quarter."""
    c = _col(key)
    return F.last_day(F.make_date(idiv(c, 100), F.pmod(c, F.lit(100)) * 3, F.lit(1)))


def day_after_quarter(key: str | Column) -> Column:
    return F.date_add(quarter_end_date(key), 1)


def shift_periods(df: DataFrame, col: str, n: int, unit: str = "quarter", out: str | None = None) -> DataFrame:
    """Re-key a panel by ``n`` quarters, half-years or months."""
    return df.withColumn(out or col, shift_period(col, n, unit))


def bucket_periods(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``month``, ``quarter`` and ``eoq`` keys derived from a date column."""
    return df.withColumns(
        {
            "month": month_key(date_col),
            "quarter": quarter_key(date_col),
            "eoq": end_of_quarter_flag(date_col),
        }
    )


def period_dates(df: DataFrame, quarter_col: str = "quarter") -> DataFrame:
    """Add ``year``, ``quarterdate`` (quarter end) and ``rquarter`` (next day)."""
    return df.withColumns(
        {
            "year": idiv(quarter_col, 100),
            "quarterdate": quarter_end_date(quarter_col),
            "rquarter": day_after_quarter(quarter_col),
        }
    )
