"""Period keys and calendar dates of report dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.periods import bucket_periods, period_dates, shift_period


def report_periods(fund_holdings: DataFrame, filer_holdings: DataFrame) -> DataFrame:
    """Period keys, quarter dates and year-carrying quarter shifts per distinct report date."""
    dates = (
        fund_holdings.select("report_date")
        .unionByName(filer_holdings.select("report_date"))
        .filter(F.col("report_date").isNotNull())
        .distinct()
    )
    keyed = period_dates(bucket_periods(dates, "report_date"), "quarter")
    return keyed.select(
        "report_date", "year", "month", "quarter", "eoq", "quarterdate", "rquarter",
        shift_period("quarter", -1).alias("prev_quarter"),
        shift_period("quarter", 1).alias("next_quarter"),
        shift_period("quarter", -3).alias("quarter_minus_3"),
    )
