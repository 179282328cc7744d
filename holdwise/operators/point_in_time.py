"""The holdings panel as it was known one quarter after each quarter's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import day_after_quarter, month_key, ordinal_to_period, period_ordinal, quarter_key, shift_period
from holdwise.operators import panel

MICROSECONDS_A_DAY = 86_400_000_000


def known_at(quarter: str | Column) -> Column:
    """First day of the second quarter after ``quarter``."""
    return day_after_quarter(shift_period(quarter, 1))


def in_time() -> Column:
    """Whether a row was delivered before the panel of its ``quarter`` is known."""
    return F.unix_micros("load_ts") < F.unix_date(known_at("quarter")).cast("long") * MICROSECONDS_A_DAY


def sample_reports(reports: DataFrame, settings: Settings) -> DataFrame:
    """Report rows of the sample with a holder and a security."""
    in_sample = quarter_key("report_date").between(F.lit(settings.first_quarter), F.lit(settings.last_quarter))
    return reports.filter(in_sample & F.col("holder_id").isNotNull() & F.col("security_id").isNotNull())


def known_reports(reports: DataFrame, settings: Settings) -> DataFrame:
    """Rows of each holder's last report known for a ``quarter``, once per quarter that it serves.

    With a quarter as the last of the sample, a holder's report is carried
    into it for ``end_grace`` quarters at most.  Which report serves which
    quarters is settled by holder first, so only rows that serve are copied.
    """
    own, last = period_ordinal(quarter_key("report_date")), period_ordinal(F.lit(settings.last_quarter))
    served = F.sequence(own, F.least(own + min(settings.end_grace, settings.max_fill_age), last))
    rows = sample_reports(reports, settings)
    serving = (
        rows.select("source", "holder_id", "report_date", "load_ts", F.explode(served).alias("quarter"))
        .withColumn("quarter", ordinal_to_period("quarter"))
        .filter(in_time())
        .groupBy("source", "holder_id", "quarter")
        .agg(F.max("report_date").alias("report_date"))
        .groupBy("source", "holder_id", "report_date")
        .agg(F.collect_list("quarter").alias("quarters"))
    )
    copies = rows.join(serving, ["source", "holder_id", "report_date"]).withColumn("quarter", F.explode("quarters"))
    return copies.drop("quarters").filter(in_time())


def point_in_time_panel(
    reports: DataFrame,
    valuation: DataFrame,
    master: DataFrame,
    sec_cap: DataFrame,
    holders: DataFrame,
    securities: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Panel rows of every quarter, from the reports delivered before ``known_at`` alone.

    All quarters are built together: report rows carry the quarter they serve,
    and versions, last reports, gap filling and source precedence follow per
    quarter.  Prices and registries are read in full.
    """
    known = known_reports(reports, settings)
    holder = ["source", "holder_id", "quarter"]
    latest = (
        known.groupBy(*holder, "report_date", "security_id")
        .agg(F.max(F.struct("load_ts", "adj_holding")).alias("version"))
        .select(*holder, "security_id", month_key("report_date").alias("month"), "version.adj_holding")
    )
    clean = panel.clean_positions(panel.value_positions(latest, valuation), settings)

    # At most one row per quarter of the sample window: a proven small broadcast.
    calendar = F.broadcast(
        sample_reports(reports, settings)
        .filter("source = 'filer'")
        .withColumn("quarter", quarter_key("report_date"))
        .filter(in_time())
        .select("quarter", F.lit(True).alias("in_calendar"))
        .distinct()
    )
    is_own = quarter_key(F.make_date(F.floor(F.col("month") / 100).cast("int"), F.pmod("month", F.lit(100)), F.lit(1))) == F.col("quarter")
    rows = (
        clean.withColumn("filled", F.when(is_own, 0).otherwise(1))
        .join(calendar, "quarter", "left")
        .join(master.select("security_id", "maxofqtr"), "security_id")
        .filter((F.col("filled") == 0) | (F.col("in_calendar") & (F.col("maxofqtr") > F.col("quarter"))))
        .select(*holder, "security_id", "adj_holding", "io_sec", "io_firm", "filled")
    )
    positions = panel.institution_positions(panel.revalued_positions(rows, sec_cap.repartition("security_id")), holders)
    merged = panel.holdings_panel(positions, panel.source_coverage(positions), securities, settings)
    return merged.withColumn("known_at", known_at("quarter"))
