"""Raw holdings reports: unification, current versions and latest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import month_key, quarter_end, quarter_key, quarter_start
from holdwise.session import bounded_broadcast

REPORT_KEY = ["source", "holder_id", "security_id", "report_date"]
#: Parts in which the keys of a quarter are brought together, and so its files at most.
PARTS_A_QUARTER = 16
#: Report dates of up to so many holders (about 150 MB) are sent to the rows, not the reverse.
MAX_SENT_CALENDARS = 500_000


def unify_reports(fund_holdings: DataFrame, filer_holdings: DataFrame) -> DataFrame:
    """Stack fund and filer reports under one schema with a ``source`` label."""
    cols = ["security_id", "report_date", "adj_holding", "load_ts"]
    funds = fund_holdings.select(F.lit("fund").alias("source"), F.col("fund_id").alias("holder_id"), *cols)
    filers = filer_holdings.select(F.lit("filer").alias("source"), F.col("filer_id").alias("holder_id"), *cols)
    return funds.unionByName(filers)


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Report rows that cannot be keyed (NULL holder, security or date)."""
    return reports.filter(
        F.col("holder_id").isNull() | F.col("security_id").isNull() | F.col("report_date").isNull()
    )


def keyed_reports(reports: DataFrame) -> DataFrame:
    """Report rows with a holder, a security and a date."""
    return reports.filter(
        F.col("holder_id").isNotNull() & F.col("security_id").isNotNull() & F.col("report_date").isNotNull()
    )


def current_versions(reports: DataFrame) -> DataFrame:
    """One row per report key: the version with the latest ``load_ts``.

    Exact repeats count once.  Among distinct versions sharing the latest
    ``load_ts`` the largest ``adj_holding`` wins, NULL lowest.  ``n_versions``
    counts the distinct rows seen for the key.

    Distinct versions are found first with a hash aggregate whose map-side
    combine collapses exact copies before any shuffle, so even a group of
    copies holding a large share of all rows never reaches one task.  The
    pick of the latest version then runs on the distinct versions only.  They
    are brought together by quarter and part of the keys, so the result can be
    written by quarter without another shuffle.
    """
    part = F.pmod(F.xxhash64("holder_id", "security_id"), F.lit(PARTS_A_QUARTER))
    versions = keyed_reports(reports).select(*REPORT_KEY, "load_ts", "adj_holding").distinct()
    return (
        versions.withColumns({"quarter": quarter_key("report_date"), "part": part})
        .repartition("quarter", "part")
        .groupBy("quarter", "part", *REPORT_KEY)
        .agg(F.max(F.struct("load_ts", "adj_holding")).alias("v"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            *REPORT_KEY,
            "quarter",
            F.col("v.adj_holding").alias("adj_holding"),
            F.col("v.load_ts").alias("load_ts"),
            F.col("n_versions").cast("long").alias("n_versions"),
        )
    )


def report_ingest(fund_holdings: DataFrame, filer_holdings: DataFrame) -> DataFrame:
    """Current version of every report row of both sources."""
    return current_versions(unify_reports(fund_holdings, filer_holdings))


def window_reports(reports: DataFrame, settings: Settings) -> DataFrame:
    """Reports whose quarter lies in the inclusive sample window.

    The bound is applied to ``report_date`` itself so that it can reach the
    Parquet scan as a pushed filter.
    """
    lo = quarter_start(settings.first_quarter)
    hi = quarter_end(settings.last_quarter)
    return reports.filter(F.col("report_date").between(F.lit(lo), F.lit(hi)))


def latest_reports(current: DataFrame, settings: Settings) -> DataFrame:
    """Every row of each holder's last report date in each quarter.

    The last date per (source, holder, quarter) is a partial aggregate (tiny),
    joined back with a semi join on the full report key.  A security present
    only in an earlier report of the quarter disappears.
    """
    rows = window_reports(current, settings)
    last = rows.groupBy("source", "holder_id", "quarter").agg(F.max("report_date").alias("report_date"))
    return rows.join(last, ["source", "holder_id", "quarter", "report_date"], "left_semi").select(
        "source",
        "holder_id",
        "security_id",
        "quarter",
        "report_date",
        month_key("report_date").alias("month"),
        "adj_holding",
    )


def sample_reports(delivered: DataFrame, settings: Settings) -> DataFrame:
    """Delivered report rows of the sample that can be keyed, with their quarter."""
    return window_reports(keyed_reports(delivered), settings).withColumn("quarter", quarter_key("report_date"))


def latest_delivered(delivered: DataFrame, settings: Settings, by_report: DataFrame | None = None) -> DataFrame:
    """The rows of ``latest_reports``, straight from the delivered rows.

    The dates of each holder's last reports are few, so they are sent to the
    rows, and only rows of last reports move.  These are brought together by
    security, where they are reduced to current versions and can be valued
    without moving again.  Columns of ``by_report``, keyed by source, holder
    and quarter, are attached to the rows of that report.
    """
    holder = ["source", "holder_id"]
    rows = sample_reports(delivered, settings)
    last = rows.groupBy(*holder, "quarter").agg(F.max("report_date").alias("last_date"))
    attached = [] if by_report is None else [c for c in by_report.columns if c not in (*holder, "quarter")]
    if by_report is not None:
        last = last.join(by_report, [*holder, "quarter"], "left")
    by_quarter = [
        F.map_from_entries(F.collect_list(F.when(F.col(c).isNotNull(), F.struct("quarter", c)))).alias(c) for c in attached
    ]
    calendars = last.groupBy(*holder).agg(F.collect_list("last_date").alias("last_dates"), *by_quarter)
    return (
        rows.join(bounded_broadcast(calendars, MAX_SENT_CALENDARS), holder)
        .filter(F.array_contains("last_dates", F.col("report_date")))
        .select(
            *holder, "quarter", "security_id", "report_date", "load_ts", "adj_holding",
            *[F.try_element_at(c, F.col("quarter")).alias(c) for c in attached],
        )
        .repartition("security_id")
        .groupBy(*holder, "quarter", "security_id")
        .agg(F.max(F.struct("report_date", "load_ts", "adj_holding", *attached)).alias("v"))
        .select(
            *holder, "security_id", "quarter", "v.report_date", month_key("v.report_date").alias("month"),
            "v.adj_holding", *[f"v.{c}" for c in attached],
        )
    )
