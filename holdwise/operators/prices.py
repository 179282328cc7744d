"""Month-end prices and security and firm market capitalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.periods import end_of_quarter_flag, month_key, quarter_key
from holdwise.session import MAX_SENT_ROWS, bounded_broadcast

# Security types whose caps do not count towards a firm's market value
# (temporary lines); NULL types are excluded as well, and so are depositary receipts.
EXCLUDED_CAP_SECURITY_TYPES = ("TEMP",)
DEPOSITARY_ISSUE_TYPE = "AD"


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Each security's last price row per month and its market cap in millions.

    One partial aggregate on (security, month): the kept row has the latest
    date, then the largest price (NULL lowest), then the largest share count.
    """
    pick = F.max(F.struct("price_date", "adj_price", "adj_shares_outstanding")).alias("p")
    return (
        prices.groupBy("security_id", month_key("price_date").alias("month"))
        .agg(pick)
        .select(
            "security_id",
            "month",
            quarter_key("p.price_date").alias("quarter"),
            end_of_quarter_flag("p.price_date").alias("eoq"),
            F.col("p.price_date").alias("price_date"),
            F.col("p.adj_price").alias("adj_price"),
            F.col("p.adj_shares_outstanding").alias("adj_shares_outstanding"),
            (F.col("p.adj_price") * F.col("p.adj_shares_outstanding") / F.lit(1e6)).alias("own_mktcap"),
        )
    )


def security_market_cap(monthly: DataFrame) -> DataFrame:
    """Quarter-end cap, price and shares from the final month of each quarter."""
    return monthly.filter((F.col("eoq") == 1) & F.col("own_mktcap").isNotNull()).select(
        "security_id", "quarter", "own_mktcap", "adj_price", "adj_shares_outstanding"
    )


def firm_market_cap(monthly: DataFrame, master: DataFrame) -> DataFrame:
    """Sum of a company's eligible security caps per month (positive sums only)."""
    eligible = master.filter(
        (F.col("issue_type") != DEPOSITARY_ISSUE_TYPE)
        & F.col("security_type").isNotNull()
        & ~F.col("security_type").isin(*EXCLUDED_CAP_SECURITY_TYPES)
    ).select("security_id", "company_id")
    return (
        monthly.join(eligible, "security_id")
        .groupBy("company_id", "month", "quarter", "eoq")
        .agg(F.sum("own_mktcap").alias("mktcap_usd"))
        .filter(F.col("mktcap_usd") > 0)
    )


def firm_market_cap_by_date(prices: DataFrame, master: DataFrame) -> DataFrame:
    """Firm caps in their legacy form: summed per company and price date, then
    labelled by month, so a month with two price dates has two rows."""
    eligible = master.filter(
        (F.col("issue_type") != DEPOSITARY_ISSUE_TYPE)
        & F.col("security_type").isNotNull()
        & ~F.col("security_type").isin(*EXCLUDED_CAP_SECURITY_TYPES)
    ).select("security_id", "company_id")
    caps = prices.distinct().withColumn(
        "own_mktcap", F.col("adj_price") * F.col("adj_shares_outstanding") / F.lit(1e6)
    )
    return (
        caps.join(eligible, "security_id")
        .groupBy("company_id", "price_date")
        .agg(F.sum("own_mktcap").alias("mktcap_usd"))
        .filter(F.col("mktcap_usd") > 0)
        .select(
            "company_id",
            month_key("price_date").alias("month"),
            quarter_key("price_date").alias("quarter"),
            end_of_quarter_flag("price_date").alias("eoq"),
            "mktcap_usd",
        )
    )


def valuation_table(monthly: DataFrame, master: DataFrame, firm_cap: DataFrame) -> DataFrame:
    """Per (security, month): price, shares, security cap and the issuer's firm cap.

    All three valuation inputs are joined at the security-month grain first,
    so the (much larger) positions need a single join to be valued.  Firm caps
    are copied to the company's securities, so that prices and caps move by
    security alone, and all months of a security lie together afterwards.
    """
    owners = bounded_broadcast(master.select("security_id", "company_id"), MAX_SENT_ROWS)
    firm = firm_cap.select("company_id", "month", "mktcap_usd").join(owners, "company_id")
    prices = monthly.select("security_id", "month", "adj_price", "adj_shares_outstanding", "own_mktcap")
    return join_history(prices, firm.repartition("security_id"), "month")


def join_history(rows: DataFrame, history: DataFrame, period: str) -> DataFrame:
    """Inner join by security and ``period`` that brings rows together by security alone.

    Rows that were joined with one history can so be joined with the next one,
    by another period, without moving again.  The periods of a security become
    one row, which has an entry for each month or quarter with prices.
    ``history`` should lie together by security, or it moves twice.
    """
    return join_periods(rows, by_period(history, "security_id", period), "security_id", period)


def by_period(history: DataFrame, key: str, period: str) -> DataFrame:
    """One row per ``key`` whose ``_history`` maps each period to the rows of ``history``."""
    values = [c for c in history.columns if c not in (key, period)]
    return (
        history.filter(F.col(period).isNotNull())
        .groupBy(key, period)
        .agg(F.collect_list(F.struct(*values)).alias("_rows"))
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct(period, "_rows"))).alias("_history"))
    )


def join_periods(rows: DataFrame, histories: DataFrame, key: str, period: str) -> DataFrame:
    """Inner join of rows with the entries of their ``key`` and ``period`` in ``by_period`` rows."""
    return (
        rows.join(histories, key)
        .select(*rows.columns, F.explode(F.try_element_at("_history", F.col(period))).alias("_at"))
        .select(*rows.columns, "_at.*")
    )
