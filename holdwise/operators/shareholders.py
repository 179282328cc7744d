"""Studies of who owns and trades what: flows, large, common, passive and lasting holders, returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.periods import idiv, period_ordinal, shift_period

#: Changes below this share of a position come from rounding, not from trading.
ROUNDING = 1e-9
#: Summed ownership from which a shareholder counts as large.
BLOCK_SIZE = 0.05


def beside_previous(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``value`` in each quarter and in the one before, as ``now`` and ``before``.

    Every row counts in its own quarter and, as ``before``, in the next one, so
    one aggregate pairs them; the value that a quarter lacks is NULL.
    """
    none = F.lit(None).cast("double")
    own = F.struct(F.col("quarter"), value.alias("now"), none.alias("before"))
    following = F.struct(shift_period("quarter", 1).alias("quarter"), none.alias("now"), value.alias("before"))
    return (
        rows.select(*keys, F.inline(F.array(own, following)))
        .groupBy(*keys, "quarter")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )


def ownership_flows(panel: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Institutions that entered, left, added to or cut each security, and the shares traded.

    Only institutions with positions in both quarters count, so starting or
    ceasing to report is no trade; so do only securities with a market value
    in both, because the panel has no positions in others.
    """
    in_both = F.col("now").isNotNull() & F.col("before").isNotNull()
    reporting = beside_previous(panel, ["institution_id"], F.lit(1.0)).filter(in_both)
    valued = beside_previous(sec_cap.filter("own_mktcap > 0"), ["security_id"], F.col("own_mktcap")).filter(in_both)
    now, before = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("now", "before"))
    change, kept = F.col("change"), F.col("now").isNotNull() & F.col("before").isNotNull()
    return (
        beside_previous(panel, ["institution_id", "security_id"], F.coalesce(F.col("adj_holding"), F.lit(0.0)))
        .join(reporting, ["institution_id", "quarter"], "left_semi")
        .join(valued, ["security_id", "quarter"], "left_semi")
        .withColumn("change", now - before)
        .withColumn("change", F.when(F.abs(change) < ROUNDING * F.greatest(F.abs(now), F.abs(before)), 0.0).otherwise(change))
        .groupBy("security_id", "quarter")
        .agg(
            F.count_if(F.col("before").isNull()).alias("n_entered"),
            F.count_if(F.col("now").isNull()).alias("n_left"),
            F.count_if(kept & (change > 0)).alias("n_raised"),
            F.count_if(kept & (change < 0)).alias("n_cut"),
            F.count_if(kept & (change == 0)).alias("n_kept"),
            F.sum(F.greatest(change, F.lit(0.0))).alias("shares_bought"),
            F.sum(F.greatest(-change, F.lit(0.0))).alias("shares_sold"),
        )
    )


def block_holders(adjusted_firm: DataFrame, entities: DataFrame) -> DataFrame:
    """Shareholders with at least 5% of a company, adding up institutions of one ultimate parent."""
    parents = entities.select(F.col("entity_id").alias("institution_id"), "ultimate_parent_id")
    names = entities.select(F.col("entity_id").alias("parent_id"), F.col("entity_proper_name").alias("parent_name"))
    return (
        adjusted_firm.select("institution_id", "company_id", "quarter", "io")
        .join(parents, "institution_id", "left")
        .groupBy("company_id", "quarter", F.coalesce("ultimate_parent_id", "institution_id").alias("parent_id"))
        .agg(F.count("*").alias("n_institutions"), F.sum("io").alias("io"))
        .filter(F.col("io") >= BLOCK_SIZE)
        .join(names, "parent_id", "left")
        .select("company_id", "quarter", "parent_id", "parent_name", "n_institutions", "io")
    )


def common_ownership(adjusted_firm: DataFrame, entities: DataFrame) -> DataFrame:
    """How far the owners of each company also own its rivals, the others of its industry.

    ``overlap`` is the mean over rivals of the summed products of stakes.  An
    institution's products with all rivals sum to its stake times the rest of
    its stakes in the industry, so no pairs of companies are formed.
    """
    industries = entities.filter("primary_sic_code <> ''").select(
        F.col("entity_id").alias("company_id"), F.substring("primary_sic_code", 1, 2).alias("industry")
    )
    own_industry = Window.partitionBy("institution_id", "industry", "quarter")
    shared = F.col("n_held") > 1
    n_rivals = F.count("*").over(Window.partitionBy("industry", "quarter")) - 1
    return (
        adjusted_firm.select("institution_id", "company_id", "quarter", "io")
        .join(industries, "company_id")
        .withColumns({"n_held": F.count("*").over(own_industry), "all_io": F.sum("io").over(own_industry)})
        .groupBy("company_id", "quarter", "industry")
        .agg(
            F.count_if(shared).alias("n_common"),
            F.sum(F.when(shared, F.col("io")).otherwise(0.0)).alias("io_common"),
            F.sum(F.when(shared, F.col("io") * (F.col("all_io") - F.col("io"))).otherwise(0.0)).alias("products"),
        )
        .withColumn("n_rivals", n_rivals)
        .select(
            "company_id", "quarter", "industry", "n_rivals", "n_common", "io_common",
            F.try_divide("products", "n_rivals").alias("overlap"),
        )
    )


def ownership_and_returns(ownership: DataFrame, monthly: DataFrame) -> DataFrame:
    """Half-yearly change in each security's ownership beside its returns before and after.

    Halves are matched by exact distance, so a missing half or month gives a
    NULL and no other one stands in.
    """

    def moved(column: str, halves: int) -> Column:
        own = Window.partitionBy("security_id").orderBy(period_ordinal("half", "half"))
        return F.max(column).over(own.rangeBetween(halves, halves))

    def half(period: str, length: int) -> Column:
        return (idiv(period, 100) * 100 + F.pmod(F.col(period), F.lit(100)) / length).cast("int").alias("half")

    owned = ownership.filter("quarter % 2 = 0").select("security_id", half("quarter", 2), "sec_country", "io")
    priced = monthly.filter("month % 100 in (6, 12)").select("security_id", half("month", 6), "adj_price")
    returns = priced.select(
        "security_id",
        "half",
        (F.try_divide("adj_price", moved("adj_price", -1)) - 1).alias("ret_before"),
        (F.try_divide(moved("adj_price", 1), "adj_price") - 1).alias("ret_after"),
    )
    return (
        owned.withColumn("io_prev", moved("io", -1))
        .join(returns, ["security_id", "half"], "left")
        .select(
            "security_id", "half", "sec_country", "io", "io_prev", (F.col("io") - F.col("io_prev")).alias("io_change"),
            "ret_before", "ret_after",
        )
    )


def passive_ownership(filled: DataFrame, fund_registry: DataFrame, master: DataFrame) -> DataFrame:
    """Ownership of each company by index-tracking and by actively managed funds, together at most 1."""
    passive = (F.col("style") == "Index") | (F.col("etf_type") == "Passive")
    funds = fund_registry.select(F.col("fund_id").alias("holder_id"), F.coalesce(passive, F.lit(False)).alias("passive"))
    by_fund = (
        filled.filter("source = 'fund' and io_firm is not null")
        .select("holder_id", "security_id", "quarter", "io_firm")
        .join(master.select("security_id", "company_id"), "security_id")
        .groupBy("company_id", "quarter", "holder_id")
        .agg(F.sum("io_firm").alias("io"))
    )
    total = F.greatest(F.col("io_passive") + F.col("io_active"), F.lit(1.0))
    return (
        by_fund.join(funds, "holder_id")
        .groupBy("company_id", "quarter")
        .agg(
            F.count_if("passive").alias("n_passive"),
            F.count_if(~F.col("passive")).alias("n_active"),
            F.sum(F.when(F.col("passive"), F.col("io")).otherwise(0.0)).alias("io_passive"),
            F.sum(F.when(F.col("passive"), 0.0).otherwise(F.col("io"))).alias("io_active"),
        )
        .select("company_id", "quarter", "n_passive", "n_active", (F.col("io_passive") / total).alias("io_passive"), (F.col("io_active") / total).alias("io_active"))
    )


def shareholder_turnover(adjusted_firm: DataFrame, churn: DataFrame) -> DataFrame:
    """How often the institutional shareholders of each company trade their portfolios.

    Institutions are ranked by their smoothed churn ratio among all of a
    quarter; those of the lowest and highest third hold ``io_long`` and
    ``io_short`` of the company.
    """
    level = F.round("cr_ma", 9)
    quarter = Window.partitionBy("quarter")
    third = lambda order: 3 * (F.rank().over(quarter.orderBy(order)) - 1) < F.count("*").over(quarter)
    traders = churn.filter("cr_ma is not null").select("institution_id", "quarter", "cr_ma", third(level).alias("low"), third(level.desc()).alias("high"))
    io, weighed = F.col("io"), (F.col("io") > 0) & F.col("cr_ma").isNotNull()
    held_by = lambda own, other: F.coalesce(F.sum(F.when(F.col(own) & ~F.col(other), io)), F.lit(0.0))
    return (
        adjusted_firm.select("institution_id", "company_id", "quarter", "io")
        .join(traders, ["institution_id", "quarter"], "left")
        .groupBy("company_id", "quarter")
        .agg(
            F.sum("io").alias("io"),
            (F.sum(F.when(weighed, io * F.col("cr_ma"))) / F.sum(F.when(weighed, io))).alias("turnover"),
            held_by("low", "high").alias("io_long"),
            held_by("high", "low").alias("io_short"),
        )
    )


def ownership_cube(adjusted_firm: DataFrame, firm_cap: DataFrame, entities: DataFrame, tiers: DataFrame) -> DataFrame:
    """Share of each market owned by holders of every country and category, with all subtotals.

    A NULL part stands for all of its values together.  A company belongs to
    one country and an institution to one country and category.  So rows are
    first brought to one per company, or one per institution, and the distinct
    ones are then plain counts.
    """
    market, holder = ["sec_country", "isem"], ["inst_country", "cat_institution"]
    markets, holders = [market, market[1:], []], [holder, holder[:1], holder[1:], []]
    countries = tiers.select(F.col("iso").alias("sec_country"), "isem")
    caps = firm_cap.filter("month = 100 * floor(quarter / 100) + 3 * (quarter % 100)").select("company_id", "quarter", "mktcap_usd")

    def totals(rows: DataFrame, keys: list[str], sets: list[list[str]], parts: list[str], *sums: Column) -> DataFrame:
        """Aggregate for each of ``sets``, apart from rows in which a part itself is missing."""
        known = [(F.grouping(c) == 1) | F.col(c).isNotNull() for c in parts]
        flags = [k.alias(f"known_{c}") for k, c in zip(known, parts, strict=True)]
        found = rows.groupingSets([[*map(F.col, keys + s)] for s in sets], *map(F.col, keys + parts)).agg(*sums, *flags)
        for c in parts:
            found = found.filter(f"known_{c}").drop(f"known_{c}")
        return found

    held = adjusted_firm.join(countries, "sec_country").join(caps, ["company_id", "quarter"])
    held = held.select("company_id", "institution_id", "quarter", *market, *holder, (F.col("io") * F.col("mktcap_usd")).alias("value"))
    companies = totals(held, ["quarter", "company_id", *market], holders, holder, F.sum("value").alias("value"))
    # Holder parts that are NULL by now mean all, so they are keys like others.
    companies = companies.withColumn("holder", F.struct(*holder)).drop(*holder)
    value = totals(companies, ["quarter", "holder"], markets, market, F.count("*").alias("n_companies"), F.sum("value").alias("value"))
    institutions = totals(held, ["quarter", "institution_id", *holder], markets, market, F.count("*").alias("n"))
    institutions = institutions.withColumn("market", F.struct(*market)).drop(*market)
    counts = totals(institutions, ["quarter", "market"], holders, holder, F.count("*").alias("n_institutions"))

    firms = entities.select(F.col("entity_id").alias("company_id"), F.col("iso_country").alias("sec_country")).join(countries, "sec_country")
    size = totals(caps.join(firms, "company_id"), ["quarter"], markets, market, F.sum("mktcap_usd").alias("market_value"))
    size = size.select("quarter", F.struct(*market).alias("market"), "market_value")
    return (
        value.withColumn("market", F.struct(*market))
        .drop(*market)
        .join(counts.withColumn("holder", F.struct(*holder)).drop(*holder), ["quarter", "market", "holder"])
        .join(size, ["quarter", "market"])
        .select(
            "quarter", "market.isem", "market.sec_country", "holder.inst_country", "holder.cat_institution", "n_companies",
            "n_institutions", "value", "market_value", (F.col("value") / F.col("market_value")).alias("io"),
        )
    )


def firm_year_dataset(
    annual: DataFrame, blocks: DataFrame, common: DataFrame, turnover: DataFrame, passive: DataFrame, codes: DataFrame, securities: DataFrame
) -> DataFrame:
    """One row per company and year: ownership measures and the identifiers of one of its securities.

    Active securities come first, then ordinary shares, then the smallest id.
    """
    key = ["company_id", "quarter"]
    large = blocks.groupBy(*key).agg(F.count("*").alias("n_blocks"), F.sum("io").alias("io_blocks"))
    names = ["security_id", "isin", "cusip", "sedol", "ticker_region"]
    rank = [F.coalesce(F.col(c) != v, F.lit(True)).alias(c) for c, v in (("active_flag", 1), ("security_type", "SHARE"))]
    chosen = (
        codes.join(securities.select("security_id", *rank), "security_id", "left")
        .groupBy("company_id")
        .agg(F.min(F.struct(F.coalesce("active_flag", F.lit(True)), F.coalesce("security_type", F.lit(True)), *names)).alias("best"))
        .select("company_id", *(f"best.{c}" for c in names))
    )
    return (
        annual.join(large, key, "left")
        .join(common.select(*key, "io_common"), key, "left")
        .join(turnover.select(*key, "turnover"), key, "left")
        .join(passive.select(*key, "io_passive"), key, "left")
        .join(chosen, "company_id", "left")
        .select(
            "company_id", "year", "quarter", "entity_proper_name", "sec_country", "market", "mktcap", "io", "io_dom", "io_for",
            F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"), F.coalesce("io_blocks", F.lit(0.0)).alias("io_blocks"),
            "io_common", "turnover", "io_passive", *names,
        )
    )
