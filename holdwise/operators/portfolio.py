"""Portfolio characteristics of institutions: scope, bias, concentration, churn, streaks.

Amounts come from the unadjusted holdings panel.  Per-position work is
pushed through partial aggregates to institution-quarter grain before any
window; windows only run over groups whose size is bounded by the number of
quarters (per institution or position) or of countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.categories import holder_origin
from holdwise.functions.periods import idiv, period_ordinal
from holdwise.session import MAX_SENT_ROWS, bounded_broadcast

TIERS = {"dm": "DM", "em": "EM", "fm": "FM"}
IQ = ["institution_id", "quarter"]


def tag_geography(
    panel: DataFrame, master: DataFrame, entities: DataFrame, countries: DataFrame, institutions: DataFrame | None = None
) -> DataFrame:
    """Issuer and holder countries, issuer tier, holder origin and destination flags per position.

    Attributes are resolved at security and institution grain, then joined
    once each onto the panel.  ``institutions`` may name the entities that
    manage holders, if known.
    """
    tiers = countries.select("iso", "region", "isem")
    sec_attrs = (
        master.select("security_id", "company_id")
        .join(entities.select(F.col("entity_id").alias("company_id"), F.col("iso_country").alias("sec_country")), "company_id")
        .join(tiers.select(F.col("iso").alias("sec_country"), "isem"), "sec_country")
        .select("security_id", "sec_country", "isem")
    )
    inst_attrs = (
        (entities if institutions is None else institutions)
        .select(F.col("entity_id").alias("institution_id"), F.col("iso_country").alias("inst_country"))
        .join(tiers.select(F.col("iso").alias("inst_country"), "region"), "inst_country")
        .select("institution_id", "inst_country", holder_origin("region").alias("inst_origin"))
    )
    dom = F.col("sec_country") == F.col("inst_country")
    return (
        panel.select("institution_id", "security_id", "quarter", "dollarholding")
        .join(bounded_broadcast(sec_attrs, MAX_SENT_ROWS), "security_id")
        .join(bounded_broadcast(inst_attrs, MAX_SENT_ROWS), "institution_id")
        .select(
            "institution_id", "security_id", "quarter", "dollarholding", "sec_country", "inst_country", "isem",
            "inst_origin",
            F.when(dom, 1).otherwise(0).cast("int").alias("is_dom"),
            *[
                F.when(~dom & (F.col("isem") == tier), 1).otherwise(0).cast("int").alias(f"is_{suffix}")
                for suffix, tier in TIERS.items()
            ],
        )
    )


def portfolio_totals(tagged: DataFrame) -> DataFrame:
    """Assets and position counts per institution-quarter in one shared aggregate."""
    value = F.col("dollarholding")

    def part(flag: str):
        return F.sum(F.when(F.col(flag) == 1, value).otherwise(F.lit(0.0)))

    def count(flag: str):
        return F.sum(F.col(flag)).cast("long")

    return tagged.groupBy("institution_id", "quarter", "inst_origin").agg(
        F.sum(value).alias("aum"),
        part("is_dom").alias("aum_dom"),
        F.sum(F.when(F.col("is_dom") == 0, value).otherwise(F.lit(0.0))).alias("aum_for"),
        *[part(f"is_{s}").alias(f"aum_{s}") for s in TIERS],
        F.count(F.lit(1)).cast("long").alias("n"),
        count("is_dom").alias("n_dom"),
        F.sum(1 - F.col("is_dom")).cast("long").alias("n_for"),
        *[count(f"is_{s}").alias(f"n_{s}") for s in TIERS],
    )


def aum_by_destination(totals: DataFrame) -> DataFrame:
    return totals.select(*IQ, "inst_origin", "aum", "aum_dom", "aum_for", "aum_dm", "aum_em", "aum_fm")


def security_counts(totals: DataFrame) -> DataFrame:
    return totals.select(*IQ, "inst_origin", "n", "n_dom", "n_for", "n_dm", "n_em", "n_fm")


def firm_counts(tagged: DataFrame, principal: DataFrame) -> DataFrame:
    """Position counts over principal securities only."""
    kept = tagged.join(principal.select("security_id"), "security_id", "left_semi")
    return security_counts(portfolio_totals(kept))


def country_weights(tagged: DataFrame) -> DataFrame:
    """Portfolio weight of every issuer country per institution-quarter (zero AUM skipped).

    Positions are aggregated to country grain first; the AUM window then runs
    over at most one row per country.
    """
    w = Window.partitionBy(*IQ)
    by_country = tagged.groupBy(*IQ, "sec_country", "inst_country", "is_dom").agg(
        F.sum("dollarholding").alias("_value")
    )
    return (
        by_country.withColumn("_aum", F.sum("_value").over(w))
        .filter(F.col("_aum") != 0)
        .select(
            *IQ, "sec_country", idiv("quarter", 100).alias("year"), "inst_country", "is_dom",
            (F.col("_value") / F.col("_aum")).alias("ctry_weight"),
        )
    )


def region_weights(tagged: DataFrame, countries: DataFrame) -> DataFrame:
    """Portfolio weight of every issuer region per institution-quarter (zero AUM skipped)."""
    regions = countries.select(F.col("iso").alias("sec_country"), "region")
    w = Window.partitionBy(*IQ)
    by_region = tagged.join(regions, "sec_country").groupBy(*IQ, "region").agg(F.sum("dollarholding").alias("_value"))
    return (
        by_region.withColumn("_aum", F.sum("_value").over(w))
        .filter(F.col("_aum") != 0)
        .select(*IQ, "region", (F.col("_value") / F.col("_aum")).alias("region_weight"))
    )


def dominant_country(weights: DataFrame, settings: Settings) -> DataFrame:
    """Largest issuer country per institution-quarter; ties go to the lowest code.

    As written, every tied top country is kept as its own row.
    """
    if settings.as_written:
        best = weights.groupBy(*IQ).agg(F.max("ctry_weight").alias("maxctryweight"))
        return weights.join(best, IQ).filter(F.col("ctry_weight") == F.col("maxctryweight")).select(
            *IQ,
            F.col("sec_country").alias("top_country"),
            "maxctryweight",
            F.when(F.col("maxctryweight") >= settings.country_threshold, 1).otherwise(0).cast("int").alias("iscountry"),
        )
    top = F.min(F.struct((-F.col("ctry_weight")).alias("neg"), F.col("sec_country").alias("c"))).alias("top")
    return weights.groupBy(*IQ).agg(top).select(
        *IQ,
        F.col("top.c").alias("top_country"),
        (-F.col("top.neg")).alias("maxctryweight"),
        F.when(-F.col("top.neg") >= settings.country_threshold, 1).otherwise(0).cast("int").alias("iscountry"),
    )


def dominant_region(weights: DataFrame, top_country: DataFrame, settings: Settings) -> DataFrame:
    """Largest issuer region; regional when at or above the threshold and not single-country."""
    top = F.min(F.struct((-F.col("region_weight")).alias("neg"), F.col("region").alias("r"))).alias("top")
    return (
        weights.groupBy(*IQ)
        .agg(top)
        .join(top_country.select(*IQ, "iscountry").distinct(), IQ, "left")
        .select(
            *IQ,
            F.col("top.r").alias("top_region"),
            (-F.col("top.neg")).alias("maxregionweight"),
            F.when(
                (-F.col("top.neg") >= settings.region_threshold) & (F.coalesce(F.col("iscountry"), F.lit(0)) == 0), 1
            )
            .otherwise(0)
            .cast("int")
            .alias("isregion"),
        )
    )


def investor_scope(aum: DataFrame, top_country: DataFrame, top_region: DataFrame, entities: DataFrame) -> DataFrame:
    """Exclusive country / regional / global flags per institution-quarter."""
    inst = entities.select(F.col("entity_id").alias("institution_id"), F.col("iso_country").alias("inst_country"))
    return (
        aum.select(*IQ, "aum")
        .join(top_country, IQ, "left")
        .join(top_region.select(*IQ, "top_region", "maxregionweight", "isregion"), IQ, "left")
        .join(inst, "institution_id", "left")
        .withColumn("iscountry", F.coalesce(F.col("iscountry"), F.lit(0)).cast("int"))
        .withColumn("isregion", F.coalesce(F.col("isregion"), F.lit(0)).cast("int"))
        .select(
            *IQ, "aum", "iscountry", "isregion", (1 - F.col("iscountry") - F.col("isregion")).cast("int").alias("isglobal"),
            "top_country", "maxctryweight", "top_region", "maxregionweight", "inst_country",
        )
    )


def scope_type(scope: DataFrame) -> DataFrame:
    return scope.withColumn(
        "insttype",
        F.when(F.col("iscountry") == 1, "ctry fund").when(F.col("isregion") == 1, "region fund").otherwise("global fund"),
    )


def scope_snapshot(scope: DataFrame, entities: DataFrame, settings: Settings) -> DataFrame:
    """One quarter's institutions with name and scope type, by type then assets descending."""
    names = entities.select(F.col("entity_id").alias("institution_id"), "entity_proper_name")
    return (
        scope_type(scope.filter(F.col("quarter") == settings.snapshot_quarter))
        .join(names, "institution_id", "left")
        .select("institution_id", "entity_proper_name", "inst_country", "insttype", "aum")
        .orderBy(F.col("insttype").asc(), F.col("aum").desc())
    )


def largest_by_country_scope(snapshot: DataFrame) -> DataFrame:
    """Largest institution by assets per (home country, scope type); ties kept.

    A NULL home country forms its own group.
    """
    best = snapshot.groupBy("inst_country", "insttype").agg(F.max("aum").alias("_best")).select(
        F.col("inst_country").alias("_country"), F.col("insttype").alias("_type"), "_best"
    )
    cond = (
        F.col("inst_country").eqNullSafe(F.col("_country"))
        & (F.col("insttype") == F.col("_type"))
        & (F.col("aum") == F.col("_best"))
    )
    return snapshot.join(best, cond, "left_semi").select(
        "inst_country", "insttype", "institution_id", "entity_proper_name", "aum"
    )


def scope_share_by_count(scope: DataFrame) -> DataFrame:
    """Yearly share of country, regional and global investors among fourth-quarter rows."""
    return (
        scope.filter(F.pmod(F.col("quarter"), F.lit(100)) == 4)
        .groupBy(idiv("quarter", 100).alias("year"))
        .agg(
            F.avg("iscountry").alias("ctryprop"),
            F.avg("isregion").alias("regionprop"),
            F.avg("isglobal").alias("globalprop"),
        )
    )


def scope_share_by_aum(scope: DataFrame) -> DataFrame:
    """Yearly asset-weighted share of each scope type over all quarters."""
    total = F.sum("aum")
    return scope.groupBy(idiv("quarter", 100).alias("year")).agg(
        F.try_divide(F.sum(F.col("iscountry") * F.col("aum")), total).alias("ctryprop"),
        F.try_divide(F.sum(F.col("isregion") * F.col("aum")), total).alias("regionprop"),
        F.try_divide(F.sum(F.col("isglobal") * F.col("aum")), total).alias("globalprop"),
    )


def world_weights_by_iso(market_weights: DataFrame, countries: DataFrame) -> DataFrame:
    """World weights per (two-letter iso, year); repeated rows collapse."""
    return (
        market_weights.select("year", "iso3", "weight", "weight_float")
        .distinct()
        .join(countries.select("iso", "iso3"), "iso3")
        .select("iso", "year", "weight", "weight_float")
    )


def home_bias(weights: DataFrame, market_weights: DataFrame, countries: DataFrame) -> DataFrame:
    """Overweight of the home market against its world market weight."""
    world = world_weights_by_iso(market_weights, countries).withColumnRenamed("iso", "inst_country")
    home = weights.groupBy(*IQ, "year", "inst_country").agg(
        F.coalesce(F.sum(F.when(F.col("sec_country") == F.col("inst_country"), F.col("ctry_weight"))), F.lit(0.0)).alias(
            "homeweight"
        )
    )
    bias = F.col("homeweight") - F.col("weight")
    bias_float = F.col("homeweight") - F.col("weight_float")
    return home.join(world, ["inst_country", "year"]).select(
        *IQ,
        "inst_country",
        "homeweight",
        bias.alias("homebias"),
        F.try_divide(bias, 1 - F.col("weight")).alias("homebias_norm"),
        bias_float.alias("homebias_float"),
        F.try_divide(bias_float, 1 - F.col("weight_float")).alias("homebias_floatnorm"),
    )


def foreign_bias(weights: DataFrame, market_weights: DataFrame, countries: DataFrame) -> DataFrame:
    """Over- or underweight of every held country against its world market weight."""
    world = world_weights_by_iso(market_weights, countries).select(
        F.col("iso").alias("sec_country"), "year", F.col("weight").alias("world_weight")
    )
    w, m = F.col("ctry_weight"), F.col("world_weight")
    return weights.join(world, ["sec_country", "year"]).select(
        *IQ,
        "sec_country",
        "inst_country",
        "ctry_weight",
        "world_weight",
        F.when(w > m, F.try_divide(w - m, 1 - m)).when(w < m, F.try_divide(w - m, m)).alias("foreignbias"),
    )


def portfolio_weights(tagged: DataFrame, panel: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Portfolio weight and weight in the cap-weighted benchmark of the institution's own holdings.

    The benchmark total covers every panel position of the institution that
    quarter, including positions the geography tags drop.  Market caps are
    joined once; both totals are sums over one institution's quarter, whose
    rows are bounded by the number of securities.
    """
    own = Window.partitionBy(*IQ)
    position = [*IQ, "security_id"]
    return (
        panel.select(*position)
        .join(tagged.select(*position, "dollarholding", F.lit(True).alias("_tagged")), position, "left")
        .join(sec_cap.select("security_id", "quarter", "own_mktcap"), ["security_id", "quarter"], "left")
        .withColumns(
            {
                "_aum": F.sum("dollarholding").over(own),
                "totalmktcap": F.sum(F.when(F.col("own_mktcap") >= 0, F.col("own_mktcap"))).over(own),
            }
        )
        .filter("_tagged")
        .select(
            "institution_id",
            "security_id",
            "quarter",
            F.try_divide(F.col("dollarholding"), F.col("_aum")).alias("weight"),
            "own_mktcap",
            "totalmktcap",
            F.try_divide(F.col("own_mktcap"), F.col("totalmktcap")).alias("mktweight"),
        )
    )


def concentration_measures(weights: DataFrame) -> DataFrame:
    """HHI and active share per institution-quarter in one aggregate."""
    return weights.groupBy(*IQ).agg(
        F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
        (F.sum(F.abs(F.col("weight") - F.col("mktweight"))) / 2).alias("activeshare"),
    )


def portfolio_hhi(measures: DataFrame) -> DataFrame:
    return measures.select(*IQ, "hhi")


def active_share(measures: DataFrame, entities: DataFrame) -> DataFrame:
    inst = entities.select(F.col("entity_id").alias("institution_id"), "entity_sub_type", F.col("iso_country").alias("inst_country"))
    return measures.select(*IQ, "activeshare").join(inst, "institution_id", "left").select(
        *IQ, "activeshare", "entity_sub_type", "inst_country"
    )


def position_concentration(weights: DataFrame) -> DataFrame:
    """Weight in excess of the portfolio's mean position weight."""
    mean = weights.groupBy(*IQ).agg(F.avg("weight").alias("_mean"))
    return weights.join(mean, IQ).select(
        "institution_id", "security_id", "quarter", "weight", (F.col("weight") - F.col("_mean")).alias("conc")
    )


def position_trades(panel: DataFrame) -> DataFrame:
    """Value traded in positions held in two consecutive quarters.

    A lag over (institution, security) in quarter order replaces the
    self-join on the previous quarter; each window holds one row per quarter.
    """
    w = Window.partitionBy("institution_id", "security_id").orderBy("_t")
    rows = (
        panel.select("institution_id", "security_id", "quarter", "adj_holding", "adj_price")
        .withColumn("_t", period_ordinal("quarter"))
        .withColumn("_prev_t", F.lag("_t").over(w))
        .withColumn("nshares_lag", F.lag("adj_holding").over(w))
        .withColumn("price_lag", F.lag("adj_price").over(w))
        .filter(
            (F.col("_t") - F.col("_prev_t") == 1)
            & F.col("nshares_lag").isNotNull()
            & (F.col("nshares_lag") != 0)
            & F.col("price_lag").isNotNull()
        )
    )
    delta = F.col("adj_holding") - F.col("nshares_lag")
    trade = F.abs(delta * F.col("adj_price"))
    return rows.select(
        "institution_id",
        "security_id",
        "quarter",
        F.col("adj_holding").alias("nshares"),
        F.col("adj_price").alias("price"),
        "nshares_lag",
        "price_lag",
        trade.alias("trade"),
        F.when(delta > 0, trade).otherwise(F.lit(0.0)).alias("trade_buy"),
        F.when(delta < 0, trade).otherwise(F.lit(0.0)).alias("trade_sell"),
        ((F.col("adj_holding") * F.col("adj_price") + F.col("nshares_lag") * F.col("price_lag")) / 2).alias("aum"),
    )


def churn_ratio(trades: DataFrame, settings: Settings) -> DataFrame:
    """Churn ratio capped at ``churn_cap`` (NULL kept) and the uncapped buy-sell ratio."""
    sums = trades.groupBy(*IQ).agg(
        F.sum("trade").alias("_trade"), F.sum("trade_buy").alias("_buy"), F.sum("trade_sell").alias("_sell"),
        F.sum("aum").alias("_aum"),
    )
    raw = F.try_divide(F.col("_trade"), F.col("_aum"))
    return sums.select(
        *IQ,
        F.when(raw > settings.churn_cap, F.lit(settings.churn_cap)).otherwise(raw).alias("cr"),
        F.least(F.try_divide(F.col("_buy"), F.col("_aum")), F.try_divide(F.col("_sell"), F.col("_aum"))).alias("cr_adj"),
    )


def churn_moving_average(churn: DataFrame, settings: Settings) -> DataFrame:
    """Mean of the current and up to ``churn_window - 1`` earlier rows per institution."""
    w = Window.partitionBy("institution_id").orderBy("quarter").rowsBetween(-(settings.churn_window - 1), 0)
    return churn.select(*IQ, "cr", "cr_adj", F.avg("cr").over(w).alias("cr_ma"), F.avg("cr_adj").over(w).alias("cr_adj_ma"))


def institution_characteristics(
    aum: DataFrame, bias: DataFrame, active: DataFrame, churn_ma: DataFrame, counts: DataFrame,
    hhi: DataFrame, scope: DataFrame,
) -> DataFrame:
    """Wide institution-quarter table; every part is left-joined on (institution, quarter)."""
    return (
        aum.select(*IQ, "aum")
        .join(bias.select(*IQ, "homebias", "homebias_norm", "homebias_float", "homebias_floatnorm"), IQ, "left")
        .join(active.select(*IQ, "activeshare"), IQ, "left")
        .join(churn_ma.select(*IQ, "cr", "cr_adj", "cr_ma", "cr_adj_ma"), IQ, "left")
        .join(counts.select(*IQ, "n", "n_dom", "n_for"), IQ, "left")
        .join(hhi.select(*IQ, "hhi"), IQ, "left")
        .join(scope.select(*IQ, "isglobal"), IQ, "left")
    )


def _streaks(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Running count of consecutive quarters per key.

    A row starts a run when the key has no row in the previous quarter; the
    count is the distance to the latest run start plus one.  Both windows use
    the same partitioning and order, so Spark shuffles and sorts once.
    """
    w = Window.partitionBy(*keys).orderBy("_t")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_t", period_ordinal("quarter"))
        .withColumn("_prev", F.lag("_t").over(w))
        .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") != 1), F.col("_t")))
        .withColumn(out, (F.col("_t") - F.max("_start").over(run) + 1).cast("long"))
        .drop("_t", "_prev", "_start")
    )


def reporting_streaks(panel: DataFrame) -> DataFrame:
    """Consecutive quarters an institution has been in the panel, per institution-quarter."""
    return _streaks(panel.select(*IQ).distinct(), ["institution_id"], "consecutive_count")


def longest_streak(streaks: DataFrame) -> DataFrame:
    return streaks.groupBy("institution_id").agg(F.max("consecutive_count").alias("max_consecutive"))


def screen_institutions(characteristics: DataFrame, directory: DataFrame, longest: DataFrame, settings: Settings) -> DataFrame:
    """Broad, large, unconcentrated institution-quarters with a reporting history."""
    passing = characteristics.filter(
        F.col("activeshare").isNotNull()
        & (F.col("n_dom") > settings.screen_min_dom)
        & (F.col("n_for") > settings.screen_min_for)
        & (F.col("aum") > settings.screen_min_aum)
        & (F.col("hhi") < settings.screen_max_hhi)
    )
    history = longest.filter(F.col("max_consecutive") >= settings.screen_min_streak)
    names = directory.select(
        F.col("entity_id").alias("institution_id"), "entity_proper_name", "iso_country", "entity_type", "entity_sub_type"
    )
    return passing.join(history, "institution_id").join(names, "institution_id").select(
        *characteristics.columns, "max_consecutive", "entity_proper_name", "iso_country", "entity_type", "entity_sub_type"
    )


def investment_horizon(panel: DataFrame) -> DataFrame:
    """Consecutive quarters each position has been held (filled quarters count)."""
    return _streaks(panel.select("institution_id", "security_id", "quarter"), ["institution_id", "security_id"], "horizon")
