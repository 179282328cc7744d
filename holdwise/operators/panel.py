"""Building the institution x security x quarter holdings panel.

Stages: value the last report of each quarter, clean it, carry the last clean
report into fillable gaps, revalue at quarter end, roll holders up to their
institutions, merge the two sources by precedence, and cap ownership at 100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.categories import holder_origin, investor_category
from holdwise.functions.periods import ordinal_to_period, period_ordinal
from holdwise.operators.prices import join_history
from holdwise.session import MAX_SENT_ROWS, bounded_broadcast

POSITION_COLUMNS = [
    "source", "holder_id", "security_id", "quarter", "month", "company_id",
    "adj_holding", "adj_price", "dollarholding", "io_sec", "io_firm", "sec_mv",
]
MEASURES = ["adj_holding", "io_sec", "io_firm", "dollarholding"]
#: Parts in which the institutions of a quarter are brought together, and so its files at most.
PARTS_A_QUARTER = 16
#: Column of the later quarters that a report also serves.
GAPS = "gap_quarters"


def value_positions(latest: DataFrame, valuation: DataFrame) -> DataFrame:
    """Value last-report positions at the report month's price.

    ``valuation`` carries price, shares, security cap and firm cap per
    (security, month) for securities of the master with a firm cap that
    month, so one join both values and filters the positions.  All positions
    in a security are brought together, whatever their month, so that they
    can be valued again at another date without moving.
    """
    return join_history(latest, valuation, "month").select(
        "source",
        "holder_id",
        "security_id",
        "quarter",
        "month",
        "company_id",
        "adj_holding",
        "adj_price",
        (F.col("adj_holding") * F.col("adj_price") / F.lit(1e6)).alias("dollarholding"),
        F.try_divide(F.col("adj_holding"), F.col("adj_shares_outstanding")).alias("io_sec"),
        F.try_divide(F.col("adj_holding") * F.col("adj_price") / F.lit(1e6), F.col("mktcap_usd")).alias("io_firm"),
        F.col("own_mktcap").alias("sec_mv"),
        *[c for c in latest.columns if c == GAPS],
    )


def clean_positions(valued: DataFrame, settings: Settings) -> DataFrame:
    """Drop positions worth more than the security's market value.

    Filer rows are dropped only when the comparison is true, so rows with a
    missing value or cap survive (and may be revalued later); fund rows also
    need both values.  Excluded filers and (fund, security) pairs go too.
    """
    over = F.col("dollarholding") > F.col("sec_mv")
    filer_keep = (F.col("source") == "filer") & ~over.eqNullSafe(True)
    fund_keep = (
        (F.col("source") == "fund")
        & F.col("dollarholding").isNotNull()
        & F.col("sec_mv").isNotNull()
        & ~over
    )
    kept = valued.filter(filer_keep | fund_keep)
    if settings.excluded_filers:
        kept = kept.filter(~((F.col("source") == "filer") & F.col("holder_id").isin(*settings.excluded_filers)))
    for fund_id, security_id in settings.excluded_fund_pairs:
        kept = kept.filter(
            ~((F.col("source") == "fund") & (F.col("holder_id") == fund_id) & (F.col("security_id") == security_id))
        )
    return kept


def report_keys(latest: DataFrame) -> DataFrame:
    """Distinct (source, holder, quarter) with a last report."""
    return latest.select("source", "holder_id", "quarter").distinct()


def reporting_calendar(keys: DataFrame) -> DataFrame:
    """The quarters seen in filer reports."""
    return keys.filter(F.col("source") == "filer").select("quarter").distinct()


def gap_fill_plan(keys: DataFrame, settings: Settings, calendar: DataFrame | None = None) -> DataFrame:
    """Each holder's reporting calendar with the gaps its last report may fill.

    The calendar holds the quarters seen in filer reports; it is taken from
    ``keys`` unless given (a plan for some holders only still needs the
    calendar of all of them).  A holder's span runs from its first reported
    quarter to its last, or to the last sample quarter when the last report
    is recent.  The as-of match to the latest reported quarter is one running
    window per holder over its own span (at most one row per quarter), never
    a join of reports with reports.
    """
    t_end = settings.last_quarter
    t_end_ord = (t_end // 100) * 4 + t_end % 100 - 1
    # At most one row per quarter of the sample window: a proven small broadcast.
    calendar = F.broadcast(reporting_calendar(keys) if calendar is None else calendar)
    spans = (
        keys.groupBy("source", "holder_id")
        .agg(F.min(period_ordinal("quarter")).alias("first_t"), F.max(period_ordinal("quarter")).alias("last_t"))
        .withColumn(
            "end_t",
            F.when(F.col("last_t") >= F.lit(t_end_ord - settings.end_grace), F.lit(t_end_ord)).otherwise(F.col("last_t")),
        )
    )
    grid = spans.select("source", "holder_id", F.explode(F.sequence("first_t", "end_t")).alias("t")).withColumn(
        "quarter", ordinal_to_period("t")
    )
    reported = keys.withColumn("has_report", F.lit(1))
    w = Window.partitionBy("source", "holder_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(reported, ["source", "holder_id", "quarter"], "left")
        .withColumn("has_report", F.coalesce(F.col("has_report"), F.lit(0)))
        .withColumn("last_t", F.last(F.when(F.col("has_report") == 1, F.col("t")), ignorenulls=True).over(w))
        .join(calendar, "quarter", "left_semi")
        .select(
            "source",
            "holder_id",
            "quarter",
            F.col("has_report").cast("int").alias("has_report"),
            ordinal_to_period("last_t").alias("last_qtr"),
            (F.col("t") - F.col("last_t")).cast("int").alias("dif_quarters"),
            F.when((F.col("has_report") == 0) & (F.col("t") - F.col("last_t") <= settings.max_fill_age), 1)
            .otherwise(0)
            .cast("int")
            .alias("fill"),
        )
    )


def gap_quarters(plan: DataFrame) -> DataFrame:
    """The later quarters that each report fills, at most ``max_fill_age``."""
    return (
        plan.filter(F.col("fill") == 1)
        .groupBy("source", "holder_id", F.col("last_qtr").alias("quarter"))
        .agg(F.collect_list("quarter").alias(GAPS))
    )


def filled_positions(clean: DataFrame, plan: DataFrame, master: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Carry the last clean report into fillable gaps, then revalue at quarter end."""
    planned = clean.join(gap_quarters(plan), ["source", "holder_id", "quarter"], "left")
    return carried_positions(planned, master, sec_cap)


def carried_positions(clean: DataFrame, master: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Copy each clean row into its ``gap_quarters``, then revalue all rows at quarter end.

    Copies keep shares and both ownership fractions; nothing is filled into
    or after a security's last priced quarter.  Rows that come straight from
    ``value_positions`` lie together by security, and none moves here.
    """
    own = F.array(F.struct(F.col("quarter"), F.lit(0).alias("filled")))
    copies = F.transform(F.coalesce(GAPS, F.array().cast("array<int>")), lambda q: F.struct(q.alias("quarter"), F.lit(1).alias("filled")))
    rows = clean.select(
        "source", "holder_id", "security_id", "adj_holding", "io_sec", "io_firm",
        F.explode(F.concat(own, copies)).alias("at"),
    ).select("source", "holder_id", "security_id", "at.quarter", "adj_holding", "io_sec", "io_firm", "at.filled")
    caps = sec_cap.repartition("security_id").join(master.select("security_id", "maxofqtr"), "security_id", "left")
    open_to_copies = (F.col("filled") == 0) | (F.col("maxofqtr") > F.col("quarter"))
    return revalued_positions(rows, caps, open_to_copies)


def revalued_positions(rows: DataFrame, sec_cap: DataFrame, kept: Column | None = None) -> DataFrame:
    """Value each position at its quarter's end; those without a value there are dropped.

    ``kept`` may drop more rows by the columns of both sides.
    """
    cap = sec_cap.drop("adj_shares_outstanding")
    return (
        join_history(rows, cap, "quarter")
        .filter(F.lit(True) if kept is None else kept)
        .withColumn("dollarholding", F.col("io_sec") * F.col("own_mktcap"))
        .filter(F.col("dollarholding").isNotNull() & (F.col("dollarholding") != 0))
        .select(
            "source", "holder_id", "security_id", "quarter", "adj_holding", "io_sec", "io_firm",
            "adj_price", "dollarholding", F.col("filled").cast("int").alias("filled"),
        )
    )


def holder_map(filer_registry: DataFrame, fund_registry: DataFrame) -> DataFrame:
    """(source, holder) to managing institution for both report sources."""
    filers = filer_registry.select(F.lit("filer").alias("source"), F.col("filer_id").alias("holder_id"), "institution_id")
    funds = fund_registry.filter(F.col("institution_id").isNotNull()).select(
        F.lit("fund").alias("source"), F.col("fund_id").alias("holder_id"), "institution_id"
    )
    return filers.unionByName(funds)


def institution_positions(filled: DataFrame, holders: DataFrame) -> DataFrame:
    """Roll holder positions up to institutions (partial aggregate, then shuffle)."""
    return (
        filled.join(holders, ["source", "holder_id"])
        .groupBy("source", "institution_id", "security_id", "quarter", "adj_price")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .filter(F.col("dollarholding").isNotNull() & (F.col("dollarholding") != 0))
        .select("source", "institution_id", "security_id", "quarter", "adj_price", *MEASURES)
    )


def source_coverage(positions: DataFrame) -> DataFrame:
    """'both', 'filer_only' or 'fund_only' per institution-quarter."""
    return (
        positions.groupBy("institution_id", "quarter")
        .agg(
            F.max(F.when(F.col("source") == "filer", 1).otherwise(0)).alias("_filer"),
            F.max(F.when(F.col("source") == "fund", 1).otherwise(0)).alias("_fund"),
        )
        .select(
            "institution_id",
            "quarter",
            F.when((F.col("_filer") == 1) & (F.col("_fund") == 1), "both")
            .when(F.col("_filer") == 1, "filer_only")
            .otherwise("fund_only")
            .alias("coverage"),
        )
    )


def holdings_panel(positions: DataFrame, coverage: DataFrame, securities: DataFrame, settings: Settings) -> DataFrame:
    """Merge filer and fund rows per institution-quarter by source precedence."""
    covered = positions.join(coverage, ["institution_id", "quarter"])
    return merged_sources(covered, securities, settings)


def panel_by_quarter(positions: DataFrame, securities: DataFrame, settings: Settings) -> DataFrame:
    """The rows of ``holdings_panel``, brought together once by quarter and part of its institutions.

    The coverage of an institution-quarter is read off its own rows, so the
    positions are computed once, and the result can be written by quarter
    without another shuffle.
    """
    part = F.pmod(F.xxhash64("institution_id"), F.lit(PARTS_A_QUARTER))
    own = Window.partitionBy("quarter", "part", "institution_id")
    filer, fund = (F.max(F.col("source") == source).over(own) for source in ("filer", "fund"))
    covered = (
        positions.withColumn("part", part)
        .repartition("quarter", "part")
        .withColumn("coverage", F.when(filer & fund, "both").when(filer, "filer_only").otherwise("fund_only"))
    )
    return merged_sources(covered, securities, settings, "part").drop("part")


def merged_sources(covered: DataFrame, securities: DataFrame, settings: Settings, *by: str) -> DataFrame:
    """One row per institution, security and quarter from rows with the ``coverage`` of their institution-quarter.

    Filer rows always count.  Fund rows count where the institution has no
    filer rows that quarter, or, where it has both, for securities listed
    outside the precedence country (a NULL country counts as inside).  Each
    measure takes its own maximum over the kept rows.
    """
    abroad = securities.filter(F.col("iso_country") != settings.precedence_country)
    country = abroad.select("security_id", F.lit(True).alias("_abroad"))
    keep = (
        (F.col("source") == "filer")
        | (F.col("coverage") == "fund_only")
        | ((F.col("coverage") == "both") & F.col("_abroad"))
    )
    return (
        covered.join(country, "security_id", "left")
        .filter(keep)
        .groupBy("quarter", *by, "institution_id", "security_id")
        .agg(F.max("adj_price").alias("adj_price"), *[F.max(m).alias(m) for m in MEASURES])
        .select("institution_id", "security_id", "quarter", *by, "adj_price", *MEASURES)
    )


def security_adjustment(panel: DataFrame) -> DataFrame:
    """Total institutional ownership per security-quarter and its 100% capping factor."""
    return (
        panel.groupBy("security_id", "quarter")
        .agg(F.sum("io_sec").alias("io_total"))
        .withColumn("adjf", F.greatest(F.col("io_total"), F.lit(1.0)))
    )


def firm_adjustment(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Total ownership of firm value per company-quarter and its capping factor."""
    return (
        panel.select("security_id", "quarter", "io_firm")
        .join(bounded_broadcast(master.select("security_id", "company_id"), MAX_SENT_ROWS), "security_id")
        .groupBy("company_id", "quarter")
        .agg(F.sum("io_firm").alias("io_total"))
        .withColumn("adjf", F.greatest(F.col("io_total"), F.lit(1.0)))
    )


def managing_institutions(entities: DataFrame, holders: DataFrame) -> DataFrame:
    """The entities to which ``holder_map`` assigns holders; only they hold panel rows."""
    ids = holders.select(F.col("institution_id").alias("entity_id"))
    return entities.join(ids, "entity_id", "left_semi")


def _institution_attributes(entities: DataFrame) -> DataFrame:
    return entities.select(
        F.col("entity_id").alias("institution_id"), F.col("iso_country").alias("inst_country"), "entity_sub_type"
    )


def _company_countries(master: DataFrame, entities: DataFrame) -> DataFrame:
    """Per security: remapped company and the company entity's country."""
    comp = entities.select(F.col("entity_id").alias("company_id"), F.col("iso_country").alias("sec_country"))
    return master.select("security_id", "company_id").join(comp, "company_id")


def adjusted_security_holdings(
    panel: DataFrame, sec_adj: DataFrame, sec_cap: DataFrame, master: DataFrame, entities: DataFrame,
    institutions: DataFrame | None = None,
) -> DataFrame:
    """Scale each stake by its security's capping factor and attach countries and holder type.

    ``institutions`` may name the entities that manage holders, if known.
    """
    attributes = _institution_attributes(entities if institutions is None else institutions)
    factors = (
        sec_adj.select("security_id", "quarter", "adjf")
        .join(sec_cap.filter(F.col("own_mktcap") != 0).select("security_id", "quarter"), ["security_id", "quarter"])
        .join(bounded_broadcast(_company_countries(master, entities), MAX_SENT_ROWS), "security_id")
    )
    return (
        panel.filter(F.col("io_sec").isNotNull())
        .join(factors, ["security_id", "quarter"])
        .join(bounded_broadcast(attributes, MAX_SENT_ROWS), "institution_id")
        .select(
            "institution_id",
            "security_id",
            "quarter",
            "company_id",
            (F.col("io_sec") / F.col("adjf")).alias("io"),
            F.col("io_sec").alias("io_unadj"),
            (F.col("adj_holding") / F.col("adjf")).alias("adj_holding"),
            (F.col("dollarholding") / F.col("adjf")).alias("dollarholding"),
            "adjf",
            "inst_country",
            "sec_country",
            "entity_sub_type",
        )
    )


def firm_holdings(
    panel: DataFrame, master: DataFrame, entities: DataFrame, countries: DataFrame, settings: Settings | None = None,
    institutions: DataFrame | None = None,
) -> DataFrame:
    """Sum stakes over a company's securities per institution-quarter, tagged by holder type.

    Few institutions hold more than one security of a company, so stakes are
    brought together by company and quarter, where the capping factor needs
    them too, and summed there.  ``institutions`` may name the entities that
    manage holders, if known.
    """
    sums = (
        panel.filter(F.col("io_firm").isNotNull())
        .join(bounded_broadcast(_company_countries(master, entities), MAX_SENT_ROWS), "security_id")
        .select("institution_id", "company_id", "quarter", "sec_country", "io_firm", "dollarholding")
        .repartition("company_id", "quarter")
        .groupBy("institution_id", "company_id", "quarter", "sec_country")
        .agg(F.sum("io_firm").alias("io_firm"), F.sum("dollarholding").alias("dollarholding"))
    )
    holders = (
        _institution_attributes(entities if institutions is None else institutions)
        .join(countries.select(F.col("iso").alias("inst_country"), "region"), "inst_country")
        .withColumn("cat_institution", investor_category("entity_sub_type"))
        .filter(F.col("cat_institution").isNotNull())
        .withColumn("inst_origin", holder_origin("region", bool(settings and settings.as_written)))
        .drop("region")
    )
    return (
        sums.join(bounded_broadcast(holders, MAX_SENT_ROWS), "institution_id")
        .select(
            "institution_id", "company_id", "quarter", "io_firm", "dollarholding", "inst_country",
            "sec_country", "entity_sub_type", "cat_institution", "inst_origin",
        )
    )


def adjusted_firm_holdings(firm: DataFrame, firm_adj: DataFrame) -> DataFrame:
    """Scale each institution's firm stake by the company's capping factor."""
    return firm.join(firm_adj.select("company_id", "quarter", "adjf"), ["company_id", "quarter"]).select(
        "institution_id",
        "company_id",
        "quarter",
        (F.col("io_firm") / F.col("adjf")).alias("io"),
        F.col("io_firm").alias("io_unadj"),
        (F.col("dollarholding") / F.col("adjf")).alias("dollarholding"),
        "adjf",
        "inst_country",
        "sec_country",
        "entity_sub_type",
        "cat_institution",
        "inst_origin",
    )
