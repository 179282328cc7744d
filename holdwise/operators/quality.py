"""Data-quality jobs that return tables: stage profiles and key reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame, table_name: str, holder_col: str | None, value_col: str, zero_col: str) -> DataFrame:
    """Row count, distinct keys and problem-row counts of one raw table.

    Exact repeats are counted by grouping on every column (a partial
    aggregate), and all other counts are taken from that grouped table.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    holders = F.count_distinct(holder_col) if holder_col else F.lit(None)
    return grouped.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_rows"),
        F.count_distinct("security_id").cast("long").alias("n_securities"),
        holders.cast("long").alias("n_holders"),
        F.coalesce(F.sum(F.when(F.col(value_col).isNull(), n)), F.lit(0)).cast("long").alias("n_null_value"),
        F.coalesce(F.sum(F.when(F.col(zero_col) == 0, n)), F.lit(0)).cast("long").alias("n_zero"),
        F.coalesce(F.sum(F.when(F.col(value_col) < 0, n)), F.lit(0)).cast("long").alias("n_negative"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("n_repeated"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def stage_audit(fund_holdings: DataFrame, filer_holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """One profile row each for the fund, filer and price tables."""
    return (
        profile_table(fund_holdings, "fund_holdings", "fund_id", "adj_holding", "adj_holding")
        .unionByName(profile_table(filer_holdings, "filer_holdings", "filer_id", "adj_holding", "adj_holding"))
        .unionByName(profile_table(prices, "security_prices", None, "adj_price", "adj_shares_outstanding"))
    )


def reconcile_keys(baseline: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of an earlier result whose keys are missing from the current one."""
    return baseline.join(current.select(*keys).distinct(), keys, "left_anti")


def profile_stage(df: DataFrame, stage: str, holder_col: str, flag, flag_name: str) -> DataFrame:
    """Rows, distinct securities and holders, and rows meeting ``flag`` in one stage."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("security_id").cast("long").alias("n_securities"),
        F.count_distinct(holder_col).cast("long").alias("n_holders"),
        F.count_if(flag).cast("long").alias("n_flagged"),
    ).select(F.lit(stage).alias("stage"), "n_rows", "n_securities", "n_holders", F.lit(flag_name).alias("flag"), "n_flagged")


def stage_profile(stages: dict[str, DataFrame]) -> DataFrame:
    """Profile of the panel-build stages: rows, distinct keys and a watched condition.

    ``stages`` maps stage names to their DataFrames; each stage is profiled
    with the condition worth watching at that point of the build.
    """
    checks = {
        "latest_reports": ("holder_id", F.col("adj_holding").isNull() | (F.col("adj_holding") == 0), "null_or_zero_holding"),
        "valued_positions": ("holder_id", F.col("adj_holding").isNotNull() & F.col("io_sec").isNull(), "no_share_count"),
        "clean_positions": ("holder_id", F.col("dollarholding").isNull(), "value_missing"),
        "gap_fill_plan": ("holder_id", F.col("fill") == 1, "fillable_gap"),
        "filled_positions": ("holder_id", F.col("filled") == 1, "filled_row"),
        "institution_positions": ("institution_id", F.col("source") == "fund", "fund_row"),
        "holdings_panel": ("institution_id", F.col("io_sec") > 1, "stake_above_shares"),
        "adjusted_security_holdings": ("institution_id", F.col("adjf") > 1, "capped_stake"),
    }
    frames = []
    for name, (holder, flag, label) in checks.items():
        df = stages[name]
        if name == "gap_fill_plan":
            df = df.withColumn("security_id", F.lit(None).cast("string"))
        frames.append(profile_stage(df, name, holder, flag, label))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fill_audit(latest: DataFrame, valued: DataFrame, clean: DataFrame, filled: DataFrame) -> DataFrame:
    """Per holder-quarter: positions reported, valued, kept by cleaning, carried into
    the quarter from an earlier report, and kept after quarter-end revaluation.

    Each stage contributes partial counts to one union, summed in a single
    aggregate, so no stage is joined to another.
    """
    key = ["source", "holder_id", "quarter"]
    names = ["n_reported", "n_valued", "n_clean", "n_carried", "n_kept"]

    def counts(df: DataFrame, column: str, cond=None) -> DataFrame:
        rows = df if cond is None else df.filter(cond)
        return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).select(
            *key, *[(F.col("_n") if n == column else F.lit(0).cast("long")).alias(n) for n in names]
        )

    parts = [
        counts(latest, "n_reported"),
        counts(valued, "n_valued"),
        counts(clean, "n_clean"),
        counts(filled, "n_carried", F.col("filled") == 1),
        counts(filled, "n_kept"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*key).agg(*[F.sum(n).cast("long").alias(n) for n in names])
