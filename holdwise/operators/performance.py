"""Studies of how portfolios perform, what they lean towards and what their investors force them to trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.periods import shift_period

#: Fewest positions for which a portfolio's leaning is estimated.
LEAST_POSITIONS = 10
#: Share of a variance below which what is left comes from rounding.
ROUNDING = 1e-10


def growth_to_next(sec_cap: DataFrame, quarters: int = 1) -> DataFrame:
    """Price growth of each security over the next ``quarters``, where both prices are above zero."""
    priced = sec_cap.filter("adj_price > 0")
    later = priced.select("security_id", shift_period("quarter", -quarters).alias("quarter"), F.col("adj_price").alias("later"))
    return priced.join(later, ["security_id", "quarter"]).select(
        "security_id", "quarter", "own_mktcap", (F.col("later") / F.col("adj_price")).alias("growth")
    )


def portfolio_returns(panel: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Return of each portfolio over the next quarter, beside that of its securities weighted by market value."""
    counted = F.col("growth").isNotNull()
    value, cap, growth = F.col("dollarholding"), F.col("own_mktcap"), F.col("growth")
    known = F.sum(F.when(counted, value))
    return (
        panel.filter("dollarholding > 0")
        .select("institution_id", "security_id", "quarter", "dollarholding")
        .join(growth_to_next(sec_cap), ["security_id", "quarter"], "left")
        .groupBy("institution_id", "quarter")
        .agg(
            F.count_if(counted).alias("n_positions"),
            (F.sum(value * growth) / known - 1).alias("ret"),
            (F.try_divide(F.sum(cap * growth), F.sum(cap)) - 1).alias("benchmark_ret"),
            (known / F.sum(value)).alias("coverage"),
        )
        .filter("n_positions > 0")
        .withColumn("quarter", shift_period("quarter", 1))
    )


def demand_for_characteristics(panel: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """How position sizes of each portfolio rise with a security's market value and past year's return.

    A least-squares regression per institution and quarter.  Its slopes follow
    from variances and covariances, which are partial aggregates, so no
    portfolio is gathered in one place.
    """
    past = growth_to_next(sec_cap, 4).select("security_id", shift_period("quarter", 4).alias("quarter"), (F.col("growth") - 1).alias("gain"))
    traits = sec_cap.filter("own_mktcap > 0").select("security_id", "quarter", F.log("own_mktcap").alias("size")).join(past, ["security_id", "quarter"])
    held = panel.filter("dollarholding > 0").select("institution_id", "security_id", "quarter", F.log("dollarholding").alias("held"))
    spread = {a + b: F.covar_pop(a, b) for a, b in [("size", "size"), ("gain", "gain"), ("held", "held"), ("size", "gain"), ("size", "held"), ("gain", "held")]}
    means = {f"{c}_mean": F.avg(F.col(c) * F.col(c)) for c in ("size", "gain", "held")}
    sums = (
        held.join(traits, ["security_id", "quarter"])
        .groupBy("institution_id", "quarter")
        .agg(F.count("*").alias("n_positions"), *(c.alias(name) for name, c in (spread | means).items()))
        .filter(F.col("n_positions") >= LEAST_POSITIONS)
    )
    size, gain, held, both = (F.col(c) for c in ("sizesize", "gaingain", "heldheld", "sizegain"))
    rest = size * gain - both * both
    varied = [F.col(c + c) > ROUNDING**2 * F.col(f"{c}_mean") for c in ("size", "gain", "held")]
    solvable = varied[0] & varied[1] & varied[2] & (rest > ROUNDING * size * gain)
    b_size = (F.col("sizeheld") * gain - F.col("gainheld") * both) / rest
    b_return = (F.col("gainheld") * size - F.col("sizeheld") * both) / rest
    explained = (F.col("b_size") * F.col("sizeheld") + F.col("b_return") * F.col("gainheld")) / held
    return (
        sums.withColumns({"b_size": F.when(solvable, b_size), "b_return": F.when(solvable, b_return)})
        .select("institution_id", "quarter", "n_positions", "b_size", "b_return", F.when(solvable, explained).alias("r2"))
    )


def fund_flows(filled: DataFrame, sec_cap: DataFrame) -> DataFrame:
    """Money that investors put into (above 0) or took out of each fund, as a share of its grown portfolio.

    ``quarter`` is the later of the two quarters compared.
    """
    growth = growth_to_next(sec_cap).select("security_id", "quarter", "growth")
    priced = growth.select("security_id", shift_period("quarter", 1).alias("quarter"), F.lit(True).alias("priced"))
    held = filled.filter("source = 'fund' and dollarholding > 0").select("holder_id", "security_id", "quarter", "dollarholding")
    value = F.col("dollarholding")
    # Both quarters of a comparison are summed in one pass, as positions are many and quarters of funds few.
    sums = (
        held.join(growth.join(priced, ["security_id", "quarter"], "full"), ["security_id", "quarter"])
        .groupBy("holder_id", "quarter")
        .agg(F.sum(value * F.col("growth")).alias("grown"), F.sum(F.when(F.col("priced"), value)).alias("later"))
    )
    none = F.lit(None).cast("double")
    compared = F.array(
        F.struct(shift_period("quarter", 1).alias("quarter"), F.col("grown"), none.alias("later")),
        F.struct(F.col("quarter"), none.alias("grown"), F.col("later")),
    )
    flow = F.col("later") / F.col("grown") - 1
    return (
        sums.select("holder_id", F.inline(compared))
        .groupBy("holder_id", "quarter")
        .agg(F.max("grown").alias("grown"), F.max("later").alias("later"))
        .filter("grown is not null and later is not null")
        .select("holder_id", "quarter", F.when(F.abs(flow) < 1e-9, 0.0).otherwise(F.least(flow, F.lit(1.0))).alias("flow"))
    )


def flow_pressure(filled: DataFrame, sec_cap: DataFrame, flows: DataFrame) -> DataFrame:
    """Ownership of each security that funds traded only because their investors paid in or took out money.

    A fund is expected to trade all it held in proportion to its flow.
    """
    trade = F.col("flow") * F.col("io_sec")
    none = F.lit(0.0)
    return (
        filled.filter("source = 'fund' and dollarholding > 0")
        .select("holder_id", "security_id", "quarter", "io_sec")
        .join(growth_to_next(sec_cap).select("security_id", "quarter"), ["security_id", "quarter"], "left_semi")
        .withColumn("quarter", shift_period("quarter", 1))
        .join(flows, ["holder_id", "quarter"])
        .groupBy("security_id", "quarter")
        .agg(
            F.count_if(F.col("flow") > 0).alias("n_inflow"),
            F.count_if(F.col("flow") < 0).alias("n_outflow"),
            F.coalesce(F.sum(F.when(trade > 0, trade)), none).alias("io_bought"),
            F.coalesce(-F.sum(F.when(trade < 0, trade)), none).alias("io_sold"),
        )
    )
