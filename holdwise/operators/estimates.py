"""Holder counts and ownership quantiles per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank accuracy of the quantile sketch: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def holder_counts(reports: DataFrame) -> DataFrame:
    """Distinct (source, holder) pairs and report rows per security-quarter.

    The distinct count is exact: holders are de-duplicated per
    (security, quarter, source, holder) with a partial aggregate and then
    counted, which shuffles no more than the positions themselves and needs
    no per-group sketch memory.  An exact count satisfies any error bound an
    estimate would have to meet.
    """
    pairs = reports.groupBy("security_id", "quarter", "source", "holder_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("security_id", "quarter").agg(
        F.count(F.lit(1)).cast("long").alias("n_holders"), F.sum("_rows").cast("long").alias("n_rows")
    )


def ownership_quantiles(ownership: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ownership per issuer country and quarter.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data, with rank error at most ``n / accuracy``.
    """
    q = F.percentile_approx("io", [0.5, 0.9], accuracy)
    return (
        ownership.filter(F.col("io").isNotNull())
        .groupBy("sec_country", "quarter")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select("sec_country", "quarter", "n", F.col("_q")[0].alias("io_p50"), F.col("_q")[1].alias("io_p90"))
    )
