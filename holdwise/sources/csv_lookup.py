"""Comma-separated lookups: exchange countries and world market weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.sources.schemas import SCHEMAS

CSV_LOOKUPS = ("exchange_country", "world_weights")


def load_csv_lookup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Load a CSV lookup with a header line into its declared typed columns.

    Columns are taken by position (the header names are not trusted) and a
    malformed line fails the read instead of turning into NULLs.  Empty quoted
    fields stay empty strings rather than becoming NULL.
    """
    if name not in CSV_LOOKUPS:
        raise ValueError(f"{name} is not a CSV lookup; expected one of {CSV_LOOKUPS}")
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("emptyValue", "")
        .csv(path)
    )
