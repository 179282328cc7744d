"""Reading the input tables of a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdwise.session import bounded_broadcast
from holdwise.sources.schemas import FIXED_LOOKUPS, SCHEMAS


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Typed scan of one input table stored as Parquet at ``path``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Inputs:
    """All input tables of the holdings jobs, as lazy DataFrames."""

    fund_holdings: DataFrame
    filer_holdings: DataFrame
    security_prices: DataFrame
    sec_coverage: DataFrame
    sec_codes: DataFrame
    entity_master: DataFrame
    fund_registry: DataFrame
    filer_registry: DataFrame
    exchange_country: DataFrame
    world_weights: DataFrame
    country_tiers: DataFrame
    dual_listings: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read every table ``<folder>/<name>.parquet`` with its declared schema.

        The fixed-size lookups are broadcast-hinted after a row-count check.
        """
        frames = {}
        for name in SCHEMAS:
            df = read_source(spark, name, table_path(folder, name))
            if name in FIXED_LOOKUPS:
                df = bounded_broadcast(df, 100_000)
            frames[name] = df
        return cls(**frames)
