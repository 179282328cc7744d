"""Written intermediate tables of one run, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from holdwise.session import shared_dir


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for the tables of one run.

    Writing a table and reading it back cuts its lineage, so a lost executor
    costs at most the work since the last written table.  Results read from
    these tables lazily, which is why the folder outlives the call.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read from the written files."""
        self.count += 1
        path = f"{self.path}/{self.count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
