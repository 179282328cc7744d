"""A folder of published tables with atomic, append-only version commits.

Each publish writes a complete new version folder, then appends one commit
record.  Readers resolve a table through its latest commit, so a stopped or
failed write is never visible, a rerun replaces a table without mixing rows
of two runs, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("manifest", T.StringType(), True),
    ]
)

# A partition manifest referring to more version folders than this is
# rewritten into a single version on the next partition publish.
MAX_MANIFEST_PATHS = 16


def new_version() -> str:
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: list[str] | None = None,
        note: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and commit it.

        Partitioned tables are written through a rebalance on the partition
        column: adaptive execution coalesces small output partitions and
        splits oversized ones (a hot quarter cannot become one giant task or
        file), so each partition folder holds a few files of the advisory
        size, with no sampling pass over the data.  The rebalance moves every
        row, so turn it off for rows that already lie together by partition.
        ``cluster_by`` columns sort rows within each file, which tightens
        Parquet min/max statistics for filters on those keys.
        """
        version = new_version()
        path = f"{self.root}/{name}/version-{version}"
        out = df
        if partition_by:
            out = out.hint("rebalance", partition_by) if rebalance else out
            out = out.sortWithinPartitions(partition_by, *(cluster_by or []))
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
            F.lit(note).cast("string").alias("note"),
            F.lit(None).cast("string").alias("manifest"),
        )
        record.write.mode("append").parquet(self._commits_path(name))
        return self._read_path(path, df.schema)

    def publish_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        replaced: list,
        cluster_by: list[str] | None = None,
        note: str | None = None,
    ) -> DataFrame:
        """Replace only the ``replaced`` partition values of table ``name`` with ``df``.

        ``df`` holds the new rows of those values only.  They are written as a
        new version folder, and the commit record carries a manifest mapping
        every partition value to the version folder that holds it, so
        untouched partitions are neither recomputed nor copied.  When the
        manifest would refer to too many folders, the partitions outside the
        folder holding the most of them are rewritten into one new folder.
        """
        last = self.latest_commit(name)
        manifest: dict[str, str] = {}
        if last is not None:
            if not last["manifest"]:
                raise ValueError(f"table {name} was not published by partitions")
            manifest = json.loads(last["manifest"])["parts"]
        version = new_version()
        path = f"{self.root}/{name}/version-{version}"
        out = df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *(cluster_by or []))
        out.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        for value in replaced:
            manifest[str(value)] = path
        if len(set(manifest.values())) > MAX_MANIFEST_PATHS:
            # Gather every partition outside the folder holding the most partitions
            # into one new folder: the rewrite covers the partitions replaced since
            # that folder was written, not the whole table.
            held = Counter(manifest.values())
            main = max(held, key=lambda p: (held[p], p))
            movers = {k: v for k, v in manifest.items() if v != main}
            moved = self._read_manifest(movers, df.schema, partition_by)
            path = f"{self.root}/{name}/version-{new_version()}"
            moved.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *(cluster_by or [])).write.mode(
                "errorifexists"
            ).partitionBy(partition_by).parquet(path)
            manifest.update({k: path for k in movers})
        record = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
            F.lit(note).cast("string").alias("note"),
            F.lit(json.dumps({"column": partition_by, "parts": manifest}, sort_keys=True)).alias("manifest"),
        )
        record.write.mode("append").parquet(self._commits_path(name))
        return self._read_manifest(manifest, df.schema, partition_by)

    def adopt_partitions(
        self, name: str, path: str, schema: T.StructType, partition_by: str, values: list, note: str | None = None
    ) -> DataFrame:
        """Commit an already written version folder, partitioned by ``partition_by``, as table ``name``.

        Nothing is copied: the commit's manifest maps every one of ``values``
        to ``path``, so later partition publishes replace values one by one.
        The folder must stay in place, as every committed version does.
        """
        if self.latest_commit(name) is not None:
            raise ValueError(f"table {name} already has a version")
        manifest = {str(v): path for v in values}
        record = self.spark.range(1).select(
            F.lit(new_version()).alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
            F.lit(note).cast("string").alias("note"),
            F.lit(json.dumps({"column": partition_by, "parts": manifest}, sort_keys=True)).alias("manifest"),
        )
        record.write.mode("append").parquet(self._commits_path(name))
        return self._read_manifest(manifest, schema, partition_by)

    def _read_manifest(self, manifest: dict[str, str], schema: T.StructType, partition_by: str) -> DataFrame:
        by_path: dict[str, list[str]] = {}
        for value, path in manifest.items():
            by_path.setdefault(path, []).append(value)
        kind = schema[partition_by].dataType
        frames = [
            self._read_path(path, schema).filter(F.col(partition_by).isin(*[F.lit(v).cast(kind) for v in values]))
            for path, values in sorted(by_path.items())
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_path(name))
        except AnalysisException:
            return None

    def latest_commit(self, name: str):
        commits = self.commits(name)
        if commits is None:
            return None
        return commits.orderBy(F.col("version").desc()).first()

    def _read_path(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed version of ``name``, or None if never published."""
        last = self.latest_commit(name)
        if last is None:
            return None
        if last["manifest"]:
            if schema is None:
                raise ValueError("a table published by partitions is read with its schema")
            manifest = json.loads(last["manifest"])
            return self._read_manifest(manifest["parts"], schema, manifest["column"])
        if schema is None:
            return self.spark.read.parquet(last["path"])
        return self._read_path(last["path"], schema)
