"""Keep a table of current report rows up to date from streamed deliveries.

Both report tables are read as file streams.  Every micro-batch is reduced
to one row per report key (latest ``load_ts``, then largest holding) and
appended to the target's delta folder, partitioned by quarter.  The target
is read by merging all deltas with the same reduction.  The reduction is a
maximum over a total order, so it is associative, commutative and
idempotent: batch sizes, arrival order, and a batch replayed after a stop
(at-least-once ``foreachBatch``) cannot change the merged result.  Progress
lives in the streaming checkpoint below the shared folder.

Deltas are partitioned by batch id.  ``compact`` folds every delta up to the
latest batch into a published base table, rewriting only the quarter
partitions the new deltas touch, so a read merges the base with the few
later batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from holdwise.functions.periods import quarter_key
from holdwise.operators.reports import REPORT_KEY
from holdwise.plans.store import TableStore
from holdwise.sources.schemas import SCHEMAS

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("holder_id", T.StringType()),
        T.StructField("security_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("adj_holding", T.DoubleType()),
        T.StructField("load_ts", T.TimestampType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)
COLUMNS = ["source", "holder_id", "security_id", "report_date", "quarter", "adj_holding", "load_ts"]
DELTA_SCHEMA = T.StructType(TARGET_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def report_stream(spark: SparkSession, path: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of one report table (``source`` 'fund' or 'filer') under the unified schema."""
    table = "fund_holdings" if source == "fund" else "filer_holdings"
    holder = "fund_id" if source == "fund" else "filer_id"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(
        F.lit(source).alias("source"), F.col(holder).alias("holder_id"), "security_id", "report_date",
        "adj_holding", "load_ts",
    )


def reduce_versions(rows: DataFrame) -> DataFrame:
    """One row per report key: latest load_ts, then the largest holding (NULL lowest)."""
    keyed = rows.filter(
        F.col("holder_id").isNotNull() & F.col("security_id").isNotNull() & F.col("report_date").isNotNull()
    )
    return (
        keyed.groupBy(*REPORT_KEY)
        .agg(F.max(F.struct("load_ts", "adj_holding")).alias("v"))
        .select(
            *REPORT_KEY,
            F.col("v.adj_holding").alias("adj_holding"),
            F.col("v.load_ts").alias("load_ts"),
            quarter_key("report_date").alias("quarter"),
        )
    )


class ReportUpsert:
    """A target table of current report rows fed by report streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.deltas = f"{self.root}/deltas"
        self.complete = f"{self.root}/complete"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.store = TableStore(spark, f"{self.root}/compacted")

    def _append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's deltas, then record that all of them are there."""
        (
            reduce_versions(batch)
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .partitionBy("batch", "quarter")
            .parquet(self.deltas)
        )
        self.spark.range(batch_id, batch_id + 1).toDF("batch").write.mode("append").parquet(self.complete)

    def _last_complete(self) -> int | None:
        """Newest batch whose deltas are all written; batches are written one after another."""
        try:
            return self.spark.read.schema("batch long").parquet(self.complete).agg(F.max("batch")).first()[0]
        except AnalysisException:
            # No batch has been completed yet: the folder does not exist.
            return None

    def run(self, fund_path: str, filer_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Consume both streams; with ``available_now`` stop once all delivered files are read."""
        stream = report_stream(self.spark, fund_path, "fund", max_files_per_trigger).unionByName(
            report_stream(self.spark, filer_path, "filer", max_files_per_trigger)
        )
        writer = stream.writeStream.foreachBatch(self._append_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def _deltas(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas)
        except AnalysisException:
            # No batch has been written yet: the delta folder does not exist.
            return None

    def _base(self):
        last = self.store.latest_commit("current")
        if last is None:
            return None, -1
        return self.store.read("current", TARGET_SCHEMA), int(last["note"])

    def _merged_quarters(
        self, upto: int | None = None, state: tuple[DataFrame | None, int] | None = None
    ) -> tuple[DataFrame, list[int]]:
        """The current rows of every quarter that deltas after the base touch, and those quarters.

        Deltas newer than the base (up to batch ``upto``) are merged with the
        base rows of the quarters they touch only.  The quarter list has at
        most one entry per quarter, so it is collected.
        """
        fields = TARGET_SCHEMA.fieldNames()
        base, folded = state if state is not None else self._base()
        deltas = self._deltas()
        if deltas is None:
            return self.spark.createDataFrame([], TARGET_SCHEMA), []
        newer = deltas.filter(F.col("batch") > folded)
        if upto is not None:
            newer = newer.filter(F.col("batch") <= upto)
        newer = newer.select(*fields)
        touched = sorted(r["quarter"] for r in newer.select("quarter").distinct().collect())
        rows = newer
        if base is not None and touched:
            rows = base.filter(F.col("quarter").isin(*touched)).select(*fields).unionByName(newer)
        return reduce_versions(rows).select(*fields), touched

    def compact(self) -> None:
        """Fold the deltas written since the last compaction into the base, quarter by quarter.

        Only the quarter partitions that the new deltas touch are merged with
        the base and rewritten; the commit's manifest keeps every other
        quarter pointing at the folder that already holds it, so a small
        delivery costs a small rewrite however large the table is.  A batch that
        was only partly written is left for its replay.
        """
        upto = self._last_complete()
        state = self._base()
        if upto is None or upto <= state[1]:
            return
        rows, touched = self._merged_quarters(upto, state)
        self.store.publish_partitions(
            "current", rows, "quarter", touched, cluster_by=["source", "holder_id", "security_id"], note=str(upto)
        )

    def table(self) -> DataFrame:
        """The current rows: the compacted base, with the quarters later deltas touch merged anew.

        Base rows of untouched quarters are returned as stored (they already
        hold one row per key), so a read after compaction shuffles nothing.
        """
        state = self._base()
        base = state[0]
        merged, touched = self._merged_quarters(state=state)
        if base is None:
            return merged.select(*COLUMNS)
        kept = base.select(*TARGET_SCHEMA.fieldNames())
        if not touched:
            return kept.select(*COLUMNS)
        return kept.filter(~F.col("quarter").isin(*touched)).unionByName(merged).select(*COLUMNS)
