"""Watch report streams for holders whose next quarterly report is overdue.

Each micro-batch is reduced to when every holder first reported each quarter,
and merged with what earlier batches showed.  The merge takes minima and
maxima, so the order of files, the size of batches and a batch repeated after
a stop change nothing.  The alerts are derived anew from the merged table
after each batch and published as a whole: a late report completes its alert,
and a report that was in time but is read late withdraws it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import quarter_end_date, quarter_key, shift_period
from holdwise.plans.store import TableStore
from holdwise.streaming.upsert import report_stream

#: Days after a quarter's end at which its report is due.
DAYS_TO_REPORT = 60

HOLDER = ["source", "holder_id"]


def deadline(quarter: Column) -> Column:
    """Midnight UTC of the day on which the report of ``quarter`` is due."""
    return F.timestamp_seconds(F.unix_date(F.date_add(quarter_end_date(quarter), DAYS_TO_REPORT)).cast("long") * 86_400)


def reported_quarters(rows: DataFrame) -> DataFrame:
    """Per holder and quarter: first delivery, last report before the next one was due, latest delivery.

    Rows without a holder or date stay as rows of their own, because the time
    of their delivery still tells how far the streams have come.
    """
    rows = rows.withColumn("quarter", quarter_key("report_date"))
    early = F.col("load_ts") < deadline(shift_period("quarter", 1))
    return rows.groupBy(*HOLDER, "quarter").agg(
        F.min("load_ts").alias("first_at"),
        F.max(F.when(early, F.col("report_date"))).alias("last_report_date"),
        F.max("load_ts").alias("latest"),
    )


def merge_reported(rows: DataFrame) -> DataFrame:
    """One row per holder and quarter from the tables of several batches."""
    return rows.groupBy(*HOLDER, "quarter").agg(
        F.min("first_at").alias("first_at"), F.max("last_report_date").alias("last_report_date"), F.max("latest").alias("latest")
    )


def overdue_reports(reported: DataFrame, settings: Settings) -> DataFrame:
    """Quarters that a holder did not report in time although it had reported the one before."""
    now = reported.agg(F.max("latest").alias("now"))
    known = reported.filter("holder_id is not null and quarter is not null")
    due = known.filter("last_report_date is not null").select(*HOLDER, shift_period("quarter", 1).alias("quarter"), "last_report_date")
    due = due.filter(F.col("quarter").between(settings.first_quarter, settings.last_quarter))
    return (
        due.join(F.broadcast(now), deadline(F.col("quarter")) <= F.col("now"))
        .join(known.select(*HOLDER, "quarter", F.col("first_at").alias("arrived_at")), [*HOLDER, "quarter"], "left")
        .filter(F.col("arrived_at").isNull() | (F.col("arrived_at") >= deadline(F.col("quarter"))))
        .select(*HOLDER, "quarter", "last_report_date", "arrived_at")
    )


class OverdueWatch:
    """Alerts on overdue reports, kept current by the report streams."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"
        self.store = TableStore(spark, root)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the reported quarters, then publish the alerts."""
        reported, known = reported_quarters(batch), self.store.read("reported_quarters")
        if known is not None:
            reported = merge_reported(reported.unionByName(known))
        reported = self.store.publish("reported_quarters", reported, note=str(batch_id))
        self.store.publish("overdue_reports", overdue_reports(reported, self.settings), note=str(batch_id))

    def run(self, fund_path: str, filer_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Consume both streams; with ``available_now`` stop once all delivered files are read."""
        funds, filers = report_stream(self.spark, fund_path, "fund", max_files_per_trigger), report_stream(
            self.spark, filer_path, "filer", max_files_per_trigger
        )
        writer = funds.unionByName(filers).writeStream.foreachBatch(self.take).option("checkpointLocation", self.checkpoint)
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
        if available_now:
            query.awaitTermination()
        return query

    def alerts(self) -> DataFrame:
        """The alerts as of the last complete batch."""
        found = self.store.read("overdue_reports")
        if found is not None:
            return found
        schema = "source string, holder_id string, quarter int, last_report_date date, arrived_at timestamp"
        return self.spark.createDataFrame([], schema)
