"""Registered queries see files that arrive while the session goes on."""

from pyspark.sql import functions as F
from holdwise.plans import queries
from holdwise.sources.tables import Inputs
from holdwise.streaming.upsert import ReportUpsert


def test_compaction_leaves_a_half_written_batch_for_its_replay(spark, data_dir, scratch_dir):
    inputs = Inputs.from_folder(spark, f"{data_dir}/sf0.001")
    funds = inputs.fund_holdings.select(F.lit("fund").alias("source"), F.col("fund_id").alias("holder_id"), "security_id", "report_date", "adj_holding", "load_ts")
    upsert = ReportUpsert(spark, f"{scratch_dir}/upsert")
    upsert._append_batch(funds.filter("crc32(security_id) % 2 = 0"), 0)
    whole = spark.read.parquet(upsert.deltas)
    half = whole.withColumn("batch", F.lit(1).cast("long")).limit(50)
    half.write.mode("append").partitionBy("batch", "quarter").parquet(upsert.deltas)
    upsert.compact()
    upsert._append_batch(funds.filter("crc32(security_id) % 2 = 1"), 1)
    upsert.compact()
    keys = funds.select("holder_id", "security_id", "report_date").distinct().count()
    assert upsert.table().count() == keys
