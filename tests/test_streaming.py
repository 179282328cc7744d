"""Streamed upserts equal the batch ingest whatever the batching, order and restarts."""

from pyspark.sql import functions as F

from holdwise.operators import reports
from holdwise.sources.tables import read_source
from holdwise.streaming.upsert import ReportUpsert
from tests.conftest import assert_same_rows


def _split(df, path, parts):
    """Write ``df`` as ``parts`` files, each a delivery, in shuffled load order."""
    for k in range(parts):
        df.filter(F.pmod(F.hash("security_id", "report_date", "load_ts"), F.lit(parts)) == k).coalesce(1).write.parquet(
            f"{path}/delivery-{k:02d}"
        )


def test_upsert_with_restarts_equals_ingest(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    fund = read_source(spark, "fund_holdings", f"{folder}/fund_holdings.parquet")
    filer = read_source(spark, "filer_holdings", f"{folder}/filer_holdings.parquet")
    _split(fund, f"{scratch_dir}/in/fund", 4)
    _split(filer, f"{scratch_dir}/in/filer", 3)
    upsert = ReportUpsert(spark, f"{scratch_dir}/target")
    fund_glob, filer_glob = f"{scratch_dir}/in/fund/delivery-0[0-1]/*.parquet", f"{scratch_dir}/in/filer/delivery-00/*.parquet"
    upsert.run(fund_glob, filer_glob, max_files_per_trigger=1)
    partial = upsert.table().count()
    assert 0 < partial
    # Restart on the same checkpoint with everything delivered; batches of one file each.
    upsert_again = ReportUpsert(spark, f"{scratch_dir}/target")
    upsert_again.run(f"{scratch_dir}/in/fund/delivery-0[0-1]/*.parquet", filer_glob, max_files_per_trigger=1)
    assert upsert_again.table().count() == partial
    expected = reports.report_ingest(fund, filer).drop("n_versions")
    # A fresh target fed every delivery, as a comparison of the final state.
    full = ReportUpsert(spark, f"{scratch_dir}/full")
    full.run(f"{scratch_dir}/in/fund/*/*.parquet", f"{scratch_dir}/in/filer/*/*.parquet", max_files_per_trigger=2)
    assert_same_rows(full.table().collect(), expected.collect())


def test_compaction_keeps_the_merged_rows(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    fund = read_source(spark, "fund_holdings", f"{folder}/fund_holdings.parquet")
    filer = read_source(spark, "filer_holdings", f"{folder}/filer_holdings.parquet")
    _split(fund, f"{scratch_dir}/in/fund", 4)
    _split(filer, f"{scratch_dir}/in/filer", 2)
    upsert = ReportUpsert(spark, f"{scratch_dir}/target")
    upsert.run(f"{scratch_dir}/in/fund/delivery-0[0-1]/*.parquet", f"{scratch_dir}/in/filer/delivery-00/*.parquet", 1)
    upsert.compact()
    upsert.run(f"{scratch_dir}/in/fund/delivery-0[0-1]/*.parquet", f"{scratch_dir}/in/filer/delivery-00/*.parquet", 1)
    later = ReportUpsert(spark, f"{scratch_dir}/target2")
    # Everything, compacted mid-way and again at the end.
    later.run(f"{scratch_dir}/in/fund/delivery-0[0-1]/*.parquet", f"{scratch_dir}/in/filer/delivery-00/*.parquet", 1)
    later.compact()
    later.run(f"{scratch_dir}/in/fund/*/*.parquet", f"{scratch_dir}/in/filer/*/*.parquet", 1)
    expected = reports.report_ingest(fund, filer).drop("n_versions")
    assert_same_rows(later.table().collect(), expected.collect())
    later.compact()
    assert_same_rows(later.table().collect(), expected.collect())


def test_replayed_batch_changes_nothing(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    fund = read_source(spark, "fund_holdings", f"{folder}/fund_holdings.parquet").limit(500)
    upsert = ReportUpsert(spark, f"{scratch_dir}/target")
    batch = reports.unify_reports(fund, fund.withColumnRenamed("fund_id", "filer_id").limit(0))
    upsert._append_batch(batch, 0)
    once = upsert.table().collect()
    upsert._append_batch(batch, 0)
    assert_same_rows(upsert.table().collect(), once)


def test_compaction_rewrites_only_the_quarters_new_deltas_touch(spark, data_dir, scratch_dir):
    import json

    from holdwise.functions.periods import quarter_key

    folder = f"{data_dir}/odd"
    fund = read_source(spark, "fund_holdings", f"{folder}/fund_holdings.parquet")
    filer = read_source(spark, "filer_holdings", f"{folder}/filer_holdings.parquet")
    fund.write.parquet(f"{scratch_dir}/in/fund/delivery-00")
    filer.write.parquet(f"{scratch_dir}/in/filer/delivery-00")
    fund_glob, filer_glob = f"{scratch_dir}/in/fund/delivery-*/*.parquet", f"{scratch_dir}/in/filer/delivery-*/*.parquet"
    upsert = ReportUpsert(spark, f"{scratch_dir}/target")
    upsert.run(fund_glob, filer_glob)
    upsert.compact()
    first = json.loads(upsert.store.latest_commit("current")["manifest"])["parts"]

    # A correction of one quarter's fund rows, delivered after everything else (made up for the test).
    keyed = fund.filter(F.col("fund_id").isNotNull() & F.col("security_id").isNotNull())
    quarter = keyed.groupBy(quarter_key("report_date").alias("q")).count().orderBy(F.col("count").desc(), "q").first()["q"]
    latest = fund.agg(F.max("load_ts")).first()[0]
    late = keyed.filter(quarter_key("report_date") == quarter).withColumn(
        "adj_holding", F.col("adj_holding") + 1
    ).withColumn("load_ts", F.lit(latest) + F.expr("INTERVAL 1 DAY"))
    late.write.parquet(f"{scratch_dir}/in/fund/delivery-01")
    upsert.run(fund_glob, filer_glob)
    upsert.compact()
    second = json.loads(upsert.store.latest_commit("current")["manifest"])["parts"]

    assert second[str(quarter)] != first[str(quarter)]
    assert {k: v for k, v in second.items() if k != str(quarter)} == {k: v for k, v in first.items() if k != str(quarter)}
    expected = reports.report_ingest(fund.unionByName(late), filer).drop("n_versions")
    assert_same_rows(upsert.table().collect(), expected.collect())
