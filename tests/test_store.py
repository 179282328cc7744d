import datetime

from holdwise.operators import reports
from holdwise.plans.store import TableStore


def test_publish_replaces_and_unfinished_versions_stay_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.read("t") is None
    first = spark.createDataFrame([(1, 202001), (2, 202002)], "k int, quarter int")
    store.publish("t", first, partition_by="quarter", cluster_by=["k"])
    second = spark.createDataFrame([(3, 202001)], "k int, quarter int")
    store.publish("t", second, partition_by="quarter", cluster_by=["k"])
    assert [tuple(r) for r in store.read("t", second.schema).collect()] == [(3, 202001)]
    # A version folder written without its commit (a stopped run) is never read.
    spark.createDataFrame([(9, 202001)], "k int, quarter int").write.parquet(f"{scratch_dir}/t/version-zzz")
    assert [tuple(r) for r in store.read("t", second.schema).collect()] == [(3, 202001)]


def test_partition_publish_replaces_only_named_partitions(spark, scratch_dir):
    from holdwise.plans import store as S

    store = TableStore(spark, scratch_dir)
    schema = "k int, quarter int"
    store.publish_partitions("p", spark.createDataFrame([(1, 1), (2, 2), (3, 3)], schema), "quarter", [1, 2, 3])
    got = store.publish_partitions("p", spark.createDataFrame([(20, 2)], schema), "quarter", [2, 4])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (3, 3), (20, 2)]
    first = spark.createDataFrame([(20, 2)], schema)
    assert sorted(tuple(r) for r in store.read("p", first.schema).collect()) == [(1, 1), (3, 3), (20, 2)]
    # Replacing many different partitions one at a time ends in a rewrite that gathers them.
    values = list(range(10, 10 + S.MAX_MANIFEST_PATHS + 1))
    store.publish_partitions("q", spark.createDataFrame([(v, v) for v in values], schema), "quarter", values)
    for v in values:
        store.publish_partitions("q", spark.createDataFrame([(-v, v)], schema), "quarter", [v])
    import json

    manifest = json.loads(store.latest_commit("q")["manifest"])
    assert len(set(manifest["parts"].values())) <= S.MAX_MANIFEST_PATHS
    assert sorted(tuple(r) for r in store.read("q", first.schema).collect()) == sorted((-v, v) for v in values)


def test_gathering_folders_leaves_untouched_partitions_in_place(spark, scratch_dir):
    import json

    from holdwise.plans import store as S

    store = TableStore(spark, scratch_dir)
    schema = "k int, quarter int"
    values = list(range(100, 140))
    store.publish_partitions("r", spark.createDataFrame([(v, v) for v in values], schema), "quarter", values)
    main = json.loads(store.latest_commit("r")["manifest"])["parts"][str(values[-1])]
    replaced = values[: S.MAX_MANIFEST_PATHS + 1]
    for v in replaced:
        store.publish_partitions("r", spark.createDataFrame([(-v, v)], schema), "quarter", [v])
    parts = json.loads(store.latest_commit("r")["manifest"])["parts"]
    # The gather leaves the main folder and one gathered folder; the last replacement adds a third.
    assert len(set(parts.values())) == 3
    assert all(parts[str(v)] == main for v in values if v not in replaced)
    expected = sorted([(-v, v) for v in replaced] + [(v, v) for v in values if v not in replaced])
    assert sorted(tuple(r) for r in store.read("r", spark.createDataFrame([], schema).schema).collect()) == expected


def test_adopting_a_written_folder_commits_it_without_a_copy(spark, scratch_dir):
    import json

    import pytest

    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([(1, 1), (2, 2)], "k int, quarter int")
    folder = f"{scratch_dir}/written"
    df.write.partitionBy("quarter").parquet(folder)
    got = store.adopt_partitions("a", folder, df.schema, "quarter", [1, 2, 3], note="7")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (2, 2)]
    last = store.latest_commit("a")
    assert last["note"] == "7" and set(json.loads(last["manifest"])["parts"].values()) == {folder}
    with pytest.raises(ValueError):
        store.adopt_partitions("a", folder, df.schema, "quarter", [1], note="8")
    store.publish_partitions("a", spark.createDataFrame([(9, 2)], "k int, quarter int"), "quarter", [2])
    assert sorted(tuple(r) for r in store.read("a", df.schema).collect()) == [(1, 1), (9, 2)]


def test_current_reports_come_out_by_quarter(spark):
    """They are written by quarter without being moved again, into a bounded number of files."""
    rows = [(f"F{k % 7}", f"S{k}", datetime.date(2020, 1 + k % 12, 1), 1.0, datetime.datetime(2021, 1, 1)) for k in range(500)]
    filers = spark.createDataFrame(rows, "filer_id string, security_id string, report_date date, adj_holding double, load_ts timestamp")
    found = reports.report_ingest(filers.limit(0).withColumnRenamed("filer_id", "fund_id"), filers)
    assert "hashpartitioning(quarter" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 500
