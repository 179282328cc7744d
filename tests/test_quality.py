"""Quality jobs on made-up rows."""

import datetime as dt
import time

import duckdb
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.operators import quality
from holdwise.plans import queries


def test_reconcile_lists_rows_whose_keys_are_gone(spark):
    before = spark.createDataFrame([("I", "A", 1, 1.0), ("I", "B", 1, 2.0), ("J", "A", 1, 3.0)], "i string, s string, q int, v double")
    now = spark.createDataFrame([("I", "A", 1, 9.0), ("J", "A", 1, 3.0), ("J", "A", 1, 3.0)], "i string, s string, q int, v double")
    assert [tuple(r) for r in quality.reconcile_keys(before, now, ["i", "s", "q"]).collect()] == [("I", "B", 1, 2.0)]


def test_stage_audit_counts_problem_rows(spark):
    ts = dt.datetime(2020, 1, 1)
    rows = [("F1", "S1", dt.date(2020, 3, 31), 1.0, ts), ("F1", "S1", dt.date(2020, 3, 31), 1.0, ts),
            ("F2", "S2", dt.date(2020, 3, 31), None, ts), ("F2", "S3", dt.date(2020, 3, 31), 0.0, ts),
            ("F3", None, dt.date(2020, 3, 31), -5.0, ts)]
    fund = spark.createDataFrame(rows, "fund_id string, security_id string, report_date date, adj_holding double, load_ts timestamp")
    filer = spark.createDataFrame([], fund.schema).withColumnRenamed("fund_id", "filer_id")
    prices = spark.createDataFrame([("S1", dt.date(2020, 3, 31), None, 0.0)],
                                   "security_id string, price_date date, adj_price double, adj_shares_outstanding double")
    out = {r.table_name: r for r in quality.stage_audit(fund, filer, prices).collect()}
    f = out["fund_holdings"]
    assert (f.n_rows, f.n_securities, f.n_holders, f.n_null_value, f.n_zero, f.n_negative, f.n_repeated) == (5, 3, 3, 1, 1, 1, 1)
    assert out["filer_holdings"].n_rows == 0 and out["filer_holdings"].n_repeated == 0
    p = out["security_prices"]
    assert (p.n_rows, p.n_holders, p.n_null_value, p.n_zero) == (1, None, 1, 1)


def test_the_sample_closes_at_midnight_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        close = spark.range(1).select(F.unix_seconds(F.lit(queries.sample_close(Settings())))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert close == 1_704_067_200
