"""Alerts on overdue reports, whatever the order of files, the batches and stops.  All rows are made up."""

import datetime as dt

from holdwise.config import Settings
from holdwise.streaming.overdue import OverdueWatch
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc


def _write(spark, path, rows, holder="fund_id"):
    schema = f"{holder} string, security_id string, report_date date, adj_holding double, load_ts timestamp"
    spark.createDataFrame([(h, "S", day, 1.0, at) for h, day, at in rows], schema).coalesce(1).write.parquet(path)


def _day(text):
    return dt.date.fromisoformat(text)


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_alerts_follow_the_streams(spark, scratch_dir):
    funds, filers = f"{scratch_dir}/funds", f"{scratch_dir}/filers"
    first = [
        ("on time", _day("2022-12-31"), _at("2023-01-20")), ("on time", _day("2023-03-31"), _at("2023-05-29T23:59:59")),
        ("late", _day("2022-11-30"), _at("2023-01-20")), ("late", _day("2022-12-31"), _at("2023-05-29")),
        ("unread", _day("2022-12-31"), _at("2023-01-20")), ("gone", _day("2022-12-31"), _at("2023-01-20")),
        (None, _day("2023-04-30"), _at("2023-05-30")),
    ]
    _write(spark, f"{funds}/1", first)
    _write(spark, f"{filers}/1", [("gone", _day("2022-12-31"), _at("2023-05-30"))], "filer_id")
    watch = OverdueWatch(spark, f"{scratch_dir}/watch", Settings())
    watch.run(f"{funds}/*/*.parquet", f"{filers}/*/*.parquet", max_files_per_trigger=1)
    alerts = {r.holder_id: (r.source, r.quarter, r.last_report_date, r.arrived_at) for r in watch.alerts().collect()}
    assert alerts == {k: ("fund", 202301, _day("2022-12-31"), None) for k in ("late", "unread", "gone")}

    _write(spark, f"{funds}/2", [("late", _day("2023-01-31"), _at("2023-05-30")), ("unread", _day("2023-02-28"), _at("2023-03-10"))])
    again = OverdueWatch(spark, f"{scratch_dir}/watch", Settings())
    again.run(f"{funds}/*/*.parquet", f"{filers}/*/*.parquet")
    alerts = {r.holder_id: r.arrived_at and r.arrived_at.astimezone(UTC) for r in again.alerts().collect()}
    assert alerts == {"late": _at("2023-05-30"), "gone": None}
    before = again.alerts().collect()
    again.run(f"{funds}/*/*.parquet", f"{filers}/*/*.parquet")
    again.take(spark.createDataFrame([("fund", *row[:1], "S", row[1], 1.0, row[2]) for row in first],
                                     "source string, holder_id string, security_id string, report_date date, adj_holding double, load_ts timestamp"), 0)
    assert_same_rows(again.alerts().collect(), before)


def test_no_deliveries_give_no_alerts(spark, scratch_dir):
    assert OverdueWatch(spark, f"{scratch_dir}/none", Settings()).alerts().isEmpty()
