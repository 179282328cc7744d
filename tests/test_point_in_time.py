"""The point-in-time panel equals a panel built from only what was delivered by then."""

import datetime as dt
from dataclasses import replace

import pytest

from holdwise.config import Settings
from holdwise.operators import point_in_time
from holdwise.sources.tables import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, f"{data_dir}/sf0.001")


def test_only_the_last_known_report_is_copied_to_the_quarters_it_serves(spark):
    early, late = dt.date(2020, 3, 31), dt.date(2020, 6, 30)
    may, august, years_later = dt.datetime(2020, 5, 1), dt.datetime(2020, 8, 1), dt.datetime(2023, 8, 1)
    rows = [("filer", "H", "S", early, 1.0, may), ("filer", "H", "S", late, 2.0, august), ("filer", "H", "T", late, 3.0, years_later)]
    schema = "source string, holder_id string, security_id string, report_date date, adj_holding double, load_ts timestamp"
    found = point_in_time.known_reports(spark.createDataFrame(rows, schema), Settings(last_quarter=202004)).collect()
    assert sorted((r.quarter, r.security_id, r.adj_holding) for r in found if r.quarter < 202003) == [(202001, "S", 1.0), (202002, "S", 2.0)]
    assert {r.report_date for r in found if r.quarter > 202002} == {late}
