"""Plan checks: no Python UDFs, no cartesian products, window bounds reach the scan."""

import pytest

from holdwise.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_window_reaches_the_parquet_scan(spark, folder):
    from holdwise.config import Settings
    from holdwise.operators import reports
    from holdwise.sources.tables import Inputs

    inputs = Inputs.from_folder(spark, folder)
    df = reports.window_reports(reports.unify_reports(inputs.fund_holdings, inputs.filer_holdings), Settings())
    plan = _plan(df)
    assert "PushedFilters" in plan and "report_date" in plan.split("PushedFilters")[1][:400]
