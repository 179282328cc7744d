"""Hand-computed cases for the panel build.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.operators import master, panel, prices, reports

D = dt.date


def test_report_versions_latest_load_wins_and_ties_take_largest(spark):
    ts1, ts2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    fund = spark.createDataFrame(
        [
            ("F1", "S1", D(2020, 3, 31), 10.0, ts1),
            ("F1", "S1", D(2020, 3, 31), 10.0, ts1),  # exact repeat
            ("F1", "S1", D(2020, 3, 31), 12.0, ts2),
            ("F1", "S1", D(2020, 3, 31), None, ts2),
            ("F1", "S2", D(2020, 11, 30), None, ts1),
            (None, "S2", D(2020, 3, 31), 1.0, ts1),
        ],
        "fund_id string, security_id string, report_date date, adj_holding double, load_ts timestamp",
    )
    filer = spark.createDataFrame([], fund.schema).withColumnRenamed("fund_id", "filer_id")
    out = {(r.security_id, r.report_date): r for r in reports.report_ingest(fund, filer).collect()}
    assert len(out) == 2
    first = out[("S1", D(2020, 3, 31))]
    assert first.adj_holding == 12.0 and first.n_versions == 3 and first.quarter == 202001
    second = out[("S2", D(2020, 11, 30))]
    assert second.adj_holding is None and second.quarter == 202004


def test_latest_report_keeps_only_the_last_date_of_the_quarter(spark):
    rows = spark.createDataFrame(
        [
            ("fund", "F1", "A", D(2020, 1, 31), 202001, 1.0),
            ("fund", "F1", "B", D(2020, 1, 31), 202001, 2.0),
            ("fund", "F1", "A", D(2020, 3, 31), 202001, 3.0),
        ],
        "source string, holder_id string, security_id string, report_date date, quarter int, adj_holding double",
    )
    out = reports.latest_reports(rows, Settings()).collect()
    assert [(r.security_id, r.adj_holding, r.month) for r in out] == [("A", 3.0, 202003)]


def test_equity_universe_types_and_pricing(spark):
    secs = spark.createDataFrame(
        [
            ("EQ1", "EQ", "SHARE", "US", "XNYS", "C1"),
            ("AD1", "AD", "ADR", "US", "XNYS", "C1"),
            ("PF1", "PF", "PREFEQ", "US", "XNYS", "C1"),
            ("PF2", "PF", "PREF", "US", "XNYS", "C1"),
            ("EQ2", "EQ", "SHARE", "US", "XNYS", "C1"),
            ("EQ3", "EQ", "SHARE", "US", "XXXX", "C1"),
        ],
        "security_id string, issue_type string, security_type string, iso_country string, mic_exchange_code string, company_id string",
    )
    priced = spark.createDataFrame([(s,) for s in ["EQ1", "AD1", "PF1", "PF2", "EQ3"]], "security_id string")
    ex = spark.createDataFrame([("XNYS", "US")], "mic_exchange_code string, iso string")
    got = sorted(r.security_id for r in master.equity_universe(secs, priced, ex).collect())
    assert got == ["AD1", "EQ1", "PF1"]


def test_firm_cap_excludes_receipts_temporary_and_untyped_lines(spark):
    monthly = spark.createDataFrame(
        [(s, 202003, 202001, 1, cap) for s, cap in [("S1", 100.0), ("S2", 20.0), ("S3", 30.0), ("S4", 5.0), ("S5", 7.0)]],
        "security_id string, month int, quarter int, eoq int, own_mktcap double",
    )
    sec_master = spark.createDataFrame(
        [("S1", "C", "EQ", "SHARE"), ("S2", "C", "PF", "PREFEQ"), ("S3", "C", "AD", "ADR"), ("S4", "C", "EQ", "TEMP"), ("S5", "C", "EQ", None)],
        "security_id string, company_id string, issue_type string, security_type string",
    )
    assert [r.mktcap_usd for r in prices.firm_market_cap(monthly, sec_master).collect()] == [120.0]


def test_valuation_of_a_position(spark):
    latest = spark.createDataFrame(
        [("fund", "F1", "S1", 202001, D(2020, 3, 31), 202003, 100000.0)],
        "source string, holder_id string, security_id string, quarter int, report_date date, month int, adj_holding double",
    )
    valuation = spark.createDataFrame(
        [("S1", 202003, 50.0, 1000000.0, 50.0, "C1", 200.0)],
        "security_id string, month int, adj_price double, adj_shares_outstanding double, own_mktcap double, company_id string, mktcap_usd double",
    )
    r = panel.value_positions(latest, valuation).first()
    assert (r.dollarholding, r.io_sec, r.io_firm, r.sec_mv) == (5.0, 0.1, 0.025, 50.0)


def test_cleaning_rules_differ_between_filers_and_funds(spark):
    rows = []
    for source in ("filer", "fund"):
        for i, (value, cap) in enumerate([(5.0, 5.0), (9.0, 5.0), (None, None)]):
            rows.append((source, "H", f"S{i}", 202001, 202003, "C", 1.0, 1.0, value, 0.1, 0.1, cap))
    valued = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        panel.POSITION_COLUMNS,
        ["string", "string", "string", "int", "int", "string", "double", "double", "double", "double", "double", "double"],
    )))
    kept = {(r.source, r.security_id) for r in panel.clean_positions(valued, Settings()).collect()}
    assert kept == {("filer", "S0"), ("filer", "S2"), ("fund", "S0")}


def _keys(spark, quarters, source="fund", holder="H"):
    return spark.createDataFrame([(source, holder, q) for q in quarters], "source string, holder_id string, quarter int")


def _calendar_quarters():
    q, out = 200001, []
    while q <= 202304:
        out.append(q)
        q = q + 1 if q % 100 < 4 else (q // 100 + 1) * 100 + 1
    return out


def _plan(spark, reported, source="fund"):
    # Every quarter of the sample is in the calendar through a filer reporting each quarter.
    calendar = _keys(spark, _calendar_quarters(), source="filer", holder="CAL")
    keys = _keys(spark, reported, source=source).unionByName(calendar)
    return panel.gap_fill_plan(keys, Settings()).filter(F.col("holder_id") == "H")


def test_gap_plan_fills_at_most_seven_quarters(spark):
    plan = _plan(spark, [201001, 201301])
    filled = sorted(r.quarter for r in plan.filter("fill = 1").collect())
    assert filled == [201002, 201003, 201004, 201101, 201102, 201103, 201104]
    assert plan.filter("has_report = 0 and quarter between 201201 and 201204 and fill = 1").count() == 0
    assert plan.agg(F.max("quarter")).first()[0] == 201301


def test_gap_plan_extends_recent_holders_to_the_last_quarter(spark):
    recent = sorted(r.quarter for r in _plan(spark, [202301]).filter("fill = 1").collect())
    assert recent == [202302, 202303, 202304]
    assert _plan(spark, [202204]).filter("fill = 1").count() == 0


def test_fill_stops_before_the_last_priced_quarter(spark):
    clean = spark.createDataFrame(
        [("fund", "H", "S1", 202001, 10.0, 0.1, 0.05)],
        "source string, holder_id string, security_id string, quarter int, adj_holding double, io_sec double, io_firm double",
    )
    plan = spark.createDataFrame(
        [("fund", "H", q, 0, 202001, 1) for q in (202002, 202003, 202004)],
        "source string, holder_id string, quarter int, has_report int, last_qtr int, fill int",
    )
    sec_master = spark.createDataFrame([("S1", 202003)], "security_id string, maxofqtr int")
    cap = spark.createDataFrame(
        [("S1", q, 80.0, 5.0) for q in (202001, 202002, 202003, 202004)],
        "security_id string, quarter int, own_mktcap double, adj_price double",
    )
    out = {r.quarter: r for r in panel.filled_positions(clean, plan, sec_master, cap).collect()}
    assert sorted(out) == [202001, 202002]
    # The carried ownership fraction is revalued at the new cap; shares stay.
    assert out[202002].dollarholding == 8.0 and out[202002].adj_holding == 10.0 and out[202002].filled == 1


def test_source_precedence_is_per_institution_quarter(spark):
    rows = [
        ("filer", "I", "US1", 10.0), ("fund", "I", "US1", 30.0),
        ("filer", "I", "GB1", 10.0), ("fund", "I", "GB1", 30.0),
        ("fund", "I", "US2", 30.0), ("fund", "I", "GB2", 30.0),
    ]
    positions = spark.createDataFrame(
        [(s, i, sec, 202001, 1.0, v, v, v, v) for s, i, sec, v in rows],
        "source string, institution_id string, security_id string, quarter int, adj_price double, "
        "adj_holding double, io_sec double, io_firm double, dollarholding double",
    )
    secs = spark.createDataFrame(
        [("US1", "US"), ("US2", "US"), ("GB1", "GB"), ("GB2", "GB")], "security_id string, iso_country string"
    )
    out = {r.security_id: r.dollarholding for r in panel.holdings_panel(
        positions, panel.source_coverage(positions), secs, Settings()).collect()}
    assert out == {"US1": 10.0, "GB1": 30.0, "GB2": 30.0}


def test_capping_factor(spark):
    p = spark.createDataFrame(
        [("A", "S1", 202001, 0.9), ("B", "S1", 202001, 0.6), ("A", "S2", 202001, 0.2), ("B", "S2", 202001, 0.3)],
        "institution_id string, security_id string, quarter int, io_sec double",
    )
    adj = {r.security_id: r.adjf for r in panel.security_adjustment(p).collect()}
    assert abs(adj["S1"] - 1.5) < 1e-12 and adj["S2"] == 1.0
