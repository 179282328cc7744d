"""Steps that avoid moving positions return the rows of the plain ones.  All rows are made up for the tests."""

import datetime as dt

from holdwise.config import Settings
from holdwise.operators import ownership, panel, performance, portfolio, prices, reports
from tests.conftest import assert_same_rows

D = dt.date


def test_latest_reports_come_straight_from_delivered_rows(spark):
    early, late = dt.datetime(2020, 5, 1), dt.datetime(2020, 6, 1)
    rows = [
        ("F1", "A", D(2020, 1, 31), 1.0, late),  # not the last date of the quarter
        ("F1", "B", D(2020, 1, 31), 2.0, late),  # sold before the last date
        ("F1", "A", D(2020, 3, 31), 3.0, early),
        ("F1", "A", D(2020, 3, 31), 3.0, early),  # exact repeat
        ("F1", "A", D(2020, 3, 31), 4.0, late),
        ("F1", "A", D(2020, 3, 31), None, late),
        ("F1", "C", D(2020, 3, 31), None, early),
        ("F1", None, D(2020, 3, 31), 9.0, late),
        ("F2", "A", D(1999, 3, 31), 5.0, early),  # before the sample
        ("F2", "A", D(2020, 2, 29), 6.0, early),
    ]
    columns = "security_id string, report_date date, adj_holding double, load_ts timestamp"
    funds = spark.createDataFrame(rows, f"fund_id string, {columns}")
    filers = spark.createDataFrame(rows[:2], f"filer_id string, {columns}")
    found = reports.latest_delivered(reports.unify_reports(funds, filers), Settings())
    plain = reports.latest_reports(reports.report_ingest(funds, filers), Settings())
    assert found.columns == plain.columns
    assert_same_rows(found.collect(), plain.collect())
    assert {(r.holder_id, r.security_id, r.adj_holding) for r in found.filter("source = 'fund'").collect()} == {
        ("F1", "A", 4.0), ("F1", "C", None), ("F2", "A", 6.0)
    }


def test_panel_by_quarter_shuffles_positions_once(spark):
    positions = spark.createDataFrame(
        [
            (source, institution, security, quarter, 1.0, value, value, value, value)
            for source, institution, security, quarter, value in [
                ("filer", "I", "US1", 202001, 10.0), ("fund", "I", "US1", 202001, 30.0),
                ("filer", "I", "GB1", 202001, 10.0), ("fund", "I", "GB1", 202001, 30.0),
                ("fund", "I", "US2", 202001, 30.0), ("fund", "I", "XX1", 202001, 30.0),
                ("fund", "I", "US2", 202002, 40.0), ("filer", "J", "US2", 202002, 50.0),
            ]
        ],
        "source string, institution_id string, security_id string, quarter int, adj_price double, "
        "adj_holding double, io_sec double, io_firm double, dollarholding double",
    )
    securities = spark.createDataFrame(
        [("US1", "US"), ("US2", "US"), ("GB1", "GB"), ("XX1", None)], "security_id string, iso_country string"
    )
    found = panel.panel_by_quarter(positions, securities, Settings())
    assert {(r.institution_id, r.security_id, r.quarter, r.dollarholding) for r in found.collect()} == {
        ("I", "US1", 202001, 10.0), ("I", "GB1", 202001, 30.0), ("I", "US2", 202002, 40.0), ("J", "US2", 202002, 50.0)
    }
    plain = panel.holdings_panel(positions, panel.source_coverage(positions), securities, Settings())
    assert found.columns == plain.columns
    assert_same_rows(found.collect(), plain.collect())


def test_attributes_are_sent_to_positions(spark):
    """Tagging positions moves none of them, even where Spark would not broadcast on its own."""
    held = spark.createDataFrame(
        [("I", "S1", 202001, 5.0), ("I", "S2", 202001, 7.0)],
        "institution_id string, security_id string, quarter int, dollarholding double",
    )
    master = spark.createDataFrame([("S1", "C1"), ("S2", "C2")], "security_id string, company_id string")
    entities = spark.createDataFrame([("I", "US"), ("C1", "US"), ("C2", "GB")], "entity_id string, iso_country string")
    tiers = spark.createDataFrame(
        [("US", "North America", "DM"), ("GB", "Europe", "DM")], "iso string, region string, isem string"
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = portfolio.tag_geography(held, master, entities, tiers)
        plan = tagged._jdf.queryExecution().sparkPlan().toString()
        rows = {(r.security_id, r.sec_country, r.is_dom, r.is_dm) for r in tagged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {("S1", "US", 1, 0), ("S2", "GB", 0, 1)}
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert all("BroadcastHashJoin" in line for line in joins[:2]) and len(joins) >= 2


def test_positions_move_once_to_be_valued_twice(spark):
    """Valuing at the report month, carrying into a gap and valuing at quarter end share one move by security."""
    latest = spark.createDataFrame(
        [("fund", "F1", "S1", 202001, 202002, 10.0, [202002]), ("fund", "F1", "S2", 202001, 202002, 20.0, [202002])],
        "source string, holder_id string, security_id string, quarter int, month int, adj_holding double, gap_quarters array<int>",
    )
    monthly = spark.createDataFrame(
        [("S1", 202002, 2.0, 1e6, 2.0), ("S2", 202002, 4.0, 1e6, 4.0), ("S2", 202003, 5.0, 1e6, 5.0)],
        "security_id string, month int, adj_price double, adj_shares_outstanding double, own_mktcap double",
    )
    caps = spark.createDataFrame(
        [(s, q, p, p, 1e6) for s, q, p in [("S1", 202001, 3.0), ("S1", 202002, 6.0), ("S2", 202001, 5.0), ("S2", 202002, 5.0)]],
        "security_id string, quarter int, own_mktcap double, adj_price double, adj_shares_outstanding double",
    )
    master = spark.createDataFrame(
        [("S1", "C", 202004), ("S2", "C", 202002)], "security_id string, company_id string, maxofqtr int"
    )
    firm = spark.createDataFrame([("C", 202002, 6.0)], "company_id string, month int, mktcap_usd double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        valued = panel.value_positions(latest, prices.valuation_table(monthly, master, firm))
        carried = panel.carried_positions(panel.clean_positions(valued, Settings()), master, caps)
        plan = carried._jdf.queryExecution().executedPlan().toString()
        rows = {(r.security_id, r.quarter, r.filled, round(r.dollarholding * 1e6, 6)) for r in carried.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {("S1", 202001, 0, 30.0), ("S1", 202002, 1, 60.0), ("S2", 202001, 0, 100.0)}
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and all("hashpartitioning(security_id" in m and "quarter" not in m and "month" not in m for m in moves)


def test_reports_move_once_by_security(spark):
    """Finding the last reports and their gaps moves no row, so that all rows can lie by security at once."""
    day = dt.datetime(2020, 5, 1)
    rows = [
        ("fund", "F1", "S1", D(2020, 1, 31), 1.0, day), ("fund", "F1", "S1", D(2020, 3, 31), 2.0, day),
        ("fund", "F1", "S2", D(2020, 6, 30), 3.0, day), ("filer", "F1", "S2", D(2020, 1, 31), 4.0, day),
    ]
    delivered = spark.createDataFrame(
        rows, "source string, holder_id string, security_id string, report_date date, adj_holding double, load_ts timestamp"
    )
    gaps = spark.createDataFrame(
        [("fund", "F1", 202001, [202003, 202004])], "source string, holder_id string, quarter int, gap_quarters array<int>"
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = reports.latest_delivered(delivered, Settings(), gaps)
        plan = latest._jdf.queryExecution().executedPlan().toString()
        found = {(r.source, r.security_id, r.quarter, r.adj_holding, tuple(r.gap_quarters or ())) for r in latest.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {
        ("fund", "S1", 202001, 2.0, (202003, 202004)), ("fund", "S2", 202002, 3.0, ()), ("filer", "S2", 202001, 4.0, ())
    }
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "security_id" in line]
    assert len(moves) == 1 and "hashpartitioning(security_id" in moves[0] and "quarter" not in moves[0]


def test_ownership_is_summed_where_stakes_lie(spark):
    stakes = spark.createDataFrame(
        [("I", "S", 202001, "C", 0.2, "US", "US"), ("J", "S", 202001, "C", 0.3, "GB", "US"), ("K", "S", 202001, "C", 0.4, "GB", "US")],
        "institution_id string, security_id string, quarter int, company_id string, io double, inst_country string, sec_country string",
    ).repartition("security_id", "quarter")
    # Two top countries of I are tied, so it counts once for each; K has no scope.
    scope = spark.createDataFrame(
        [("I", 202001, 0, 1, "US"), ("I", 202001, 0, 1, "GB"), ("J", 202001, 1, 0, "US"), ("J", 202002, 0, 0, "US")],
        "institution_id string, quarter int, isglobal int, iscountry int, top_country string",
    )
    caps = spark.createDataFrame([("S", 202001, 9.0)], "security_id string, quarter int, own_mktcap double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        owned = ownership.security_ownership(stakes, scope, caps)
        plan = owned._jdf.queryExecution().executedPlan().toString()
        r = owned.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(x.nbr_firms, round(x.io, 9), round(x.io_global, 9), round(x.io_ctry, 9)) for x in r] == [(3, 0.7, 0.3, 0.2)]
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(security_id" in line]
    assert len(moves) == 2 and not any("company_id" in line for line in moves)  # stakes and market values


def test_flows_read_positions_once(spark):
    filled = spark.createDataFrame(
        [("fund", "F", "S", 202001, 10.0), ("fund", "F", "S", 202002, 30.0), ("fund", "F", "T", 202002, 99.0)],
        "source string, holder_id string, security_id string, quarter int, dollarholding double",
    )
    caps = spark.createDataFrame(
        [("S", 202001, 1.0, 1.0), ("S", 202002, 2.0, 2.0), ("T", 202002, 1.0, 1.0)],
        "security_id string, quarter int, own_mktcap double, adj_price double",
    )
    flows = performance.fund_flows(filled, caps)
    assert [(r.holder_id, r.quarter, round(r.flow, 9)) for r in flows.collect()] == [("F", 202002, 0.5)]
    plan = flows._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "Scan ExistingRDD" in line and "holder_id" in line]) == 1
