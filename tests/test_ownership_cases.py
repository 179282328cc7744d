"""Hand-computed cases for roll-up, capping, geography, scope tables and ownership.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.operators import ownership, panel, portfolio

COUNTRIES = [("US", "North America", "DM"), ("DE", "Europe", "DM"), ("BR", "Latin America", "EM"), ("VN", "Asia Pacific", "FM")]


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(COUNTRIES, "iso string, region string, isem string")


@pytest.fixture(scope="module")
def entities(spark):
    rows = [
        ("I", "US", "HF"), ("J", "DE", "IA"), ("K", "BR", None), ("N", None, "IA"),
        ("C", "US", "CP"), ("D", "BR", "CP"), ("E", "KY", "CP"),
    ]
    return spark.createDataFrame(rows, "entity_id string, iso_country string, entity_sub_type string").withColumn("entity_proper_name", F.lower("entity_id"))


@pytest.fixture(scope="module")
def lines(spark):
    """Two lines of company C, one each of D and E."""
    return spark.createDataFrame([("S1", "C"), ("S2", "C"), ("S3", "D"), ("S4", "E")], "security_id string, company_id string")


def test_holders_roll_up_to_institutions_per_source(spark):
    rows = [
        ("filer", "H1", "S", 1.0), ("filer", "H2", "S", 2.0), ("fund", "H1", "S", 4.0), ("fund", "H2", "S", 8.0),
        ("fund", "H3", "S", 16.0), ("filer", "H1", "T", 5.0), ("filer", "H2", "T", -5.0),
    ]
    filled = spark.createDataFrame(
        [(s, h, sec, 202001, v, v, None, 9.0, v) for s, h, sec, v in rows],
        "source string, holder_id string, security_id string, quarter int, adj_holding double, io_sec double, io_firm double, adj_price double, dollarholding double",
    )
    filers = spark.createDataFrame([("H1", "I"), ("H2", "I")], "filer_id string, institution_id string")
    funds = spark.createDataFrame([("H1", "I"), ("H2", "J"), ("H3", None)], "fund_id string, institution_id string")
    found = panel.institution_positions(filled, panel.holder_map(filers, funds)).collect()
    assert {(r.source, r.institution_id, r.security_id, r.adj_holding, r.io_firm) for r in found} == {
        ("filer", "I", "S", 3.0, None), ("fund", "I", "S", 4.0, None), ("fund", "J", "S", 8.0, None)
    }


def test_stakes_are_capped_per_security_and_per_firm(spark, lines, entities, countries):
    rows = [("I", "S1", 0.9, 0.9), ("J", "S1", 0.6, 0.3), ("K", "S2", 0.1, 0.4), ("I", "S2", None, 0.4), ("I", "S3", 0.5, 0.5), ("Z", "S3", 0.1, 0.1)]
    held = spark.createDataFrame(
        [(i, s, 202001, 30.0, a, b, 60.0) for i, s, a, b in rows],
        "institution_id string, security_id string, quarter int, adj_holding double, io_sec double, io_firm double, dollarholding double",
    )
    caps = spark.createDataFrame([("S1", 202001, 5.0), ("S2", 202001, 5.0), ("S3", 202001, 0.0)], "security_id string, quarter int, own_mktcap double")
    found = panel.adjusted_security_holdings(held, panel.security_adjustment(held), caps, lines, entities).collect()
    assert {(r.institution_id, r.security_id, round(r.io, 9), round(r.adj_holding, 9), r.sec_country) for r in found} == {
        ("I", "S1", 0.6, 20.0, "US"), ("J", "S1", 0.4, 20.0, "US"), ("K", "S2", 0.1, 30.0, "US")
    }
    factors = panel.firm_adjustment(held, lines)
    assert {(r.company_id, round(r.io_total, 9), round(r.adjf, 9)) for r in factors.collect()} == {("C", 2.0, 2.0), ("D", 0.6, 1.0)}
    # K has no investor category and Z is unknown: both count in the factor only.
    firms = panel.adjusted_firm_holdings(panel.firm_holdings(held, lines, entities, countries), factors).collect()
    assert {(r.institution_id, r.company_id, round(r.io, 9), round(r.io_unadj, 9), r.inst_origin) for r in firms} == {
        ("I", "C", 0.65, 1.3, "North America"), ("J", "C", 0.15, 0.3, "Europe"), ("I", "D", 0.5, 0.5, "North America")
    }


def test_positions_are_tagged_by_destination(spark, lines, entities, countries):
    pairs = [("I", "S1"), ("I", "S3"), ("K", "S1"), ("K", "S3"), ("I", "S4"), ("N", "S1")]
    held = spark.createDataFrame([(i, s, 202001, 1.0) for i, s in pairs], "institution_id string, security_id string, quarter int, dollarholding double")
    tagged = portfolio.tag_geography(held, lines, entities, countries)
    assert {(r.institution_id, r.security_id, r.inst_origin, r.is_dom, r.is_dm, r.is_em, r.is_fm) for r in tagged.collect()} == {
        ("I", "S1", "North America", 1, 0, 0, 0), ("I", "S3", "North America", 0, 0, 1, 0),
        ("K", "S1", "Others", 0, 1, 0, 0), ("K", "S3", "Others", 1, 0, 0, 0),
    }
    principal = spark.createDataFrame([("C", "S2"), ("D", "S3")], "company_id string, security_id string")
    assert {(r.institution_id, r.n, r.n_dom, r.n_em) for r in portfolio.firm_counts(tagged, principal).collect()} == {("I", 1, 0, 1), ("K", 1, 1, 0)}


SCOPE = "institution_id string, quarter int, aum double, iscountry int, isregion int, isglobal int, inst_country string"


def test_scope_tables(spark, entities):
    scope = spark.createDataFrame(
        [
            ("I", 202304, 5.0, 1, 0, 0, "US"), ("J", 202304, 9.0, 1, 0, 0, "US"), ("X", 202304, 9.0, 1, 0, 0, "US"),
            ("K", 202304, 1.0, 0, 0, 1, None), ("I", 202303, 76.0, 0, 1, 0, "US"), ("I", 202204, 0.0, 0, 1, 0, "US"),
        ],
        SCOPE,
    )
    snapshot = portfolio.scope_snapshot(scope, entities, Settings())
    rows = [(r.insttype, r.aum, r.institution_id, r.entity_proper_name) for r in snapshot.collect()]
    assert [r[:2] for r in rows] == [("ctry fund", 9.0), ("ctry fund", 9.0), ("ctry fund", 5.0), ("global fund", 1.0)]
    assert ("ctry fund", 9.0, "X", None) in rows and rows[3][2:] == ("K", "k")
    largest = portfolio.largest_by_country_scope(snapshot).collect()
    assert {(r.inst_country, r.insttype, r.institution_id) for r in largest} == {
        ("US", "ctry fund", "J"), ("US", "ctry fund", "X"), (None, "global fund", "K")
    }
    assert {tuple(r) for r in portfolio.scope_share_by_count(scope).collect()} == {(2023, 0.75, 0.0, 0.25), (2022, 0.0, 1.0, 0.0)}
    assert {tuple(r) for r in portfolio.scope_share_by_aum(scope).collect()} == {(2023, 0.23, 0.76, 0.01), (2022, None, None, None)}


def test_characteristics_keep_institutions_with_missing_parts(spark):
    def part(columns: str, rows):
        return spark.createDataFrame(rows, f"institution_id string, quarter int, {columns}")

    wide = portfolio.institution_characteristics(
        part("aum double", [("I", 202001, 5.0), ("J", 202001, 6.0)]),
        part("homebias double, homebias_norm double, homebias_float double, homebias_floatnorm double", [("I", 202001, 0.1, 0.2, 0.3, 0.4)]),
        part("activeshare double", [("I", 202002, 0.9)]),
        part("cr double, cr_adj double, cr_ma double, cr_adj_ma double", [("J", 202001, 1.0, 0.5, 0.7, 0.6)]),
        part("n long, n_dom long, n_for long", [("I", 202001, 3, 1, 2)]),
        part("hhi double", []),
        part("isglobal int", [("I", 202001, 1), ("J", 202001, 0)]),
    )
    assert {tuple(r) for r in wide.collect()} == {
        ("I", 202001, 5.0, 0.1, 0.2, 0.3, 0.4, None, None, None, None, None, 3, 1, 2, None, 1),
        ("J", 202001, 6.0, None, None, None, None, None, 1.0, 0.5, 0.7, 0.6, None, None, None, None, 0),
    }


def test_security_ownership_by_holder(spark):
    rows = [("I", 0.1, "US"), ("J", 0.2, "DE"), ("K", 0.4, "US"), ("L", 0.05, None), ("Z", 0.2, "US")]
    held = spark.createDataFrame(
        [(i, "S", 202002, "C", io, c, "US") for i, io, c in rows],
        "institution_id string, security_id string, quarter int, company_id string, io double, inst_country string, sec_country string",
    )
    # Z has no scope row; J concentrates on the US from abroad, so it is no local country fund.
    scope = spark.createDataFrame(
        [("I", 202002, 0, 1, "US"), ("J", 202002, 0, 1, "US"), ("K", 202002, 1, 0, "US"), ("L", 202002, 1, 0, "DE")],
        "institution_id string, quarter int, isglobal int, iscountry int, top_country string",
    )
    caps = spark.createDataFrame([("S", 202002, 7.0)], "security_id string, quarter int, own_mktcap double")
    r = ownership.security_ownership(held, scope, caps).first()
    assert (r.nbr_firms, r.own_mktcap, r.quarterdate) == (4, 7.0, dt.date(2020, 6, 30))
    assert [round(x, 9) for x in (r.io, r.io_dom, r.io_for, r.io_global, r.io_ctry)] == [0.75, 0.5, 0.25, 0.45, 0.1]


def test_firm_ownership_takes_the_quarter_end_cap_and_covered_countries(spark, entities, countries):
    held = spark.createDataFrame([("I", c, q, 0.1, "US", k, 3, "North America") for c, q, k in [("C", 202001, "US"), ("C", 202002, "US"), ("E", 202001, "KY")]],
                                 "institution_id string, company_id string, quarter int, io double, inst_country string, sec_country string, cat_institution int, inst_origin string")
    caps = spark.createDataFrame(
        [("C", 202002, 202001, 0, 1.0), ("C", 202003, 202001, 1, 2.0), ("C", 202005, 202002, 0, 3.0), ("E", 202003, 202001, 1, 4.0)],
        "company_id string, month int, quarter int, eoq int, mktcap_usd double",
    )
    found = ownership.firm_ownership_with_cap(ownership.firm_ownership(held), caps, entities)
    assert {(r.company_id, r.quarter, r.mktcap, r.entity_proper_name) for r in found.collect()} == {("C", 202001, 2.0, "c"), ("E", 202001, 4.0, "e")}
    assert [r.company_id for r in ownership.firm_ownership_sample(found, countries).collect()] == ["C"]
