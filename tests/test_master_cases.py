"""Hand-computed cases for master data, identifiers and period keys.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdwise.functions.periods import bucket_periods, shift_periods
from holdwise.operators import identifiers, master, prices

ENTITIES = "entity_id string, entity_proper_name string, iso_country string, entity_type string, entity_sub_type string, ultimate_parent_id string"


@pytest.fixture(scope="module")
def entities(spark):
    return spark.createDataFrame(
        [
            ("C1", " First ", "US", "PUB", "CP", None), ("C2", "Second", "GB", "PUB", "CP", None), ("C3", "Third", "GB", "PUB", "CP", None),
            ("M1", "Manager", "DE", "INM", "IA", "P1"), ("M2", "Orphan", "FR", "INM", "HF", None), ("P1", "Parent", "US", "PUB", "", None),
            ("F1", "Fund", "XX", "MUT", "ia", "P1"), ("G1", "State", None, "INM", "GV", None),
        ],
        ENTITIES,
    )


def test_entities_are_classified_by_exact_codes(spark, entities):
    countries = spark.createDataFrame(
        [("US", "USA", "North America", "DM"), ("DE", "DEU", "Europe", "DM")], "iso string, iso3 string, region string, isem string"
    )
    found = {r.entity_id: tuple(r)[2:4] + tuple(r)[5:] for r in master.classify_entities(entities, countries).collect()}
    assert len(found) == 8
    assert found["C1"] == (2, 0, "USA", "North America", "DM", 1)
    assert found["M1"] == (4, 1, "DEU", "Europe", "DM", 1) and found["M2"] == (3, 1, None, None, None, 0)
    assert found["P1"][:2] == (7, 0) and found["F1"][:2] == (None, None) and found["G1"] == (6, 0, None, None, None, 0)


def test_entity_directory_keeps_every_row_as_stored(entities):
    found = master.entity_directory(entities)
    assert found.columns == ["entity_id", "entity_proper_name", "iso_country", "entity_type", "entity_sub_type"]
    assert found.count() == 8 and found.filter("entity_id = 'C1'").first().entity_proper_name == " First "


def test_termination_is_the_last_price_date(spark):
    rows = [("S", dt.date(2020, 9, 30)), ("S", dt.date(2020, 10, 30)), ("S", dt.date(2019, 12, 31)), ("T", dt.date(2021, 1, 15))]
    found = master.security_termination(spark.createDataFrame(rows, "security_id string, price_date date"))
    assert {tuple(r) for r in found.collect()} == {("S", dt.date(2020, 10, 30), 202004), ("T", dt.date(2021, 1, 15), 202101)}


def test_master_remaps_dual_listed_issuers_once(spark, entities):
    universe = spark.createDataFrame(
        [
            ("S1", "EQ", "SHARE", "US", "XNYS", "US", "C1"), ("S2", "AD", "ADR", "US", "XNYS", "GB", "C2"),
            ("S3", "EQ", "SHARE", None, "XNYS", "US", "C9"), ("S4", "EQ", "SHARE", "US", "XNYS", "US", None),
        ],
        "security_id string, issue_type string, security_type string, iso_country string, mic_exchange_code string, ex_country string, company_id string",
    )
    ends = spark.createDataFrame([(f"S{k}", dt.date(2020, 3, 31), 202001) for k in range(1, 5)], "security_id string, termination_date date, maxofqtr int")
    # C1 becomes C2 but not C3, although C2 is an alias itself.
    dual = spark.createDataFrame([("C1", "C2", "x"), ("C2", "C3", "y")], "alias_id string, company_id string, dlc_name string")
    found = {r.security_id: (r.company_id, r.company_name, r.islocal, r.isdr) for r in master.security_master(universe, ends, dual, entities).collect()}
    assert found == {"S1": ("C2", "Second", 1, 0), "S2": ("C3", "Third", 0, 1), "S3": ("C9", None, 0, 0)}


def test_fund_directory_names_managers_that_have_a_parent(spark, entities):
    funds = spark.createDataFrame(
        [("F1", "M1"), ("F2", "M2"), ("F3", None)], "fund_id string, institution_id string"
    ).selectExpr("*", "'open' fund_type", "null style", "'f' fund_family", "null etf_type", "1 active_flag")
    found = {r.fund_id: tuple(r)[7:] for r in master.fund_directory(funds, entities).collect()}
    assert found == {"F1": ("Fund", "Manager", "DE", "P1", "Parent"), "F2": (None,) * 5, "F3": (None,) * 5}


@pytest.fixture(scope="module")
def securities(spark):
    return spark.createDataFrame(
        [
            ("S1", "C1", "L1", "S1", "SHARE", 1), ("S2", "C1", "L2", "S1", "SHARE", 1), ("S3", "C2", "L3", None, "SHARE", 0),
            ("S4", "C2", "L4", None, "PREFEQ", 1), ("S5", "C2", "L5", None, "ADR", 1), ("S6", "C3", "L6", "S6", "SHARE", 1),
        ],
        "security_id string, company_id string, primary_listing_id string, primary_equity_id string, security_type string, active_flag int",
    )


@pytest.fixture(scope="module")
def codes(spark):
    rows = [
        ("S1", "isin", "B"), ("S1", "isin", "A"), ("S1", "xc_isin", "0"), ("S1", "cusip", "C"), ("S3", "xc_isin", "X"),
        ("L1", "sedol", "D"), ("L1", "ticker_region", "T-US"), ("S3", "sedol", "wrong key"), ("S4", "ISIN", "wrong case"),
    ]
    return spark.createDataFrame(rows, "symbol_id string, code_type string, code_value string")


def test_security_identifiers_fall_back_to_the_alternate_isin(spark, securities, codes, entities):
    chosen = spark.createDataFrame([("S1",), ("S3",), ("S4",)], "security_id string")
    found = {r.security_id: tuple(r)[1:] for r in identifiers.security_identifiers(chosen, securities, codes, entities).collect()}
    assert found == {
        "S1": ("C1", " First ", "A", "C", "D", "T-US"), "S3": ("C2", "Second", "X", None, None, None), "S4": ("C2", "Second", None, None, None, None)
    }


def test_companies_without_a_principal_security_use_all_their_lines(spark, securities, codes):
    held = spark.createDataFrame([("C1",), ("C2",)], "company_id string")
    principal = identifiers.principal_securities(securities, held)
    fallback = identifiers.fallback_securities(securities, held, principal)
    assert [tuple(r) for r in principal.collect()] == [("C1", "S1")]
    assert {tuple(r) for r in fallback.collect()} == {("C2", "S3", 0, "SHARE"), ("C2", "S4", 1, "PREFEQ")}
    lines = identifiers.company_security_map(principal, fallback, securities)
    assert {tuple(r) for r in lines.collect()} == {("C1", "S1", "L1", "principal"), ("C2", "S3", "L3", "fallback"), ("C2", "S4", "L4", "fallback")}
    found = {r.security_id: tuple(r)[3:] for r in identifiers.company_identifiers(lines, codes).collect()}
    assert found == {"S1": ("A", "C", "D", "T-US"), "S3": ("X", None, None, None), "S4": (None,) * 4}


def test_market_cap_needs_the_last_month_of_the_quarter(spark):
    day = dt.date
    rows = [
        ("S", day(2020, 2, 28), 2.0, 5e6), ("S", day(2020, 6, 15), 9.0, 5e6), ("S", day(2020, 6, 30), 3.0, 5e6),
        ("S", day(2020, 9, 30), None, 5e6), ("S", day(2020, 12, 31), 4.0, 0.0),
    ]
    monthly = prices.month_end_prices(spark.createDataFrame(rows, "security_id string, price_date date, adj_price double, adj_shares_outstanding double"))
    found = {(r.quarter, r.own_mktcap, r.adj_price) for r in prices.security_market_cap(monthly).collect()}
    assert found == {(202002, 15.0, 3.0), (202004, 0.0, 4.0)}


def test_dates_fall_into_periods(spark):
    rows = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2020, 12, 1),), (None,)], "day date")
    assert {tuple(r)[1:] for r in bucket_periods(rows, "day").collect()} == {(202002, 202001, 0), (202012, 202004, 1), (None, None, 0)}


@pytest.mark.parametrize("unit, key, by, expected", [
    ("half", 202301, -1, 202202), ("half", 202202, 1, 202301), ("half", 202201, 3, 202302),
    ("month", 202301, -1, 202212), ("month", 202212, 6, 202306), ("month", 202306, -18, 202112), ("quarter", 202304, 1, 202401),
])
def test_shifts_carry_and_borrow_years(spark, unit, key, by, expected):
    rows = spark.range(1).select(F.lit(key).alias("period"))
    assert shift_periods(rows, "period", by, unit).first().period == expected
