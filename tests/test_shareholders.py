"""Hand-computed cases for flows, large holders, common owners and returns.  All rows are made up."""

from holdwise.operators import shareholders

FIRM = "institution_id string, company_id string, quarter int, io double"


def test_flows_count_only_institutions_that_report_twice(spark):
    rows = [
        ("I", "A", 202004, 100.0), ("I", "A", 202101, 150.0), ("I", "B", 202004, 40.0), ("I", "C", 202101, 7.0),
        ("J", "A", 202004, 50.0), ("J", "A", 202101, 20.0), ("K", "A", 202101, 999.0), ("L", "A", 202004, 3.0), ("L", "A", 202101, 3.0 + 1e-12),
        ("I", "D", 202101, 5.0),
    ]
    panel = spark.createDataFrame(rows, "institution_id string, security_id string, quarter int, adj_holding double")
    caps = [(s, q, 0.0 if (s, q) == ("D", 202004) else 1.0) for s in "ABCD" for q in (202004, 202101)]
    found = shareholders.ownership_flows(panel, spark.createDataFrame(caps, "security_id string, quarter int, own_mktcap double"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", 202101, 0, 0, 1, 1, 1, 50.0, 30.0), ("B", 202101, 0, 1, 0, 0, 0, 0.0, 40.0), ("C", 202101, 1, 0, 0, 0, 0, 7.0, 0.0)
    }


def test_sister_institutions_form_one_block(spark):
    firm = spark.createDataFrame(
        [("I", "C", 202004, 0.03), ("J", "C", 202004, 0.03), ("K", "C", 202004, 0.04), ("L", "C", 202004, 0.07)], FIRM
    )
    entities = spark.createDataFrame(
        [("I", "P", "i"), ("J", "P", "j"), ("K", None, "k"), ("L", None, "l"), ("P", None, " Parent ")],
        "entity_id string, ultimate_parent_id string, entity_proper_name string",
    )
    found = {r.parent_id: r for r in shareholders.block_holders(firm, entities).collect()}
    assert set(found) == {"P", "L"} and found["L"].parent_name == "l"
    assert (found["P"].parent_name, found["P"].n_institutions, round(found["P"].io, 12)) == (" Parent ", 2, 0.06)


def test_common_owners_of_rivals(spark):
    firm = spark.createDataFrame(
        [("I", "A", 202004, 0.1), ("I", "B", 202004, 0.2), ("J", "A", 202004, 0.3), ("I", "X", 202004, 0.5), ("I", "N", 202004, 0.5)], FIRM
    )
    entities = spark.createDataFrame([("A", "1011"), ("B", "1099"), ("X", "2000"), ("N", "")], "entity_id string, primary_sic_code string")
    found = {r.company_id: r for r in shareholders.common_ownership(firm, entities).collect()}
    assert set(found) == {"A", "B", "X"}
    assert [(found[c].n_rivals, found[c].n_common, found[c].io_common) for c in "ABX"] == [(1, 1, 0.1), (1, 1, 0.2), (0, 0, 0.0)]
    assert abs(found["A"].overlap - 0.02) < 1e-12 and abs(found["B"].overlap - 0.02) < 1e-12 and found["X"].overlap is None


def test_returns_use_exact_months(spark):
    owned = spark.createDataFrame(
        [("S", q, "US", io) for q, io in [(202202, 0.1), (202203, 0.9), (202204, 0.3), (202304, 0.4)]],
        "security_id string, quarter int, sec_country string, io double",
    )
    prices = [(202206, 10.0), (202211, 99.0), (202212, 20.0), (202306, 5.0), (202312, None)]
    monthly = spark.createDataFrame([("S", m, p) for m, p in prices], "security_id string, month int, adj_price double")
    one, two, three = shareholders.ownership_and_returns(owned, monthly).orderBy("half").collect()
    assert (one.half, one.io_prev, one.ret_before, one.ret_after) == (202201, None, None, 1.0)
    assert (two.half, two.io_prev, two.ret_before, two.ret_after) == (202202, 0.1, 1.0, -0.75)
    assert (three.half, three.io_prev, three.ret_before, three.ret_after) == (202302, None, None, None)
