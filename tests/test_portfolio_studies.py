"""Similar portfolios, returns, leanings and forced trades on made-up positions."""

import random

import pytest

from holdwise.operators import performance, similarity

PANEL = "institution_id string, security_id string, quarter int, dollarholding double"
CAPS = "security_id string, quarter int, own_mktcap double, adj_price double"
FILLED = "source string, holder_id string, security_id string, quarter int, dollarholding double, io_sec double"


@pytest.mark.parametrize(
    "portfolios, positions, at_once", [(512, 1_000_000, 512), (7, 1_000_000, 512), (512, 90, 512), (512, 1_000_000, 7), (20, 1_000_000, 3)]
)
def test_peers_equal_a_comparison_of_all_pairs(spark, monkeypatch, portfolios, positions, at_once):
    monkeypatch.setattr(similarity, "AT_ONCE", at_once)
    monkeypatch.setattr(similarity, "PORTFOLIOS", portfolios)
    monkeypatch.setattr(similarity, "POSITIONS", positions)
    draw = random.Random(8)
    held = {f"I{k:02d}": {f"S{int(40 * draw.random() ** 2)}": float(draw.randrange(1, 9)) for _ in range(draw.randrange(1, 12))} for k in range(40)}
    held["I40"], held["I41"] = held["I03"], {"lonely": 5.0}
    rows = [(i, s, 202004, v) for i, own in held.items() for s, v in own.items()] + [("I50", "S0", 202004, 0.0), ("I00", "S0", 202101, 1.0)]
    expected = []
    for i, own in held.items():
        peers = []
        for j, other in held.items():
            if i != j and (common := own.keys() & other.keys()):
                shared = sum(min(own[s] / sum(own.values()), other[s] / sum(other.values())) for s in common)
                peers.append((-round(shared, 9), j, len(common)))
        expected += [(i, 202004, k, j, -shared, n) for k, (shared, j, n) in enumerate(sorted(peers)[:10], 1)]
    found = similarity.similar_portfolios(spark.createDataFrame(rows, PANEL).repartition(4)).collect()
    assert sorted((r.institution_id, r.quarter, r.place, r.peer_id, round(r.overlap, 9), r.n_common) for r in found) == sorted(expected)


def test_returns_beside_market_weights(spark):
    caps = [("A", 202204, 7.0, 10.0), ("A", 202301, 7.0, 12.0), ("B", 202204, 7.0, 5.0), ("B", 202301, 7.0, 5.0), ("C", 202204, 9.0, 1.0)]
    panel = spark.createDataFrame([("I", "A", 202204, 30.0), ("I", "B", 202204, 10.0), ("I", "C", 202204, 40.0), ("J", "C", 202204, 1.0)], PANEL)
    (row,) = performance.portfolio_returns(panel, spark.createDataFrame(caps, CAPS)).collect()
    assert (row.institution_id, row.quarter, row.n_positions) == ("I", 202301, 2)
    assert (round(row.ret, 12), round(row.benchmark_ret, 12), row.coverage) == (0.15, 0.1, 0.5)


def test_leaning_of_portfolios(spark):
    """One holds the same fraction of everything, one prefers winners, one has too little and one only equal positions."""
    draw = random.Random(9)
    size, gain = [draw.uniform(1, 1e5) for _ in range(12)], [draw.uniform(-0.5, 1) for _ in range(12)]
    caps = [(f"S{k}", 202104, size[k], 10.0 * (1 + gain[k])) for k in range(12)] + [(f"S{k}", 202004, 1.0, 10.0) for k in range(12)]
    rows = [("I", f"S{k}", 202104, 0.01 * size[k]) for k in range(12)]
    rows += [("J", f"S{k}", 202104, 2.718281828459045 ** (3 * gain[k])) for k in range(12)]
    rows += [("K", f"S{k}", 202104, 5.0) for k in range(9)] + [("L", f"S{k}", 202104, 5.0) for k in range(12)]
    found = {r.institution_id: r for r in performance.demand_for_characteristics(spark.createDataFrame(rows, PANEL), spark.createDataFrame(caps, CAPS)).collect()}
    assert set(found) == {"I", "J", "L"} and found["L"][2:] == (12, None, None, None)
    assert found["I"][3:] == pytest.approx((1, 0, 1), abs=1e-9) and found["J"][3:] == pytest.approx((0, 3, 1), abs=1e-9)


def test_funds_trade_in_proportion_to_their_flows(spark):
    caps = spark.createDataFrame([(s, q, 1.0, p) for s in "AB" for q, p in ((202204, 10.0), (202301, 20.0))] + [("C", 202204, 1.0, 1.0)], CAPS)
    rows = [
        ("fund", "F", "A", 202204, 10.0, 0.1), ("fund", "F", "B", 202301, 30.0, 0.3), ("fund", "F", "C", 202204, 99.0, 0.9),
        ("fund", "G", "A", 202204, 10.0, 0.2), ("fund", "G", "A", 202301, 10.0, 0.1), ("fund", "H", "A", 202204, 10.0, 0.2),
        ("fund", "K", "A", 202204, 1.0, 0.4), ("fund", "K", "A", 202301, 2.0, 0.4), ("filer", "F", "B", 202204, 10.0, 0.1),
    ]
    filled = spark.createDataFrame(rows, FILLED)
    flows = performance.fund_flows(filled, caps)
    assert {(r.holder_id, r.quarter, r.flow) for r in flows.collect()} == {("F", 202301, 0.5), ("G", 202301, -0.5), ("K", 202301, 0.0)}
    (row,) = performance.flow_pressure(filled, caps, flows).collect()
    assert tuple(row) == ("A", 202301, 1, 1, 0.05, 0.1)
