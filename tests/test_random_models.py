"""Version selection and streaks against brute-force models on random made-up rows."""

import datetime as dt
import random

from holdwise.functions.periods import shift_key
from holdwise.operators import portfolio, reports


def test_current_versions_match_brute_force(spark):
    rng = random.Random(11)
    stamps = [dt.datetime(2020, 1, 1) + dt.timedelta(days=d) for d in range(4)]
    values = [None, 0.0, -1.0, 5.0, 7.5]
    rows = []
    for _ in range(600):
        rows.append((
            rng.choice(["F1", "F2", None]), rng.choice(["S1", "S2", "S3"]),
            rng.choice([dt.date(2020, 3, 31), dt.date(2020, 6, 30), None]),
            rng.choice(values), rng.choice(stamps),
        ))
    rows += rows[:100]  # exact copies
    schema = "fund_id string, security_id string, report_date date, adj_holding double, load_ts timestamp"
    fund = spark.createDataFrame(rows, schema)
    filer = spark.createDataFrame([], schema).withColumnRenamed("fund_id", "filer_id")
    got = {(r.holder_id, r.security_id, r.report_date): (r.adj_holding, r.load_ts, r.n_versions)
           for r in reports.report_ingest(fund, filer).collect()}
    expected = {}
    for key, group in _groups(rows).items():
        versions = set(group)
        best = max(versions, key=lambda v: (v[1], float("-inf") if v[0] is None else v[0]))
        expected[key] = (best[0], best[1], len(versions))
    assert got == expected


def _groups(rows):
    out = {}
    for holder, sec, date, value, ts in rows:
        if holder is None or date is None:
            continue
        out.setdefault((holder, sec, date), []).append((value, ts))
    return out


def test_streaks_match_brute_force(spark):
    rng = random.Random(3)
    quarters = [201501]
    while quarters[-1] < 202304:
        quarters.append(shift_key(quarters[-1], 1))
    rows = [("I%d" % i, "S%d" % s, q, 1.0, 1.0) for i in range(5) for s in range(4) for q in quarters if rng.random() < 0.6]
    panel = spark.createDataFrame(rows, "institution_id string, security_id string, quarter int, adj_price double, adj_holding double")
    got = {(r.institution_id, r.security_id, r.quarter): r.horizon for r in portfolio.investment_horizon(panel).collect()}
    held = {(i, s, q) for i, s, q, _, _ in rows}
    for (i, s, q), horizon in got.items():
        n, k = 1, q
        while (i, s, shift_key(k, -1)) in held:
            n, k = n + 1, shift_key(k, -1)
        assert horizon == n, (i, s, q)
    assert len(got) == len(held)
