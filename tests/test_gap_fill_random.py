"""The gap-fill plan against a brute-force model on random reporting histories (made up)."""

import random

from holdwise.config import Settings
from holdwise.functions.periods import shift_key
from holdwise.operators import panel

QUARTERS = []
q = 201501
while q <= 202304:
    QUARTERS.append(q)
    q = shift_key(q, 1)


def brute_force(histories, calendar, s):
    ordinal = {q: i for i, q in enumerate(QUARTERS)}
    end = s.last_quarter
    out = set()
    for (source, holder), reported in histories.items():
        first, last = min(reported), max(reported)
        stop = end if ordinal[last] >= ordinal[end] - s.end_grace else last
        for qq in calendar:
            if not (ordinal[first] <= ordinal[qq] <= ordinal[stop]):
                continue
            last_q = max(r for r in reported if ordinal[r] <= ordinal[qq])
            dif = ordinal[qq] - ordinal[last_q]
            has = int(qq in reported)
            out.add((source, holder, qq, has, last_q, dif, int(not has and dif <= s.max_fill_age)))
    return out


def test_plan_matches_brute_force(spark):
    rng = random.Random(7)
    histories = {}
    for h in range(60):
        source = "filer" if h % 3 == 0 else "fund"
        start = rng.randrange(len(QUARTERS))
        reported = {QUARTERS[i] for i in range(start, len(QUARTERS)) if rng.random() < rng.choice([0.2, 0.5, 0.9])}
        if reported:
            histories[(source, f"H{h}")] = reported
    rows = [(s, h, qq) for (s, h), rep in histories.items() for qq in rep]
    keys = spark.createDataFrame(rows, "source string, holder_id string, quarter int")
    calendar = sorted({qq for (s, _), rep in histories.items() if s == "filer" for qq in rep})
    got = {tuple(r) for r in panel.gap_fill_plan(keys, Settings()).collect()}
    assert got == brute_force(histories, calendar, Settings())
