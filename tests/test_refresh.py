"""Incremental panel refreshes equal a rebuild from scratch after every delivery."""

from dataclasses import replace

from pyspark.sql import functions as F

from holdwise.config import Settings


def _delivered_before(inputs, cut):
    keep = F.col("load_ts") < F.lit(cut)
    return replace(inputs, fund_holdings=inputs.fund_holdings.filter(keep), filer_holdings=inputs.filer_holdings.filter(keep))


def test_quarter_spans_cover_exactly_what_each_quarter_needs():
    import random

    from holdwise.functions.periods import shift_key
    from holdwise.streaming.refresh import _window_quarters, quarter_spans

    settings = Settings()
    every = list(_window_quarters(settings))
    rng = random.Random(7)
    for _ in range(200):
        chosen = rng.sample(every, rng.randint(1, 12))
        needed = set()
        for q in chosen:
            for k in range(settings.max_fill_age + 1):
                s = shift_key(q, -k)
                if s >= settings.first_quarter:
                    needed.add(s)
        spans = quarter_spans(chosen, settings)
        covered = {q for q in every if any(lo <= q <= hi for lo, hi in spans)}
        assert covered == needed
        assert all(shift_key(a[1], 1) < b[0] for a, b in zip(spans, spans[1:]))
