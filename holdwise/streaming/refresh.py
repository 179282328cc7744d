"""Keep the published holdings panel current as new and late report rows arrive.

A report row changes the panel in two ways.  Its content changes its own
quarter and the ``max_fill_age`` quarters after it (the quarters its report
may fill).  Its key can change the holder's gap-fill plan anywhere: a
report arriving quarters after the holder's last one extends the holder's
span, which opens fillable gaps right after the old last report, before the
new row's quarter.  A refresh therefore rebuilds the quarters reached by
the new rows' content together with every quarter whose plan row differs
between the keys delivered before and after the new rows.  It reads only
the rows delivered since its last mark, keeps the distinct (source, holder,
quarter) keys seen so far as a table, and compares plans for the holders
with new keys only.  The rebuilt quarters are published as replacements of
those quarter partitions only: the new commit's manifest points every other
quarter at the version that already holds it, so untouched quarters are
neither recomputed nor copied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import quarter_end, quarter_key, quarter_start, shift_key
from holdwise.operators import master, panel, prices, reports
from holdwise.plans.store import TableStore
from holdwise.sources.tables import Inputs

PANEL_TABLE = "holdings_panel_live"
KEYS_TABLE = "holdings_panel_live_keys"
MASTER_TABLE = "holdings_panel_live_securities"


def delivered_keys(inputs: Inputs, settings: Settings) -> DataFrame:
    """Distinct (source, holder, quarter) of keyed report rows in the sample window."""
    return keys_of(reports.unify_reports(inputs.fund_holdings, inputs.filer_holdings), settings)


def keys_of(rows: DataFrame, settings: Settings) -> DataFrame:
    """Distinct (source, holder, quarter) of keyed unified report rows in the sample window."""
    keyed = reports.window_reports(
        rows.filter(F.col("holder_id").isNotNull() & F.col("security_id").isNotNull() & F.col("report_date").isNotNull()),
        settings,
    )
    return keyed.select("source", "holder_id", quarter_key("report_date").alias("quarter")).distinct()


def securities(inputs: Inputs) -> DataFrame:
    """The security master, which takes the whole price history to tell when each security ended."""
    termination = master.security_termination(inputs.security_prices)
    universe = master.equity_universe(inputs.sec_coverage, inputs.security_prices, inputs.exchange_country)
    return master.security_master(universe, termination, inputs.dual_listings, inputs.entity_master)


def kept_securities(inputs: Inputs, store: TableStore) -> DataFrame:
    """The security master as the store keeps it; built and published when first asked for."""
    rows = securities(inputs)
    if store.latest_commit(MASTER_TABLE) is None:
        return store.publish(MASTER_TABLE, rows)
    return store.read(MASTER_TABLE, rows.schema)


def panel_for_quarters(
    inputs: Inputs, settings: Settings, quarters: list[int], keys: DataFrame, sec_master: DataFrame
) -> DataFrame:
    """Holdings panel rows of ``quarters`` only, reading reports and prices of the quarters they need.

    A quarter needs its own reports and prices and those of the
    ``max_fill_age`` quarters before it (the reports that may fill it).  The
    reads are limited to the merged spans of those quarters, as range
    predicates that reach the Parquet scan, so an old amendment next to
    recent deliveries does not reread the years in between.
    """
    spans = quarter_spans(quarters, settings)
    in_range = _within("report_date", spans)
    priced = _within("price_date", spans)
    wanted = F.col("quarter").isin(*quarters)

    monthly = prices.month_end_prices(inputs.security_prices.filter(priced))
    firm_cap = prices.firm_market_cap(monthly, sec_master)
    sec_cap = prices.security_market_cap(monthly)

    current = reports.report_ingest(inputs.fund_holdings.filter(in_range), inputs.filer_holdings.filter(in_range))
    latest = reports.latest_reports(current, settings)
    valued = panel.value_positions(latest, prices.valuation_table(monthly, sec_master, firm_cap))
    clean = panel.clean_positions(valued, settings)
    plan = panel.gap_fill_plan(keys, settings).filter(wanted)
    filled = panel.filled_positions(clean, plan, sec_master, sec_cap).filter(wanted)
    positions = panel.institution_positions(filled, panel.holder_map(inputs.filer_registry, inputs.fund_registry))
    return panel.holdings_panel(positions, panel.source_coverage(positions), inputs.sec_coverage, settings)


def quarter_spans(quarters: list[int], settings: Settings) -> list[tuple[int, int]]:
    """Merged (first, last) quarter spans covering each quarter and the fill horizon before it."""
    spans: list[tuple[int, int]] = []
    for q in sorted(quarters):
        lo = max(shift_key(q, -settings.max_fill_age), settings.first_quarter)
        if spans and lo <= shift_key(spans[-1][1], 1):
            spans[-1] = (spans[-1][0], max(spans[-1][1], q))
        else:
            spans.append((lo, q))
    return spans


def _within(column: str, spans: list[tuple[int, int]]):
    """``column`` (a date) falls in one of the quarter spans."""
    cond = None
    for lo, hi in spans:
        c = F.col(column).between(F.lit(quarter_start(lo)), F.lit(quarter_end(hi)))
        cond = c if cond is None else cond | c
    return cond


def affected_quarters(
    new_rows: DataFrame, old_keys: DataFrame, new_keys: DataFrame, settings: Settings
) -> list[int]:
    """Quarters that new report rows can change (bounded by the sample window).

    Those reached by the rows' content (their quarter and the quarters their
    report may fill), and those whose gap-fill plan row differs between the
    keys delivered before and after the rows.  A holder's plan depends on its
    own keys and on the calendar of filer quarters; a holder without new
    keys can only change in quarters the new rows add to the calendar, which
    are content quarters already.  So plans are compared for the holders
    with new keys only, each against its full calendar.  The result has at
    most one entry per sample quarter, so it is collected.
    """
    content = reports.window_reports(new_rows, settings).select(quarter_key("report_date").alias("quarter"))
    changed = keys_of(new_rows, settings).select("source", "holder_id").distinct()

    def plan_of_changed(keys: DataFrame) -> DataFrame:
        mine = keys.join(changed, ["source", "holder_id"], "left_semi")
        return panel.gap_fill_plan(mine, settings, calendar=panel.reporting_calendar(keys))

    old_plan = plan_of_changed(old_keys)
    new_plan = plan_of_changed(new_keys)
    replanned = old_plan.subtract(new_plan).unionByName(new_plan.subtract(old_plan)).select("quarter")
    tagged = content.distinct().withColumn("content", F.lit(True)).unionByName(
        replanned.distinct().withColumn("content", F.lit(False))
    )
    out: set[int] = set()
    for r in tagged.distinct().collect():
        reach = settings.max_fill_age if r["content"] else 0
        for k in range(reach + 1):
            s = shift_key(r["quarter"], k)
            if s <= settings.last_quarter:
                out.add(s)
    return sorted(out)


def _delivered_by(inputs: Inputs, mark: int | None) -> Inputs:
    """The report rows loaded at or before ``mark`` (microseconds); none when ``mark`` is None."""
    kept = F.lit(False) if mark is None else F.col("load_ts") <= F.timestamp_micros(F.lit(mark))
    return replace(
        inputs, fund_holdings=inputs.fund_holdings.filter(kept), filer_holdings=inputs.filer_holdings.filter(kept)
    )


def _watermark(inputs: Inputs) -> int | None:
    """Latest delivery time, in microseconds since the epoch."""
    both = reports.unify_reports(inputs.fund_holdings, inputs.filer_holdings)
    return both.agg(F.max(F.unix_micros("load_ts")).alias("m")).first()["m"]


def refresh_panel(
    inputs: Inputs,
    store: TableStore,
    settings: Settings | None = None,
    seed: Callable[[], tuple[str, int | None]] | None = None,
) -> DataFrame:
    """Bring the published panel up to date with everything delivered so far; return it.

    The commit note records the latest ``load_ts`` included.  Running again
    without new rows changes nothing; a stopped run leaves the previous
    version as the current one.

    A run reads only the rows delivered after that mark: the filter compares
    ``load_ts`` with a literal, so it reaches the Parquet scan and files
    delivered earlier are skipped by their statistics.  The reporting keys
    seen so far are kept as a table beside the panel, marked with the same
    load time; when the marks disagree (a run stopped between the two
    writes) the keys are recomputed from all delivered rows.

    The store serves one state of prices, master data and registries: the
    security master is built from them once and kept there, so later runs
    read prices of the rebuilt quarters' spans only.  Changed prices need a
    store of their own.

    On the first run, ``seed`` may name a panel already written by a batch
    build, partitioned by quarter: it returns that version folder and the
    latest ``load_ts`` of the report rows it was built from.  The folder is
    committed as the first version without copying, and later rows are
    applied incrementally from that mark.
    """
    settings = settings or Settings()
    last = store.latest_commit(PANEL_TABLE)
    all_quarters = [q for q in _window_quarters(settings)]
    schema = panel_for_quarters(inputs, settings, all_quarters, delivered_keys(inputs, settings), securities(inputs)).schema
    if last is None and seed is not None:
        path, built_mark = seed()
        store.adopt_partitions(
            PANEL_TABLE, path, schema, "quarter", all_quarters, note=str(built_mark) if built_mark is not None else ""
        )
        last = store.latest_commit(PANEL_TABLE)
    if last is None:
        mark = _watermark(inputs)
        note = str(mark) if mark is not None else ""
        keys = store.publish(KEYS_TABLE, delivered_keys(inputs, settings), note=note)
        rows = panel_for_quarters(inputs, settings, all_quarters, keys, kept_securities(inputs, store))
        return store.publish_partitions(
            PANEL_TABLE, rows, "quarter", all_quarters, cluster_by=["institution_id", "security_id"], note=note
        )
    previous = store.read(PANEL_TABLE, schema)
    seen = int(last["note"]) if last["note"] else None
    both = reports.unify_reports(inputs.fund_holdings, inputs.filer_holdings)
    new_rows = both if seen is None else both.filter(F.col("load_ts") > F.timestamp_micros(F.lit(seen)))
    mark = new_rows.agg(F.max(F.unix_micros("load_ts")).alias("m")).first()["m"]
    if mark is None:
        return previous
    old_keys = _keys_at(inputs, store, settings, seen)
    keys = store.publish(
        KEYS_TABLE, old_keys.unionByName(keys_of(new_rows, settings)).distinct(), note=str(mark)
    )
    quarters = affected_quarters(new_rows, old_keys, keys, settings)
    if not quarters:
        return store.publish_partitions(PANEL_TABLE, previous.limit(0), "quarter", [], note=str(mark))
    rebuilt = panel_for_quarters(inputs, settings, quarters, keys, kept_securities(inputs, store))
    return store.publish_partitions(
        PANEL_TABLE, rebuilt, "quarter", quarters, cluster_by=["institution_id", "security_id"], note=str(mark)
    )


def _keys_at(inputs: Inputs, store: TableStore, settings: Settings, mark: int | None) -> DataFrame:
    """The reporting keys of rows delivered up to ``mark``: the kept table when its mark agrees."""
    kept = store.latest_commit(KEYS_TABLE)
    if kept is not None and kept["note"] == (str(mark) if mark is not None else ""):
        return store.read(KEYS_TABLE, delivered_keys(inputs, settings).schema)
    return delivered_keys(_delivered_by(inputs, mark), settings)


def _window_quarters(settings: Settings):
    q = settings.first_quarter
    while q <= settings.last_quarter:
        yield q
        q = shift_key(q, 1)
