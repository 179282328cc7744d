"""Job parameters.  One frozen object replaces every hard-coded constant."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Inclusive sample window of report quarters (year*100 + quarter number).
    first_quarter: int = 200001
    last_quarter: int = 202304
    # A gap is filled from the last report when it is at most this many quarters old.
    max_fill_age: int = 7
    # A holder whose last report is at or after last_quarter - end_grace is
    # carried forward to last_quarter.
    end_grace: int = 3
    # Where a holder reports through both sources, fund rows of securities
    # listed in this country are dropped in favour of the 13F rows.
    precedence_country: str = "US"
    # Scope classification thresholds.
    country_threshold: float = 0.9
    region_threshold: float = 0.8
    # Churn ratio cap and moving-average length in rows.
    churn_cap: float = 2.0
    churn_window: int = 4
    # Screening limits (strict inequalities except min_streak).
    screen_min_dom: int = 5
    screen_min_for: int = 5
    screen_min_aum: float = 10.0
    screen_max_hhi: float = 0.2
    screen_min_streak: int = 2
    # Standard industrial classification code of real estate investment trusts.
    reit_sic: str = "6798"
    # Quarter of the scope snapshot.
    snapshot_quarter: int = 202304
    # Filers whose positions are removed, and (fund, security) pairs removed.
    excluded_filers: tuple[str, ...] = ()
    excluded_fund_pairs: tuple[tuple[str, str], ...] = ()
    # Publish the reuse points of a job as tables in the job's store.
    materialize: bool = True
    # Legacy mode, for matching previously published results: holder origin in
    # firm holdings tested against the misspelled region "North American";
    # quarter dates always in March/April; tied top countries each kept as a
    # scope row; firm caps summed per price date instead of per month.
    as_written: bool = False
