"""Peers of an institution: those whose portfolios overlap most with its own.

Nearly all institutions share some mega-caps, so nearly every pair of them
has something in common and joining positions on the security would form all
pairs again for each security.  Portfolios of a quarter are dealt into
blocks instead and every two blocks meet in one task, which returns the best
peers only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEERS = 10
#: Size of a block: as many portfolios, or fewer if these have more positions.  Portfolios are sent once per block.
PORTFOLIOS, POSITIONS = 8192, 4_000_000
#: Portfolios of a block that are compared at once, which bounds the memory for their overlaps.
AT_ONCE = 512


def _overlaps(portfolios: pa.Table, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlap and number of common securities of each left portfolio with each right one."""
    positions = portfolios["positions"].combine_chunks()
    ends = positions.offsets.to_numpy()
    securities, weights = (positions.values.field(c).to_numpy() for c in ("security", "weight"))
    held = np.concatenate([np.arange(ends[k], ends[k + 1]) for k in right])
    owner = np.repeat(np.arange(len(right)), ends[right + 1] - ends[right])
    order = np.argsort(securities[held], kind="stable")
    held, owner = held[order], owner[order]
    known, theirs = securities[held], weights[held]
    overlap, common = np.zeros((len(left), len(right))), np.zeros((len(left), len(right)), np.int64)
    for row, k in enumerate(left):
        own, weight = securities[ends[k] : ends[k + 1]], weights[ends[k] : ends[k + 1]]
        low = np.searchsorted(known, own)
        n = np.searchsorted(known, own, "right") - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        overlap[row] = np.bincount(owner[at], np.minimum(np.repeat(weight, n), theirs[at]), len(right))
        common[row] = np.bincount(owner[at], minlength=len(right))
    return overlap, common


def _first_peers(own: np.ndarray, peer: np.ndarray, level: np.ndarray, place: np.ndarray, peers: int) -> np.ndarray:
    """Where the ``peers`` highest levels of each own portfolio stand, equal ones by the place of the peer's id."""
    order = np.lexsort((place[peer], -level, own))
    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < peers]


def _best_peers(peers: int) -> Callable:
    def best(key: tuple, portfolios: pa.Table) -> pa.Table:
        quarter, i, j = (k.as_py() for k in key)
        block, ids = portfolios["own"].to_numpy(), np.array(portfolios["institution_id"].to_pylist(), object)
        place = np.argsort(np.argsort(ids))
        lefts, rights = (
            [rows[k : k + AT_ONCE] for k in range(0, len(rows), AT_ONCE)] for rows in (np.flatnonzero(block == b) for b in (i, j))
        )
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros(0, np.int64))]
        for a, left in enumerate(lefts):
            for right in rights[a if i == j else 0 :]:
                overlap, common = _overlaps(portfolios, left, right)
                sides = [(left, right, overlap, common), (right, left, overlap.T, common.T)]
                if left[0] == right[0]:
                    np.fill_diagonal(common, 0)
                    sides = sides[:1]
                for own, others, shared, n in sides:
                    row, column = np.nonzero(n)
                    level = np.round(shared[row, column], 9)
                    first = _first_peers(row, others[column], level, place, peers)
                    row, column = row[first], column[first]
                    found.append((own[row], others[column], shared[row, column], level[first], n[row, column]))
        own, peer, shared, level, n = (np.concatenate(values) for values in zip(*found, strict=True))
        first = _first_peers(own, peer, level, place, peers)
        kinds = (pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64())
        values = (ids[own[first]], ids[peer[first]], shared[first], level[first], n[first])
        columns = [pa.array(v.tolist(), kind) for v, kind in zip(values, kinds, strict=True)]
        return pa.table([pa.array([quarter] * len(first), pa.int32()), *columns], _FOUND)

    return best


_FOUND = ["quarter", "institution_id", "peer_id", "overlap", "level", "n_common"]


def similar_portfolios(panel: DataFrame, peers: int = PEERS) -> DataFrame:
    """The ``peers`` institutions whose portfolios overlap most with each one's, per quarter.

    The overlap sums the smaller of the two weights of every common security.
    Ties at nine decimals go to the smaller id.  A portfolio has one position
    per security at most, so one row holds it; each is sent once per block.
    """
    position = F.struct(F.xxhash64("security_id").alias("security"), F.col("dollarholding").alias("value"))
    portfolios = (
        panel.filter("dollarholding > 0")
        .groupBy("quarter", "institution_id")
        .agg(F.sum("dollarholding").alias("total"), F.collect_list(position).alias("positions"))
        .withColumn(
            "positions",
            F.transform("positions", lambda p: F.struct(p["security"].alias("security"), (p["value"] / F.col("total")).alias("weight"))),
        )
        .drop("total")
    )
    held = panel.filter("dollarholding > 0").groupBy("quarter", "institution_id").agg(F.count("*").alias("n"))
    needed = F.ceil(F.greatest(F.count("*") / PORTFOLIOS, F.sum("n") / POSITIONS)).cast("int")
    # One row per quarter is sent to the portfolios; gathered by quarter, all its blocks would meet in one task.
    dealt = (
        portfolios.join(F.broadcast(held.groupBy("quarter").agg(needed.alias("blocks"))), "quarter")
        .withColumn("own", F.pmod(F.xxhash64("institution_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("quarter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "institution_id", "positions")
    )
    schema = "quarter int, institution_id string, peer_id string, overlap double, level double, n_common long"
    best = dealt.groupBy("quarter", "i", "j").applyInArrow(_best_peers(peers), schema)
    order = Window.partitionBy("institution_id", "quarter").orderBy(F.col("level").desc(), "peer_id")
    return (
        best.withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= peers)
        .select("institution_id", "quarter", "place", "peer_id", "overlap", "n_common")
    )
