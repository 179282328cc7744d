"""Near-duplicate embeddings by hashing to cells of the E8 lattice.

Each table projects the vectors to eight random directions and rounds them to
the nearest points of the E8 lattice, the densest packing in eight dimensions.
Vectors that share a cell, or a neighbouring one, are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.blocks import meet_in_blocks, whole_groups
from holdwise.llm.components import connected_components
from holdwise.llm.shingles import mixed
from holdwise.llm.workspace import Workspace

TABLES, PROBES, CELL_WIDTH = 8, 3, 1.2


def nearest_cells(points: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """The ``probes`` lattice points found nearest to each row, doubled to be whole numbers.

    E8 is the integer points of even sum together with the same points shifted
    by a half.  In each of these two sets the nearest point comes from rounding,
    with the least certain coordinate rounded the other way if the sum is odd;
    the next ones come from the same exchange one place further.
    """
    rows, found, costs = np.arange(len(points)), [], []
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.round(moved)
        off = moved - near
        order = np.argsort(-np.abs(off), axis=1)[:, :3]
        step = np.where(off >= 0, 1.0, -1.0)
        odd = near.sum(1) % 2 == 1
        for swaps in (((0,), ()), ((1,), (0, 1)), ((2,), (0, 2))):
            point = near.copy()
            for places, own in zip(swaps, (odd, ~odd), strict=True):
                for k in places:
                    at = order[:, k]
                    point[rows[own], at[own]] += step[rows[own], at[own]]
            found.append(2 * (point + shift))
            costs.append(((points - point - shift) ** 2).sum(1))
    best = np.argsort(np.array(costs), axis=0, kind="stable")[:probes]
    return np.stack(found)[best, rows].transpose(1, 0, 2).astype(np.int64)


def cell_keys(units: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of the cells each unit vector is put into, ``TABLES * PROBES`` per row."""
    draw, keys = np.random.default_rng(11), []
    for table in range(TABLES):
        directions = draw.normal(0, 1 / CELL_WIDTH, (units.shape[1], 8))
        cells = nearest_cells(units @ directions + draw.uniform(0, 1, 8)).view(np.uint64)
        key = mixed(labels.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))[:, None]
        for k in range(8):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _units(vectors: list[np.ndarray]) -> np.ndarray:
    values = np.stack(vectors).astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)  # keeps very small and very large vectors in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].to_numpy(zero_copy_only=False)
        lengths, groups = np.array([len(v) for v in vectors]), batch["label"].to_numpy()
        keys = np.zeros((len(vectors), TABLES * PROBES), np.int64)
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            keys[own] = cell_keys(_units(list(vectors[own])), groups[own] * 100_003 + n)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), TABLES * PROBES).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])


def _lowest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place that each of ``n`` places reaches by the links."""
    low = np.arange(n)
    while True:
        before, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return low


def _linked(least_cosine: float):
    """Links in each cell: per vector their number and the lowest vector reached.

    Two vectors that share several cells are linked in the first of them only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, sizes, own, i, j, key = (table.column(c).to_numpy() for c in ("id", "size", "own", "i", "j", "key"))
            vectors = table.column("vector").to_numpy()
            cells = np.stack(table.column("cells").to_numpy()).reshape(-1, TABLES, PROBES)
            out = []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start < 2:
                    continue
                units, one_block = _units(list(vectors[start:end])), i[start] == j[start]
                left = np.arange(end - start) if one_block else np.flatnonzero(own[start:end] == i[start])
                right = left if one_block else np.flatnonzero(own[start:end] == j[start])
                a, b = np.nonzero(units[left] @ units[right].T >= least_cosine)
                a, b = left[a], right[b]
                if one_block:
                    a, b = a[a < b], b[a < b]
                first = np.ones(len(a), bool)
                for at in range(0, len(a), 20_000):
                    x, y = cells[start + a[at : at + 20_000]], cells[start + b[at : at + 20_000]]
                    shared = np.where((x[..., None] == y[:, :, None]).any(3), x, np.iinfo(np.int64).max)
                    first[at : at + 20_000] = shared.min((1, 2)) == key[start]
                a, b = a[first], b[first]
                if len(a):
                    n = np.bincount(a, sizes[start + b], end - start) + np.bincount(b, sizes[start + a], end - start)
                    some = np.flatnonzero(n)
                    reached = ids[start + _lowest_reached(end - start, a, b)[some]]
                    out.append(np.stack([ids[start + some], n[some].astype(np.int64), reached]))
            if out:
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(out, axis=1))], ["id", "n", "reached"])

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    work: Workspace,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = 0.93,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns ``(id, n_links, component_id, kept)`` for each row: the number of
    other vectors linked directly, the smallest id reached, and whether that is
    its own.  Vectors that are null, zero or hold a null or non-finite number
    link with nothing, and neither do those without a label; vectors of
    different length never link.  Rows that repeat an id count one by one.  A
    row without an id links with nothing, has no component and is kept.  Other
    columns are ignored, and an empty table gives no rows.

    Equal vectors are collapsed first and counted by their number.  A cell of
    any size is compared in blocks, and each block reports one row per vector,
    so dense groups cost no more output than sparse ones.
    """
    vector = F.col("vector")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")
    )
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(usable & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    classes = rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("class_id"), F.count("*").alias("size"))
    classes = work.keep(classes)

    hashed = classes.select(F.col("class_id").alias("id"), "size", "label", "vector")
    schema = f"id long, size long, label long, vector {classes.schema['vector'].dataType.simpleString()}, cells array<long>"
    hashed = work.keep(hashed.mapInArrow(_with_cells, schema).drop("label"))
    # Ids and cells meet first, so that only vectors with company in a cell are sent there.
    placed = hashed.select("id", F.explode(F.array_distinct("cells")).alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    dealt = meet_in_blocks(work.keep(placed.join(shared, "key")).join(hashed, "id"))
    found = work.keep(dealt.mapInArrow(_linked(least_cosine), "id long, n long, reached long"))

    counts = found.groupBy(F.col("id").alias("class_id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")), work)
    classes = classes.join(counts, "class_id", "left").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    classes = classes.select(
        "label",
        "vector",
        (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
    )
    placed = rows.withColumn("label", F.when(usable, F.col("label"))).join(classes, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return placed.select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
