"""Comparison of all rows of a group in tasks of bounded size.

A large group is dealt into blocks and every two blocks meet once, so no task
gets more than two blocks however large the group is.  The comparing function
reports links only, and of those no more than join the rows, so nothing grows
with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1000


def meet_in_blocks(rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Deal rows ``(key, id, ...)`` so that any two of a key meet in one group.

    Adds ``own``, the row's block, and the blocks ``i <= j`` that meet.  Rows
    come out sorted by ``key``, ``i`` and ``j`` within their partition.
    """
    blocks = rows.groupBy("key").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "blocks")
    return dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that hold only whole groups of ``key``, ``i`` and ``j``, with the groups' bounds."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        keys = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if len(cuts):
            yield rows.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            rows = rows.slice(cuts[-1])
        rest = rows
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def joining(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of links that join what no earlier one has joined."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        if (x := top(x)) != (y := top(y)):
            parent[x] = y
            kept.append(k)
    return np.array(kept, np.int64)


def links_in_blocks(rows: DataFrame, prepare: Callable, compare: Callable) -> DataFrame:
    """Links ``(a, b)`` between the values of ``part`` among rows of one key.

    ``prepare`` turns a table of whole groups into what ``compare`` reads;
    ``compare(prepared, places, parts)`` returns two arrays of places within a
    group that are linked.  Groups whose rows all have one part are skipped.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            parts, found = table.column("part").to_numpy(), []
            wanted = [(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if (parts[a:b] != parts[a]).any()]
            prepared = prepare(table) if wanted else None
            for start, end in wanted:
                own = parts[start:end]
                a, b = compare(prepared, slice(start, end), own)
                kept = joining(own[a], own[b])
                found.append(np.stack([own[a[kept]], own[b[kept]]]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return meet_in_blocks(rows).mapInArrow(linked, "a long, b long")
