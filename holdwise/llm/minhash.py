"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of distinct word shingles.  Each register of its sketch
keeps the smallest value of one hash function in compressed form: the count of
leading zeros and the next ten bits.  Bands of registers propose pairs, the
share of equal registers (less the share that chance and rounding make equal)
discards poor ones, and the full shingle sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.blocks import links_in_blocks
from holdwise.llm.components import connected_components
from holdwise.llm.shingles import mixed, shingle_sets, similar
from holdwise.llm.workspace import Workspace

BANDS, ROWS = 40, 5
MANTISSA_BITS = 10
#: Standard errors by which an estimate may miss the threshold and still be checked.
SLACK = 5.0

_FACTORS = np.random.default_rng(7).integers(0, 2**31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SIGNED = "id long, n_shingles long, set_key long, set_check long, sketch binary"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set: leading zeros above ``MANTISSA_BITS`` bits."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(least, (values[at : at + 256, None] * _FACTORS[0] + _FACTORS[1]).min(0), out=least)
    top = np.frexp(least.astype(np.float64))[1]
    wide = (least.astype(np.uint64) << np.uint64(MANTISSA_BITS)) >> np.maximum(top - 1, 0).astype(np.uint64)
    return ((32 - top) << MANTISSA_BITS).astype(np.uint16) | (wide & np.uint64(2**MANTISSA_BITS - 1)).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal registers in that band."""
    rows = registers.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def estimated_jaccard(equal: np.ndarray | float) -> np.ndarray | float:
    """Similarity from the share of equal registers, corrected for collisions.

    Two different minima get equal registers when both fall into the same
    power of two (one in three) and then agree in every stored bit.
    """
    chance = 1 / 3 / 2**MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for key, shingles in zip(ids, shingle_sets(texts), strict=True):
            if not len(shingles):
                rows.append((key, 0, 0, 0, None))
                continue
            registers = sketch(shingles)
            sums = np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).view(np.int64)
            rows.append((key, len(shingles), sums[0], sums[1], registers.tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        names = ["id", "n_shingles", "set_key", "set_check", "sketch"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def least_estimate(percent: int) -> float:
    """Estimate below which a pair's true similarity cannot reach the threshold but by rare chance."""
    share = percent / 100
    return share - SLACK * (share * (1 - share) / (BANDS * ROWS)) ** 0.5


def _registers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)


def _confirmed(percent: int):
    """Filter of single pairs, by their sketches and then by their full sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = (_registers(batch["sketch"]) == _registers(batch["other_sketch"])).mean(1)
            likely = batch.filter(pa.array(estimated_jaccard(equal) >= least_estimate(percent)))
            for at in range(0, likely.num_rows, 256):
                part = likely.slice(at, 256)
                texts, others = part["text"].to_pylist(), part["other_text"].to_pylist()
                distinct = list({*texts, *others})
                sets = dict(zip(distinct, shingle_sets(distinct), strict=True))
                yes = [similar(sets[a], sets[b], percent) for a, b in zip(texts, others, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(yes, pa.bool_()))

    return keep


def _compare_sketches(percent: int):
    least = least_estimate(percent)

    def compare(sketches: np.ndarray, places: slice, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of different parts that look similar enough."""
        own, found = sketches[places], []
        for at in range(0, len(own), 64):
            equal = (own[at : at + 64, None] == own[None, at:]).mean(2)
            equal[parts[at : at + 64, None] == parts[None, at:]] = -1
            a, b = np.nonzero(estimated_jaccard(equal) >= least)
            found.append(np.stack([a + at, b + at]))
        a, b = np.concatenate(found, axis=1)
        return a, b

    return compare


def _compare_sets(percent: int):
    def compare(texts: list[bytes], places: slice, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of different parts whose full sets are similar enough."""
        sets = list(shingle_sets(texts[places]))
        sizes = np.array([len(x) for x in sets])
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        values, counts = np.unique(parts, return_counts=True)
        found = []
        for x in np.flatnonzero(parts != values[counts.argmax()]):  # rows of the largest part are joined already
            low, high = (np.searchsorted(shingles, sets[x], side) for side in ("left", "right"))
            n = high - low
            where = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[where], minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= percent * (sizes[x] + sizes - shared)) & (parts != parts[x]))
            found.append(np.stack([np.full(len(linked), x), linked]))
        a, b = np.concatenate(found, axis=1)
        return a, b

    return compare


def near_duplicate_groups(
    documents: DataFrame, work: Workspace, id_column: str = "doc_id", text_column: str = "text", percent: int = 75
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` hundredths of their union.

    Returns ``(id, n_shingles, component_id, kept)`` for every row: the size
    of its set, the smallest id it reaches by links, and whether that is its
    own.  A null, empty or blank text has no shingles and links with nothing; a
    text of fewer than five words is one shingle.  Rows that repeat an id are
    one document: each comes back, in the same group.  A row without an id
    links with nothing, has no component and is kept.  Other columns are
    ignored, and an empty table gives no rows.

    Documents with equal sets collapse into their smallest id first.  In the
    buckets of the bands each is then checked against one hub, which joins most
    of a group of near copies by one pair per member.  Buckets that still hold
    several parts are compared by sketches; what looks similar there is
    compared by full sets.  Both comparisons run in blocks and report only
    links that join parts, so no step writes out the pairs of a group.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    signed = work.keep(texts.mapInArrow(_signed, _SIGNED))
    same_set = ["n_shingles", "set_key", "set_check"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("class_id"))
    leaders = signed.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").select("id", "sketch")

    members = leaders.mapInArrow(_buckets, "id long, bucket long")
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    members = work.keep(members.join(hubs.select("bucket", "hub"), "bucket"))
    close = members.select("id").distinct()
    near = work.keep(leaders.join(close, "id", "left_semi").join(texts.join(close, "id", "left_semi"), "id"))

    shared = members.filter("hub < id").groupBy("id", "hub").agg(F.count("*").alias("n"))
    nearest = shared.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("n", -F.col("hub"))).alias("best"))
    pairs = nearest.select("a", (-F.col("best.col2")).alias("b"))
    pairs = pairs.join(near.withColumnRenamed("id", "a"), "a").join(
        near.select(F.col("id").alias("b"), F.col("sketch").alias("other_sketch"), F.col("text").alias("other_text")), "b"
    )
    parts = connected_components(pairs.mapInArrow(_confirmed(percent), "a long, b long"), work)
    near = work.keep(near.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id")).drop("component_id"))

    placed = members.select(F.col("bucket").alias("key"), "id").join(near.select("id", "part"), "id")
    split = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    apart = placed.join(split.select("key"), "key", "left_semi").join(near.select("id", "sketch"), "id")
    likely = links_in_blocks(apart, lambda rows: _registers(rows["sketch"]), _compare_sketches(percent))
    regions = connected_components(likely, work).select(F.col("id").alias("part"), F.col("component_id").alias("key"))
    apart = near.select("id", "part", "text").join(regions, "part")
    links = links_in_blocks(apart, lambda rows: rows["text"].to_pylist(), _compare_sets(percent))
    joined = connected_components(links, work).select(F.col("id").alias("part"), "component_id")

    grouped = near.select("id", "part").join(joined, "part", "left")
    grouped = grouped.groupBy(F.col("id").alias("class_id")).agg(F.min(F.coalesce("component_id", "part")).alias("component_id"))
    classes = classes.join(grouped, "class_id", "left").select(*same_set, F.coalesce("component_id", "class_id").alias("component_id"))
    found = signed.select("id", *same_set).join(classes, same_set, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    kept = F.coalesce(component == F.col("id"), F.lit(True))
    return found.select("id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = np.concatenate([band_keys(registers) for registers in _registers(batch["sketch"])])
            ids = np.repeat(batch["id"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys)], ["id", "bucket"])
