"""Product quantisation of vectors with codebooks learned by integer k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  The distinct parts of a
position form a trie over their components: parts that begin with the same
components share the distances of that beginning to all entries, so these are
computed once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.workspace import Workspace

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Leaves of the trie that are walked together.
LEAVES = 1024


def _whole_numbers(vectors: list[np.ndarray], scale: int, parts: int) -> np.ndarray:
    """Components as ``floor(scale * x)``, of shape (vectors, parts, components).

    Numbers stay in the range in which squared distances fit 64 bits.  If the
    parts cannot be equal, zeros fill the last one.
    """
    values = np.stack(vectors).astype(np.float64)
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
    top = math.isqrt(2**62 // max(values.shape[1], 1)) // 2
    with np.errstate(over="ignore"):
        numbers = np.clip(np.floor(values * scale), -top, top)
    return numbers.astype(np.int64).reshape(len(values), parts, -1)


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` and squared distance for each of the distinct, sorted ``leaves``.

    Walks the trie depth first, ``LEAVES`` of its leaves at a time, and level
    by level among these.  What the last leaf shares with the next is kept from
    one walk to the other.  The lower entry wins a tie.
    """
    n, depth = leaves.shape
    entry, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return entry, distance
    top = max(np.abs(leaves).max(), np.abs(book).max())
    kind = np.int32 if depth * (2 * int(top)) ** 2 < 2**31 else np.int64
    columns = book.T.astype(kind)
    # Level from which each leaf leaves the path of the one before it.
    parted = np.concatenate([[0], (leaves[1:] != leaves[:-1]).argmax(1)])
    path = np.zeros((depth + 1, len(book)), kind)  # summed distances along the path to the last leaf
    for at in range(0, n, LEAVES):
        own, split = leaves[at : at + LEAVES].astype(kind), parted[at : at + LEAVES]
        sums, node = path[:1], np.zeros(len(own), np.int64)
        for level in range(depth):
            fresh = split <= level
            old = not fresh[0]  # the first node of this level is on the path already
            firsts = np.flatnonzero(fresh)
            steps = own[firsts, level, None] - columns[level]
            steps *= steps
            steps += sums[node[firsts]]
            sums = np.concatenate([path[level + 1 : level + 2], steps]) if old else steps
            node = np.cumsum(fresh) - (0 if old else 1)
            path[level + 1] = sums[-1]
        entry[at : at + LEAVES] = nearest = sums.argmin(1)
        distance[at : at + LEAVES] = sums[np.arange(len(sums)), nearest]
    return entry, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and the place of each row among them."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(1)])
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def _split(scale: int, parts: int) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct parts of a batch with how many vectors have them."""
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = _whole_numbers(batch.column(0).to_numpy(zero_copy_only=False), scale, parts)
            for position in range(parts):
                leaves, place = _distinct(numbers[:, position])
                packed = [leaf.tobytes() for leaf in leaves.astype(">i4")]
                columns = [np.full(len(leaves), position, np.int32), packed, np.bincount(place)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["position", "part", "n"])

    return split


def _sums(books: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and component sums of the parts nearest to each entry."""
        counts = np.zeros(books.shape[:2], np.int64)
        totals = np.zeros(books.shape, np.int64)
        for batch in batches:
            positions, weights = batch["position"].to_numpy(), batch["n"].to_numpy()
            leaves = np.frombuffer(b"".join(batch["part"].to_pylist()), ">i4").reshape(len(positions), -1).astype(np.int64)
            for position in np.unique(positions):
                own = positions == position
                entry, _ = nearest_entries(leaves[own], books[position])
                np.add.at(counts[position], entry, weights[own])
                np.add.at(totals[position], entry, leaves[own] * weights[own, None])
        position, entry = np.nonzero(counts)
        numbers = np.concatenate([counts[..., None], totals], axis=2)[position, entry]
        place = np.tile(np.arange(numbers.shape[1]), len(numbers))
        columns = [np.repeat(position, numbers.shape[1]), np.repeat(entry, numbers.shape[1]), place, numbers.reshape(-1)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["position", "entry", "place", "total"])

    return add


def _coded(books: np.ndarray, scale: int) -> Callable:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, len(books)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                numbers = _whole_numbers(batch["vector"].to_numpy(zero_copy_only=False), scale, len(books))
                for position, book in enumerate(books):
                    leaves, place = _distinct(numbers[:, position])
                    entry, distance = nearest_entries(leaves, book)
                    codes[:, position] = entry[place]
                    error += distance[place]
            columns = [batch["id"], batch["label"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    return code


def compress_vectors(
    vectors: DataFrame,
    work: Workspace,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector, and return the codes with the codebooks.

    The table has ``id``, ``label`` (passed on), ``code`` (one byte per part)
    and ``error`` (squared distance to what the code stands for, in units of
    ``1 / scale``).  The codebooks have the shape (parts, entries, components).
    Each starts from the vectors with the smallest ids; a round replaces an
    entry by the rounded-down mean of the parts nearest to it.

    Vectors that are null, empty or hold a null or non-finite number are left out, as
    are those whose length differs from that of the smallest id.  Rows that
    repeat an id are coded one by one; rows without an id are coded last in the
    order of ids.  An empty table has no codes and empty codebooks.

    Distinct parts are counted once, which makes copies of a vector one row.
    A round sends each task's sums per entry only, and the codebooks, at most
    256 entries a part, are all that the driver holds.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.filter(finite & (F.size("vector") > 0))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").first()
    schema = f"id long, label {rows.schema['label'].dataType.simpleString()}, code binary, error long"
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    rows = rows.filter(F.size("vector") == len(first.vector))
    seeds = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = np.ascontiguousarray(_whole_numbers([np.array(s.vector) for s in seeds], scale, parts).transpose(1, 0, 2))

    counted = rows.select("vector").mapInArrow(_split(scale, parts), "position int, part binary, n long")
    counted = counted.groupBy("position", "part").agg(F.sum("n").alias("n"))
    # Negative numbers sort behind the others as bytes, but equal beginnings still stand together.
    counted = work.keep(counted.sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        sums = counted.mapInArrow(_sums(books), "position long, entry long, place long, total long")
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in sums.groupBy("position", "entry", "place").agg(F.sum("total").alias("total")).collect():
            totals[row.position, row.entry, row.place] = row.total
        used = totals[..., 0] > 0
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    return rows.mapInArrow(_coded(books, scale), schema), books
