"""Ranked search for terms, with bit-sliced Bloom signatures that exclude most documents.

A document's signature marks its terms in a Bloom filter: each term once, and
once more for every level of frequency that it reaches.  Signatures of many
documents stand side by side as columns, so one row of bits tells for all of
them at once whether a term may be there.  Summing the terms' weights over
these rows bounds every document's score from above.  Only documents whose
bound reaches the score of the last place are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdwise.llm.shingles import mixed, word_lists
from holdwise.llm.workspace import Workspace

#: Frequencies from which a term counts as more frequent; up to the next one the score is bounded by it.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32])
#: Bits of a signature per mark (at least), and rows that each mark sets.
BITS, HASHES = 12, 4
#: Words, documents and bits of signature that a task works on at a time.
BLOCK_WORDS, BLOCK_DOCUMENTS, BLOCK_BITS = 1 << 21, 1024, 1 << 24
#: Text of the queries that are answered together.
QUERY_BYTES = 1 << 24
#: Terms of queries whose bits are added up together.
TERMS_AT_ONCE = 4096

_ONE, _TOP = np.uint64(1), 10**6
_SALTS = np.arange(len(LEVELS), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_INDEX = "n_documents long, n_terms long, width long, sizes binary, ids binary, slices binary, places array<long>, holders array<long>"
_BETWEEN = bytes(c for c in range(128) if not chr(c).isalnum())
_CUT = bytes.maketrans(_BETWEEN, b" " * len(_BETWEEN))


def term_lists(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Yield hashes of each text's terms: runs of letters, digits and anything beyond ASCII."""
    return word_lists([(text or b"").translate(_CUT) for text in texts])


def _rows_of(terms: np.ndarray, level: int, width: int) -> Iterator[np.ndarray]:
    """Rows of a signature of ``width`` bits that mark the terms at a level."""
    first = mixed(terms + _SALTS[level])
    step = (first >> np.uint64(32)) | _ONE
    for k in range(HASHES):
        yield ((first + np.uint64(k) * step) & np.uint64(width - 1)).astype(np.int64)


def _slices(terms: np.ndarray, counts: np.ndarray, owner: np.ndarray, n: int, width: int) -> np.ndarray:
    """Signatures of ``n`` documents as a matrix of bits with one column per document."""
    bits = np.zeros((width, n), bool)
    for level, least in enumerate(LEVELS):
        own = counts >= least
        terms, counts, owner = terms[own], counts[own], owner[own]
        for rows in _rows_of(terms, level, width):
            bits[rows, owner] = True
    return np.packbits(bits, axis=1)


def _signed(wanted) -> Callable:
    """Index the documents of each batch, and count the holders of the wanted terms."""

    def index(ids: np.ndarray, lists: list[np.ndarray]) -> Iterator[tuple]:
        sets = [np.unique(terms, return_counts=True) for terms in lists]
        sizes = np.array([len(terms) for terms, _ in sets])
        terms, counts = (np.concatenate(x) for x in zip(*sets, strict=True))
        marks = np.searchsorted(LEVELS, counts, "right")
        ends = np.cumsum(sizes)
        marks = np.diff(np.cumsum(marks)[ends - 1], prepend=0)
        widths = 1 << np.ceil(np.log2(np.maximum(BITS * marks, 64))).astype(np.int64)
        own = wanted.value
        at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
        holders = np.bincount(at[own[at] == terms], minlength=len(own))
        places = np.flatnonzero(holders)
        holders = holders[places]
        lengths = np.array([len(terms) for terms in lists])
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            step = max(1, min(BLOCK_DOCUMENTS, int(BLOCK_BITS // width)))
            for k in range(0, len(group), step):
                docs = group[k : k + step]
                size, n = sizes[docs], lengths[docs]
                where = np.repeat(ends[docs] - np.cumsum(size), size) + np.arange(size.sum())
                slices = _slices(terms[where], counts[where], np.repeat(np.arange(len(docs)), size), len(docs), int(width))
                yield len(n), n.sum(), width, n.tobytes(), ids[docs].tobytes(), slices.tobytes(), places, holders
                places = holders = np.zeros(0, np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _INDEX.split(", ")]
        for batch in batches:
            ids, lists, size = [], [], 0
            last = batch.num_rows - 1
            for k, (key, terms) in enumerate(zip(batch["id"].fill_null(0).to_numpy(), term_lists(batch["text"].to_pylist()), strict=True)):
                if len(terms):
                    ids.append(key)
                    lists.append(terms)
                    size += len(terms)
                if lists and (size >= BLOCK_WORDS or k == last):
                    for row in index(np.array(ids, np.int64), lists):
                        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names)
                    ids, lists, size = [], [], 0

    return sign


class Queries:
    """Terms of some queries with their weights, as flat arrays that are sorted by query."""

    def __init__(self, texts: list[str]) -> None:
        found = [np.unique(terms, return_counts=True) for terms in term_lists([text.encode() for text in texts])]
        self.ends = np.cumsum([0] + [len(terms) for terms, _ in found])
        self.terms, place = np.unique(np.concatenate([terms for terms, _ in found]), return_inverse=True)
        self.place, self.repeats = place, np.concatenate([counts for _, counts in found])

    def weigh(self, holders: np.ndarray, n_documents: int, n_terms: int) -> None:
        """Set the weights from how many documents hold each term, of how many with how many terms."""
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()]
        self.weights = np.array(weights, np.int64)[self.place] * self.repeats
        self.n_documents, self.n_terms = n_documents, n_terms

    def damping(self, n: np.ndarray) -> np.ndarray:
        """What a document of ``n`` terms adds below the fraction of its score."""
        return 8 * (25 + 75 * n * self.n_documents // self.n_terms)

    def scores(self, terms: np.ndarray, queries: list[int]) -> Iterator[int]:
        """Exact score of one document, given all of its terms, for each of the queries."""
        known, counts = np.unique(terms, return_counts=True)
        damping = self.damping(np.int64(len(terms)))
        for query in queries:
            own = slice(self.ends[query], self.ends[query + 1])
            wanted = self.terms[self.place[own]]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            n = np.where(known[at] == wanted, counts[at], 0)
            yield int((self.weights[own] * (10**9 * n // (1000 * n + damping))).sum())

    def bounds(self, slices: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first of some queries with upper bounds of all documents for each of them."""
        damping, width = self.damping(n), len(slices)
        tops = [*(LEVELS[1:] - 1).tolist(), None]
        gains = np.diff([10**9 * t // (1000 * t + damping) if t else np.full(len(n), _TOP) for t in tops], axis=0, prepend=0)
        marked, alive, own = [], np.arange(len(self.terms)), None
        for level in range(len(LEVELS)):
            rows = [slices[r] for r in _rows_of(self.terms[alive], level, width)]
            bits = np.bitwise_and.reduce(rows if own is None else [own, *rows])
            some = bits.any(1)
            alive, own = alive[some], bits[some]
            where = np.full(len(self.terms), -1)
            where[alive] = np.arange(len(alive))
            marked.append((where, own))
        first = 0
        while first < len(self.ends) - 1:
            last = max(first + 1, int(np.searchsorted(self.ends, self.ends[first] + TERMS_AT_ONCE, "right")) - 1)
            entries = np.arange(self.ends[first], self.ends[last])
            owner = np.repeat(np.arange(last - first), np.diff(self.ends[first : last + 1]))
            bound = np.zeros((last - first, len(n)), np.int64)
            for (where, bits), gain in zip(marked, gains, strict=True):
                at = where[self.place[entries]]
                entries, owner, at = entries[at >= 0], owner[at >= 0], at[at >= 0]
                if not len(entries):
                    break
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                present = np.unpackbits(bits[at], axis=1, count=len(n))
                bound[owner[starts]] += np.add.reduceat(present * self.weights[entries, None], starts) * gain
            yield first, bound
            first = last


def _bounded(shared, least: np.ndarray | None, top: int) -> Callable:
    """Documents whose bound reaches ``least`` for a query or, without it, the ``top`` highest of each block."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in batches:
            for width, n, ids, slices in zip(*(batch[c].to_pylist() for c in ("width", "sizes", "ids", "slices")), strict=True):
                n, ids = np.frombuffer(n, np.int64), np.frombuffer(ids, np.int64)
                for first, bound in queries.bounds(np.frombuffer(slices, np.uint8).reshape(width, -1), n):
                    if least is not None:
                        query, doc = np.nonzero(bound >= least[first : first + len(bound), None])
                    else:
                        doc = np.argpartition(-bound, min(top, len(n)) - 1, axis=1)[:, :top]
                        query = np.repeat(np.arange(len(bound)), doc.shape[1])
                        doc = doc.reshape(-1)
                        query, doc = query[bound[query, doc] > 0], doc[bound[query, doc] > 0]
                    columns = [query + first, ids[doc], bound[query, doc]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "id", "bound"])

    return bounded


def _scored(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = term_lists(batch["text"].to_pylist())
            for key, queries, terms in zip(batch["id"].to_pylist(), batch["queries"].to_pylist(), texts, strict=True):
                found += [(q, key, s) for q, s in zip(queries, shared.value.scores(terms, queries), strict=True) if s > 0]
            columns = [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [()] * 3)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return score


def _first_places(rows: DataFrame, value: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col(value).desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _answered(documents: DataFrame, rows: list[Row], work: Workspace, top: int) -> DataFrame | None:
    """Ranking ``(query, rank, id, score)`` for queries that fit in one task's memory."""
    context = documents.sparkSession.sparkContext
    queries = Queries([row.text for row in rows])
    if not len(queries.terms):
        return None
    index = work.keep(documents.mapInArrow(_signed(context.broadcast(queries.terms)), _INDEX))
    held = index.select(F.explode(F.arrays_zip("places", "holders")).alias("x")).groupBy("x.places").agg(F.sum("x.holders").alias("n"))
    holders = np.zeros(len(queries.terms), np.int64)
    for row in held.collect():
        holders[row.places] = row.n
    n_documents, n_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    if not n_documents:
        return None
    queries.weigh(holders, n_documents, n_terms)
    shared = context.broadcast(queries)

    def exact(found: DataFrame) -> DataFrame:
        wanted = work.keep(found.groupBy("id").agg(F.collect_set("query").alias("queries")))
        return documents.join(wanted, "id").mapInArrow(_scored(shared), "query long, id long, score long")

    likely = index.mapInArrow(_bounded(shared, None, top), "query long, id long, bound long")
    best = _first_places(exact(_first_places(likely, "bound", top)), "score", top)
    least = np.ones(len(rows), np.int64)
    for row in best.filter(F.col("rank") == top).collect():
        least[row["query"]] = row.score
    return _first_places(exact(index.mapInArrow(_bounded(shared, least, top), "query long, id long, bound long")), "score", top)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    work: Workspace,
    top: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
) -> DataFrame:
    """Find the ``top`` documents with the highest score above zero for every query.

    Returns ``(query_id, rank, id, score)``.  The score is BM25 in whole
    numbers: rare terms weigh more, repeats in a document count less and less,
    and long documents are damped.  Equal scores rank by id.

    Queries and documents without terms (null, empty or only punctuation) match
    nothing.  Rows that repeat an id, in either table, count and rank one by
    one.  A document without an id counts in the statistics but is not ranked.
    Other columns are ignored; if either table is empty, so is the result.

    No document is left out unless its upper bound excludes it.  Terms are
    compared by 64-bit hashes.  Queries are answered in blocks of about
    ``QUERY_BYTES`` of text, and only their terms, weights and last places pass
    through the driver.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    asked = queries.select(F.col(query_column).alias("query_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = asked.schema["query_id"].dataType.simpleString()
    spark = documents.sparkSession
    ranking = spark.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        found = _answered(rows, own, work, top) if own else None
        if found is not None:
            names = spark.createDataFrame([(k, row.query_id) for k, row in enumerate(own)], f"query long, query_id {kind}")
            ranking = ranking.union(work.keep(found).join(names, "query").select("query_id", "rank", "id", "score"))
    return ranking
