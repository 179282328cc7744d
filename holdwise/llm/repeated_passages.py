"""Removal of passages that repeat across documents, by sorting sampled suffixes.

Each run of overlapping 50-byte strings that share their least-hashed 20-byte
part forms one segment, so equal strings always carry the same part at the same
place.  Only segments whose part occurs in several documents are exchanged:
packs of documents send the suffixes that start at the parts as front-coded
sorted runs, which are merged without comparing known prefixes again.  Common
prefixes of neighbouring suffixes, and of the reversed texts before the parts,
then tell exactly which 50-byte strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.shingles import mixed
from holdwise.llm.suffix_merge import decoded, front_coded, merged
from holdwise.llm.workspace import Workspace

LENGTH, PART = 50, 20
WINDOW = LENGTH - PART + 1
PACK_BYTES = 2 << 20
#: Text whose sampled strings meet in one task.
BUCKET_BYTES = 16 << 20
#: A part with more different surroundings than this is frequent; their texts take about 0.4 MB.
MANY = 4096
#: What a pack learns about each of its parts.
COMMON, FREQUENT = 1, 2
NONE_EARLIER = np.iinfo(np.int64).max

_CODES = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of any stretches of one byte array from prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = (
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), base, np.uint64)]), dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[data] * up[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


class Pack:
    """Whole documents, one after another, with their segments."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes) -> None:
        self.ids, self.sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64)
        self.text = zstandard.decompress(data)
        self.data, self.ends = np.frombuffer(self.text, np.uint8), np.cumsum(self.sizes)
        self.first = self.last = self.middle = np.zeros(0, np.int64)
        self.part = np.zeros(0, np.uint64)
        self.rolling = RollingHash(self.data)
        if len(self.data) >= LENGTH:
            self._cut()
        self.doc = np.searchsorted(self.ends, self.first, "right")
        self.parts, self.part_place = np.unique(self.part, return_inverse=True)

    def _cut(self) -> None:
        part = self.rolling.of(slice(0, -PART), slice(PART, None))
        least = (part >> np.uint64(32) << np.uint64(32)) | np.arange(len(part), dtype=np.uint64)
        for step in (1, 2, 4, 8, WINDOW - 16):
            least = np.minimum(least[:-step], least[step:])
        lowest = (least & np.uint64(2**32 - 1)).astype(np.int64)
        inside = np.ones(len(lowest) + LENGTH, bool)
        for end, size in zip(self.ends.tolist(), self.sizes.tolist(), strict=True):
            inside[max(end - LENGTH + 1, end - size) : end] = False
        inside = inside[: len(lowest)]
        lowest[~inside] = -1
        starts = np.flatnonzero(np.diff(lowest, prepend=-2))
        stops = np.append(starts[1:], len(lowest)) - 1
        real = lowest[starts] >= 0
        self.first, self.last = starts[real], stops[real]
        self.middle = lowest[self.first]
        self.part = part[self.middle]

    def surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct part: segments here (doubled, plus 1 if two documents have it), and a mark of their texts."""
        low, high = np.full(len(self.parts), len(self.ids)), np.full(len(self.parts), -1)
        np.minimum.at(low, self.part_place, self.doc)
        np.maximum.at(high, self.part_place, self.doc)
        _, one = np.unique(self.rolling.of(self.first, self.last + LENGTH), return_index=True)
        count = np.bincount(self.part_place[one], minlength=len(self.parts))
        mark = np.zeros(len(self.parts), np.uint64)
        np.add.at(mark, self.part_place[one], self.rolling.of(self.first[one], self.last[one] + LENGTH))
        return (np.minimum(count, 127) * 2 + (low < high)).astype(np.uint8), (mark >> np.uint64(48)).astype(np.uint16)


class Shared:
    """The strings that a pack exchanges, in the order in which they are sent.

    These are its segments with common parts.  Segments with frequent parts are
    taken apart into their 50-byte strings, each with a bucket of its own.  A
    string stands for all its copies in the pack and has the smallest id among them.
    """

    def __init__(self, pack: Pack, kinds: np.ndarray, buckets: int) -> None:
        kind = kinds[pack.part_place]
        whole, apart = np.flatnonzero(kind == COMMON), np.flatnonzero(kind == FREQUENT)
        n = pack.last[apart] - pack.first[apart] + 1
        single = np.repeat(pack.first[apart] - np.cumsum(n) + n, n) + np.arange(n.sum())
        places = np.concatenate([whole, np.repeat(apart, n)])
        self.first, self.last = np.concatenate([pack.first[whole], single]), np.concatenate([pack.last[whole], single])
        self.ids = pack.ids[pack.doc[places]]
        key = np.concatenate([pack.part[whole], pack.rolling.of(single, single + LENGTH)])

        known: dict[bytes, int] = {}
        text = pack.text
        own = [known.setdefault(text[a:b], len(known)) for a, b in zip(self.first.tolist(), (self.last + LENGTH).tolist(), strict=True)]
        _, one, own = np.unique(np.array(own, np.int64), return_index=True, return_inverse=True)
        before = (pack.middle[places] - self.first)[one]
        suffixes = [s[n:] for s, n in zip(known, before.tolist(), strict=True)]
        order = np.array(sorted(range(len(one)), key=suffixes.__getitem__), np.int64)
        bucket = (key[one] % np.uint64(buckets)).astype(np.int64)
        order = order[np.argsort(bucket[order], kind="stable")]

        self.place = np.empty(len(one), np.int64)
        self.place[order] = np.arange(len(one))
        self.place = self.place[own]
        self.least = np.full(len(one), NONE_EARLIER)
        np.minimum.at(self.least, self.place, self.ids)
        self.bucket, self.before = bucket[order], before[order]
        self.suffixes = [suffixes[k] for k in order.tolist()]
        starts = self.first[one][order]
        self.prefixes = b"".join([text[a : a + n] for a, n in zip(starts.tolist(), self.before.tolist(), strict=True)])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def closed() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int64)
        row = {"pack": [count], "ids": [np.array(ids, np.int64).tobytes()], "sizes": [sizes.tobytes()], "bytes": [int(sizes.sum())]}
        return pa.RecordBatch.from_pydict(row | {"data": [zstandard.compress(b"".join(texts))]})

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(key)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= PACK_BYTES:
                yield closed()
                count, ids, texts, size = count + 1, [], [], 0
    if ids:
        yield closed()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _stretches(data: bytes, ends: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``data``, given where they end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def _by_bucket(pack: int, bucket: np.ndarray, **columns: tuple[bytes, np.ndarray | int]) -> pa.RecordBatch:
    """One row per bucket from values sorted by bucket; each column comes with the bytes that a value takes."""
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    out = {"pack": pa.array(np.full(len(ends), pack)), "bucket": pa.array(bucket[ends - 1])}
    for name, (data, size) in columns.items():
        out[name] = _stretches(data, ends * size if isinstance(size, int) else np.cumsum(size)[ends - 1])
    return pa.RecordBatch.from_pydict(out)


def _answers(found: DataFrame, column: str) -> DataFrame:
    """All answers to a pack, in the order of the buckets."""
    rows = F.array_sort(F.collect_list(F.struct("bucket", column)))
    return found.groupBy("pack").agg(F.transform(rows, lambda row: row[column]).alias(column))


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _common_parts(table: pa.Table, many: int) -> pa.Table:
    """Tell each pack which of its parts occur in another document, and which of them are frequent.

    Parts come as 32 bits of their hashes.  Two that agree by chance are
    exchanged needlessly, which changes no result.
    """
    parts, counts, marks = _joined(table, "parts", np.uint32), _joined(table, "counts", np.uint8), _joined(table, "marks", np.uint16)
    _, place, packs = np.unique(parts, return_inverse=True, return_counts=True)
    kinds = np.where((packs[place] > 1) | (counts & 1 == 1), COMMON, 0).astype(np.uint8)
    total = np.bincount(place, counts >> 1)
    busy = np.flatnonzero(total[place] > many)
    # Packs whose segments are copies of each other have equal marks and count once.
    _, one = np.unique(place[busy] * 2**16 + marks[busy], return_index=True)
    different = np.bincount(place[busy][one], counts[busy][one] >> 1, len(packs))
    kinds[(different[place] > many) & (kinds == COMMON)] = FREQUENT
    ends = np.cumsum([len(x) for x in table["counts"].to_pylist()])
    return pa.table({"pack": table["pack"], "bucket": table["bucket"], "kinds": _stretches(kinds.tobytes(), ends)})


def _sorted_prefixes(before: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the reversed texts before the parts: each one's place, and bytes shared with the one sorted before it.

    Equal texts share all 32 bytes, the last of which holds the length.
    """
    grid = np.zeros((len(before), 32), np.uint8)
    row = np.repeat(np.arange(len(before)), before)
    grid[row, np.repeat(np.cumsum(before), before) - 1 - np.arange(len(text))] = text
    grid[:, 31] = before
    order = np.lexsort(grid.view(">u8").astype(np.uint64).T[::-1])
    grid = grid[order]
    differs, shared = grid[1:] != grid[:-1], np.zeros(len(grid), np.int64)
    shared[1:] = np.where(differs.any(1), differs.argmax(1), 32)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place, shared


def _found_earlier(table: pa.Table) -> pa.Table:
    """Tell each pack which 50-byte strings of its segments occur in a smaller document.

    Two strings are equal if the texts before their parts share d bytes and the
    suffixes from the parts on share the other 50 - d.  In sorted order, those
    that share a prefix stand together, so both are numbered by one pass.
    """
    runs = table.select(["shared", "sizes", "rest"]).to_pylist()
    streams = [decoded(np.frombuffer(r["shared"], np.uint8), np.frombuffer(r["sizes"], np.uint8), r["rest"]) for r in runs]
    steps = [(run, shared, len(string)) for run, shared, string in merged(streams)]
    run, shared, size = np.array(steps, np.int64).T
    place = np.argsort(run, kind="stable")  # of each string, in the order of the runs
    ids, before = _joined(table, "ids", np.int64), _joined(table, "before", np.uint8).astype(np.int64)
    prefix, prefix_shared = _sorted_prefixes(before, _joined(table, "prefixes", np.uint8))

    other = np.cumsum((shared < size) | (np.diff(size, prepend=-1) != 0))
    string = other[place] * (len(ids) + 1) + np.cumsum(prefix_shared < 32)[prefix]
    _, one, own = np.unique(string, return_index=True, return_inverse=True)
    least = np.full(len(one), NONE_EARLIER)
    np.minimum.at(least, own, ids)

    masks = np.zeros(len(ids), np.uint32)
    for d in range(WINDOW):
        fits = np.flatnonzero((before[one] >= d) & (size[place[one]] >= LENGTH - d))
        suffix, text = np.cumsum(shared < LENGTH - d)[place[one[fits]]], np.cumsum(prefix_shared < d)[prefix[one[fits]]]
        _, same = np.unique(suffix * (len(ids) + 1) + text, return_inverse=True)
        smallest, earliest = np.full(len(fits), NONE_EARLIER), np.full(len(one), NONE_EARLIER)
        np.minimum.at(smallest, same, least[fits])
        earliest[fits] = smallest[same]
        later = np.flatnonzero(earliest[own] < ids)
        masks[later] |= np.uint32(1) << (before[later] - d).astype(np.uint32)
    ends = np.cumsum([len(x) // 8 for x in table["ids"].to_pylist()])
    return pa.table({"pack": table["pack"], "bucket": table["bucket"], "masks": _stretches(masks.tobytes(), ends * 4)})


def remove_repeated_passages(documents: DataFrame, work: Workspace, id_column: str = "doc_id", text_column: str = "text", many: int = MANY) -> DataFrame:
    """Take out bytes that lie in a 50-byte string found in a document with a smaller id.

    Returns ``(id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept``
    is the rest of the text in bytes.  Strings are looked up in the texts as
    given and never reach across documents.  Null texts count as empty and texts under 50
    bytes are kept whole.  Rows that repeat an id take nothing from each other.
    A row without an id is before no other and after none: it is kept whole.
    Other columns are ignored, and an empty table gives no rows.

    A string that many documents share is sent once per pack, so the busiest
    task gets no more of it than there are packs.  A common phrase in more than
    ``many`` different surroundings does not gather in one task: its segments are
    taken apart into 50-byte strings, which are spread by their own hashes.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    packs = work.keep(rows.filter("id is not null").mapInArrow(_packed, "pack long, ids binary, sizes binary, bytes long, data binary"))
    buckets = (packs.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1

    def by_bucket(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
        bucket = (pack.parts % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]

    def shared(pack: Pack, answers: list[bytes] | None) -> Shared:
        kinds = np.zeros(len(pack.parts), np.uint8)
        kinds[by_bucket(pack)[0]] = np.frombuffer(b"".join(answers or []), np.uint8)
        return Shared(pack, kinds, buckets)

    def send_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = Pack(row["ids"], row["sizes"], row["data"])
            if len(pack.parts):
                order, bucket = by_bucket(pack)
                counts, marks = pack.surroundings()
                columns = {"parts": ((pack.parts[order] >> np.uint64(20)).astype(np.uint32).tobytes(), 4)}
                columns |= {"counts": (counts[order].tobytes(), 1), "marks": (marks[order].tobytes(), 2)}
                yield _by_bucket(row["pack"], bucket, **columns)

    parts = packs.mapInArrow(send_parts, "pack long, bucket long, parts binary, counts binary, marks binary")
    common = parts.groupBy("bucket").applyInArrow(lambda table: _common_parts(table, many), "pack long, bucket long, kinds binary")
    common = _answers(common, "kinds")
    asked = work.keep(packs.select("pack").join(common, "pack", "left"))

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            out = shared(Pack(row["ids"], row["sizes"], row["data"]), row["kinds"])
            if len(out.least):
                same, sizes, rest = front_coded(out.suffixes, np.flatnonzero(np.diff(out.bucket, prepend=-1)))
                coded = {"shared": (same.astype(np.uint8).tobytes(), 1), "sizes": (sizes.astype(np.uint8).tobytes(), 1), "rest": (rest, sizes - same)}
                before = {"before": (out.before.astype(np.uint8).tobytes(), 1), "prefixes": (out.prefixes, out.before)}
                yield _by_bucket(row["pack"], out.bucket, ids=(out.least.tobytes(), 8), **coded, **before)

    schema = "pack long, bucket long, ids binary, shared binary, sizes binary, rest binary, before binary, prefixes binary"
    runs = packs.join(asked, "pack").mapInArrow(send_runs, schema)
    found = _answers(runs.groupBy("bucket").applyInArrow(_found_earlier, "pack long, bucket long, masks binary"), "masks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = Pack(row["ids"], row["sizes"], row["data"])
            sent = shared(pack, row["kinds"])
            mask = np.frombuffer(b"".join(row["masks"] or []), np.uint32)[sent.place]
            mask = np.where(sent.ids > sent.least[sent.place], np.uint32(2**32 - 1), mask)  # a copy lies in this pack
            change = np.zeros(len(pack.data) + 1, np.int64)
            for bit in range(WINDOW):
                start = sent.first + bit
                start = start[(mask >> np.uint32(bit) & 1 == 1) & (start <= sent.last)]
                np.add.at(change, start, 1)
                np.add.at(change, start + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            out = []
            for key, end, size in zip(pack.ids.tolist(), pack.ends.tolist(), pack.sizes.tolist(), strict=True):
                lost = gone[end - size : end]
                spans = int(np.count_nonzero(np.diff(lost.astype(np.int8), prepend=0) == 1))
                out.append((key, size, int(lost.sum()), spans, pack.data[end - size : end][~lost].tobytes()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out, strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    answered = packs.join(asked, "pack").join(found, "pack", "left")
    text, none = F.coalesce("text", F.lit(b"")), F.lit(0).cast("long")
    unnamed = rows.filter("id is null").select("id", F.octet_length(text).cast("long"), none, none, text)
    return answered.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").union(unnamed)
