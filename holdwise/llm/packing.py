"""Packing of token sequences to a fixed length by best fit.

Documents become byte-level token ids with an end token, and those longer than
a sequence are cut.  Each piece goes to the open bin with the least free space
that still holds it.  The free spaces of the open bins are the set bits of one
number, so the best bin is its lowest set bit from the piece's length on.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 1024
OPEN_BINS = 16_384
#: Text that one task packs at a time, which bounds its memory.
GROUP_BYTES = 1 << 25
#: How the vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}+")


class ByteEncoder:
    """A byte-level vocabulary: ranks of tokens, and special tokens that take the ids after the last rank."""

    def __init__(self, ranks: dict[bytes, int], special: tuple[str, ...]) -> None:
        own = {token: len(ranks) + k for k, token in enumerate(special)}
        self.size, self.special = len(ranks) + len(special), special
        self._texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=own)
        self._runs = tiktoken.Encoding("runs", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, with special tokens recognised."""
        try:
            return self._texts.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space is too long for the split pattern's stack
            parts, at = [], 0
            for run in _LONG_SPACE.finditer(text):
                # The last character of a run goes with the text behind it, unless none or a special token follows.
                alone = run.end() == len(text) or text.startswith(self.special, run.end())
                end = run.end() if alone else run.end() - 1
                parts += [self.encode(text[at : run.start()]), self._runs.encode_to_numpy(text[run.start() : end])]
                at = end
            return np.concatenate([*parts, self.encode(text[at:])])


def read_byte_encoder(path: str, special: tuple[str, ...] = ("<|endoftext|>",)) -> ByteEncoder:
    """Read a file that has a base64 token and its rank in every line."""
    with open(path, "rb") as file:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}, special)


def best_fit(lengths: list[int], capacity: int = SEQUENCE_LENGTH, open_bins: int = OPEN_BINS) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, placed in the order given.

    A piece that fits no open bin opens a new one.  If ``open_bins`` are open
    then, the fullest closes first.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = count = used = 0
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(space: int) -> int:
        nonlocal spaces, count
        own = free[space].pop()
        count -= 1
        if not free[space]:
            spaces ^= 1 << space
        return own

    for k, length in enumerate(lengths):
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            own = take(space)
        else:
            if count == open_bins:
                take((spaces & -spaces).bit_length() - 1)
            own, space, used = used, capacity, used + 1
        bins[k], offsets[k] = own, capacity - space
        if space > length:
            free[space - length].append(own)
            spaces |= 1 << (space - length)
            count += 1
    return bins, offsets


def _cut(encoder, end_token: int, length: int, kind: type) -> Callable:
    """Pieces of each document; only the first may be shorter than ``length`` if there are several."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encoder.value.encode(text or ""), end_token).astype(kind)
                    starts = [0, *range((len(ids) - 1) % length + 1, len(ids), length)]
                    ends = [*starts[1:], len(ids)]
                    rows += [(key, k, a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]
                columns = map(pa.array, zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))
                yield pa.RecordBatch.from_arrays(list(columns), ["id", "piece", "start", "ids"])

    return cut


def _pack(length: int, kind: type) -> Callable:
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        """Place the longest pieces first, which leaves the short ones to fill what is free."""
        packed = pieces["ids"].to_pylist()
        ids = np.frombuffer(b"".join(packed), kind).astype("<u4")
        sizes = np.array([len(x) for x in packed]) // np.dtype(kind).itemsize
        order = np.lexsort((pieces["piece"].to_numpy(), pieces["id"].to_numpy(), -sizes))
        bins, offsets = np.zeros((2, len(sizes)), np.int64)
        bins[order], offsets[order] = best_fit(sizes[order].tolist(), length)
        ends = np.cumsum(np.append(0, 4 * sizes)).astype(np.int32)
        wide = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        columns = [*(pieces[c] for c in ("id", "piece", "start")), wide, pa.array((key[0].as_py() << 32) + bins), pa.array(offsets)]
        return pa.table(columns, ["id", "piece", "start", "ids", "sequence_id", "offset"])

    return pack


def pack_documents(
    documents: DataFrame,
    encoder: ByteEncoder,
    end_token: int,
    length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``length`` tokens.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``ids`` (little-endian unsigned 32-bit integers),
    and its place: ``sequence_id`` and ``offset``, gapless from 0.  Only
    documents longer than a sequence are cut.  A null or empty text is its end
    token alone.  Rows that repeat an id are packed one by one, a null id is
    passed on, other columns are ignored, and an empty table gives no rows.

    Pieces are dealt at random to groups of about ``GROUP_BYTES`` of text, and
    each group is packed alone, so the number of groups follows the input and
    not the number of partitions.  At most one sequence a group stays open for
    lack of pieces.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    kind = np.uint16 if max(encoder.size, end_token) < 1 << 16 else np.uint32
    shared = documents.sparkSession.sparkContext.broadcast(encoder)
    pieces = rows.mapInArrow(_cut(shared, end_token, length, kind), "id long, piece int, start long, ids binary")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    schema = "id long, piece int, start long, ids binary, sequence_id long, offset long"
    return dealt.groupBy("group").applyInArrow(_pack(length, kind), schema)
