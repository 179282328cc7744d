"""Byte-pair encoding and decoding with a public word-level vocabulary.

Merges run in rounds over the symbols of many distinct words in one flat
array: pairs are looked up by binary search among sorted pair keys, and each
word merges its lowest-ranked pair everywhere before the next round.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct runs of characters whose tokens are remembered before the memory starts anew.
REMEMBERED_RUNS = 400_000
BLOCK_CHARACTERS = 1 << 20
NO_RANK = np.int32(2**31 - 1)
#: Control characters that Python takes for white space and the vocabulary's pattern does not.
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def _byte_letters() -> list[str]:
    """Printable stand-in for each byte: itself if printable, else from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class _Known(dict):
    """Numbers strings as they are first asked for, and holds the tokens of each."""

    def __init__(self) -> None:
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, string: str) -> int:
        self[string] = place = len(self)
        return place

    def places(self, strings: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, strings), np.int64)

    def new(self) -> list[str]:
        """Strings that have no tokens yet."""
        return list(islice(self, len(self.ends) - 1, None))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def tokens(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the strings at ``places``, one after another, and how many each has."""
        starts, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


class WordEncoder:
    """A vocabulary file's merges, special tokens and split pattern.

    Supports files whose text is normalised by NFC and lower-casing, whose
    words end in a suffix and whose every token comes from one merge of
    earlier tokens; others are refused.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        splits = parts["pre_tokenizer"]["pretokenizers"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or parts["decoder"] or not suffix or len({a + b for a, b in merges}) < len(merges):
            raise ValueError("this kind of vocabulary file is not supported")
        self.pattern = splits[0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        letters = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.last = np.array([vocabulary[c + suffix] for c in letters], np.int32)
        left, right = (np.array([vocabulary[pair[k]] for pair in merges], np.int64) for k in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged[order].astype(np.int32)
        self.tokens = [""] * (max(chain(vocabulary.values(), self.special.values())) + 1)
        for token, k in chain(vocabulary.items(), self.special.items()):
            self.tokens[k] = token
        self._start_anew()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start_anew()

    def _start_anew(self) -> None:
        self._find = regex.compile(self.pattern).findall
        self._cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._runs_known, self._words_known = _Known(), _Known()
        for token, k in self.special.items():
            self._runs_known.places([f"\n{token}"])
            self._runs_known.add(np.array([k], np.uint32), np.ones(1, np.int64))

    def _runs(self, text: str) -> list[str]:
        """Runs between white space, in order; special tokens have a line feed in front."""
        if self._cut and "<|" in text and (found := self._cut.findall(text)):
            between = map(self._runs, self._cut.split(text))
            marked = chain(([f"\n{token}"] for token in found), repeat([]))
            return [*chain.from_iterable(chain(a, b) for a, b in zip(between, marked))]
        # A capital sigma is lowered alone: its place in the word does not matter.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATORS.isdisjoint(text):
            return text.split()
        return [run for run in regex.split(r"\p{White_Space}+", text) if run]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text; a null or blank text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= BLOCK_CHARACTERS:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self._runs_known) > REMEMBERED_RUNS:
            self._start_anew()
        known = self._runs_known
        places = [known.places(self._runs(text)) for text in texts]
        if runs := known.new():
            words = [[run] if run.isalpha() else self._find(run) for run in runs]
            own = self._words_known.places(chain.from_iterable(words))
            if new := self._words_known.new():
                self._words_known.add(*self._merge([w.encode() for w in new]))
            ids, sizes = self._words_known.tokens(own)
            known.add(ids, np.add.reduceat(sizes, np.cumsum([0] + [len(w) for w in words[:-1]])))
        for own in places:
            yield known.tokens(own)[0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the token it makes; ``NO_RANK`` if it never merges."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK), self.merged[at]

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and how many each word has."""
        sizes = np.array([len(w) for w in words])
        symbols = self.inner[(data := np.frombuffer(b"".join(words), np.uint8))]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        rank, makes = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside], makes[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(firsts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), counts)
            if len(ended := np.flatnonzero(lowest == NO_RANK)):
                done.append((owner[ended], symbols[ended]))
                going = np.flatnonzero(lowest < NO_RANK)
                symbols, owner, rank, makes, lowest = (x[going] for x in (symbols, owner, rank, makes, lowest))
            hits = np.flatnonzero(rank == lowest)
            # Where a pair overlaps itself, as in "aaa", every other place merges.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            turn = np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))
            hits = hits[turn % 2 == 0]
            symbols[hits] = makes[hits]
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            hits = hits - np.arange(len(hits))
            symbols, owner, rank, makes = (x[left] for x in (symbols, owner, rank, makes))
            rank[hits] = NO_RANK
            changed = np.concatenate([hits, hits - 1])
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed], makes[changed] = self._rank(symbols[changed], symbols[changed + 1])
        owners, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owners, kind="stable")
        return tokens[order].astype(np.uint32), np.bincount(owners, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """Token strings separated by spaces, as a file without a decoder asks for."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def read_encoder(path: str) -> WordEncoder:
    """Read a vocabulary file in the ``tokenizers`` JSON format."""
    with open(path, encoding="utf-8") as file:
        return WordEncoder(file.read())


def encode_documents(
    documents: DataFrame, encoder: WordEncoder, id_column: str = "doc_id", text_column: str = "text", packed: bool = False
) -> DataFrame:
    """Return ``(id, ids, decoded)`` for every row: token ids and the text they decode to.

    ``ids`` is an array, or with ``packed`` a binary of little-endian unsigned
    32-bit integers, the form in which training jobs map token files.

    Null and empty texts have no tokens and decode to the empty text.  Nulls
    and repeats among the ids are passed on, other columns are ignored.  The
    vocabulary, a few megabytes whatever the input, is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = list(own.encode(part.column(1).to_pylist()))
                if packed:
                    lists = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
                else:
                    bounds = pa.array(np.cumsum([0] + [len(x) for x in ids]), pa.int64())
                    lists = pa.LargeListArray.from_arrays(bounds, pa.array(np.concatenate(ids).astype(np.int32)))
                    lists = lists.cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(map(own.decode, ids), pa.string())], ["id", "ids", "decoded"]
                )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"id long, ids {'binary' if packed else 'array<int>'}, decoded string")
