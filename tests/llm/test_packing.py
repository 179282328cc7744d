"""Packed sequences against a plain encoding of each text, on made-up rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdwise.llm.packing import best_fit, pack_documents, read_byte_encoder


@pytest.fixture(scope="module")
def encoder():
    return read_byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé漢 ", k=draw.randrange(1, 9)))
    return [None, "", " ", "x" * 50_000, *(" ".join(word() for _ in range(draw.randrange(1, 900))) for _ in range(300))]


def test_pieces_hold_every_token_once(spark, encoder, plain):
    texts = _texts()
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "'x' as ids", "'x' as `group`")
    found = pack_documents(table, encoder, 2).collect()
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    expected = {k: plain.encode(text or "", add_special_tokens=False).ids + [2] for k, text in rows}
    assert pieces.keys() == expected.keys()
    for key, own in pieces.items():
        own.sort()
        whole = sum((ids for _, _, ids in own), [])
        assert whole == expected[key] * (2 if key == 2 else 1)
        if key != 2:
            assert [start for _, start, _ in own] == np.cumsum([0] + [len(ids) for _, _, ids in own[:-1]]).tolist()
            assert [k for k, _, _ in own] == list(range(len(own))) and all(len(ids) == 1024 for _, _, ids in own[1:])
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0] + [n for _, n in own[:-1]]).tolist() and sum(n for _, n in own) <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, expected.values())) / 1024 + 1


@pytest.mark.parametrize("text", [" " * 150_000 + "a b", "a" + "\n" * 150_000 + "<|endoftext|> b", "x\t" + " \n" * 80_000 + "\tb" + " " * 150_000])
def test_long_white_space(encoder, plain, text):
    assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins, offsets = best_fit([6, 5, 3, 5, 2, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 2, 0], [0, 0, 6, 5, 0, 9])
    bins, _ = best_fit([6, 5, 9, 4, 5], 10, open_bins=2)
    assert bins.tolist() == [0, 1, 2, 1, 3]  # bin 0, which the piece of 4 would fill, has closed for bin 2


def test_empty_table(spark, encoder):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), encoder, 2).isEmpty()
