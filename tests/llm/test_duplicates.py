"""Near duplicates, vectors and repeated passages against brute force on made-up rows."""

import os
import random
import re

import numpy as np
import pytest

from holdwise.llm.lattice import near_duplicate_vectors
from holdwise.llm.minhash import near_duplicate_groups
from holdwise.llm.repeated_passages import remove_repeated_passages
from holdwise.llm.suffix_merge import decoded, front_coded, merged
from holdwise.llm.workspace import Workspace


@pytest.fixture(scope="module")
def texts():
    """Invented texts: unrelated ones, edited copies of two, exact copies and odd rows."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randrange(2, 7)))
    base = [[word() for _ in range(120)] for _ in range(12)]
    rows = [" ".join(b) for b in base]
    for k in range(60):
        copy = list(base[k % 2])
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = word()
        rows.append("\n".join(copy))
    return [None, "", " \t\n", "One two", "one TWO", "x", *rows, rows[3], rows[3].upper(), "long " * 30_000]


def _smallest_reached(ids, links):
    low = dict(zip(ids, ids))
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicate_groups(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "'x' as bucket")
    found = {r.id: r for r in near_duplicate_groups(rows, Workspace(spark, "test")).collect()}
    sets = {}
    for key, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    low = _smallest_reached(list(sets), links)
    assert {k: (len(s), low[k], low[k] == k) for k, s in sets.items()} == {
        k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()
    }


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(4, 16))
    vectors = [(base[k % 4] + draw.normal(size=16) * 0.1).tolist() for k in range(80)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(k, v, None if k == 5 else k % 3) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.id: r for r in near_duplicate_vectors(table, Workspace(spark, "test")).collect()}
    good = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if label is not None and k < 82}
    links = [(a, b) for a in good for b in good if a < b and a % 3 == b % 3 and good[a] @ good[b] >= 0.93]
    low, n = _smallest_reached(range(len(rows)), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert {k: (n[k], low[k]) for k in range(len(rows))} == {k: (r.n_links, r.component_id) for k, r in found.items()}


def _check_repeated_passages(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r for r in remove_repeated_passages(rows, Workspace(spark, "test"), **options).collect()}
    seen = set()
    for key, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, string in enumerate(own):
            if string in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = (b"\0" + bytes(gone)).count(b"\0\1")
        assert (len(data), sum(gone), spans, kept) == (found[key].n_bytes, found[key].n_removed, found[key].n_spans, bytes(found[key].kept))


def test_repeated_passages(spark, texts):
    _check_repeated_passages(spark, texts[:-1])


def test_repeated_passages_around_a_frequent_phrase(spark):
    draw = random.Random(5)
    around = ["".join(draw.choices("ab\0é", k=40)) for _ in range(12)]
    texts = ["".join(draw.choices("abcdefgh ", k=60)) + "-" * draw.randrange(18, 60) + "".join(draw.choices("abcdefgh ", k=60)) for _ in range(300)]
    texts += [draw.choice(around)[draw.randrange(25) :] + "all rights are reserved by the " + draw.choice(around)[: draw.randrange(40)] for _ in range(600)]
    draw.shuffle(texts)
    _check_repeated_passages(spark, texts, many=20)
    _check_repeated_passages(spark, texts)


def test_merge_of_coded_runs():
    draw = random.Random(2)
    for _ in range(300):
        runs = [sorted(bytes(draw.choices(b"ab", k=draw.randrange(6))) for _ in range(draw.randrange(1, 9))) for _ in range(draw.randrange(1, 7))]
        found = [(n, s) for _, n, s in merged([decoded(*front_coded(run)) for run in runs])]
        assert [s for _, s in found] == sorted(s for run in runs for s in run)
        assert all(n == len(os.path.commonprefix([a, b])) for (_, a), (n, b) in zip(found, found[1:]))


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_groups(texts, Workspace(spark, "test")).isEmpty()
    assert remove_repeated_passages(texts, Workspace(spark, "test")).isEmpty()
    assert near_duplicate_vectors(vectors, Workspace(spark, "test")).isEmpty()
