"""Vector codes against k-means written out plainly, on made-up vectors."""

import numpy as np
import pytest

from holdwise.llm.vector_codes import compress_vectors, nearest_entries
from holdwise.llm.workspace import Workspace


def _plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of whole-number vectors in the order of their ids."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if last:
            return codes, distances.min(2).sum(1), books
        for part in range(parts):
            for entry in set(codes[:, part]):
                books[part, entry] = cut[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()


@pytest.mark.parametrize("spread", [0.2, 5000.0])
def test_codes_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 12)) * spread).astype(np.float32)
    vectors[50:90, :6] = vectors[0, :6]  # shared beginnings
    vectors[100:150] = vectors[1]
    rows = [(k, v.tolist(), k % 3 or None) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (-1, [float("inf")] * 12, 1), (903, [], 1), (904, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as id", "'x' as part")
    found, books = compress_vectors(table.repartition(5), Workspace(spark, "test"), parts=3, entries=16, rounds=3)
    codes, errors, expected = _plain(np.floor(1024 * vectors.astype(float)).astype(np.int64), 3, 16, 3)
    assert (books == expected).all()
    assert {r.id: (r.label, list(r.code), r.error) for r in found.collect()} == {
        k: (label, codes[k].tolist(), errors[k]) for k, _, label in rows
    }


def test_trie_walk_in_blocks():
    draw = np.random.default_rng(4)
    leaves = np.unique(draw.integers(-3, 3, (5000, 6)), axis=0)
    book = draw.integers(-3, 3, (20, 6))
    distances = ((leaves[:, None] - book) ** 2).sum(2)
    entry, distance = nearest_entries(leaves, book)
    assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0, 3.0], 1), (1, [1.0, 0.0, 3.0], 1), (None, [9.0, 9.0, 9.0], 2), (2, [1e30, -1e30, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found, books = compress_vectors(table, Workspace(spark, "test"), parts=2, entries=2, rounds=1)
    assert sorted((str(r.id), r.label) for r in found.collect()) == [("1", 1), ("1", 1), ("2", 2), ("None", 2)]
    assert books.shape == (2, 2, 2)  # three components are filled up to two equal parts


def test_empty_table(spark):
    found, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), Workspace(spark, "test"))
    assert found.isEmpty() and not books.size
