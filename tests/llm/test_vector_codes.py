"""Vector codes from cover trees against plain Lloyd rounds over all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import queries
from ledgerline.llm.cover_trees import CoverTree, encode_vectors, written


def squares(a, b):
    return ((a[:, None] - b) ** 2).sum(axis=2)


def lloyd(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every vector with every entry."""
    cut = np.split(np.floor(np.array(vectors) * 4096).astype(int), parts, axis=1)
    books = [p[:entries].copy() for p in cut]
    for _ in range(rounds):
        for p, book in zip(cut, books, strict=True):
            near = squares(p, book).argmin(axis=1)
            for k in set(near):
                book[k] = p[near == k].sum(axis=0) // (near == k).sum()
    away = [squares(p, b) for p, b in zip(cut, books, strict=True)]
    codes = ["".join(f"{k:02x}" for k in row) for row in np.stack([a.argmin(axis=1) for a in away], axis=1)]
    return codes, sum(a.min(axis=1) for a in away), np.array(books)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    grouped = rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + 0.02 * rng.normal(size=(900, 16))
    return np.concatenate((rng.normal(size=(300, 16)), grouped, np.tile(rng.normal(size=16), (400, 1)), np.zeros((3, 16))))


def test_codes_equal_plain_rounds(spark, vectors):
    odd = [None, [], [None] + [0.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1e9] * 16, [0.5] * 8]
    rows = [(i, v, i % 3 or None) for i, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = encode_vectors(df)
    codes, errors, want = lloyd(vectors)
    assert (books == want).all()
    got = {r.vec_id: (r.label, r.code, r.error) for r in coded.collect()}
    assert got == {i: (i % 3 or None, c, e) for i, (c, e) in enumerate(zip(codes, errors, strict=True))} | {
        len(rows) - 1: ((len(rows) - 1) % 3 or None, None, None)}


def test_whole_nodes_settle_groups_of_near_points(vectors):
    points = np.floor(vectors[300:, :4] * 4096).astype(int)
    tree = CoverTree.build(points)
    starts, ends, rows = tree.nearest(points[[0, 5, 900]])
    assert (ends - starts).sum() == len(points) and (ends - starts).max() >= 400
    assert (ends - starts)[ends - starts > 1].sum() > len(points) / 2
    for node in tree.nodes:
        covered = points[tree.order[node[0]: node[1]]]
        assert squares(covered, points[[node[2]]]).max() == node[5]


def test_few_repeated_and_no_vectors(spark):
    few = [[1.0, -1.0], [1.0, -1.0], [3.0, 0.5]]
    df = spark.createDataFrame([(4, v, 1) for v in few] + [(None, few[2], 1)], "vec_id long, embedding array<double>, label int")
    coded, books = encode_vectors(df, parts=2)
    assert coded.count() == 4 and books.shape == (2, 4, 1) and coded.where("error != 0").count() == 0
    coded, books = encode_vectors(df.limit(0))
    assert coded.collect() == [] and coded.columns == ["vec_id", "label", "code", "error"] and written(books)
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(df, parts=8)


def test_label_errors_add_up(spark, tiny_dir):
    rows = queries.vector_codes(spark, tiny_dir).collect()
    assert len({r.codebooks_sha256 for r in rows}) == 1
    assert sum(r.error for r in rows) == sum({r.label_error for r in rows})
