"""The pivot index against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.pivot_index import near_duplicates


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(400, 32))
    close = np.repeat(centres[:20], 6, axis=0) + 0.12 * rng.normal(size=(120, 32))
    vectors = np.concatenate((centres, close, centres[:5])).tolist()
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in near_duplicates(df).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    found = sum(rows[i].n_links for i in range(len(x)))
    assert 0.9 * linked.sum() <= found <= linked.sum() > 0
    assert all(rows[i].n_links <= linked[i].sum() for i in range(len(x)))
    assert all((r.component_id == r.vec_id) == r.kept for r in rows.values())
    assert all(rows[len(x) + i].n_links == 0 and rows[len(x) + i].kept for i in range(len(odd)))
    assert near_duplicates(df.limit(0)).count() == 0


def test_vectors_are_compared_within_each_length(spark):
    rng = np.random.default_rng(6)
    pairs = [(v * scale).tolist() for size in (8, 12) for v in rng.normal(size=(20, size)) for scale in (1, 3)]
    df = spark.createDataFrame(list(enumerate([*pairs, [1.0] * 13])), "vec_id long, embedding array<double>")
    rows = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(df, least=0.999).collect()}
    assert rows == {i: (1, i - i % 2) for i in range(len(pairs))} | {len(pairs): (0, len(pairs))}
