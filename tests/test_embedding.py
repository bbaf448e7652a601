"""Principal components, exact and approximate neighbour graphs."""

import numpy as np
import pytest

from rankkit.operators import embedding as emb


def clusters(spark, n_per=60, dim=16, seed=3):
    rng = np.random.default_rng(seed)
    rows, i = [], 0
    for c in range(4):
        centre = rng.normal(0, 10, dim)
        for _ in range(n_per):
            rows.append((i, [float(x) for x in centre + rng.normal(0, 1, dim)]))
            i += 1
    return spark.createDataFrame(rows, "id long, features array<double>"), rows


def test_pca_matches_eigh(spark):
    df, rows = clusters(spark)
    x = np.array([r[1] for r in rows])
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1][:5]
    v = vecs[:, order]
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    want = xc @ v
    got = {r.id: r.components for r in emb.pca_project(df, 5).collect()}
    mine = np.array([got[r[0]] for r in rows])
    assert np.allclose(mine, want, atol=1e-6)
    assert np.allclose(mine.mean(0), 0, atol=1e-8)
    assert np.all(np.diff(mine.var(0)) <= 1e-9)


def test_pca_rejects_large_k(spark):
    df, _ = clusters(spark, n_per=5, dim=4)
    with pytest.raises(ValueError):
        emb.pca_project(df, 5)


def brute(rows, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    out = {}
    for i, q in enumerate(x):
        d = np.sqrt(((x - q) ** 2).sum(1))
        d[i] = np.inf
        order = np.lexsort((ids, d))[:k]
        out[ids[i]] = list(ids[order])
    return out


def test_approx_knn_recall(spark):
    df, rows = clusters(spark, n_per=500, dim=16)
    k = 10
    got = emb.approx_knn_graph(df, k).collect()
    want = brute(rows, k)
    pairs = {(r.id, r.neighbour) for r in got}
    exact = {(int(q), int(n)) for q, ns in want.items() for n in ns}
    assert len(pairs & exact) / len(exact) >= 0.9
    assert all(r.id != r.neighbour for r in got)
    assert len(pairs) == len(got)
    by_id = {}
    for r in sorted(got, key=lambda r: (r.id, r.pos)):
        by_id.setdefault(r.id, []).append(r.distance)
    assert all(d == sorted(d) for d in by_id.values())
