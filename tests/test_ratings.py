"""Rating statistics and collaborative predictions against DuckDB SQL and dense brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import recommend
from tallyspark.operators.features import split_by_key
from tallyspark.plans import ratings as RT
from tests.compare import assert_matches_sql

CASES = [
    (RT.sku_rating_stats, RT.SKU_RATING_STATS_SQL),
    (RT.similar_skus, RT.SIMILAR_SKUS_SQL),
    (RT.sku_cosine_distance, RT.SKU_COSINE_DISTANCE_SQL),
    (RT.rating_sparsity, RT.RATING_SPARSITY_SQL),
    (RT.user_cf_predict, RT.USER_CF_PREDICT_SQL),
    (RT.sku_cf_predict, RT.SKU_CF_PREDICT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def _dense(spark, root):
    rows = RT.matrix(spark, root).collect()
    users = sorted({r.login_id for r in rows})
    items = sorted({r.sku_no for r in rows})
    R = np.zeros((len(users), len(items)))
    for r in rows:
        R[users.index(r.login_id), items.index(r.sku_no)] = r.r
    return R, users, items


def test_low_rank_matches_truncated_svd(spark, root):
    R, users, items = _dense(spark, root)
    u, s, vt = np.linalg.svd(R, full_matrices=False)
    k = min(20, len(items))
    approx = (u[:, :k] * s[:k]) @ vt[:k]
    got = RT.low_rank_predict(spark, root).collect()
    assert len(got) == int((R > 0).sum())
    for r in got:
        assert r.predicted == pytest.approx(approx[users.index(r.login_id), items.index(r.sku_no)], abs=1e-6)


def test_user_cf_matches_dense_formula(spark, root):
    R, users, items = _dense(spark, root)
    norms = np.linalg.norm(R, axis=1)
    cos = (R @ R.T) / np.outer(norms, norms)
    w = 1 - cos
    np.fill_diagonal(w, 0.0)
    mean = R.sum(axis=1) / R.shape[1]
    dev = R - mean[:, None]
    got = RT.user_cf_predict(spark, root).collect()
    for r in got[:60]:
        u, s = users.index(r.login_id), items.index(r.sku_no)
        want = mean[u] + (w[u] @ dev[:, s]) / np.abs(w[u]).sum()
        assert r.predicted == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_similar_skus_brute_force_with_low_threshold(spark, root):
    R, users, items = _dense(spark, root)
    counts = {r.sku_no: r.ratings for r in RT.sku_rating_stats(spark, root).collect()}
    item = max(counts, key=lambda k: (counts[k], k))
    got = {r.sku_no: r.correlation for r in RT.similar_skus(spark, root, item=item, min_count=5).collect()}
    want = {}
    a = R[:, items.index(item)]
    for sku in items:
        if counts[sku] <= 5:
            continue
        b = R[:, items.index(sku)]
        both = (a > 0) & (b > 0)
        if both.sum() < 2 or a[both].std() == 0 or b[both].std() == 0:
            continue
        want[sku] = float(np.corrcoef(a[both], b[both])[0, 1])
    assert set(got) == set(want) and item in got
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def _distance(x):
    """One minus cosine between rows; a row of zeros has distance 1 to the others and 0 to itself."""
    norms = np.linalg.norm(x, axis=1)
    unit = x / np.where(norms > 0, norms, 1)[:, None]
    w = 1 - unit @ unit.T
    np.fill_diagonal(w, 0)
    return w


def test_rating_rmse_equals_dense_matrices_with_users_and_products_never_trained_on(spark, root, monkeypatch):
    # Sparse ratings: some users and products have test pairs only.
    rng = np.random.default_rng(3)
    rows = [(f"u{u}", f"s{s}", float(rng.integers(1, 6))) for u in range(30) for s in range(25) if rng.random() < 0.08]
    monkeypatch.setattr(RT, "matrix", lambda *_: spark.createDataFrame(rows, "login_id string, sku_no string, r double"))
    split = {(r.login_id, r.sku_no): r.split for r in split_by_key(RT.matrix(), F.concat_ws("|", "login_id", "sku_no"), 0.5, 1).collect()}
    users, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    R = np.zeros((len(users), len(items)))
    test = []
    for u, s, r in rows:
        if split[u, s] == "train":
            R[users.index(u), items.index(s)] = r
        else:
            test.append((users.index(u), items.index(s), r))
    assert any(not R[u].any() for u, _, _ in test) and any(not R[:, s].any() for _, s, _ in test)
    wu, wi, mean = _distance(R), _distance(R.T), R.mean(axis=1)
    left, s, right = np.linalg.svd(R, full_matrices=False)
    dense = {"user_cf": mean[:, None] + wu @ (R - mean[:, None]) / wu.sum(axis=1)[:, None], "sku_cf": R @ wi / wi.sum(axis=0),
             "low_rank": (left[:, :3] * s[:3]) @ right[:3]}
    got = {r.method: r for r in RT.rating_rmse(spark, root, test_size=0.5, seed=1, rank=3).collect()}
    assert set(got) == set(dense)
    for name, predicted in dense.items():
        assert got[name].pairs == len(test)
        assert got[name].rmse == pytest.approx(np.sqrt(np.mean([(predicted[u, i] - r) ** 2 for u, i, r in test])))


@pytest.mark.parametrize("block", [4, 100_000])
def test_recommendations_equal_dense_ranking(spark, block):
    rng = np.random.default_rng(4)
    R = np.where(rng.random((20, 11)) < 0.4, rng.integers(1, 6, (20, 11)), 0).astype(float)
    R[:, 7] = R[:, 3]  # two products with equal scores
    R[0], R[1] = 1, 2  # nothing left to recommend
    R[2, 1:] = 0
    R[2, 0] = 5
    m = spark.createDataFrame([(f"u{u:02}", f"s{s:02}", float(R[u, s])) for u, s in zip(*map(lambda x: x.tolist(), np.nonzero(R)))], "login_id string, sku_no string, r double")
    left, s, right = np.linalg.svd(R, full_matrices=False)
    scores = np.round((left[:, :4] * s[:4]) @ right[:4], 6) + 0.0
    want = {}
    for u in range(20):
        order = sorted((i for i in range(11) if not R[u, i]), key=lambda i: (-scores[u, i], i))
        want.update({(f"u{u:02}", k + 1): (f"s{i:02}", scores[u, i]) for k, i in enumerate(order[:3])})
    got = {(r.login_id, r.rank): (r.sku_no, r.score) for r in recommend.low_rank_recommend(m, 3, 4, block).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=2e-6) for k in want)
    assert recommend.low_rank_recommend(m.limit(0)).count() == 0


def test_item_cf_unrated_item_weights_are_one(spark):
    m = spark.createDataFrame([("u1", "a", 4.0), ("u2", "b", 2.0)], "login_id string, sku_no string, r double")
    pairs = spark.createDataFrame([("u1", "b", 0.0)], "login_id string, sku_no string, rating double")
    row = recommend.item_cf_predict(m, pairs).first()
    # no shared raters: w(a, b) = 1 and w(b, b) = 0, so (4 * 1 + 0 * 0) / (1 + 0) = 4
    assert row.predicted == pytest.approx(4.0)
