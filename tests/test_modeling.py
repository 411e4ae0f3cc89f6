"""Feature and model jobs: DuckDB SQL, numpy brute force and invariants of fitted models."""

from __future__ import annotations

import numpy as np
import pytest
from tallyspark.plans import modeling as MD
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("query,sql", [(MD.train_test_split, MD.TRAIN_TEST_SPLIT_SQL),
                                       (MD.user_features, MD.USER_FEATURES_SQL)],
                         ids=["train_test_split", "user_features"])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def _features(spark, root):
    rows = MD._split_features(spark, root).collect()
    return rows


def test_scaled_features_match_numpy(spark, root):
    feats = {r.login_id: r for r in MD.user_features(spark, root).collect()}
    got = {r.login_id: r for r in MD.user_features_scaled(spark, root).collect()}
    for name in MD.FEATURES:
        x = np.array([getattr(feats[k], name) for k in sorted(feats)], dtype=float)
        z = (x - x.mean()) / x.std() if x.std() > 0 else np.zeros_like(x)
        m = (x - x.min()) / (x.max() - x.min()) if x.max() > x.min() else np.zeros_like(x)
        assert np.allclose([getattr(got[k], "z_" + name) for k in sorted(feats)], z)
        assert np.allclose([getattr(got[k], "m_" + name) for k in sorted(feats)], m)


def test_regression_coefficients_match_least_squares(spark, root):
    rows = [r for r in _features(spark, root) if r.split == "train"]
    x = np.array([[1.0, r.signins, r.coupon_uses, r.campaign_orders] for r in rows])
    y = np.array([r.spend for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {(r.kind, r.term): r.value for r in MD.spend_regression(spark, root).collect()}
    for term, b in zip(["intercept", "signins", "coupon_uses", "campaign_orders"], beta):
        assert got[("coef", term)] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got[("metric", "rmse")] == pytest.approx(np.sqrt(got[("metric", "mse")]))


def test_logistic_fit_minimises_the_penalised_loss(spark, root):
    rows = _features(spark, root)
    train = [r for r in rows if r.split == "train"]
    x = np.array([[r.signins, r.orders, r.coupon_uses, r.spend] for r in train], dtype=float)
    y = np.array([1.0 if r.has_campaign else 0.0 for r in train])
    xa = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xa.shape[1])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])  # C = 1: loss sum + |w|^2 / 2, intercept free
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + penalty @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    test = {r.login_id: r for r in rows if r.split == "test"}
    got = MD.campaign_logistic(spark, root).collect()
    assert len(got) == len(test)
    for r in got:
        t = test[r.login_id]
        want = 1 / (1 + np.exp(-(w[0] + w[1:] @ np.array([t.signins, t.orders, t.coupon_uses, t.spend], dtype=float))))
        assert r.probability == pytest.approx(want, abs=1e-4)
        assert r.predicted == (r.probability >= 0.5)


def _embeddings(spark, root):
    rows = MD.embedding_split(spark, root).collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    return train, test


def _brute_knn(train, test, k):
    tx = np.array([r.vec for r in train])
    out = {}
    for q in test:
        d = np.sqrt(((tx - np.array(q.vec)) ** 2).sum(axis=1))
        order = sorted(range(len(train)), key=lambda i: (d[i], train[i].vec_id))[:k]
        labels = [train[i].label for i in order]
        counts = {lab: labels.count(lab) for lab in labels}
        best = max(counts.values())
        out[q.vec_id] = next(lab for lab in labels if counts[lab] == best)
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_knn_matches_brute_force(spark, root, k):
    train, test = _embeddings(spark, root)
    want = _brute_knn(train, test, k)
    got = {r.vec_id: r.predicted for r in MD.embedding_knn(spark, root, k).collect()}
    assert got == want


def test_error_curve_agrees_with_single_k(spark, root):
    curve = {r.k: r.error_rate for r in MD.knn_error_curve(spark, root).collect()}
    assert sorted(curve) == list(range(1, 40))
    for k in (1, 7):
        rows = MD.embedding_knn(spark, root, k).collect()
        assert curve[k] == pytest.approx(sum(r.actual != r.predicted for r in rows) / len(rows))


def test_confusion_and_report_are_consistent(spark, root):
    pred = MD.embedding_knn(spark, root).collect()
    cm = MD.knn_confusion_matrix(spark, root).collect()
    assert sum(r["count"] for r in cm) == len(pred)
    rep = {r["class"]: r for r in MD.knn_classification_report(spark, root).collect()}
    acc = sum(r.actual == r.predicted for r in pred) / len(pred)
    assert rep["accuracy"].precision == pytest.approx(acc) and rep["weighted avg"].support == len(pred)


def test_kmeans_is_a_fixed_point(spark, root):
    rows = MD.embedding_kmeans(spark, root).collect()
    vecs = {r.vec_id: np.array(r.vec) for r in spark.read.parquet(root + "/embeddings.parquet")
            .selectExpr("vec_id", "cast(embedding as array<double>) as vec").collect()}
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(10))
    centres = np.array([np.mean([vecs[r.vec_id] for r in rows if r.cluster == c], axis=0) for c in clusters])
    for r in rows:
        d = ((centres - vecs[r.vec_id]) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9


def test_kmeans_needs_few_rounds_of_its_own(spark, root, monkeypatch):
    rounds = []
    own = MD._centres
    monkeypatch.setattr(MD, "_centres", lambda *args: rounds.append(1) or own(*args))
    _, assigned = MD._clustered(spark, root, 10)
    assert len(rounds) <= 2
    assert "lambda" not in assigned._jdf.queryExecution().optimizedPlan().toString()


def test_cluster_centres_average_whole_vectors(spark, root):
    plan = MD.embedding_cluster_centres(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # one row per dimension only after the rows are summed up


def test_pca_matches_numpy(spark, root):
    data = spark.read.parquet(root + "/embeddings.parquet").selectExpr(
        "vec_id", "cast(embedding as array<double>) as vec").orderBy("vec_id").collect()
    x = np.array([r.vec for r in data])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    want = z @ top
    got = {r.vec_id: (r.pc1, r.pc2) for r in MD.embedding_pca(spark, root).collect()}
    for i, r in enumerate(data):
        assert got[r.vec_id] == pytest.approx(tuple(want[i]), abs=1e-6)


def test_tree_models_beat_chance(spark, root):
    rows = MD.embedding_tree_models(spark, root).collect()
    for model in ("tree", "forest"):
        mine = [r for r in rows if r.model == model]
        assert mine and sum(r.actual == r.predicted for r in mine) / len(mine) > 0.1


@pytest.mark.parametrize("query", [MD.embedding_softmax, MD.embedding_mlp, MD.embedding_svm],
                         ids=["softmax", "mlp", "svm"])
def test_classifiers_predict_known_labels(spark, root, query):
    rows = query(spark, root).collect()
    labels = {r.label for r in spark.read.parquet(root + "/embeddings.parquet").select("label").collect()}
    _, test = _embeddings(spark, root)
    assert len(rows) == len(test) and all(r.predicted in labels for r in rows)


def test_grid_search_marks_one_best_and_keeps_the_refit(spark, root, tmp_path):
    import os
    store = str(tmp_path / "svm")
    rows = MD.svm_grid_search(spark, root, folds=2, grid_c=(1.0, 10.0), grid_gamma=(0.1, 0.01), store=store).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    best = next(r for r in rows if r.best)
    top = max(r.score for r in rows)
    assert best.score == top and best.c == min(r.c for r in rows if r.score == top)
    assert any(name.startswith("run=") for name in os.listdir(store))


def test_loadings_turn_standardised_vectors_into_the_projections(spark, root):
    rows = [r for r in spark.read.parquet(root + "/embeddings.parquet").collect() if r.embedding is not None]
    x = np.array([r.embedding for r in rows], dtype=float)
    loadings = np.zeros((x.shape[1], 2))
    for r in MD.embedding_pca_loadings(spark, root).collect():
        loadings[r.dimension, r.component - 1] = r.loading
    assert (loadings ** 2).sum(axis=0) == pytest.approx([1.0, 1.0])
    want = dict(zip([r.vec_id for r in rows], ((x - x.mean(axis=0)) / x.std(axis=0)) @ loadings))
    for r in MD.embedding_pca(spark, root).collect():
        assert (r.pc1, r.pc2) == pytest.approx(tuple(want[r.vec_id]), abs=1e-6)
