"""Modelling jobs: account activity features, regression and classification, embedding models.

Feature tables are built with one shuffle: every fact table contributes tagged
rows to a single ``groupBy(login_id)`` with map-side partial sums, then one join
to the accounts.  Models are MLlib estimators on vector columns; only model
parameters (coefficients, centres, components) come back to the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.hashing import unit_hash
from tallyspark.operators import evaluation, features, kernel_svm, neighbors, tree_growth
from tallyspark.plans.campaigns import CAMPAIGN
from tallyspark.session import default_store
from tallyspark.sources.sinks import run_folder
from tallyspark.sources.tables import read_table

FEATURES = ["signins", "orders", "coupon_uses", "spend"]


def train_test_split(spark: SparkSession, root: str, key: str = "order_no", test_size: float = 0.3,
                     seed: int = 101) -> DataFrame:
    """Repeatable disjoint split of campaign goods orders into training and test rows by key."""
    orders = read_table(spark, root, "trade_order").select(key)
    return features.split_by_key(orders, key, test_size, seed)


def activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-account activity counts and spend (see :func:`user_features`)."""
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    signin = read_table(spark, root, "signin").select(
        "login_id", F.lit(1).cast("long").alias("s"), zero.alias("o"), none.alias("p"), zero.alias("c"), zero.alias("t"))
    orders = read_table(spark, root, "order_v1").select(
        F.col("flow_number").alias("login_id"), zero.alias("s"), F.lit(1).cast("long").alias("o"),
        F.when(F.col("type") == 2, F.col("point")).alias("p"), zero.alias("c"), zero.alias("t"))
    coupons = read_table(spark, root, "user_discount_detail").filter(F.col("type") == 2).select(
        "login_id", zero.alias("s"), zero.alias("o"), none.alias("p"), F.lit(1).cast("long").alias("c"), zero.alias("t"))
    campaign = read_table(spark, root, "trade_order").filter(F.col("specific_type") == CAMPAIGN).select(
        "login_id", zero.alias("s"), zero.alias("o"), none.alias("p"), zero.alias("c"), F.lit(1).cast("long").alias("t"))
    facts = signin.unionByName(orders).unionByName(coupons).unionByName(campaign).filter(F.col("login_id").isNotNull())
    per_user = facts.groupBy("login_id").agg(
        F.sum("s").alias("signins"), F.sum("o").alias("orders"), F.sum("p").alias("p"),
        F.sum("c").alias("coupon_uses"), F.sum("t").alias("campaign_orders"))
    accounts = read_table(spark, root, "user_profile").select("login_id").filter(F.col("login_id").isNotNull())
    joined = accounts.join(per_user, "login_id", "left")
    zero_l = F.lit(0).cast("bigint")
    return joined.select(
        "login_id",
        F.coalesce("signins", zero_l).alias("signins"), F.coalesce("orders", zero_l).alias("orders"),
        (F.abs(F.coalesce(F.col("p"), zero_l)).cast("double") / F.lit(100.0)).alias("spend"),
        F.coalesce("coupon_uses", zero_l).alias("coupon_uses"),
        F.coalesce("campaign_orders", zero_l).alias("campaign_orders"),
        (F.coalesce("campaign_orders", zero_l) > 0).alias("has_campaign"),
    )


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-account activity features: sign-ins, orders, spend, coupon uses and campaign orders."""
    return activity_features(spark, root)


def user_features_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Standard (population deviation) and min-max scaled activity features over all accounts."""
    feats = activity_features(spark, root).checkpoint()
    scaled = features.minmax_scale(features.standard_scale(feats, FEATURES), FEATURES)
    return scaled.select("login_id", *[f"z_{c}" for c in FEATURES], *[f"m_{c}" for c in FEATURES])


def device_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of the normalised device type (trimmed, lower case) as a map, the first category dropped.

    ``indicators`` holds the categories whose indicator is 1; all others are 0.
    It is empty for the first category and for accounts without a device type, so
    the number of categories has no limit.
    """
    kind = F.when(F.trim("device_type") != "", F.lower(F.trim("device_type")))
    profiles = read_table(spark, root, "user_profile").select("login_id", kind.alias("kind"))
    first = profiles.agg(F.min("kind")).scalar()
    none = F.create_map().cast("map<string,int>")
    return profiles.select("login_id", F.when(F.col("kind") > first, F.create_map("kind", F.lit(1))).otherwise(none).alias("indicators"))


def _split_features(spark: SparkSession, root: str, test_size: float = 0.4, seed: int = 101) -> DataFrame:
    return features.split_by_key(activity_features(spark, root), "login_id", test_size, seed).checkpoint()


SPEND_TERMS = ["signins", "coupon_uses", "campaign_orders"]


def _spend_model(spark: SparkSession, root: str):
    """The least-squares model of spend, fitted on training accounts, and all accounts with their features."""
    data = _split_features(spark, root).withColumn(
        "x", array_to_vector(F.array(*[F.col(t).cast("double") for t in SPEND_TERMS])))
    return LinearRegression(featuresCol="x", labelCol="spend", solver="normal", regParam=0.0, fitIntercept=True,
                            standardization=False).fit(data.filter(F.col("split") == "train")), data


def spend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted spend and residual of every account under the model of :func:`spend_regression`."""
    model, data = _spend_model(spark, root)
    return model.transform(data).select("login_id", "split", *SPEND_TERMS, F.col("spend").cast("double").alias("spend"),
                                        F.col("prediction").alias("predicted"), (F.col("spend") - F.col("prediction")).alias("residual"))


def spend_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of spend on sign-ins, coupon uses and campaign orders, with held-out errors."""
    terms = SPEND_TERMS
    model, data = _spend_model(spark, root)
    test = data.filter(F.col("split") == "test")
    coefs = [("coef", "intercept", float(model.intercept))] + [
        ("coef", t, float(c)) for t, c in zip(terms, model.coefficients.toArray())]
    coef_df = spark.createDataFrame(coefs, "kind string, term string, value double")
    metrics = evaluation.regression_metrics(model.transform(test), "spend", "prediction").select(
        F.lit("metric").alias("kind"), "term", "value")
    return coef_df.unionByName(metrics)


def campaign_logistic(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """L2 logistic model (C = 1 on the summed log loss) of whether an account places campaign orders."""
    data = _split_features(spark, root).withColumn(
        "x", array_to_vector(F.array(*[F.col(t).cast("double") for t in FEATURES]))).withColumn(
        "y", F.col("has_campaign").cast("double"))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    n = train.count()
    model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10).fit(train)
    prob = vector_to_array(F.col("probability"))[1]
    return model.transform(test).select("login_id", F.col("has_campaign").alias("actual"),
                                        prob.alias("probability"), (prob >= 0.5).alias("predicted"))


# ---------------------------------------------------------------- embeddings


def embedding_split(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = 101) -> DataFrame:
    """Embeddings as double arrays with a repeatable train/test tag on vec_id."""
    emb = read_table(spark, root, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vec"))
    return features.split_by_key(emb, "vec_id", test_size, seed)


def _train_test(spark, root):
    """Training rows need a vector and a label; every test row is kept (its prediction may be null)."""
    data = embedding_split(spark, root).checkpoint()
    train = data.filter((F.col("split") == "train") & F.col("vec").isNotNull() & F.col("label").isNotNull())
    return train.drop("split"), data.filter(F.col("split") == "test").drop("split")


def knn_predictions(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    train, test = _train_test(spark, root)
    return neighbors.classify(train, test, [k]).select(
        "vec_id", F.col("label").alias("actual"), F.col("predicted")[0].alias("predicted"))


def embedding_knn(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """k-nearest-neighbour classification of test embeddings by Euclidean distance (exact)."""
    return knn_predictions(spark, root, k)


def knn_error_curve(spark: SparkSession, root: str, max_k: int = 39) -> DataFrame:
    """Test error rate of nearest-neighbour classification for k = 1..39, from one ranked search."""
    train, test = _train_test(spark, root)
    test = test.filter(F.col("vec").isNotNull() & F.col("label").isNotNull())
    scored = neighbors.classify(train, test, list(range(1, max_k + 1)))
    return scored.select("label", F.posexplode("predicted").alias("place", "predicted")).groupBy(
        (F.col("place") + 1).alias("k")).agg(F.avg((F.col("predicted") != F.col("label")).cast("double")).alias("error_rate"))


def knn_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of actual against predicted label for nearest-neighbour classification."""
    return evaluation.confusion_matrix(knn_predictions(spark, root))


def knn_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per label, weighted means and accuracy for kNN."""
    return evaluation.classification_report(knn_predictions(spark, root))


def _vectors(df: DataFrame) -> DataFrame:
    features_col = F.when(F.col("vec").isNotNull(), array_to_vector(F.coalesce("vec", F.array().cast("array<double>"))))
    return df.withColumn("features", features_col).withColumn("y", F.col("label").cast("double"))


def _predictions(model, test: DataFrame) -> DataFrame:
    """One row per test vector; rows without a vector get a null prediction."""
    scored = model.transform(test.filter(F.col("features").isNotNull())).select(
        "vec_id", F.col("prediction").cast("int").alias("predicted"))
    return test.select("vec_id", F.col("label").alias("actual")).join(scored, "vec_id", "left")


def embedding_tree_models(spark: SparkSession, root: str, trees: int = 100, seed: int = 101, max_depth: int = 30) -> DataFrame:
    """Gini decision tree and a 100-tree random forest (bootstrap, sqrt feature subsets) on embeddings.

    MLlib grows the first levels and the tasks of :mod:`tallyspark.operators.tree_growth`
    the rest, since whole trees have about as many nodes as there are vectors.
    """
    train, test = _train_test(spark, root)
    train, test = _vectors(train), _vectors(test)
    dims = train.select(F.size("vec")).first()[0]
    both = train.unionByName(test.filter(F.col("features").isNotNull()).withColumn("y", F.lit(None).cast("double")))
    rows = tree_growth.with_bins(both, train, dims).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    known = rows.filter(F.col("y").isNotNull())
    levels = min(tree_growth.first_levels(known.count()), max_depth)
    common = {"featuresCol": "features", "labelCol": "y", "impurity": "gini", "maxDepth": levels, "seed": seed, "leafCol": "leaf"}
    tree = DecisionTreeClassifier(**common).fit(known)
    forest = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt", bootstrap=True, **common).fit(known)

    def predicted(name: str, top, tried: int, bootstrap: bool) -> DataFrame:
        found = tree_growth.predictions(top, rows, dims, tried, max_depth - levels, bootstrap, seed).select("vec_id", "predicted")
        return test.select("vec_id", F.col("label").alias("actual")).join(found, "vec_id", "left").select(F.lit(name).alias("model"), "*")

    return predicted("tree", tree, dims, False).unionByName(predicted("forest", forest, math.ceil(math.sqrt(dims)), True))


def _rff_gamma(train: DataFrame) -> float:
    """``1 / (dimensions x variance of all training values)``."""
    row = train.select(F.explode("vec").alias("v")).agg(F.var_pop("v").alias("var")).first()
    dims = train.select(F.size("vec")).first()[0]
    return 1.0 / (dims * row.var) if row.var else 1.0


#: Labelled rows that a support-vector model is fitted on at most, picked by a fixed hash of their id.
SVM_ROWS = 20_000


def _svm_rows(train: DataFrame, max_train: int, folds: int = 1):
    fold = F.floor(unit_hash(202, F.col("vec_id")) * folds).cast("int")
    return neighbors.labelled_rows(train.withColumn("fold", fold), "vec_id", "vec", "label", max_train, 7, "fold")


def embedding_svm(spark: SparkSession, root: str, c: float = 1.0, max_train: int = SVM_ROWS) -> DataFrame:
    """One-vs-rest support-vector classifiers with an approximate RBF kernel (gamma 'scale')."""
    train, test = _train_test(spark, root)
    model = kernel_svm.fit_settings(spark, _svm_rows(train, max_train), [(c, _rff_gamma(train), -1)]).first()
    return test.select("vec_id", F.col("label").alias("actual"),
                       kernel_svm.predicted_label(model, F.col("vec")).alias("predicted"))


GRID_C = (0.1, 1.0, 10.0, 100.0, 1000.0)
GRID_GAMMA = (1.0, 0.1, 0.01, 0.001, 0.0001)


def svm_grid_search(spark: SparkSession, root: str, folds: int = 3, store: str | None = None,
                    grid_c: tuple[float, ...] = GRID_C, grid_gamma: tuple[float, ...] = GRID_GAMMA,
                    max_train: int = SVM_ROWS) -> DataFrame:
    """Cross-validated accuracy of the :func:`embedding_svm` model over a C x gamma grid; the best is refit and kept.

    Folds are a fixed hash of vec_id; every setting and fold is fitted by its own
    task.  The best setting (ties to smaller C, then larger gamma) is refit without
    held-out rows and written as a table to a new folder under ``store``.
    """
    train, _ = _train_test(spark, root)
    rows = _svm_rows(train, max_train, folds)
    settings = [(c, gamma, fold) for c in grid_c for gamma in grid_gamma for fold in range(folds)]
    fitted = kernel_svm.fit_settings(spark, rows, settings).groupBy("c", "gamma").agg(F.avg("score").alias("score")).collect()
    best = min(fitted, key=lambda r: (-(r.score or 0.0), r.c, -r.gamma))
    kernel_svm.fit_settings(spark, rows, [(best.c, best.gamma, -1)]).write.parquet(
        run_folder(store or default_store(spark, root, "models", "embedding_svm")))
    return spark.createDataFrame([(r.c, r.gamma, r.score, r == best) for r in fitted],
                                 "c double, gamma double, score double, best boolean")


def _assign(vectors: DataFrame, centres: np.ndarray, name: str = "cluster") -> DataFrame:
    """Number of each vector's nearest centre, the first of equally near ones."""

    def nearest(vec: pd.Series) -> pd.Series:
        x = np.stack(vec.to_numpy()) if len(vec) else np.empty((0, centres.shape[1]))
        return pd.Series(np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1).argmin(axis=1), dtype="int32")

    return vectors.withColumn(name, F.pandas_udf(nearest, "int")("vec"))


def _members(assigned: DataFrame) -> DataFrame:
    """Mean vector and number of members of each cluster."""
    summary = Summarizer.metrics("mean", "count").summary(array_to_vector("vec"))
    return assigned.groupBy("cluster").agg(summary.alias("s")).select(
        "cluster", vector_to_array("s.mean").alias("centre"), F.col("s.count").alias("members"))


def _centres(assigned: DataFrame, k: int, dims: int) -> np.ndarray:
    out = np.full((k, dims), np.nan)
    for r in _members(assigned).collect():
        out[r.cluster] = r.centre
    return out


def embedding_cluster_centres(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Centre and number of members of each cluster of :func:`embedding_kmeans`, one row per dimension."""
    _, assigned = _clustered(spark, root, k)
    return _members(assigned).select("cluster", F.posexplode("centre").alias("dimension", "centre"), "members")


def embedding_kmeans(spark: SparkSession, root: str, k: int = 10, seed: int = 101) -> DataFrame:
    """k-means clusters of all embeddings, iterated to a fixed point, beside the known labels."""
    rows, assigned = _clustered(spark, root, k, seed)
    return rows.select("vec_id", "label").join(assigned.select("vec_id", "cluster"), "vec_id", "left").select(
        "vec_id", "cluster", "label")


def _clustered(spark: SparkSession, root: str, k: int, seed: int = 101, max_rounds: int = 1000) -> tuple[DataFrame, DataFrame]:
    """All embeddings, and those without nulls with their cluster at a fixed point of k-means.

    MLlib's k-means starts from k-means|| and goes on until its centres stand still;
    Lloyd rounds then run until no vector changes cluster, so every vector sits with
    its nearest centre and every centre is the mean of its members.  An empty cluster is re-seeded with the
    vector farthest from its centre.  Raises an error if ``max_rounds`` do not
    reach the fixed point.
    """
    rows = read_table(spark, root, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vec"))
    emb = rows.filter(F.col("vec").isNotNull() & ~F.exists("vec", lambda v: v.isNull())).checkpoint()
    dims = emb.select(F.size("vec")).first()[0]
    start = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=1e-9, featuresCol="features").fit(emb.withColumn("features", array_to_vector("vec")))
    centres = np.array([np.asarray(c, dtype=float) for c in start.clusterCenters()])
    assigned = _assign(emb, centres)
    for _ in range(max_rounds):
        new = _centres(assigned, k, dims)
        empty = np.isnan(new).any(axis=1)
        if empty.any():
            own = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres]), F.col("cluster") + 1)
            far = assigned.withColumn("d", F.aggregate(F.zip_with("vec", own, lambda a, b: (a - b) * (a - b)),
                                                         F.lit(0.0), lambda acc, v: acc + v))
            picks = far.orderBy(F.col("d").desc(), "vec_id").limit(int(empty.sum())).collect()
            for i, row in zip(np.where(empty)[0], picks):
                new[i] = np.array(row.vec)
        centres = new
        # Clusters follow from the centres alone, so a round stores nothing and compares each vector's two clusters in place.
        moved = _assign(assigned.withColumnRenamed("cluster", "before"), new).filter("cluster <> before").count()
        assigned = _assign(emb, new)
        if not moved and not empty.any():
            return rows, assigned
    raise RuntimeError(f"k-means reached no fixed point in {max_rounds} rounds")


def _components(spark: SparkSession, root: str, k: int) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """All embeddings, the standardised ones without nulls (``z``) and the loadings of the first k components.

    Each component's sign makes its largest-magnitude loading positive.
    """
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vec"))
    emb = rows.filter(F.col("vec").isNotNull() & ~F.exists("vec", lambda v: v.isNull()))
    dims = emb.select(F.size("vec")).first()[0]
    stats = emb.select(F.posexplode("vec").alias("d", "v")).groupBy("d").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    mean = np.zeros(dims)
    sd = np.ones(dims)
    for r in stats:
        mean[r.d], sd[r.d] = r.m, r.s
    m_lit = F.array(*[F.lit(float(x)) for x in mean])
    s_lit = F.array(*[F.lit(float(x)) for x in sd])
    z = emb.select("vec_id", F.zip_with(F.zip_with("vec", m_lit, lambda v, m: v - m), s_lit,
                                        lambda d, s: F.when(s > 0, d / s).otherwise(F.lit(0.0))).alias("z"))
    z = z.withColumn("features", array_to_vector("z")).checkpoint()
    pc = PCA(k=k, inputCol="features", outputCol="pcs").fit(z).pc.toArray()
    return rows, z, pc * np.where(pc[np.abs(pc).argmax(axis=0), np.arange(k)] >= 0, 1.0, -1.0)


def embedding_pca(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Projections of population-standardised embeddings on their first k principal components."""
    rows, z, loadings = _components(spark, root, k)

    def along(j: int):
        weights = F.array(*[F.lit(float(x)) for x in loadings[:, j]])
        return F.aggregate(F.zip_with("z", weights, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)

    pcs = z.select("vec_id", *[along(j).alias(f"pc{j + 1}") for j in range(k)])
    return rows.select("vec_id").join(pcs, "vec_id", "left")


def embedding_pca_loadings(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Weight of each embedding dimension in the principal components behind :func:`embedding_pca`."""
    _, _, loadings = _components(spark, root, k)
    return spark.createDataFrame([(j + 1, d, float(loadings[d, j])) for j in range(k) for d in range(len(loadings))],
                                 "component int, dimension int, loading double")


def embedding_softmax(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic (softmax) classifier of embedding labels, minimising cross-entropy."""
    train, test = _train_test(spark, root)
    model = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=0.0,
                               maxIter=300).fit(_vectors(train))
    return _predictions(model, _vectors(test))


def embedding_mlp(spark: SparkSession, root: str, seed: int = 101) -> DataFrame:
    """Feed-forward classifier with hidden layers of 10, 20 and 10 units and a softmax output."""
    train, test = _train_test(spark, root)
    dims = train.select(F.size("vec")).first()[0]
    n_labels = int(train.select(F.max("label")).first()[0]) + 1
    model = MultilayerPerceptronClassifier(featuresCol="features", labelCol="y", layers=[dims, 10, 20, 10, n_labels],
                                           maxIter=300, seed=seed).fit(_vectors(train))
    return _predictions(model, _vectors(test))


# ---------------------------------------------------------------- the same results as DuckDB SQL

TRAIN_TEST_SPLIT_SQL = """
SELECT order_no,
       CASE WHEN CAST(('0x' || substr(md5('101|' || order_no), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM trade_order
"""

USER_FEATURES_SQL = """
WITH s AS (SELECT login_id, count(*) AS n FROM signin GROUP BY 1),
o AS (SELECT flow_number AS login_id, count(*) AS n, sum(CASE WHEN type = 2 THEN point END) AS p FROM order_v1 GROUP BY 1),
c AS (SELECT login_id, count(*) AS n FROM user_discount_detail WHERE type = 2 GROUP BY 1),
t AS (SELECT login_id, count(*) AS n FROM trade_order WHERE specific_type = 28 GROUP BY 1)
SELECT u.login_id, coalesce(s.n, 0) AS signins, coalesce(o.n, 0) AS orders,
       CAST(abs(coalesce(o.p, 0)) AS DOUBLE) / 100 AS spend, coalesce(c.n, 0) AS coupon_uses,
       coalesce(t.n, 0) AS campaign_orders, coalesce(t.n, 0) > 0 AS has_campaign
FROM user_profile u LEFT JOIN s USING (login_id) LEFT JOIN o USING (login_id) LEFT JOIN c USING (login_id)
LEFT JOIN t USING (login_id)
WHERE u.login_id IS NOT NULL
"""
