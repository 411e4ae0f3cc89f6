"""Product ratings from campaign orders: statistics, similar products and rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.stats import pearson
from tallyspark.operators import recommend
from tallyspark.operators.features import split_by_key
from tallyspark.sources.tables import read_table


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows: orders with a login, a product code and a rating."""
    orders = read_table(spark, root, "trade_order")
    return orders.filter(F.col("login_id").isNotNull() & F.col("sku_no").isNotNull() & F.col("rating").isNotNull()).select(
        "login_id", "sku_no", "rating")


def matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per (user, product), checkpointed: every prediction method reads it several times."""
    return recommend.rating_matrix(ratings(spark, root), "login_id", "sku_no", "rating").checkpoint()


def sku_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and number of ratings per product (repeated ratings each count)."""
    return ratings(spark, root).groupBy("sku_no").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


def similar_skus(spark: SparkSession, root: str, item: str = "SKU-20000", min_count: int = 100) -> DataFrame:
    """Products whose ratings correlate with ``item`` over shared raters (popular products only).

    Only the item's raters are joined to the matrix, so the work is the item's
    raters times the products they rated, never all product pairs.
    """
    m = matrix(spark, root)
    counts = sku_rating_stats(spark, root).filter(F.col("ratings") > min_count).select("sku_no", "ratings")
    seed = m.filter(F.col("sku_no") == item).select("login_id", F.col("r").alias("r_item"))
    shared = m.join(counts.select("sku_no"), "sku_no", "left_semi").join(seed, "login_id", "inner")
    corr = shared.groupBy("sku_no").agg(pearson(F.col("r_item"), F.col("r")).alias("correlation"))
    return corr.filter(F.col("correlation").isNotNull()).join(counts, "sku_no", "inner").select(
        "sku_no", "correlation", "ratings")


def sku_cosine_distance(spark: SparkSession, root: str) -> DataFrame:
    """Cosine distance between products over the zero-filled user rating matrix (pairs with a shared rater)."""
    cos = recommend.item_cosine(matrix(spark, root))
    return cos.select("sku_a", "sku_b", (F.lit(1.0) - F.col("cos")).alias("distance"))


def _observed(m: DataFrame) -> DataFrame:
    return m.select("login_id", "sku_no", F.col("r").alias("rating"))


def user_cf_predict(spark: SparkSession, root: str) -> DataFrame:
    """User-based collaborative predictions for every observed (user, product) pair."""
    m = matrix(spark, root)
    return recommend.user_cf_predict(m, _observed(m)).select("login_id", "sku_no", "rating", "predicted")


def sku_cf_predict(spark: SparkSession, root: str) -> DataFrame:
    """Item-based collaborative predictions for every observed (user, product) pair."""
    m = matrix(spark, root)
    return recommend.item_cf_predict(m, _observed(m)).select("login_id", "sku_no", "rating", "predicted")


def low_rank_predict(spark: SparkSession, root: str, rank: int = 20) -> DataFrame:
    """Rank-20 reconstruction of the zero-filled rating matrix for observed pairs."""
    m = matrix(spark, root)
    return recommend.low_rank_predict(m, _observed(m), rank).select("login_id", "sku_no", "rating", "predicted")


def rating_rmse(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 101, rank: int = 20) -> DataFrame:
    """Held-out RMSE of user-based, item-based and low-rank predictions.

    Observed pairs are split by a hash of ``login_id|sku_no``.  The matrix has every
    observed user and product and holds the training ratings, so each test pair is
    predicted, also when its user or product has no training rating.
    """
    m = matrix(spark, root)
    users, items = m.select(F.count_distinct("login_id"), F.count_distinct("sku_no")).first()
    split = split_by_key(m, F.concat_ws("|", "login_id", "sku_no"), test_size, seed).checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").select("login_id", "sku_no", F.col("r").alias("rating"))
    methods = {
        "user_cf": recommend.user_cf_predict(train, test, users, items),
        "sku_cf": recommend.item_cf_predict(train, test, items),
        "low_rank": recommend.low_rank_predict(train, test, rank),
    }
    out = None
    for name, pred in methods.items():
        err = F.col("predicted") - F.col("rating")
        row = pred.filter(F.col("predicted").isNotNull()).agg(
            F.count(F.lit(1)).alias("pairs"), F.sqrt(F.avg(err * err)).alias("rmse")).select(
            F.lit(name).alias("method"), "pairs", "rmse")
        out = row if out is None else out.unionByName(row)
    return out


def sku_recommendations(spark: SparkSession, root: str, k: int = 5, rank: int = 20) -> DataFrame:
    """The ``k`` products each rating user hasn't rated that the low-rank model scores highest."""
    return recommend.low_rank_recommend(matrix(spark, root), k, rank)


def rating_sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Share of the user x product matrix without a rating, rounded half up to 3 places."""
    r = ratings(spark, root)
    counts = r.agg(F.count_distinct("login_id").alias("users"), F.count_distinct("sku_no").alias("items"))
    pairs = r.select("login_id", "sku_no").distinct().select(F.count(F.lit(1))).scalar()
    return counts.select("users", "items", pairs.alias("pairs"),
                         F.round(F.lit(1.0) - pairs / (F.col("users") * F.col("items")), 3).alias("sparsity"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_RATINGS = "(SELECT login_id, sku_no, rating FROM trade_order WHERE login_id IS NOT NULL AND sku_no IS NOT NULL AND rating IS NOT NULL)"
_MATRIX = f"(SELECT login_id, sku_no, avg(rating) AS r FROM {_RATINGS} x GROUP BY ALL)"

SKU_RATING_STATS_SQL = f"SELECT sku_no, count(*) AS ratings, avg(rating) AS mean_rating FROM {_RATINGS} x GROUP BY sku_no"

SIMILAR_SKUS_SQL = f"""
WITH m AS {_MATRIX}, c AS (SELECT sku_no, count(*) AS ratings FROM {_RATINGS} x GROUP BY sku_no HAVING count(*) > 100),
s AS (SELECT login_id, r AS r_item FROM m WHERE sku_no = 'SKU-20000'),
p AS (SELECT m.sku_no, covar_samp(s.r_item, m.r) / (stddev_samp(s.r_item) * stddev_samp(m.r)) AS correlation
      FROM m JOIN s USING (login_id) WHERE m.sku_no IN (SELECT sku_no FROM c) GROUP BY m.sku_no
      HAVING stddev_samp(s.r_item) > 0 AND stddev_samp(m.r) > 0)
SELECT p.sku_no, correlation, ratings FROM p JOIN c USING (sku_no) WHERE correlation IS NOT NULL
"""

SKU_COSINE_DISTANCE_SQL = f"""
WITH m AS {_MATRIX},
d AS (SELECT a.sku_no AS sku_a, b.sku_no AS sku_b, sum(a.r * b.r) AS dot FROM m a JOIN m b USING (login_id) GROUP BY 1, 2),
n AS (SELECT sku_a AS k, sqrt(dot) AS norm FROM d WHERE sku_a = sku_b)
SELECT sku_a, sku_b, 1 - dot / (na.norm * nb.norm) AS distance
FROM d JOIN n na ON na.k = d.sku_a JOIN n nb ON nb.k = d.sku_b
"""

RATING_SPARSITY_SQL = f"""
SELECT count(DISTINCT login_id) AS users, count(DISTINCT sku_no) AS items,
       (SELECT count(*) FROM (SELECT DISTINCT login_id, sku_no FROM {_RATINGS} y) z) AS pairs,
       round(1 - (SELECT count(*) FROM (SELECT DISTINCT login_id, sku_no FROM {_RATINGS} y) z)
                 / (count(DISTINCT login_id) * count(DISTINCT sku_no)), 3) AS sparsity
FROM {_RATINGS} x
"""

USER_CF_PREDICT_SQL = f"""
WITH m AS {_MATRIX},
dims AS (SELECT count(DISTINCT login_id) AS nu, count(DISTINCT sku_no) AS ni FROM m),
um AS (SELECT login_id, sqrt(sum(r * r)) AS norm, sum(r) / (SELECT ni FROM dims) AS mean FROM m GROUP BY login_id),
w AS (SELECT a.login_id AS u, b.login_id AS v,
             1 - sum(a.r * b.r) / (ua.norm * ub.norm) AS w
      FROM m a JOIN m b USING (sku_no) JOIN um ua ON ua.login_id = a.login_id JOIN um ub ON ub.login_id = b.login_id
      GROUP BY a.login_id, b.login_id, ua.norm, ub.norm),
allw AS (
  SELECT u.login_id AS u, v.login_id AS v, CASE WHEN u.login_id = v.login_id THEN 0 ELSE coalesce(w.w, 1) END AS w
  FROM um u CROSS JOIN um v LEFT JOIN w ON w.u = u.login_id AND w.v = v.login_id
),
dev AS (SELECT v.login_id AS v, s.sku_no, coalesce(m.r, 0) - v.mean AS d
        FROM um v CROSS JOIN (SELECT DISTINCT sku_no FROM m) s LEFT JOIN m ON m.login_id = v.login_id AND m.sku_no = s.sku_no)
SELECT m.login_id, m.sku_no, m.r AS rating,
       CASE WHEN abs(sum(abs(allw.w))) > 1e-9 THEN um.mean + sum(allw.w * dev.d) / sum(abs(allw.w)) END AS predicted
FROM m JOIN um USING (login_id) JOIN allw ON allw.u = m.login_id JOIN dev ON dev.v = allw.v AND dev.sku_no = m.sku_no
GROUP BY m.login_id, m.sku_no, m.r, um.mean
"""

SKU_CF_PREDICT_SQL = f"""
WITH m AS {_MATRIX}, c AS ({SKU_COSINE_DISTANCE_SQL}),
items AS (SELECT DISTINCT sku_no FROM m),
w AS (SELECT i.sku_no AS i, j.sku_no AS j, coalesce(c.distance, 1) AS w
      FROM items i CROSS JOIN items j LEFT JOIN c ON c.sku_a = j.sku_no AND c.sku_b = i.sku_no)
SELECT m.login_id, m.sku_no, m.r AS rating,
       CASE WHEN abs((SELECT sum(abs(w2.w)) FROM w w2 WHERE w2.i = m.sku_no)) > 1e-9 THEN
         (SELECT sum(coalesce(x.r, 0) * w3.w) FROM w w3 LEFT JOIN m x ON x.login_id = m.login_id AND x.sku_no = w3.j
          WHERE w3.i = m.sku_no) / (SELECT sum(abs(w2.w)) FROM w w2 WHERE w2.i = m.sku_no) END AS predicted
FROM m
"""
