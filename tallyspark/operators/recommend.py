"""Collaborative-filtering operators on a long rating table ``(user, item, r)``.

The rating matrix is never densified.  Raw ratings are first averaged per
(user, item), so a user contributes at most one entry per item however many
rows they have.  Item-item products are a self-join on the user of those
entries: its size is the sum over users of (items rated)^2, bounded per user by
the item catalogue rather than by the user's raw row count.

User-user weights are never formed at all.  With unit-normalised rows
``n_u = r_u / |r_u|`` the cosine is ``n_u . n_v``, so for any per-user quantity
``x_v``::

    sum_v cos(u, v) x_v = sum_j n_uj (sum_v n_vj x_v)

which needs only per-item sums.  Distance weights ``1 - cos`` expand the same
way, so user-based predictions cost linear work in the ratings plus the item
pairs above.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

U, I, R = "login_id", "sku_no", "r"


def rating_matrix(ratings: DataFrame, user: str, item: str, value: str) -> DataFrame:
    """Mean rating per (user, item): the entries of the rating matrix, as ``(login_id, sku_no, r)``."""
    rows = ratings.filter(F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(F.col(user).alias(U), F.col(item).alias(I)).agg(F.avg(F.col(value).cast("double")).alias(R))


def item_products(m: DataFrame) -> DataFrame:
    """``sum_u r(u,a) r(u,b)`` for every ordered item pair with a shared rater (a = b included)."""
    a = m.select(U, F.col(I).alias("sku_a"), F.col(R).alias("ra"))
    b = m.select(U, F.col(I).alias("sku_b"), F.col(R).alias("rb"))
    return a.join(b, U, "inner").groupBy("sku_a", "sku_b").agg(F.sum(F.col("ra") * F.col("rb")).alias("dot"))


def item_cosine(m: DataFrame) -> DataFrame:
    """Cosine similarity of item columns of the zero-filled matrix, for pairs with a shared rater."""
    dots = item_products(m)
    norms = dots.filter(F.col("sku_a") == F.col("sku_b")).select(F.col("sku_a").alias("k"), F.sqrt("dot").alias("norm"))
    with_a = dots.join(norms.withColumnRenamed("k", "sku_a").withColumnRenamed("norm", "na"), "sku_a")
    both = with_a.join(norms.withColumnRenamed("k", "sku_b").withColumnRenamed("norm", "nb"), "sku_b")
    return both.select("sku_a", "sku_b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cos"))


def item_cf_predict(m: DataFrame, pairs: DataFrame, items: int | None = None) -> DataFrame:
    """Item-based prediction ``sum_j r(u,j) w(j,i) / sum_j |w(i,j)|`` with ``w = 1 - cos``.

    ``j`` runs over every item of the matrix; pairs without a shared rater have
    weight 1, so ``sum_j r(u,j) w(j,i) = rowsum(u) - sum_j r(u,j) cos(j,i)`` and
    ``sum_j w(i,j) = I - sum_j cos(i,j)`` (cosines of non-negative ratings lie in
    [0, 1]).  Null where the denominator is 0.  ``items`` is their number if some,
    requested ones among them, have no rating in ``m``: such an item has weight 1 to
    every other and 0 to itself.
    """
    n_items = m.select(F.count_distinct(I)).scalar() if items is None else F.lit(items)
    cos = item_cosine(m)
    row_sums = m.groupBy(U).agg(F.sum(R).alias("rowsum"))
    col_cos = cos.groupBy(F.col("sku_b").alias(I)).agg(F.sum("cos").alias("cos_sum"))
    # For each requested (u, i): the items j that u rated, with cos(j, i).
    rated = pairs.select(U, I).join(m.select(U, F.col(I).alias("sku_a"), F.col(R).alias("ruj")), U, "inner")
    weighted = rated.join(cos.withColumnRenamed("sku_b", I), ["sku_a", I], "inner").groupBy(U, I).agg(
        F.sum(F.col("ruj") * F.col("cos")).alias("rcos"))
    out = pairs.join(row_sums, U, "left").join(col_cos, I, "left").join(weighted, [U, I], "left")
    num = F.coalesce(F.col("rowsum"), F.lit(0.0)) - F.coalesce(F.col("rcos"), F.lit(0.0))
    den = n_items - F.coalesce(F.col("cos_sum"), F.lit(0.0 if items is None else 1.0))
    return out.withColumn("predicted", F.when(F.abs(den) > F.lit(1e-9), num / den))


def user_cf_predict(m: DataFrame, pairs: DataFrame, users: int | None = None, items: int | None = None) -> DataFrame:
    """User-based prediction ``mean_u + sum_v w(u,v)(r(v,s) - mean_v) / sum_v |w(u,v)|``.

    ``w(u,v) = 1 - cos(u,v)`` over all users of the matrix, ``mean_u`` includes the
    zeros of unrated items.  The user itself has weight 0 and is taken out
    exactly; the sums over the other users use the factorisation in the module
    notes.  Null where the denominator is 0.  ``users`` and ``items`` are their
    numbers if some, requested ones among them, have no rating in ``m``: such a user
    has weight 1 to every other.
    """
    n_items = m.select(F.count_distinct(I)).scalar() if items is None else F.lit(items)
    n_users = m.select(F.count_distinct(U)).scalar() if users is None else F.lit(users)
    every = users is not None
    users = m.groupBy(U).agg(F.sqrt(F.sum(F.col(R) * F.col(R))).alias("norm"), (F.sum(R) / n_items).alias("mean"))
    n = m.join(users, U).select(U, I, R, (F.col(R) / F.col("norm")).alias("n"), "mean")
    total_mean = users.select(F.sum("mean")).scalar()
    items = n.groupBy(I).agg(F.sum(R).alias("colsum"), F.sum("n").alias("c"), F.sum(F.col("n") * F.col("mean")).alias("b"))
    # G'(j, s) = sum_v n(v,j) r(v,s): item pairs within each user's ratings.
    nj = n.select(U, F.col(I).alias("j"), F.col("n").alias("nvj"))
    rs = n.select(U, F.col(I).alias(I), F.col(R).alias("rvs"))
    g = nj.join(rs, U, "inner").groupBy("j", I).agg(F.sum(F.col("nvj") * F.col("rvs")).alias("g"))
    per_user = n.join(items.select(F.col(I), "c", "b"), I).groupBy(U).agg(
        F.sum(F.col("n") * F.col("c")).alias("nc"), F.sum(F.col("n") * F.col("b")).alias("nb"),
        F.sum(F.col("n") * F.col("n")).alias("nn"))
    req = pairs.select(U, I)
    nu = n.select(U, F.col(I).alias("j"), F.col("n").alias("nuj"))
    ng = req.join(nu, U, "inner").join(g, ["j", I], "inner").groupBy(U, I).agg(
        F.sum(F.col("nuj") * F.col("g")).alias("ng"))
    own = m.select(U, I, F.col(R).alias("rus"))
    out = (pairs.join(users.select(U, "mean"), U, "left").join(per_user, U, "left")
           .join(items.select(I, "colsum"), I, "left").join(ng, [U, I], "left").join(own, [U, I], "left"))
    z = F.lit(0.0)
    rus, mean = F.coalesce(F.col("rus"), z), F.coalesce(F.col("mean"), z)
    nn = F.coalesce(F.col("nn"), z)
    others_dev = (F.coalesce(F.col("colsum"), z) - rus) - (total_mean - mean)
    cos_r = F.coalesce(F.col("ng"), z) - rus * nn
    cos_mean = F.coalesce(F.col("nb"), z) - mean * nn
    cos_sum = F.coalesce(F.col("nc"), z) - nn
    has_u = F.lit(1.0) if every else F.when(F.col("mean").isNotNull(), F.lit(1.0)).otherwise(z)
    num = others_dev - cos_r + cos_mean
    den = (n_users - has_u) - cos_sum
    return out.withColumn("predicted", F.when(F.abs(den) > F.lit(1e-9), mean + num / den))


def item_factors(m: DataFrame, rank: int = 20) -> tuple[list[str], np.ndarray]:
    """Items in order, and their rows of the top ``rank`` right singular vectors of the zero-filled matrix.

    The SVD is MLlib's distributed ``RowMatrix.computeSVD`` over one sparse row per
    user; only the catalogue and its ``rank`` numbers an item come back.
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    items = [r[0] for r in m.select(I).distinct().orderBy(I).collect()]
    if not items:
        return [], np.zeros((0, 1))
    index = m.sparkSession.createDataFrame(pd.DataFrame({I: items, "idx": range(len(items))}), f"{I} string, idx int")
    entries = m.join(index, I).groupBy(U).agg(F.sort_array(F.collect_list(F.struct("idx", R))).alias("e"))
    rows = entries.select("e.idx", f"e.{R}").rdd.map(lambda row: Vectors.sparse(len(items), row[0], row[1]))
    return items, RowMatrix(rows).computeSVD(max(1, min(rank, len(items))), computeU=False).V.toArray()


def low_rank_predict(m: DataFrame, pairs: DataFrame, rank: int = 20) -> DataFrame:
    """Entry of the best rank-``rank`` approximation, ``(r_u V) . V_s``, for each requested pair; 0 for those without ratings."""
    items, v = item_factors(m, rank)
    table = pd.DataFrame({I: np.repeat(items, v.shape[1]), "k": np.tile(np.arange(v.shape[1]), len(items)), "v": v.ravel()})
    v = m.sparkSession.createDataFrame(table, f"{I} string, k int, v double")
    z = m.join(v, I).groupBy(U, "k").agg(F.sum(F.col(R) * F.col("v")).alias("z"))
    pred = pairs.select(U, I).join(z, U, "inner").join(v, [I, "k"], "inner").groupBy(U, I).agg(
        F.sum(F.col("z") * F.col("v")).alias("p"))
    return pairs.join(pred, [U, I], "left").withColumn("predicted", F.coalesce("p", F.lit(0.0))).drop("p")


def low_rank_recommend(m: DataFrame, k: int = 5, rank: int = 20, block: int = 100_000) -> DataFrame:
    """The ``k`` items each user hasn't rated that have the highest entries of the rank-``rank`` approximation.

    ``login_id``, ``rank`` from 1, ``sku_no`` and ``score`` (six places); ties go to the
    smaller item.  Item factors are sent to the users in blocks of ``block`` items, and
    only the best ``k`` of a block leave the task: users and items never meet in a shuffle.
    """
    items, v = item_factors(m, rank)
    factors = m.sparkSession.createDataFrame(pd.DataFrame({I: items, "idx": range(len(items)), "f": v.tolist()}), f"{I} string, idx int, f array<double>")
    taste = F.array(*[F.sum(F.col(R) * F.col("f")[i]) for i in range(v.shape[1])])
    users = m.join(factors, I).groupBy(U).agg(taste.alias("z"), F.collect_list("idx").alias("rated")).checkpoint()

    def best_of(start: int) -> DataFrame:
        names, own = items[start:start + block], v[start:start + block]

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for user, z, rated in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
                scores = np.round(own @ np.array(z), 6) + 0.0
                scores[[i - start for i in rated if start <= i < start + len(names)]] = -np.inf
                least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
                top = np.flatnonzero((scores >= least) & (scores > -np.inf))
                top = top[np.argsort(-scores[top], kind="stable")][:k]  # items are in order, so of equal ones the smaller stays ahead
                yield user, [names[i] for i in top], scores[top]

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = best(batches)
            while held := list(islice(found, 1000)):
                columns = [[u for u, n, _ in held for _ in n], [i for _, n, _ in held for i in n], [s for _, _, ss in held for s in ss]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], names=[U, I, "score"])

        return users.mapInArrow(rows, f"{U} string, {I} string, score double")

    found = best_of(0)
    for start in range(block, len(items), block):
        found = found.unionByName(best_of(start))
    place = F.row_number().over(Window.partitionBy(U).orderBy(F.desc("score"), I))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(U, "rank", I, "score")
