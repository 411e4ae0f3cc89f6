"""Account profiles: search-index documents, partial upserts, backfills and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import default_store
from tallyspark.sources.sinks import staged, write_outbox, write_version
from tallyspark.sources.tables import PROFILE_FIELDS, read_table

# Document field name of each profile column, in document order.
DOCUMENT_FIELDS = [
    ("login_id", "loginId"), ("device_type", "deviceType"), ("device_id", "deviceId"),
    ("device_address", "deviceAddress"), ("email", "email"), ("image", "image"), ("nick_name", "nickName"),
    ("social_id", "socialId"), ("sex", "sex"), ("phone_no", "phoneNo"), ("school_name", "schoolName"),
    ("major", "major"), ("signature", "signature"), ("social_image", "socialImage"),
    ("social_nick", "socialNick"), ("openid", "openid"),
]
UPDATE_FIELDS = ["game_image", "entrance_year"]


def profile_document_rows(profiles: DataFrame) -> DataFrame:
    """``{"doc": {...}, "doc_as_upsert": true}`` per profile; null fields are left out."""
    fields = []
    for column, name in DOCUMENT_FIELDS:
        value = F.coalesce(F.col("phone_no"), F.col("login_id")) if column == "phone_no" else F.col(column)
        fields.append(value.alias(name))
    doc = F.struct(F.struct(*fields).alias("doc"), F.lit(True).alias("doc_as_upsert"))
    return profiles.filter(F.col("login_id").isNotNull()).select(
        "login_id", F.to_json(doc, {"ignoreNullFields": "true"}).alias("document")
    )


def profile_documents(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Upsert documents for a search index, written to an outbox table."""
    docs = profile_document_rows(read_table(spark, root, "user_profile"))
    return write_outbox(docs, outbox or default_store(spark, root, "outbox", "profile_documents"))


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge partial updates into profiles: a null update never replaces a stored value.

    Per login and field the latest non-null update wins (latest ``updated_at``,
    then the greater value); logins only present in the updates are inserted.
    The updates are reduced to one row per login with partial aggregation before
    the single full outer join on the key.
    """
    latest = updates.groupBy("login_id").agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.struct("updated_at", f))).alias(f) for f in UPDATE_FIELDS
    ])
    base = target.filter(F.col("login_id").isNotNull()).select("login_id", *PROFILE_FIELDS)
    return base.join(latest, "login_id", "full").select("login_id", *PROFILE_FIELDS, *UPDATE_FIELDS)


def merged_profiles(spark: SparkSession, root: str) -> DataFrame:
    return merge_updates(read_table(spark, root, "user_profile"), read_table(spark, root, "profile_extra"))


def profile_partial_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge activity profile updates into account profiles and write a new profile version."""
    return write_version(merged_profiles(spark, root), store or default_store(spark, root, "user_profile_versions"))


def profile_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing profile image from the activity image."""
    merged = merged_profiles(spark, root)
    return merged.select(
        "login_id", F.coalesce("image", "game_image").alias("image"),
        (F.col("image").isNull() & F.col("game_image").isNotNull()).alias("backfilled"),
    )


def index_documents(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The document a search index holds for each login after profiles, activity updates and missing images are in.

    The same result as sending the three kinds of updates one after the other, in one
    join.  Null fields are left out; empty texts stay.  An account without a phone number
    is listed under its login; a login known from updates alone is not.
    """
    accounts = profiles.withColumn("phone_no", F.coalesce("phone_no", "login_id"))
    merged = merge_updates(accounts, updates).withColumn("image", F.coalesce("image", "game_image"))
    names = DOCUMENT_FIELDS + [("game_image", "gameImage"), ("entrance_year", "entranceYear")]
    return merged.select("login_id", F.to_json(F.struct(*[F.col(c).alias(n) for c, n in names]), {"ignoreNullFields": "true"}).alias("document"))


def profile_index_sync(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Bring the search index up to date: one whole document per login, written to an outbox for delivery."""
    docs = index_documents(read_table(spark, root, "user_profile"), read_table(spark, root, "profile_extra"))
    return write_outbox(docs, outbox or default_store(spark, root, "outbox", "profile_index"))


def column_null_counts(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null and null counts, from one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f.name).alias("non_null"))
        for f in df.schema.fields
    ])
    rows = counts.select("__rows", F.explode(entries).alias("c"))
    return rows.select("c.column_name", "c.data_type", F.col("c.non_null").cast("bigint").alias("non_null"),
                       (F.col("__rows") - F.col("c.non_null")).cast("bigint").alias("nulls"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the account profiles: type, non-null and null counts."""
    return column_null_counts(read_table(spark, root, "user_profile"))


def profile_completeness(spark: SparkSession, root: str, thresh: int = 8) -> DataFrame:
    """Profiles with at least ``thresh`` known fields, and the columns that are never null."""
    profiles = read_table(spark, root, "user_profile")
    known = sum((F.col(c).isNotNull().cast("int") for c in profiles.columns), F.lit(0))
    rows = profiles.select("login_id", known.alias("known")).filter(F.col("known") >= thresh).select(
        F.lit("profile").alias("kind"), "login_id", F.col("known").cast("int"),
        F.lit(None).cast("string").alias("column_name"),
    )
    full = column_null_counts(profiles).filter(F.col("nulls") == 0).select(
        F.lit("column").alias("kind"), F.lit(None).cast("string").alias("login_id"),
        F.lit(None).cast("int").alias("known"), "column_name",
    )
    return rows.unionByName(full)


def fill_years(merged: DataFrame) -> DataFrame:
    """Unknown entrance years take the most common known year of the same school.

    The per-school fill table has one row per school and is stored first, so the
    large, school-skewed profile side is not shuffled by school to meet it.
    """
    trimmed = F.trim(F.col("entrance_year"))
    rows = merged.select("login_id", "school_name", F.when(trimmed.rlike("^[0-9]{4}$"), trimmed).alias("year"))
    counts = rows.filter(F.col("school_name").isNotNull() & F.col("year").isNotNull()).groupBy(
        "school_name", "year").agg(F.count(F.lit(1)).alias("n"))
    fill = counts.groupBy("school_name").agg(
        F.min_by("year", F.struct(-F.col("n"), F.col("year"))).alias("fill_year"))
    joined = rows.join(staged(fill, "entrance-years"), "school_name", "left")
    filled = F.col("year").isNull() & F.col("fill_year").isNotNull()
    return joined.select("login_id", "school_name", F.coalesce("year", "fill_year").alias("entrance_year"),
                         filled.alias("filled"))


def entrance_year_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing entrance years of merged profiles with the most common year of the same school."""
    return fill_years(merged_profiles(spark, root))


def school_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per school (exact names), largest first, and whether a school is seen once."""
    counts = read_table(spark, root, "user_profile").filter(F.col("school_name").isNotNull()).groupBy(
        "school_name").agg(F.count(F.lit(1)).alias("accounts"))
    return counts.select("school_name", "accounts", (F.col("accounts") == 1).alias("singleton")).orderBy(
        F.col("accounts").desc(), "school_name")


# ---------------------------------------------------------------- the same results as DuckDB SQL

_LATEST_UPDATES = """
SELECT login_id,
       arg_max(game_image, (updated_at, game_image)) FILTER (WHERE game_image IS NOT NULL) AS game_image,
       arg_max(entrance_year, (updated_at, entrance_year)) FILTER (WHERE entrance_year IS NOT NULL) AS entrance_year
FROM profile_extra GROUP BY login_id
"""

PROFILE_PARTIAL_UPSERT_SQL = f"""
SELECT coalesce(p.login_id, u.login_id) AS login_id, {", ".join("p." + c for c in PROFILE_FIELDS)},
       u.game_image, u.entrance_year
FROM (SELECT * FROM user_profile WHERE login_id IS NOT NULL) p FULL OUTER JOIN ({_LATEST_UPDATES}) u
  ON p.login_id = u.login_id
"""

PROFILE_BACKFILL_SQL = f"""
SELECT login_id, coalesce(image, game_image) AS image, (image IS NULL AND game_image IS NOT NULL) AS backfilled
FROM ({PROFILE_PARTIAL_UPSERT_SQL}) m
"""

ENTRANCE_YEAR_FILL_SQL = f"""
WITH m AS (
  SELECT login_id, school_name,
         CASE WHEN regexp_full_match(trim(entrance_year), '[0-9]{{4}}') THEN trim(entrance_year) END AS year
  FROM ({PROFILE_PARTIAL_UPSERT_SQL}) x
), c AS (
  SELECT school_name, year, count(*) AS n FROM m WHERE school_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), f AS (SELECT school_name, arg_min(year, (-n, year)) AS fill_year FROM c GROUP BY school_name)
SELECT login_id, m.school_name, coalesce(year, fill_year) AS entrance_year,
       (year IS NULL AND fill_year IS NOT NULL) AS filled
FROM m LEFT JOIN f ON m.school_name = f.school_name
"""

SCHOOL_VALUE_COUNTS_SQL = """
SELECT school_name, count(*) AS accounts, count(*) = 1 AS singleton
FROM user_profile WHERE school_name IS NOT NULL GROUP BY school_name
"""
