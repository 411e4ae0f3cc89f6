"""Block and allow rules for URLs, found by joining hashed host-and-path expressions.

A URL expands into every suffix of its host followed by every folder prefix of
its path.  Expressions meet the rules in an equi-join on the first bytes of their
digests; the full digest confirms a match and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

#: Host, path and verdict of the standing rules.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PREFIX_CHARS = 8  # hex digits of the digest's first four bytes


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(_url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return _url_part(url, 2)


def _expressions(host: Column, path: Column) -> Column:
    """Every host suffix (whole labels) with every path prefix that ends in a slash."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.when(F.size(folders) > 1, F.transform(
        F.sequence(F.lit(1), F.size(folders) - 1), lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def _digested(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, PREFIX_CHARS))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of every page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` (ending in a slash, else the job fails) and
    ``verdict``.  A rule fits its host and all subdomains when the page's path
    starts with the rule's path; the longest fitting rule decides, and of equal
    rules one that blocks.  Pages without a fitting rule, among them those with a
    null or malformed URL, get ``default``.  Repeated pages are judged each;
    other columns are ignored; empty tables give no matches or no rows.
    """
    path = F.when(F.col("path").endswith("/"), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("rule path must end in a slash: "), "path")))
    known = _digested(rules.select(F.concat("host", path).alias("expression"), F.col("verdict").alias("ruling")))
    known = known.select("short", F.col("digest").alias("rule_digest"), F.col("expression").alias("rule"), "ruling")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Each distinct host and folder is expanded once, however many pages it has.
    folder = F.regexp_extract("path", r"(?s)^.*/", 0)
    places = parts.select("host", folder.alias("folder")).filter("host != '' and folder != ''").distinct()
    tried = _digested(places.select("host", "folder", F.explode(_expressions(F.col("host"), F.col("folder"))).alias("expression")))
    fits = tried.join(known, "short").filter(F.col("digest") == F.col("rule_digest"))
    best = fits.groupBy("host", "folder").agg(F.max(F.struct(
        F.length("rule").alias("length"), (F.col("ruling") == "block").alias("blocks"), "rule", "ruling")).alias("best"))
    judged = parts.withColumn("folder", folder).join(best, ["host", "folder"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.ruling", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing rules on every page's URL."""
    return filter_urls(read_table(spark, root, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, url,
    CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
split AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
  FROM parts),
rules(h, p, v) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
best AS (
  SELECT s.page_id, s.host, s.path, h || p AS rule, v,
    row_number() OVER (PARTITION BY s.page_id, s.host, s.path ORDER BY length(h || p) DESC NULLS LAST) AS n
  FROM split s LEFT JOIN rules ON (s.host = h OR ends_with(s.host, '.' || h)) AND starts_with(s.path, p))
SELECT page_id, coalesce(host, '') AS host, coalesce(path, '') AS path, rule, coalesce(v, 'allow') AS verdict FROM best WHERE n = 1
"""
