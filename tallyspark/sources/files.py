"""File sources and sinks: delimited text, plain lines, gzipped JSON-line archives, blank-separated tables.

Every reader takes a declared schema; nothing is inferred.  Gzip files do not
split, so archives should stay many and small (one file per producer and hour
rather than one per day); Spark then reads them in parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sources.sinks import committed, path_exists, run_folder


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",", header: bool = True,
                   quoted: bool = True, multiline: bool = False) -> DataFrame:
    """CSV or TSV with a declared schema.

    ``quoted=False`` reads raw TSV where quote characters are data; ``multiline``
    allows quoted fields that span lines (such files are not split).
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if not quoted:
        reader = reader.option("quote", "")
    if multiline:
        reader = reader.option("multiLine", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite", header: bool = True) -> str:
    """Write delimited text with a header line (dates as yyyy-MM-dd) as a new run folder under ``path``.

    Nothing already under ``path`` is touched.  With ``mode='overwrite'`` the new
    run alone becomes the current export; with ``'append'`` it is added to the
    runs since the last overwrite.  :func:`export_paths` lists the current runs.
    Returns the run folder.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    run = run_folder(path)
    (df.write.option("sep", sep).option("header", header).option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(run))
    if mode == "overwrite":
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{run}/_OVERWRITE")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return run


def export_paths(spark: SparkSession, path: str) -> list[str]:
    """Committed runs that make up the current export: the last overwrite run and the appends after it."""
    runs = committed(spark, path)
    start = 0
    for i, run in enumerate(runs):
        if path_exists(spark, f"{run}/_OVERWRITE"):
            start = i
    return runs[start:]


def read_lines(spark: SparkSession, path: str, keep_file: bool = False) -> DataFrame:
    """One row per text line (``line``), optionally with the file it came from."""
    df = spark.read.text(path)
    cols = [F.col("value").alias("line")]
    if keep_file:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return df.select(*cols)


def _archive_file(files: DataFrame) -> Column:
    """Name of the archive file that a row comes from."""
    below = F.regexp_extract(F.col("_metadata.file_path"), r"archive_day=[^/]+/(.*)$", 1)
    return F.col("file_name").cast("string") if "file_name" in files.columns else below


def archive_files(spark: SparkSession, root: str, day: str) -> DataFrame:
    """``file_name`` of every archive file of one day, files without lines among them; only the folder is read."""
    files = spark.read.format("binaryFile").option("basePath", root).load(f"{root.rstrip('/')}/archive_day={day}")
    return files.select(_archive_file(files).alias("file_name"))


def read_archive(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lines of a day-partitioned archive ``root/archive_day=YYYY-MM-DD/*.json.gz``.

    Gzip is decoded by the text source; ``archive_day`` comes from the folder
    (so a day filter prunes folders), ``file_name`` is the path below the root
    and ``line_no`` the 1-based line number within the file.  Line numbers come
    from a window per file, which holds one (small) file per partition.  With
    ``day`` only that day's folder is listed and read.  Where each file has a folder of its
    own, ``file_name=<name>``, that name is used.
    """
    reader = spark.read.option("lineSep", "\n")
    path = f"{root.rstrip('/')}/archive_day={day}" if day else root
    df = reader.option("basePath", root).text(path) if day else reader.text(root)
    if "archive_day" not in df.columns:
        df = df.withColumn("archive_day", F.lit(day).cast("date"))
    rel = _archive_file(df)
    with_pos = df.select(F.col("archive_day").cast("date").alias("archive_day"), rel.alias("file_name"),
                         F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos"))
    w = Window.partitionBy("archive_day", "file_name").orderBy("_pos")
    return with_pos.select("archive_day", "file_name", F.row_number().over(w).cast("int").alias("line_no"), "line")


def parse_columns(lines: DataFrame, line_col: str, schema: StructType, header_first: str | None = None) -> DataFrame:
    """Blank-separated columns: strip a leading '#', split on runs of blanks, drop header lines.

    Fields are cast to the declared types with ``try_cast`` (unreadable values
    become null); lines with fewer fields than the schema are dropped.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(line_col), r"^\s*#", ""), r"^\s+|\s+$", "")
    tokens = lines.select("*", F.split(text, r"\s+").alias("_t")).filter(F.size("_t") >= len(schema.fields))
    if header_first:
        tokens = tokens.filter(F.col("_t")[0] != header_first)
    keep = [c for c in lines.columns if c != line_col]
    return tokens.select(*keep, *[F.col("_t")[i].try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
