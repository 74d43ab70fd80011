"""Sinks: partitioned Parquet tables and the article and error CSV layouts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column order of the article CSV: six text fields, then the language columns.
ARTICLE_CSV_COLUMNS = ["title", "content", "date_iso", "authors", "feed_source", "link",
                       "lang", "lang_score"]
ERROR_CSV_COLUMNS = ["url", "error", "entries"]

# CSV that round-trips exactly: quotes doubled, '' as an empty field, no trimming.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are rebalanced on the partition columns first: adaptive execution
    merges small groups and splits a hot one into advisory-size pieces, so each
    partition folder gets a few well-sized files instead of one per task.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def replace_parts(df: DataFrame, parts: DataFrame, path: str, keys: list[str],
                  fmt: str = "parquet", options: dict | None = None,
                  more: tuple[DataFrame, dict] | None = None, rebalance: bool = True) -> None:
    """Make ``df`` the whole content of ``parts`` of a stored table, even where it has no rows.

    ``keys`` are the partition columns. ``parts`` names what is replaced by one row of some
    of them each, for instance a run; other parts stay. Every call writes a version of its own
    and then lists it in ``_current``. Readers (:func:`read_current`) take each
    part from the last version listed for it, so a failed write shows nothing, a repeated one
    changes nothing, and nothing is deleted. ``more`` holds further rows for the same version
    and the write options that differ for them.
    """
    spark = df.sparkSession
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)
    last = (read_written(spark, f"{path}/_current", f"{columns}, version string")
            .agg(F.max("version")).first()[0])
    version = f"{int(last.split('-')[0]) + 1 if last else 0:012d}-{uuid.uuid4().hex[:8]}"
    out = df.hint("rebalance", *keys) if rebalance else df
    for rows, own in [(out, {}), more or (None, {})]:
        if rows is not None:
            (rows.write.mode("append").options(**{**(options or {}), **own})
             .partitionBy(*keys).format(fmt).save(f"{path}/version={version}"))
    (parts.distinct().withColumn("version", F.lit(version)).write.mode("append")
     .parquet(f"{path}/_current"))


def read_current(spark: SparkSession, path: str, schema: StructType | str, parts: list[str],
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The table that :func:`replace_parts` keeps under ``path``; ``parts`` as given there."""
    layout = spark.createDataFrame([], schema).schema
    kinds = ", ".join(f"{p} {layout[p].dataType.simpleString()}" for p in parts)
    last = (read_written(spark, f"{path}/_current", f"{kinds}, version string")
            .groupBy(*parts).agg(F.max("version").alias("version")))
    stored = read_written(spark, path, StructType([*layout, StructField(
        "version", StringType())]), fmt, options)
    return stored.join(last, [*parts, "version"], "left_semi").select(*layout.names)


def write_articles_csv(articles: DataFrame, runs: DataFrame, path: str) -> None:
    """One CSV folder per (universe, run_id) in ``runs``, with the eight-column header.

    Runs without articles get a header-only file, as the single-file layout did.
    """
    cols = [F.col(c) if c in articles.columns else F.lit(None).cast("string").alias(c)
            for c in ARTICLE_CSV_COLUMNS]
    keys = ["universe", "run_id"]
    runs = runs.select(*keys).distinct()
    # Spark writes no file for a run without rows, so their header is written as a row.
    empty = (runs.join(articles.select(*keys).distinct(), keys, "left_anti")
             .select(*keys, *[F.lit(c).alias(c) for c in ARTICLE_CSV_COLUMNS]))
    replace_parts(articles.select(*keys, *cols), runs, path, keys, "csv", CSV_OPTIONS,
                  (empty, {"header": "false"}), rebalance=False)


def write_errors_csv(errors: DataFrame, runs: DataFrame, path: str) -> None:
    """url,error,entries CSV per (universe, run_id) in ``runs``; none for runs without errors."""
    keys = ["universe", "run_id"]
    replace_parts(errors.select(*keys, *ERROR_CSV_COLUMNS), runs.select(*keys), path, keys, "csv",
                  CSV_OPTIONS)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV layout written here, read back with exact values and its universe and run_id."""
    return read_current(spark, path, f"{schema}, universe string, run_id string",
                        ["universe", "run_id"], "csv", CSV_READ_OPTIONS)


def read_written(spark: SparkSession, path: str, schema: StructType | str,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A table written here, read back with the schema it was written with.

    A write of zero rows leaves a folder without data files, and a stream that
    saw no input writes nothing at all; both read as an empty table instead of
    failing schema inference. Columns come back in the schema's order.
    """
    names = spark.createDataFrame([], schema).columns
    try:
        df = spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*names)
