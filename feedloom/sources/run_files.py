"""Article files left by earlier command-line runs, read into one table."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.keys import article_key
from feedloom.sinks.files import ARTICLE_CSV_COLUMNS, read_current, replace_parts

# ingest_UNIVERSE_YYYYMMDD_HHMMSS.csv; the error files beside them end in _errors.csv.
RUN_FILE = r"^ingest_(.+)_(\d{8})_(\d{6})\.csv$"
TEXTS = ARTICLE_CSV_COLUMNS[:6]
RECORDS = f"array<struct<{', '.join(f'{c}: string' for c in TEXTS)}>>"


def _records(files: pd.Series) -> pd.Series:
    """Records of whole CSV files; columns are found by their header."""
    csv.field_size_limit(1 << 30)

    def read(data: bytes) -> list[dict]:
        rows = csv.DictReader(io.StringIO(bytes(data).decode("utf-8-sig", "replace"), newline=""))
        return [{c: row.get(c) or "" for c in TEXTS} for row in rows]
    return files.map(read)


def import_run_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all article files of a folder and store them per universe and run.

    Universe and run come from the file name. Older files have six columns, newer ones
    ``lang`` and ``lang_score`` too, which are left out; missing fields become ''. Texts come
    back exactly and equal records all stay. A file without records empties its run; runs
    without a file are left alone.

    A file holds one run, so it is parsed whole. Spark's own reader turns a carriage return and
    newline inside a text into a newline.
    """
    name = F.col("_metadata.file_name")
    part = lambda k: F.regexp_extract(name, RUN_FILE, k)
    files = spark.read.format("binaryFile").load(folder).filter(name.rlike(RUN_FILE)).select(
        part(1).alias("universe"), F.concat(part(2), F.lit("T"), part(3), F.lit("Z")).alias("run_id"),
        "content")
    # Deterministic in fact; marked otherwise so the optimizer never parses a file twice.
    records = F.pandas_udf(_records, RECORDS).asNondeterministic()
    rows = files.select("universe", "run_id", F.explode_outer(records("content")).alias("r"))
    articles = rows.filter("r IS NOT NULL").select("universe", "run_id", article_key(
        F.col("r.title"), F.col("r.feed_source"), F.col("r.date_iso")).alias("article_key"), "r.*",
        F.col("r.date_iso").try_cast("timestamp").alias("published_at"))
    keys = ["universe", "run_id"]
    replace_parts(articles, files.select(*keys), out, keys)
    return read_current(spark, out, articles.schema, keys)
