"""Feed lists ("universes"): reading, URL validation and in-list deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import strip_ws
from feedloom.functions.urls import is_fetchable_url


def read_universe_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed-list text files into the line layout ``(universe, line_no, line)``.

    The universe is the file name without its '.txt' suffix. Each file is read
    whole so line numbers are exact.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.regexp_replace(F.regexp_extract(F.col("_metadata.file_name"),
                                                       r"([^/]*)$", 1), r"\.txt$", "")
                     .alias("universe"), "value"))
    lines = files.select("universe", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("universe", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_universes(lines: DataFrame) -> DataFrame:
    """URL lines of every list: stripped, without blank and '#' comment lines."""
    url = strip_ws(F.col("line"))
    return (lines.select("universe", "line_no", url.alias("url"))
                 .filter((F.col("url") != "") & ~F.col("url").startswith("#")))


def validate_urls(urls: DataFrame) -> DataFrame:
    """Add ``valid``: http(s), '://', non-empty authority with balanced brackets."""
    return urls.withColumn("valid", is_fetchable_url(F.col("url")))


def dedupe_urls(validated: DataFrame) -> DataFrame:
    """First copy of each valid URL per list, compared as exact strings.

    ``feed_pos`` is the smallest line number holding the URL, ``copies`` the
    number of valid lines holding it. Lists never share rows.
    """
    return (validated.filter("valid")
            .groupBy("universe", "url")
            .agg(F.min("line_no").cast("int").alias("feed_pos"),
                 F.count("*").alias("copies")))


def url_list_stats(lines: DataFrame) -> DataFrame:
    """Invalid, duplicate and distinct URL counts per list.

    Every list in ``lines`` gets a row, even one with only blank or comment
    lines. ``url_lines = urls_invalid + urls_duplicate + feeds_total``.
    """
    checked = validate_urls(read_universes(lines))
    per_url = (checked.groupBy("universe", "url", "valid")
               .agg(F.count("*").alias("n")))
    per_list = (per_url.groupBy("universe")
                .agg(F.sum("n").alias("url_lines"),
                     F.sum(F.when(~F.col("valid"), F.col("n"))).alias("urls_invalid"),
                     F.sum(F.when(F.col("valid"), F.col("n") - 1)).alias("urls_duplicate"),
                     F.count_if(F.col("valid")).alias("feeds_total")))
    names = lines.select("universe").distinct()
    return (names.join(per_list, "universe", "left")
            .select("universe", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("url_lines", "urls_invalid", "urls_duplicate",
                                            "feeds_total")]))


def universe_name(name: str) -> str:
    """A list name given with or without one trailing '.txt'."""
    return name[:-4] if name.endswith(".txt") else name


def select_universe(feeds: DataFrame, name: str) -> DataFrame:
    """Only the rows of the named list (exact, case-sensitive match)."""
    return feeds.filter(F.col("universe") == F.lit(universe_name(name)))


def universe_overlap(feeds: DataFrame) -> DataFrame:
    """URLs listed in two or more lists, with the sorted list names."""
    return (feeds.groupBy("url")
            .agg(F.count("*").alias("n_universes"),
                 F.sort_array(F.collect_list("universe")).alias("universes"))
            .filter(F.col("n_universes") >= 2))
