"""The article deduplication key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import strip_ws


def article_key(title: Column, source: Column, date_iso: Column) -> Column:
    """Lower-case hex SHA-256 of ``title|source|date_iso``, lower-cased and stripped.

    The separator is not escaped and neither link nor content takes part, so
    untitled, undated entries of one source share a key.
    """
    raw = F.concat_ws("|", F.coalesce(title, F.lit("")), F.coalesce(source, F.lit("")),
                      F.coalesce(date_iso, F.lit("")))
    return F.sha2(strip_ws(F.lower(raw)), 256)
