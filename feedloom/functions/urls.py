"""URL checks and host extraction as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def authority(url: Column) -> Column:
    """Text between '://' and the next '/', '?' or '#'; '' when there is no scheme."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)


def is_fetchable_url(url: Column) -> Column:
    """http or https in any case, '://', and a non-empty authority whose brackets balance.

    Spaces elsewhere in the URL do not make it invalid.
    """
    auth = F.regexp_extract(url, r"^(?i)https?://([^/?#]*)", 1)
    unbalanced = auth.contains("[") != auth.contains("]")
    return F.coalesce(url.rlike(r"^(?i)https?://[^/?#]") & ~unbalanced, F.lit(False))


def host(url: Column) -> Column:
    """Lower-cased authority without user information or port."""
    auth = F.lower(authority(url))
    auth = F.regexp_replace(auth, r"^.*@", "")
    return (F.when(auth.startswith("["), F.regexp_extract(auth, r"^(\[[^\]]*\]?)", 1))
            .otherwise(F.regexp_replace(auth, r":[^:]*$", "")))
