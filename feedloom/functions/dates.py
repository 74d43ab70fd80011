"""Feed date parsing as JVM column expressions.

Mail-style dates (RFC 2822 and its common variants) and, optionally, ISO 8601
date-times become a UTC instant and the string 'YYYY-MM-DDTHH:MM:SS+00:00'.
Anything that does not parse gives '' and a null instant. The result never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import WS

# Month names accepted in mail-style dates: three-letter and full English names.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11,
    "december": 12,
}

# Named zones and their offsets in hours; any other name means UTC.
ZONES = {
    "ut": 0, "utc": 0, "gmt": 0, "z": 0,
    "est": -5, "edt": -4, "cst": -6, "cdt": -5,
    "mst": -7, "mdt": -6, "pst": -8, "pdt": -7,
}

_DAYNAME = r"(?:mon|tue|wed|thu|fri|sat|sun)"
# weekday? day month year hh:mm[:ss] zone? (day, month and year may be joined by '-')
_RFC = (
    rf"^{WS}*(?:[a-z]+,{WS}*|{_DAYNAME}{WS}+)?(\d{{1,2}})(?:{WS}+|-)([a-z]+)(?:{WS}+|-)(\d+)"
    rf"{WS}+(\d{{1,2}}):(\d{{1,2}})(?::(\d{{1,2}}))?(?:{WS}*([+-]\d+)|{WS}+(\S+))?(?:{WS}.*)?$"
)
# asctime form: weekday? month day hh:mm[:ss] year zone?
_ASC = (
    rf"^{WS}*(?:[a-z]+,?{WS}+)?([a-z]+){WS}+(\d{{1,2}}){WS}+(\d{{1,2}}):(\d{{1,2}})(?::(\d{{1,2}}))?"
    rf"{WS}+(\d+)(?:{WS}+(\S+))?{WS}*$"
)
# ISO 8601 date-time with Z, +hh:mm, +hhmm or no zone.
_ISO = (
    rf"^{WS}*(\d{{4}})-(\d{{2}})-(\d{{2}})[t ](\d{{2}}):(\d{{2}})(?::(\d{{2}})(?:[.,]\d+)?)?"
    rf"(z|[+-]\d{{2}}(?::?\d{{2}})?)?{WS}*$"
)

_MIN_SECS = -62135596800   # 0001-01-01T00:00:00Z
_MAX_SECS = 253402300800   # 10000-01-01T00:00:00Z


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def _numeric_offset(z: Column) -> Column:
    """'+hhmm' style zone to seconds east of UTC; null for an impossible zone."""
    v = F.abs(z.try_cast("int").cast("bigint"))   # the smallest int has no absolute int
    sign = F.when(z.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when((v < 2400) & (v % 100 < 60), sign * (F.floor(v / 100) * 3600 + (v % 100) * 60))


def _zone_offset(zone: Column) -> Column:
    named = _map_lookup(ZONES, zone) * 3600
    return (F.when(zone.rlike(r"^[+-]\d+$"), _numeric_offset(zone))
            .otherwise(F.coalesce(named, F.lit(0))))


def _instant(year, month, day, hour, minute, second, offset) -> Column:
    """Seconds since the epoch, or null when a field is out of range."""
    year = year.try_cast("int")
    year = (F.when(year < 100, F.when(year > 68, year + 1900).otherwise(year + 2000))
            .otherwise(year))
    sec = F.coalesce(second.cast("int"), F.lit(0))
    ok = ((year >= 1) & (year <= 9999) & hour.cast("int").between(0, 23)
          & minute.cast("int").between(0, 59) & sec.between(0, 59) & month.isNotNull())
    ts = F.try_make_timestamp(year, month, day.cast("int"), hour.cast("int"),
                              minute.cast("int"), sec, F.lit("UTC"))
    secs = F.unix_seconds(ts) - offset
    return F.when(ok & (secs >= _MIN_SECS) & (secs < _MAX_SECS), secs)


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and hand it to ``fn`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _date_fields(s: Column, accept_iso: bool) -> dict:
    """Match flags and capture groups of each date pattern, by field name."""
    fields = {"is_rfc": s.rlike(_RFC), "is_asc": s.rlike(_ASC)}
    fields.update({f"r{i}": F.regexp_extract(s, _RFC, i) for i in range(1, 9)})
    fields.update({f"a{i}": F.regexp_extract(s, _ASC, i) for i in range(1, 8)})
    if accept_iso:
        fields["is_iso"] = s.rlike(_ISO)
        fields.update({f"i{i}": F.regexp_extract(s, _ISO, i) for i in range(1, 8)})
    return fields


def _date_parts(g, accept_iso: bool) -> dict:
    """Raw date and time fields of the first pattern that matched; ``g(name)`` gives a field.

    Mail-style dates come first, then the asctime form, then ISO 8601.
    """
    def pick(rfc: Column, asc: Column, iso: Column | None) -> Column:
        out = F.when(g("is_rfc"), rfc).when(g("is_asc"), asc)
        return out.when(g("is_iso"), iso) if accept_iso else out

    rfc_zone = F.when(g("r7") != "", g("r7")).otherwise(g("r8"))
    iso_offset = None
    if accept_iso:
        z = g("i7")
        iso_offset = (F.when((z == "") | (z == "z"), F.lit(0))
                      .otherwise(_numeric_offset(F.rpad(F.regexp_replace(z, ":", ""), 5, "0"))))
    return {
        "year": pick(g("r3"), g("a6"), g("i1") if accept_iso else None),
        "month": pick(_map_lookup(MONTHS, g("r2")), _map_lookup(MONTHS, g("a1")),
                      g("i2").cast("int") if accept_iso else None),
        "day": pick(g("r1"), g("a2"), g("i3") if accept_iso else None),
        "hour": pick(g("r4"), g("a3"), g("i4") if accept_iso else None),
        "minute": pick(g("r5"), g("a4"), g("i5") if accept_iso else None),
        "second": pick(F.nullif(g("r6"), F.lit("")), F.nullif(g("a5"), F.lit("")),
                       F.nullif(g("i6"), F.lit("")) if accept_iso else None),
        "offset": pick(_zone_offset(rfc_zone), _zone_offset(g("a7")), iso_offset),
    }


def _parts_seconds(p) -> Column:
    """Epoch seconds from the fields of :func:`_date_parts`; ``p(name)`` gives a field."""
    return _instant(p("year"), p("month"), p("day"), p("hour"), p("minute"), p("second"),
                    p("offset"))


def parse_feed_date(raw: Column, accept_iso: bool = True) -> Column:
    """Parse one raw date string to a struct ``(date_iso STRING, published_at TIMESTAMP)``.

    A self-contained column for ad-hoc use. Lambda variables keep each pattern
    matched once per row, but Spark evaluates higher-order functions outside
    generated code, so DataFrame pipelines use :func:`with_feed_date`, which
    computes the same result in whole-stage code.
    """
    fields = [c.alias(n) for n, c in _date_fields(F.lower(raw), accept_iso).items()]

    def parts(g: Column) -> Column:
        return F.struct(*[c.alias(n) for n, c in _date_parts(lambda n: g[n], accept_iso).items()])

    def result(secs: Column) -> Column:
        return F.struct(iso_from_seconds(secs).alias("date_iso"),
                        F.timestamp_seconds(secs).alias("published_at"))

    secs = _bind(_bind(F.struct(*fields), parts), lambda p: _parts_seconds(lambda n: p[n]))
    return _bind(secs, result)


def with_feed_date(df: DataFrame, raw: Column, accept_iso: bool = True,
                   iso_col: str = "date_iso", ts_col: str = "published_at") -> DataFrame:
    """Add the parsed date of ``raw`` as ``iso_col`` (string) and ``ts_col`` (timestamp).

    Same result as :func:`parse_feed_date`. Match flags and groups, then the
    chosen fields, then the instant are separate columns, so the optimizer keeps
    them in their own projections: each pattern runs once per row, the range
    checks once, and everything stays in generated code.
    """
    tmp = "__date_"
    fields = _date_fields(F.lower(raw), accept_iso)
    staged = df.withColumns({tmp + n: c for n, c in fields.items()})
    parts = _date_parts(lambda n: F.col(tmp + n), accept_iso)
    staged = staged.withColumns({tmp + "p_" + n: c for n, c in parts.items()})
    staged = staged.withColumn(tmp + "secs", _parts_seconds(lambda n: F.col(tmp + "p_" + n)))
    secs = F.col(tmp + "secs")
    out = staged.withColumns({iso_col: iso_from_seconds(secs), ts_col: F.timestamp_seconds(secs)})
    return out.drop(*[tmp + n for n in fields], *[tmp + "p_" + n for n in parts], tmp + "secs")


def iso_from_seconds(secs: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' for epoch seconds, '' for null."""
    day = F.floor(secs / 86400)
    tod = secs - day * 86400

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    text = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
                    two(F.floor(tod / 3600)), F.lit(":"), two(F.floor(tod % 3600 / 60)),
                    F.lit(":"), two(tod % 60), F.lit("+00:00"))
    return F.coalesce(text, F.lit(""))


def entry_date_raw(published: Column, updated: Column, pubdate: Column) -> Column:
    """The first non-empty of published, updated and pubDate; no fallback when it fails to parse."""
    from feedloom.functions.text import first_nonempty
    return first_nonempty(published, updated, pubdate)


def entry_date(published: Column, updated: Column, pubdate: Column,
               accept_iso: bool = True) -> Column:
    """The entry's date (see :func:`entry_date_raw`) parsed, as one struct column."""
    return parse_feed_date(entry_date_raw(published, updated, pubdate), accept_iso)


def with_entry_date(df: DataFrame, accept_iso: bool = True) -> DataFrame:
    """Add ``date_iso`` and ``published_at`` from published, updated or pubDate."""
    raw = entry_date_raw(F.col("published"), F.col("updated"), F.col("pubdate"))
    return with_feed_date(df, raw, accept_iso)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of the UTC month holding a timestamp."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)
