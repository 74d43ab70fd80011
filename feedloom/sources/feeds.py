"""Feed documents: format detection, well-formedness, entry extraction and repair.

Format detection is a JVM expression over the first bytes of the body.
Parsing XML needs a real XML parser, so it runs per document inside an
Arrow-batched pandas UDF; Spark then explodes the entries and does everything
else. Parse each snapshot table once and store the result: parsing is the
expensive step.
"""

from __future__ import annotations

import html
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (ArrayType, BooleanType, StringType, StructField, StructType)

from feedloom.functions.text import unescape
from feedloom.session import limit_batches

ATOM_NS = "http://www.w3.org/2005/Atom"
RSS1_NS = "http://purl.org/rss/1.0/"
RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
DC_NS = "http://purl.org/dc/elements/1.1/"
CONTENT_NS = "http://purl.org/rss/1.0/modules/content/"

FEED_FORMATS = ("rss2", "atom", "rss1")

# The first element, after white space and at most one XML declaration. Possessive
# repeats of single characters run in constant stack space, however long the gap is.
_TAG = r"<([A-Za-z_][-A-Za-z0-9_.]*+(?::[A-Za-z_][-A-Za-z0-9_.]*+)?)([^>]*+)"
_FIRST_TAG = r"^\s*+(?:<\?[^>]*+>\s*+)?" + _TAG
# Comments, processing instructions and doctypes with an internal subset.
_PROLOG = (r"(?s)<!--.*?-->|<\?.*?\?>|<!(?i:doctype)(?!\s+(?i:html)\b)"
           r"[^\[>]*+(?:\[.*?\]\s*+)?>")
_HTML_DOCTYPE = r"^\s*+<!(?i:doctype)\s+(?i:html)\b"


def _markup(body: Column) -> Column:
    """The body as text in which ASCII markup can be read, whatever its encoding."""
    text = F.decode(body, "ISO-8859-1")
    wide = F.substring(body, 1, 2).isin(bytearray(b"\xff\xfe"), bytearray(b"\xfe\xff"))
    return F.when(wide, F.regexp_replace(text, r"^..|\x00", "")).otherwise(
        F.regexp_replace(text, r"^\xEF\xBB\xBF", ""))


def feed_format(body: Column) -> Column:
    """'rss2', 'atom', 'rss1', 'html', 'empty' or 'other', from the first element.

    Truncated or malformed bodies are still judged by their first element, however
    far into the body it stands. The prolog is only removed where one is in the way.
    """
    text = _markup(body)
    direct = text.rlike(_FIRST_TAG)
    head = F.when(direct, F.regexp_extract(text, _FIRST_TAG, 0)).otherwise(
        F.regexp_replace(text, _PROLOG, ""))
    tag = F.regexp_extract(head, _FIRST_TAG, 1)
    attrs = F.regexp_extract(head, _FIRST_TAG, 2)
    prefix = F.regexp_extract(tag, r"^([^:]*):", 1)
    local = F.regexp_extract(tag, r"([^:]*)$", 1)
    ns_attr = F.when(prefix == "", F.lit("xmlns")).otherwise(F.concat(F.lit("xmlns:"), prefix))
    ns = F.call_function("regexp_extract", attrs,
                         F.concat(F.lit(r"(?:^|\s)"), ns_attr,
                                  F.lit(r"\s*=\s*[\"']([^\"']*)[\"']")), F.lit(1))
    return (F.when(body.isNull() | ~text.rlike(r"\S"), F.lit("empty"))
            .when(head.rlike(_HTML_DOCTYPE) | (F.lower(local) == "html"), F.lit("html"))
            .when((local == "rss") & (prefix == ""), F.lit("rss2"))
            .when((local == "feed") & (ns == ATOM_NS), F.lit("atom"))
            .when((local == "RDF") & (ns == RDF_NS), F.lit("rss1"))
            .otherwise(F.lit("other")))


AUTHOR = StructType([StructField("name", StringType()), StructField("email", StringType())])
CONTENT = StructType([StructField("value", StringType()), StructField("type", StringType())])
ENTRY = StructType([
    StructField("title", StringType()), StructField("link", StringType()),
    StructField("guid", StringType()), StructField("published", StringType()),
    StructField("updated", StringType()), StructField("author", StringType()),
    StructField("authors", ArrayType(AUTHOR)), StructField("summary", StringType()),
    StructField("description", StringType()), StructField("content", ArrayType(CONTENT)),
])
DOCUMENT = StructType([
    StructField("well_formed", BooleanType()), StructField("problem", StringType()),
    StructField("repaired", BooleanType()), StructField("feed_title", StringType()),
    StructField("entries", ArrayType(ENTRY)),
])

_DECL_ENCODING = re.compile(rb"^(?:\xef\xbb\xbf)?\s*<\?xml[^>]*?encoding\s*=\s*[\"']([^\"']+)[\"']")


def _text(el):
    return None if el is None else "".join(el.itertext())


def _child(el, tag):
    return el.find(tag)


def _entry_rss(item, rss1=False):
    ns = f"{{{RSS1_NS}}}" if rss1 else ""
    creators = [_text(c) for c in item.findall(f"{{{DC_NS}}}creator")]
    author = _text(_child(item, f"{ns}author")) if not rss1 else None
    names = [n for n in creators if n is not None]
    if author is not None and not rss1:
        names.append(author)
    encoded = item.find(f"{{{CONTENT_NS}}}encoded")
    guid = item.get(f"{{{RDF_NS}}}about") if rss1 else _text(_child(item, "guid"))
    return {
        "title": _text(_child(item, f"{ns}title")), "link": _text(_child(item, f"{ns}link")),
        "guid": guid,
        "published": None if rss1 else _text(_child(item, "pubDate")),
        "updated": _text(_child(item, f"{{{DC_NS}}}date")),
        "author": author if author is not None else (creators[0] if creators else None),
        "authors": [{"name": n, "email": None} for n in names],
        "summary": None, "description": _text(_child(item, f"{ns}description")),
        "content": ([] if encoded is None
                    else [{"value": _text(encoded), "type": "text/html"}]),
    }


def _entry_atom(entry):
    a = f"{{{ATOM_NS}}}"
    link = None
    for ln in entry.findall(f"{a}link"):
        if ln.get("rel") in (None, "alternate"):
            link = ln.get("href")
            break
    names = [_text(au.find(f"{a}name")) for au in entry.findall(f"{a}author")]
    names = [n for n in names if n is not None]
    content = [{"value": _text(c), "type": c.get("type")} for c in entry.findall(f"{a}content")]
    return {
        "title": _text(entry.find(f"{a}title")), "link": link,
        "guid": _text(entry.find(f"{a}id")), "published": _text(entry.find(f"{a}published")),
        "updated": _text(entry.find(f"{a}updated")),
        "author": names[0] if names else None,
        "authors": [{"name": n, "email": None} for n in names],
        "summary": _text(entry.find(f"{a}summary")), "description": None,
        "content": content,
    }


def _entries_of(root):
    """Feed title and entries of a parsed document, by namespace."""
    if root.tag == "rss":
        channel = root.find("channel")
        if channel is None:
            return None, []
        return _text(channel.find("title")), [_entry_rss(i) for i in channel.findall("item")]
    if root.tag == f"{{{ATOM_NS}}}feed":
        return (_text(root.find(f"{{{ATOM_NS}}}title")),
                [_entry_atom(e) for e in root.findall(f"{{{ATOM_NS}}}entry")])
    if root.tag == f"{{{RDF_NS}}}RDF":
        channel = root.find(f"{{{RSS1_NS}}}channel")
        title = None if channel is None else _text(channel.find(f"{{{RSS1_NS}}}title"))
        return title, [_entry_rss(i, rss1=True) for i in root.findall(f"{{{RSS1_NS}}}item")]
    return None, []


def _declared_encoding(raw: bytes) -> str:
    """The encoding a byte-order mark or the XML declaration names, else UTF-8."""
    if raw[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16"
    m = _DECL_ENCODING.match(raw)
    return m.group(1).decode("ascii", "replace").lower() if m else "utf-8"


def check_document(raw: bytes):
    """(well_formed, problem, feed_title, entries) for one body; strict XML 1.0 rules.

    The body is decoded first and parsed as text, so every encoding that Python
    knows works. Any failure makes the document malformed and never ends the task.
    """
    if raw is None or not raw.strip():
        return False, "empty body", None, []
    enc = _declared_encoding(raw)
    try:
        text = raw.decode(enc)
    except LookupError:
        return False, f"unknown encoding {enc}", None, []
    except ValueError as exc:
        return False, (f"bytes not valid in declared encoding {enc}: "
                       f"{getattr(exc, 'reason', exc)}"), None, []
    try:
        title, entries = _entries_of(ET.fromstring(text.removeprefix("\ufeff")))
    except ET.ParseError as exc:
        return False, f"not well-formed XML: {exc}", None, []
    except (ValueError, RecursionError) as exc:
        return False, f"cannot be parsed: {exc}", None, []
    return True, None, title, entries


# Repair: references XML does not define, stray ampersands, unbound prefixes.
_XML_REFS = {"amp", "lt", "gt", "quot", "apos"}
_REF = re.compile(r"<!\[CDATA\[.*?(?:\]\]>|\Z)|<!--.*?(?:-->|\Z)"
                  r"|&(#\d+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]*;?)?", re.S)
_ROOT_OPEN = re.compile(r"<(rss|feed|rdf:RDF|[A-Za-z_][\w.-]*:RDF)\b[^>]*>", re.S)
_BLOCK = {name: re.compile(rf"(<{name}\b[^>]*>)(.*?)(</{name}\s*>|\Z)", re.S)
          for name in ("item", "entry")}
_ITEM_BLOCK = {"rss2": _BLOCK["item"], "rss1": _BLOCK["item"], "atom": _BLOCK["entry"]}
_MARKUP = re.compile(r"<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([A-Za-z_][\w:.-]*+)([^<>]*+)>", re.S)
_PREFIX_USE = re.compile(r"</?([A-Za-z_][\w.-]*):[A-Za-z_]")
_KNOWN_PREFIXES = {"content": CONTENT_NS, "dc": DC_NS, "rdf": RDF_NS, "atom": ATOM_NS}


def _fix_refs(text: str) -> str:
    """Escape what XML does not define; CDATA stays as it is and comments go."""
    def repl(m):
        if m.group(0).startswith("<"):
            return m.group(0) if m.group(0).startswith("<![") else ""
        ref = m.group(1)
        if ref is None or not ref.endswith(";"):
            return "&amp;" + (ref or "")
        name = ref[:-1]
        if name in _XML_REFS:
            return "&" + ref
        decoded = unescape("&" + ref)
        if name.startswith("#") and decoded not in ("", "\ufffd"):
            return "&" + ref         # a character that XML allows
        return "&amp;" + ref if decoded == "&" + ref else html.escape(decoded, quote=False)
    return _REF.sub(repl, text)


def _decode_lenient(raw: bytes) -> str:
    enc = _declared_encoding(raw)
    for candidate in (enc, "utf-8", "windows-1252"):
        try:
            return raw.decode(candidate)
        except (LookupError, ValueError):
            continue
    return raw.decode("latin-1")


def _complete_fields(inside: str) -> str:
    """The elements of a cut-off entry that were closed before the cut, in order.

    Only direct children count. Text in a CDATA section is never markup, closed or not.
    """
    fields, opened, open_names = [], [], Counter()
    for m in _MARKUP.finditer(inside):
        closing, name, rest = m.groups()
        if name is None:
            continue
        if not closing and not rest.endswith("/"):
            opened.append((name, m.start()))
            open_names[name] += 1
            continue
        start = m.start()
        if closing:
            if not open_names[name]:
                continue
            last = None
            while last != name:      # an unclosed element ends with the one around it
                last, start = opened.pop()
                open_names[last] -= 1
        if not opened:
            fields.append(inside[start:m.end()])
    return "".join(fields)


def repair_document(raw: bytes, fmt: str):
    """Recover complete entries from a malformed feed document, as a tolerant parser would.

    The body is decoded leniently (declared encoding, else UTF-8, else
    windows-1252), undefined references and stray ampersands are escaped,
    content prefixes are bound, and each item is parsed on its own inside a copy of
    the root element. An item that is cut off keeps its complete fields.
    """
    if raw is None or fmt not in FEED_FORMATS:
        return None, []
    text = _decode_lenient(raw)
    text = re.sub(r"^\s*<\?xml[^>]*\?>", "", text.lstrip("﻿"))
    text = _fix_refs(text)
    text = re.sub(r"<(/?)c:encoded\b", r"<\1content:encoded", text)
    root_m = _ROOT_OPEN.search(text)
    root_open = root_m.group(0) if root_m else ""
    root_tag = root_m.group(1) if root_m else ""
    declared = set(re.findall(r"xmlns:([\w.-]+)\s*=", root_open))
    extra = " ".join(f'xmlns:{p}="{_KNOWN_PREFIXES[p]}"'
                     for p in sorted(set(_PREFIX_USE.findall(text)) - declared)
                     if p in _KNOWN_PREFIXES)
    if root_open.endswith("/>"):
        root_open = root_open[:-2] + ">"
    opener = root_open[:-1] + (" " + extra if extra else "") + ">"
    closer = f"</{root_tag}>"
    title_m = re.search(r"<title\b[^>]*>(.*?)</title\s*>", text, re.S)
    title = None
    if title_m:
        try:
            title = _text(ET.fromstring(f"{opener}<t>{title_m.group(1)}</t>{closer}").find("t"))
        except (ET.ParseError, ValueError, RecursionError):
            title = title_m.group(1)
    entries = []
    for start, inside, end in _ITEM_BLOCK[fmt].findall(text):
        if not end:      # cut off: keep the fields that are complete
            inside = _complete_fields(inside)
            if not inside:
                continue
        block = start + inside + (end or f"</{start[1:].split()[0].rstrip('>')}>")
        wrapped = opener + (block if fmt != "rss2" else f"<channel>{block}</channel>") + closer
        try:
            root = ET.fromstring(wrapped)
            entries.extend(_entries_of(root)[1])
        except (ET.ParseError, ValueError, RecursionError):
            continue
    return title, entries


def _inspect(raw, fmt, repair):
    raw = bytes(raw) if raw is not None else None
    ok, problem, title, entries = check_document(raw)
    repaired = False
    if ok and fmt not in FEED_FORMATS:
        ok, problem, entries = False, f"not a feed document ({fmt})", []
    if not ok and repair:
        title, entries = repair_document(raw, fmt)
        repaired = bool(entries)
    return {"well_formed": ok, "problem": problem, "repaired": repaired,
            "feed_title": title, "entries": entries}


def _inspect_udf(repair: bool):
    def inspect(bodies: pd.Series, formats: pd.Series) -> pd.DataFrame:
        rows = [_inspect(b, f, repair) for b, f in zip(bodies, formats)]
        return pd.DataFrame(rows, columns=[f.name for f in DOCUMENT.fields])
    # The parse is deterministic; marking it otherwise keeps the optimizer from
    # copying it into filters pushed below its projection, which would parse twice.
    return pandas_udf(inspect, DOCUMENT).asNondeterministic()


inspect_strict = _inspect_udf(False)
inspect_lenient = _inspect_udf(True)


def inspect_snapshots(fetches: DataFrame, repair: bool = True) -> DataFrame:
    """Add ``format`` and the parsed ``doc`` struct to status-200 snapshots.

    ``doc.well_formed`` is false for empty, mis-encoded, non-XML and non-feed
    bodies, with ``doc.problem`` saying why. With ``repair`` the entries of
    malformed feed documents are recovered where possible.
    """
    limit_batches(fetches.sparkSession)
    ok = fetches.filter(F.col("status") == 200).withColumn("format", feed_format(F.col("body")))
    udf = inspect_lenient if repair else inspect_strict
    return ok.withColumn("doc", udf(F.col("body"), F.col("format")))


def explode_entries(inspected: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry in document order, in the ``feed_items`` layout.

    Columns named in ``extra`` are carried along after the fetch columns.

    The outer explode followed by a filter keeps the optimizer from inferring
    a "has entries" filter on ``doc`` and pushing it below the parse, which
    would run the parser twice.
    """
    keep = [c for c in ("fetch_id", "universe", "run_id", "feed_pos", "url", "fetched_at")
            if c in inspected.columns] + list(extra)
    rows = (inspected.select(*keep, F.col("doc.feed_title").alias("feed_title"),
                             F.posexplode_outer("doc.entries").alias("entry_pos", "e"))
            .filter(F.col("entry_pos").isNotNull()))
    return rows.select(*keep, F.col("entry_pos").cast("long"), "feed_title",
                       *[F.col(f"e.{f.name}").alias(f.name) for f in ENTRY.fields])
