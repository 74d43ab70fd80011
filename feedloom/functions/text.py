"""Column expressions for text: white space, HTML cleaning and word extraction.

All work stays in the JVM except HTML character-reference decoding, which
needs the full HTML5 reference table and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The characters Python's str.isspace() accepts, as a Java regex class:
# \t \n \v \f \r, the file/group/record/unit separators, NEL, and every
# Unicode separator (Zs, Zl, Zp), which covers the no-break spaces.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Word and term tokens: runs of two or more letters or digits.
WORD = r"[\p{L}\p{N}]{2,}"

# Script and style elements, opening tag to the nearest closing tag of the same
# name, any case (the back-reference is case-insensitive too).
SCRIPT_STYLE = r"(?is)<(script|style)[^>]*>.*?</\1>"
TAG = r"<[^>]+>"


_LONG_REFERENCE = re.compile(r"&#([0-9]{8,})")


def unescape(text: str) -> str:
    """Decode HTML5 named, decimal and hex character references once.

    A number beyond Unicode gives U+FFFD, however many digits it has; Python itself
    refuses to read very long numbers.
    """
    if "&" not in text:
        return text
    return html.unescape(_LONG_REFERENCE.sub(
        lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), text))


def _decode_entities(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unescape(v) if isinstance(v, str) else v)


# Deterministic in fact; marked otherwise so that a filter on cleaned text is not
# pushed below the projection with a second copy of the Python call.
decode_entities = pandas_udf(_decode_entities, StringType()).asNondeterministic()


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's str.strip()."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def nonempty(col: Column) -> Column:
    """True when the value is neither null nor ''."""
    return col.isNotNull() & (col != F.lit(""))


def first_nonempty(*cols: Column) -> Column:
    """The first value that is neither null nor '', else ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


def clean_html(col: Column, drop_script_style: bool = True) -> Column:
    """HTML to plain text.

    Decode character references once, drop script and style elements (or only
    their tags when ``drop_script_style`` is false), turn every tag into a
    space, collapse white-space runs to one space and trim. Null gives ''.
    Decoding comes first, so 'a &lt; b &gt; c' gives 'a c'.
    """
    text = decode_entities(col)
    if drop_script_style:
        text = F.regexp_replace(text, SCRIPT_STYLE, " ")
    text = F.regexp_replace(text, TAG, " ")
    text = F.regexp_replace(text, f"{WS}+", " ")
    return F.coalesce(F.trim(text), F.lit(""))


def words(col: Column) -> Column:
    """Lower-cased runs of two or more letters or digits, in text order."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD), 0)
