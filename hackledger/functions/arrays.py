"""Array literals such as ``{"Go","Data Viz"}`` as column expressions.

Skills and expertise arrive as text in the database's array-literal form.
Decoding and encoding are regular-expression column expressions (JVM side,
no Python UDF), applied row by row inside the scan's code-generated stage.

Literal grammar: braces around comma-separated elements, optional spaces
around elements and commas. An element is either double-quoted, where a
backslash takes the next character literally and inner spaces and commas
stay, or unquoted, trimmed of surrounding spaces, where ``NULL`` in any case
is a null element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackledger.functions.core import col

# Possessive repeats: the regex engine keeps no way back, so long elements and arrays need no stack.
_QUOTED = r'"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"'
_UNQUOTED = r'[^",{}\\\s]++(?:\s++[^",{}\\\s]++)*+'
_ELEMENT = f"(?:{_QUOTED}|{_UNQUOTED})"
_LITERAL = rf"^\s*\{{\s*(?:{_ELEMENT}\s*(?:,\s*+{_ELEMENT}\s*+)*+)?\}}\s*$"
_TOKEN = f"({_QUOTED}|{_UNQUOTED})"


def decode_text_array(text) -> Column:
    """Parse an array literal into ``struct(items array<string>, malformed boolean)``.

    ``{}`` gives an empty array and NULL gives NULL (not malformed); any other
    text that does not follow the grammar gives NULL items and malformed true.
    Order, case and repeated items are kept.
    """
    t = col(text)
    ok = t.rlike(_LITERAL)
    inner = F.regexp_replace(F.regexp_replace(t, r"^\s*\{", ""), r"\}\s*$", "")
    tokens = F.regexp_extract_all(inner, F.lit(_TOKEN), 1)

    def element(tok: Column) -> Column:
        quoted = tok.startswith('"')
        body = F.regexp_replace(F.substring(tok, 2, F.length(tok) - 2), r"(?s)\\(.)", "$1")
        return (F.when(quoted, body)
                .when(F.upper(tok) == "NULL", F.lit(None).cast("string"))
                .otherwise(tok))

    items = F.when(ok, F.transform(tokens, element))
    return F.struct(items.alias("items"),
                    F.when(t.isNull(), F.lit(False)).otherwise(~ok).alias("malformed"))


def encode_text_array(arr) -> Column:
    """Encode ``array<string>`` as a literal: quoted elements with ``"`` and ``\\`` escaped.

    NULL elements are written as unquoted ``NULL``; an empty array gives
    ``{}`` and a NULL array gives NULL. ``decode_text_array`` inverts it.
    """
    a = col(arr)
    quoted = F.transform(a, lambda x: F.when(x.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r"\\$1"), F.lit('"'))))
    return F.when(a.isNotNull(), F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}")))
