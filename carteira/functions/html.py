"""Text of the first matching HTML element, as JVM-side expressions.

Steps, all built-in Spark expressions except the last:

1. Blank out comments and the contents of ``script`` and ``style`` elements,
   scanning left to right so whichever starts first wins.
2. Find the first start tag of the wanted element whose attribute has the
   wanted value (tag and attribute names ignore case, the value does not;
   double, single or no quotes) and take the document after it.
3. Walk the nested start and end tags of the same element name with an
   ``aggregate`` over the tag-split tail to find the matching end tag, so a
   nested element of the same name does not cut the text short.
4. Drop the remaining markup, keeping text exactly as written.
5. Decode character references (``&amp;``, ``&#231;``...) with Python's
   standard ``html.unescape`` in an Arrow-batched UDF, which only ever sees
   the short extracted text, never the page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments (to their end, or to the end of the document when unclosed) and
# raw-text elements whose content is never markup.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)"

# White space before an attribute; browsers also accept none after a closing quote.
_GAP = r"""(?:\s+|(?<=["']))"""

# One attribute, in any quoting style.
_ATTR = _GAP + r"""[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?"""


def _start_tag(tag: str, attr: str, value: str) -> str:
    t, a, v = (re.escape(x) for x in (tag, attr, value))
    wanted = rf"""{_GAP}{a}\s*=\s*(?:"(?-i:{v})"|'(?-i:{v})'|(?-i:{v})(?=[\s/>]))"""
    return rf"(?is)<{t}(?:{_ATTR})*?{wanted}(?:{_ATTR})*\s*/?>"


def _unescape_udf():
    import pandas as pd

    def unescape(s):
        import html

        return s.map(lambda x: html.unescape(x) if isinstance(x, str) and "&" in x else x)

    # Real (not postponed) annotations tell Spark this is a Series -> Series UDF.
    unescape.__annotations__ = {"s": pd.Series, "return": pd.Series}
    return F.pandas_udf(unescape, "string")


def first_element_text(
    html, tag: str = "div", attr: str = "data-test", value: str = "instrument-price-last"
) -> Column:
    """All text inside the first ``<tag attr="value">``; NULL when no element matches."""
    doc = F.col(html) if isinstance(html, str) else html
    visible = F.regexp_replace(doc, _HIDDEN, "")
    start = _start_tag(tag, attr, value)
    found = visible.rlike(start)
    tail = F.regexp_extract(visible, start + r"(.*)\z", 1)
    t = re.escape(tag)
    pieces = F.split(tail, rf"(?i)(?=<{t}[\s/>])|(?=</{t}\s*>)")
    opens = rf"(?i)^<{t}[\s/>].*"
    closes = rf"(?is)^</{t}\s*>.*"
    # Running state: depth of open elements, whether the end tag was reached, text so far.
    init = F.struct(F.lit(1).alias("depth"), F.lit(False).alias("done"), F.lit("").alias("text"))

    def step(acc, p):
        closing = p.rlike(closes)
        depth = F.when(closing, acc["depth"] - 1).when(p.rlike(opens), acc["depth"] + 1).otherwise(acc["depth"])
        ends_here = closing & (depth == 0)
        return F.when(acc["done"], acc).otherwise(
            F.struct(
                depth.alias("depth"),
                ends_here.alias("done"),
                F.when(ends_here, acc["text"]).otherwise(F.concat(acc["text"], p)).alias("text"),
            )
        )

    inner = F.aggregate(pieces, init, step)["text"]
    text = F.regexp_replace(inner, r"""(?s)</?[A-Za-z](?:"[^"]*"|'[^']*'|[^>"'])*>|<![^>]*>|<\?[^>]*>""", "")
    return F.when(found, _unescape_udf()(text))
