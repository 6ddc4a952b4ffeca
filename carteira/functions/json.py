"""JSON payload parsing with Spark's Variant type.

A payload is parsed once into a Variant; every later lookup (status, results,
record fields, key names) reads the binary Variant instead of re-parsing text.
The text is wrapped in ``[...]`` before parsing so that trailing garbage after
the first value (which the parser would otherwise ignore) makes it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.schemas import RAW_VALUE_COLUMNS


REPEATED_NAMES_KEY = "spark.sql.variant.allowDuplicateKeys"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text) -> Column:
    """Variant array holding the parsed document, NULL when the text is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))


def allow_repeated_names(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` parse objects that repeat a name (the last one counts).

    Such objects are valid JSON, but the parser refuses them unless the session
    says otherwise, whichever way the session was made.  Returns ``df``.
    """
    df.sparkSession.conf.set(REPEATED_NAMES_KEY, "true")
    return df


def is_json(doc: Column) -> Column:
    """The wrapped document holds exactly one JSON value."""
    return doc.isNotNull() & (F.array_size(F.try_variant_get(doc, "$", "array<variant>")) == 1)


def is_json_object(text, doc: Column) -> Column:
    """The text is one valid JSON object (RFC 8259)."""
    return is_json(doc) & _col(text).rlike(r"^[ \t\r\n]*\{")


def get(doc: Column, path: str, type_: str) -> Column:
    """Value at ``path`` inside the document's single value, NULL when absent or of another type."""
    return F.try_variant_get(doc, "$[0]" + path, type_)


# Payload records: the seven raw fields as text, matched by exact key spelling.
RECORD_TYPE = "array<struct<{}>>".format(",".join(f"{c}:string" for c in RAW_VALUE_COLUMNS))
