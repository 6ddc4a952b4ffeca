"""Repeated passages of lines, removed across the whole corpus.

Every three consecutive lines are hashed as one window.  A window that occurs
again, in the same text or any other, keeps the lines of its first occurrence;
the lines that only later occurrences cover are merged and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.quality_rules import INK, bind

# Lines in a window.
WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _inked(lines: Column) -> Column:
    """Positions of the lines that hold a word; blank lines belong to no window."""
    return F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(INK), i)), lambda i: i.isNotNull())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the lines of windows that occurred before.

    Returns one row per input row: the id column, ``n_lines``, ``n_removed``
    and ``text``.  The first occurrence is the one with the smallest id (a null
    id comes first), then the smallest place; its lines stay even where a later
    one overlaps them, so four equal lines leave three.  Texts under three lines with words stay as they are,
    and a null text stays null.  Rows that repeat both id and text are one
    document read twice and keep the same lines.  Other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "code", F.xxhash64("text", F.col("id").isNull())
    )
    digests = bind(F.filter(_lines(F.col("text")), lambda x: x.rlike(INK)), lambda lines: F.transform(
        F.slice(lines, F.lit(1), F.greatest(F.size(lines) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.unhex(F.md5(F.concat_ws("\n", x, *[F.get(lines, i + k) for k in range(1, WINDOW)]))),
    ))
    windows = rows.select("id", "code", F.posexplode(digests).alias("place", "digest"))

    here = F.struct("id", "code", "place")
    first = windows.groupBy("digest").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = windows.join(first, "digest").withColumn("later", here > F.col("first"))
    places = repeated.groupBy("id", "code").agg(
        F.collect_set(F.when(F.col("later"), F.col("place"))).alias("places"), F.collect_set(F.when(~F.col("later"), F.col("place"))).alias("kept")
    ).where("size(places) > 0").withColumnsRenamed({"id": "of_id", "code": "of_code"})

    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("code") == F.col("of_code"))
    joined = rows.join(places, same, "left").select("id", "text", "places", "kept", _lines(F.col("text")).alias("lines"))

    def lines_of(inked: Column, windows: str) -> Column:
        return F.array_distinct(F.flatten(F.transform(windows, lambda p: F.slice(inked, p + 1, WINDOW))))

    covered = bind(_inked(F.col("lines")), lambda inked: F.array_except(lines_of(inked, "places"), lines_of(inked, "kept")))
    marked = joined.withColumn("covered", F.when(F.col("places").isNotNull(), covered))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    return marked.select(
        F.col("id").alias(id_col),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("covered").isNull(), F.col("text"))
        .otherwise(bind(F.col("lines"), lambda lines: F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")))
        .alias("text"),
    )
