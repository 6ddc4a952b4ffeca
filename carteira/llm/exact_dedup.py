"""Exact copies of texts, found by sorting the texts themselves.

Normalised texts are range-partitioned between sampled splitters and sorted,
which puts equal texts next to each other; neighbours are compared in full and
the smallest id of each run of equals is kept.  Every text is sorted in
``SLICES`` slices of its ids, so that a text with very many copies is shared
out over many tasks; the few slice heads of a text are then brought together
by the text's digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Slices of one text's copies; also the most rows that meet for one text in the second step.
SLICES = 256

# White space that isn't a single blank already.
_LONG_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _LONG_SPACE, " ")


# What texts are sorted by first, then in full: it keeps the splitters that Spark samples small.
LEADING = 48


def _runs() -> WindowSpec:
    """One slice of equal texts each; ranges of the first three columns keep it together."""
    return Window.partitionBy("head", "code", "slice", "content")


def _sorted_slices(rows: DataFrame) -> DataFrame:
    """Rows with ``id`` and ``content`` sorted by content and slice, numbered within each run of equals."""
    rows = rows.withColumns({
        "head": F.substring("content", 1, LEADING),
        "code": F.xxhash64("content"),
        "slice": F.pmod(F.xxhash64("id"), F.lit(SLICES)),
    })
    return (
        rows.repartitionByRange("head", "code", "slice")
        .withColumn("place", F.row_number().over(_runs().orderBy(F.col("id").asc_nulls_last())))
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: the id column, ``keep_id`` (the smallest id
    of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  Null and blank texts are texts like any other.  Of rows
    that repeat the smallest id, one is kept.  A null id is kept only if its
    group has no other.  Other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
    marked = (
        _sorted_slices(rows)
        .withColumn("copies", F.count(F.lit(1)).over(_runs()))
        .select("id", "slice", "place", "copies", F.unhex(F.sha2("content", 256)).alias("digest"))
        .checkpoint()
    )
    text = Window.partitionBy("digest")
    heads = marked.where("place = 1").select(
        "digest", "slice", F.min("id").over(text).alias("keep_id"), F.sum("copies").over(text).alias("group_size")
    )
    kept = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return marked.join(heads, ["digest", "slice"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("id"),
        normalised(docs[text_col]).alias("content"),
    )
    heads = _sorted_slices(rows).where("place = 1").select("row", "id", F.unhex(F.sha2("content", 256)).alias("digest"))
    text = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return heads.withColumn("place", F.row_number().over(text)).where("place = 1").select("row.*")
