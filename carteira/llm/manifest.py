"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every document.

Documents of one language are the leaves of a binary tree in the order of their
ids; the roots of these trees are the leaves of one more.  A tree is cut into
aligned subtrees of a fixed height, and the roots of those are cut again, so
each task hashes one block and a proof passes few of them.  A block is stored in
van Emde Boas layout: it is split at half its height, and the upper part and
each lower one are stored the same way, one after another, so the nodes of a
path lie close together whatever the size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Levels that one block spans, and so 4,096 leaves.
HEIGHT = 12

STEP = StructType([StructField("left", StringType()), StructField("right", StringType())])
BLOCK = "tree string, place long, total long, digest string, nodes binary"


def digest_of(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@lru_cache
def layout(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level of a complete binary tree are stored, root first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    upper, lower = layout(top), layout(levels - top)
    begins = 2**top - 1 + np.arange(2**top) * (2 ** (levels - top) - 1)
    return upper + [(begins[:, None] + places).ravel() for places in lower]


def _levels(count: int, total: int, height: int) -> int:
    """Levels of a block with so many leaves: a tree that fits into one block ends at its root."""
    return (height if total > 1 << height else (count - 1).bit_length()) + 1


def _build(table: pa.Table, height: int) -> pa.Table:
    """One block from its leaves: its digest and its nodes."""
    table = table.sort_by("place")
    total, place = table["total"][0].as_py(), table["place"][0].as_py()
    row = [d.encode() for d in table["digest"].to_pylist()]
    levels = layout(_levels(len(row), total, height))
    nodes = np.zeros((2 ** len(levels) - 1, 32), np.uint8)
    for depth in range(len(levels) - 1, -1, -1):
        nodes[levels[depth][: len(row)]] = np.frombuffer(bytes.fromhex(b"".join(row).decode()), np.uint8).reshape(-1, 32)
        if depth:
            row = [sha256(b"".join(row[i : i + 2])).hexdigest().encode() for i in range(0, len(row), 2)]
    return pa.table({
        "tree": pa.array([table["tree"][0].as_py()], pa.string()), "place": [place >> height], "total": [-(-total >> height)],
        "digest": pa.array([row[0].decode()], pa.string()), "nodes": pa.array([nodes.tobytes()], pa.binary()),
    })


def _prove(rows: pa.Table, block: pa.Table, height: int) -> pa.Table:
    """The path of each leaf: within its block, then what the block has above it."""
    rows = rows.sort_by("place").combine_chunks()
    count = len(rows)
    levels = layout(_levels(count, rows["total"][0].as_py(), height))
    nodes = block["nodes"][0].as_py().hex()
    above = block["above"][0].as_py()
    texts = pa.array([nodes[i : i + 64] for i in range(0, len(nodes), 64)] + [""] + [s[side] for s in above for side in ("left", "right")], pa.string())
    none = len(nodes) // 64
    place, sides, size = np.arange(count), [], count
    for depth in range(len(levels) - 1, 0, -1):
        sibling = np.where((place ^ 1) < size, levels[depth][np.minimum(place ^ 1, size - 1)], none)
        sides += [np.where(place & 1, sibling, none), np.where(place & 1, none, sibling)]
        place, size = place >> 1, -(-size // 2)
    sides += [np.full(count, none + 1 + k) for k in range(2 * len(above))]
    steps = len(sides) // 2
    both = [texts.take(pa.array(np.stack(sides[k::2], axis=1).ravel() if steps else np.zeros(0, np.int64))) for k in (0, 1)]
    paths = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * steps), pa.StructArray.from_arrays(both, ["left", "right"]))
    roots = pa.array([block["roots"][0].as_py()] * count, pa.list_(pa.string()))
    return pa.table([rows["tree"], rows["place"], rows["digest"], rows["row"], paths, roots], ["tree", "place", "digest", "row", "path", "roots"])


def _climb(leaves: DataFrame, height: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Path and roots of all ``leaves`` (tree, place, total, digest, row).

    ``crown`` gets the root of every tree (tree, digest) and gives what lies
    above it (tree, ``above`` and ``roots``).
    """
    block = F.shiftright("place", height).alias("block")
    stages, nodes = [], leaves
    while True:
        grouped = nodes.select("tree", "place", "total", "digest", block).groupBy("tree", "block")
        blocks = grouped.applyInArrow(lambda table: _build(table, height), BLOCK).checkpoint()
        stages.append((nodes, blocks))
        nodes = blocks.where("total > 1").select("tree", "place", "total", "digest", F.lit(None).cast("struct<none:int>").alias("row"))
        if nodes.isEmpty():
            break
    tops = [blocks.where("total = 1").select("tree", "digest") for _, blocks in stages]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.union(more)
    ends = crown(roots).select("tree", F.lit(0).cast("long").alias("place"), F.lit(True).alias("top"), "above", "roots")

    known = ends
    for nodes, blocks in reversed(stages):
        held = blocks.select("tree", "place", (F.col("total") == 1).alias("top"), "nodes").join(known, ["tree", "place", "top"]).withColumnRenamed("place", "block")
        schema = StructType([*nodes.select("tree", "place", "digest", "row").schema.fields, StructField("path", ArrayType(STEP)), StructField("roots", ArrayType(StringType()))])
        both = nodes.select("*", block).groupBy("tree", "block").cogroup(held.groupBy("tree", "block"))
        paths = both.applyInArrow(lambda rows, own: _prove(rows, own, height), schema)
        known = paths.select("tree", "place", F.lit(False).alias("top"), F.col("path").alias("above"), "roots").union(ends)
    return paths


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place within their tree, in the given order, and the number of rows of the tree.

    Rows are dealt out by ranges, so a tree of any size is numbered in many
    tasks; only the count of each range and tree is added up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33)).checkpoint()
    counts = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    begins = counts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("begin"), F.sum("n").over(tree).alias("total"))
    place = F.col("number") - F.col("first") + F.col("begin")
    return ranged.join(begins, ["tree", "part"]).withColumn("place", place).drop("number", "part", "first", "begin")


def prove_documents(leaves: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", leaf_col: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """The proof of every document that the manifest's root covers it.

    ``leaves`` has a digest for each document (``digest_of``).  Returns all its
    columns and ``path`` (for each level up to the root the digests ``left`` and
    ``right`` of the node, empty where there is none), ``subroot`` (of the
    language) and ``root``.  A level hashes one node or two.

    Leaves ascend by id, a null id first; rows with one id ascend by their
    digest, so repeated rows are leaves of their own.  A null language is one of
    its own and comes first.  Only digests and the given columns are shuffled.
    """
    # A text that is never null and sorts like the language.
    tree = F.coalesce(F.concat(F.lit("="), F.col(lang_col).cast("string")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*[leaves[c] for c in leaves.columns]).alias("row")
    ).checkpoint()  # digests are small beside the texts, which are read once

    def languages(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest", F.struct(F.col("tree").alias("lang")).alias("row"))
        paths = _climb(_placed(named, ["lang"]).drop("lang"), height, lambda roots: roots.select(
            "tree", F.array().cast(ArrayType(STEP)).alias("above"), F.array("digest").alias("roots")
        ))
        return paths.select(F.col("row.lang").alias("tree"), F.col("path").alias("above"), F.array("digest", F.col("roots")[0]).alias("roots"))

    paths = _climb(_placed(rows, ["id", "digest"]).drop("id"), height, languages)
    return paths.select(*[F.col("row")[c].alias(c) for c in leaves.columns], "path", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
