"""Near copies of documents: sketches find candidates, full word sets confirm them.

A document is the set of its distinct runs of a few words (``WORDS``, unless told otherwise).  A SetSketch
register keeps the largest value of ``1 - log_b(h)`` over the set, where h is
an exponential hash: a truncated minimum on an exponential scale, which merges
by maximum and agrees between two sets about as often as they overlap.
Documents that agree on all registers of a band are candidates.  Candidates are
brought together in blocks, screened by the joint likelihood of their
registers, and confirmed on the full sets.

A large group of candidates is dealt into blocks twice, at random, which joins
nearly all true copies at a cost that grows with the group.  Only bands whose
documents are still apart after that are compared across all blocks, and there
the largest part of a group is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm import text as tx
from carteira.llm.graph import components

WORDS = 4
# Percentage of the union that two linked sets share at least.
SHARE = 80

# 40 bands of 6 registers: a pair that shares 80 % misses all bands in 1 of 150,000 cases.
BANDS, BAND_SIZE = 40, 6
REGISTERS = BANDS * BAND_SIZE
BASE = 1.02
# Pairs whose likelihood peaks below this overlap aren't compared in full (over five deviations from 0.8).
SCREEN = 0.66

# Documents and bytes of text in one block of candidates.
BLOCK_ROWS, BLOCK_BYTES = 1000, 8 << 20

_rng = np.random.Generator(np.random.PCG64(7))
_SEEDS = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _rng.integers(1, 2**62, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each row's distinct runs of ``size`` words, and their n + 1 offsets.

    A row of fewer words has its whole sequence as one run.
    """
    places = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, size + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words, rows = tx.word_hashes(data, offsets, tx.LOWER)
    counts = np.diff(rows)
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        runs[: max(len(words) - k, 0)] += words[k:] * places[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        own = words[rows[i] : rows[i + 1]]
        runs[rows[i]] = (own * places[: len(own)]).sum(dtype=np.uint64) + places[size] * np.uint64(len(own))
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at, ends = tx.gather(rows[:-1], sizes)
    runs = tx.mix(runs[at])
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        runs[a:b].sort()
    new = np.append(True, runs[1:] != runs[:-1])[: len(runs)]
    new[ends[:-1][sizes > 0]] = True
    return runs[new], np.append(0, np.cumsum(new))[ends]


def registers(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The SetSketch of each row's set; rows must not be empty."""
    out = np.empty((len(ends) - 1, REGISTERS), dtype=np.uint16)
    for k in range(REGISTERS):
        least = np.minimum.reduceat((runs ^ _SEEDS[k]) * _FACTORS[k], ends[:-1])
        h = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16))
        out[:, k] = np.clip(np.floor(1 - np.log(h) / np.log(BASE)) + 1000, 0, 65535)
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each sketch."""
    sketches = sketches.reshape(-1, BANDS, BAND_SIZE)
    keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(sketches), 1), np.uint64)
    for k in range(BAND_SIZE):
        keys = tx.mix(keys * np.uint64(65536) + sketches[:, :, k])
    return keys


def _chance(x: np.ndarray) -> np.ndarray:
    """How likely a register is larger in one set, given that set's own part of the union."""
    return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)


def likely_near(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the joint likelihood of the registers still rises with the overlap at ``SCREEN``."""
    more, less = (sketch > others).sum(axis=1), (sketch < others).sum(axis=1)
    u = size / (size + sizes)
    likelihoods = []
    for overlap in (SCREEN, SCREEN + 0.01):
        a, b = _chance(u - (1 - u) * overlap), _chance((1 - u) - u * overlap)
        likelihoods.append(more * np.log(a) + less * np.log(b) + (REGISTERS - more - less) * np.log(np.clip(1 - a - b, 1e-9, 1)))
    return likelihoods[1] > likelihoods[0]


def _sketched(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """For each document: id, code and bytes of its text, set size, a 128-bit name of the set, and its bands."""
    for batch in batches:
        data, offsets = tx.flat(batch.column(2))
        for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
            runs, ends = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], words)
            sizes = np.diff(ends)
            full = sizes > 0
            names = np.zeros((j - i, 2), dtype=np.uint64)
            bands = np.zeros((j - i, BANDS), dtype=np.uint64)
            if full.any():
                starts = ends[:-1][full]
                names[full, 0] = np.add.reduceat(tx.mix(runs), starts)
                names[full, 1] = np.bitwise_xor.reduceat(tx.mix(runs + np.uint64(1)), starts)
                bands[full] = band_keys(registers(runs, np.append(starts, len(runs))))
            nodes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), j - i, [None, pa.py_buffer(names.tobytes())])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (j - i + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), pa.array(np.diff(offsets[i : j + 1])), pa.array(sizes),
                 nodes.cast(pa.binary()), lists],
                ["id", "code", "size", "n_shingles", "node", "bands"],
            )


def _links(table: pa.Table, words: int) -> pa.Table:
    """Confirmed links that join a block's documents, where ``part`` says which are joined already.

    Only documents that share a band are compared, at the first band they
    share, and only while nothing else has joined them.
    """
    # In the order of names, so that most links lead to the least node of a group.
    table = table.sort_by("node").combine_chunks()
    nodes = table["node"].to_pylist()
    group = table["part"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    links: list[tuple[bytes, bytes]] = []
    if (group != group[0]).any():
        data, offsets = tx.flat(table["text"])
        runs, ends = shingle_sets(data, offsets, words)
        sizes, sketches = np.diff(ends), registers(runs, ends)
        bands = band_keys(sketches)
        _, runs = np.unique(runs, return_inverse=True)
        mark = np.zeros(len(runs) + 1, dtype=bool)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            """Those of ``rest`` whose sets overlap enough with that of ``i``."""
            least, most = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
            rest = rest[100 * least >= SHARE * most]
            if len(rest):
                rest = rest[likely_near(sketches[i], sizes[i], sketches[rest], sizes[rest])]
            if not len(rest):
                return rest
            own = runs[ends[i] : ends[i + 1]]
            mark[own] = True
            at, bounds = tx.gather(ends[rest], sizes[rest])
            common = np.add.reduceat(mark[runs[at]], bounds[:-1], dtype=np.int64)
            mark[own] = False
            return rest[100 * common >= SHARE * (sizes[i] + sizes[rest] - common)]

        for band in range(BANDS):
            order = np.argsort(bands[:, band], kind="stable")
            keys = bands[order, band]
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                bucket = order[a:b]
                while len(bucket) > 1 and (group[bucket] != group[bucket[0]]).any():
                    i, bucket = bucket[0], bucket[1:]
                    rest = bucket[group[bucket] != group[i]]
                    rest = rest[~(bands[rest, :band] == bands[i, :band]).any(axis=1)]
                    for j in near(i, rest).tolist():
                        if group[j] != group[i]:
                            group[group == group[j]] = group[i]
                            links.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _blocks(count: str, size: str) -> Column:
    """Blocks that so many candidates with so many bytes of text take."""
    return F.ceil(F.greatest(F.col(count) / BLOCK_ROWS, F.col(size) / BLOCK_BYTES, F.lit(1)))


def _dealt_at_random(candidates: DataFrame) -> DataFrame:
    """Candidates (``node``, ``root``, ``blocks``) with the block they are compared in, two for those of large groups."""
    deals = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = candidates.withColumn("deal", deals).withColumn("part", F.col("node"))
    own = F.pmod(F.xxhash64("node", "deal"), "blocks")
    return dealt.withColumn("place", F.struct("root", F.col("deal").cast("long").alias("i"), own.alias("j")))


def _with_bands(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """A row for each band of each candidate: ``node``, ``part`` and ``band``.

    A document meets its list of bands once, and the list is unfolded after that.
    """
    listed = candidates.select("node", "part").join(sets.select("node", "bands"), "node")
    return listed.select("node", "part", F.explode("bands").alias("band"))


def _dealt_in_pairs(apart: DataFrame) -> DataFrame:
    """Candidates (``node``, ``root``, ``part``) with all pairs of blocks that may link two parts of a group.

    A group's largest part has blocks of its own, which meet only those of the
    other parts.
    """
    parts = apart.groupBy("root", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    groups = parts.groupBy("root").agg(
        F.max(F.struct("n", "size", "part")).alias("main"), F.sum("n").alias("all_n"), F.sum("size").alias("all_size")
    )
    groups = groups.select(
        "root", F.col("main.part").alias("main"), F.col("main.n").alias("n"), F.col("main.size").alias("main_size"),
        (F.col("all_n") - F.col("main.n")).alias("other_n"), (F.col("all_size") - F.col("main.size")).alias("other_size"),
    ).select("root", "main", _blocks("other_n", "other_size").alias("others"), _blocks("n", "main_size").alias("mains"))
    dealt = apart.join(groups, "root").withColumn("is_main", F.col("part") == F.col("main"))
    code = F.xxhash64("node")
    own = F.when(F.col("is_main"), F.col("others") + F.pmod(code, "mains")).otherwise(F.pmod(code, "others"))
    last = F.when(F.col("is_main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.withColumn("place", F.struct("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked when their sets of runs of ``words`` words share at
    least ``SHARE`` percent of their union; groups are the connected components.  Returns one row per
    input row: the id column, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (whether the document has that id).  Null and
    blank texts have an empty set and are linked with nothing.  Repeated rows
    belong to one group.  Other columns are dropped.

    Documents with equal sets are one node throughout, so many copies cost one
    comparison.  Texts are compared in blocks of bounded size, whatever the size
    of a group.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("code"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    sketched = rows.mapInArrow(
        lambda batches: tx.returned(_sketched(batches, words)),
        f"id {kind}, code long, size long, n_shingles long, node binary, bands array<long>",
    ).checkpoint()

    # One document stands for all that have its set.
    sets = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min(F.struct("id", "code", "size")).alias("doc"), F.first("bands").alias("bands")
    )
    bands = sets.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = components(bands.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    candidates = near.select("node", "root").union(near.select(F.col("root").alias("node"), "root").distinct())
    candidates = candidates.join(sets.select("node", "doc"), "node").select("node", "root", "doc.*")
    groups = candidates.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    candidates = candidates.join(groups.select("root", _blocks("n", "bytes").alias("blocks")), "root").checkpoint()

    def linked(dealt: DataFrame) -> DataFrame:
        """Links among the texts of each ``place``."""
        texts = rows.withColumnsRenamed({"id": "own_id", "code": "own_code"})
        same = (F.col("own_code") == F.col("code")) & F.col("own_id").eqNullSafe(F.col("id"))
        blocks = texts.join(dealt, same).select("place", "node", "part", "text").groupBy("place")
        return blocks.applyInArrow(lambda table: _links(table, words), "a binary, b binary")

    groups = components(linked(_dealt_at_random(candidates)))
    large = candidates.where("blocks > 1")
    if not large.isEmpty():
        # Bands whose documents are still in several parts.
        large = large.join(groups.select("node", F.col("root").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
        held = _with_bands(large, sets)
        mixed = held.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
        apart = large.join(held.join(mixed, "band", "left_semi"), "node", "left_semi").checkpoint()
        known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
        groups = components(known.union(linked(_dealt_in_pairs(apart))))

    # Back to documents: the smallest id of each component.
    rooted = sets.select("node", "least_id").join(groups, "node", "left").select(
        "node", "least_id", F.coalesce("root", "node").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id")
    found = sketched.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
