"""Choosing training texts that look like a target, by importance resampling.

Two generative models of hashed words and word pairs are counted, one over
texts of the wanted kind and one over everything.  A text's weight is the ratio
of its probabilities under both.  Adding Gumbel noise to the logarithms of the
weights and keeping the largest sums draws texts without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm import text as tx

# Hash buckets of words and pairs.
BUCKETS = 1 << 14
# Texts that the model of the wanted kind is counted on, at most.
SAMPLE = 5000
# Cells of one histogram in the search for the last chosen sum, and rows that are ranked exactly at its end.
CELLS, LAST_ROWS = 4096, 5000


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and every pair of neighbouring words, and the row of each."""
    words, rows = tx.word_hashes(data, offsets, tx.LOWER)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    paired = row[1:] == row[:-1]
    pairs = tx.mix(words[:-1] * np.uint64(3) + words[1:])[paired]
    buckets = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return buckets.astype(np.int64), np.concatenate([row, row[1:][paired]])


def bucket_counts(texts: DataFrame, text_col: str = "text", wanted_col: str = "wanted") -> tuple[np.ndarray, np.ndarray]:
    """Counts of each bucket over all texts and over the wanted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            data, offsets = tx.flat(batch.column(0))
            wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
                buckets, row = _buckets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[wanted[i + row]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "n", "m"])

    rows = texts.select(F.col(text_col).cast("string"), F.coalesce(wanted_col, F.lit(False)))
    found = rows.mapInArrow(count, "bucket long, n long, m long").groupBy("bucket").agg(F.sum("n"), F.sum("m")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, n, m in found:
        counts[:, bucket] = n, m
    return counts[0], counts[1]


def _least_chosen(scored: DataFrame, size: int) -> tuple[float, int]:
    """The ``size``-th largest ``key``: narrowed by histograms, so no task sorts all rows.

    Returns a bound and how many of the rows at or below it are still to be chosen, in order of key and id.
    """
    low, high = scored.agg(F.min("key"), F.max("key")).first()
    left = size
    while True:
        width = (high - low) / CELLS
        inside = scored.where(F.col("key").between(low, high))
        if width <= 0 or low + width <= low:
            return high, left
        cell = F.least(F.floor((F.col("key") - low) / width), F.lit(CELLS - 1))
        cells = sorted(inside.groupBy(cell.alias("cell")).agg(F.max("key"), F.min("key"), F.count(F.lit(1))).collect(), reverse=True)
        for _, most, least, count in cells:
            if count >= left:
                low, high = least, most
                break
            left -= count
        if count <= LAST_ROWS:
            return high, left


def resample(
    docs: DataFrame, wanted: DataFrame, share: float = 0.85, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """Importance weights, and a sample of ``share`` of the texts drawn by them.

    ``wanted`` holds the ids of texts of the target kind.  Returns one row per
    input row: the id column, ``log_weight`` (the logarithm of the ratio of the
    text's probabilities) and ``chosen``.  The wanted kind is counted on at most
    ``SAMPLE`` of these texts, the same ones in every run, so their ids fit into
    every task and no text is shuffled; everything else covers all rows.  Null
    and empty texts have a ratio of 1 and are drawn like others.  The noise depends on id, text and ``seed`` alone, so a repeated
    run draws the same texts.  Other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = wanted.select(F.col(wanted.columns[0]).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    everything, target = bucket_counts(rows.join(F.broadcast(known.withColumn("wanted", F.lit(True))), "id", "left"))
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((everything + 1) / (everything.sum() + BUCKETS))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            sums = np.zeros(len(batch))
            for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
                buckets, row = _buckets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                sums[i:j] = np.bincount(row, ratio[buckets], j - i)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sums)], ["id", "noise", "log_weight"])

    uniform = (F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.withColumn("noise", -F.log(-F.log(uniform))).mapInArrow(weigh, f"id {kind}, noise double, log_weight double")
    scored = weighed.withColumn("key", F.col("log_weight") + F.col("noise")).checkpoint()
    size = round(share * scored.count())
    if not size:
        return scored.select(F.col("id").alias(id_col), "log_weight", F.lit(False).alias("chosen"))
    bound, left = _least_chosen(scored, size)
    last = scored.where(F.col("key") <= bound).orderBy(F.desc("key"), "id").limit(left).agg(F.min("key")).first()[0]
    return scored.select(F.col("id").alias(id_col), "log_weight", (F.col("key") >= last).alias("chosen"))
