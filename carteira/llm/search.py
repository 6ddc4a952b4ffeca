"""Ranked lexical search over a whole corpus.

Documents are indexed in shards of bounded size, each with a posting list for
every term.  A query is answered shard by shard: its short lists are added up
into accumulators, term at a time; these then count as one more list with a known
largest score, beside the long lists, and documents are visited in order over all
of them.  Lists whose largest scores together can't lift a document into the
result are not walked but only looked up for documents that others bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm import text as tx

# Letters, digits and all characters beyond ASCII make terms.
TERMS = tx.LETTERS.copy()
TERMS[48:58] = tx.LOWER[48:58]

# Text of one shard, and its documents at most.
SHARD_BYTES, SHARD_ROWS = 4 << 20, 1 << 14
# A list is short if it holds less than this share of the shard's documents.
SHORT = 1 / 32
# Documents that are visited together.
STRETCH = 2048
# Queries that are answered in one pass over the index.
QUERIES = 500
# Stands in the place of a term in the row that describes a shard's documents.
DOCUMENTS = 0


def _small(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of all terms of all documents.

    One row for each shard describes its documents in ascending order of ids;
    one row for each term and shard lists the documents that hold it and how
    often.  Nothing is shuffled: a task indexes what it reads.  Documents without
    a term aren't indexed; repeated rows are documents of their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    kind = rows.schema["id"].dataType.simpleString()

    def shard(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        terms, ends = tx.word_hashes(data, offsets, TERMS)
        sizes = np.diff(ends)
        order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
        order = order[sizes[order] > 0]
        number = np.zeros(len(sizes), np.int64)
        number[order] = np.arange(len(order))
        names, term = np.unique(terms, return_inverse=True)
        pairs, often = np.unique(term * max(len(order), 1) + np.repeat(number, sizes), return_counts=True)
        term, document = pairs // max(len(order), 1), pairs % max(len(order), 1)
        cuts = np.searchsorted(term, np.arange(len(names) + 1))
        lists = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        some = len(order) > 0
        held = pa.array([ids.take(pa.array(order)).to_pylist()] * some + [None] * len(names), pa.list_(ids.type))
        return pa.RecordBatch.from_arrays([
            pa.array(np.append(np.full(int(some), DOCUMENTS), names.view(np.int64))),
            pa.array(np.append([len(order)] * some, np.diff(cuts)).astype(np.int64)),
            pa.array(np.append([len(terms)] * some, np.zeros(len(names))).astype(np.int64)),
            pa.array([b""] * some + [_small(document[a:b]) for a, b in lists], pa.binary()),
            pa.array([_small(sizes[order])] * some + [_small(often[a:b]) for a, b in lists], pa.binary()),
            held,
        ], ["term", "n_docs", "n_terms", "places", "counts", "ids"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            for i, j in tx.spans(offsets, SHARD_BYTES):
                for a in range(i, j, SHARD_ROWS):
                    b = min(a + SHARD_ROWS, j)
                    yield shard(batch.column(0).slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])

    # The checkpoint keeps a shard's rows together and in order.
    return rows.mapInArrow(index, f"term long, n_docs long, n_terms long, places binary, counts binary, ids array<{kind}>").checkpoint()


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item`` and ``terms``: the distinct terms of each query."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            terms, ends = tx.word_hashes(data, offsets, TERMS)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["item", "terms"])

    rows = queries.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(read, f"item {rows.schema['item'].dataType.simpleString()}, terms array<long>")
    return found.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def answer(lists: list[tuple[np.ndarray, np.ndarray]], count: int, best: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``count`` documents for one query, from (documents, scores) of each term.

    ``best`` holds the best scores of earlier shards; documents that can't reach
    them are left out.  Returns documents, their scores and the new best scores.
    """
    floor = 1
    short = [x for x in lists if len(x[0]) < SHORT * count]
    iterators = [x for x in lists if len(x[0]) >= SHORT * count]
    if short:
        # Sums stay far below 2**53, so doubles hold them exactly.
        sums = np.bincount(np.concatenate([d for d, _ in short]), np.concatenate([s for _, s in short]), count).astype(np.int64)
        gathered = np.flatnonzero(sums)
        iterators.append((gathered, sums[gathered]))
        if len(gathered) >= k:  # so many documents score as much at least
            floor = int(np.partition(sums[gathered], -k)[-k])
    iterators.sort(key=lambda x: x[1].max())
    reach = np.cumsum([x[1].max() for x in iterators])  # what the first lists can add up to
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for low in range(0, count, STRETCH):
        least = max(floor, best[0]) if len(best) == k else floor
        walked = int(np.searchsorted(reach, least))  # lists before this one can't bring in a document by themselves
        if walked == len(iterators):
            break
        total = np.zeros(min(STRETCH, count - low), np.int64)
        for documents, scores in iterators[walked:]:
            a, b = np.searchsorted(documents, (low, low + STRETCH))
            total[documents[a:b] - low] += scores[a:b]
        left = np.flatnonzero(total)
        for (documents, scores), most in zip(iterators[:walked][::-1], reach[:walked][::-1]):
            left = left[total[left] + most >= least]
            at = np.minimum(np.searchsorted(documents, left + low), len(documents) - 1)
            total[left] += np.where(documents[at] == left + low, scores[at], 0)
        left = left[total[left] >= least]
        if len(left):
            found.append((left + low, total[left]))
            best = np.sort(np.append(best, total[left]))[-k:]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), best
    documents, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((documents, -scores))[:k]
    order = order[scores[order] >= best[0]] if len(best) == k else order
    return documents[order], scores[order], best


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each query.

    A document scores, for each distinct term of the query that it holds, the
    term's rarity times a share that grows with the term's occurrences and
    shrinks with the document's length.  Returns the query's id, ``rank`` (from
    1), ``doc_id`` and ``score``.  Only scores above 0 count; equal ones are
    ranked by ascending id.  Rows with one query id are one query.  A query
    without known terms has no rows.

    ``QUERIES`` queries at a time are sent to all tasks, and only posting lists
    of their terms leave the index.
    """
    n, length = index.where(F.col("term") == DOCUMENTS).agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    spark = index.sparkSession
    terms = _query_terms(queries, id_col, text_col).where("size(terms) > 0")
    kind, id_kind = terms.schema["item"].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    hits = spark.createDataFrame([], f"item {kind}, doc_id {id_kind}, score long")
    waiting = terms.toLocalIterator()
    while block := list(islice(waiting, QUERIES)):
        wanted = spark.createDataFrame([(t,) for t in {t for q in block for t in q["terms"]} | {DOCUMENTS}], "term long")
        lists = index.join(F.broadcast(wanted), "term", "left_semi")
        rarity = {r["term"]: int(np.floor(1000 * np.log((2 * n + 2) / (2 * r["df"] + 1)))) for r in
                  lists.where(F.col("term") != DOCUMENTS).groupBy("term").agg(F.sum("n_docs").alias("df")).toLocalIterator()}
        shared = spark.sparkContext.broadcast(([(q["item"], q["terms"]) for q in block], rarity))

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, weights = shared.value
            best = [np.zeros(0, np.int64) for _ in asked]
            ids, postings = None, {}

            def finish() -> Iterator[pa.RecordBatch]:
                for q, (_, own) in enumerate(asked):
                    held = [postings[t] for t in own if t in postings]
                    if held:
                        documents, scores, best[q] = answer(held, len(ids), best[q], k)
                        if len(documents):
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(documents), q)), ids.take(pa.array(documents)), pa.array(scores)], ["query", "doc_id", "score"])

            for batch in batches:
                names, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for row, (term, size) in enumerate(zip(names, sizes)):
                    counts = _numbers(batch.column(3)[row].as_py(), size)
                    if term == DOCUMENTS:
                        if ids is not None:
                            yield from finish()
                        ids, postings = batch.column(4)[row].values, {}
                        # The longer a document is beside the mean, the less each occurrence counts.
                        damping = 20 * (50 + 50 * counts * n // length)
                    elif weights[term] > 0:
                        places = _numbers(batch.column(2)[row].as_py(), size)
                        postings[term] = places, weights[term] * (1_000_000_000 * counts // (1000 * counts + damping[places]))
            if ids is not None:
                yield from finish()

        found = lists.select("term", "n_docs", "places", "counts", "ids").mapInArrow(rank, f"query long, doc_id {id_kind}, score long")
        names = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(block)], f"query long, item {kind}")
        hits = hits.union(found.join(F.broadcast(names), "query").select("item", "doc_id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item").alias(id_col), "rank", "doc_id", "score")
