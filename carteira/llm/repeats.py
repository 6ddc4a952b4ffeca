"""Long strings that occur more than once in a corpus, found with suffix arrays and removed.

A string of a given length is repeated if it also starts anywhere else.  Start
positions are dealt out by a key that equal strings share, in runs of
neighbouring starts.  Runs whose bytes all occur again are known to be repeated
from a count.  The rest of a key, runs that are alike but not the same, is
sorted as suffixes in two stages, and neighbours in that order that share
the whole length are repeated.

A key that very many different runs share (the edge of a passage that stands
in many documents) is dealt out again by keys of longer strings, down to single
starts, so no task ever sorts more than a bounded block.

The length is a number of bytes, or of words: then each word is replaced by a
code of fixed size, so that a number of words is a number of bytes too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from carteira.llm import suffixes
from carteira.llm import text as tx

LENGTH = 400
# Parts of the length that give keys, one step after the other; the last is the whole string.
ANCHORS = (0.32, 0.75, 0.925, 1)
# Bytes of a word's code.  Longer words than LONG_WORD stay as they are: scripts without blanks have no others.
CODE, LONG_WORD = 4, 60
# Different runs of one key that are sorted together; more are dealt out by the next step.
MOST_RUNS = 400
# Bytes that are sorted at once; runs of one key stay together.
BLOCK_BYTES = 1 << 18

RUN = "id {kind}, code long, start int, starts int, key long, digest long, again boolean"


def _binary_flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cut_runs(batches: Iterator[pa.RecordBatch], length: int, anchor: int, with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """Runs of starts in ``data`` (the fourth column), whose first byte lies at ``base`` of its text.

    Neighbouring runs overlap in almost all of their bytes, so what comes out is
    many times as large as what goes in; it is handed on for a little text at a time.
    """
    for batch in batches:
        data, offsets = _binary_flat(batch.column(3))
        for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
            piece, bounds = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            row, start, starts, key, digest, again = suffixes.runs(piece, bounds, length, anchor)
            owner = pa.array(row + i)
            base = batch.column(2).to_numpy()[row + i]
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array((base + start).astype(np.int32)),
                       pa.array(starts.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(again)]
            names = ["id", "code", "start", "starts", "key", "digest", "again"]
            if with_bytes:
                at, ends = tx.gather(bounds[row] + start, starts + length - 1)
                columns.append(pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(piece[at])]
                ).cast(pa.binary()))
                names.append("data")
            yield pa.RecordBatch.from_arrays(columns, names)


def _key_runs(rows: DataFrame, length: int, anchor: int, kind: str, with_bytes: bool) -> DataFrame:
    """``_cut_runs`` of all rows."""
    schema = RUN.format(kind=kind) + (", data binary" if with_bytes else "")
    return rows.select("id", "code", "base", "data").mapInArrow(
        lambda batches: tx.returned(_cut_runs(batches, length, anchor, with_bytes)), schema
    )


def _sort_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts of runs that arrive sorted by key, as spans of neighbouring starts."""

    def repeated(table: pa.Table) -> Iterator[pa.RecordBatch]:
        batch = table.combine_chunks().to_batches()[0]
        data, offsets = _binary_flat(batch.column("data"))
        starts = batch.column("starts").to_numpy().astype(np.int64)
        at, ends = tx.gather(offsets[:-1], starts)
        is_start = np.zeros(len(data), dtype=bool)
        is_start[at] = True
        order = suffixes.two_stage_sort(data, length)
        order = order[is_start[order]]
        same = suffixes.common_prefixes(data, order, length) >= length
        found = np.zeros(len(data) + 1, dtype=bool)
        found[order[:-1][same]] = found[order[1:][same]] = True
        # Neighbouring repeated starts of one run.
        hit = found[at]
        edge = np.append(True, ~hit[:-1]) | np.isin(np.arange(len(hit)), ends[:-1])
        first = np.flatnonzero(hit & edge)
        stops = np.append(np.flatnonzero(edge | ~hit), len(hit))
        size = stops[np.searchsorted(stops, first, side="right")] - first
        row = np.searchsorted(ends, first, side="right") - 1
        place = batch.column("start").to_numpy()[row] + first - ends[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("code").take(pa.array(row)),
             pa.array(place.astype(np.int32)), pa.array(size.astype(np.int32))],
            ["id", "code", "start", "starts"],
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while len(batch):
            keys = batch.column("key").to_numpy()
            sizes = np.cumsum(batch.column("starts").to_numpy().astype(np.int64) + length - 1)
            # The first change of key after the block is full.
            last = held[-1].column("key")[-1].as_py() if held else keys[0]
            turns = np.flatnonzero(np.append(last, keys[:-1]) != keys)
            turns = turns[size + np.append(0, sizes)[turns] >= BLOCK_BYTES]
            if not len(turns):
                held.append(batch)
                size += int(sizes[-1])
                break
            if turns[0]:
                held.append(batch.slice(0, turns[0]))
            yield from repeated(pa.Table.from_batches(held))
            held, size, batch = [], 0, batch.slice(turns[0])
    if held:
        yield from repeated(pa.Table.from_batches(held))


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of start positions whose strings of ``length`` bytes also start elsewhere.

    ``texts`` has ``id``, ``code`` (a hash of the text, which tells apart rows
    with one id) and ``data`` (the text's bytes).  Returns ``id``, ``code``,
    ``start`` and ``starts``.
    """
    kind = texts.schema["id"].dataType.simpleString()
    found = []
    rows = texts.withColumn("base", F.lit(0))
    for step, part in enumerate(ANCHORS):
        runs = _key_runs(rows, length, round(part * length), kind, with_bytes=0 < step < len(ANCHORS) - 1)
        runs = runs.checkpoint()  # small beside the texts, and read three times
        if part == 1:
            # The key is the whole string's, so all starts that share it are equal, also within one run.
            shared = runs.groupBy("key").agg(F.sum("starts").alias("total")).where("total > 1").select("key")
            found.append(runs.join(shared, "key", "left_semi").select("id", "code", "start", "starts"))
            break
        extra = ["data"] if step else []
        place = F.struct("id", "code", "start", "starts", *extra)
        distinct = runs.groupBy("key", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"), F.max("again").alias("again")
        )
        copied = distinct.where("copies > 1").select("key", "digest")
        found.append(runs.join(copied, ["key", "digest"], "left_semi").select("id", "code", "start", "starts"))
        variants = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("variants"), F.max("again").alias("again"))
        variants = variants.where("variants > 1 or again").drop("again")
        alike = distinct.join(variants, "key").select("key", "variants", "place.*")
        if not step:
            wanted = alike.groupBy("id", "code").agg(F.collect_list(F.struct("key", "variants", "start", "starts")).alias("runs"))
            same = texts["id"].eqNullSafe(wanted["id"]) & (texts["code"] == wanted["code"])
            alike = (
                texts.join(wanted, same).select(texts["id"], texts["code"], "data", F.explode("runs").alias("run"))
                .select("id", "code", "run.*", F.expr(f"substring(data, run.start + 1, run.starts + {length - 1})").alias("data"))
            ).dropDuplicates(["id", "code", "start"])
        alike = alike.checkpoint()
        few = alike.where(F.col("variants") <= MOST_RUNS).select("id", "code", "start", "starts", "key", "data")
        ordered = few.repartition("key").sortWithinPartitions("key")
        found.append(ordered.mapInArrow(
            lambda batches: tx.returned(_sort_blocks(batches, length)), f"id {kind}, code long, start int, starts int"
        ))
        rows = alike.where(F.col("variants") > MOST_RUNS).select("id", "code", F.col("start").alias("base"), "data")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _merge(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Begin and end of each maximal run of removed bytes, one after another."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate((begins + sizes)[order])
    first = np.append(True, begins[1:] > ends[:-1])
    return np.stack([begins[first], ends[np.append(first[1:], True)]], axis=1).ravel()


@F.pandas_udf(ArrayType(IntegerType()))
def _merged(starts: pd.Series, sizes: pd.Series) -> pd.Series:
    """The maximal runs of each text's spans."""
    return pd.Series([None if s is None else _merge(s, n) for s, n in zip(starts, sizes)], dtype=object)


def _cut(text: bytes, runs: np.ndarray) -> bytes:
    """The bytes outside the given runs."""
    edges = [0, *runs.tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


@F.pandas_udf(BinaryType())
def _without(data: pd.Series, bounds: pd.Series) -> pd.Series:
    return pd.Series([d if b is None else _cut(d, b) for d, b in zip(data, bounds)], dtype=object)


def _coded_words(text: bytes) -> tuple[np.ndarray, ...]:
    """Begin and end of each word, whether it is a long one, and the n + 1 offsets of the words' codes."""
    begins, ends = tx.word_spans(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    long = ends - begins > LONG_WORD
    return begins, ends, long, np.append(0, np.cumsum(np.where(long, ends - begins, CODE)))


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text (the third column) as the codes of its words, one after another."""

    def code(text: bytes) -> bytes:
        begins, ends, long, places = _coded_words(text)
        source, out = np.frombuffer(text, np.uint8), np.empty(places[-1], np.uint8)
        hashes, _ = tx.word_hashes(source, np.array([0, len(text)]))
        out[places[:-1][~long, None] + np.arange(CODE)] = hashes[~long].view(np.uint8).reshape(-1, 8)[:, :CODE]
        sizes = (ends - begins)[long]
        out[tx.gather(places[:-1][long], sizes)[0]] = source[tx.gather(begins[long], sizes)[0]]
        return out.tobytes()

    for batch in batches:
        codes = pa.array([code(text.as_py()) for text in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes], ["id", "code", "data"])


@F.pandas_udf(BinaryType())
def _without_codes(data: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
    """The texts without the words that spans of codes cover; words that are covered in part stay."""

    def place(text: bytes, runs: np.ndarray) -> np.ndarray:
        begins, ends, long, places = _coded_words(text)
        first, last = np.searchsorted(places, runs[::2], side="right") - 1, np.searchsorted(places, runs[1::2]) - 1
        skipped, covered = runs[::2] - places[first], runs[1::2] - places[last]
        left = np.where(long[first] | (skipped == 0), begins[first] + skipped, ends[first])
        right = np.where(long[last], begins[last] + covered, np.where(covered == CODE, ends[last], begins[last]))
        return np.stack([left, right], axis=1).ravel()

    return pd.Series([None if s is None else _cut(d, place(d, _merge(s, n))) for d, s, n in zip(data, starts, sizes)], dtype=object)


def _with_bounds(docs: DataFrame, id_col: str, text_col: str, words: int | None = None) -> DataFrame:
    """``row`` (all columns), ``id``, ``data`` and ``found``: bounds of removed bytes or spans of word codes, null if there are none."""
    data = F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), data.alias("data"))
    keyed = keyed.withColumn("code", F.xxhash64("data"))
    texts, length = keyed.select("id", "code", "data"), LENGTH
    if words:
        # Written once, so that no task codes words and looks for repeats at the same time.
        kind = texts.schema["id"].dataType.simpleString()
        texts, length = texts.mapInArrow(lambda batches: tx.returned(_with_codes(batches)), f"id {kind}, code long, data binary").checkpoint(), CODE * words
    span = F.struct("start", (F.col("starts") + length - 1).alias("size"))
    spans = repeated_starts(texts, length).groupBy("id", "code").agg(F.collect_list(span).alias("spans"))
    found = F.col("spans") if words else _merged("spans.start", "spans.size")
    spans = spans.select(F.col("id").alias("of_id"), F.col("code").alias("of_code"), found.alias("found"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("code") == F.col("of_code"))
    return keyed.join(spans, same, "left").select("row", "id", "data", "found")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of strings that also start elsewhere.

    Texts are UTF-8 bytes; strings never cross texts, and are judged on the
    input.  Returns one row per input row: the id column, ``n_bytes``,
    ``bounds`` (begin and end of each maximal removed run, one after another)
    and ``kept`` (the remaining bytes).  A null text is empty.  The texts of
    repeated rows repeat each other.  Other columns are dropped.
    """
    rows = _with_bounds(docs.select(id_col, text_col), id_col, text_col).withColumnRenamed("found", "bounds")
    return rows.select(
        F.col("id").alias(id_col),
        F.octet_length("data").cast("long").alias("n_bytes"),
        F.coalesce("bounds", F.array().cast("array<int>")).alias("bounds"),
        _without("data", "bounds").alias("kept"),
    )


def readable(data: Column) -> Column:
    """Bytes as text, without characters that a cut has split."""
    return F.regexp_replace(F.try_validate_utf8(F.make_valid_utf8(data.cast("string"))), "�", "")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int | None = None) -> DataFrame:
    """The rows with repeated strings cut out of their texts; other columns and untouched texts stay as they are.

    Strings are ``LENGTH`` bytes long or, if ``words`` is given, so many words
    with any white space between them.  Each ``CODE`` bytes of a word of over
    ``LONG_WORD`` bytes count as a word then.
    """
    rows = _with_bounds(docs, id_col, text_col, words)
    left = _without_codes("data", "found.start", "found.size") if words else _without("data", "found")
    text = F.when(F.col("found").isNull(), F.col("row")[text_col]).otherwise(readable(left))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
