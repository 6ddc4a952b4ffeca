"""Token ids of a corpus as ORC files, in the order of document ids.

Ids are one integer list for each document, which ORC stores by run-length
encoding in independent stripes.  Row indexes and a Bloom filter on the document
id let a reader skip all stripes and row groups without the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carteira.llm import text as tx
from carteira.llm.bpe import BATCH_BYTES, encoder

# Small stripes and row groups: several tasks can share a file, and a lookup reads little.
STRIPE_BYTES, GROUP_ROWS = 16 << 20, 1000


def write_tokens(docs: DataFrame, path: str, spec: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Write each text's token ids and ``end_id`` to the new folder ``path``, in ascending order of document ids.

    ``spec`` is the JSON text of the tokenizer.  A null or blank text is the end
    id alone; a null id comes first; rows with one id are ordered by a hash of
    their texts, and all of them are written.  Other columns are dropped.  Texts
    are dealt out by ranges of ids and encoded where they end up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("code", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, place = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            for i, j in tx.spans(offsets, BATCH_BYTES):
                ids, ends = own.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.full(j - i, part, np.int32)), pa.array(place + ends[:-1]), pa.array(np.diff(ends)), lists],
                    ["id", "part", "place", "n_tokens", "tokens"],
                )
                place += int(ends[-1])

    ordered = rows.repartitionByRange("id", "code").sortWithinPartitions("id", "code").select("id", "text")
    written = ordered.mapInArrow(encode, f"id {kind}, part int, place long, n_tokens long, tokens array<int>")
    options = {
        "orc.bloom.filter.columns": id_col, "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": str(GROUP_ROWS), "orc.stripe.size": str(STRIPE_BYTES),
        "compression": "lz4",  # run-length encoding has done most of the work
    }
    written.withColumnRenamed("id", id_col).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    A filter on the document id reaches the files' indexes.  Only two integer
    columns are read to find where each file begins.
    """
    files = spark.read.orc(path)
    # One row for each task that wrote the files.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    begins = sizes.select(F.col("part").alias("of_part"), before.alias("begin"))
    joined = files.join(F.broadcast(begins), F.col("part") == F.col("of_part"))
    return joined.select(files.columns[0], (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "tokens")


@F.pandas_udf(LongType())
def tokens_crc32(tokens: pd.Series) -> pd.Series:
    """crc32 of each list's ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(ids).astype("<u4").tobytes()) for ids in tokens], dtype="int64")
