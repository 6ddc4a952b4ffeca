"""Partition-aware Parquet writers.

A write replaces exactly the partitions present in its rows and leaves every
other partition alone, and the whole set is committed when the job commits, so
a failed write never leaves a half-written day visible.  A folder that is still
empty has nothing to replace: its first rows are written plainly, which moves
whole directories into place instead of one partition after the other.
Rows are grouped by partition with a ``REBALANCE`` hint: adaptive execution
splits an oversized one across tasks instead of sending it to a single task.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.dates import trade_date
from carteira.operators.refine import current_landings
from carteira.schemas import RAW_FILE, RAW_VALUE_COLUMNS

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"

# Raw landing layout: one directory per day and, inside it, one per index.
RAW_LAYOUT = ["ano", "mes", "dia", "index_code"]


COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Files on a local disk without a checksum file beside each: Parquet pages hold checksums of their own, and
# the second file costs as much as the first.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Session settings that are restored afterwards."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def parallel_partition_writes(spark: SparkSession, fmt: str = "parquet"):
    """Keep every shuffle partition of a partitioned write as its own task.

    Each task writes one file per partition value it holds, so merging small
    shuffle partitions into one task would make it write every file in turn.
    Skewed partitions are still split by the rebalance.  Local Parquet files get
    no checksum files, unless the cluster names its own class for local files;
    other stores and formats aren't concerned.
    """
    settings = {COALESCE_KEY: "false"}
    named = spark.conf.get("fs.file.impl", None) or spark._jsc.hadoopConfiguration().get("fs.file.impl")
    if fmt == "parquet" and not named:
        settings |= PLAIN_LOCAL_FILES
    with session_settings(spark, settings):
        yield


@contextmanager
def directories_listed_in_groups(spark: SparkSession):
    """List the directories of a folder in a few tasks for each core, while a read of it is set up.

    By default every directory is a task of its own, up to 10,000 for each level
    above it, which takes far longer than the listing where an index-day is a directory.
    """
    with session_settings(spark, {LISTING_TASKS_KEY: str(4 * spark.sparkContext.defaultParallelism)}):
        yield


def holds_nothing(spark: SparkSession, path: str) -> bool:
    """True if the folder ``path`` is missing or empty, in whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return not store.exists(folder) or len(store.listStatus(folder)) == 0


def write_partitions(
    df: DataFrame, path: str, partition_cols, fmt: str = "parquet", grouped: bool = False, **options
) -> None:
    """Replace the ``partition_cols`` partitions present in ``df`` under ``path``.

    ``grouped`` says that the rows already lie well in their tasks, so that they
    aren't shuffled again: those of a day together, or all in one partition.
    """
    with parallel_partition_writes(df.sparkSession, fmt):
        writer = (df if grouped else df.hint("rebalance", *partition_cols)).write
        if holds_nothing(df.sparkSession, path):
            writer = writer.mode("append")
        else:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.options(**options).partitionBy(*partition_cols).format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols=("ano", "mes", "dia")) -> DataFrame:
    """Write ``df`` replacing only its own partitions; returns ``df`` unchanged."""
    write_partitions(df, path, partition_cols)
    return df


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Session-level dynamic partition overwrite, restored afterwards.

    ``insertInto`` ignores the writer option and honours only the session
    setting, without which an overwrite would replace the whole table.
    """
    with session_settings(spark, {OVERWRITE_MODE_KEY: "dynamic"}):
        yield


def raw_landing_rows(raw: DataFrame) -> DataFrame:
    """Rows as landed: latest landing per index and trade date, keys re-derived from the date.

    Rows whose keys are no valid date are dropped; unpadded month or day keys
    move to the padded directory of their date.
    """
    current = current_landings(raw).withColumn("_d", trade_date()).where(F.col("_d").isNotNull())
    return current.select(
        *RAW_VALUE_COLUMNS,
        "index_code",
        F.date_format("_d", "yyyy").alias("ano"),
        F.date_format("_d", "MM").alias("mes"),
        F.date_format("_d", "dd").alias("dia"),
    )


def land_raw(raw: DataFrame, root: str) -> None:
    """Land raw rows under ``ano=/mes=/dia=/index_code=`` so a reload replaces that index-day only."""
    write_partitions(raw_landing_rows(raw), root, RAW_LAYOUT, grouped=True)


def read_landed_raw(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw folder with the raw file schema (keys as text, zeros kept)."""
    with directories_listed_in_groups(spark):
        return spark.read.schema(RAW_FILE).parquet(root).select(*RAW_FILE.fieldNames())
