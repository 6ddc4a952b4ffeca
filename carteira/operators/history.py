"""Which snapshots the tables hold, and one version of each.

Runs can stamp their own date on a snapshot or publish it twice, and scheduled
days can fail.  These transforms put the first right and find the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import trade_date
from carteira.operators import payloads as pl


def repaired_history(refined: DataFrame) -> DataFrame:
    """One version of each index snapshot, stamped with the snapshot's own date.

    Of a snapshot (an index and the date of its keys) the rows with the latest
    trade date stay, since a later run replaces an earlier one; equal rows among
    them stay once.  Rows whose keys form no date are left as they are, repeats
    included.  Both parts filter on the date keys, so a table partitioned by them
    is read once.
    """
    dated = refined.where(trade_date().isNotNull()).withColumn("_day", trade_date())
    latest = F.max("data_pregao").over(Window.partitionBy("index_code", "_day"))
    current = dated.withColumn("_latest", latest).where(F.col("data_pregao").eqNullSafe(F.col("_latest"))).drop("_latest")
    # A snapshot's rows are together already, so telling repeated ones apart moves nothing.
    repaired = current.distinct().withColumn("data_pregao", F.col("_day")).drop("_day")
    return repaired.unionByName(refined.where(trade_date().isNull()))


def missing_snapshot_days(raw: DataFrame, refined: DataFrame, payloads: DataFrame) -> DataFrame:
    """Runs of days on which an index has no snapshot, and how many of them a fetched payload can fill.

    A snapshot is due every calendar day from the first to the last date that
    any of the tables has for the index.  The runs follow from neighbouring
    dates: what lies between two snapshots is missing, so no day that is missing
    has to be listed.  Each table is reduced to its distinct dates by index
    before anything is shuffled.
    """
    landed = [df.select("index_code", trade_date().alias("day"), F.lit(1).alias("present"), F.lit(0).alias("ok")) for df in (raw, refined)]
    fetched = pl.with_status(payloads).select(
        "index_code", F.col("snapshot_date").alias("day"), F.lit(0).alias("present"), (F.col("status") == pl.OK).cast("int").alias("ok")
    )
    days = landed[0].union(landed[1]).union(fetched).where("day is not null")
    days = days.groupBy("index_code", "day").agg(F.max("present").alias("present"), F.max("ok").alias("ok"))

    by_day = Window.partitionBy("index_code").orderBy("day")
    # A snapshot and the days after it that only payloads know, up to the next snapshot.
    runs = days.withColumn("run", F.sum("present").over(by_day)).groupBy("index_code", "run").agg(
        F.min("day").alias("begin"), F.max("day").alias("end"), F.max("present").alias("present"),
        F.sum(F.when(F.col("present") == 0, F.col("ok")).otherwise(0)).alias("n_fillable"),
    )
    following = F.lead("begin").over(Window.partitionBy("index_code").orderBy("run"))
    missing = runs.select(
        "index_code",
        F.date_add("begin", F.col("present")).alias("first_day"),
        F.coalesce(F.date_sub(following, 1), F.col("end")).alias("last_day"),
        "n_fillable",
    ).where("first_day <= last_day")
    n_days = F.datediff("last_day", "first_day").cast("bigint") + 1
    return missing.select("index_code", "first_day", "last_day", n_days.alias("n_days"), "n_fillable")
