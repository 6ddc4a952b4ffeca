"""Index membership over time: entries, exits and uninterrupted spells.

One pass over the refined table collapses it to distinct (index, date,
ticker) keys (a NULL ticker keeps a snapshot date that has rows but no
member).  Each index's snapshot dates are numbered on their own, a table
bounded by the calendar, and joined back.  A ticker's memberships become
islands of consecutive numbers.  Entries and exits are the edges of those
islands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _islands(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(membership islands with first/last sequence number, snapshot dates with sequence numbers)."""
    keyed = df.where(F.col("data_pregao").isNotNull()).select("index_code", "data_pregao", "codigo_bovespa").distinct()
    number = F.row_number().over(Window.partitionBy("index_code").orderBy("data_pregao"))
    dates = keyed.select("index_code", "data_pregao").distinct().withColumn("seq", number)
    numbered = dates.withColumnsRenamed({"index_code": "_index", "data_pregao": "_date"})
    members = keyed.where(F.col("codigo_bovespa").isNotNull()).join(
        numbered, F.col("index_code").eqNullSafe(F.col("_index")) & (F.col("data_pregao") == F.col("_date"))
    )
    w = Window.partitionBy("index_code", "codigo_bovespa").orderBy("seq")
    islands = (
        members.withColumn("_island", F.col("seq") - F.row_number().over(w))
        .groupBy("index_code", "codigo_bovespa", "_island")
        .agg(
            F.min("data_pregao").alias("start_date"),
            F.max("data_pregao").alias("end_date"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
        .drop("_island")
    )
    return islands, dates


def membership_spells(df: DataFrame) -> DataFrame:
    """Maximal runs of consecutive index snapshot dates on which a ticker is a member."""
    islands, _ = _islands(df)
    return islands.select("index_code", "codigo_bovespa", "start_date", "end_date", "n_snapshots")


def index_membership_changes(df: DataFrame) -> DataFrame:
    """Tickers entering and leaving each index between consecutive snapshot dates.

    Each island yields an entry at its first snapshot (unless that is the
    index's first) and an exit at the snapshot after its last; one join maps
    those sequence numbers back to dates, and exits past the index's last
    snapshot find no date and drop out.
    """
    islands, dates = _islands(df)
    edges = F.array(
        F.when(F.col("first_seq") > 1, F.struct(F.col("first_seq").alias("seq"), F.lit("entered").alias("change"))),
        F.struct((F.col("last_seq") + 1).alias("seq"), F.lit("left").alias("change")),
    )
    events = islands.select("index_code", "codigo_bovespa", F.explode(edges).alias("_e")).where(F.col("_e").isNotNull())
    return events.select("index_code", "codigo_bovespa", "_e.seq", "_e.change").join(dates, ["index_code", "seq"]).select(
        "index_code", "data_pregao", "codigo_bovespa", "change"
    )
