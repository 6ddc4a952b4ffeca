"""Per-ticker time-series analytics over the refined table.

A series is one ticker inside one index (a NULL ticker forms its own
series), or what other ``keys`` name, such as the ticker alone, ordered by trade date with the remaining columns as tie-breakers, so
results are deterministic even when a day was published twice.  All window
columns share one specification, so Spark plans a single exchange and a
single sort for any combination of them.  A series holds at most one row per
index snapshot (times its copies), so its size is bounded by the calendar,
not by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.refine import band_of
from carteira.schemas import REFINED_COLUMNS

Q = "quantidade_teorica"
W = "percentual_participacao_acao"
SERIES_KEYS = ["index_code", "codigo_bovespa"]


def series_window(keys=SERIES_KEYS):
    order = ["data_pregao"] + [c for c in REFINED_COLUMNS if c not in [*keys, "data_pregao"]]
    return Window.partitionBy(*keys).orderBy(*[F.asc_nulls_first(c) for c in order])


def previous(c: str, keys=SERIES_KEYS) -> Column:
    return F.lag(c).over(series_window(keys))


def previous_values(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Attach the previous observation's quantity and weight (NULLs passed on)."""
    return df.withColumns(
        {"quantidade_teorica_anterior": previous(Q, keys), "percentual_participacao_acao_anterior": previous(W, keys)}
    )


def daily_changes(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Exact differences against the previous observation (not rates)."""
    return df.withColumns(
        {
            "variacao_quantidade_teorica": F.col(Q) - previous(Q, keys),
            "variacao_percentual_participacao_acao_anterior": F.col(W) - previous(W, keys),
        }
    )


def observation_gaps(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Calendar days since the previous observation (0 for a tied date)."""
    return df.withColumn("intervalo", F.datediff("data_pregao", previous("data_pregao", keys)))


def _check_periods(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"moving average needs n >= 1, got {n!r}")


def moving_average(df: DataFrame, n: int = 3, column: str = Q, name: str | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Mean of the non-NULL values among this row and up to n-1 rows before it.

    A row frame, not a range of days; partial frames at the start still give a
    value.  On decimals the mean is exact and rounded half up to 4 extra places.
    """
    _check_periods(n)
    name = name or f"media_movel_{column}"
    return df.withColumn(name, F.avg(column).over(series_window(keys).rowsBetween(1 - n, 0)))


def moving_average_weight(df: DataFrame, n: int = 3) -> DataFrame:
    return moving_average(df, n, W)


def ticker_timeline(df: DataFrame, periodo: int = 3) -> DataFrame:
    """Each ticker's days over all indexes: mean weight and quantity, their change, the gap and the moving average.

    The rows of a ticker's day are reduced to one before the windows, which are
    keyed by the ticker alone.  Means are rounded half up, to 7 places for weight
    and 4 for quantity; changes and the average over up to ``periodo`` days are
    taken from the rounded means.
    """
    _check_periods(periodo)
    weight, quantity = "media_percentual_participacao_acao", "media_quantidade_teorica"
    days = df.where(F.col("codigo_bovespa").isNotNull() & F.col("data_pregao").isNotNull()).groupBy("codigo_bovespa", "data_pregao").agg(
        F.countDistinct("index_code").alias("n_indexes"), F.avg(W).alias(weight), F.avg(Q).alias(quantity)
    )
    series = Window.partitionBy("codigo_bovespa").orderBy("data_pregao")
    average = F.avg(quantity).over(series.rowsBetween(1 - periodo, 0))
    return days.select(
        "*",
        (F.col(weight) - F.lag(weight).over(series)).alias("variacao_percentual_participacao_acao"),
        (F.col(quantity) - F.lag(quantity).over(series)).alias("variacao_quantidade_teorica"),
        F.datediff("data_pregao", F.lag("data_pregao").over(series)).alias("intervalo"),
        average.cast("decimal(22,4)").alias("media_movel_quantidade_teorica"),
    )


def band_transitions(df: DataFrame) -> DataFrame:
    """Rows whose quantity band differs from the previous observation's band."""
    band = band_of(F.col(Q))
    return (
        df.withColumn("band", band)
        .withColumn("previous_band", F.lag("band").over(series_window()))
        .where(F.col("previous_band").isNotNull() & (F.col("band") != F.col("previous_band")))
        .select("index_code", "codigo_bovespa", "data_pregao", "previous_band", "band")
    )


def quantity_change_events(df: DataFrame) -> DataFrame:
    """Rebalances: the theoretical quantity differs from the previous observation."""
    prev = F.col("previous_quantity")
    return (
        df.withColumn("previous_quantity", previous(Q))
        .where(prev.isNotNull() & F.col(Q).isNotNull() & (F.col(Q) != prev))
        .select(
            "index_code",
            "codigo_bovespa",
            "data_pregao",
            "previous_quantity",
            Q,
            F.when(prev != 0, F.col(Q).cast("double") / prev.cast("double")).alias("ratio"),
        )
    )


def index_rebalance_calendar(df: DataFrame) -> DataFrame:
    """Per index and trade date, how many constituents changed their theoretical quantity.

    Built on the rebalance events (quantity differs from the ticker's previous
    observation in the index); dates without a change do not appear.
    """
    return (
        quantity_change_events(df)
        .groupBy("index_code", "data_pregao")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.countDistinct("codigo_bovespa").alias("n_tickers"),
        )
    )


def largest_daily_changes(df: DataFrame, k: int = 20) -> DataFrame:
    """The k largest absolute day-over-day weight changes across all series.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only
    its own top k, and the final merge sees k rows per task.
    """
    change = F.col("change")
    top = (
        df.withColumn("change", F.col(W) - previous(W))
        .where(change.isNotNull())
        .select("index_code", "codigo_bovespa", "data_pregao", W, "change")
        .orderBy(
            F.desc(F.abs(change)),
            F.asc_nulls_first("index_code"),
            F.asc_nulls_first("codigo_bovespa"),
            F.asc("data_pregao"),
            F.asc("change"),
            F.asc_nulls_first(W),
        )
        .limit(k)
    )
    rank = F.row_number().over(
        Window.orderBy(
            F.desc(F.abs(change)),
            F.asc_nulls_first("index_code"),
            F.asc_nulls_first("codigo_bovespa"),
            F.asc("data_pregao"),
            F.asc("change"),
            F.asc_nulls_first(W),
        )
    )
    return top.select(rank.alias("rank"), "index_code", "codigo_bovespa", "data_pregao", W, "change")


def accumulated_weight_check(df: DataFrame) -> DataFrame:
    """Rows whose source-supplied accumulated weight disagrees with the running sum.

    Within each snapshot (index, day keys and trade date), rows are ordered by
    ticker and then the other columns; the running sum becomes NULL once any
    weight so far is NULL.
    """
    keys = ["index_code", "ano", "mes", "dia", "data_pregao"]
    order = ["codigo_bovespa"] + [c for c in REFINED_COLUMNS if c not in keys + ["codigo_bovespa"]]
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_first(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    nulls_so_far = F.count(F.when(F.col(W).isNull(), F.lit(1))).over(w)
    running = F.when(nulls_so_far == 0, F.sum(W).over(w))
    acc = F.col("percentual_participacao_acumulada")
    return (
        df.withColumn("running", running)
        .where(acc.isNull() | F.col("running").isNull() | (acc != F.col("running")))
        .select(
            "index_code", "data_pregao", "ano", "mes", "dia", "codigo_bovespa",
            "percentual_participacao_acumulada", "running",
        )
    )
