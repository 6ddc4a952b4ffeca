"""Grouped summaries over the refined table.

Each summary is one ``groupBy().agg()``, which Spark plans as a partial
(map-side) aggregate, one exchange on the grouping keys and a final
aggregate, so a hot key (the mega-cap ticker, a popular share type) is
combined inside every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import trade_date
from carteira.operators.refine import band_of
from carteira.schemas import REFINED_COLUMNS

Q = "quantidade_teorica"
W = "percentual_participacao_acao"


def summary(df: DataFrame, *keys: str) -> DataFrame:
    """Sum and mean of quantity and weight per group (NULL keys form a group).

    Decimal sums are exact; means are exact decimals rounded half up (4 places
    for quantity, 7 for weight), which is Spark's ``avg`` on decimals.
    """
    return df.groupBy(*keys).agg(
        F.sum(Q).alias("total_quantidade_teorica"),
        F.avg(Q).alias("media_quantidade_teorica"),
        F.sum(W).alias("total_percentual_participacao_acao"),
        F.avg(W).alias("media_percentual_participacao_acao"),
    )


def summary_by_type(df: DataFrame) -> DataFrame:
    return summary(df, "nome_tipo_acao")


def summary_by_segment(df: DataFrame) -> DataFrame:
    return summary(df, "segmento")


def summary_by_type_per_day(df: DataFrame) -> DataFrame:
    return summary(df, "nome_tipo_acao", "data_pregao")


def trading_days(df: DataFrame) -> DataFrame:
    """Distinct trade dates, ascending (a NULL date first)."""
    return df.select("data_pregao").distinct().orderBy(F.asc_nulls_first("data_pregao"))


def rows_per_day(df: DataFrame) -> DataFrame:
    """Rows per non-NULL trade date, largest first."""
    return (
        df.where(F.col("data_pregao").isNotNull())
        .groupBy("data_pregao")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc("data_pregao"))
    )


def _mean(c: str):
    # Exact decimal sum, one rounding in the final division.
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def stock_stats(df: DataFrame, key: str = "nome_acao") -> DataFrame:
    """Mean and sample standard deviation of weight and quantity per key, as doubles.

    NULL keys are dropped and NULL values skipped; one value gives no deviation.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            _mean(W).alias(f"{W}_mean"),
            F.stddev_samp(W).alias(f"{W}_std"),
            _mean(Q).alias(f"{Q}_mean"),
            F.stddev_samp(Q).alias(f"{Q}_std"),
        )
    )


def stock_stats_by_ticker(df: DataFrame) -> DataFrame:
    return stock_stats(df, "codigo_bovespa")


def ticker_coverage(df: DataFrame) -> DataFrame:
    """First and last date, distinct dates and indexes, and rows per ticker."""
    return (
        df.where(F.col("codigo_bovespa").isNotNull())
        .groupBy("codigo_bovespa")
        .agg(
            F.min("data_pregao").alias("first_date"),
            F.max("data_pregao").alias("last_date"),
            F.countDistinct("data_pregao").alias("n_dates"),
            F.countDistinct("index_code").alias("n_indexes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def band_counts_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy("data_pregao", band_of(F.col(Q)).alias("band")).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_weight_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of weight per share type (rank error <= 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and map-side like a sum.
    """
    pct = F.percentile_approx(W, [0.5, 0.9, 0.99], accuracy)
    return (
        df.groupBy("nome_tipo_acao")
        .agg(F.count(W).alias("n_weights"), pct.alias("_p"))
        .select(
            "nome_tipo_acao",
            "n_weights",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def approx_distinct_tickers_per_day(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Rows and a HyperLogLog sketch estimate of distinct tickers per trade date.

    DataSketches HLL keeps small sets as an exact list of hash coupons and
    switches to registers as they grow (about 1.6% error at lgConfigK 12), so
    small days are counted exactly; sketches are mergeable partial aggregates.
    """
    return df.groupBy("data_pregao").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("codigo_bovespa", lg_config_k)), F.lit(0))
        .cast("bigint")
        .alias("n_tickers"),
    )


def index_weight_totals(df: DataFrame) -> DataFrame:
    """Constituent count and total weight per index and trade date (should be near 100)."""
    return (
        df.groupBy("index_code", "data_pregao")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col(W).isNull(), F.lit(1))).alias("n_null_weight"),
            F.sum(W).alias("total_weight"),
        )
        .withColumn("off_by", F.abs(F.col("total_weight") - F.lit(100)))
    )


def duplicate_snapshot_rows(df: DataFrame) -> DataFrame:
    """Tickers recorded more than once for one index and snapshot day.

    The rows are dealt out once by ticker and day; all three aggregates below
    group by more or the same columns, so none of them shuffles again.
    """
    keys = ["index_code", "codigo_bovespa", "ano", "mes", "dia"]
    distinct_rows = df.repartition(*keys).groupBy(*REFINED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # One row per (key, trade date) turns the distinct-date count into a plain
    # count, so no aggregate needs Spark's row-duplicating distinct expansion.
    per_date = distinct_rows.groupBy(*keys, "data_pregao").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_date.groupBy(*keys)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count("data_pregao").alias("n_trade_dates"),
            F.sum("_distinct").alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") > 1)
    )


def misdated_trade_dates(df: DataFrame) -> DataFrame:
    """(snapshot date, stamped trade date) pairs that disagree, with counts and lag."""
    return (
        df.withColumn("snapshot_date", trade_date())
        .where(F.col("snapshot_date") != F.col("data_pregao"))
        .groupBy("snapshot_date", "data_pregao")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("index_code").alias("n_indexes"))
        .withColumn("lag_days", F.datediff("data_pregao", "snapshot_date"))
    )


def weight_concentration(df: DataFrame, top: int = 3) -> DataFrame:
    """Largest-``top`` weight share and Herfindahl index per index and trade date.

    Rows are first counted per distinct weight, so the ranking window sees one
    row per distinct weight of a snapshot however many copies were loaded.
    """
    keys = ["index_code", "data_pregao"]
    per_weight = df.groupBy(*keys, W).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(W)).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(w), F.lit(0))
    taken = F.greatest(F.least(F.col("_n"), F.lit(top) - before), F.lit(0))
    share = (F.col(W).cast("double") / F.lit(100.0)) ** 2
    return (
        per_weight.withColumn("_take", F.when(F.col(W).isNotNull(), taken))
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(F.when(F.col(W).isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_weighted"),
            F.sum(F.col(W) * F.col("_take")).cast("decimal(28,3)").alias("top3_weight"),
            F.sum(share * F.col("_n")).alias("hhi"),
        )
    )


def segment_weight_share(df: DataFrame) -> DataFrame:
    """Per index, trade date and segment: constituents, total weight and share of the index's weight.

    One aggregation per (index, date, segment), then a window over each
    snapshot's few segment rows for the index total.
    """
    keys = ["index_code", "data_pregao"]
    per_segment = df.groupBy(*keys, "segmento").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(W).alias("segment_weight"),
    )
    total = F.sum("segment_weight").over(Window.partitionBy(*keys))
    return per_segment.withColumn(
        "share", F.when(total != 0, F.col("segment_weight").cast("double") / total.cast("double"))
    )
