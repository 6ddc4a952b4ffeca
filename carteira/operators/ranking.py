"""Top-k reports and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.aggregates import stock_stats
from carteira.schemas import REFINED_COLUMNS

W = "percentual_participacao_acao"


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """First k rows in ``order`` with a 1-based rank.

    The limit runs as a per-task top-k (TakeOrderedAndProject); only k rows
    reach the single-partition window that numbers them.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def top_by_mean_weight(df: DataFrame, k: int = 20, key: str = "nome_acao") -> DataFrame:
    """The k names with the highest mean weight (NULL means last, ties by name)."""
    if k < 0:
        raise ValueError("k must be >= 0")
    stats = stock_stats(df, key)
    return _ranked(stats, [F.desc_nulls_last(f"{W}_mean"), F.asc(key)], k)


def stock_weight_report(df: DataFrame) -> DataFrame:
    """The analysis report: the 20 heaviest names by mean weight, with spreads."""
    return top_by_mean_weight(df, 20)


PREVIEW_ORDER = ["index_code", "data_pregao", "codigo_bovespa"] + [
    c for c in REFINED_COLUMNS if c not in ("index_code", "data_pregao", "codigo_bovespa")
]


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n refined rows in a fixed, repeatable order."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return _ranked(df.select(*REFINED_COLUMNS), [F.asc_nulls_first(c) for c in PREVIEW_ORDER], n)


def top_weights_per_day(df: DataFrame, k: int = 3) -> DataFrame:
    """The k heaviest constituents of each index on each trade date; copies take separate ranks.

    With the plain ``rank <= k`` filter Spark keeps only k rows of each group
    per task before the one shuffle.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    keys = ["index_code", "data_pregao"]
    order = [F.desc(W), F.asc_nulls_first("codigo_bovespa")] + [
        F.asc_nulls_first(c) for c in REFINED_COLUMNS if c not in keys + [W, "codigo_bovespa"]
    ]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.where(F.col(W).isNotNull()).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("index_code", "data_pregao", "rank", "codigo_bovespa", "nome_acao", W)
