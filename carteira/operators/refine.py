"""Raw all-string snapshot rows -> typed refined rows.

Every transform here is a projection (or a projection plus one window), so a
chain of them collapses into a single ``Project`` that runs inside whole-stage
codegen right after the Parquet scan, with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import pad2, trade_date
from carteira.functions.numbers import br_percentage, br_quantity, parses_as_percentage, parses_as_quantity
from carteira.schemas import REFINED_COLUMNS, RENAMES

# Quantity bands: (exclusive lower bound, label), checked from the top.
# Anything at or below the last bound, or a NULL quantity, is "Baixa".
QUANTITY_BANDS = [
    (5_000_000_000, "Muito Alta"),
    (3_000_000_000, "Alta"),
    (1_000_000_000, "Média"),
]
LOWEST_BAND = "Baixa"
BAND_COLUMN = "classificcao_quantidade_teorica"


def rename_columns(df: DataFrame, renames: dict[str, str] = RENAMES) -> DataFrame:
    """Rename raw columns to refined names; source names match regardless of case.

    Absent source columns are skipped and unnamed columns pass through.
    """
    by_lower = {c.lower(): c for c in df.columns}
    mapping = {}
    for src, dst in renames.items():
        actual = by_lower.get(src.lower())
        if actual is not None:
            mapping[actual] = dst
    return df.withColumnsRenamed(mapping)


def stamp_trade_date(df: DataFrame, as_of: dt.date | str | None = None, column: str = "data_pregao") -> DataFrame:
    """Add the trade date: from the ano/mes/dia keys, or the fixed ``as_of`` date when given."""
    value = trade_date() if as_of is None else F.lit(as_of).cast("date")
    return df.withColumn(column, value)


def normalize_partition_keys(df: DataFrame) -> DataFrame:
    """ano as text; mes and dia left-padded to two characters."""
    return df.withColumns({"ano": F.col("ano").cast("string"), "mes": pad2("mes"), "dia": pad2("dia")})


def clean_quantities(df: DataFrame, source: str = "theoricalQty", target: str = "quantidade_teorica") -> DataFrame:
    """Add the theoretical quantity as DECIMAL(18,0) from thousands-grouped text."""
    return df.withColumn(target, br_quantity(source))


def clean_percentages(
    df: DataFrame,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Add the weight columns as DECIMAL(18,3) from decimal-comma text (rounded half up)."""
    columns = columns or {
        "part": "percentual_participacao_acao",
        "partAcum": "percentual_participacao_acumulada",
    }
    return df.withColumns({dst: br_percentage(src) for src, dst in columns.items()})


def band_of(quantity: Column, bands=QUANTITY_BANDS, lowest: str = LOWEST_BAND) -> Column:
    expr = None
    for bound, label in bands:
        expr = F.when(quantity > F.lit(bound), label) if expr is None else expr.when(quantity > F.lit(bound), label)
    return expr.otherwise(lowest)


def quantity_bands(df: DataFrame, column: str = BAND_COLUMN, quantity: str = "quantidade_teorica") -> DataFrame:
    """Label each row with its theoretical-quantity band (strict bounds, NULL -> lowest)."""
    return df.withColumn(column, band_of(F.col(quantity)))


def refine_snapshots(raw: DataFrame, as_of=None) -> DataFrame:
    """The whole raw-to-refined projection; every input row gives one output row.

    Text columns are copied unchanged, numbers parsed with the Brazilian rules
    (unreadable -> NULL), mes/dia padded and the trade date taken from the keys.
    """
    date = trade_date() if as_of is None else F.lit(as_of).cast("date")
    return raw.select(
        F.col("segment").alias("segmento"),
        F.col("cod").alias("codigo_bovespa"),
        F.col("asset").alias("nome_acao"),
        F.col("type").alias("nome_tipo_acao"),
        br_percentage("part").alias("percentual_participacao_acao"),
        br_percentage("partAcum").alias("percentual_participacao_acumulada"),
        br_quantity("theoricalQty").alias("quantidade_teorica"),
        F.col("index_code"),
        F.col("ano").cast("string").alias("ano"),
        pad2("mes").alias("mes"),
        pad2("dia").alias("dia"),
        date.alias("data_pregao"),
    )


def current_landings(raw: DataFrame) -> DataFrame:
    """Keep, per index and trade date, the rows of the latest landing.

    A later landing of the same index and day is a correction that replaces the
    earlier file; identical copies landed at that same time all stay.  Rows read
    back from a landed folder carry no ``landed_at``: the folder holds one
    landing per index and day, so all of them are current.  The rows are read
    once and shuffled once, and those of a day end in one task, ready to be
    written by day; rows without a valid date are dealt by their index.
    """
    day = trade_date()
    keys = {"_day": day, "_undated": F.when(day.isNull(), F.col("index_code"))}
    by_day = raw.withColumns(keys).repartition(*keys)
    if "landed_at" not in raw.columns:
        return by_day.drop(*keys)
    latest = F.max("landed_at").over(Window.partitionBy(*keys, "index_code"))
    current = by_day.withColumn("_latest", latest).where(F.col("landed_at").eqNullSafe(F.col("_latest")))
    return current.drop("_latest", *keys)


def refine_current(raw: DataFrame) -> DataFrame:
    """Refined form of the current raw rows (latest landing per index and day)."""
    return refine_snapshots(current_landings(raw)).select(*REFINED_COLUMNS)


QUARANTINE_REASONS = ["missing_ticker", "bad_date", "bad_weight", "bad_quantity"]


def quarantine_reason(df: DataFrame) -> Column:
    """First failing check of a raw row, NULL when the row refines cleanly."""
    return (
        F.when(F.col("cod").isNull() | F.col("cod").rlike(r"^\s*$"), "missing_ticker")
        .when(trade_date().isNull(), "bad_date")
        .when(~F.coalesce(parses_as_percentage("part"), F.lit(False)), "bad_weight")
        .when(~F.coalesce(parses_as_quantity("theoricalQty"), F.lit(False)), "bad_quantity")
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", quarantine_reason(raw))
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing
