"""Data-quality audits that compare landings, stamps and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.dates import trade_date, utc_date
from carteira.operators.refine import refine_current


def late_landings(raw: DataFrame) -> DataFrame:
    """Landed files (index, day keys, landing time) that arrived a day or more late."""
    files = raw.groupBy("index_code", "ano", "mes", "dia", "landed_at").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        files.withColumn("trade_date", trade_date())
        .where(F.col("trade_date").isNotNull())
        .withColumn("delay_days", F.datediff(utc_date("landed_at"), F.col("trade_date")))
        .where(F.col("delay_days") >= 1)
        .select("index_code", "trade_date", "landed_at", "n_rows", "delay_days")
    )


VALUE_COLUMNS = [
    "segmento",
    "nome_acao",
    "nome_tipo_acao",
    "percentual_participacao_acao",
    "percentual_participacao_acumulada",
    "quantidade_teorica",
    "data_pregao",
]


def _side(df: DataFrame, tag: str) -> DataFrame:
    """Per (index, snapshot date, ticker): row count, value fingerprints and sample values.

    Copies of a row are counted and then taken once.  A fingerprint is the exact
    sum of 64-bit hashes over the key's different rows, for each column and for
    whole rows: equal sets give equal sums, and the sums are plain partial
    aggregates, so no value list is ever gathered.
    """
    keys = ["index_code", "snapshot_date", "codigo_bovespa"]
    df = df.groupBy(*keys, *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    whole = F.xxhash64(*VALUE_COLUMNS).cast("decimal(38,0)")
    aggs = [F.sum("copies").alias(f"n_{tag}"), F.sum(whole).alias(f"{tag}_row")]
    for c in VALUE_COLUMNS:
        aggs.append(F.sum(F.xxhash64(F.col(c)).cast("decimal(38,0)")).alias(f"{tag}_{c}"))
    aggs.append(F.min("percentual_participacao_acao").alias(f"{tag}_weight"))
    aggs.append(F.min("quantidade_teorica").alias(f"{tag}_quantity"))
    return df.groupBy("index_code", "snapshot_date", "codigo_bovespa").agg(*aggs)


def refined_raw_reconciliation(refined: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the published refined table with the refined form of current raw rows.

    Only snapshot days present in both are compared.  A key is an index,
    snapshot date (from the ano/mes/dia keys) and ticker; its status is
    'missing' (expected from raw, not published), 'extra' (published, not in
    raw) or 'differs' (row counts or any value differ, with the differing
    columns listed; the smallest weight and quantity of each side are shown).
    Matching keys are not reported.  A row published more often than expected
    but otherwise unchanged differs in its count alone, and values swapped
    between rows of one key differ without a differing column.  Both sides are
    reduced to the common days before anything is compared.
    """
    keys = ["index_code", "snapshot_date", "codigo_bovespa"]
    published = refined.withColumn("snapshot_date", trade_date())
    landed = raw.withColumn("_day", trade_date())
    days = published.select("snapshot_date").distinct().join(
        landed.select(F.col("_day").alias("snapshot_date")).distinct(), "snapshot_date"
    )
    landed = landed.join(days.select(F.col("snapshot_date").alias("_day")), "_day", "left_semi").select(raw.columns)
    pub = _side(published.join(days, "snapshot_date", "left_semi"), "published")
    exp = _side(refine_current(landed).withColumn("snapshot_date", F.col("data_pregao")), "expected")
    exp = exp.withColumnsRenamed({k: f"_e_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys]
    joined = pub.join(exp, cond, "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"_e_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("n_published"), F.lit(0)).alias("n_published"),
        F.coalesce(F.col("n_expected"), F.lit(0)).alias("n_expected"),
        *[F.col(f"published_{c}") for c in VALUE_COLUMNS],
        *[F.col(f"expected_{c}") for c in VALUE_COLUMNS],
        "published_row", "expected_row",
        "published_weight", "expected_weight", "published_quantity", "expected_quantity",
    )
    differing = F.filter(
        F.array(
            *[
                F.when(~F.col(f"published_{c}").eqNullSafe(F.col(f"expected_{c}")), F.lit(c))
                for c in VALUE_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("n_published") == 0, "missing")
        .when(F.col("n_expected") == 0, "extra")
        .when((F.col("published_row") != F.col("expected_row")) | (F.col("n_published") != F.col("n_expected")), "differs")
    )

    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *keys,
            "status",
            "n_published",
            "n_expected",
            F.when(F.col("status") == "differs", differing).alias("differing_columns"),
            "published_weight",
            "expected_weight",
            "published_quantity",
            "expected_quantity",
        )
    )
