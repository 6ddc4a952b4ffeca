"""Late and republished days, rejects of several batches, layer comparison, and unusual keys and tags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from carteira.operators.audits import refined_raw_reconciliation
from carteira.schemas import  RAW, REFINED
from carteira.sinks.partitions import write_partitions
from carteira.sources import tables as T


def refined_rows(spark, rows):
    """Made-up refined rows: (name, weight, day of July 2025)."""
    full = []
    for name, weight, day in rows:
        values = dict.fromkeys(REFINED.fieldNames())
        values |= {"nome_acao": name, "codigo_bovespa": name, "index_code": "I1", "ano": "2025", "mes": "07", "dia": f"{day:02d}",
                   "percentual_participacao_acao": Decimal(weight), "quantidade_teorica": Decimal(5), "data_pregao": dt.date(2025, 7, day)}
        full.append(tuple(values[c] for c in REFINED.fieldNames()))
    return spark.createDataFrame(full, REFINED)


def test_reconciliation_reports_each_kind_of_difference(spark):
    raw = []
    for name, weight in (("SAME", "1,0"), ("TWICE", "1,0"), ("OTHER", "2,0"), ("GONE", "1,0")):
        values = dict.fromkeys(RAW.fieldNames())
        values |= {"cod": name, "asset": name, "part": weight, "theoricalQty": "5", "index_code": "I1", "ano": "2025", "mes": "07",
                   "dia": "10", "landed_at": dt.datetime(2025, 7, 10)}
        raw.append(tuple(values[c] for c in RAW.fieldNames()))
    refined = refined_rows(spark, [(n, "1.000", 10) for n in ("SAME", "TWICE", "TWICE", "OTHER", "NEW")] + [("SAME", "1.000", 11)])
    got = refined_raw_reconciliation(refined, spark.createDataFrame(raw, RAW)).collect()
    assert {r["codigo_bovespa"]: (r["status"], r["differing_columns"]) for r in got} == {
        "TWICE": ("differs", []), "OTHER": ("differs", ["percentual_participacao_acao"]), "GONE": ("missing", None), "NEW": ("extra", None)
    }


def test_partition_files_stand_alone(spark, scratch):
    rows = spark.range(40).withColumn("day", F.col("id") % 4)
    for _ in range(2):  # into an empty folder, then over its days
        write_partitions(rows, f"{scratch}/days", ["day"])
    assert {path.suffix for path in Path(f"{scratch}/days").glob("day=*/*")} == {".parquet"}
    assert spark.read.parquet(f"{scratch}/days").count() == 40
    assert spark.conf.get("fs.file.impl", None) is None
