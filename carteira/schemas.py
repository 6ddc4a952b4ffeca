"""Explicit schemas for every layer, so no job infers types from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven value columns of a landed snapshot row, in the source's order.
RAW_VALUE_COLUMNS = ["segment", "cod", "asset", "type", "part", "partAcum", "theoricalQty"]

# Raw name -> refined name.
RENAMES = {
    "segment": "segmento",
    "cod": "codigo_bovespa",
    "asset": "nome_acao",
    "type": "nome_tipo_acao",
    "part": "percentual_participacao_acao",
    "partAcum": "percentual_participacao_acumulada",
    "theoricalQty": "quantidade_teorica",
}

PARTITION_KEYS = ["ano", "mes", "dia"]
REFINED_PARTITION_KEYS = ["ano", "mes", "dia", "data_pregao"]

_S = T.StringType()

RAW_RECORD = T.StructType([T.StructField(c, _S) for c in RAW_VALUE_COLUMNS])

# A landed raw row: all strings, plus the landing time of its file.
RAW = T.StructType(
    RAW_RECORD.fields
    + [T.StructField(c, _S) for c in ["index_code", *PARTITION_KEYS]]
    + [T.StructField("landed_at", T.TimestampType())]
)

# What a raw folder holds: the landing time is not written.
RAW_FILE = T.StructType([f for f in RAW.fields if f.name != "landed_at"])

WEIGHT = T.DecimalType(18, 3)
QUANTITY = T.DecimalType(18, 0)

REFINED = T.StructType(
    [
        T.StructField("segmento", _S),
        T.StructField("codigo_bovespa", _S),
        T.StructField("nome_acao", _S),
        T.StructField("nome_tipo_acao", _S),
        T.StructField("percentual_participacao_acao", WEIGHT),
        T.StructField("percentual_participacao_acumulada", WEIGHT),
        T.StructField("quantidade_teorica", QUANTITY),
        T.StructField("index_code", _S),
        T.StructField("ano", _S),
        T.StructField("mes", _S),
        T.StructField("dia", _S),
        T.StructField("data_pregao", T.DateType()),
    ]
)
REFINED_COLUMNS = [f.name for f in REFINED.fields]

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("index_code", _S),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", _S),
    ]
)

ARRIVAL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event", _S),
    ]
)

QUOTE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", _S),
    ]
)

TABLE_SCHEMAS = {
    "portfolio_raw": RAW,
    "portfolio_refined": REFINED,
    "portfolio_payloads": PAYLOADS,
    "arrival_events": ARRIVAL_EVENTS,
    "quote_pages": QUOTE_PAGES,
}
