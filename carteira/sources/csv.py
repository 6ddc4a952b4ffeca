"""CSV exports and CSV-backed tables.

Two dialects:

- the export dialect (RFC 4180): fields with a comma, quote or line break are
  quoted and inner quotes doubled, NULL is an empty unquoted field and an empty
  string is ``""``, one header line, dates as ``yyyy-MM-dd``;
- the table dialect: ``,`` separator, ``"`` quote, ``\\`` escape and one header
  line, for external tables over partitioned CSV folders.

Spark trims leading and trailing blanks when writing CSV unless told not to,
so every writer here keeps them, and readers use a NULL marker that cannot
occur in data so that ``""`` reads back as an empty string, not NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carteira.schemas import REFINED, REFINED_COLUMNS
from carteira.sinks.partitions import write_partitions
from carteira.sources import catalog

# Read as NULL only a field that was written empty and unquoted.
_NULL_MARK = "\u0000"

EXPORT_WRITE = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_READ = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "encoding": "UTF-8",
}

TABLE_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": "\\"}
TABLE_WRITE = {**TABLE_OPTIONS, "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TABLE_READ = {**TABLE_OPTIONS, "multiLine": "true", "nullValue": _NULL_MARK}

# The notebook's view of an export: numbers as doubles and 64-bit integers, dates as text.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, {
            "percentual_participacao_acao": T.DoubleType(),
            "percentual_participacao_acumulada": T.DoubleType(),
            "quantidade_teorica": T.LongType(),
        }.get(f.name, T.StringType()))
        for f in REFINED.fields
    ]
)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as RFC 4180 CSV with a header (one file per task unless ``single_file``)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**EXPORT_WRITE).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str | None = EXPORT_SCHEMA) -> DataFrame:
    """Read an RFC 4180 export with a header; without a schema, types are inferred in a pass of their own."""
    reader = spark.read.option("inferSchema", "true") if schema is None else spark.read.schema(schema)
    return reader.options(**EXPORT_READ).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an RFC 4180 export knowing only its header: every column as text, an empty field as NULL or ``''``."""
    return spark.read.options(**EXPORT_READ).csv(path)


def export_refined_for_analysis(df: DataFrame, path: str) -> None:
    """Export refined rows in the column order the analysis expects."""
    export_csv(df.select(*REFINED_COLUMNS), path)


def write_csv_partitions(df: DataFrame, path: str, partition_cols=("ano", "mes", "dia")) -> None:
    """Write CSV under partition directories in the table dialect (dynamic overwrite)."""
    write_partitions(df, path, partition_cols, fmt="csv", **TABLE_WRITE)


def create_csv_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: T.StructType = REFINED,
    partition_cols=("ano", "mes", "dia"),
) -> bool:
    """Declare a CSV table (header, ``,``, ``"``, ``\\``) over a partitioned folder."""
    return catalog.create_table(
        spark, database, table, location, schema, partition_cols, fmt="csv", options=TABLE_READ
    )
