"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portfolio_raw")


def refined(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portfolio_refined")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portfolio_payloads")


def arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrival_events")


def quote_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_pages")
