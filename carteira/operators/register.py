"""The register of stocks: what each ticker is called, and what it is, by its latest snapshots."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form without blanks around them; NULL if nothing is left."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(" ") or None, na_action="ignore")


def ticker_register(refined: DataFrame) -> DataFrame:
    """One row per ticker: its current company name in one spelling, share type and segment.

    Each attribute is the latest one that isn't NULL, by its own latest date; of
    several on that date the smallest by code point.  Rows are first reduced to
    distinct names per ticker, and only those are normalised.
    """
    age = F.coalesce(-F.unix_date("data_pregao"), F.lit(2**31 - 1))

    def latest(value: Column) -> Column:
        # The least age, then the smallest value.
        return F.min(F.when(value.isNotNull(), F.struct(age.alias("age"), value.alias("value"))))

    rows = refined.where(F.col("codigo_bovespa").isNotNull())
    names = rows.groupBy("codigo_bovespa", "nome_acao").agg(
        F.min(age).alias("age"), latest(F.col("nome_tipo_acao")).alias("kind"), latest(F.col("segmento")).alias("segment")
    )
    company = F.when(F.col("clean").isNotNull(), F.struct("age", "clean"))
    stocks = names.withColumn("clean", clean_name("nome_acao")).groupBy("codigo_bovespa").agg(
        F.min(company)["clean"].alias("company"),
        F.min("kind")["value"].alias("nome_tipo_acao"),
        F.min("segment")["value"].alias("segmento"),
        F.count("nome_acao").alias("n_spellings"),
    )
    classes = stocks.where("company is not null").groupBy("company").agg(F.count(F.lit(1)).alias("n_company_tickers"))
    return stocks.join(classes, "company", "left").select(
        "codigo_bovespa", "company", "nome_tipo_acao", "segmento", "n_spellings", "n_company_tickers"
    )
