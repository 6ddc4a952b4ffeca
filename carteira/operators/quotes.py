"""Quote pages: last-price extraction and daily price statistics per currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import utc_date
from carteira.functions.html import first_element_text
from carteira.functions.numbers import br_price
from carteira.functions.urls import crypto_pair


def extract_html_quotes(pages: DataFrame) -> DataFrame:
    """Text of the first last-price element of each page (NULL when there is none)."""
    return pages.select("page_id", first_element_text("html").alias("raw_text"))


def clean_prices(texts: DataFrame, column: str = "raw_text") -> DataFrame:
    """Brazilian-formatted price text -> DOUBLE, NULL when it does not convert."""
    return texts.select("page_id", br_price(column).alias("price"))


def quote_price_extraction(pages: DataFrame) -> DataFrame:
    """The scraper as a job: page, URL, fetch time, extracted text and price."""
    return pages.select(
        "page_id", "url", "fetched_at", first_element_text("html").alias("raw_text")
    ).withColumn("price", br_price("raw_text"))


def priced_pages(pages: DataFrame) -> DataFrame:
    """(pair, day, page_id, fetched_at, price) per page; the HTML column is dropped early."""
    return quote_price_extraction(pages).select(
        crypto_pair("url").alias("pair"),
        utc_date("fetched_at").alias("day"),
        "page_id",
        "fetched_at",
        "price",
    )


def daily_price_summary(pages: DataFrame) -> DataFrame:
    """First, last, lowest and highest price per pair and UTC day.

    ``min_by``/``max_by`` over (fetched_at, page_id) are partial aggregates, so a
    pair that dominates the pages is combined in every task before the shuffle.
    """
    p = priced_pages(pages)
    order = F.when(F.col("price").isNotNull(), F.struct("fetched_at", "page_id"))
    return p.groupBy("pair", "day").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count("price").alias("n_prices"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def daily_closes(pages: DataFrame) -> DataFrame:
    """Close per pair and day: the price of the latest page with a price (ties: larger id)."""
    p = priced_pages(pages).where(F.col("price").isNotNull())
    return p.groupBy("pair", "day").agg(F.max_by("price", F.struct("fetched_at", "page_id")).alias("close"))


def price_day_over_day(pages: DataFrame) -> DataFrame:
    """Each pair's close against its previous quoted day.

    The window runs over one row per pair and day, bounded by the calendar.
    """
    closes = daily_closes(pages)
    w = Window.partitionBy("pair").orderBy("day")
    prev = F.col("previous_close")
    return (
        closes.withColumns({"previous_day": F.lag("day").over(w), "previous_close": F.lag("close").over(w)})
        .withColumn("change", F.col("close") - prev)
        .withColumn("change_pct", F.when(prev != 0, F.col("change") / prev * 100))
        .select("pair", "day", "close", "previous_day", "previous_close", "change", "change_pct")
    )
