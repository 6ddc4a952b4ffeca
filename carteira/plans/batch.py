"""Batch jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

These are the read-transform entry points; jobs that write tables live in
``carteira.plans.jobs`` and streaming jobs in ``carteira.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import aggregates as A
from carteira.operators import audits, composition, events, history, membership, payloads, quotes, ranking, refine, register
from carteira.operators import windows as Wn
from carteira.schemas import REFINED_COLUMNS
from carteira.sources import tables as T

_RAW_TEXT = ["index_code", "ano", "mes", "dia", "cod"]


# -- refining the raw table -------------------------------------------------------------


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return refine.rename_columns(T.raw(spark, folder))


def stamp_trade_date(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return refine.stamp_trade_date(T.raw(spark, folder), as_of)


def normalize_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    return refine.normalize_partition_keys(T.raw(spark, folder))


def clean_quantities(spark: SparkSession, folder: str) -> DataFrame:
    raw = T.raw(spark, folder)
    return refine.clean_quantities(raw).select(*_RAW_TEXT, "theoricalQty", "quantidade_teorica")


def clean_percentages(spark: SparkSession, folder: str) -> DataFrame:
    raw = T.raw(spark, folder)
    return refine.clean_percentages(raw).select(
        *_RAW_TEXT, "part", "partAcum", "percentual_participacao_acao", "percentual_participacao_acumulada"
    )


def refine_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return refine.refine_snapshots(T.raw(spark, folder))


def quantity_bands(spark: SparkSession, folder: str) -> DataFrame:
    return refine.quantity_bands(T.refined(spark, folder))


# -- summaries ----------------------------------------------------------------------------


def summary_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.summary_by_type(T.refined(spark, folder))


def summary_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return A.summary_by_segment(T.refined(spark, folder))


def summary_by_type_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.summary_by_type_per_day(T.refined(spark, folder))


def trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.trading_days(T.refined(spark, folder))


def rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.rows_per_day(T.refined(spark, folder))


def stock_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.stock_stats(T.refined(spark, folder))


def stock_stats_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return A.stock_stats_by_ticker(T.refined(spark, folder))


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.ticker_coverage(T.refined(spark, folder))


def band_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.band_counts_per_day(T.refined(spark, folder))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_weight_quantiles(T.refined(spark, folder))


def approx_distinct_tickers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_tickers_per_day(T.refined(spark, folder))


def index_weight_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.index_weight_totals(T.refined(spark, folder))


def duplicate_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_snapshot_rows(T.refined(spark, folder))


def misdated_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    return A.misdated_trade_dates(T.refined(spark, folder))


def weight_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return A.weight_concentration(T.refined(spark, folder))


def segment_weight_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.segment_weight_share(T.refined(spark, folder))


def ticker_register(spark: SparkSession, folder: str) -> DataFrame:
    return register.ticker_register(T.refined(spark, folder))


# -- series windows -------------------------------------------------------------------------


def previous_values(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.previous_values(T.refined(spark, folder))


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.daily_changes(T.refined(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.observation_gaps(T.refined(spark, folder))


def moving_average(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return Wn.moving_average(T.refined(spark, folder), n)


def moving_average_weight(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return Wn.moving_average_weight(T.refined(spark, folder), n)


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.band_transitions(T.refined(spark, folder))


def quantity_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.quantity_change_events(T.refined(spark, folder))


def index_rebalance_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.index_rebalance_calendar(T.refined(spark, folder))


def largest_daily_changes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return Wn.largest_daily_changes(T.refined(spark, folder), k)


def accumulated_weight_check(spark: SparkSession, folder: str) -> DataFrame:
    return Wn.accumulated_weight_check(T.refined(spark, folder))


def ticker_timeline(spark: SparkSession, folder: str, periodo: int = 3) -> DataFrame:
    return Wn.ticker_timeline(T.refined(spark, folder), periodo)


# -- rankings -------------------------------------------------------------------------------


def top_by_mean_weight(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return ranking.top_by_mean_weight(T.refined(spark, folder), k)


def stock_weight_report(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.stock_weight_report(T.refined(spark, folder))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return ranking.preview(T.refined(spark, folder), n)


def top_weights_per_day(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return ranking.top_weights_per_day(T.refined(spark, folder), k)


# -- membership -----------------------------------------------------------------------------


def index_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    return membership.index_membership_changes(T.refined(spark, folder))


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    return membership.membership_spells(T.refined(spark, folder))


def index_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return composition.index_turnover(T.refined(spark, folder))


def index_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return composition.index_overlap(T.refined(spark, folder))


# -- audits -----------------------------------------------------------------------------------


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_landings(T.raw(spark, folder))


def refined_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.refined_raw_reconciliation(T.refined(spark, folder), T.raw(spark, folder))


def missing_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    tables = T.raw(spark, folder), T.refined(spark, folder), T.payloads(spark, folder)
    return history.missing_snapshot_days(*tables)


# -- payloads -------------------------------------------------------------------------------


def ingest_snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.ingest_snapshot_json(T.payloads(spark, folder))


def payload_status_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_status_per_day(T.payloads(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_schema_drift(T.payloads(spark, folder))


# -- arrival events -------------------------------------------------------------------------


def changed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return events.changed_partitions(T.arrival_events(spark, folder))


def event_directory_counts(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_directory_counts(T.arrival_events(spark, folder))


def event_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_record_rejects(T.arrival_events(spark, folder))


# -- quote pages ----------------------------------------------------------------------------


def extract_html_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.extract_html_quotes(T.quote_pages(spark, folder))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.clean_prices(quotes.extract_html_quotes(T.quote_pages(spark, folder)))


def quote_price_extraction(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.quote_price_extraction(T.quote_pages(spark, folder))


def daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.daily_price_summary(T.quote_pages(spark, folder))


def price_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.price_day_over_day(T.quote_pages(spark, folder))


def refined_rows(spark: SparkSession, folder: str) -> DataFrame:
    return T.refined(spark, folder).select(*REFINED_COLUMNS)
