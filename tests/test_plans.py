"""Physical plans have the shape that scales: pruned scans, partial aggregates, shared windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from carteira.operators import windows as W
from carteira.operators.history import repaired_history
from carteira.operators.refine import refine_current
from carteira.plans import batch
from carteira.sinks.partitions import parallel_partition_writes
from carteira.sources import raw_scan
from carteira.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_report_prunes_columns_aggregates_map_side_and_takes_top_k(spark, sf001):
    df = batch.stock_weight_report(spark, sf001)
    text = _formatted(df)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<nome_acao:string,percentual_participacao_acao:decimal(18,3),quantidade_teorica:decimal(18,0)>"]
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "partial_" in plan and plan.count("Exchange hashpartitioning") == 1


def test_series_windows_share_one_exchange(spark, sf001):
    refined = T.refined(spark, sf001)
    df = W.moving_average(W.observation_gaps(W.daily_changes(W.previous_values(refined))), 3)
    assert _plan(df).count("Exchange hashpartitioning") == 1


def test_raw_directory_check_is_a_partition_filter(spark, sf001, scratch):
    T.raw(spark, sf001).drop("landed_at").limit(500).write.partitionBy("ano", "mes", "dia").parquet(f"{scratch}/raw")
    accepted, _ = raw_scan.scan_raw_root(spark, f"{scratch}/raw")
    text = _formatted(accepted)
    assert re.search(r"PartitionFilters: \[[^\]]*RLIKE", text)


def test_quote_pages_send_only_extracted_text_to_python(spark, sf001):
    plan = _plan(batch.quote_price_extraction(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_current_rows_read_raw_once(spark, sf001):
    plan = _plan(refine_current(T.raw(spark, sf001)))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_top_weights_and_duplicates_shuffle_once(spark, sf001):
    top = _plan(batch.top_weights_per_day(spark, sf001))
    assert top.count("Exchange hashpartitioning") == 1 and "WindowGroupLimit" in top
    assert _plan(batch.duplicate_snapshot_rows(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_drift_and_rejects_read_their_table_once(spark, sf001):
    for query in (batch.payload_schema_drift, batch.event_record_rejects):
        assert _plan(query(spark, sf001)).count("FileScan") == 1


def test_repairing_shuffles_each_snapshot_once(spark, sf001):
    assert _plan(repaired_history(T.refined(spark, sf001))).count("Exchange") == 1


def test_indexes_are_compared_without_joining_their_dates(spark, sf001):
    assert "Join" not in _plan(batch.index_overlap(spark, sf001))


def test_current_rows_of_a_day_share_a_task_so_that_writing_needs_no_shuffle(spark, sf001):
    with parallel_partition_writes(spark):
        rows = refine_current(T.raw(spark, sf001)).withColumn("task", F.spark_partition_id())
        tasks = {(r["data_pregao"], r["task"]) for r in rows.select("data_pregao", "task").distinct().collect() if r["data_pregao"]}
    assert len(tasks) == len({day for day, _ in tasks}) and len({task for _, task in tasks}) > 1
