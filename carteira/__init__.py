"""carteira: Spark jobs for daily stock-index composition data.

The package turns fetched index-composition payloads, object-arrival
notifications and quote pages into date-partitioned raw and refined tables,
converts Brazilian-formatted numbers into typed columns, and computes
summaries, window analytics, rankings and data-quality audits over the
refined history.  Every transform is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans, prunes and pushes down
the whole pipeline.

Layout:

- ``functions``  column expressions (number, date, JSON, URL and HTML parsing)
- ``operators``  DataFrame transforms (refining, aggregates, windows, audits)
- ``sources``    readers and catalog tables (raw scans, CSV, external tables)
- ``sinks``      partition-aware writers (landing, overwrite, publish, CSV export)
- ``plans``      multi-step batch jobs (ingest, refresh, backfill, incremental stats)
- ``streaming``  Structured Streaming jobs with checkpointed progress
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
