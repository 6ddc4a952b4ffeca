"""Scanning landed raw day directories.

Directories follow ``<root>/ano=YYYY/mes=MM/dia=DD/``.  Keys come from the
path (as text, zeros kept) and are validated: a directory whose keys are not
exactly 4, 2 and 2 digits is refused.  The check is a filter on partition
columns only, so Spark prunes refused directories at listing time and never
opens their files.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from carteira.functions.dates import keys_are_wellformed
from carteira.schemas import RAW_FILE

log = logging.getLogger(__name__)

DAY_DIRECTORY = re.compile(r"ano=(\d{4})/mes=(\d{2})/dia=(\d{2})/?$")


def _reader(spark: SparkSession, root: str):
    return spark.read.schema(RAW_FILE).option("basePath", root.rstrip("/") + "/")


def scan_raw_root(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted directories, refused directories as ano/mes/dia text)."""
    df = _reader(spark, root).parquet(root).select(*RAW_FILE.fieldNames())
    ok = keys_are_wellformed()
    accepted = df.where(ok)
    refused = df.where(~ok).select("ano", "mes", "dia").distinct()
    return accepted, refused


def scan_raw_directory(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """Rows of one explicit day directory; a path without 4/2/2-digit keys raises ValueError."""
    if not DAY_DIRECTORY.search(directory.rstrip("/")):
        raise ValueError(f"cannot read ano, mes and dia from path: {directory}")
    return _reader(spark, root).parquet(directory).select(*RAW_FILE.fieldNames())


def report_refused(refused: DataFrame) -> list[str]:
    """Log and return the refused directories (a small list of keys)."""
    names = [f"ano={r['ano']}/mes={r['mes']}/dia={r['dia']}" for r in refused.collect()]
    for n in names:
        log.warning("refusing malformed raw directory %s", n)
    return names
