"""Daily, repair and per-stock jobs on small hand-written tables.  All companies and payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
import uuid
from decimal import Decimal as D

import pytest
from carteira.operators.history import missing_snapshot_days
from carteira.operators.profile import profile_columns
from carteira.operators.register import ticker_register
from carteira.operators.windows import ticker_timeline
from carteira.schemas import PAYLOADS, RAW, REFINED
from carteira.sources import csv as csvsrc


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def refined_row(ticker, weight, date, index="IBX", quantity=10, name="ACME", kind="ON", segment="Energia", stamped=None):
    """A refined row of the snapshot of ``date``, published under ``stamped``."""
    year, month, number = date.split("-")
    weight = None if weight is None else D(weight)
    return (segment, ticker, name, kind, weight, weight, None if quantity is None else D(quantity), index, year, month, number, day(stamped or date))


def refined(spark, *rows):
    return spark.createDataFrame(rows, REFINED)


def payload(number, date, tickers, index="IBX", hour=12):
    results = [{"segment": "Energia", "cod": t, "asset": "ACME", "type": "ON", "part": w, "partAcum": w, "theoricalQty": "1.000"} for t, w in tickers]
    return number, index, day(date), dt.datetime.fromisoformat(f"{date} {hour}:00"), json.dumps({"results": results})


@pytest.fixture()
def database():
    return f"jobs_{uuid.uuid4().hex[:8]}"


def listing(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_missing_days_between_before_and_after_snapshots(spark):
    raw = spark.createDataFrame([(*[None] * 7, i, "2024", m, d, dt.datetime(2024, 1, 1)) for i, m, d in
                                 (("IBX", "5", "3"), ("IBX", "05", "03"), ("IBX", "02", "30"), ("FULL", "05", "01"))], RAW)
    kept = refined(spark, refined_row("AAA3", 1, "2024-05-06", stamped="2024-05-20"), refined_row("AAA3", 1, "2024-05-02", index="FULL"))
    def empty(n, d, i="IBX"):
        return n, i, day(d), dt.datetime(2024, 6, 1), "{}"

    fetched = spark.createDataFrame(
        [payload(1, "2024-05-01", [("A", "1")]), payload(2, "2024-05-05", [("A", "1")]), payload(3, "2024-05-05", [("A", "1")]), empty(4, "2024-05-04"),
         payload(5, "2024-05-06", [("A", "1")]), empty(6, "2024-05-08"), payload(7, "2024-05-09", [("A", "1")], "NEW"), empty(8, "2024-05-10", "NEW")], PAYLOADS
    )
    assert listing(missing_snapshot_days(raw, kept, fetched), "*") == [
        ("IBX", day("2024-05-01"), day("2024-05-02"), 2, 1), ("IBX", day("2024-05-04"), day("2024-05-05"), 2, 1),
        ("IBX", day("2024-05-07"), day("2024-05-08"), 2, 0), ("NEW", day("2024-05-09"), day("2024-05-10"), 2, 1),
    ]


def test_profile_of_an_export(spark, scratch):
    rows = [("07", "1.5", "x", "", "9223372036854775808"), ("7", "+1.50", "1", None, "1"), (None, "-2", "2", "", "1"), ("-3", ".5", "a,\"b\"\nc", None, "")]
    csvsrc.export_csv(spark.createDataFrame(rows, "whole string, `plain.number` string, words string, nothing string, large string"), f"{scratch}/csv")
    got = {r["col_name"]: tuple(r)[2:] for r in profile_columns(csvsrc.read_csv_text(spark, f"{scratch}/csv")).collect()}
    assert got["whole"] == ("integer", 3, 2, pytest.approx(11 / 3), pytest.approx(100 / 3 ** 0.5 / 10), -3.0, 7.0)
    assert got["plain.number"] == ("double", 4, 3, pytest.approx(0.375), pytest.approx(1.6520189), -2.0, 1.5)
    assert got["words"] == ("string", 4, 4, None, None, None, None)
    assert got["nothing"] == ("string", 0, 0, None, None, None, None)
    assert got["large"][:3] == ("double", 3, 2)


def test_register_takes_the_latest_values(spark):
    composed, decomposed = (unicodedata.normalize(form, "A\u00c7O") for form in ("NFC", "NFD"))
    rows = refined(
        spark, refined_row("AAA3", 1, "2024-05-01", name="OLD", kind="ON"), refined_row("AAA3", 1, "2024-05-02", name=f" {decomposed} ", kind=None, segment="B"),
        refined_row("AAA3", 1, "2024-05-02", name=composed, kind=None, segment="A"), refined_row("AAA3", 1, "2024-05-03", name="  ", kind=None, segment=None),
        refined_row("AAA4", 1, "2024-05-01", name=composed), refined_row("NIL3", 1, "2024-05-01", name=None), refined_row(None, 1, "2024-05-01"),
    )
    assert listing(ticker_register(rows), "*") == [
        ("AAA3", composed, "ON", "A", 4, 2), ("AAA4", composed, "ON", "Energia", 1, 2), ("NIL3", None, "ON", "Energia", 0, None),
    ]


def test_timeline_of_a_stock_over_indexes(spark):
    rows = refined(
        spark, refined_row("A", 1, "2024-05-01", quantity=10), refined_row("A", 2, "2024-05-01", "IDIV", quantity=11), refined_row("A", 2, "2024-05-01", "IDIV", quantity=11),
        refined_row("A", None, "2024-05-03", quantity=None), refined_row("A", 3, "2024-05-04", quantity=20), refined_row(None, 3, "2024-05-04"),
    )
    assert listing(ticker_timeline(rows, 2), "*") == [
        ("A", day("2024-05-01"), 2, D("1.6666667"), D("10.6667"), None, None, None, D("10.6667")),
        ("A", day("2024-05-03"), 1, None, None, None, None, 2, D("10.6667")),
        ("A", day("2024-05-04"), 1, D(3), D(20), None, None, 1, D(20)),
    ]
    with pytest.raises(ValueError):
        ticker_timeline(rows, 0)
