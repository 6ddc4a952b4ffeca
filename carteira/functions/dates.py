"""Date helpers: trade dates from partition keys, padded keys, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_date(ano="ano", mes="mes", dia="dia") -> Column:
    """The calendar date of year/month/day key text, NULL when invalid.

    The year must be four digits; month and day one or two digits.  Impossible
    dates (``2025-02-30``) are NULL rather than an error.
    """
    # concat_ws skips NULLs, so a missing key leaves fewer than three parts and
    # fails the gate; the cast itself rejects impossible days.
    text = F.concat_ws("-", _col(ano), _col(mes), _col(dia))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), text.try_cast("date"))


def keys_are_wellformed(ano="ano", mes="mes", dia="dia") -> Column:
    """True when the keys are exactly 4, 2 and 2 digits (a landed directory's form)."""
    return (
        _col(ano).rlike(r"^[0-9]{4}$")
        & _col(mes).rlike(r"^[0-9]{2}$")
        & _col(dia).rlike(r"^[0-9]{2}$")
    )


def pad2(c) -> Column:
    """Left-pad to exactly two characters; longer text is cut to two (lpad's rule)."""
    return F.lpad(_col(c).cast("string"), 2, "0")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def date_keys(d) -> list[Column]:
    """ano, mes, dia text (4, 2 and 2 digits) of a date column."""
    d = _col(d)
    return [
        F.date_format(d, "yyyy").alias("ano"),
        F.date_format(d, "MM").alias("mes"),
        F.date_format(d, "dd").alias("dia"),
    ]
