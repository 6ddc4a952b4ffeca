"""Brazilian-formatted number text to typed columns.

The source writes numbers with ``.`` grouping thousands and ``,`` marking
decimals.  Each parser first rewrites the separators, then accepts only a
plain signed decimal literal (a regular expression gate), so text such as
``n/d``, ``-``, ``R$ 10,0`` or ``1e3`` becomes NULL instead of a surprising
number.  All of it runs as built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carteira.schemas import QUANTITY, WEIGHT

# A whole number of at most 18 digits with an optional sign.
WHOLE_18 = r"^\s*([+-]?[0-9]{1,18})\s*$"
# A decimal number with at most 15 integer digits and at most one point.
DECIMAL_15 = r"^\s*([+-]?(?:[0-9]{1,15}(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# A decimal number of any length with at most one point.
DECIMAL_ANY = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _gated(text: Column, pattern: str, to_type) -> Column:
    # regexp_extract yields '' when the gate fails, and try_cast('') is NULL.
    return F.regexp_extract(text, pattern, 1).try_cast(to_type)


def br_quantity(c) -> Column:
    """``"1.234.567"`` -> 1234567 as DECIMAL(18,0); a decimal comma gives NULL."""
    return _gated(F.translate(_col(c), ".", ""), WHOLE_18, QUANTITY)


def br_percentage(c) -> Column:
    """``"4,250"`` -> 4.250 as DECIMAL(18,3), rounded half up; thousands separators give NULL."""
    return _gated(F.translate(_col(c), ",", "."), DECIMAL_15, WEIGHT)


def br_price(c) -> Column:
    """``"336.195,0"`` -> 336195.0 as DOUBLE; currency signs or dashes give NULL."""
    return _gated(F.translate(_col(c), ",.", "."), DECIMAL_ANY, "double")


def parses_as_quantity(c) -> Column:
    return F.translate(_col(c), ".", "").rlike(WHOLE_18)


def parses_as_percentage(c) -> Column:
    return F.translate(_col(c), ",", ".").rlike(DECIMAL_15)
