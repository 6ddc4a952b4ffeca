"""Every batch query equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from carteira.plans import batch
from tests.compare import SQL_DIR, diff, reference_sql

# Approximate queries are checked against their exact SQL with a tolerance elsewhere.
APPROXIMATE = {"approx_weight_quantiles", "approx_distinct_tickers_per_day"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in APPROXIMATE and hasattr(batch, p.stem))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    cols, ref_cols, extra, missing = diff(df, sf001, reference_sql(name))
    assert cols == ref_cols
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in DuckDB, e.g. {list(missing)[:3]}"
    )
