"""Property tests: Brazilian number text round-trips through the parsers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from carteira.functions.numbers import br_percentage, br_price, br_quantity


def br_grouped(n: int) -> str:
    return f"{n:,}".replace(",", ".")


quantities = st.integers(min_value=0, max_value=10**18 - 1)
weights = st.decimals(min_value=Decimal("0"), max_value=Decimal("999999999999.999"), places=3)


@settings(max_examples=1, deadline=None)
@given(st.lists(quantities, min_size=50, max_size=50), st.lists(weights, min_size=50, max_size=50))
def test_round_trip(spark, qs, ws):
    rows = [(br_grouped(q), str(w).replace(".", ","), br_grouped(int(w)) + "," + f"{w:.3f}".split(".")[1]) for q, w in zip(qs, ws)]
    df = spark.createDataFrame(rows, "q string, w string, p string")
    out = df.select(br_quantity("q").alias("q"), br_percentage("w").alias("w"), br_price("p").alias("p")).collect()
    for (q, w), r in zip(zip(qs, ws), out):
        assert r["q"] == Decimal(q)
        assert r["w"] == w
        assert r["p"] == float(w)
