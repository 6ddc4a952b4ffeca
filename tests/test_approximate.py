"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from carteira.plans import batch
from carteira.sources import tables as T


def test_weight_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["nome_tipo_acao"]: r for r in batch.approx_weight_quantiles(spark, sf001).collect()}
    weights = defaultdict(list)
    for r in T.refined(spark, sf001).select("nome_tipo_acao", "percentual_participacao_acao").collect():
        weights[r[0]].append(r[1])
    assert set(got) == set(weights)
    for key, values in weights.items():
        present = sorted(v for v in values if v is not None)
        n = len(present)
        assert got[key]["n_weights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(present) if x == v]
            assert ranks, (key, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (key, col)


def test_distinct_tickers_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in T.refined(spark, sf001).select("data_pregao", "codigo_bovespa").collect():
        rows[r[0]] += 1
        if r[1] is not None:
            exact[r[0]].add(r[1])
    for r in batch.approx_distinct_tickers_per_day(spark, sf001).collect():
        assert r["n_rows"] == rows[r["data_pregao"]]
        true = len(exact[r["data_pregao"]])
        assert abs(r["n_tickers"] - true) <= 0.05 * true
