"""Edge cases on small rows built here; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carteira.functions.html import first_element_text
from carteira.functions.numbers import br_percentage, br_price, br_quantity
from carteira.operators import aggregates as A
from carteira.operators import  ranking, refine
from carteira.operators import windows as W
from carteira.schemas import ARRIVAL_EVENTS, PAYLOADS, RAW
from carteira.sinks.partitions import land_raw, overwrite_partitions, read_landed_raw
from carteira.sources import raw_scan

D = Decimal


def _values(df, col):
    if isinstance(col, int):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


# -- numbers ----------------------------------------------------------------------------------


def test_quantity_parsing(spark):
    df = spark.createDataFrame([("1.234.567",), ("12,5",), ("",), ("1" * 19,), (" 42 ",), (None,), ("-7",)], "t string")
    assert _values(df.select(br_quantity("t")), 0) == [D(1234567), None, None, None, D(42), None, D(-7)]


def test_percentage_parsing(spark):
    df = spark.createDataFrame([("4,250",), ("1,2345",), ("1.234,5",), ("n/d",), ("-",), ("",), ("1e3",)], "t string")
    assert _values(df.select(br_percentage("t")), 0) == [D("4.250"), D("1.235"), None, None, None, None, None]


def test_price_parsing(spark):
    df = spark.createDataFrame([("336.195,0",), ("R$ 10,0",), ("1.234,5",), ("-",), ("\n  99,5 \n",)], "t string")
    assert _values(df.select(br_price("t")), 0) == [336195.0, None, 1234.5, None, 99.5]


# -- keys and dates ---------------------------------------------------------------------------


def _raw(spark, rows):
    full = [
        (r.get("segment", "S"), r.get("cod"), r.get("asset"), r.get("type"), r.get("part"), r.get("partAcum"),
         r.get("qty"), r.get("index_code", "IDX"), r.get("ano", "2025"), r.get("mes", "07"), r.get("dia"),
         r.get("landed_at", dt.datetime(2025, 7, 20, 12, 0)))
        for r in rows
    ]
    return spark.createDataFrame(full, RAW)


def test_trade_date_and_padding(spark):
    raw = _raw(spark, [{"cod": "A", "mes": "7", "dia": "5"}, {"cod": "B", "mes": "02", "dia": "30"},
                       {"cod": "C", "mes": "123", "dia": "1"}])
    stamped = refine.stamp_trade_date(raw).orderBy("cod")
    assert _values(stamped, "data_pregao") == [dt.date(2025, 7, 5), None, None]
    fixed = refine.stamp_trade_date(raw, as_of=dt.date(2024, 1, 2))
    assert set(_values(fixed, "data_pregao")) == {dt.date(2024, 1, 2)}
    keys = refine.normalize_partition_keys(raw).orderBy("cod").select("mes", "dia").collect()
    assert [tuple(r) for r in keys] == [("07", "05"), ("02", "30"), ("12", "01")]


def test_rename_ignores_case_and_skips_absent(spark):
    df = spark.createDataFrame([("a", "b", "x")], "cod string, partacum string, extra string")
    assert refine.rename_columns(df).columns == ["codigo_bovespa", "percentual_participacao_acumulada", "extra"]


# -- golden snapshot: ten rows, three tickers, four days --------------------------------------

GOLDEN = [
    ("10", "AAAA3", "ALFA", "ON NM", "10,500", "5.000.000.001"),
    ("11", "AAAA3", "ALFA", "ON NM", "11,000", "5.000.000.004"),
    ("14", "AAAA3", "ALFA", "ON NM", "10,000", "5.000.000.010"),
    ("15", "AAAA3", "ALFA", "ON NM", "10,500", "4.000.000.000"),
    ("10", "BBBB3", "BETA", "ON NM", "4,250", "5.000.000.000"),
    ("11", "BBBB3", "BETA", "ON NM", "4,000", "3.000.000.000"),
    ("10", "BBBB4", "BETA", "PN N1", "2,000", "1.000.000.000"),
    ("14", "BBBB4", "BETA", "PN N1", "2,500", "3.000.000.001"),
    ("15", "BBBB4", "BETA", "PN N1", "n/d", ""),
    ("11", "CCCC11", "GAMA", "UNT N2", "0,125", "1.000.000.001"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [{"dia": d, "cod": c, "asset": a, "type": t, "part": p, "partAcum": p, "qty": q} for d, c, a, t, p, q in GOLDEN]
    return refine.refine_snapshots(_raw(spark, rows)).cache()


def _by_row(df, *cols):
    return {(r["codigo_bovespa"], r["dia"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_bands(golden):
    got = _by_row(refine.quantity_bands(golden), refine.BAND_COLUMN)
    expected = ["Muito Alta", "Muito Alta", "Muito Alta", "Alta", "Alta", "Média", "Baixa", "Alta", "Baixa", "Média"]
    assert [got[(c, d)][0] for d, c, *_ in GOLDEN] == expected


def test_golden_changes_gaps_and_moving_average(golden):
    df = W.moving_average(W.observation_gaps(W.daily_changes(golden)), 3)
    got = _by_row(df, "variacao_quantidade_teorica", "variacao_percentual_participacao_acao_anterior", "intervalo",
                  "media_movel_quantidade_teorica")
    expected = [
        (None, None, None, D("5000000001.0000")),
        (D(3), D("0.500"), 1, D("5000000002.5000")),
        (D(6), D("-1.000"), 3, D("5000000005.0000")),
        (D(-1000000010), D("0.500"), 1, D("4666666671.3333")),
        (None, None, None, D("5000000000.0000")),
        (D(-2000000000), D("-0.250"), 1, D("4000000000.0000")),
        (None, None, None, D("1000000000.0000")),
        (D(2000000001), D("0.500"), 4, D("2000000000.5000")),
        (None, None, 1, D("2000000000.5000")),
        (None, None, None, D("1000000001.0000")),
    ]
    assert [got[(c, d)] for d, c, *_ in GOLDEN] == expected


def test_moving_average_rejects_zero_periods(golden):
    with pytest.raises(ValueError):
        W.moving_average(golden, 0)


def test_golden_summary_by_type(golden):
    got = {r[0]: tuple(r[1:]) for r in A.summary_by_type(golden).collect()}
    assert got["ON NM"] == (D(27000000015), D("4500000002.5000"), D("50.250"), D("8.3750000"))
    assert got["PN N1"] == (D(4000000001), D("2000000000.5000"), D("4.500"), D("2.2500000"))
    assert got["UNT N2"] == (D(1000000001), D("1000000001.0000"), D("0.125"), D("0.1250000"))


def test_golden_days(golden):
    assert _values(A.trading_days(golden), 0) == [dt.date(2025, 7, d) for d in (10, 11, 14, 15)]
    assert [tuple(r) for r in A.rows_per_day(golden).collect()] == [
        (dt.date(2025, 7, 10), 3), (dt.date(2025, 7, 11), 3), (dt.date(2025, 7, 14), 2), (dt.date(2025, 7, 15), 2)
    ]


def test_golden_report(golden):
    rows = ranking.top_by_mean_weight(golden, 20).collect()
    assert [r["nome_acao"] for r in rows] == ["ALFA", "BETA", "GAMA"]
    alfa, beta, gama = rows
    assert alfa["percentual_participacao_acao_mean"] == pytest.approx(10.5)
    assert alfa["percentual_participacao_acao_std"] == pytest.approx(0.408248, abs=1e-6)
    assert alfa["quantidade_teorica_std"] == pytest.approx(500000002.5, abs=0.01)
    assert beta["percentual_participacao_acao_std"] == pytest.approx(1.106327, abs=1e-6)
    assert beta["quantidade_teorica_std"] == pytest.approx(1632993161.86, abs=0.01)
    assert gama["percentual_participacao_acao_std"] is None and gama["quantidade_teorica_std"] is None


def test_null_keys(spark, golden):
    with_null = golden.unionByName(golden.limit(1).withColumn("nome_tipo_acao", F.lit(None)).withColumn("nome_acao", F.lit(None)))
    assert None in _values(A.summary_by_type(with_null), "nome_tipo_acao")
    assert None not in _values(A.stock_stats(with_null), "nome_acao")


def test_top_weights_and_concentration_with_copies(spark, golden):
    doubled = golden.unionByName(golden.where("codigo_bovespa = 'AAAA3' and dia = '10'"))
    top = ranking.top_weights_per_day(doubled, 3).where("data_pregao = '2025-07-10'").orderBy("rank").collect()
    assert [(r["rank"], r["codigo_bovespa"]) for r in top] == [(1, "AAAA3"), (2, "AAAA3"), (3, "BBBB3")]
    conc = A.weight_concentration(doubled).where("data_pregao = '2025-07-10'").first()
    assert conc["n_weighted"] == 4 and conc["top3_weight"] == D("25.250")
    assert conc["hhi"] == pytest.approx(2 * 0.105**2 + 0.0425**2 + 0.02**2)


# -- payload triage and records -------------------------------------------------------------


def _payloads(spark, texts):
    rows = [(i, "IDX", dt.date(2025, 7, 10), dt.datetime(2025, 7, 10, 12, i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, PAYLOADS)


# -- arrival events -------------------------------------------------------------------------


def _events(spark, texts):
    rows = [(i, dt.datetime(2025, 7, 10, 12, i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ARRIVAL_EVENTS)


# -- HTML -----------------------------------------------------------------------------------


@pytest.mark.parametrize(
    "html,expected",
    [
        ('<div class="x" data-test="instrument-price-last"><span>99.999</span>,<span>9</span></div>', "99.999,9"),
        ('<div data-test="instrument-price-last">1,0</div><div data-test="instrument-price-last">2,0</div>', "1,0"),
        ('<!-- <div data-test="instrument-price-last">1,0</div> --><p>x</p>', None),
        ("<script>var t='<div data-test=\"instrument-price-last\">1,0</div>';</script>", None),
        ("<p>no price</p>", None),
        ("<DIV DATA-TEST='instrument-price-last'>\n 7,5 \n</DIV>", "\n 7,5 \n"),
        ('<div data-test="INSTRUMENT-PRICE-LAST">1,0</div>', None),
        ('<div data-test="instrument-price-last"><div>1</div>,<div>5</div></div>tail', "1,5"),
        ('<div data-test="instrument-price-last">R&#36; 3&amp;4</div>', "R$ 3&4"),
        ('<div data-test="instrument-price-last"></div>', ""),
        ('<span data-test="instrument-price-last">1,0</span>', None),
    ],
)
def test_first_element_text(spark, html, expected):
    df = spark.createDataFrame([(html,)], "html string")
    assert df.select(first_element_text("html")).first()[0] == expected


# -- writes, scans and catalog ---------------------------------------------------------------


def test_landing_replaces_only_index_days(spark, scratch):
    root = f"{scratch}/raw"
    day10 = _raw(spark, [{"cod": "A", "dia": "10", "part": "1,0", "landed_at": dt.datetime(2025, 7, 10, 12)}])
    day11 = _raw(spark, [{"cod": "B", "dia": "11", "part": "2,0", "landed_at": dt.datetime(2025, 7, 11, 12)},
                         {"cod": "B", "dia": "11", "index_code": "OTHER", "landed_at": dt.datetime(2025, 7, 11, 12)}])
    fixed11 = _raw(spark, [{"cod": "C", "dia": "11", "part": "3,0", "landed_at": dt.datetime(2025, 7, 12, 12)}])
    for batch in (day10, day11, fixed11):
        land_raw(batch, root)
    got = sorted((r["index_code"], r["dia"], r["cod"]) for r in read_landed_raw(spark, root).collect())
    assert got == [("IDX", "10", "A"), ("IDX", "11", "C"), ("OTHER", "11", "B")]
    land_raw(fixed11, root)
    assert read_landed_raw(spark, root).count() == 3


def test_overwrite_partitions_keeps_other_days(spark, scratch, golden):
    folder = f"{scratch}/refined"
    overwrite_partitions(golden, folder)
    fix = golden.where("dia = '11'").limit(1).withColumn("nome_acao", F.lit("FIXED"))
    assert overwrite_partitions(fix, folder) is fix
    back = spark.read.parquet(folder)
    assert back.where("dia = '11'").count() == 1 and back.where("dia = '10'").count() == 3


def test_scan_refuses_malformed_directories(spark, scratch):
    root = f"{scratch}/raw"
    rows = _raw(spark, [{"cod": "A", "dia": "10"}, {"cod": "B", "mes": "7", "dia": "11"}]).drop("landed_at")
    rows.write.partitionBy("ano", "mes", "dia").parquet(root)
    accepted, refused = raw_scan.scan_raw_root(spark, root)
    assert _values(accepted, "cod") == ["A"]
    assert [tuple(r) for r in refused.collect()] == [("2025", "7", "11")]
    assert _values(raw_scan.scan_raw_directory(spark, root, f"{root}/ano=2025/mes=07/dia=10"), "mes") == ["07"]
    with pytest.raises(ValueError):
        raw_scan.scan_raw_directory(spark, root, f"{root}/ano=2025/mes=7/dia=11")
