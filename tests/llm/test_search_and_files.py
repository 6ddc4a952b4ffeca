"""Search, token files and the dataset manifest against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from carteira.llm import manifest, search, token_files
from carteira.llm.queries import tokenizer_spec
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, term long, tree string, place int, id string, row string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def table(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t), 1, "t", 2, "y", "z") for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]

    def text(n):
        return " ".join(vocabulary[int(300 * rng.random() ** 3)] for _ in range(n))

    rows = [(i, text(rng.randint(1, 120)), rng.choice(["en", "fr", None])) for i in range(0, 800, 2)]
    rows += [(i + 1, t, lang) for i, t, lang in rows[:80]]  # equal texts, so equal scores
    rows += [(901, None, "en"), (902, "", "de"), (903, " \n!! ", None), (904, "A_b-Ç9 ab" * 3, "fr"), (905, text(30_000), "en"), (0, rows[0][1], rows[0][2])]
    return rows


def best(rows, query, k):
    texts = [(i, Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(t or ""))) for i, t, _ in rows]
    texts = [(i, c) for i, c in texts if c]
    count, length = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    scores = []
    for i, c in texts:
        m = 50 + 50 * sum(c.values()) * count // length
        terms = {re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(query or "")}
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) for t in terms}
        score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
        scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k] if s]


@pytest.mark.parametrize("shard_rows", [search.SHARD_ROWS, 60])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "QUERIES", 4)
    queries = {1: rows[0][1], 2: "ab B a, é", 3: "", 4: None, 5: "unknownword", 6: rows[7][1] + rows[9][1], 7: "Ç9 a_B", 8: rows[-2][1][:500]}
    asked = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    got = search.search(search.build_index(table(spark, rows)), asked, k=20).collect()
    for item, text in queries.items():
        own = sorted((r for r in got if r["item_id"] == item), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(r["doc_id"], r["score"]) for r in own] == best(rows, text, 20), item


@pytest.mark.parametrize("short", [0, 0.1, 2])
def test_skipping_loses_no_document(monkeypatch, short):
    monkeypatch.setattr(search, "SHORT", short)
    monkeypatch.setattr(search, "STRETCH", 40)
    rng = np.random.default_rng(2)
    for _ in range(100):
        count, k, kept = int(rng.integers(1, 300)), int(rng.integers(1, 12)), np.zeros(0, np.int64)
        everything = []
        for _ in range(3):  # shards, one after another
            lists = []
            for _ in range(int(rng.integers(1, 7))):
                held = np.flatnonzero(rng.random(count) < rng.random() ** 3)
                if len(held):
                    lists.append((held, rng.integers(1, 2 + rng.integers(0, 30), len(held))))
            if not lists:
                continue
            total = sum(np.bincount(d, s, count) for d, s in lists).astype(np.int64)
            everything = np.sort(np.append(everything, total[total > 0]))[-k:]
            documents, scores, kept = search.answer(lists, count, kept, k)
            wanted = [d for d in np.lexsort((np.arange(count), -total))[:k].tolist() if total[d] and (len(everything) < k or total[d] >= everything[0])]
            assert documents.tolist() == wanted and scores.tolist() == total[wanted].tolist()
            assert kept.tolist() == everything.tolist()


def test_searching_nothing(spark, rows):
    asked = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert search.search(search.build_index(table(spark, [])), asked).count() == 0
    assert search.search(search.build_index(table(spark, rows)), asked.limit(0)).count() == 0


def test_token_files_hold_all_ids_in_order(spark, rows, scratch):
    library = Tokenizer.from_str(tokenizer_spec())
    token_files.write_tokens(table(spark, rows), f"{scratch}/tokens", tokenizer_spec())
    back = token_files.read_tokens(spark, f"{scratch}/tokens")
    got = back.withColumn("crc", token_files.tokens_crc32("tokens")).orderBy("start").collect()
    expected = Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t, _ in rows)
    assert Counter((r["doc_id"], tuple(r["tokens"])) for r in got) == expected
    assert [r["doc_id"] for r in got] == sorted(i for i, _, _ in rows)
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["tokens"]))
        assert r["crc"] == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in r["tokens"]))
        start += r["n_tokens"]

    looked_up = back.where(F.col("doc_id") == 904)
    assert looked_up.count() == 1
    jvm = spark._jvm
    plan = looked_up._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(doc_id,904)" in plan
    files = [f.removeprefix("file:") for f in back.inputFiles()]
    assert sum(orc.ORCFile(f).nrows for f in files) == len(rows)
    path = jvm.org.apache.hadoop.fs.Path(files[0])
    reader = jvm.org.apache.orc.OrcFile.createReader(path, jvm.org.apache.orc.OrcFile.readerOptions(jvm.org.apache.hadoop.conf.Configuration()))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    assert any("BLOOM" in str(s.getKind()) for s in footer.getStreamsList())


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_tokens(table(spark, []), f"{scratch}/none", tokenizer_spec())
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of a tree and each leaf's siblings, level by level."""
    siblings, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(places):
            if at ^ 1 < len(leaves):
                siblings[i].append(leaves[at ^ 1])
        leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
        places = [p // 2 for p in places]
    return leaves[0], siblings


@pytest.mark.parametrize("height", [3, 12])
def test_manifest_proves_every_document(spark, rows, height):
    docs = table(spark, rows)
    leaf = manifest.digest_of(*[F.col(c) for c in ("doc_id", "lang", "n_chars", "text")])
    got = manifest.prove_documents(docs.withColumn("leaf", leaf), height=height).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    languages = sorted({lang for _, _, lang in rows}, key=lambda x: (x is not None, x))
    own = {lang: sorted((i, digest(*map(field, (i, lang, None if t is None else len(t), t)))) for i, t, x in rows if x == lang) for lang in languages}
    trees = {lang: tree([d for _, d in own[lang]]) for lang in languages}
    root, above = tree([trees[lang][0] for lang in languages])
    expected = Counter(
        (i, d, trees[lang][0], root, "".join(siblings + above[n]))
        for n, lang in enumerate(languages) for (i, d), siblings in zip(own[lang], trees[lang][1])
    )
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], "".join(s["left"] + s["right"] for s in r["path"])) for r in got) == expected
    assert {r["folded"] for r in got} == {root}


def test_manifest_of_small_tables(spark):
    def prove(rows):
        return manifest.prove_documents(table(spark, rows).select("doc_id", "lang", manifest.digest_of(F.col("text")).alias("leaf"))).collect()

    assert prove([]) == []
    (only,) = prove([(1, None, None)])
    assert only["root"] == only["subroot"] == only["leaf"] == digest("-") and only["path"] == []


@pytest.mark.parametrize("levels", [1, 2, 5, 13])
def test_layout_stores_every_node_once_and_halves_together(levels):
    places = manifest.layout(levels)
    assert sorted(p for level in places for p in level.tolist()) == list(range(2**levels - 1))
    top = levels // 2
    assert not top or max(p for level in places[:top] for p in level.tolist()) == 2**top - 2
