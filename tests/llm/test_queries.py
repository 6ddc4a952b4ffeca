"""The columns that the corpus queries derive from their operators, over a whole small table."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carteira.llm import queries
from tests.llm.test_search_and_files import best, digest, tree


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(folder):
    return sorted(pq.read_table(f"{folder}/documents.parquet").to_pylist(), key=lambda r: r["doc_id"])


def test_token_files(spark, folder, documents):
    library = Tokenizer.from_str(queries.tokenizer_spec())
    expected, start = [], 0
    for r in documents:
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.token_files_written(spark, folder).collect()) == expected


def test_benchmark_search(spark, folder, documents):
    rows = [(r["doc_id"], r["text"], None) for r in documents]
    got = {}
    for r in queries.benchmark_search(spark, folder).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        assert got.get(item["item_id"], []) == best(rows, item["text"], 50), item["item_id"]


def test_changed_documents_fail_their_proof(spark, folder, documents):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def leaf(r, more=0):
        return digest(*map(field, (r["doc_id"], r["source"], r["lang"], None if r["n_chars"] is None else r["n_chars"] + more, r["text"])))

    languages = sorted({r["lang"] for r in documents}, key=lambda x: (x is not None, x))
    own = {x: [r for r in documents if r["lang"] == x] for x in languages}
    trees = {x: tree([leaf(r) for r in own[x]]) for x in languages}
    root, above = tree([trees[x][0] for x in languages])
    expected = {}
    for n, lang in enumerate(languages):
        for r, siblings in zip(own[lang], trees[lang][1]):
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and r["n_chars"] is not None
            expected[r["doc_id"]] = (leaf(r), trees[lang][0], root, digest(*siblings, *above[n]), not changed)
    got = queries.verified_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got} == expected
    assert all((r["folded_root"] == root) == r["verified"] for r in got) and len(got) == len(documents)
