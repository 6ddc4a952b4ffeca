"""The whole pipeline over a small folder of documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from carteira.llm.queries import tokenizer_spec

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, toxic int"


def test_documents_become_packed_sequences(spark, scratch):
    rng = random.Random(5)

    def text(count):
        return " ".join("".join(rng.choices("aeiourstnl", k=rng.randint(3, 7))) for _ in range(count))

    plain = {i: text(80) for i in range(30)}
    toxic = {i: f"{text(20)} vilword {text(5)} badterm {text(20)}" for i in range(100, 130)}
    shared, first, second = text(70), text(60), text(60)  # enough text of their own not to be near copies
    near = plain[1].split()
    near[40] = "changed"
    extra = {200: plain[0], 201: " ".join(near), 202: f"{first} {shared} one", 203: f"{second} {shared} two", 204: "", 205: None, 206: text(6000)}
    rows = [(i, "web", "en", len(t or ""), t, 0) for i, t in (plain | toxic | extra).items()] + [(None, None, None, None, "no id", None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in plain | toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces = {}
    for r in corpus_pipeline.run(spark, scratch).orderBy("doc_id", "start").collect():
        pieces.setdefault(r["doc_id"], []).append(np.frombuffer(r["tokens"], "<u4"))
    got = {i: np.concatenate(parts).tolist() for i, parts in pieces.items()}
    library = Tokenizer.from_str(tokenizer_spec())
    # An empty and a null text are equal, and copies leave the document of the smallest id.
    expected = plain | {202: f"{first} one", 203: f"{second} two", 204: "", 206: extra[206], None: "no id"}
    assert set(got) == set(expected)
    for i, kept in expected.items():
        assert got[i] == [*library.encode(kept, add_special_tokens=False).ids, 2], i
