"""Toxicity scores learned by weak supervision.

Voters are words, and beginnings of words, that stand out in toxic or in clean
texts of a labelled sample: a lexicon, and patterns that catch inflected forms.
Some say much, others little.  A generative label model estimates how accurate
each voter is and which voters repeat each other, and gives every sampled text a
posterior.  A linear classifier over words and beginnings is trained on those
posteriors and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm import text as tx

# Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 2500
# Bytes of a text that the model is fitted on, at most; texts of any length are scored.
LONGEST = 1 << 16
VOTERS = 300
# Texts that a term occurs in at least.  A fixed number, so that a language with few toxic texts has voters too.
SUPPORT = 3
TERMS = 1200
# Logarithmic odds that a voter has at least in the labelled sample, and those of a text on which no voter speaks.
LEAST_ODDS, SILENT_ODDS = 3.5, -3.0
# Weight of the labels' rates, beside those estimated from all votes, in a voter's accuracy.
PRIOR = 1.0
# Voters whose votes correlate more, within a class, say the same thing; words of one language correlate less.
SAME_VOTE = 0.6
# Bytes of a word that make its beginnings.
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class Model:
    """Weights of terms (sorted hashes) and the score of a text without any."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of their beginnings, each with the row that they stand in."""
    words, rows = tx.word_hashes(data, offsets, tx.LETTERS)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    yield row, words
    begins, ends = tx.word_spans(data, offsets, tx.LETTERS)
    size, total = ends - begins, np.zeros(len(begins), dtype=np.uint64)
    for k in range(max(BEGINNINGS)):
        if k in BEGINNINGS:
            yield row[size >= k], tx.mix(total[size >= k] + np.uint64(k))
        fits = size > k
        total[fits] = total[fits] * np.uint64(tx.STEP) + tx.LETTERS[data[begins[fits] + k]]
    yield row[size > k], tx.mix(total[size > k] + np.uint64(k + 1))


def _presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of a small list of texts."""
    data, offsets = tx.flat(pa.array(texts, pa.string()))
    rows, terms = [], []
    for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
        for row, term in terms_of(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]):
            _, first = np.unique(tx.mix(term + row.astype(np.uint64) * np.uint64(tx.STEP)), return_index=True)
            rows.append(row[first] + i)
            terms.append(term[first])
    return np.concatenate(rows), np.concatenate(terms)


def _dense(rows: np.ndarray, terms: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
    """Texts by chosen terms, 1 where the term occurs."""
    at = np.minimum(np.searchsorted(chosen, terms), len(chosen) - 1)
    hit = chosen[at] == terms
    out = np.zeros((count, len(chosen)), dtype=np.float32)
    out[rows[hit], at[hit]] = 1
    return out


def label_model(votes: np.ndarray, known: np.ndarray, toxic_share: float, steps: int = 25) -> np.ndarray:
    """Posterior probability of each text, from binary votes.

    Expectation maximisation over how often each voter speaks in toxic and in
    clean texts; ``known`` holds first estimates of both rates, by row.  A silent
    voter abstains, since most words belong to one language, and a text without
    votes counts as clean.  Voters that agree more than their accuracies explain
    share one vote: each counts in inverse proportion to its correlations with
    the others.  The sample may hold more toxic texts than a corpus does, so the
    result assumes ``SILENT_ODDS`` instead of the sample's own share.
    """
    votes, heard = votes.astype(np.float32), votes.any(axis=1)
    rates, share, prior = known, np.ones(votes.shape[1]), PRIOR * len(votes)
    for _ in range(steps):
        evidence = votes @ (share * np.log(rates[0] / rates[1]))
        odds = np.where(heard, evidence + np.log(toxic_share / (1 - toxic_share)), SILENT_ODDS)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        toxic_share = np.clip(posterior.mean(), 0.001, 0.999)
        weight = np.stack([posterior, 1 - posterior])
        rates = (weight @ votes + prior * known) / (weight.sum(axis=1, keepdims=True) + prior)
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        share = 1 / (1 + np.where(correlation > SAME_VOTE, correlation, 0).sum(axis=1))
    odds = votes @ (share * np.log(rates[0] / rates[1])) + SILENT_ODDS
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """A model from labelled texts; without texts of both classes it scores everything 0."""
    none = Model(np.zeros(0, np.uint64), np.zeros(0, np.float32), -10.0)
    if not toxic.any() or toxic.all():
        return none
    rows, terms = _presence(texts)
    names, where = np.unique(terms, return_inverse=True)
    bad = np.bincount(where, toxic[rows], len(names))
    good = np.bincount(where, ~toxic[rows], len(names))
    known = np.stack([(bad + 0.3) / (toxic.sum() + 0.6), (good + 0.3) / ((~toxic).sum() + 0.6)])
    odds = np.log(known[0] / known[1])
    # Evidence grows with the odds and the number of texts behind them.
    behind = np.where(odds > 0, bad, good)
    evidence = np.where((behind >= SUPPORT) & (np.abs(odds) > LEAST_ODDS), np.abs(odds) * np.sqrt(behind), 0)
    ranked = np.argsort(-evidence, kind="stable")
    ranked = ranked[evidence[ranked] > 0]
    if not len(ranked):
        return none
    voters = np.sort(ranked[:VOTERS])
    posterior = label_model(_dense(rows, terms, names[voters], len(texts)), known[:, voters], toxic.mean())

    chosen = np.sort(names[ranked[:TERMS]])
    x = _dense(rows, terms, chosen, len(texts))
    posterior = posterior.astype(np.float32)
    weights, bias = np.zeros(len(chosen), np.float32), np.float32(-1)
    speed, speed_bias = np.full(len(chosen), 1e-8, np.float32), np.float32(1e-8)
    for _ in range(1000):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - posterior
        slope, slope_bias = x.T @ error / len(x) + 1e-5 * weights, error.mean()
        speed, speed_bias = speed + slope**2, speed_bias + slope_bias**2
        weights, bias = weights - 0.3 * slope / np.sqrt(speed), bias - 0.3 * slope_bias / np.sqrt(speed_bias)
    return Model(chosen, weights.astype(np.float32), float(bias))


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, size: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """At most ``size`` texts of each class of at most ``LONGEST`` bytes, the same ones in every run."""
    known = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("of_id"), (F.col("toxic") == 1).alias("label")).distinct()
    order = F.xxhash64("of_id", F.lit(1))
    picked = known.where("label").orderBy(order).limit(size).union(known.where("not label").orderBy(order).limit(size))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(picked), F.col("id") == F.col("of_id"))
    rows = rows.where(F.octet_length("text") <= LONGEST).select("text", "label").collect()
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=bool)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A score from 0 to 1 for each whole text.

    Returns the id column and ``score``; null and empty texts get the score of
    a text without any known term.  Each row is scored for itself, so repeated
    rows agree.  Other columns are dropped.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 20, dtype=bool)  # terms by their first bits: most words are settled here
        likely[model.terms >> np.uint64(44)] = True
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            sums = np.full(len(batch), model.bias)
            for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
                for row, term in terms_of(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]):
                    maybe = np.flatnonzero(likely[term >> np.uint64(44)])
                    if not len(maybe):
                        continue
                    at = np.minimum(np.searchsorted(model.terms, term[maybe]), len(model.terms) - 1)
                    hit = model.terms[at] == term[maybe]
                    pairs = np.unique(row[maybe[hit]] * len(model.terms) + at[hit])
                    np.add.at(sums, i + pairs // len(model.terms), model.weights[pairs % len(model.terms)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = rows.mapInArrow(lambda batches: tx.returned(score(batches)), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, limit: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns.

    Rows are told apart by id and text, so rows with one id are judged each for itself.
    """
    code = F.xxhash64(docs[text_col])
    keys = docs.select(F.struct(docs[id_col].alias("id"), code.alias("code")).alias("key"), docs[text_col].alias("text"))
    toxic = score_toxicity(keys, model, "key", "text").where(F.col("score") >= limit).select("key").distinct()
    same = docs[id_col].eqNullSafe(toxic["key"]["id"]) & (code == toxic["key"]["code"])
    return docs.join(toxic, same, "left_anti")
