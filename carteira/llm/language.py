"""Language identification with a small convolutional network over bytes.

Texts are read in windows of fixed length.  Filters of several widths slide
over the bytes of a window, the strongest response of each filter is kept, and
a softmax layer turns the responses into languages.  The network is trained in
numpy on a labelled sample; a text's prediction adds up all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm import text as tx

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
# Texts of each language that the network is trained on, at most, and windows drawn from each of them.
SAMPLE, SAMPLE_WINDOWS = 600, 4
# Windows that pass through the network together.
BATCH = 256
UNKNOWN = "und"


@dataclass
class Network:
    """Filter weights by width (place, byte, filter), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter, and where it is."""
        pooled, places = [], []
        for table in self.filters:
            width = len(table)
            sums = table[0][windows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                sums += table[k][windows[:, k : WINDOW - width + 1 + k]]
            places.append(sums.argmax(axis=1) if self.training else None)
            pooled.append(sums.max(axis=1))
        return np.concatenate(pooled, axis=1), places

    training: bool = False

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        scores = np.tanh(self.responses(windows)[0]) @ self.weights + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of fixed length, the last one of a text filled with zeros, and each window's row."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    step, ends = tx.gather(np.zeros(len(count), np.int64), count)
    row = np.repeat(np.arange(len(count)), count)
    begin = offsets[row] + step * WINDOW
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return np.where(at < offsets[row + 1][:, None], padded[np.minimum(at, len(data))], 0).astype(np.uint8), row


def train(texts: list[str], labels: list[str], epochs: int = 6) -> Network:
    """A network trained on labelled texts."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(5)
    width = FILTERS * len(WIDTHS)
    net = Network(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.3, (width, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    if not texts:
        return net
    data, offsets = tx.flat(pa.array(texts, pa.string()))
    windows, row = cut_windows(data, offsets)
    wanted = np.array([languages.index(x) for x in labels])[row]
    net.training = True
    parameters = [*net.filters, net.weights, net.bias]
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), 64):
            chosen = order[begin : begin + 64]
            batch, step = windows[chosen], step + 1
            pooled, places = net.responses(batch)
            hidden = np.tanh(pooled)
            scores = hidden @ net.weights + net.bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), wanted[chosen]] -= 1
            error /= len(chosen)
            back = (error @ net.weights.T) * (1 - hidden**2)
            slopes = []
            for n, (table, place) in enumerate(zip(net.filters, places)):
                slope, own = np.zeros_like(table), back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(len(table)):
                    byte = np.take_along_axis(batch, place + k, axis=1)
                    np.add.at(slope[k], (byte, np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def sample_labelled(docs: DataFrame, id_col: str, text_col: str, lang_col: str, size: int = SAMPLE) -> tuple[list[str], list[str]]:
    """Windows of at most ``size`` texts of each language, the same ones in every run.

    They lie anywhere in the whole text, so texts that open alike teach no wrong language.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    room = F.greatest(F.length(text_col) - WINDOW, F.lit(0)) + 1
    windows = F.array(*[F.substr(text_col, F.pmod(F.xxhash64(id_col, F.lit(k)), room).cast("int") + 1, F.lit(WINDOW)) for k in range(SAMPLE_WINDOWS)])
    ranked = known.select(F.col(lang_col).alias("lang"), windows.alias("windows"), F.xxhash64(id_col).alias("order"))
    # An aggregate keeps the first ones of each language in every task, so no language is gathered whole.
    nth = F.pmod("order", F.lit(size))
    rows = ranked.groupBy("lang", nth.alias("slot")).agg(F.min(F.struct("order", "windows")).alias("first")).orderBy("lang", "slot").collect()
    drawn = [(w, r["lang"]) for r in rows for w in r["first"]["windows"]]
    return [w for w, _ in drawn], [lang for _, lang in drawn]


def identify_language(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text.

    Returns the id column, ``lang_pred`` and ``score`` (its probability).  A
    text that is null or has no letter gets ``und`` with score 0, as does every
    text if the network knows no language.  Other columns are dropped.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*net.languages, UNKNOWN], dtype=object)
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for i, j in tx.spans(offsets, tx.CHUNK_BYTES) if net.languages else ():
                windows, row = cut_windows(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                sums = np.zeros((j - i, len(names) - 1))
                for at in range(0, len(windows), BATCH):
                    np.add.at(sums, row[at : at + BATCH], net.log_chances(windows[at : at + BATCH]))
                # The mean over windows, so that long texts are not certain by length alone.
                sums /= np.maximum(np.bincount(row, minlength=j - i), 1)[:, None]
                chances = np.exp(sums - sums.max(axis=1, keepdims=True))
                best[i:j], score[i:j] = sums.argmax(axis=1), 1 / chances.sum(axis=1)
            letterless = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best[letterless], score[letterless] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    out = rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)
