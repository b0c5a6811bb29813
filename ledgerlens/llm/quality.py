"""Text quality by a generalised additive model with pairwise interactions.

The score is the sum of a lookup table per feature and a few tables for pairs of
features. Boosting visits the features in turn, again and again; each time a
shallow tree on that feature alone is fitted to what is still unexplained and
added to the feature's table. Pairs follow in the same way on coarser bins.
Scoring looks up each row's bins and adds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_next_word", "upper_words", "plain_words",
    "symbols_per_word", "stops_per_word", "digits_per_word", "repeated_lines", "words_per_line", "repeated_parts",
)
LABELLED_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
RATE = 0.2
THRESHOLD = 0.3
PART = 8  # words in the parts that are looked for again in the same text

_NO_SYMBOLS = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum() or chr(c) in " \t\n\r\x0b\x0c.,;:'\"-()?")


def features(text: str | None) -> tuple[float, ...]:
    """The features of one whole text; all 0 without words."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line]
    parts = [" ".join(words[i : i + PART]) for i in range(0, n, PART)] if n >= 2 * PART else words
    return (
        math.log1p(n),
        sum(map(len, words)) / n,
        len(set(words)) / math.sqrt(n),
        sum(map(eq, words, islice(words, 1, None))) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        len(data.translate(None, _NO_SYMBOLS)) / n,
        (text.count(".") + text.count(",")) / n,
        sum(map(text.count, "0123456789")) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        math.log1p(n / max(1, len(lines))),
        1 - len(set(parts)) / len(parts),
    )


def _with_features(rows: DataFrame, kept: str) -> DataFrame:
    """``kept`` columns and the array ``features`` for each row."""
    names = [c.split()[0] for c in kept.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), found], names=[*names, "features"])

    return rows.mapInArrow(run, f"{kept}, features array<double>")


def _split(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree of so many levels on ordered bins: the step for each bin."""
    step = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0)
        cut = int(np.argmax(gain)) + 1
        step[:cut] = _split(gradient[:cut], weight[:cut], depth - 1)
        step[cut:] = _split(gradient[cut:], weight[cut:], depth - 1)
    return step


def _quarter(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree on two features, one cut in each: its gain and the step for each cell."""

    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)[:-1, :-1]
        rows, columns = x.sum(1).cumsum()[:-1, None], x.sum(0).cumsum()[None, :-1]
        return np.stack([low, rows - low, columns - low, x.sum() - rows - columns + low])

    g, w = corners(gradient), corners(weight)
    gain = (g**2 / (w + 1.0)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = g[:, i, j] / (w[:, i, j] + 1.0)
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = value
    return float(gain[i, j]), step


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a row's score is the sum of its entries."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i], side="right")]
        bins = [np.searchsorted(edges, x[:, i], side="right") for i, edges in enumerate(self.pair_edges)]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Boost the tables on rows of features and their labels (0 or 1). Without rows every score is 0.5."""
    label = label.astype(np.float64)
    count = x.shape[1]
    if not len(x):
        x, label = np.zeros((2, count)), np.array([0.0, 1.0])
    quantiles = lambda column, bins: np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
    mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    edges = [quantiles(x[:, i], BINS) for i in range(count)]
    pair_edges = [quantiles(x[:, i], PAIR_BINS) for i in range(count)]
    bins = [np.searchsorted(edges[i], x[:, i], side="right") for i in range(count)]
    coarse = [np.searchsorted(pair_edges[i], x[:, i], side="right") for i in range(count)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(count):
            gradient, weight = (np.bincount(bins[i], v, len(tables[i])) for v in unexplained())
            step = RATE * _split(gradient, weight, 2)
            tables[i] += step
            total += step[bins[i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in unexplained())

    usable = [i for i in range(count) if len(pair_edges[i])]
    gains = sorted(((_quarter(*cells(i, j))[0], i, j) for i, j in combinations(usable, 2)), reverse=True)
    pairs = [(i, j, np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1))) for _, i, j in gains[:PAIRS]]
    for _ in range(ROUNDS // 2):
        for i, j, table in pairs:
            step = RATE * _quarter(*cells(i, j))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs)


def fitted(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """A model learnt from ``labels(doc_id, quality)`` and the whole texts of those documents.

    At most ``rows`` labels are used: those whose ids have the lowest hashes. Labels
    that are null or without a document are ignored.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)  # so it may be broadcast
    found = _with_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "doc_id long, quality int")
    table = found.orderBy("doc_id", "quality").toArrow()
    x = np.array(table["features"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(x, table["quality"].to_numpy())


def scored(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``: the likelihood of label 1, from 0 to 1.

    Null and empty texts get the score of a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(text.as_py()) for text in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def kept(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(text.as_py()) for text in batch.column("text")]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)
