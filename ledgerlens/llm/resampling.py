"""Draws the documents that look most like a target set of texts.

Words, and runs of words if asked for, fall into ``BUCKETS`` buckets by their hash. A
bucket's gain is how much more often it occurs in the target than in all documents;
a document's weight is the sum of the gains of its features. Weights are computed on
bits: a document's counts are cut into planes of one bit for each bucket, and so are
the gains, those above and those below zero apart. The bits that two planes have in
common, counted and multiplied by the planes' powers of two, add up to the exact
weight. Documents are drawn without replacement: noise that is fixed by their id is
added to the weight, and the highest scores win.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

BUCKETS = 10_000
WIDTH = -(-BUCKETS // 64) * 64  # bits in a row of a plane: whole words of 64
GAIN_UNIT = 1000  # gains and noise are whole thousandths
SEED = 2024
LEAST_WORDS = 20
DOCUMENTS_AT_ONCE = 64
LANES = 24  # the rest of longer words is hashed one by one

# ASCII other than letters and digits parts words; A-Z count as a-z; all other characters belong to words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Features(NamedTuple):
    """Features of some texts: for each, the row of its text and its bucket."""

    words: np.ndarray  # words in each text
    rows: np.ndarray
    buckets: np.ndarray


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(0xEDB88320)  # the polynomial of CRC-32, lowest bit first
    return table


_CRC = _crc_table()


def _continued(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 values after some more bytes each: ``sizes`` bytes of ``data`` from ``starts``."""
    state, at = ~crc, np.arange(len(crc))
    for i in range(LANES):
        at = at[sizes[at] > i]
        if not len(at):
            return ~state
        now = state[at]
        state[at] = _CRC[(now ^ data[starts[at] + i]) & 0xFF] ^ now >> 8
    for i in at[sizes[at] > LANES]:
        state[i] = ~np.uint32(zlib.crc32(data[starts[i] + LANES : starts[i] + sizes[i]].tobytes(), int(~state[i])))
    return ~state


def features(texts: pa.Array, longest: int = 1) -> Features:
    """All runs of 1 to ``longest`` consecutive words of each text, joined by one space, repeats included."""
    parts = [text or b"" for text in texts.to_pylist()]
    data = np.frombuffer(b" ".join(parts).translate(_WORD_BYTES), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    starts, sizes = edges[::2], np.diff(edges)[::2]
    bounds = np.cumsum([0, *(len(part) + 1 for part in parts)])
    words = np.diff(np.searchsorted(starts, bounds))
    rows = np.repeat(np.arange(len(parts)), words)
    at = np.arange(len(starts))
    crc = _continued(np.zeros(len(at), dtype=np.uint32), data, starts, sizes)
    found = [(rows, crc)]
    for more in range(1, longest):
        whole = np.flatnonzero(rows[np.minimum(at + more, len(rows) - 1)] == rows[at])
        whole = whole[at[whole] + more < len(rows)]
        at, crc = at[whole], crc[whole]
        crc = _continued(crc, np.array([32], dtype=np.uint8), at * 0, at * 0 + 1)
        crc = _continued(crc, data, starts[at + more], sizes[at + more])
        found.append((rows[at], crc))
    return Features(words, np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]).astype(np.int64) % BUCKETS)


def bucket_totals(rows: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts in ``rows(text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                found = features(batch.column("text").slice(first, DOCUMENTS_AT_ONCE), longest)
                totals += np.bincount(found.buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "features"])

    counts = rows.select(F.col("text").cast("string").cast("binary")).mapInArrow(run, "bucket long, features long")
    totals = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, found in counts.groupBy("bucket").agg(F.sum("features")).collect():
        totals[bucket] = found
    return totals


def gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, in thousandths: the logarithm of its share of the target over its share of all documents.

    One more feature in every bucket keeps shares above 0.
    """
    size, width = len(everything), np.float64
    top = (target + 1).astype(width) * width(everything.sum() + size)
    bottom = (everything + 1).astype(width) * width(target.sum() + size)
    return np.floor(GAIN_UNIT * np.log(top / bottom)).astype(np.int64)


def bit_planes(numbers: np.ndarray, places: np.ndarray, rows: int) -> np.ndarray:
    """The planes of ``numbers`` above 0 that stand at ``places`` in ``rows`` rows of ``WIDTH``: ``(bits, rows, words)``.

    Plane ``i`` has bit ``i`` of each number, 64 numbers to a word. All other places are 0.
    """
    bits = int(numbers.max(initial=0)).bit_length()
    planes = np.zeros((bits, rows * WIDTH), dtype=bool)
    for bit, plane in enumerate(planes):
        plane[places[(numbers >> bit & 1).astype(bool)]] = True
    return np.packbits(planes, axis=1).view(np.uint64).reshape(bits, rows, WIDTH // 64)


def signed_planes(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes of the gains above and below zero, and what a bit in each is worth."""
    up, down = (bit_planes(np.maximum(g, 0), np.arange(BUCKETS), 1) for g in (gain, -gain))
    worth = [1 << bit for bit in range(len(up))] + [-(1 << bit) for bit in range(len(down))]
    return np.concatenate([up[:, 0], down[:, 0]]), np.array(worth, dtype=np.int64)


def weights(found: Features, planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """The exact sum of the gains of each text's features."""
    places, counts = np.unique(found.rows * WIDTH + found.buckets, return_counts=True)
    total = np.zeros(len(found.words), dtype=np.int64)
    for bit, plane in enumerate(bit_planes(counts, places, len(found.words))):
        for gain_plane, value in zip(planes, worth):
            total += np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64) * (value << bit)
    return total


def weighed(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for each row of ``docs(doc_id, text)``."""
    planes, worth = signed_planes(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                found = features(part.column("text"), longest)
                columns = [found.words, np.bincount(found.rows, minlength=part.num_rows), weights(found, planes, worth)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id: adding it and taking the highest draws by weight."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-GAIN_UNIT * F.log(-F.log(uniform))).cast("long")


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``: 1, 2, 3 ... in this order over the whole table.

    Partitions hold ranges of the order and number their own rows; only the number
    of rows in each goes to the driver.
    """
    part, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)  # as Spark builds these ids
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = staged(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "in-order")
    sizes = sorted(numbered.groupBy(part.alias("part")).count().collect())
    before = accumulate((size for _, size in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(at, start) for (at, _), start in zip(sizes, before)], "part long, start long")
    joined = numbered.withColumn("part", part).join(F.broadcast(starts), "part")
    return joined.withColumn("place", F.col("start") + inside + 1).drop("part", "start")


def drawn(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = LEAST_WORDS, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least`` words or more, by likeness to ``target(text)``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for each row of
    ``docs(doc_id, text)``. ``rank`` counts the drawn ones from 1, highest score first
    and ties by id; it is null for the others. Null and empty texts have no features
    and weight 0 and are never drawn, unless ``least`` is 0. An empty target is like
    one in which all buckets are equal. Rows with a null id share their noise.
    """
    gain = gains(bucket_totals(docs, longest), bucket_totals(target, longest))
    scored = weighed(docs, gain, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = staged(scored.withColumn("short", F.col("n_words") < least), "weights")
    quota = scored.where("not short").count() * percent // 100
    placed = in_order(scored, F.col("short"), F.col("score").desc(), F.col("doc_id"))
    rank = F.when(~F.col("short") & (F.col("place") <= quota), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
