"""Near duplicates by SimHash: few differing bits between 64-bit fingerprints.

``fingerprints`` makes a fingerprint per text. ``near_groups`` links texts whose
fingerprints differ in at most ``max_bits`` bits and names each connected group
by its smallest id.

Distances are computed on bit planes: plane ``b`` holds bit ``b`` of 64
fingerprints in every machine word, so one XOR compares 64 fingerprints at
once, and differing bits are added up in counters that are sliced the same
way. A comparison stops as soon as every distance has passed the limit.

Equal fingerprints count as one, so copies cost nothing. Two fingerprints that
differ in few bits agree in some whole groups of bits; only those that do are
compared. Where very many agree, they are dealt out in chunks and every pair
of chunks is compared by its own task, so no task grows with the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components, stars
from ledgerlens.llm.storage import staged

BITS = 64
HASH_SEED = 42
CHUNK = 1024  # fingerprints compared with each other at once
HASHES_AT_ONCE = 1 << 16
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    Bit ``b`` is set if it is set in over half of the shingles' hashes. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    total = len(words) - shingle + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(HASHES_AT_ONCE, total - done))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, simhash)`` for each row with a ``doc_id``; simhash is the signed 64-bit value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            values = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], names=["doc_id", "simhash"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane ``b`` has bit ``b`` of fingerprint ``64 * w + i`` in bit ``i`` of word ``w``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within(queries: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Boolean matrix: does query ``q`` differ from fingerprint ``p`` in at most ``max_bits`` bits?

    Counters start so that they overflow when a distance passes ``max_bits``;
    the overflow is kept in ``far``.
    """
    planes = bit_planes(prints)
    slices = (max_bits + 1).bit_length()
    start = (1 << slices) - 1 - max_bits
    shape = (len(queries), planes.shape[1])
    counters = [np.full(shape, ALL if start >> s & 1 else 0, dtype=np.uint64) for s in range(slices)]
    far = np.zeros(shape, dtype=np.uint64)
    for b in range(BITS):
        asked = np.where(queries >> np.uint64(b) & np.uint64(1), ALL, np.uint64(0))
        carry = planes[b][None, :] ^ asked[:, None]
        for counter in counters:
            carry, counter[...] = carry & counter, carry ^ counter
        far |= carry
        if b % 8 == 7 and (far == ALL).all():
            break
    near = np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little").astype(bool)
    return near[:, : len(prints)]


def _agreeing(max_bits: int) -> list[int]:
    """Masks of which two fingerprints within ``max_bits`` bits agree in at least one.

    The bits are cut into ``max_bits + 2`` groups; at least two stay untouched.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    groups = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(groups, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is near within each ``task``.

    ``side`` tells the two chunks of a task apart; those of one chunk all have 0.
    """

    def joined(frame: pd.DataFrame) -> pa.RecordBatch:
        prints = frame["simhash"].to_numpy().view(np.uint64)
        root = stars(within(prints, prints, max_bits))
        other = np.flatnonzero(root != np.arange(len(root)))
        ids = frame["id"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted by task: whole tasks are put together until they fill a chunk. A link that
        # is found between rows of different tasks is a true one as well.
        held = pd.DataFrame({"task": [], "simhash": [], "id": []}).astype("int64")
        for batch in batches:
            held = pd.concat([held, batch.to_pandas()], ignore_index=True)
            while True:
                task = held["task"].to_numpy()
                starts = np.flatnonzero(np.diff(task)) + 1
                if not len(starts) or len(held) < CHUNK:
                    break
                fits = starts[starts <= CHUNK]
                cut = fits[-1] if len(fits) else starts[0]
                yield joined(held[:cut])
                held = held[cut:].reset_index(drop=True)
        if len(held):
            yield joined(held)

    return rows.mapInArrow(run, "a long, b long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` whose connected groups are those of all pairs within ``max_bits`` bits.

    ``prints`` has a unique ``id`` and a distinct ``simhash`` in each row.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(_agreeing(max_bits))])
    keyed = staged(prints.select("id", "simhash", F.explode(keys).alias("key")), "simhash-keys")
    shared = keyed.groupBy("key").count().where("count > 1")
    rows = keyed.join(shared, "key")
    chunks = F.ceil(F.col("count") / (CHUNK // 2))
    chunk: Column = F.pmod(F.xxhash64("id"), chunks)
    pair = F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("with")
    small = rows.where(F.col("count") <= CHUNK).select(F.col("key").alias("task"), "simhash", "id")
    large = rows.where(F.col("count") > CHUNK).select("key", "simhash", "id", chunk.alias("chunk"), pair)
    large = large.select(F.xxhash64("key", F.least("chunk", "with"), F.greatest("chunk", "with")).alias("task"), "simhash", "id")
    return _links(small.union(large).repartition("task").sortWithinPartitions("task"), max_bits)


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for each row of ``docs`` that has a ``doc_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits, itself included. Texts that are null or
    have no words all have fingerprint 0 and are linked like any other. Columns
    beside ``doc_id`` and ``text`` are ignored; repeated rows stay repeated.
    """
    prints = staged(fingerprints(docs, shingle), "simhash")
    distinct = staged(prints.groupBy("simhash").agg(F.min("doc_id").alias("id")), "simhash")
    groups = components(near_links(distinct, max_bits)).withColumnRenamed("node", "id")
    named = distinct.join(groups, "id", "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Of repeated rows with that id all stay, and so do rows without a ``doc_id``.
    """
    groups = near_groups(docs, shingle, max_bits)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
