"""Stretches of text that repeat themselves, and texts without the repeats.

A run is a stretch of consecutive words with a smallest period ``q`` that is at least
two periods and ``least`` words long and that no neighbouring word continues. If a
run starts at ``s``, the same words follow ``s`` and ``s + q`` up to its end, where they
part, and the words before both differ: a maximal pair. A maximal pair whose two
places are no further apart than it is long is a run in turn. So the runs are read
off the tree of common beginnings of the text's suffixes, without extending anything.

Only texts with some sequence of ``least / 2`` words twice can hold a run; only for
these is the tree walked. Work grows with the length of a text, almost in proportion.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
BATCH_BYTES = 8 << 20


class Run(NamedTuple):
    """``length`` words from word ``start`` on, each the same as the one ``period`` before it."""

    start: int
    length: int
    period: int


def suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """The place of each suffix among all suffixes in order; a suffix comes before those it begins.

    Suffixes equal in their first ``width`` codes share a rank. Each turn doubles
    the width and sorts only those that still share one.
    """
    n = len(codes)
    counts = np.bincount(codes)
    rank = (np.cumsum(counts) - counts)[codes]
    shared = np.flatnonzero(counts[codes] > 1)
    width = 1
    while len(shared):
        after = shared + width
        follows = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[shared] * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        old = rank[shared]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        groups = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        group = groups[np.searchsorted(groups, first, side="right") - 1]
        sizes = np.diff(np.append(first, len(key)))
        rank[shared] = np.repeat(old[first] + first - group, sizes)
        shared = shared[np.repeat(sizes > 1, sizes)]
        width *= 2
    return rank


def common_beginnings(codes: list[int], order: list[int], ranks: list[int]) -> list[int]:
    """How many codes each suffix, in order, has in common with the one before it."""
    ended = [*codes, -1]
    common = [0] * len(codes)
    same = 0
    for i, rank in enumerate(ranks):
        if not rank:
            same = 0
            continue
        j = order[rank - 1]
        while ended[i + same] == ended[j + same]:
            same += 1
        common[rank] = same
        same = max(0, same - 1)
    return common


class Places:
    """Places in a text, in order. Adding beyond either end is cheap, however many there are."""

    __slots__ = ("above", "below")

    def __init__(self, place: int):
        self.above = [place]
        self.below: list[int] = []  # negated, so that ever smaller places are appended

    def __len__(self) -> int:
        return len(self.above) + len(self.below)

    def __iter__(self) -> Iterator[int]:
        yield from self.above
        for place in self.below:
            yield -place

    def add(self, place: int) -> None:
        if place > self.above[0]:
            insort(self.above, place)
        else:
            insort(self.below, -place)

    def around(self, place: int) -> Iterator[int]:
        """The nearest places before and after ``place``."""
        if place > self.above[0]:
            i = bisect(self.above, place)
            yield self.above[i - 1]
            if i < len(self.above):
                yield self.above[i]
        else:
            i = bisect(self.below, -place)
            yield -self.below[i - 1] if i else self.above[0]
            if i < len(self.below):
                yield -self.below[i]


def maximal_pairs(codes: list[int], order: list[int], common: list[int], least: int) -> Iterator[Run]:
    """The maximal pairs that are runs, from the tree of intervals with common beginnings, bottom up.

    Each interval holds the places of its suffixes, classed by the code on their left.
    Where two children of an interval meet, places of different classes are maximal
    pairs. The two places of a run with its smallest period are always neighbours: a
    third between them would give it a smaller one. So only neighbours are compared.
    A run may come again with a multiple of its period.
    """
    half = (least + 1) // 2

    def met(one: Places, other: Places, depth: int) -> Iterator[Run]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            for near in many.around(place):
                apart = abs(place - near)
                if apart <= depth and apart + depth >= least:
                    if not place or not near or codes[place - 1] != codes[near - 1]:
                        yield Run(min(place, near), apart + depth, apart)

    def joined(one: Places, other: Places) -> Places:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            many.add(place)
        return many

    open_intervals: list[tuple[int, Places]] = []
    for i, depth in enumerate([*common[1:], 0]):
        if depth < half and not open_intervals:
            continue
        places = Places(order[i])
        while open_intervals and open_intervals[-1][0] >= max(depth, half):
            inner, children = open_intervals.pop()
            yield from met(children, places, inner)
            places = joined(children, places)
            if inner == depth:
                break
        if depth >= half:
            open_intervals.append((depth, places))


def runs(words: list[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """All runs of a sequence of words, by start and then period."""
    n, half = len(words), (least + 1) // 2
    if n < max(2, least):
        return []
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(word, len(numbers)) for word in words]
    array = np.array(codes)
    # Equal sequences have equal sums; unequal ones that do, too, only cost time.
    sums = np.zeros(n - half + 1, dtype=np.uint64)
    for i in range(half):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + array[i : n - half + 1 + i].astype(np.uint64)
    sums.sort()
    if not (sums[1:] == sums[:-1]).any():
        return []
    ranks = suffix_ranks(array)
    order = np.argsort(ranks).tolist()
    common = common_beginnings(codes, order, ranks.tolist())
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(codes, order, common, least):
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted((Run(*where, period) for where, period in smallest.items()), key=lambda r: (r.start, r.period))


def once(words: list[bytes], found: list[Run]) -> list[bytes]:
    """The words left when only the first period of every run is kept."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in found:
        kept[start + period : start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept) if keep] if found else words


def collapsed(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, text)`` for each row of ``docs(doc_id, text)``.

    ``runs`` lists the runs of the whole text as ``(start, length, period)`` in words,
    numbered from 0. ``text`` has the words joined by one space, without those that
    any run holds after its first period. Words are parted by ASCII white space only
    and compared byte by byte. A null text counts as empty: no runs, empty text. Rows
    with a null id and repeated rows each give their own row.
    """
    fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct(fields))), ("text", pa.string())])

    def batch_of(ids: list, found: list, texts: list) -> pa.RecordBatch:
        lists = pa.array([[r._asdict() for r in rs] for rs in found], schema.field("runs").type)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists, pa.array(texts, pa.binary()).cast(pa.string())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, texts, size = [], [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = (text.as_py() or b"").split()
                here = runs(words, least)
                ids.append(doc_id.as_py())
                found.append(here)
                texts.append(b" ".join(once(words, here)))
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield batch_of(ids, found, texts)
                    ids, found, texts, size = [], [], [], 0
            yield batch_of(ids, found, texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def summary(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats.

    Of runs of the same length, the first counts, then the one with the smallest
    period. ``exponent_milli`` is how often its period fits into it, in thousandths.
    """
    found = collapsed(docs, least)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "runs", "text", longest.alias("longest"))
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
