"""Mixing sources to target weights in blocks of equal length.

The documents of a source, in a seeded random order, form one long stream of
words that starts again when it ends. The stream is cut into blocks of equal
length. For every shard of the mix, Sainte-Lague apportionment gives each
source a whole number of blocks; they are taken from the stream one after
another. Whole documents are taken except where a block range begins or ends.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_IN_BUCKET = 20_000


class Share(NamedTuple):
    """What a mix takes of a source."""

    size: int  # words in the source
    target: float  # words that the mix should take
    words: int  # words that it takes: whole blocks, or all that is allowed
    ends: list[int]  # words taken up to the end of each shard of the mix


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words in each source. A mix is set up by source, so the sources fit the driver."""
    return {source: size for source, size in docs.groupBy("source").agg(F.sum("size")).collect()}


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times the source's size.

    What a cap cuts off is shared by weight among the others, until none is above.
    """
    targets = {s: 0.0 for s in sizes}
    free = {s for s in sizes if weights[s] > 0 and sizes[s] > 0}
    left = min(total, most * sum(sizes[s] for s in free))
    while free:
        each = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * each >= most * sizes[s]}
        if not over:
            return targets | {s: weights[s] * each for s in free}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        free -= over
    return targets


def apportioned(weights: list[float], seats: int) -> list[int]:
    """Sainte-Lague: seats go one by one to the highest ``weight / (2 * seats so far + 1)``.

    Seats that the highest quotients win beyond doubt are counted at once, so the
    work grows with the number of entries only. Ties go to the earlier entry.
    """
    total = sum(weights)
    if not total or seats <= 0:
        return [0] * len(weights)
    sure = max(0.0, 1 - len(weights) / (2 * seats))
    given = [math.floor(w / total * seats * sure + 0.5) if sure and w else 0 for w in weights]
    while sum(given) < seats:
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))
        given[best] += 1
    return given


def shares(sizes: dict, targets: dict, shards: int, block: int, most: float) -> dict[str | None, Share]:
    """What each source gives, in all and shard by shard."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    seats = round(sum(targets.values()) / block)
    # Quotas never shrink as seats are added, so shards get the differences and rounding does not add up.
    upto = [apportioned([targets[s] for s in order], seats * (shard + 1) // shards) for shard in range(shards)]
    given = {}
    for i, source in enumerate(order):
        ends = [min(blocks[i] * block, int(most * sizes[source])) for blocks in upto]
        given[source] = Share(sizes[source], targets[source], ends[-1], ends)
    return given


def streamed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``begin``: the words before each row in its source's seeded order.

    Sums run in buckets of the order and over the buckets, so a source that holds
    most of the rows is not one task's work.
    """
    buckets = max(1, math.ceil(docs.count() / ROWS_IN_BUCKET))
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    docs = docs.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = docs.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    return joined.withColumn("begin", F.col("before") + F.col("inside")).drop("place", "bucket", "of", "at", "before", "inside")


def mixed(docs: DataFrame, weigh, total: float = 1.5, most: float = 2.0, shards: int = 8, block: int = 16, seed: int = 1) -> DataFrame:
    """How many words a mix takes of each row of ``docs(doc_id, text, source)``.

    ``weigh`` maps the ordered list of sources to their weights; the mix has
    ``total`` times the words of all documents, and no source or document gives
    more than ``most`` times its size (a whole number). A null source is a source of
    its own and comes last. Null and empty texts have size 0 and give nothing.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size, target,
    taken, rounds, first, shard``. The mix takes the whole document ``rounds`` times
    and then its ``first`` words; ``shard`` is the part of the mix in which that begins
    (null: nothing is taken). Rows equal in id, size and source are interchangeable.
    """
    sized = docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size"))
    sizes = source_sizes(sized)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, dict(zip(order, weigh(order))), total * sum(sizes.values()), most)
    rows = [(s, g.size, float(g.target), g.words, g.ends) for s, g in shares(sizes, targets, shards, block, most).items()]
    table = docs.sparkSession.createDataFrame(rows, "of string, source_size long, target double, words long, ends array<long>")
    joined = streamed(sized, seed).join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    left = F.col("words") - F.col("rounds") * F.col("source_size") - F.col("begin")
    return (
        joined.withColumn("rounds", rounds.cast("long"))
        .withColumn("first", F.greatest(F.lit(0), F.least("size", left)).cast("long"))
        .withColumn("taken", F.col("rounds") * F.col("size") + F.col("first"))
        .withColumn("shard", F.when(F.col("taken") > 0, F.size(F.filter("ends", lambda end: end <= F.col("begin")))))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "rounds", "first", "shard")
    )


def copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix: each row as often as the mix takes it.

    A last, partial copy has the text up to the last word taken. Rows without words
    are kept once; they weigh nothing. Null ids match null ids.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in frame.index[frame["_mix_words"] > 0]:
                words = re.finditer(r"[^ \t-\r]+", frame.at[i, "text"])
                for n, word in enumerate(words, 1):
                    if n == frame.at[i, "_mix_words"]:
                        frame.at[i, "text"] = frame.at[i, "text"][: word.end()]
                        break
            yield frame.drop(columns="_mix_words")

    taken = mix.groupBy(F.col("doc_id").alias("_mix_of"), F.col("source").alias("_mix_in"), F.col("size").alias("_mix_long")).agg(
        F.max("rounds").alias("_mix_rounds"), F.max("first").alias("_mix_first")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_mix_of")) & F.col("source").cast("string").eqNullSafe(F.col("_mix_in"))
    joined = docs.join(taken, same & (word_count(F.col("text").cast("string")) == F.col("_mix_long")))
    whole = F.array_repeat(F.lit(0).cast("long"), F.when(F.col("_mix_long") == 0, 1).otherwise(F.col("_mix_rounds")).cast("int"))
    last = F.when(F.col("_mix_first") == 0, F.array().cast("array<long>")).when(F.col("_mix_first") == F.col("_mix_long"), F.array(F.lit(0).cast("long")))
    rows = joined.select(*docs.columns, F.explode(F.concat(whole, last.otherwise(F.array("_mix_first")))).alias("_mix_words"))
    return rows.where("_mix_words = 0").drop("_mix_words").unionByName(rows.where("_mix_words > 0").mapInPandas(cut, docs.schema))
