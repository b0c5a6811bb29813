"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other, also after projection to the leading principal directions. There they
fall into grid cells of that width. Sorted by cell, vectors form one sequence,
cut into blocks. Only blocks whose extents come near enough are joined: the
intervals of both are halved again and again, pairs of intervals too far apart
are skipped, and the rest is compared in double precision.

Equal vectors count as one with a number of copies. A dense group spreads over
many blocks and so over many tasks; from each pair of blocks come only counts and
links that connect what is near, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components, stars
from ledgerlens.llm.storage import staged

DIRECTIONS = 4
SAMPLE = 4096  # vectors from which the directions are found; they change the speed only
BLOCK = 512
LEAF = 64


def comparable(embedding: Column, label: Column) -> Column:
    """Does a row have a label and a finite vector that is not zero?"""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)


def unit(rows: list | np.ndarray) -> np.ndarray:
    x = np.asarray(rows, dtype=np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """Leading principal directions for each length of vector in the sample."""
    found = {}
    for size in {len(x) for x in sample}:
        x = unit([v for v in sample if len(v) == size])
        found[size] = np.linalg.eigh(np.cov(x, rowvar=False, ddof=0).reshape(size, size))[1][:, ::-1][:, :DIRECTIONS].T
    return found


def _projected(x: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the directions; on the first axes for a length that was not in the sample."""
    size = x.shape[1]
    along = directions.get(size, np.eye(min(DIRECTIONS, size), size)) @ x.T
    return np.vstack([along, np.zeros((DIRECTIONS - len(along), len(x)))]).T


def _blocks(vectors: DataFrame, width: float) -> DataFrame:
    """Blocks of the sequence, with the extent of their vectors in each direction."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").collect()
    directions = principal([row["embedding"] for row in sample])
    cells = [f"cell_{i}" for i in range(DIRECTIONS)]

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                some = table.filter(pa.array(sizes == size))
                place = np.floor(_projected(unit(some["embedding"].to_pylist()), directions) / width).astype(np.int32)
                for name, values in zip(cells, place.T):
                    some = some.append_column(name, pa.array(values))
                yield from some.combine_chunks().to_batches()

    kinds = vectors.schema.simpleString()[7:-1].replace(":", " ", len(vectors.columns))
    placed = vectors.mapInArrow(celled, kinds + "".join(f", {c} int" for c in cells))
    order = ["label", "length", *cells, "id"]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            label, length = (batch.column(c).to_numpy() for c in ("label", "length"))
            ends = np.flatnonzero((np.diff(label) != 0) | (np.diff(length) != 0)) + 1
            bounds = [0, *ends.tolist(), len(batch)]
            for first, last in zip(bounds, bounds[1:]):
                for at in range(first, last, BLOCK):
                    some = batch.slice(at, min(BLOCK, last - at))
                    x = unit(some.column("embedding").to_pylist())
                    place = _projected(x, directions)
                    row = {
                        "block": block, "label": int(label[at]), "length": int(length[at]), "ids": some.column("id").to_pylist(),
                        "copies": some.column("copies").to_pylist(), "vectors": x.tobytes(),
                        "low": place.min(axis=0).tolist(), "high": place.max(axis=0).tolist(),
                    }
                    block += 1
                    yield pa.RecordBatch.from_pylist([row])

    schema = "block long, label long, length long, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>"
    return staged(placed.mapInArrow(blocked, schema), "vector-blocks")


def near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks, ``a <= b``, whose extents are nowhere more than ``width`` apart.

    Blocks meet over the strips of the first direction that they reach into.
    """
    strip = lambda column, more: F.floor(F.element_at(column, 1) / width).cast("long") + more
    extents = blocks.select("block", "label", "length", "low", "high")
    one = extents.withColumn("strip", F.explode(F.sequence(strip("low", -1), strip("high", 1)))).alias("one")
    two = extents.withColumn("strip", F.explode(F.sequence(strip("low", 0), strip("high", 0)))).alias("two")
    near = F.col("one.block") <= F.col("two.block")
    for i in range(DIRECTIONS):
        near &= F.col("one.low")[i] <= F.col("two.high")[i] + width
        near &= F.col("two.low")[i] <= F.col("one.high")[i] + width
    same = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in ("label", "length", "strip")]
    return one.join(two, [*same, near]).select(F.col("one.block").alias("a"), F.col("two.block").alias("b")).distinct()


def near_matrix(x: np.ndarray, y: np.ndarray, least: float, width: float) -> np.ndarray:
    """Which rows of two ordered blocks of unit vectors have a cosine of at least ``least``."""
    near = np.zeros((len(x), len(y)), dtype=bool)
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        one, two = x[a:b], y[c:d]
        gap = np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)).clip(0)
        if gap @ gap > width * width:
            continue
        if max(b - a, d - c) <= LEAF:
            near[a:b, c:d] = one @ two.T >= least
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
    return near


def _found(pairs: DataFrame, least: float, width: float) -> DataFrame:
    """For each pair of blocks: ``id``, the vectors near it (with their copies) and the first one it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array(row["ids"])
                copies = np.array(row["copies"])
                x = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                if row["a"] == row["b"]:
                    near = near_matrix(x, x, least, width)
                    np.fill_diagonal(near, False)
                else:
                    others = np.array(row["other_ids"])
                    y = np.frombuffer(row["other_vectors"]).reshape(len(others), -1)
                    part = near_matrix(x, y, least, width)
                    near = np.block([[np.zeros((len(ids),) * 2, bool), part], [part.T, np.zeros((len(others),) * 2, bool)]])
                    ids, copies = np.concatenate([ids, others]), np.concatenate([copies, row["other_copies"]])
                count = near @ copies
                some = np.flatnonzero(count)
                columns = [pa.array(ids[some]), pa.array(count[some]), pa.array(ids[stars(near)[some]])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "near", "reached"])

    return pairs.mapInArrow(run, "id long, near long, reached long")


def linked(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable, itself included, and ``kept`` marks the row with that id.
    Rows without a label, or whose vector is null, zero or not finite throughout,
    link with nothing, and neither do vectors of different lengths.
    """
    width = math.sqrt(2 - 2 * least) + 1e-9
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    good = comparable(F.col("embedding"), F.col("label"))
    distinct = rows.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("length", F.size("embedding").cast("long")), "vectors")
    blocks = _blocks(distinct, width)
    mine = blocks.select(F.col("block").alias("a"), "ids", "copies", "vectors")
    other = blocks.select(F.col("block").alias("b"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "vectors")))
    pairs = near_blocks(blocks, width).join(mine, "a").join(other, "b")
    found = staged(_found(pairs, least, width), "vector-links")
    counts = found.groupBy("id").agg(F.sum("near").alias("near"))
    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "id")
    named = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("label").alias("of_label"),
        F.col("embedding").alias("of_embedding"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    same = good & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    result = rows.join(named, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
