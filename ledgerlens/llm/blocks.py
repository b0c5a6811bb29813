"""Columns of whole numbers, shuffled in blocks instead of row by row.

A task deals its rows to blocks by a number and sends one row of packed bytes for
each block. Bytes of equal weight lie together, so Spark's compression of
shuffles takes out those that hardly change. All parts of a block then meet
in one task, where numpy works on them at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "block long, numbers array<binary>"
BLOCKS_A_TASK = 2


def dealt(block: np.ndarray, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    """One row for each distinct value of ``block``, with all columns' numbers in it, in order.

    Columns are taken one at a time, so a generator of them need not hold all at once.
    """
    small = len(block) and 0 <= block.min() and block.max() < 1 << 16  # these are sorted much faster
    order = np.argsort(block.astype(np.uint16) if small else block, kind="stable")
    block = block[order]
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else np.zeros(0, dtype=np.int64)
    ends = [*starts[1:], len(block)]
    packed: list[list[bytes]] = [[] for _ in starts]
    for column in columns:
        planes = np.ascontiguousarray(column[order].view(np.uint8).reshape(len(block), column.itemsize).T)
        for numbers, a, b in zip(packed, starts, ends):
            numbers.append(planes[:, a:b].copy().tobytes())  # much faster than from a part of each line
    return pa.RecordBatch.from_arrays([pa.array(block[starts], pa.int64()), pa.array(packed, pa.list_(pa.binary()))], names=["block", "numbers"])


def together(parts: DataFrame, blocks: int) -> DataFrame:
    """All parts of a block in one task and next to each other, for blocks numbered from 0.

    Blocks are dealt out in turn, so each task sorts only ``BLOCKS_A_TASK`` of them, not as many as their hashes happen to give it.
    """
    tasks = -(-blocks // BLOCKS_A_TASK)
    return parts.repartitionById(tasks, (F.col("block") % tasks).cast("int")).sortWithinPartitions("block")


def gathered(batches: Iterator[pa.RecordBatch], kinds: list[type]) -> Iterator[list[np.ndarray]]:
    """The columns of each block, of the given numpy types, one block at a time."""

    def whole() -> list[np.ndarray]:
        columns = []
        for i, kind in enumerate(kinds):
            size = np.dtype(kind).itemsize
            column = np.empty((sum(len(numbers[i]) for numbers in held) // size, size), dtype=np.uint8)
            at = 0
            for numbers in held:
                planes = np.frombuffer(numbers[i], np.uint8).reshape(size, -1)
                numbers[i] = b""  # not needed any more
                for k, plane in enumerate(planes):
                    column[at : at + len(plane), k] = plane
                at += planes.shape[1]
            columns.append(column.view(kind).ravel())
        held.clear()
        return columns

    held: list[list[bytes]] = []
    current = None
    for batch in batches:
        for block, numbers in zip(batch.column("block").to_pylist(), batch.column("numbers")):
            if held and block != current:
                yield whole()
            current = block
            held.append(numbers.as_py())
    if held:
        yield whole()
