"""Words of many texts at once, as numpy arrays over one Arrow column.

A word is a run of bytes other than the six ASCII white-space characters.
Letters A-Z count as lower case. Nothing here holds more than one slice of
``SLICE_BYTES`` (or one text, if that is longer) in working arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LANES = 8  # words of more than 8 lanes of 8 bytes are hashed one by one

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of the texts ``first_text .. first_text + len(counts)``, in order."""

    first_text: int
    counts: np.ndarray  # words in each text
    hashes: np.ndarray  # a 64-bit hash for each word
    chars: np.ndarray  # where each word starts in its text, in code points


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mixed(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for lane in range(LANES):
        at = np.flatnonzero(sizes > 8 * lane)
        if not len(at):
            break
        left = np.minimum(sizes[at] - 8 * lane, 8).astype(np.uint64)
        value = eight[starts[at] + 8 * lane] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[at] = mixed(hashes[at] ^ value)
    for i in np.flatnonzero(sizes > 8 * LANES):
        word = data[starts[i] : starts[i] + sizes[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def word_slices(texts: pa.Array) -> Iterator[Words]:
    """The words of a string column, in slices of a bounded number of bytes.

    Null texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        data = _LOWER[everything[offsets[first] : offsets[last]]]
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        sizes = np.flatnonzero(ends) + 1 - starts
        counts = np.diff(np.searchsorted(starts, bounds))
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # continuation bytes are 10xxxxxx
        chars = points[starts] - np.repeat(points[bounds[:-1]], counts)
        yield Words(first, counts, _hashed(data, starts, sizes), chars)
        first = last
