"""Packing documents into token sequences along a space-filling curve.

A document's words are hashed into a vector, which is projected to a few
dimensions. The Hilbert key of that point orders the documents, so that like
documents come to lie next to each other. Each range of the order is one stream
of tokens, cut into full sequences. What is left at the end of a range is cut into
sequences whose lengths are powers of two, so nothing has to be padded.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import word_slices

SEQUENCE = 4096
END_OF_DOCUMENT = 2
DIMENSIONS = 4
BITS = 15  # of the Hilbert key for each dimension
REMEMBERED = 250_000  # words in each of the two generations whose tokens a Python worker keeps
TEXTS_AT_ONCE = 500
BATCH_BYTES = 8_000_000  # of texts that a task is given at a time
MARKS = {b",", b".", b"!", b"|"}
CASE_DIFFERS = {"\u03a3", "\u0130"}  # letters that Python's lower() treats by context or spells in two characters


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level, from the largest cells down
        low = q - 1
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        parity ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= parity
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def text_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text's hashed and projected word counts; the curve's start without words."""
    keys = np.zeros(len(texts), dtype=np.int64)
    for part in word_slices(texts):
        full = np.flatnonzero(part.counts)
        if not len(full):
            continue
        starts = np.concatenate([[0], np.cumsum(part.counts[full])[:-1]])
        # Each word's hash holds its weight in every dimension: 16 bits each, around 0.
        weights = part.hashes.view("<u2").reshape(-1, DIMENSIONS).astype(np.float64) - 32767.5
        sums = np.add.reduceat(weights, starts, axis=0) / part.counts[full, None]
        spread = 0.5 + np.arctan(sums / 4000) / np.pi
        cells = np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
        keys[part.first_text + full] = hilbert_keys(cells)
    return keys


class WordTokens:
    """Token ids of whole texts, with the ids of frequent words kept.

    For vocabularies that drop white space and end every word with a token of its
    own (``</w>``): a text's ids are then those of its words, one after another.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case words of letters need neither the vocabulary's clean-up nor its patterns.
        self.for_letters = Tokenizer.from_file(path)
        self.for_letters.normalizer = None
        self.for_letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.kept: dict[bytes, bytes] = {}  # words met since the last change of generations
        self.older: dict[bytes, bytes] = {}  # those met before; a word that comes again moves on
        ends = [i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        self.ends_word[ends] = True

    def _encode(self, words: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """For lower-case words of letters only: each has one token that ends a word, its last."""
        found = []
        for i in range(0, len(words), 500):
            some = words[i : i + 500]
            ids = self.for_letters.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            joined = ids.tobytes()
            found += [joined[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(some) else self._encode(some)
        return found

    def _learn(self, words: set[bytes]) -> None:
        if len(self.kept) > REMEMBERED:
            self.older, self.kept = self.kept, {}
        kept, older = self.kept, self.older
        words = words.difference(kept)
        new = words.difference(older)
        again = words - new
        kept.update(zip(again, map(older.__getitem__, again)))
        # Most words are letters, with or without a mark behind them. In lower case many are the same.
        letters: dict[bytes, tuple[bytes, bytes]] = {}
        other = [m for m in MARKS if m not in kept]
        for word in new - MARKS:
            mark = word[-1:] if word[-1:] in MARKS else b""
            core = word[:-1] if mark else word
            if core.isalpha():  # ASCII letters only
                letters[word] = (core.lower(), mark)
            elif (
                (text := core.decode()).isalpha()
                and not CASE_DIFFERS.intersection(text)
                and unicodedata.is_normalized("NFC", text)
            ):
                letters[word] = (text.lower().encode(), mark)
            else:
                other.append(word)
        cores = list({core for core, _ in letters.values()}.difference(kept))
        kept.update(zip(cores, self._encode_letters(cores)))
        kept.update(zip(other, self._encode(other)))
        for word, (core, mark) in letters.items():
            kept[word] = kept[core] + kept[mark] if mark else kept[core]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [text.encode().split() for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.kept.__getitem__, words)) for words in split]


_TOKENIZERS: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """This Python worker's tokenizer, loaded once."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokens(path)
    return _TOKENIZERS[path]


def sequence_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences, then one for each power of two in what is left."""
    left = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]


def ordered(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` in ranges of the Hilbert order; each range is one partition.

    Ranges end within a group of equal keys where that is large: ids break ties.
    Spark's shuffle partitions set the number of ranges.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(text_keys(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), keys], names=["doc_id", "text", "key"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    keys = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(keyed, "doc_id long, text string, key long")
    keys = staged(keys, "curve-keys", BATCH_BYTES)  # Spark reads them twice: once to find the ranges
    return keys.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").select("doc_id", "text")


def packed(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The token sequences made of all rows of ``docs``, one row for each piece of a document.

    ``doc_id, start, ids, doc_tokens, sequence_id, offset``: piece ``ids`` (little-endian
    32-bit numbers) begins ``start`` tokens into its document, which has ``doc_tokens``
    with the closing ``end``, and lies at ``offset`` in its sequence. Each token is in
    exactly one piece. A null or empty text is the ``end`` token alone. Repeated rows are
    packed as often as they occur. ``tokenizer`` is a vocabulary file that workers can read.
    """
    closing = np.array([end], dtype="<u4").tobytes()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pa.default_memory_pool().release_unused()  # what earlier steps left in this worker
        words = word_tokens(tokenizer)
        sequence = TaskContext.get().partitionId() << 33  # so many sequences fit in a range
        room = longest
        held: list[tuple] = []  # pieces of the sequence that is being filled
        ready: list[tuple] = []

        def placed(pieces: list[tuple], offset: int = 0) -> None:
            for doc_id, start, ids, total in pieces:
                ready.append((doc_id, start, ids, total, sequence, offset))
                offset += len(ids) // 4

        def taken() -> pa.RecordBatch:
            columns = list(zip(*ready)) or [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(first, TEXTS_AT_ONCE)
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), words.ids(some.column("text").to_pylist())):
                    ids += closing
                    total, start = len(ids) // 4, 0
                    while start < total:
                        piece = ids[4 * start : 4 * (start + room)]
                        held.append((doc_id, start, piece, total))
                        start += len(piece) // 4
                        room -= len(piece) // 4
                        if not room:
                            placed(held)
                            held, room, sequence = [], longest, sequence + 1
                yield taken()
        for length in sequence_lengths(longest - room, longest):
            short: list[tuple] = []
            while length:
                doc_id, start, ids, total = held.pop(0)
                short.append((doc_id, start, ids[: 4 * length], total))
                if len(ids) > 4 * length:
                    held.insert(0, (doc_id, start + length, ids[4 * length :], total))
                length -= len(short[-1][2]) // 4
            placed(short)
            sequence += 1
        yield taken()

    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return ordered(docs).mapInArrow(run, schema)
