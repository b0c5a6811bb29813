"""Passages that repeat, exactly or nearly, in other documents.

Every document gives seeds: hashes of every three words in a row. Only those that
several documents have are kept. A search goes over them twice.

First each seed is matched with its first occurrence in the corpus, so a passage in
very many documents makes one match for each of them and never a pair of every two.
Exact passages are found by a hash of every run of as many words as a passage has
at least, matched with its first occurrence too. That document really holds the
run, however common its parts are, and a single match is enough.

Later documents can share a passage whose seeds come first in yet other documents.
So the seeds that no passage holds by then are matched with every earlier document.
With one word in five of a passage replaced, ``LEAST_SEEDS`` seeds stay alike. The
rarest of them has all others as more common company near it in both documents, the
next one all but one, and so on. Only the ``RAREST`` are looked for, and only among
seeds with as much company: those of a common line alone have too little.

The matches of two documents are chained: a chain goes forward in both, gains by
every seed and pays for the words it skips. A Fenwick tree finds the best chain
that a match can continue. Chains and exact runs are then aligned word by word. A
passage counts if it is long enough and alike enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import SCHEMA, dealt, gathered, together
from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import Words, mixed, word_slices

SEED_WORDS = 3
RUNS_AT_ONCE = 250_000  # runs of words that a task holds before it sends them
BATCH_BYTES = 2_000_000  # of texts or blocks that a task is given at a time
COMMON = 16  # places of a run in those beyond which only one document's go to the run's own block
BLOCK_BYTES = 6_000_000  # of text for each block: about a million runs
LEAST_WORDS = 50
LEAST_LIKENESS = 0.8
REPLACED = round(LEAST_WORDS * (1 - LEAST_LIKENESS))  # words of the shortest passage that may differ
LEAST_SEEDS = LEAST_WORDS - REPLACED - (SEED_WORDS - 1) * (REPLACED + 1)  # that it still has in common
RAREST = 6  # of these, those that are matched at least
GAP = REPLACED + SEED_WORDS  # words between the seeds of a chain beyond which its parts are looked at too
RARE = 0.001  # share of the documents up to which seeds are taken for equally rare
MATCHES_AT_ONCE = 1_000_000  # that a task makes before it sends them
SKIP_COST = 0.1  # for each word skipped in either document, in words gained
MARGIN = 100  # words around a chain in which its ends are looked for
DROP = 4  # an end is extended until it has so many more differing than equal words
_NEXT_WORDS = rf"^[^ \t-\r]*+(?:[ \t-\r]++[^ \t-\r]++){{0,{MARGIN}}}+"


def _hashed_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    width, runs = 1, hashes
    while 2 * width <= n:
        runs = mixed(mixed(runs[:-width]) + runs[width:])
        width *= 2
    return mixed(mixed(runs[: len(runs) - (n - width)]) + runs[n - width :]) if n > width else runs


def _starts(x: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.zeros(0, dtype=np.int64)


def runs(docs: DataFrame, n: int, blocks: int) -> DataFrame:
    """Every ``n`` words in a row, dealt to blocks by their hashes, and brought together there.

    The columns are hash, document, word, the character where the run's first seed begins and how
    far behind it the last one begins. A run that is very common in the texts of a task would
    fill its block. Only the places in the first of these documents stay there; those in
    later ones meet the first place in another block, which is the task's own.
    """

    def sent(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        hashes, ids, word, char, far = (np.concatenate(c) for c in zip(*parts))
        parts.clear()
        block = (hashes >> np.uint64(16)).astype(np.int64) % blocks
        order = np.argsort(hashes)
        start = _starts(hashes[order])
        places = np.diff(start, append=len(order))
        common = order[np.repeat(places > COMMON, places)]
        common = common[np.lexsort((word[common], ids[common], hashes[common]))]
        start = _starts(hashes[common])
        first = common[start]
        later = common[ids[common] != np.repeat(ids[first], np.diff(start, append=len(common)))]
        other = blocks + int(mixed(ids[:1].astype(np.uint64))[0] >> np.uint64(1)) % blocks
        block[later] = other
        columns = (hashes, ids, word, char, far)
        return dealt(np.append(block, np.full(len(first), other)), (np.append(c, c[first]) for c in columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in word_slices(batch.column("text")):
                if len(part.hashes) < n:
                    continue
                hashes = _hashed_runs(part.hashes, n)
                if n == SEED_WORDS:
                    hashes >>= np.uint64(16)  # a quarter less to send; texts are compared in the end
                text = np.repeat(np.arange(len(part.counts)), part.counts)
                whole = text[: len(hashes)] == text[n - 1 :]
                if n == SEED_WORDS:  # of one word on and on, only the first seed
                    whole[1:] &= (hashes[1:] != hashes[:-1]) | (text[1 : len(hashes)] != text[: len(hashes) - 1])
                at = np.flatnonzero(whole)
                if len(at):
                    first = np.cumsum(part.counts) - part.counts
                    places = (at - first[text[at]], part.chars[at], part.chars[at + max(0, n - SEED_WORDS)] - part.chars[at])
                    parts.append([hashes[at], ids[part.first_text + text[at]], *(p.astype(np.int32) for p in places)])
                if sum(len(p[0]) for p in parts) >= RUNS_AT_ONCE:
                    yield sent(parts)
        if parts:
            yield sent(parts)

    return together(docs.select("doc_id", "text").mapInArrow(run, SCHEMA), blocks)


KINDS = [np.uint64, np.int64, np.int32, np.int32, np.int32]  # of a run's columns


def _repeated(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The places of those runs that several documents have, by hash, document and word."""
    hashes, ids, word = columns[:3]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    order = order[np.lexsort((word[order], ids[order], hashes[order]))]
    start = _starts(hashes[order])
    places = np.diff(start, append=len(order))
    order = order[np.repeat(ids[order[start]] != ids[order[start + places - 1]], places)]
    return [c[order] for c in columns]


def shared(found: DataFrame) -> DataFrame:
    """The places of those runs that several documents have, in one row for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(batches, KINDS):
            columns = _repeated(columns)
            if len(columns[0]):
                yield dealt(np.full(len(columns[0]), columns[0][0] >> np.uint64(1), dtype=np.int64), columns)

    return found.mapInArrow(run, SCHEMA)


def _paired(columns: list[np.ndarray], later: np.ndarray, earlier: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Matches of places in two documents, dealt to blocks by these.

    The columns are, for both, document, word, and the characters where the first and the last seed begin.
    """
    _, ids, word, char, far = columns
    pair = mixed(mixed(ids[later].astype(np.uint64)) + ids[earlier].astype(np.uint64))
    both = (c[x] for c in (ids, word, char, char + far) for x in (later, earlier))
    return dealt((pair >> np.uint64(1)).astype(np.int64) % blocks, both)


def matches(found: DataFrame, blocks: int) -> DataFrame:
    """Each run's places with the first document that has it, brought together by these two documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(batches, KINDS):
            columns = _repeated(columns)
            start = _starts(columns[0])
            first = np.repeat(start, np.diff(start, append=len(columns[0])))
            other = np.flatnonzero(columns[1] != columns[1][first])
            yield _paired(columns, other, first[other], blocks)

    return together(found.mapInArrow(run, SCHEMA), blocks)


def _common(shared: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The seeds that more than a small share of the documents have, in order, and in how many places they are.

    However large the corpus, there are at most as many as ``1 / RARE`` documents have words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, *_ in gathered(batches, KINDS):
            hashes, places = np.unique(hashes, return_counts=True)
            many = places > COMMON
            yield pa.RecordBatch.from_arrays([pa.array(hashes[many].view(np.int64)), pa.array(places[many])], names=["hash", "places"])

    counted = shared.mapInArrow(run, "hash long, places long").groupBy("hash").agg(F.sum("places").alias("places"))
    rows = staged(counted.where(F.col("places") > max(COMMON, RARE * documents)), "common-seeds", BATCH_BYTES).toArrow()
    hashes, places = rows["hash"].to_numpy().view(np.uint64), rows["places"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], places[order]


def in_company(ids: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many others of its rank or a higher one each seed has near it; they are sorted by document and word."""
    reach = LEAST_WORDS + REPLACED
    company = np.zeros(len(ids), dtype=np.int32)
    for k in range(1, reach):
        near = (ids[k:] == ids[:-k]) & (word[k:] - word[:-k] < reach)
        if not near.any():
            break
        company[:-k] += near & (rank[k:] >= rank[:-k])
        company[k:] += near & (rank[:-k] >= rank[k:])
    return company


def _within(ids: np.ndarray, char: np.ndarray, held_ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which places lie in one of the stretches held."""
    if not len(held_ids):
        return np.zeros(len(ids), dtype=bool)
    documents, document = np.unique(np.concatenate([ids, held_ids]), return_inverse=True)
    place, held = (document[: len(ids)] << 32) + char, document[len(ids) :] << 32
    order = np.argsort(held + start)
    reached = np.maximum.accumulate((held + end)[order])
    before = np.searchsorted((held + start)[order], place, side="right")
    return (before > 0) & (reached[before - 1] > place)


def matches_of_the_rest(shared: DataFrame, passages: DataFrame, documents: int, blocks: int) -> DataFrame:
    """The seeds that none of these passages holds, with every earlier document that has them.

    The last two columns are larger than the characters by the seed's company in each document.
    """
    common, places = _common(shared, documents)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(batches, KINDS):
            yield dealt((mixed(columns[1].astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % blocks, columns)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start, end = (batch.column(i).to_numpy() for i in range(3))
            none = np.full(len(ids), -1, dtype=np.int32)  # no word, so this is a stretch
            columns = (np.zeros(len(ids), dtype=np.uint64), ids, none, start.astype(np.int32), end.astype(np.int32))
            yield dealt((mixed(ids.astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % blocks, columns)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, word, char, end in gathered(batches, KINDS):
            stretch = word < 0
            rest = ~_within(ids, char, ids[stretch], char[stretch], end[stretch])
            order = np.lexsort((word, ids))
            order = order[word[order] >= 0]
            again = (ids[order[1:]] == ids[order[:-1]]) & (word[order[1:]] == word[order[:-1]])
            order = order[np.concatenate([[True], ~again])] if len(order) else order
            hashes, ids, word, char, rest = (c[order] for c in (hashes, ids, word, char, rest))
            at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
            often = np.where(common[at] == hashes, places[at], 0) if len(common) else np.zeros(len(hashes), dtype=np.int64)
            order = np.lexsort((hashes, often))
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], hashes[order[1:]] != hashes[order[:-1]]])) if len(order) else 0
            company = in_company(ids, word, rank)
            kept = company >= LEAST_SEEDS - RAREST
            block = (hashes[kept] >> np.uint64(16)).astype(np.int64) % blocks
            yield dealt(block, (c[kept] for c in (hashes, ids, word, char, 2 * company + rest)))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(batches, KINDS):
            order = np.lexsort((columns[2], columns[1], columns[0]))
            hashes, ids, word, char, company = (c[order] for c in columns)
            columns = [hashes, ids, word, char, company >> 1]
            start = _starts(hashes)
            first = np.repeat(start, np.diff(start, append=len(hashes)))
            own = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])) if len(ids) else start
            earlier = np.repeat(own, np.diff(own, append=len(hashes))) - first  # places in earlier documents
            asked = np.flatnonzero((company & 1 > 0) & (earlier > 0))
            made = np.cumsum(earlier[asked])
            for some in np.split(asked, np.flatnonzero(np.diff(made // MATCHES_AT_ONCE)) + 1):
                count = earlier[some]
                later = np.repeat(some, count)
                yield _paired(columns, later, first[later] + np.arange(len(later)) - np.repeat(np.cumsum(count) - count, count), blocks)

    stretches = passages.select("doc_id", "start", "end").mapInArrow(held, SCHEMA)
    by_documents = together(shared.mapInArrow(by_document, SCHEMA).union(stretches), blocks)
    return together(together(by_documents.mapInArrow(chosen, SCHEMA), blocks).mapInArrow(paired, SCHEMA), blocks)


class Match(NamedTuple):
    """A seed's place in a document and in an earlier one, and how many more seeds follow word by word in both."""

    word: int
    first_word: int
    char: int
    first_char: int
    more: int = 0


def chains(matches: list[Match], skip_cost: float = SKIP_COST) -> list[list[Match]]:
    """Chains of matches that go forward in both documents, the best first; each match is in at most one.

    A step costs ``skip_cost`` for each word between its matches in either document.
    Written as a sum over both ends, the cost leaves a running maximum over the matches
    that end earlier in the first document, which a Fenwick tree keeps.
    """
    matches = sorted(set(matches))
    places = sorted({m.first_word + m.more for m in matches})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    score, before = [0.0] * len(matches), [-1] * len(matches)
    waiting: list[tuple[int, int]] = []  # matches that have not ended before the current word, by their ends

    def enter(i: int) -> None:
        m = matches[i]
        value = (score[i] + skip_cost * (m.word + m.first_word + 2 * m.more), i)
        node = bisect_left(places, m.first_word + m.more) + 1
        while node < len(tree):
            if value > tree[node]:
                tree[node] = value
            node += node & -node

    for i, m in enumerate(matches):
        while waiting and waiting[0][0] < m.word:
            enter(heappop(waiting)[1])
        best, node = (0.0, -1), bisect_left(places, m.first_word)
        top = (float("-inf"), -1)
        while node:
            top = max(top, tree[node])
            node -= node & -node
        if top[1] >= 0:
            best = max(best, (top[0] - skip_cost * (m.word + m.first_word), top[1]))
        score[i], before[i] = SEED_WORDS + (SEED_WORDS - 2 * skip_cost) * m.more + best[0], best[1]
        heappush(waiting, (m.word + m.more, i))
    used, found = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, worked out for all of ``b`` at once in the bits of a number."""
    places: dict = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    row, full = (1 << len(b)) - 1, (1 << len(b)) - 1
    for word in a:
        if same := row & places.get(word, 0):
            row = (row + same | row - same) & full
    return len(b) - row.bit_count()


def _reach(a: list[bytes], b: list[bytes]) -> int:
    """How many words ``a`` and ``b`` go on alike, a few differing ones included."""
    best = far = behind = 0
    for far, (x, y) in enumerate(zip(a, b), 1):
        behind = behind - 1 if x == y else behind + 1
        if behind < 0 or x == y and behind <= 0:
            best, behind = far, 0
        elif behind > DROP:
            break
    return best


def _words(text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a text in lower case, and the characters where each begins and ends."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    inside = np.zeros(len(points) + 2, dtype=bool)
    inside[1:-1] = (points != 0x20) & ((points < 0x09) | (points > 0x0D))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return text.lower().encode().split(), edges[::2], edges[1::2]  # bytes are split at the same six characters


def aligned(
    text: str, first: str, chars: tuple[int, int], first_chars: tuple[int, int], least_likeness: float = LEAST_LIKENESS
) -> tuple[int, int, int, int, int, float] | None:
    """The passage around a chain whose first and last seeds begin at these characters.

    Returns start and end in both texts, the words in ``text`` and the likeness: common
    words over the longer side's. Ends that would make the passage less alike than
    ``least_likeness`` are left off. None without a word at the chain's ends.
    """
    words, starts, ends = zip(_words(text), _words(first))
    low = [int(np.searchsorted(s, c[0])) for s, c in zip(starts, (chars, first_chars))]
    high = [min(len(s), int(np.searchsorted(s, c[1])) + SEED_WORDS) for s, c in zip(starts, (chars, first_chars))]
    if low[0] >= high[0] or low[1] >= high[1]:
        return None
    back = _reach(words[0][: low[0]][::-1], words[1][: low[1]][::-1])
    on = _reach(words[0][high[0] :], words[1][high[1] :])
    core = low, high
    for low, high in (([n - back for n in low], [n + on for n in high]), core):
        a, b = (w[x:y] for w, x, y in zip(words, low, high))
        likeness = 1.0 if a == b else common_words(a, b) / max(len(a), len(b))
        if likeness >= least_likeness:
            break
    (start, first_start), (end, first_end) = ((int(s[n]) for s, n in zip(x, at)) for x, at in ((starts, low), (ends, [n - 1 for n in high])))
    return start, end, first_start, first_end, len(a), likeness


class Stretches(NamedTuple):
    """Matches of pairs of documents, by pair and word; those that go on word by word in both are one stretch."""

    columns: list[np.ndarray]  # as ``matches`` has them
    pairs: np.ndarray  # the stretch at which each pair begins, and the number of stretches
    starts: np.ndarray  # the first match of each stretch
    ends: np.ndarray  # and its last


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretches]:
    for columns in gathered(batches, [np.int64] * 2 + [np.int32] * 6):
        if not len(columns[0]):
            continue
        order = np.lexsort((columns[2], columns[1], columns[0]))
        columns = [c[order] for c in columns]
        ids, first_ids, word, first_word = columns[:4]
        same = (ids[1:] == ids[:-1]) & (first_ids[1:] == first_ids[:-1])
        on = same & (word[1:] == word[:-1] + 1) & (first_word[1:] == first_word[:-1] + 1)
        starts = np.flatnonzero(np.concatenate([[True], ~on]))
        pairs = np.searchsorted(starts, np.flatnonzero(np.concatenate([[True], ~same])))
        yield Stretches(columns, np.append(pairs, len(starts)), starts, np.append(starts[1:], len(order)) - 1)


_ENDS = ["doc_id", "first_doc_id", "low", "high", "first_low", "first_high"]
_ENDS_SCHEMA = ", ".join(f"{n} long" for n in _ENDS)


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_ENDS)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_ENDS)


def parts(chain: list[Match]) -> list[list[Match]]:
    """A chain and, where it goes over long gaps, the parts between these: two passages can be linked to one chain."""
    gaps = [i for i, (m, n) in enumerate(zip(chain, chain[1:]), 1) if max(n.word - m.word, n.first_word - m.first_word) - m.more > GAP]
    return [chain] + [chain[a:b] for a, b in zip([0, *gaps], [*gaps, len(chain)]) if gaps]


def _chained(found: DataFrame, near: int, seeds: int = 0) -> DataFrame:
    """Chains of at least so many seeds and ``near`` words from the first to the last: these two in both documents.

    If ``seeds`` is given, the rarest of them need their company. Otherwise chains need as
    many seeds for their length as a passage has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, first_ids, word, first_word, char, first_char, last_char, first_last_char), pairs, starts, ends in _stretches(batches):
            rows = []
            low, high = starts[pairs[:-1]], ends[pairs[1:] - 1]
            far = word[high] - word[low] >= near
            company = np.minimum(last_char - char, first_last_char - first_char)
            for n in range(1, seeds + 1):
                far &= np.add.reduceat(company >= LEAST_SEEDS - n, low, dtype=np.int64) >= n
            for a, b in zip(pairs[:-1][far].tolist(), pairs[1:][far].tolist()):
                own = starts[a:b]
                places = [x[own].tolist() for x in (word, first_word, char, first_char)]
                last = dict(zip(zip(*places[:2]), ends[a:b].tolist()))
                for chain in chains([Match(*m) for m in zip(*places, (ends[a:b] - own).tolist())]):
                    for part in parts(chain):
                        words, held = part[-1].word + part[-1].more - part[0].word, sum(m.more + 1 for m in part)
                        if words >= near and held >= (seeds or words * LEAST_SEEDS // LEAST_WORDS):
                            z = last[part[-1][:2]]
                            rows.append((ids[z], first_ids[z], part[0].char, char[z], part[0].first_char, first_char[z]))
            yield _ends(rows)

    return found.mapInArrow(run, _ENDS_SCHEMA)


class Piece(NamedTuple):
    """Words ``start .. end`` of a document that another one has exactly, with the characters of its first and last seed in both."""

    start: int
    end: int
    low: int
    high: int
    first_low: int
    first_high: int


def covering(pieces: list[Piece]) -> list[Piece]:
    """The fewest of these pieces of one text that hold all words which any of them holds."""
    kept: list[Piece] = []
    covered, best = -1, None
    for piece in sorted(pieces):
        if best and piece.start > covered:
            kept.append(best)
            covered, best = best.end, None
        if piece.end > (best.end if best else covered):
            best = piece
    return kept + [best] if best else kept


def _exact(found: DataFrame, least_words: int) -> DataFrame:
    """Exact runs of at least ``least_words`` words with their first occurrence, in the columns of chains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, first_ids, word, _, low, first_low, high, first_high), pairs, starts, ends in _stretches(batches):
            pieces = [word[starts], word[ends] + least_words, low[starts], high[ends], first_low[starts], first_high[ends]]
            pieces = [Piece(*p) for p in zip(*(p.tolist() for p in pieces))]
            at = starts[pairs[:-1]]
            pairs = zip(ids[at].tolist(), first_ids[at].tolist(), pairs[:-1].tolist(), pairs[1:].tolist())
            yield _ends([(i, first, *p[2:]) for i, first, a, b in pairs for p in covering(pieces[a:b])])

    return found.mapInArrow(run, _ENDS_SCHEMA)


def _passages(docs: DataFrame, candidates: DataFrame, least_words: int, least_likeness: float) -> DataFrame:
    """The passages around these chains that are long enough and alike enough."""

    def cut(low: str, high: str) -> Column:
        """The part of a text around its chain, which alone goes on from each join, and the character where it begins."""
        before = F.reverse(F.regexp_extract(F.reverse(F.substring("text", F.lit(1), F.col(low).cast("int"))), _NEXT_WORDS, 0))
        inside = F.substring("text", F.col(low).cast("int") + 1, (F.col(high) - F.col(low)).cast("int"))
        after = F.regexp_extract(F.substring("text", F.col(high).cast("int") + 1, F.char_length("text")), _NEXT_WORDS, 0)
        return F.struct((F.col(low) - F.char_length(before)).alias("at"), F.concat(before, inside, after).alias("text"))

    own = docs.join(candidates, "doc_id").select(*candidates.columns, cut("low", "high").alias("part"))
    theirs = docs.withColumnRenamed("doc_id", "first_doc_id")
    both = theirs.join(own, "first_doc_id").select(*candidates.columns, "part", cut("first_low", "first_high").alias("first_part"))
    names = ["doc_id", "start", "end", "first_doc_id", "first_start", "first_end", "words", "likeness"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                skip, first_skip = r["part"]["at"], r["first_part"]["at"]
                chars, first_chars = (r["low"] - skip, r["high"] - skip), (r["first_low"] - first_skip, r["first_high"] - first_skip)
                passage = aligned(r["part"]["text"], r["first_part"]["text"], chars, first_chars, least_likeness)
                if passage and passage[4] >= least_words and passage[5] >= least_likeness:
                    a, b, c, d, words, likeness = passage
                    rows.append((r["doc_id"], a + skip, b + skip, r["first_doc_id"], c + first_skip, d + first_skip, words, likeness))
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = [pa.int64()] * 7 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return staged(both.mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", likeness double"), "passages", BATCH_BYTES)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_likeness: float = LEAST_LIKENESS) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that an earlier document (by ``doc_id``) has as well.

    One row per passage and earlier document that it was matched with: ``doc_id, start, end`` (characters, counted from 0),
    ``first_doc_id, first_start, first_end, words, likeness``. Passages have at least
    ``least_words`` words and, compared word by word in lower case, a likeness of at
    least ``least_likeness``. Exact passages of that length are always found. A passage that
    several earlier documents have is matched with at least one of them, not with each. Repeats
    within one document do not count. Rows without an id or text have no passages;
    ids should be distinct: rows that share one are not compared with each other.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size, documents = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    blocks = 1 + (size or 0) // BLOCK_BYTES
    # Written one after the other, so that only one of the two shuffles takes up space at a time.
    exact = staged(_exact(matches(runs(docs, least_words, blocks), blocks), least_words), "exact-runs", BATCH_BYTES)
    seeds = staged(shared(runs(docs, SEED_WORDS, blocks)), "seeds", BATCH_BYTES)
    chained = staged(_chained(matches(seeds, blocks), LEAST_SEEDS - 1), "chains", BATCH_BYTES)
    found = _passages(docs, staged(chained.union(exact).distinct(), "candidates"), least_words, least_likeness)
    rest = staged(_chained(matches_of_the_rest(seeds, found, documents, blocks), RAREST - 1, RAREST), "chains", BATCH_BYTES)
    passages = found.union(_passages(docs, rest, least_words, least_likeness))
    # Chains and exact runs can grow into the same passage or into a part of it.
    before = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", F.desc("end"), "first_start", "first_end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return passages.withColumn("reached", reached).where("reached is null or end > reached").drop("reached")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_likeness: float = LEAST_LIKENESS) -> DataFrame:
    """``docs`` with repeated passages cut out wherever they are not the first.

    What is left of a text keeps its order; the parts are joined by a line break. A
    document of which nothing is left is dropped. All others keep all their columns.
    """
    passages = repeated_passages(docs, least_words, least_likeness)
    cuts = staged(passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts")), "cuts")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def next_cut(state, cut):
        part = F.substring("text", (state["at"] + 1).cast("int"), F.greatest(cut["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], cut["end"]).alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))

    rest = lambda end: F.concat(end["parts"], F.array(F.substring("text", (end["at"] + 1).cast("int"), F.char_length("text"))))
    left = F.filter(F.aggregate("_cuts", start, next_cut, rest), lambda part: part.rlike(r"[^\x20\x09-\x0D]"))
    joined = docs.join(cuts, "doc_id", "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    kept = joined.withColumn("text", text).where("_cuts is null or text <> ''")
    return kept.select(*docs.columns)
