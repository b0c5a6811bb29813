"""Finds passwords, tokens and keys in texts.

Fixed patterns catch what has the form of a secret. Other values that follow a word
such as "password" are judged by how hard they are to guess: the cheapest way to
put them together from words, dates, repeats, walks over the keyboard and single
characters. A placeholder such as "changeme2024" costs little; a real secret does not.

Words cost what they cost somebody who tries the most frequent ones first. Their shares
are counted over all documents, without the values being judged. Only words with at least
``LEAST_SHARE`` of all words are known, so there are never more than ``1 / LEAST_SHARE``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

KINDS = ("assign", "access", "hex", "guess")
# Kind, pattern, group that is the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
# A value given to something that is called like a credential; in quotes it may hold spaces.
_NAMES = r"passw(?:or)?d|passphrase|passcode|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?"
CONTEXT = re.compile(rf"""(?ai:{_NAMES})["']?\s{{0,9}}(?:[:=]|=>|:=)\s{{0,9}}(?:"([^"\n]{{6,}})"|'([^'\n]{{6,}})'|([^\s"'<>]{{6,}}))""")
# Texts without a match of this hold none of the above.
_ANY = rf"(?i:{_NAMES})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"

LEAST_BITS = 40.0  # the guesses that a secret must take, as a power of two
LEAST_SHARE = 1e-5
WORD_LENGTHS = range(3, 17)
COUNTED_AT_ONCE = 200_000
DAYS, YEARS = 365.25, 130
REPEATED = 32  # characters back that a repeat may reach
TURN, STRAIGHT = math.log2(6), 0.2  # bits for the next key of a walk: a neighbour, or on in the same direction

DATE = re.compile(r"(?a:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d)")
YEAR = re.compile(r"(?:19|20)[0-9][0-9]")
LOOKS_LIKE = str.maketrans("013457@$", "oleastas")  # digits and signs written for letters
KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
UNSHIFTED = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
_KEYS = {key: (2 * x + y, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row) if key != " "}  # half keys
_STEPS = {(2, 0), (-2, 0), (1, 1), (-1, 1), (1, -1), (-1, -1)}

REFERENCE = re.compile(r"\$\w+|\$?\{+[^}]*\}*|%\(\w+\)s")  # to a variable or a template's field

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def step(one: str, other: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbouring one, or from one letter or digit to the next; else null."""
    if one.isalnum() and other.isalnum() and abs(ord(one) - ord(other)) == 1:
        return ord(other) - ord(one), 9
    a, b = _KEYS.get(one), _KEYS.get(other)
    way = (b[0] - a[0], b[1] - a[1]) if a and b else None
    return way if way in _STEPS else None


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Bits of the cheapest way to put ``value`` together. ``words`` has the bits of known lower-case words.

    One pass from left to right; the work grows in proportion to the length.
    """
    lower = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
    plain, keys = lower.translate(LOOKS_LIKE), lower.translate(UNSHIFTED)
    classes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    sizes = [size for test, size in classes if any(map(test, value))]
    letter = math.log2(max(2, sum(sizes) + 33 * any(not c.isalnum() for c in value)))
    capitals = [0]
    for c in value:
        capitals.append(capitals[-1] + c.isupper())
    ways = [step(a, b) for a, b in pairwise(keys)]
    best = [0.0, *[math.inf] * len(value)]
    repeats = [math.inf] * (REPEATED + 1)  # the best with a repeat of what is so far back under way
    walk = math.inf  # the best with a walk under way
    for i in range(len(value)):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + letter)
        for back in range(1, min(i, REPEATED) + 1):
            if lower[i] == lower[i - back]:
                repeats[back] = min(repeats[back], here + math.log2(REPEATED) + 2)
                best[i + 1] = min(best[i + 1], repeats[back])
            else:
                repeats[back] = math.inf
        if i and ways[i - 1]:
            walk += STRAIGHT if i > 1 and ways[i - 2] == ways[i - 1] else TURN
            walk = min(walk, best[i - 1] + math.log2(len(_KEYS)) + TURN)
            best[i + 1] = min(best[i + 1], walk)
        else:
            walk = math.inf
        for size in WORD_LENGTHS:
            end = i + size
            if end > len(value):
                break
            bits = min(words.get(lower[i:end], math.inf), words.get(plain[i:end], math.inf) + 2)
            if bits < math.inf:
                high = capitals[end] - capitals[i]
                case = 0 if not high else 1 if high == size or high == 1 and value[i].isupper() else size
                best[end] = min(best[end], here + bits + case)
        if value[i] in "0123":
            for pattern, bits in ((DATE, math.log2(DAYS * YEARS) + 2), (YEAR, math.log2(YEARS))):
                if found := pattern.match(value, i):
                    best[found.end()] = min(best[found.end()], here + bits)
    return best[-1]


def _suspect(texts: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(texts, _ANY), False)


def word_bits(docs: DataFrame, least_share: float = LEAST_SHARE) -> dict[str, float]:
    """Bits to guess each known word: the logarithm of all words over its occurrences in ``docs(text)``."""

    def rows(counted: Counter) -> pa.RecordBatch:
        known = [word.decode("utf-8", "replace") for word in counted]
        return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(counted.values(), pa.int64())], names=["word", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()
        for batch in batches:
            for text, suspect in zip(batch.column("text"), _suspect(batch.column("text"))):
                text = text.as_py() or ""
                if suspect.as_py():
                    text = CONTEXT.sub(" ", text)
                counted.update(text.encode("utf-8", "replace").translate(_LETTERS).split())
                if len(counted) > COUNTED_AT_ONCE:
                    yield rows(counted)
                    counted.clear()
        yield rows(counted)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, times long")
    counts = staged(counts.groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total = counts.agg(F.sum("times")).first()[0]
    if not total:
        return {}
    lengths = F.char_length("word").between(WORD_LENGTHS.start, WORD_LENGTHS.stop - 1)
    known = counts.where(lengths & (F.col("times") >= least_share * total)).collect()
    return {word: math.log2(total / times) for word, times in known}


def secrets(text: str, words: dict[str, float], least_bits: float = LEAST_BITS) -> tuple[list[tuple[str, int, int, int]], float | None]:
    """``(kind, start, end, match_start)`` of each secret by start and then kind, and the most bits that a value given to a credential has.

    Places count characters. ``match_start`` is where the fixed pattern's match begins, with
    the name that the secret is given to; a guessed value stands alone. A value inside a span of a fixed pattern gives no span of
    its own, nor does one that only refers to a variable.
    """
    spans = []
    for kind, pattern, group, least in PATTERNS:
        spans += [(kind, *found.span(group), found.start()) for found in pattern.finditer(text) if len(found[group]) >= least]
    fixed, most = list(spans), None
    for found in CONTEXT.finditer(text):
        start, end = found.span(found.lastindex)
        value = found[found.lastindex]
        if found.lastindex == 3:
            value = value.rstrip(".,;:)]}")
            end = start + len(value)
        bits = guess_bits(value, words)
        most = bits if most is None else max(most, bits)
        inside = any(s <= start and end <= e for _, s, e, _ in fixed)
        if bits >= least_bits and not inside and not REFERENCE.fullmatch(value):
            spans.append(("guess", start, end, start))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))), most


def found(docs: DataFrame, words: dict[str, float], least_bits: float = LEAST_BITS) -> DataFrame:
    """``(doc_id, spans, guess_bits)`` for each row of ``docs(doc_id, text)``.

    ``spans`` lists the secrets of the whole text as ``(kind, start, end, match_start)``, in
    characters and without the end; ``guess_bits`` is null if nothing is given to a
    credential. Null and empty texts have none. Rows with a null id and repeated
    rows each give their own row.
    """
    places = ("start", "end", "match_start")
    span = pa.struct([("kind", pa.string()), *((place, pa.int64()) for place in places)])
    known = docs.sparkSession.sparkContext.broadcast(words)  # at most 1 / LEAST_SHARE words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = [
                secrets(text.as_py(), known.value, least_bits) if suspect.as_py() else ([], None)
                for text, suspect in zip(batch.column("text"), _suspect(batch.column("text")))
            ]
            spans = pa.array([[dict(zip(("kind", *places), s)) for s in spans] for spans, _ in here], pa.list_(span))
            bits = pa.array([bits for _, bits in here], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans, bits], names=["doc_id", "spans", "guess_bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, match_start: long>>, guess_bits double")


def written_out(spans: Column) -> Column:
    """Whole matches as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["match_start"], s["end"])), ",")
