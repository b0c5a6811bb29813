"""Periodic stretches, credentials and draws towards a target, against brute force.

All texts, ids and credentials here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import credentials, periodic, resampling

DOCS = "doc_id long, text string, place int, start string, part string, short boolean, runs string"


def frame(spark, texts):
    """Documents with further columns whose names the operations use inside."""
    return spark.createDataFrame([(i, text, 1, "s", "p", True, "r") for i, text in texts], DOCS)


# ---------------------------------------------------------------- periodic stretches
def all_runs(words, least):
    """Every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.4:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randrange(2, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        least = rng.choice([2, 4, 7, 12])
        assert periodic.runs(words, least) == all_runs(words, least)


def test_long_uniform_text_is_one_run():
    assert periodic.runs([b"z", *[b"a"] * 60_000, b"z"]) == [(1, 60_000, 1)]


def test_collapsed_texts_and_summary(spark):
    tune = "do re mi fa so "
    texts = [(1, "x " + tune * 4 + "do re y"), (2, None), (3, ""), (4, "A a " * 7), (4, "A a " * 7), (None, "one two \t two"), (5, "b c " * 6 + tune * 3)]
    rows = periodic.collapsed(frame(spark, texts)).collect()
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in rows), key=str)
    assert got == sorted(
        [
            (1, [(1, 22, 5)], "x do re mi fa so y"),
            (2, [], ""),
            (3, [], ""),
            (4, [(0, 14, 2)], "A a"),
            (4, [(0, 14, 2)], "A a"),
            (None, [], "one two two"),
            (5, [(0, 12, 2), (12, 15, 5)], "b c do re mi fa so"),
        ],
        key=str,
    )
    found = {r.doc_id: r for r in periodic.summary(frame(spark, texts)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[5]) == (5, 2, 12, 15, 5, 3000, sha("0,12,2\n12,15,5\n"), sha("b c do re mi fa so"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic.summary(frame(spark, [])).count() == 0


def test_longest_run_prefers_the_first(spark):
    row = periodic.summary(frame(spark, [(1, "a b " * 6 + "x " + "c d " * 6)])).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 12, 2)


# ---------------------------------------------------------------- credentials
WORDS = {"password": 9.0, "summer": 12.0, "change": 12.0, "me": 6.0, "horse": 13.0}


def test_guesses_follow_the_cheapest_parts():
    bits = lambda value: credentials.guess_bits(value, WORDS)
    assert bits("password") == 9
    assert bits("p@ssw0rd") == 11
    assert bits("Password") == 10
    assert bits("summer") + bits("horse") == bits("summerhorse")
    assert bits("summer2024") < 20
    assert max(map(bits, ("qwertyuiop", "abcdefgh", "aaaaaaaaaaaaaa", "31.12.1999", "xyxyxyxyxyxy"))) < 22
    assert min(map(bits, ("x9$Kq!v2Lm", "fT7wQ2mZp4"))) > credentials.LEAST_BITS


def test_guess_bits_never_exceed_any_way_to_build_the_value():
    """A plain recursion over words and single characters is never cheaper to reach than the result."""
    rng = random.Random(4)
    for _ in range(200):
        value = "".join(rng.choice(["summer", "horse", "k", "z", "v"]) for _ in range(rng.randrange(1, 7)))
        best = [0.0]
        for end in range(1, len(value) + 1):
            ways = [best[end - 1] + math.log2(26)]
            ways += [best[end - len(w)] + bits for w, bits in WORDS.items() if value[:end].endswith(w)]
            best.append(min(ways))
        assert credentials.guess_bits(value, WORDS) <= best[-1] + 1e-9


def test_credentials_are_found_whole(spark):
    texts = [
        (1, 'é TOKEN = "ab12cd34" and AKIA' + "A1" * 9 + " but not AKIASHORT or key: " + "0f" * 12),
        (2, 'password: "v9$Kq!x2 Lm", pwd=changeme2024'),
        (3, "the password: short secret=${HIDDEN_NAME_OF_IT} api_key = {{ the_key_goes_here }}"),
        (4, None),
        (5, ""),
        (None, "secret=abcdef"),
        (6, "no names here " * 2000 + "passwd=zzzzzz"),
        (7, "passſword=abcdefgh Key"),  # letters that only look like s and K when cases are folded
    ]
    rows = {r.doc_id: r for r in credentials.found(frame(spark, texts), WORDS).collect()}
    got = {i: [text[s.start : s.end] for s in rows[i].spans] for i, text in texts if text}
    assert got == {
        1: ["ab12cd34", "AKIA" + "A1" * 9, "0f" * 12],
        2: ["v9$Kq!x2 Lm"],
        3: [],
        None: ["abcdef"],
        6: ["zzzzzz"],
        7: [],
    }
    assert [s.kind for s in rows[1].spans] == ["assign", "access", "hex"] and rows[2].spans[0].kind == "guess"
    assert rows[4].guess_bits is None and rows[5].spans == [] and rows[2].guess_bits > 40


def test_written_spans_hold_the_name_that_a_secret_is_given_to(spark):
    texts = [(1, 'é api_key = "' + "0f" * 12 + '" and pwd=x9$Kq!v2Lm')]  # made up for this test
    spans = credentials.found(frame(spark, texts), WORDS).select(credentials.written_out(F.col("spans"))).first()[0]
    assert spans == "assign:2:37,hex:13:37,guess:47:57"


def test_word_bits_count_all_texts_but_not_the_values(spark):
    texts = [(i, "Some words, some more") for i in range(50)] + [(99, "password=hidden password=hidden"), (100, None)]
    bits = credentials.word_bits(frame(spark, texts), 0.01)
    assert bits["some"] == pytest.approx(math.log2(200 / 100)) and "hidden" not in bits and "more" in bits
    assert credentials.word_bits(frame(spark, []), 0.01) == {}


# ---------------------------------------------------------------- draws towards a target
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % resampling.BUCKETS for f in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_equal_plain_hashing(longest):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab Z9é.\n") for _ in range(rng.randrange(40))) for _ in range(80)] + [None, "", "x" * 99 + " y"]
    found = resampling.features(pa.array(texts, pa.string()).cast(pa.binary()), longest)
    for i, text in enumerate(texts):
        words, buckets = plain_features(text, longest)
        assert found.words[i] == words and sorted(found.buckets[found.rows == i].tolist()) == sorted(buckets)


def test_weights_from_bit_planes_are_exact():
    rng = np.random.default_rng(1)
    gain = rng.integers(-9000, 9000, resampling.BUCKETS)
    found = resampling.Features(np.array([5000, 0, 9000]), np.repeat([0, 2], [5000, 9000]), rng.zipf(1.3, 14_000) % resampling.BUCKETS)
    sums = [int(gain[found.buckets[found.rows == row]].sum()) for row in range(3)]
    assert resampling.weights(found, *resampling.signed_planes(gain)).tolist() == sums


def test_draw_equals_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join(rng.choices(vocabulary[:: 1 + i % 3], k=rng.randrange(60)))) for i in range(300)]
    texts += [(1000 + i, texts[40][1]) for i in range(40)] + [(2000, None), (2001, "")]
    target = [(" ".join(rng.choices(vocabulary[::3], k=500)),), (None,)]
    rows = {tuple(r) for r in resampling.drawn(frame(spark, texts), spark.createDataFrame(target, "text string")).collect()}
    features = {i: plain_features(text, 1) for i, text in texts}
    everything = np.bincount([b for _, found in features.values() for b in found], minlength=resampling.BUCKETS)
    wanted = np.bincount([b for (text,) in target for b in plain_features(text, 1)[1]], minlength=resampling.BUCKETS)
    size = resampling.BUCKETS
    gain = [
        math.floor(1000 * math.log((t + 1) * (int(everything.sum()) + size) / ((s + 1) * (int(wanted.sum()) + size))))
        for s, t in zip(everything.tolist(), wanted.tolist())
    ]
    scores = {}
    for i, (_, found) in features.items():
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i, (n, _) in features.items() if n >= 20), key=lambda i: (-scores[i][1], i))
    ranks = {i: rank for rank, i in enumerate(able[: len(able) // 10], 1)}
    assert rows == {(i, len(found), *scores[i], ranks.get(i)) for i, (_, found) in features.items()}


def test_draw_from_nothing(spark):
    nothing = spark.createDataFrame([], "text string")
    assert resampling.drawn(frame(spark, []), nothing).count() == 0
    rows = resampling.drawn(frame(spark, [(None, "a b"), (None, "a b"), (1, None)]), nothing).collect()
    assert len(rows) == 3 and all(r.rank is None for r in rows)
