"""Corpus operations against brute force, exact round trips and held-out labels.

All texts, pages and labels here are made up for the tests.
"""

import gzip
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerlens.llm import archives, blocks, fingerprints, jobs, main_text, mixing, packing, passages, quality, shards, simhash, storage, vectors
from ledgerlens.llm.components import components
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key int, size string, digest string, bucket string"


def words(rng, n, of=10_000):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def frame(spark, rows):
    """Documents with further columns whose names the operations use inside."""
    return spark.createDataFrame([(i, text, None, source, None, 1, "s", "d", "b") for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 400))), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, rows[0][1], "s0") for i in range(30)]  # a large group of copies
    rows += [(200, None, None), (201, "", "s1"), (202, " \n\t ", "s1"), (203, "long " * 30_000, "s9"), (204, "Ünï   x\x1cy", None)]
    return rows


def test_components_name_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_merge_equals_sorting():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted(rng.randrange(30) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert list(archives.LoserTree(runs, lambda x: x)) == sorted(sum(runs, []))


def test_archives_come_back_whole_and_in_order(spark):
    long = "<p>é" + "x" * 200
    rows = [(3, "http://www.a.org/x", long, "q"), (1, "http://b.org", long, "q"), (2, None, None, None), (4, "http://a.org/x", "short", "q"), (5, "http://a.org/x", "short", "q"), (6, "http://[a", "a\r\n\r\nWARC/1.1" + "y" * 99, "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = archives.capture_histories(pages).collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    by_id = {r.page_id: r for r in found}
    assert len(found) == 6 and {i: r.refers_to for i, r in by_id.items() if r.record_type == "revisit"} == {3: 1}
    assert {i: r.payload_bytes for i, r in by_id.items()} == {i: len((h or "").encode()) for i, _, h, _ in rows}
    with open(by_id[6].archive.removeprefix("file://"), "rb") as file:
        file.seek(by_id[6].offset)
        assert rows[5][2].encode() in gzip.decompress(file.read())
    assert archives.capture_histories(pages.limit(0)).count() == 0


def test_apportionment_equals_handing_out_seats_one_by_one():
    rng = random.Random(2)
    for _ in range(50):
        weights, seats = [rng.randrange(0, 90) for _ in range(rng.randrange(1, 8))] + [1], rng.randrange(0, 300)
        given = [0] * len(weights)
        for _ in range(seats):
            given[max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.apportioned(weights, seats) == given


def test_mix_meets_its_targets(spark, docs):
    table = frame(spark, docs)
    mix = mixing.mixed(table, jobs.repeating_weights)
    rows = mix.collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert len(rows) == len(docs) and sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 32 for s, t in targets.items())
    assert sorted(rows, key=str) == sorted(mixing.mixed(table, jobs.repeating_weights).collect(), key=str)
    copies = mixing.copies(table, mix)
    assert copies.columns == table.columns
    assert copies.select(F.sum(mixing.word_count(F.col("text")))).collect()[0][0] == sum(taken.values())
    assert mixing.mixed(table.limit(0), jobs.repeating_weights).count() == 0


def test_passages_are_found_where_they_are(spark):
    rng = random.Random(3)
    shared = [words(rng, 51 + 9 * i, 10**6) for i in range(3)]
    texts, spans = [], {}
    for i in range(40):
        before = words(rng, rng.randrange(70), 10**6)
        head = " ".join(before) + " " * bool(before)
        texts.append((i, head + " ".join(shared[i % 3]) + " " + " ".join(words(rng, 30, 10**6)), None))
        spans[i] = (len(head), len(head) + len(" ".join(shared[i % 3])))
    texts += [(90, None, None), (91, "", None), (92, "a b", None)] + [(100 + i, " ".join(words(rng, 90, 10**6)), None) for i in range(9)]
    table = frame(spark, texts)
    found = passages.repeated_passages(table).collect()
    assert {r.doc_id: (r.start, r.end) for r in found} == {i: s for i, s in spans.items() if i >= 3}
    assert all((r.first_start, r.first_end) == spans[r.first_doc_id] and r.first_doc_id < r.doc_id and (r.doc_id - r.first_doc_id) % 3 == 0 for r in found)
    left = {r.doc_id: r.text for r in passages.without_repeats(table).collect()}
    assert all(left[i] == text for i, text, _ in texts if i < 3 or i >= 90)
    assert all(" ".join(shared[i % 3]) not in left[i] for i in range(3, 40))
    assert passages.repeated_passages(table.limit(0)).count() == 0


def covered(spark, texts):
    """The words of each text that its repeated passages hold, by document."""
    held = {}
    for r in passages.repeated_passages(frame(spark, [(i, text, None) for i, text in enumerate(texts)])).collect():
        assert r.words >= 50 and r.likeness >= 0.8 and r.first_doc_id < r.doc_id
        first = len(texts[r.doc_id][: r.start].split())
        held.setdefault(r.doc_id, set()).update(range(first, first + len(texts[r.doc_id][r.start : r.end].split())))
    return held


def test_exact_passages_of_repeated_words_are_found(spark):
    rng = random.Random(8)
    fill = lambda n: words(rng, n, 10**6)
    lines = [["la"], ["row", "your", "boat"], [f"x{i}" for i in range(12)]]
    texts = [" ".join(fill(20) + line * (60 // len(line)) + fill(20)) for line in lines]
    texts += [" ".join(fill(30) + line * (120 // len(line)) + fill(9)) for line in lines]
    found = covered(spark, texts)
    assert set(found) == {3, 4, 5}
    assert all(set(range(30, 150)) <= found[i] for i in found)


def test_exact_passages_of_common_lines_are_found(spark):
    rng = random.Random(9)
    fill = lambda n: words(rng, n, 10**6)
    lines = [fill(26) for _ in range(2)]
    texts = [" ".join(fill(30) + line + fill(30)) for line in lines]  # each line is first in a document of its own
    texts += [" ".join(fill(n) + sum(lines, []) + fill(n)) for n in (25, 40)]
    assert covered(spark, texts) == {3: set(range(40, 92))}


def test_passages_of_long_words_are_whole(spark):
    rng = random.Random(10)
    long = lambda n: ["https://example.org/" + "ä" * 280 + w for w in words(rng, n, 10**6)]
    shared = long(51)
    texts = [" ".join(long(n) + shared + long(n)) for n in (3, 8)]
    assert covered(spark, texts) == {1: set(range(8, 59))}


def test_passages_with_every_fifth_word_replaced_are_found(spark):
    rng = random.Random(11)
    shared = words(rng, 99, 10**6)
    texts = [" ".join(words(rng, n, 10**6) + [f"{n}" if i % 5 == 4 else w for i, w in enumerate(shared)] + words(rng, n, 10**6)) for n in (30, 40)]
    assert covered(spark, texts) == {1: set(range(40, 139))}


def test_edited_passages_are_found_whose_parts_come_first_elsewhere(spark):
    rng = random.Random(12)
    fill = lambda n: words(rng, n, 10**6)
    shared = fill(60)
    texts = [" ".join(fill(30) + shared[i : i + 14] + fill(30)) for i in range(0, 58, 10)]
    texts += [" ".join(fill(n) + [f"{n}" if i % 10 == n % 10 else w for i, w in enumerate(shared)] + fill(n)) for n in (34, 48)]
    assert covered(spark, texts) == {7: set(range(48, 108))}
    left = {r.doc_id: r.text for r in passages.without_repeats(frame(spark, [(i, text, None) for i, text in enumerate(texts)])).collect()}
    assert left == {i: text for i, text in enumerate(texts[:7])} | {7: " ".join(texts[7].split()[:48]) + " \n " + " ".join(texts[7].split()[108:])}


def test_two_edited_passages_of_one_pair_are_both_found(spark):
    rng = random.Random(13)
    fill = lambda n: words(rng, n, 10**6)
    one, two = fill(60), fill(60)
    edited = lambda shared: ["x" if i % 10 == 5 else w for i, w in enumerate(shared)]
    texts = [" ".join(fill(20) + one + fill(40) + two + fill(20)), " ".join(fill(20) + edited(one) + fill(40) + edited(two) + fill(20))]
    assert covered(spark, texts) == {1: set(range(20, 80)) | set(range(120, 180))}


def test_seeds_of_a_common_line_alone_have_too_little_company():
    word = np.concatenate([np.arange(11), np.arange(11), np.arange(0, 60, 2)])
    ids = np.repeat([1, 2, 3], [11, 11, 30])
    company = passages.in_company(ids, word, np.arange(52))
    assert company.tolist() == [*range(10, -1, -1), *range(10, -1, -1), *range(29, -1, -1)]
    assert company[:22].max() < passages.LEAST_SEEDS - passages.RAREST


def test_common_words_equal_the_textbook_count():
    rng = random.Random(4)
    for _ in range(40):
        a, b = words(rng, rng.randrange(30), 9), words(rng, rng.randrange(30), 9)
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert passages.common_words(a, b) == row[-1]


def test_chain_is_the_best_one():
    rng = random.Random(6)
    for _ in range(30):
        found = sorted({passages.Match(x := rng.randrange(60), y := rng.randrange(60), x, y) for _ in range(12)})
        best = [0.0] * len(found)
        for i, m in enumerate(found):
            steps = [best[j] - 0.1 * (m.word - p.word + m.first_word - p.first_word) for j, p in enumerate(found[:i]) if p.word < m.word and p.first_word < m.first_word]
            best[i] = passages.SEED_WORDS + max([0.0, *steps])
        top = passages.chains(found)[0]
        worth = passages.SEED_WORDS * len(top) - 0.1 * (top[-1].word - top[0].word + top[-1].first_word - top[0].first_word)
        assert worth == pytest.approx(max(best))


def test_shards_are_even_and_the_map_changes_little(spark, docs, scratch):
    rows = shards.sharded(frame(spark, docs), 4, scratch).collect()
    assert len(rows) == len(docs)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t, _ in docs}
    sizes = {slot: 100 + slot % 7 for slot in range(4000)}
    placed = shards.assigned(sizes, 10)
    assert shards.rebalanced(placed, sizes, 10) == placed
    grown = shards.rebalanced(placed, sizes, 11)
    loads = Counter()
    for slot, shard in grown.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(sizes.values()) / 11
    assert sum(grown[s] != placed[s] for s in sizes) < 1.1 * len(sizes) / 11
    assert shards.load_map(spark, scratch, 1)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        shards.save_map(spark, scratch, 1, placed)


def test_sketches_tell_how_alike_texts_are(spark):
    rng = random.Random(7)
    lines = [" ".join(words(rng, 6)) for _ in range(900)]
    pairs = [(0, 0, 0, 0), (1, 5, 0, 5), (2, 9, 3, 12), (3, 40, 20, 60), (4, 400, 10, 900), (5, 3, 900, 900)]
    pairs = [(key, "\n".join(lines[:a]), "\n".join(lines[b:c])) for key, a, b, c in pairs] + [(6, None, "x\nx\n\ny")]
    table = spark.createDataFrame(pairs, "key long, a string, b string")
    digests = table.select("key", *(fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"))
    found = {r.key: r.likeness for r in fingerprints.likeness(digests).collect()}
    for key, a, b in pairs:
        one, two = (set((t or "").split("\n")) - {""} for t in (a, b))
        assert found[key] == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0)


def test_quality_model_predicts_held_out_labels(spark):
    rng = random.Random(8)
    kinds = [lambda w: " ".join(w).capitalize() + ".", lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " ".join([w[0]] * len(w))]
    rows = [(i, kinds[0 if i % 2 else 1 + i // 2 % 2](words(rng, rng.randrange(5, 200))), None) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)] + [(900, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    table = frame(spark, rows + [(700, None, None), (701, "", None)])
    model = quality.fitted(table, labels)
    scores = {r.doc_id: r.score for r in quality.scored(table, model).collect()}
    assert len(scores) == 602 and scores[700] == scores[701] and 0 <= scores[700] <= 1
    assert np.mean([(scores[i] >= quality.THRESHOLD) == i % 2 for i in range(400, 600)]) > 0.98
    assert quality.kept(table, model).columns == table.columns
    assert quality.scored(table, quality.fitted(table, labels.limit(0))).count() == 602


def test_fingerprints_and_groups_equal_brute_force(spark, docs, monkeypatch):
    rng = random.Random(9)
    base = words(rng, 300)
    near = [(300 + i, " ".join(base[:i] + ["changed"] + base[i:]), None) for i in range(40)]
    rows = docs + near
    prints = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[j : j + 3]), seed=42) for j in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    while True:
        least = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if least == group:
            break
        group = least
    monkeypatch.setattr(simhash, "CHUNK", 8)  # so that groups are dealt out in chunks
    found = simhash.near_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.simhash % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id for r in simhash.first_of_groups(frame(spark, rows)).collect()} == set(group.values())


def test_distances_on_bit_planes():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 64, 130, dtype=np.uint64)
    prints[65:] = prints[:65] ^ np.uint64(5) << rng.integers(0, 60, 65, dtype=np.uint64)
    for most in (0, 1, 2, 3, 7):
        assert (simhash.within(prints[:70], prints, most) == (np.bitwise_count(prints[:70, None] ^ prints) <= most)).all()


def test_packed_sequences_hold_every_token_once(spark, docs):
    path = jobs.vocabulary()
    plain = Tokenizer.from_file(path)
    rows = [(i, (t or "") + " don't, ΑΣ <|endoftext|>x 12|", s) for i, t, s in docs[:40]] + docs[-5:]
    pieces, lengths = {}, Counter()
    for r in packing.packed(frame(spark, rows), path, longest=256).orderBy("sequence_id", "offset").collect():
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += len(r.ids) // 4
        pieces.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert all(n == 256 or n & n - 1 == 0 for n in lengths.values())
    for i, text, _ in rows:
        assert sum((pieces[i][s] for s in sorted(pieces[i])), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(grid[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    dense = rng.normal(size=8) + 0.08 * rng.normal(size=(700, 8))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(np.vstack([dense, rng.normal(size=(200, 8)), dense[:9] * 3, dense[:9]]))]
    odd = [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [None] * 8, 1), (2003, [float("nan")] * 8, 1), (2004, dense[0].tolist(), None), (2005, dense[0].tolist(), 2), (2006, [1.0], 1), (2007, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.linked(table).collect()}
    x = vectors.unit([v for _, v, _ in rows])
    near = x @ x.T >= 0.98
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    group = np.arange(len(rows))
    while (least := np.where(near, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = least
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)


def test_article_is_found_among_the_rest_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies to make this a better site for you, so agree.</div><div id=main>
    <div class="left-sidebar"><p>A sidebar with a lot of text that is of no interest to the reader here.</p></div>
    <div class=post><h1>Title &amp; more</h1><p>First  paragraph<br>with a <a href=x>link</a> and words.<p><b>Second paragraph, which is never closed.
    <ul><li>One<li>Two</ul><form><p>Your name</p></form></div><div id="comments"><p>A reader's comment that is rather long too.</p></div></div>
    <script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""
    expected = "Title & more\nFirst paragraph with a link and words.\nSecond paragraph, which is never closed.\nOne\nTwo"
    assert main_text.main_text(page) == expected
    assert [main_text.main_text(x) for x in (None, "", "plain &lt; text", "<" * 50)][:3] == ["", "", "plain < text"]
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize(
    "wrapper",
    ['form id="aspnetForm"', 'div class="elementor-widget elementor-widget-container"', 'div class="content has-sidebar"', 'div class="post no-comments"'],
)
def test_wrappers_around_the_article_keep_it(wrapper):
    article = [f"Paragraph {i} of the article has words enough to be read as text." for i in range(6)]
    beside = '<div class="cookie-notice">We use cookies.</div><div class="share">Share this</div>'
    page = f"<body><{wrapper}><div>{''.join(f'<p>{p}</p>' for p in article)}</div>{beside}</{wrapper.split()[0]}></body>"
    assert main_text.main_text(page) == "\n".join(article)
    comments = "".join(f"<p>Reader {i} says that the article was good to read.</p>" for i in range(20))
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in article)}</div><div id='comments'>{comments}</div></body>"
    assert main_text.main_text(page) == "\n".join(article)


@pytest.mark.parametrize("job", ["document_quality", "page_texts", "source_mix", "document_shards", "packed_documents", "near_duplicate_vectors"])
def test_jobs_take_tables_with_nulls_and_repeats(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert getattr(jobs, job)(spark, folder).count() > 0


def test_article_is_kept_however_long_the_comments_are():
    article = ["The river rose by two metres during the night.", "Nobody was hurt, said the mayor on Tuesday morning.", "Schools open again tomorrow at nine."]
    comments = "".join(f"<div class='comment'><p>Reader {i} has a long opinion about the river and the mayor. {'So it goes. ' * 9}</p></div>" for i in range(20))
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in article)}</div><div id='comments'>{comments}</div></body>"
    assert main_text.main_text(page) == "\n".join(article)


def test_only_headings_of_a_header_are_text():
    body = "".join(f"<p>Paragraph {i} of the article, which says a little more than the last one did.</p>" for i in range(4))
    for around in ("main", "div", "article"):
        page = f"<body><{around}><header><span>Daily Example, est. 1900, all the news</span><h1>Flood</h1></header>{body}</{around}></body>"
        assert main_text.main_text(page).split("\n")[:2] == ["Flood", "Paragraph 0 of the article, which says a little more than the last one did."]


@pytest.mark.parametrize("odd", ["<![foo[bar]]>", "<![if x]>", "<![CDATA[x", "<!", "<![", "<!-- x", "</", "<?", "&#xFFFFFFFF;", "<a b='"])
def test_broken_markup_never_ends_the_job(odd):
    assert main_text.main_text(f"<p>Some text.</p>{odd}").startswith("Some text.")


def test_mix_copies_keep_columns_of_any_name(spark):
    rows = [(i, "a b c d e f g h " * 4, f"s{i % 2}", "x", 1, 2, "y", 3) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, `first` string, rounds int, `of` int, `in` string, `long` int")
    mix = mixing.mixed(table, jobs.repeating_weights)
    copies = mixing.copies(table, mix)
    assert copies.columns == table.columns
    assert copies.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == mix.agg(F.sum("taken")).first()[0]
    assert {(r["first"], r["rounds"], r["of"], r["in"], r["long"]) for r in copies.collect()} == {("x", 1, 2, "y", 3)}


def test_a_passage_in_very_many_documents_is_found_in_each(spark):
    """More copies than a task sends to the block of a run, and a run that one document alone repeats as often."""
    rng = random.Random(12)
    shared, line = words(rng, 60, 10**6), words(rng, 3, 10**6)
    texts = [" ".join(words(rng, 9, 10**6) + shared + words(rng, 9, 10**6)) for _ in range(70)]
    texts += [" ".join(words(rng, 9, 10**6) + line * 40 + words(rng, 9, 10**6)) for _ in range(2)]
    found = covered(spark, texts)
    assert set(found) == {*range(1, 70), 71}
    assert all(set(range(9, 69)) <= found[i] for i in range(1, 70)) and set(range(9, 129)) <= found[71]


def test_staged_functions_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    before = spark.conf.get(storage.BATCH_BYTES)
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = storage.staged(texts.mapInArrow(sizes, "n long, size long"), "sizes", 1_000_000).collect()
    assert sum(r.n for r in found) == 60 and max(r.size for r in found) < 1_200_000
    assert spark.conf.get(storage.BATCH_BYTES) == before


def test_no_task_gets_many_blocks(spark):
    parts = spark.range(300).selectExpr("id % 60 as block", "array(cast('x' as binary)) as numbers")
    tasks = blocks.together(parts, 60).rdd.mapPartitions(lambda rows: [[r.block for r in rows]]).collect()
    assert sorted(b for task in tasks for b in task) == sorted(i % 60 for i in range(300))
    assert all(len(set(task)) <= blocks.BLOCKS_A_TASK and task == sorted(task) for task in tasks)
    assert sum(len(set(task)) for task in tasks) == 60


def test_blocks_come_back_whole():
    rng = np.random.default_rng(1)
    block, a, b = rng.integers(0, 9, 500), rng.integers(-(2**62), 2**62, 500), rng.integers(0, 99, 500).astype(np.int32)
    parts = [blocks.dealt(block[x], [a[x], b[x]]) for x in (slice(0, 200), slice(200, 200), slice(200, 500))]
    rows = sorted((r for p in parts for r in p.to_pylist()), key=lambda r: r["block"])
    found = list(blocks.gathered([pa.RecordBatch.from_pylist(rows, schema=parts[0].schema)], [np.int64, np.int32]))
    assert len(found) == len(set(block.tolist()))
    for key, columns in zip(sorted(set(block.tolist())), found):
        assert np.array_equal(columns[0], a[block == key]) and np.array_equal(columns[1], b[block == key])
