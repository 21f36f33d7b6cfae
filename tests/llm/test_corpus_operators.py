"""Copies, near copies, contamination, packing, section tokens, urls and page text
against brute force on small made-up tables."""

from __future__ import annotations

import gc
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import contamination, exact_copies, near_copies, packing, page_text, section_tokens, url_filter
from cohortlens.llm.components import connected_components
from cohortlens.llm.word_tokens import WordTokenizer

DOCS = "doc_id long, text string, key string, component string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(400)]
    out = [None, "", " \n ", "one", "One", "two  words", "two words", "x" * 30_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 90))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


def test_exact_copies(spark, texts):
    rows = exact_copies.label_copies(_docs(spark, texts)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        assert r["keep_id"] == plain.index(plain[r["doc_id"]]) and r["group_size"] == plain.count(plain[r["doc_id"]])
    assert exact_copies.drop_copies(_docs(spark, texts)).count() == len(set(plain))
    assert exact_copies.drop_copies(_docs(spark, [])).count() == 0


def test_overfull_buckets_are_split(spark):
    keys = spark.range(900).select(exact_copies.F.xxhash64("id").alias("key"))
    directory = exact_copies.bucket_directory(keys, bucket_rows=5)
    held = keys.withColumn("cell", exact_copies._cell()).join(directory, "cell").groupBy("bucket", "lanes").count().collect()
    assert sum(r["count"] for r in held) == 900 and all(r["count"] <= 5 and r["lanes"] == 1 for r in held)


def test_copies_of_one_text_are_dealt_to_lanes(spark):
    docs = _docs(spark, ["same  text"] * 500 + [f"text {i}" for i in range(300)] + ["same text"] * 100)
    for rows in (None, 7, 10_000):
        index = {r["keep_id"]: r["group_size"] for r in exact_copies.build_index(docs, bucket_rows=rows).collect()}
        assert index == {0: 600} | {i: 1 for i in range(500, 800)}


def test_one_row_of_repeated_rows_stays(spark):
    rows = [(1, "a b", 0), (1, "a b", 0), (1, "c", 1), (None, "d", 2), (None, "d", 3), (2, "a  b", 4), (None, "c", 5), (None, None, 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ROW_NUMBER int")
    kept = exact_copies.drop_copies(frame)
    found = sorted(((r[0], r[1]) for r in kept.collect()), key=str)
    assert kept.columns == frame.columns and found == [(1, "a b"), (1, "c"), (None, "d"), (None, None)]


def _similar(a, b, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    a, b = shingles(a), shingles(b)
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def test_near_copies(spark, texts):
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and _similar(texts[i], texts[j], 3, 85):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copies.group_near_copies(_docs(spark, texts), size=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert near_copies.drop_near_copies(_docs(spark, [])).columns == DOCS.replace(" long", "").replace(" string", "").split(", ")


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(101, 100), (100, 101), (7, 7)], "u long, v long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_contamination(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    items = [" ".join(rng.choices(words, k=k)) for k in (20, 14, 13, 5, 2, 1)] + [None, "..."]
    docs = [" ".join(rng.choices(words, k=60)) for _ in range(20)] + [None, "", items[0].upper(), "zz " * 500 + items[1], "q-" + items[2]]
    patterns = {}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for i, item in enumerate(items):
        w = split(item)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            patterns.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    bench = spark.createDataFrame(list(enumerate(items)) + [(None, "w1 w2"), (0, items[0])], "item_id long, text string")
    for limit in (1_000_000, 20):
        found = contamination.add_contamination(_docs(spark, docs), bench, pass_words=limit)
        for r in found.collect():
            w, hit, ids = split(docs[r["doc_id"]]), set(), set()
            for k in range(len(w)):
                for p, own in patterns.items():
                    if tuple(w[k:k + len(p)]) == p:
                        hit.update(range(k, k + len(p)))
                        ids |= own
            assert r["contamination"][:3] == (len(w), len(hit), sorted(ids))


def test_best_cuts_match_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 500, 12))])
        penalty = rng.integers(0, 40, 13)
        cost = lambda n: 0 if n in (512, 1024) else 1024 - n
        best = [0]
        for i in range(1, 13):
            best.append(min(best[j] + cost(places[i] - places[j]) for j in range(i) if places[i] - places[j] <= 1024) + penalty[i])
        cuts = packing.choose_cuts(places, penalty, 1024)
        assert sum(cost(places[b] - places[a]) + penalty[b] for a, b in zip(cuts[:-1], cuts[1:])) == best[-1]


def test_packing_is_a_round_trip(spark, texts):
    texts = texts + ["Σίσυφος <|endoftext|> İ ñ 漢字. \xa0ok'll", "no end " * 6000]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    rows = packing.pack(_docs(spark, texts), packing.default_tokenizer()).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["start"], r["ids"], r["length"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    for sequence in {r["sequence_id"] for r in rows}:
        parts = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist() and sum(p[1] for p in parts) <= 4096


def test_long_chunks_are_not_remembered():
    with open(packing.default_tokenizer()) as file:
        tokenizer = WordTokenizer(file.read())
    plain = Tokenizer.from_file(packing.default_tokenizer())
    text = "漢字" * 200 + " short " + "x" * 100
    for _ in range(2):
        assert np.frombuffer(tokenizer.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert list(tokenizer) == [b"short"] and max(map(len, tokenizer._words)) <= 64


def test_packing_leaves_no_tokenizer_in_workers(spark, texts):
    packing.pack(_docs(spark, texts).repartition(4), packing.default_tokenizer()).collect()

    def tokenizers(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x) is WordTokenizer for x in gc.get_objects())]})

    assert {r["n"] for r in spark.range(0, 32, 1, 32).mapInArrow(tokenizers, "n long").collect()} == {0}


def test_section_tokens_add_up(spark, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = texts + ["a\n\n\nb  \n c", "\n", "é\r\nü"]
    rows = section_tokens.count_section_tokens(_docs(spark, texts), ranks).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert {r["doc_tokens"] for r in own} == {sum(r["n_tokens"] for r in own)}
        assert sum(r["n_chars"] for r in own) == len(text or "")
    assert section_tokens.count_by_section(np.array([0, 3, 7, 8]), np.array([0, 4, 5, 8])).tolist() == [1, 0, 2]


def test_url_rules_and_propagation(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [("https://A.good.org/es/1", link.format("friend.net")), ("http://b.com/de/", link.format("elsewhere.net")),
             ("https://friend.net/?q", ""), ("https://shady.net#x", link.format("b.com") * 3), ("https://www.example.org/es/9", None), (None, None), ("no url", "")]
    frame = spark.createDataFrame([(i, u, h, 0) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host int")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(frame).collect()}
    assert [(rows[i]["host"], rows[i]["rule"], rows[i]["verdict"]) for i in range(7)] == [
        ("a.good.org", "org/", "allow"), ("b.com", "com/de/", "block"), ("friend.net", None, "allow"), ("shady.net", None, "block"),
        ("www.example.org", "example.org/es/", "block"), ("", None, "allow"), ("", None, "allow")]


def test_ranks_settle_and_reach_every_host(spark):
    """Against power iteration in NumPy, on random links and a chain of 30 hosts."""
    rng = random.Random(5)
    hosts = ["good.org", "a.com"] + [f"h{i}.net" for i in range(40)]
    links = {i: [rng.randrange(12) for _ in range(3)] for i in range(12)} | {i: [i - 1] for i in range(12, 42)}
    links[12] = [1]
    pages = [(i, f"http://{h}/de/", "".join(f'<a href="http://{hosts[j]}/">x</a>' for j in links[i])) for i, h in enumerate(hosts)]
    rows = {r["host"]: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    weight = np.zeros((42, 42))
    for i, goals in links.items():
        for j in goals:
            weight[i, j] += 1
    for name, seed, moves in (("trust", 0, weight), ("distrust", 1, weight.T)):
        moves = moves / np.maximum(moves.sum(axis=1, keepdims=True), 1)
        start = rank = np.eye(42)[seed]
        for _ in range(300):
            rank = 0.15 * start + 0.85 * rank @ moves
        assert np.allclose([rows[h][name] for h in hosts], rank, rtol=0.01, atol=0)
    assert rows["h39.net"]["verdict"] == "block"


def test_page_text(spark):
    page = ('<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header>Top</header><nav><li>Menu</li></nav>'
            '<div class="cookie-notice">Accept</div><article><h1>Head {0}</h1><p>One &amp; <b>tw</b>o\n  {0}<p>A &lt;b&gt; c</p>'
            '<form>Mail</form><p>Follow us</p><div class="comments"><p>First!</p></div></article><aside>Side</aside><footer>End</footer>')
    rows = [(i, "https://h.example/" + str(i), page.format(i)) for i in range(12)]
    rows += [(20, "https://one.example/", "<div><p>Plain <i>page</i></div><footer>x"), (21, None, None), (22, "https://h.example/", "")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert len(texts) == 15 and texts[20] == "Plain page" and texts[21] == texts[22] == ""
    assert texts[3] == "Head 3\nOne & two 3\nA <b> c\nFollow us"


def test_repeated_text_without_an_article(spark):
    page = "<html><body><div><p>Sign up today</p><p>Call us</p></div><div><p>Story {0}</p></div></body></html>"
    frame = spark.createDataFrame([(i, "http://s.example/", page.format(i)) for i in range(9)], "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_text(frame).collect()} == {f"Story {i}" for i in range(9)}


@pytest.mark.parametrize("page, text", [
    ('<article><a class="share">S</a><p>Body</p></article>', ["Body"]),
    ('<article><span class="share"><span>a</span> b</span><p>Bo<b class="x">d</b>y</p></article>', ["Body"]),
    ("<html><head><title>T</title><body><p>Body</p>", ["Body"]),
    ("<head><title>T</title><p>Body", ["Body"]),
    ('<article><p class="share">S<p>Body</article>', ["Body"]),
    ('<body class="has-sidebar"><article class="comments-open"><p>Body</p></article>', ["Body"]),
    ('<p><span class="share">S<p>Body', ["Body"]),
    ('<a class="share"><div>S</div></a><table><p>Body<td>cell', ["Body", "cell"]),
    ('<p title="a > b">Body <a href=x?a=b>link</a>', ["Body link"]),
])
def test_furniture_ends_where_html_ends_it(page, text):
    assert [block for block, main in page_text.page_blocks(page) if main] == text


@pytest.mark.parametrize("page, text", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Body</p></article>', ["Title", "Body"]),
    ('<header class="site-header">Site</header><div><header class="entry-header"><h1>Title</h1></header><p>Body</p></div>', ["Title", "Body"]),
    ('<article><h2 class="related-work">Related work</h2><p class="share-price">5</p><div class="share-buttons">S</div></article>',
     ["Related work", "5"]),
    ('<div id="cookie-banner">C</div><p>Body</p><div class="comments-area">First!</div>', ["Body"]),
])
def test_names_count_as_a_whole(page, text):
    assert [block for block, main in page_text.page_blocks(page) if main] == text


@pytest.mark.parametrize("mark", ["<a ", "<div>", "<b>", '<a "', "<script ", "<! ", "<p><b>", '<a href="', "</div><div><b></i>"])
def test_marks_that_never_end_take_time_in_proportion(mark):
    def seconds(size):
        start = time.process_time()
        assert not list(page_text.page_blocks(mark * (size // len(mark))))
        return time.process_time() - start
    assert seconds(1_000_000) < 20 * seconds(100_000) + 1
