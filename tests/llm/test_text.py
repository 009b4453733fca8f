"""Packing, quality, page text, URL rules, personal data, leaks and archives on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridflux.llm.decontamination import find_leaks
from gridflux.llm.fixity import audit_replicas, warc_records
from gridflux.llm.html_text import common_lines, extract_text, main_lines
from gridflux.llm.packing import BestFit, pack_documents
from gridflux.llm.personal_data import find_personal_data
from gridflux.llm.quality import fit_quality, score_quality
from gridflux.llm.url_rules import judge_urls


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_gives_back_every_document(docs, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    texts = {1: "Grid load rose.  \n\n Überlast!", 2: None, 3: "", 4: "word " * 300, 5: "a1 b2 " * 40, 6: "a1 b2 " * 40}
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}
    found = pack_documents(docs(*texts.items(), (6, texts[6])), vocabulary, capacity=128).collect()
    seen, filled = {}, {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
    assert max(filled.values()) <= 128
    assert seen == {i: len(x) * (1 + (i == 6)) for i, x in ids.items()}
    assert pack_documents(docs(), vocabulary).count() == 0


def test_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(50):
        lengths = sorted((rng.randrange(1, 65) for _ in range(rng.randrange(1, 300))), reverse=True)
        rooms = []
        for length in lengths:
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 64) - length)
        counts = np.bincount(lengths, minlength=65)
        plan = BestFit(64).pack(counts)
        used = {}
        for k, (length, first, each, sequence, offset) in enumerate(plan):
            following = plan[k + 1] if k + 1 < len(plan) and plan[k + 1][0] == length else [length, counts[length]]
            for n in range(following[1] - first):
                used.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
        for places in used.values():
            places.sort()
            assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sorted(64 - sum(n for _, n in p) for p in used.values()) == sorted(rooms)


def test_quality_on_held_out_texts(spark, docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeilnorst") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(120)) + "."
    bad = lambda: good() + " " + " ".join(word().upper() + "!!" for _ in range(80))
    texts = [(i, (good if i % 3 else bad)()) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None)], "doc_id bigint, quality int")
    df = docs(*texts, (900, None), (901, ""), (None, "x"), (902, "z" * 100_000))
    scores = {r.doc_id: r for r in score_quality(df, fit_quality(df, labels)).collect()}
    assert len(scores) == 244 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert sum(scores[i].predicted == (i % 3 > 0) for i in range(160, 240)) >= 78
    blank = fit_quality(df, labels.where("false"))
    assert {r.score for r in score_quality(df, blank).collect()} == {0.5}


def test_page_text_by_structure_and_neighbours(spark, rows):
    page = "<body><nav>Menu</nav><div class='cookie-notice'>Yes?</div>%s<footer>End</footer>"
    pages = [
        (1, "http://a/1", page % "<article><h1>T &amp; U</h1><p>One<br>two\n  three<div class=comments><p>Nice</p></div><script>'</p>'</script></article>"),
        (2, "http://b/x/1", page % "<p>Buy now<p>First story<p>All rights"),
        (3, "http://b/x/2", page % "<p>Buy now<p>Second story<p>All rights"),
        (4, None, None), (5, "http://c", ""), (6, "http://c/1", "plain <b>text"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(1)
    assert rows(extract_text(df), "page_id", "text", "n_chars") == [
        (1, "T & U\nOne two three", 19), (2, "First story", 11), (3, "Second story", 12), (4, "", 0), (5, "", 0), (6, "plain text", 10)]
    assert extract_text(df.where("false")).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<article class='post has-sidebar'><p>Kept", "Kept"),
    ("<main class='with-sidebar'><p>Kept</main><p>Not", "Kept"),
    ("<header>Site</header><article><header class='entry-header'><h1>Headline</h1></header><div class=share-price>Up 3</div></article>", "Headline\nUp 3"),
    ("<head><title>T</title><p>First<p>Second", "First\nSecond"),
    ("<head><meta charset=x><body>Plain", "Plain"),
    ("<article><p class=notice>Old news<p>News<ul><li class=share>Tell all<li>Point</ul></article>", "News\nPoint"),
    ("<nav>Menu<article><p>Story</article>", "Story"),
    ("<aside><article>Read this too</article></aside><article>Story<aside><article>Teaser</article></aside></article>", "Story"),
    ("<form id=aspnet><nav>Menu</nav><main>Story</main></form>", "Story"),
    ("<article><div>One</div></div></section><p>Two<div id=comment-7>Nice</div></article>", "One\nTwo"),
    ("<article><table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table><span class='cookie-notice'>Yes <span>or</span> no</span> end</article>", "Cell\nNext\nend"),
    ("<div class='site-footer'>End</div><div class='sidebar left'>Side</div><h2 class=header>Title</h2><p>Text" + " long" * 50_000, "Title\nText" + " long" * 50_000),
])
def test_ordinary_pages_keep_their_text(html, text):
    assert "\n".join(main_lines(html)[0]) == text


def test_neighbours_do_not_depend_on_partitions(spark, rows):
    """A made-up host of 40 pages, one of them crawled twice, and a host with a single page crawled twice."""
    pages = [(k, f"http://a/{k:02}", f"<p>Menu line<p>Story {k}<p>All rights") for k in range(40)]
    pages += [(40, "http://a/07", "<p>Menu line<p>Story 7<p>All rights")] + [(k, "http://b/1", "<p>Only page") for k in (41, 42)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    wanted = sorted([(k, f"Story {k}") for k in range(40)] + [(40, "Story 7"), (41, "Only page"), (42, "Only page")], key=repr)
    try:
        for coalesced, partitions in (("true", 4), ("false", 1), ("false", 9)):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert rows(extract_text(df), "page_id", "text") == wanted
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_common_lines():
    assert common_lines(list("abcbd"), list("xabbd")) == {0, 1, 3, 4}
    assert common_lines([], ["a"]) == set()


def test_url_rules(spark, rows):
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "a.com", "/x"), ("allow", "a.com", "/xy/"), ("block", "b.org", "")],
                                  "verdict string, host string, path string")
    urls = ["http://A.com/xy/1?q", "http://w.a.com/xyz", "ftp://aa.com/x#f", "http://b.org", "http://a.com", "no url", None, "http://a.com:80/x"]
    df = spark.createDataFrame(list(enumerate([*urls, urls[0]])), "page_id bigint, url string")
    assert rows(judge_urls(df, rules)) == [
        (0, "a.com", "/xy/1", "a.com/xy/", "allow"), (1, "w.a.com", "/xyz", "a.com/x", "block"), (2, "aa.com", "/x", "com/", "allow"),
        (3, "b.org", "", "b.org", "block"), (4, "a.com", "", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "a.com:80", "/x", None, "allow"), (8, "a.com", "/xy/1", "a.com/xy/", "allow")]
    assert judge_urls(df, rules.where("false")).where("rule is not null").count() == 0


def test_personal_data(docs):
    """All addresses and numbers are made up."""
    table = {
        1: "é mail a.b@x.org, +1 (555) 010-9999 or 4111 1111 1111 1111; host 10.0.0.256 and 10.0.0.25.", 2: None, 3: "", 4: "a@b a@b.c_d@e.f 1.2.3.4.5.6.7.8",
        5: "7" * 20_000 + " " + "a" * 20_000 + "@", **{k: f"member ma{k}x{k}@mail.org wrote" for k in range(10, 30)}, 40: "member Q-77-K left, room 12"}
    found = {r.doc_id: r for r in find_personal_data(docs(*table.items())).collect()}
    first = "email:7:16,phone:18:35,card:39:58,ip:80:89"
    assert found[1].spans == first and found[1].base_sha256 == hashlib.sha256(first.encode()).hexdigest()
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert found[2].spans == found[3].spans == found[5].spans == ""
    assert found[4].spans == "email:4:9,email:9:15,ip:16:23,ip:24:31"
    assert found[40].spans == "identifier:7:13" and found[40].n_email == 0
    assert find_personal_data(docs()).count() == 0


def test_identifiers_after_mixed_and_chained_labels(docs):
    """All addresses and numbers are made up."""
    texts = [f"member {name}@mail.org wrote" for name in ("ann", "bob", "cleo", "dan", "eve", "finn")]
    for label, following in (("member", "account"), ("account", "badge"), ("badge", "locker")):
        texts += [f"{label} {following[0]}{k}-X then {following} {following[0]}{k}-X" for k in range(6)]
    texts += ["locker Z-9 and", "see ann@mail.org and", "see 12 and"] + ["see them and"] * 9
    found = {r.doc_id: r.spans for r in find_personal_data(docs(*enumerate(texts))).collect()}
    assert found[6] == "identifier:7:11,identifier:25:29"
    assert found[24] == "identifier:7:10"
    assert found[25] == "email:4:16" and found[26] == found[27] == ""


def test_a_label_counts_at_any_distance(docs):
    """All numbers are made up."""
    texts = [f"account{' ' * 61}ann{k}@mail.org" for k in range(6)] + ["account" + "\n" * 200 + "Q-77-K", "x" * 300 + " Q-78-K"]
    found = {r.doc_id: r.spans for r in find_personal_data(docs(*enumerate(texts))).collect()}
    assert found[6] == "identifier:207:213" and found[7] == ""


def test_leaks(spark, docs, rows):
    words = [f"w{k}" for k in range(30)]
    item = " ".join(words)
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, " ".join(f"v{k}" for k in range(12)))], "item_id bigint, text string")
    changed = " ".join([*words[:29], "other"])
    half = " ".join(words[:15])
    df = docs((1, "before " + item.upper() + "\nafter"), (2, changed), (3, half), (4, None), (5, ""), (None, item), (6, "x"), (6, "x"))
    assert rows(find_leaks(df, items), "doc_id", "item_id", "first_word", "n_words") == [(1, 1, 1, 30), (2, 1, 0, 30)]
    assert find_leaks(docs(), items).count() == find_leaks(df, items.where("false")).count() == 0


def test_leaks_match_all_windows_compared(spark, docs):
    """Made-up documents and items that share many shingles, one of them twice."""
    rng = random.Random(10)
    stock = [[f"w{rng.randrange(40)}" for _ in range(40)] for _ in range(3)]
    items = [(k, rng.choice(stock)[a:a + rng.randrange(8, 30)]) for k, a in enumerate(rng.choices(range(12), k=12))] + [(20, stock[0][:20]), (21, stock[0][:20])]
    texts = []
    for i in range(40):
        text = [f"v{rng.randrange(99)}" for _ in range(rng.randrange(6))] + rng.choice(stock)[rng.randrange(5):rng.randrange(20, 40)]
        texts.append((i, [w if rng.random() < 0.97 else "x" for w in text]))
    shingles = lambda words: Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    wanted = set()
    for i, words in texts:
        for item, held in items:
            width = min(len(held), len(words))
            for k in range(len(words) - width + 1):
                a, b = shingles(words[k:k + width]), shingles(held)
                if (a & b).total() and 100 * (a & b).total() >= 80 * (a | b).total():
                    wanted.add((i, item, k))
    table = spark.createDataFrame([(k, " ".join(held)) for k, held in items], "item_id bigint, text string")
    found = find_leaks(docs(*[(i, " ".join(words)) for i, words in texts]), table).collect()
    places = {(r.doc_id, r.item_id, r.first_word) for r in found}
    assert len(found) == len(places) and places <= wanted  # of windows that overlap, only aligned ones are reported
    assert {p[:2] for p in places} == {p[:2] for p in wanted} and len(places) > 20


def test_leaks_at_the_end_of_a_text(spark, docs, rows):
    words = [f"w{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    df = docs((1, " ".join(["one", "two", "three", *words[:28]])), (2, " ".join(words[1:])), (3, " ".join(words[:20])))
    assert rows(find_leaks(df, items), "doc_id", "first_word", "n_words", "similarity") == [(1, 1, 30, 24 / 28), (2, 0, 29, 25 / 26)]


def test_audit_finds_damage(spark, rows):
    pages = spark.createDataFrame([(k, f"http://a/{k}", "x" * (k * 37 % 5000)) for k in range(400)] + [(None, None, None)], "page_id bigint, url string, html string")
    records = warc_records(pages, pages_per_archive=150).cache()
    assert audit_replicas(records, records).count() == 0
    replica = records.where("record_id is null or record_id <> 7").selectExpr(
        "archive", "offset", "record_id", "case when record_id = 300 then cast('x' as binary) else record end as record")
    extra = spark.createDataFrame([("crawl-new", 0, 999, b"r")], replica.schema)
    assert rows(audit_replicas(records, replica.union(extra)), "record_id", "state") == [(300, "changed"), (7, "missing"), (999, "extra")]
    assert audit_replicas(records.where("false"), records.where("false")).count() == 0


def test_a_lost_record_is_found_in_an_archive_that_closed_up(spark, rows):
    pages = spark.createDataFrame([(k, f"http://a/{k}", "x" * (k * 37 % 5000)) for k in range(300)], "page_id bigint, url string, html string")
    whole, left = (warc_records(df, pages_per_archive=300) for df in (pages, pages.where("page_id not in (20, 170)")))
    assert rows(audit_replicas(whole, left), "record_id", "state") == [(170, "missing"), (20, "missing")]
    assert rows(audit_replicas(left, whole), "record_id", "state") == [(170, "extra"), (20, "extra")]
