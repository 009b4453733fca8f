"""Exact and near duplicates, components and repeated strings against plain loops."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridflux.llm import near_dedup
from gridflux.llm.components import connected_components
from gridflux.llm.exact_dedup import exact_duplicates
from gridflux.llm.near_dedup import near_duplicates
from gridflux.llm.repeats import remove_repeats
from gridflux.llm.store import Scratch


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    df = docs((1, "a"), (5, "a"), (3, "A"), (2, None), (4, ""), (None, "a"), (None, "b"), (3, "A"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert rows(exact_duplicates(df)) == sorted([
        (1, 5, 3, False, sha("a")), (5, 5, 3, True, sha("a")), (None, 5, 3, False, sha("a")), (3, 3, 2, True, sha("A")),
        (3, 3, 2, True, sha("A")), (2, 4, 2, False, sha("")), (4, 4, 2, True, sha("")), (None, None, 1, True, sha("b"))], key=repr)


def test_frequent_and_rare_texts_alike_match_a_plain_loop(docs):
    """More different texts than a frequency summary holds, so most take the ordinary way."""
    rng = random.Random(9)
    table = [(i, rng.choice(["hot", "warm" * 9000, None, f"text {rng.randrange(2500)}", f"text {rng.randrange(2500)}"])) for i in rng.sample(range(10**6), 6000)]
    groups = {}
    for i, text in table:
        groups.setdefault(text or "", []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs(*table).repartition(5)).collect()}
    assert found == {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in table}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeats])
def test_empty_tables(docs, operator):
    assert operator(docs()).count() == 0


def _family(rng, size, words=60, changes=6):
    """Copies of one made-up text, each with a few words of its own."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randrange(changes)):
            copy[rng.randrange(words)] = f"n{rng.randrange(10**6)}"
        yield " ".join(copy)


def _components(texts, size, percent):
    sets = {}
    for i, text in texts:
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size, 0) + 1)} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if root[i] < root[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[j], changed = root[i], True
    return root


def test_near_duplicates_match_all_pairs(docs):
    rng = random.Random(3)
    texts = [t for size in (1, 2, 5, 40) for t in _family(rng, size)] + ["One two", "one  TWO\n", "one", "three"]
    ids = rng.sample(range(1000), len(texts))
    table = list(zip(ids, texts))
    found = near_duplicates(docs(*table), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(table, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("part_sets", [1, 1000])
def test_links_between_outer_members_of_a_bucket(spark, rows, monkeypatch, part_sets):
    monkeypatch.setattr(near_dedup, "PART_SETS", part_sets)
    sets = {1: range(10), 2: range(10, 20), 3: [*range(10, 19), 20], 4: range(30, 40)}
    signed = spark.createDataFrame([(i, 10, [7]) for i in sets], "first bigint, n bigint, bands array<bigint>")
    buckets = spark.createDataFrame([(i, 10, 7, 1, 10) for i in sets], "id bigint, n bigint, bucket bigint, hub bigint, hub_n bigint")
    shingles = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id bigint, shingles array<bigint>")
    assert rows(near_dedup._linked(signed, shingles, buckets, 80, Scratch(spark, "test"))) == [(3, 2)]


def test_near_duplicates_of_odd_rows(docs, rows):
    df = docs((1, None), (2, ""), (3, " \n"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c"))
    assert rows(near_duplicates(df)) == sorted([
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (None, 1, 4, True), (4, 1, 4, True), (4, 1, 4, True), (9, 1, 4, False)], key=repr)


def test_components_of_a_long_chain(spark, rows):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (7, 7)], "a bigint, b bigint")
    assert rows(connected_components(links, Scratch(spark, "test"), "chain")) == sorted([(k, 0) for k in range(1, 41)] + [(100, 99)], key=repr)


def _without_repeats(table, width=50):
    first, out = {}, {}
    for i, text in sorted(table):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - width + 1):
            if first.setdefault(data[k:k + width], i) < i:
                gone[k:k + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeats_match_a_plain_scan(docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randrange(1, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (8, 12, 40, 200)]
    table = [(i, "".join(rng.choice([*shared, word(), "ab" * 40, word()]) for _ in range(rng.randrange(12)))) for i in range(60)]
    table += [(100, None), (101, "x" * 3000), (102, "x" * 49), (103, "x" * 50), (104, table[3][1]), (105, table[3][1])]
    for parts in (1, 6):
        found = remove_repeats(docs(*table).repartition(parts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == _without_repeats(table)


def test_rows_without_an_id_lose_what_others_hold(docs, rows):
    text = "0123456789" * 6
    assert rows(remove_repeats(docs((None, text), (7, text), (7, text))), "doc_id", "n_removed") == [(7, 0), (7, 0), (None, 60)]
