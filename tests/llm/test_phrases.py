"""Phrases against plain loops over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridflux.llm import phrases
from gridflux.llm.phrases import find_phrases


def by_loops(texts, max_words, min_count, top):
    """What find_phrases defines, counted one place at a time."""
    found = Counter()
    for group, text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                for k in range(len(words) - size + 1):
                    found["und" if group is None else group, tuple(words[k:k + size])] += 1
    kept = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= min_count}
    rows = {}
    for (group, words), a in kept.items():
        longer = [n for (g, w), n in kept.items() if g == group and len(w) > len(words) and
                  any(w[k:k + len(words)] == words for k in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(1000000 * a * a // (found[group, words[:k]] * found[group, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        total = sum(n for (g, w), n in found.items() if g == group and len(w) == 1)
        rows.setdefault(group, []).append((-score, -a, " ".join(words).encode(), found[group, words[:k]], found[group, words[k:]], total))
    return sorted((group, rank, phrase.decode(), -a, left, right, n, -score) for group, listed in rows.items()
                  for rank, (score, a, phrase, left, right, n) in enumerate(sorted(listed)[:top], 1))


@pytest.mark.parametrize("ranked, max_words", [(1 << 17, 3), (5, 4)])
def test_phrases_are_those_of_plain_loops(spark, ranked, max_words):
    rng = random.Random(5)
    words = ["the", "The", "grid", "load", "rose", "Über", "über", " ", "a", "b's", "x" * 5000]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " . ", "\x0b"]
    texts = [(rng.choice(["en", "en", None, "und", ""]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))))
             for _ in range(80)]
    texts += [("en", None), ("en", ""), ("fr", " .,"), ("de", "New York City. " * 12), ("de", "New York City")]
    table = spark.createDataFrame([(g, t, 1, "x") for g, t in texts], "lang string, text string, n int, phrase string")
    found = find_phrases(table, ranked=ranked, max_words=max_words, min_count=4, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == by_loops(texts, max_words, 4, 40)


def test_dense_tiles_and_sorted_pairs_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE_BITS", 3)  # tiles of 8 x 8 pairs are dense from 4 pairs on
    rng = np.random.default_rng(6)
    items = phrases._Frequent.__new__(phrases._Frequent)
    items.codes = rng.permutation(np.arange(1, 21, dtype=np.uint64) << np.uint64(58))
    items.rank = np.argsort(items.codes)
    items.sorted = items.codes[items.rank]
    first, second = (items.codes[np.minimum(rng.geometric(0.2, 500) - 1, 19)] + (rng.random(500) < 0.1).astype(np.uint64) for _ in "ab")
    found = phrases._counted([(first[:200], second[:200]), (first[200:], second[200:])], items).to_pydict()
    signed = zip(first.view(np.int64).tolist(), second.view(np.int64).tolist())
    assert dict(zip(zip(found["first"], found["second"]), found["n"])) == Counter(signed)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 7_000_000_001, 5_000_000_029
    row = spark.createDataFrame([("en", "of the", a, [left], [right])],
                                "`group` string, phrase string, n bigint, heads array<bigint>, tails array<bigint>")
    assert phrases._scored(row).first().score == 1000000 * a * a // (left * right)


def test_no_documents_no_phrases(docs):
    assert find_phrases(docs()).count() == 0
