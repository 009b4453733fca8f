"""Packing over the histogram of lengths: a plain placement, one piece at a time, and whole documents given back."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridflux.llm.histogram_packing import pack_by_histogram, shortest_pack_first


def test_patterns_hold_what_single_placement_gives():
    rng = random.Random(3)
    for _ in range(60):
        lengths = sorted((rng.randrange(1, rng.choice((9, 65))) for _ in range(rng.randrange(300))), reverse=True)
        packs = []
        for length in lengths:
            shortest = min(packs, default=64)
            if shortest + length <= 64:
                packs.remove(shortest)
            packs.append((shortest if shortest + length <= 64 else 0) + length)
        held, ranks = Counter(), Counter()
        for length, first_rank, count, first, offset in shortest_pack_first(Counter(lengths), 64):
            assert ranks[length] == first_rank
            ranks[length] += count
            for sequence in range(first, first + count):
                assert held[sequence] == offset
                held[sequence] += length
        assert ranks == Counter(lengths)
        assert sorted(held.values()) == sorted(packs)


def test_a_plan_stays_small_whatever_the_corpus():
    rng = random.Random(4)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = shortest_pack_first(histogram, 2048)
    sequences = max(first + count for _, _, count, first, _ in plan)
    assert len(plan) < 100_000
    assert sum(n * k for n, k in histogram.items()) > 0.99 * 2048 * sequences


def test_every_document_comes_back_whole(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = {1: "Grid load rose.  \n\n Überlast!", 2: None, 3: "", 4: "word " * 3000, 5: "a1 b2 " * 40, None: "no id"}
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    found = pack_by_histogram(docs(*texts.items(), (5, texts[5])), vocabulary, capacity=128).collect()
    held, seen = Counter(), Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert held[r.sequence_id] == r.offset
        held[r.sequence_id] += r.length
        seen[r.doc_id] += r.length
        assert r.doc_tokens == len(ids[r.doc_id])
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert max(held.values()) <= 128
    assert seen == {i: len(x) * (1 + (i == 5)) for i, x in ids.items()}
    assert pack_by_histogram(docs(), vocabulary).count() == 0
