"""Find fixed phrases: neighbouring words that keep company more often than their own counts suggest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch
from gridflux.llm.words import mix, pieces, word_hashes

#: A phrase never runs across one of these characters.
BREAKS = r"[.,;:!?\x0A-\x0D]"
#: So many of the most frequent items get ids by rank; pairs of others are counted under their codes.
RANKED = 1 << 17
#: Ranks are cut into tiles of so many by so many pairs.
TILE_BITS = 10
#: So many pairs are gathered before they are counted.
BUFFER = 4_000_000
#: Bits of the filter that tells frequent items from rare ones; more items than that let rare ones pass, which costs time only.
FILTER_BITS = 1 << 26

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_phrases(docs: DataFrame, *, text_column: str = "text", group_column: str = "lang", no_group: str = "und",
                 max_words: int = 3, min_count: int = 10, top: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The `top` phrases of two to `max_words` words in each group of documents.

    Letters A-Z count as a-z, spaces and tabs part words, and BREAKS part the
    pieces that a phrase lies within. A phrase found `a` times, `min_count` at
    least, is cut after each of its words; with `l` and `r` the counts of the two
    parts, its score is a million times a*a/(l*r), rounded down, for the cut where
    that is least (the first of equal ones). One that mostly stands inside a longer
    phrase, in half of its places or more, is left out. Returns the group, `rank`
    (by score, then count, then text), `phrase`, `a`, `l`, `r`, `n` (all words of
    the group) and `score`.

    Null texts are empty, documents of no group count as `no_group`, and repeated
    rows count each time. Words, and then the frequent phrases of each length, are
    ranked by frequency, so that most neighbours fall into few tiles of the table of
    all pairs of ranks. Those are counted in dense arrays and the rest by sorting.
    Items are known by codes of 64 bits: two of n share one with a chance below n*n / 2**65.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    group = F.coalesce(F.col(group_column), F.lit(no_group))
    texts = docs.select(group.alias("group"), F.xxhash64(group).alias("seed"),
                        F.regexp_replace(F.col(text_column), BREAKS, " . ").alias("text")).where("text is not null")
    counted = _words(texts, min_count, scratch)
    total = counted.groupBy("group").agg(F.sum("n").alias("total"))
    items = counted.where("word is not null").mapInArrow(_word_codes, "code bigint, group string, phrase string, n bigint")
    none = F.array().cast("array<bigint>")
    levels = [scratch.save(items.select("*", none.alias("heads"), none.alias("tails")), "phrases-1")]
    frequent = []
    for size in range(2, max_words + 1):
        frequent.append(_Frequent(levels[-1], ranked))
        pairs = texts.select("seed", "text").mapInArrow(_pair_counter(frequent), "first bigint, second bigint, n bigint")
        pairs = pairs.groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        levels.append(scratch.save(_joined(pairs.mapInArrow(_pair_codes, "code bigint, first bigint, second bigint, n bigint"),
                                           levels[-1]), f"phrases-{size}"))
    found = [_scored(_outside(level, longer)) for level, longer in zip(levels[1:], [*levels[2:], None])]
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    return _best(all_found, top).join(total, "group").select(
        F.col("group").alias(group_column), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _words(texts: DataFrame, min_count: int, scratch: Scratch) -> DataFrame:
    """Counts of the frequent words of each group; the rare ones are added up under a null word."""
    lower = F.translate("text", _LETTERS, _LETTERS.lower())
    words = texts.select("group", "seed", F.explode(F.split(lower, "[ \t]+")).alias("word")).where("word not in ('', '.')")
    words = words.groupBy("group", "seed", "word").agg(F.count("*").alias("n"))
    word = F.when(F.col("n") >= min_count, F.col("word")).alias("word")
    return scratch.save(words.groupBy("group", "seed", word).agg(F.sum("n").alias("n")), "words")


def _codes(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Codes of words in their groups."""
    return mix(words + seeds * _ODD)


def _pair_code(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of all their words but the last and all but the first."""
    return mix(mix(first) + second * _ODD)


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.num_rows:
            codes = _codes(word_hashes(b.column("word"))[0], _longs(b.column("seed")))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), b.column("group"), b.column("word"), b.column("n")],
                                             ["code", "group", "phrase", "n"])


def _pair_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        codes = _pair_code(_longs(b.column("first")), _longs(b.column("second")))
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *b.columns], ["code", "first", "second", "n"])


class _Frequent:
    """What tasks need to know of the frequent items of one length: a filter for all, and ranks for the most frequent."""

    def __init__(self, items: DataFrame, ranked: int):
        slot, bit = F.expr(f"shiftright(code, 6) & {FILTER_BITS // 64 - 1}"), F.expr("shiftleft(1L, cast(code & 63 as int))")
        words = items.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()  # FILTER_BITS / 64 rows at most
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        self.bits[_longs(words["slot"].combine_chunks())] = _longs(words["bits"].combine_chunks())
        most = items.orderBy(F.desc("n"), "code").limit(ranked).select("code").toArrow()
        codes = _longs(most["code"].combine_chunks())
        self.rank = np.argsort(codes)
        self.codes, self.sorted = codes, codes[self.rank]

    def holds(self, codes: np.ndarray) -> np.ndarray:
        slots = codes >> np.uint64(6) & np.uint64(FILTER_BITS // 64 - 1)
        return (self.bits[slots] >> (codes & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each code, -1 for those beyond the most frequent."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.sorted, codes), len(self.codes) - 1)
        return np.where(self.sorted[at] == codes, self.rank[at], -1)


def _pair_counter(frequent: list[_Frequent]):
    """Counts neighbouring items of the last length in `frequent`, both of them frequent and within one piece of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop = word_hashes(pa.array(["."]))[0][0]
        waiting, size = [], 0
        for whole in batches:
            for batch in pieces(whole, "text"):
                words, _, first = word_hashes(batch.column("text"))
                codes = _codes(words, np.repeat(_longs(batch.column("seed")), np.diff(first)))
                known = (words != stop) & frequent[0].holds(codes)
                last = np.zeros(len(words) + 1, bool)  # words that end their text
                last[first[1:] - 1] = True
                joined = ~last[:len(words)]
                for longer in [*frequent[1:], None]:
                    pair = known[:-1] & known[1:] & joined[:len(known) - 1]
                    if longer:
                        codes = _pair_code(codes[:-1], codes[1:])
                        known = pair & longer.holds(codes)
                at = np.flatnonzero(pair)
                waiting.append((codes[at], codes[at + 1]))
                size += len(at)
                if size >= BUFFER:
                    yield _counted(waiting, frequent[-1])
                    waiting, size = [], 0
        if size:
            yield _counted(waiting, frequent[-1])
    return count


def _counted(waiting: list[tuple[np.ndarray, np.ndarray]], items: _Frequent) -> pa.RecordBatch:
    first, second = (np.concatenate(side) for side in zip(*waiting))
    a, b = items.ranks(first), items.ranks(second)
    across = (len(items.codes) >> TILE_BITS) + 1
    tile = np.where((a >= 0) & (b >= 0), (a >> TILE_BITS) * across + (b >> TILE_BITS), across * across)
    per_tile = np.bincount(tile, minlength=across * across + 1)
    dense = np.flatnonzero(per_tile[:-1] >= 1 << 2 * TILE_BITS - 4)
    out, sparse = [], np.ones(len(first), bool)
    for t in dense:
        inside = tile == t
        sparse &= ~inside
        low = (1 << TILE_BITS) - 1
        n = np.bincount((a[inside] & low) << TILE_BITS | b[inside] & low)
        cell = np.flatnonzero(n)
        row, column = divmod(int(t), across)
        out.append((items.codes[(row << TILE_BITS) + (cell >> TILE_BITS)], items.codes[(column << TILE_BITS) + (cell & low)], n[cell]))
    first, second = first[sparse], second[sparse]
    _, at, n = np.unique(_pair_code(first, second), return_index=True, return_counts=True)
    out.append((first[at], second[at], n))
    first, second, n = (np.concatenate(c) for c in zip(*out))
    return pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(n.astype(np.int64))],
                                      ["first", "second", "n"])


def _joined(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Phrases with their text, and the counts of their first and last words: `heads` from one word up, `tails` down to one."""
    left = items.select(F.col("code").alias("first"), "group", F.col("phrase").alias("start"),
                        F.concat("heads", F.array("n")).alias("heads"))
    right = items.select(F.col("code").alias("second"), F.substring_index("phrase", " ", -1).alias("end"),
                         F.concat(F.array("n"), "tails").alias("tails"))
    return pairs.join(left, "first").join(right, "second").select(
        "code", "group", F.concat_ws(" ", "start", "end").alias("phrase"), "n", "heads", "tails", "first", "second")


def _outside(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """Phrases without those that stand inside one longer phrase in half of their places or more."""
    if longer is None:
        return phrases
    around = longer.select(F.col("first").alias("code"), F.col("n").alias("inside")).union(longer.select("second", "n"))
    around = around.groupBy("code").agg(F.max("inside").alias("inside"))
    return phrases.join(around, "code", "left").where("inside is null or 100 * inside < 50 * n").drop("inside")


def _scored(phrases: DataFrame) -> DataFrame:
    def exact(c: Column) -> Column:
        return c.cast("decimal(15,0)")

    cuts = F.transform(F.arrays_zip("heads", "tails"), lambda cut, k: F.struct(
        F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * exact(F.col("n")) * exact(F.col("n")),
                        exact(cut["heads"]) * exact(cut["tails"])).alias("score"),
        k.alias("k"), cut["heads"].alias("l"), cut["tails"].alias("r")))
    return phrases.select("group", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut")).select(
        "group", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _best(found: DataFrame, top: int) -> DataFrame:
    """The first phrases of each group, chosen in parts before they meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    parts = found.withColumn("part", part)
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("bigint")
    return parts.withColumn("rank", rank).where(F.col("rank") <= top)
