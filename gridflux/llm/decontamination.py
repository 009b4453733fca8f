"""Benchmark items that stand in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

BITS = 64
#: Fingerprints that may differ between texts of 80 % weighted similarity: their mean is 10 bits, with a deviation of 3.
RADIUS = 21


def find_leaks(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Windows of documents that hold a benchmark item, whole or nearly so.

    A window has as many words as the item, or is the whole text where that has
    fewer. It holds the item if their word
    shingles, each weighted by its number of occurrences, overlap by at least
    `percent` of their union. Returns one row per document id, item and window:
    the ids, `first_word` (from 0), `n_words`, `distance` of the fingerprints and
    `similarity`. Case and white space do not count. Null or empty texts, rows
    without an id and items shorter than a shingle yield no rows; repeated rows
    yield theirs once.

    Only a window that shares a shingle with an item can hold it, so those alone
    get a SimHash fingerprint, at every place where a shared shingle would align
    with its item. Fingerprints are cut into one block more than RADIUS: two
    within that radius agree in some block. A window meets the items it shares a
    shingle with, by item and block. Full shingle counts then decide.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    docs = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    shingled = lambda text: _shingles(text, shingle_words)
    items = items.select(F.col(item_column).alias("item"), shingled(F.col(item_text_column)).alias("item_grams"))
    items = scratch.save(items.where(F.size("item_grams") > 0).withColumn("item_print", _simhash(F.col("item_grams"))), "items")
    aligned = items.select("item", F.size("item_grams").alias("size"), F.posexplode("item_grams").alias("place", "gram"))
    grams = docs.select("doc", F.posexplode(shingled(F.col("text"))).alias("at", "gram"))
    starts = grams.join(aligned, "gram").select("doc", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size", "item").distinct()
    starts = starts.groupBy("doc", "start", "size").agg(F.collect_list("item").alias("items"))
    starts = scratch.save(starts.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "items")).alias("starts")), "starts")
    last = lambda grams, s: F.greatest(F.least(s.start, F.size(grams) - s.size), F.lit(0))  # a later start would cut the window short
    cut = lambda grams: F.transform("starts", lambda s: F.struct(
        last(grams, s).alias("start"), s.size.alias("size"), s["items"].alias("items"), F.slice(grams, last(grams, s) + 1, s.size).alias("grams")))
    windows = docs.join(starts, "doc").select("doc", F.explode(_with(shingled(F.col("text")), cut)).alias("w")).select("doc", "w.*")
    windows = windows.where(100 * F.size("grams") >= percent * F.col("size"))  # else too short to hold the item
    windows = windows.groupBy("doc", "start", "size", "grams").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    windows = scratch.save(windows.withColumn("print", _simhash(F.col("grams"))), "windows")
    blocks = lambda df, name: df.select("*", F.posexplode(F.array(*_blocks(F.col(name)))).alias("block", "bits"))
    pairs = blocks(windows.select("doc", "start", "size", "print", F.explode("items").alias("item")), "print").join(
        blocks(items.select("item", "item_print"), "item_print"), ["item", "block", "bits"])
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    pairs = pairs.where(distance <= RADIUS).select("doc", "start", "size", "item", distance.alias("distance")).distinct()
    both = pairs.join(windows.select("doc", "start", "size", "grams"), ["doc", "start", "size"]).join(items, "item")
    common = F.aggregate(F.array_distinct("item_grams"), F.lit(0), lambda total, g: total + F.least(_count("grams", g), _count("item_grams", g)))
    union = F.size("grams") + F.col("size") - F.col("common")
    return (both.select("*", common.alias("common")).where(100 * F.col("common") >= percent * union)
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), F.col("start").alias("first_word"),
                    (F.size("grams") + shingle_words - 1).alias("n_words"), "distance", (F.col("common") / union).alias("similarity")))


def _with(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often `use` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column, size: int) -> Column:
    """Hashes of the runs of `size` words, in order; none where the text has fewer words."""
    words = F.transform(F.array_remove(F.split(F.lower(text), r"\s+"), ""), lambda w: F.xxhash64(w))
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda k: F.xxhash64(*[F.get(w, k + j) for j in range(size)]))
    return _with(words, lambda w: F.when(F.size(w) >= size, runs(w)).otherwise(F.array().cast("array<bigint>")))


def _simhash(grams: Column) -> Column:
    """The sign of each bit summed over all shingles, as one number."""
    bit = lambda k: F.aggregate(grams, F.lit(0), lambda total, g: total + F.when(F.getbit(g, F.lit(k)) == 1, 1).otherwise(-1))
    return F.conv(F.concat(*[F.when(bit(k) > 0, "1").otherwise("0") for k in range(BITS - 1)]), 2, 10).cast("bigint")


def _blocks(fingerprint: Column) -> list[Column]:
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return [F.shiftright(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]


def _count(grams: str, gram: Column) -> Column:
    return F.size(F.filter(grams, lambda g: g == gram))
