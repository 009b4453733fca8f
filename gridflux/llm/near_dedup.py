"""Near-duplicate documents by MinHash, with every link confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.components import connected_components
from gridflux.llm.store import Scratch
from gridflux.llm.words import mix, pieces, shingle_sets

BINS = 256
#: Chance that a pair exactly at the wanted similarity shares no bucket.
MISS = 1e-5
#: Other bands that one later pass joins to each band to form finer buckets.
PARTNERS = 8
#: Most sets, and shingles in them, of a part that is compared as a whole with another.
PART_SETS, PART_SHINGLES = 1_000, 1_000_000
#: Shingles whose shared occurrences are counted by one matrix product.
WIDTH = 4096


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least `percent` of their union.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the
    smallest id reachable through links, itself included) and `kept`, true for
    the document with that id. Texts that are null, empty or only white space
    have no shingles and no links; a row without an id is kept and has no links;
    rows repeating an id and a text share their fate.

    One-permutation hashing gives each distinct shingle set one signature, whose
    empty bins are filled by optimal densification. Bands of the signature name
    buckets, and each bucket yields a star: one member against all others. Links
    are confirmed on the full sets. A star can miss a link between two of its
    outer members. So the members of buckets that still hold several groups meet
    again in finer buckets, named by two bands and with other centres, until a
    pass finds no further link. Whatever is then still apart within a bucket is
    compared in full, each set with all those of other groups, so no link between
    sets that share a bucket is missed.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    rows = band_rows(percent / 100)
    signed = scratch.save(
        docs.mapInArrow(_signer(shingle_words, rows), f"id {id_type}, n_shingles bigint, digest binary, bands array<bigint>"),
        "signatures")
    sets = scratch.save(signed.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")), "sets")
    in_bucket = Window.partitionBy("bucket").orderBy("id")
    buckets = scratch.save(
        sets.select(F.col("first").alias("id"), "n", F.posexplode("bands").alias("band", "key"))
        .select("id", "n", F.xxhash64("band", "key").alias("bucket"))
        .select("*", F.lead("id").over(in_bucket).alias("next"),
                F.first("id").over(in_bucket).alias("hub"), F.first("n").over(in_bucket).alias("hub_n"))
        .where("id <> hub or next is not null").drop("next"), "buckets")
    shingles = scratch.save(
        docs.join(buckets.select("id").distinct(), "id", "left_semi")
        .mapInArrow(_shingler(shingle_words), f"id {id_type}, shingles array<bigint>").dropDuplicates(["id"]), "shingles")
    roots = _linked(sets, shingles, buckets, percent, scratch)
    members = signed.select("id", "n_shingles", "digest").join(sets.select("digest", "first"), "digest", "left")
    component = F.coalesce("root", "first", "id")
    return members.join(roots.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def band_rows(similarity: float) -> int:
    """Most rows per band at which a pair of this similarity still meets in a bucket, but for a chance of MISS."""
    fits = [r for r in range(1, 17) if (1 - similarity ** r) ** (BINS // r) < MISS]
    return max(fits, default=1)


def _linked(sets: DataFrame, shingles: DataFrame, buckets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(id, root) of all linked sets."""
    near = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")  # else too unequal in size to be linked
    pairs = buckets.where((F.col("hub") != F.col("id")) & near).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    tested = scratch.save(_confirm(pairs, shingles, percent), "tested-0")
    roots = connected_components(tested.where("linked"), scratch, "roots-0")
    split = _split(buckets, roots).select("id").distinct()
    split = scratch.save(sets.select(F.col("first").alias("id"), "n", "bands").join(split, "id", "left_semi"), "split")
    bands = len(split.select("bands").first()[0]) if not split.isEmpty() else 0
    for turn in range(1, bands, PARTNERS):
        partners = F.array(*map(F.lit, range(turn, min(turn + PARTNERS, bands))))
        members = split.join(roots, "id", "left").select(
            "id", "n", F.coalesce("root", "id").alias("root"), "bands", F.explode(partners).alias("step"))
        keys = F.transform("bands", lambda key, k: F.xxhash64(k, "step", key, F.get("bands", (k + F.col("step")) % bands)))
        members = members.select("id", "n", "root", F.explode(keys).alias("bucket"))
        hub = Window.partitionBy("bucket").orderBy(F.xxhash64("id", "bucket"), "id")
        pairs = members.select("id", "n", "root", *[F.first(c).over(hub).alias(f"hub{s}") for c, s in (("id", ""), ("n", "_n"), ("root", "_root"))])
        pairs = pairs.where((F.col("root") != F.col("hub_root")) & near).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        new = scratch.save(_confirm(pairs.distinct().join(tested, ["a", "b"], "left_anti"), shingles, percent), f"tested-{turn}")
        if new.where("linked").isEmpty():
            break
        tested = tested.union(new)
        roots = connected_components(roots.toDF("a", "b").union(new.where("linked").select("a", "b")), scratch, f"roots-{turn}")
    rest = scratch.save(_split(buckets, roots), "rest")
    if rest.isEmpty():
        return roots
    links = scratch.save(_between_groups(rest, shingles, percent, scratch), "between-groups")
    return connected_components(roots.toDF("a", "b").union(links), scratch, "roots-last")


def _split(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, n, root, low) of the members of buckets that hold several groups, `low` being the bucket's smallest root."""
    whole = Window.partitionBy("bucket")
    grouped = buckets.select("bucket", "id", "n").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    return (grouped.select("id", "n", "root", F.min("root").over(whole).alias("low"), F.max("root").over(whole).alias("high"))
            .where("low < high").drop("high").distinct())


def _between_groups(split: DataFrame, shingles: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(a, b) for all groups a and b of which members are linked, by comparing all sets whose groups are joined by buckets.

    Groups that buckets join, directly or through others, form a cluster. Of each
    link in it, one end at least lies outside its largest group. So the others are
    dealt into parts, and each part meets every part of the cluster, itself and
    those of the largest group included. Any pair of parts is a task of its own.
    """
    clusters = connected_components(split.select(F.col("low").alias("a"), F.col("root").alias("b")), scratch, "clusters")
    members = split.select("id", "n", "root").distinct()
    groups = members.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
    groups = groups.join(clusters.toDF("root", "cluster"), "root", "left").withColumn("cluster", F.coalesce("cluster", "root"))
    largest = F.max(F.struct("sets", "n", "root"))
    totals = groups.groupBy("cluster").agg(largest.alias("main"), F.sum("sets").alias("sets"), F.sum("n").alias("n"))
    parts = lambda sets, n: F.ceil(F.greatest(sets / PART_SETS, n / PART_SHINGLES)).cast("int")
    totals = totals.select("cluster", F.col("main.root").alias("main"), parts(F.col("main.sets"), F.col("main.n")).alias("main_parts"),
                           parts(F.col("sets") - F.col("main.sets"), F.col("n") - F.col("main.n")).alias("parts"))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    members = members.join(groups.select("root", "cluster").join(totals, "cluster"), "root").select(
        "id", "root", "cluster", "parts", (F.col("parts") + F.col("main_parts")).alias("all_parts"),
        F.when(F.col("root") == F.col("main"), F.col("parts") + dealt("main_parts")).otherwise(dealt("parts")).alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("all_parts") - 1)).alias("other")
    tasks = members.join(shingles, "id").select("root", "cluster", "parts", "part", "shingles", other).where(F.least("part", "other") < F.col("parts"))
    tasks = tasks.select("root", "cluster", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "shingles")
    id_type = split.schema["id"].dataType.simpleString()
    return tasks.groupBy("cluster", "low", "high").applyInArrow(_comparer(percent), f"a {id_type}, b {id_type}").distinct()


def _confirm(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    both = pairs.join(shingles.toDF("b", "b_set"), "b").join(shingles.toDF("a", "a_set"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    linked = 100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)
    return both.select("a", "b", linked.alias("linked"))


def _comparer(percent: int):
    def compare(task: pa.Table) -> pa.Table:
        """The groups of all linked sets, one from each of the task's two parts."""
        part = task.column("part").to_numpy()
        left, right = (np.flatnonzero(part == task.column(c)[0].as_py()) for c in ("low", "high"))
        lists = task.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        common = _common(lists.flatten().to_numpy(), sizes, left, right)
        roots = task.column("root").combine_chunks().dictionary_encode()
        root = roots.indices.to_numpy()
        linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        a, b = np.nonzero(linked & (root[left][:, None] != root[right]))
        a, b = np.unique([root[left[a]], root[right[b]]], axis=1)
        return pa.table({"a": roots.dictionary.take(pa.array(a)), "b": roots.dictionary.take(pa.array(b))})
    return compare


def _common(shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of `left` shares with each of `right`; `shingles` holds all sets one after another."""
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    repeated = count > 1
    row, code = np.repeat(np.arange(len(sizes)), sizes)[repeated[code]], (np.cumsum(repeated) - 1)[code[repeated[code]]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, int(repeated.sum()), WIDTH):
        here = slice(*np.searchsorted(code, [at, at + WIDTH]))
        held = np.zeros((len(sizes), WIDTH), np.float32)
        held[row[here], code[here] - at] = 1
        common += (held[left] @ held[right].T).astype(np.int64)
    return common


def _signer(size: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets = list(shingle_sets(batch.column("text"), size))
                counts = np.array([len(s) for s in sets], np.int64)
                keys = _bands(sets, rows)
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.ravel().view(np.int64))
                digests = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts), digests, bands],
                                                 ["id", "n_shingles", "digest", "bands"])
    return sign


def _shingler(size: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets = list(shingle_sets(batch.column("text"), size))
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, values)], ["id", "shingles"])
    return shingle


def _bands(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """One key per set and band."""
    signature = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for k, hashes in enumerate(sets):  # sorted, so the first of each bin is its minimum
        bins = (hashes >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        signature[k, bins[first]] = hashes[first]
        filled[k, bins[first]] = True
    _densify(signature, filled)
    bands = BINS // rows
    keys = np.zeros((len(sets), bands), np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(31) + signature[:, k * bands:(k + 1) * bands])
    return keys


def _densify(signature: np.ndarray, filled: np.ndarray) -> None:
    """Give each empty bin the value of the first filled one in its own random order of bins."""
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    turn = 0
    while len(row):
        turn += 1
        source = (mix(column.astype(np.uint64) + np.uint64(turn * BINS)) >> np.uint64(56)).astype(np.int64)
        found = filled[row, source]
        signature[row[found], column[found]] = signature[row[found], source[found]]
        row, column = row[~found], column[~found]
