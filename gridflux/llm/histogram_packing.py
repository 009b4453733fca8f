"""Pack tokenised documents by shortest-pack-first placement over the histogram of lengths."""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.packing import token_encoder
from gridflux.llm.store import Scratch
from gridflux.llm.words import pieces as text_pieces

#: Pieces of one length are ranked in so many separate parts, so that a very common length is no single task's work.
PARTS = 64


def pack_by_histogram(docs: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text",
                      capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens, with little room left over.

    A document is its text's token ids and then `end_id`; a null text is empty
    and so a single id. It is cut only where it is longer than a sequence, into
    full pieces and a shorter last one. Returns one row per piece: the id,
    `start`, `length`, `ids_crc32` (of its ids as little-endian unsigned 32-bit
    integers), `doc_tokens`, `sequence_id` and `offset`. Rows repeating an id,
    or without one, are packed as documents of their own.

    Only the histogram of lengths, at most `capacity` numbers, reaches the
    driver. It is packed there as if all pieces of one length were one; each
    piece then joins the pattern that holds its rank among those of its length.
    """
    scratch = Scratch(docs.sparkSession, "histogram-packing")
    id_type = docs.schema[id_column].dataType.simpleString()
    cut = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _cutter(tokenizer_file, capacity, end_id), f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")
    part = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(PARTS))
    cut = scratch.save(cut.withColumn("part", part), "pieces")

    counts = scratch.save(cut.groupBy("length", "part").count(), "counts")  # at most capacity * PARTS rows
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")
    ranked = cut.withColumn("nth", F.row_number().over(within) - 1).join(F.broadcast(before), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth"))

    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        shortest_pack_first(histogram, capacity), "size bigint, first_rank bigint, sequences bigint, first_sequence bigint, offset bigint")
    held = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("first_rank") + F.col("sequences"))
    return ranked.join(F.broadcast(places), held).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows of (length, first rank, sequences, first sequence, offset).

    A packing pattern is a run of sequences that hold the same lengths. The
    longest pieces go first, each to the pattern with the least in it; what does
    not fit there fits nowhere and opens new sequences. A piece of the row's
    length whose rank is k after the first stands in the k-th of its sequences.
    """
    patterns: dict[int, list[tuple[int, int]]] = defaultdict(list)  # tokens held -> (first sequence, sequences)
    shortest: list[int] = []
    rows, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            while shortest and not patterns[shortest[0]]:
                heapq.heappop(shortest)
            held = shortest[0] if shortest and shortest[0] + length <= capacity else 0
            if held:
                first, count = patterns[held].pop()
            else:  # as many as this length fills
                first, count = opened, max(1, (total - rank) // (capacity // length))
            used = min(count, total - rank)
            if not held:
                opened += used
            elif used < count:
                patterns[held].append((first + used, count - used))
            rows.append((length, rank, used, first, held))
            rank += used
            if held + length < capacity:
                if not patterns[held + length]:
                    heapq.heappush(shortest, held + length)
                patterns[held + length].append((first, used))
    return rows


def _cutter(tokenizer_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_file)
        for whole in batches:
            for batch in text_pieces(whole, "text"):
                rows = []
                for k, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                k, *columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(k)), *map(pa.array, columns)],
                                                 ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut
