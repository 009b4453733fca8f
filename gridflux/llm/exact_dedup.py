"""Exact duplicates, with very frequent texts settled before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

#: Digests that a frequency summary holds. No text outside it has more than a share of 1 / FREQUENT of a task's rows.
FREQUENT = 1000


def exact_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Say for every document which of the rows with its very text stays: the one with the largest id.

    Returns one row per input row: the id, `keep_id`, `group_size`, `kept` and
    `text_sha256`. Null counts as empty text. A row without an id stays only where
    none of its group has one. Rows repeating an id and a text share their fate.

    A Misra-Gries pass over each task's digests names the frequent ones. Their
    exact counts and largest ids, at most FREQUENT rows, are broadcast and settle
    their copies without a shuffle; the other digests are grouped as usual.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_column), F.lit(""))
    digests = scratch.save(docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    summaries = digests.select("digest").mapInArrow(_misra_gries, "digest binary, weight bigint")
    often = summaries.groupBy("digest").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "digest").limit(FREQUENT)
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = scratch.save(digests.join(F.broadcast(often.select("digest")), "digest").groupBy("digest").agg(*group), "winners")
    settled = digests.join(F.broadcast(winners), "digest", "left")
    rest = settled.where("group_size is null").select("digest", "id")
    rest = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return settled.where("group_size is not null").unionByName(rest).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.equal_null("id", "keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _misra_gries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of a task's most frequent digests, each at most rows / FREQUENT too low."""
    held: Counter = Counter()
    for batch in batches:
        held.update(Counter(batch.column(0).to_pylist()))
        if len(held) > FREQUENT:
            spare = held.most_common(FREQUENT + 1)[-1][1]
            held = Counter({k: n - spare for k, n in held.items() if n > spare})
    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["digest", "weight"])
