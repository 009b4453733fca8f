"""Web archives: WARC records from pages, and audits of their replicas by hash trees."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

#: Bytes of an archive that one lowest node covers, and how many nodes meet in the next one.
RANGE_BYTES, FAN_OUT = 64 * 1024, 16


def warc_records(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 pages_per_archive: int = 1000) -> DataFrame:
    """One WARC/1.1 resource record for every page, with its place in an archive file.

    Returns `archive`, `offset`, `record_id` (the page's id) and `record` (bytes).
    An archive holds about `pages_per_archive` records, ordered by id and URL and
    without gaps. A null URL or page counts as empty, and repeated rows become
    repeated records.
    """
    rows = pages.select(F.col(id_column).alias("record_id"), F.coalesce(url_column, F.lit("")).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    archives = -(-rows.count() // pages_per_archive) or 1
    digest = F.sha2("html", 256)
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""),
                    F.lit("\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", F.col("record_id").cast("string"), "url", "html"), 256),
                    F.lit(">\r\nWARC-Payload-Digest: sha256:"), digest, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    rows = rows.select("record_id", "url", digest.alias("digest"), F.concat(head, "html", F.lit("\r\n\r\n")).cast("binary").alias("record"))
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("record_id", "url"), F.lit(archives)))
    before = Window.partitionBy("archive").orderBy("record_id", "url", "digest").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("bigint")
    return rows.select(F.format_string("crawl-%06d.warc", "archive").alias("archive"), offset.alias("offset"), "record_id", "record")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica of some archives departs from the original.

    Both have `archive`, `offset`, `record_id` and `record`. Returns one row per
    archive, offset and record that is `changed`, `missing` from the replica or
    `extra` in it, with both digests. A null record has the digest of no bytes.
    Records at one place are compared as a set. A record that only moved within its
    archive, because one before it was lost or grew, is sound. Rows without an
    archive or offset belong to no tree and are left out.

    Each record is hashed once. A tree over each archive hashes the digests in
    ranges of RANGE_BYTES and then FAN_OUT ranges at a time, up to one root. Roots
    are compared first, and only below differing nodes are the next ones.
    """
    scratch = Scratch(original.sparkSession, "fixity")
    leaves = [scratch.save(_leaves(df), name) for df, name in ((original, "original"), (replica, "replica"))]
    longest = max(df.agg(F.max("offset")).first()[0] or 0 for df in leaves)
    levels = [[_node(df, "offset", RANGE_BYTES, "digest") for df in leaves]]
    width = RANGE_BYTES
    while width <= longest:
        width *= FAN_OUT
        levels.append([_node(df, "node", FAN_OUT, "hash") for df in levels[-1]])
    levels = [[scratch.save(df, f"level-{k}-{side}") for side, df in enumerate(pair)] for k, pair in enumerate(levels)]
    suspect = None
    for k, pair in reversed(list(enumerate(levels))):
        if suspect is not None:
            pair = [df.join(suspect, (df["archive"] == suspect["in_archive"]) & (F.floor(df["node"] / FAN_OUT) == suspect["in_node"]), "left_semi") for df in pair]
        a, b = (df.toDF("archive", "node", f"hash_{side}") for side, df in enumerate(pair))
        differs = a.join(b, ["archive", "node"], "full").where(~F.equal_null("hash_0", "hash_1"))
        suspect = scratch.save(differs.select(F.col("archive").alias("in_archive"), F.col("node").alias("in_node")), f"suspect-{k}")
    a, b = (df.join(suspect, (df["archive"] == suspect["in_archive"]) & (F.floor(df["offset"] / RANGE_BYTES) == suspect["in_node"]), "left_semi")
            for df in leaves)
    a, b = (scratch.save(_without_twins(*pair, "digest"), name) for pair, name in (((a, b), "only-original"), ((b, a), "only-replica")))
    a, b = (_numbered(df).withColumnRenamed("digest", name) for df, name in ((a, "expected"), (b, "found")))
    state = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    pick = lambda c: F.coalesce(a[c], b[c]).alias(c)
    return a.join(b, _same(a, b), "full").select(
        pick("archive"), pick("offset"), pick("record_id"), state.alias("state"), "expected", "found")


def _numbered(records: DataFrame, *alike: str) -> DataFrame:
    """Records numbered among those of the same archive and id, and whatever else is to be alike."""
    return records.withColumn("nth", F.row_number().over(Window.partitionBy("archive", "record_id", *alike).orderBy("offset")))


def _same(a: DataFrame, b: DataFrame, *alike: str) -> Column:
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in ("archive", "record_id", "nth", *alike)])


def _without_twins(a: DataFrame, b: DataFrame, *alike: str) -> DataFrame:
    """The records of `a` that `b` holds nowhere in the same archive."""
    a, b = _numbered(a, *alike), _numbered(b, *alike)
    return a.join(b, _same(a, b, *alike), "left_anti").drop("nth")


def _leaves(records: DataFrame) -> DataFrame:
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    return records.where("archive is not null and offset is not null").groupBy("archive", "offset", "record_id").agg(
        F.array_join(F.array_sort(F.collect_set(digest)), ",").alias("digest"))


def _node(below: DataFrame, place: str, width: int, digest: str) -> DataFrame:
    """Hash what lies in each range of `width`, in order."""
    entry = F.concat_ws(":", F.lpad(F.col(place).cast("string"), 20, "0"), *(["record_id"] if place == "offset" else []), digest)
    return below.groupBy("archive", F.floor(F.col(place) / width).alias("node")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(entry)), "\n"), 256).alias("hash"))
