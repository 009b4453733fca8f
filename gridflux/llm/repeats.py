"""Removal of long byte strings that earlier documents hold too."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.anchors import GRAM, anchors
from gridflux.llm.store import Scratch
from gridflux.llm.words import pieces, text_bytes

#: Text of whole documents that is worked on at a time.
CHUNK_BYTES = 4_000_000
#: Anchors whose surroundings are looked up at a time.
ANCHORS = 20_000
LAST = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of `window` bytes which a document with a smaller id holds too.

    Strings are judged on the input, overlaps count, and none crosses documents.
    Returns one row per input row: the id (an integer), `n_bytes`, `n_removed`,
    `n_spans` (unbroken removed runs) and `kept`, the remaining bytes. A null text
    is empty. Rows without an id come after all others, and rows that share an id
    keep what they share.

    Repeated strings are groups of equal suffixes, sorted only as deep as the
    window. Sorting the suffixes at all bytes would move fifty times the corpus,
    so the first digit is the hash of an anchor that the window's own bytes
    choose: it deals suffixes to tasks, and those whose anchor stands in one
    document only are done. The others are sorted by eight bytes at a time, most
    significant first, and each pass goes on with groups of several suffixes.
    Chunks of text stay where they are; they exchange hashes, and then one copy of
    each different surrounding of an anchor, so a very common passage costs each
    task one row per chunk.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (2 * CHUNK_BYTES))
    chunks = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _chunk, "chunk bigint, ids array<bigint>, ends array<bigint>, data binary")
    # Buckets let each later join meet the text where it lies, without a shuffle of it.
    name = f"repeats_{uuid.uuid4().hex}"
    chunks.write.bucketBy(groups, "chunk").option("path", f"{scratch.folder}/chunks").saveAsTable(name)
    chunks = spark.table(name)

    reply = "chunk bigint, group int, reply binary"
    names = chunks.mapInArrow(_ask_names(groups, window), "group int, chunk bigint, asked binary")
    known = scratch.save(names.groupBy("group").applyInArrow(_answer_names, reply), "names")
    asked = scratch.save(_with_replies(chunks, known).mapInArrow(
        _ask_surroundings(groups, window), "group int, chunk bigint, asked binary, ids binary"), "surroundings")
    shared = asked.where("group >= 0").groupBy("group").applyInArrow(_answer_surroundings(window), reply)
    places = asked.where("group < 0").select("chunk", F.col("asked").alias("places"))
    cut = _with_replies(chunks.join(places, "chunk"), shared).mapInArrow(
        _cut(window), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.withColumnRenamed("id", id_column)


def _with_replies(chunks: DataFrame, replies: DataFrame) -> DataFrame:
    """Each chunk with its replies in the order of their groups."""
    return chunks.join(replies.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("group", "reply"))).alias("replies")), "chunk", "left")


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in pieces(whole, "text", CHUNK_BYTES):
            data, starts = text_bytes(batch.column("text"))
            row = {"chunk": number, "ids": batch.column("id").fill_null(LAST).to_pylist(), "ends": starts[1:].tolist(), "data": data.tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())]))
            number += 1


class _Chunk:
    """One chunk's text, and its anchors grouped by where their hash is dealt to."""

    def __init__(self, row: dict, groups: int, window: int):
        self.number = row["chunk"]
        self.data = np.frombuffer(row["data"], np.uint8)
        self.ids = np.array(row["ids"], np.int64)
        self.starts = np.array([0, *row["ends"]], np.int64)
        self.at, hashes = anchors(self.data, self.starts, window)
        self.text = np.searchsorted(self.starts, self.at, "right") - 1
        self.group = (hashes >> np.uint64(40)) % np.uint64(groups)
        names = self.group << np.uint64(40) | hashes & np.uint64((1 << 40) - 1)
        self.names, self.name = np.unique(names, return_inverse=True)
        self.edges = np.searchsorted(self.names, np.arange(groups + 1, dtype=np.uint64) << np.uint64(40))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield {name: row.column(name)[0].as_py() for name in row.schema.names}


def _ask_names(groups: int, window: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = _Chunk(row, groups, window)
            short = np.ascontiguousarray(chunk.names.view(np.uint8).reshape(-1, 8)[:, :5])
            used = np.flatnonzero(np.diff(chunk.edges))
            yield _messages(used, chunk.number, [short[chunk.edges[g]:chunk.edges[g + 1]].tobytes() for g in used])
    return ask


def _messages(groups: np.ndarray, chunk: int, asked: list[bytes], ids: list[bytes] | None = None) -> pa.RecordBatch:
    columns = {"group": pa.array(groups.astype(np.int32)), "chunk": pa.array(np.full(len(groups), chunk, np.int64)), "asked": pa.array(asked, pa.binary())}
    return pa.RecordBatch.from_pydict(columns if ids is None else columns | {"ids": pa.array(ids, pa.binary())})


def _answer_names(table: pa.Table) -> pa.Table:
    """One bit for each anchor name asked about: whether several chunks have it."""
    asked = [np.frombuffer(b, np.uint8).reshape(-1, 5) for b in table.column("asked").to_pylist()]
    wide = np.zeros((sum(map(len, asked)), 8), np.uint8)
    wide[:, :5] = np.concatenate(asked)
    _, name, count = np.unique(wide.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    several = np.split(count[name] > 1, np.cumsum([len(a) for a in asked])[:-1])
    return _replies(table, [np.packbits(s).tobytes() for s in several])


def _replies(table: pa.Table, replies: list[bytes]) -> pa.Table:
    return pa.table({"chunk": table.column("chunk"), "group": table.column("group"), "reply": pa.array(replies, pa.binary())})


def _ask_surroundings(groups: int, window: int):
    """Per group the different surroundings of shared anchors, each with the smallest id that has it here.

    A last row, of group -1, keeps the places of all shared anchors and which surrounding each has.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = _Chunk(row, groups, window)
            shared = np.zeros(len(chunk.names), bool)
            for r in row["replies"] or []:
                a, b = chunk.edges[r["group"]:r["group"] + 2]
                shared[a:b] = np.unpackbits(np.frombuffer(r["reply"], np.uint8), count=b - a)
            first, last = np.full(len(shared), len(chunk.ids)), np.full(len(shared), -1)
            np.minimum.at(first, chunk.name, chunk.text)
            np.maximum.at(last, chunk.name, chunk.text)
            kept = np.flatnonzero((shared | (first < last))[chunk.name])
            at, text, group = chunk.at[kept], chunk.text[kept], chunk.group[kept].astype(np.int64)
            around = surroundings(chunk.data, at, chunk.starts[text], chunk.starts[text + 1], window)
            order, new = _equal_rows(around, chunk.ids[text], group)
            entry = np.empty(len(order), np.int64)
            entry[order] = np.cumsum(new) - 1
            heads = order[new]
            ids, bounds = chunk.ids[text[heads]], np.searchsorted(group[heads], np.arange(groups + 1))
            used = np.flatnonzero(np.diff(bounds))
            pack = lambda x: [zlib.compress(np.ascontiguousarray(x[bounds[g]:bounds[g + 1]]).tobytes(), 1) for g in used]
            yield _messages(used, chunk.number, pack(around[heads]), pack(ids))
            places = np.stack([at, entry, (chunk.ids[text] > ids[entry]) if len(at) else at]).astype(np.int32)
            yield _messages(np.array([-1]), chunk.number, [zlib.compress(places.tobytes(), 1)], [b""])
    return ask


def surroundings(data: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """The bytes of every window that could hold each anchor, then how many of them its text has before and from the anchor on."""
    before = window - GRAM
    out = np.zeros((len(at), before + window + 2), np.uint8)
    for k in range(0, len(at), ANCHORS):  # the places take eight times the room of their bytes
        some = slice(k, k + ANCHORS)
        place = at[some, None] + np.arange(-before, window)
        inside = (place >= begin[some, None]) & (place < end[some, None])
        out[some, :-2] = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
    out[:, -2], out[:, -1] = np.minimum(at - begin, before), np.minimum(end - at, window)
    return out


def _answer_surroundings(window: int):
    def answer(table: pa.Table) -> pa.Table:
        """For each surrounding the least and the greatest distance from a window's start to the anchor, of windows that a smaller id has."""
        unpack = lambda column, kind: [np.frombuffer(zlib.decompress(b), kind) for b in table.column(column).to_pylist()]
        ids = unpack("ids", np.int64)
        sizes, ids = [len(i) for i in ids], np.concatenate(ids)
        around = np.concatenate(unpack("asked", np.uint8)).reshape(len(ids), -1)
        order, new = _equal_rows(around, ids)
        heads, of = order[new], np.empty(len(order), np.int64)
        of[order] = np.cumsum(new) - 1
        own = np.full((len(heads), 2), 255, np.uint8)  # of each surrounding where its smallest id has it
        before, rows, first = window - GRAM, around[heads], ids[heads]
        for distance in range(before + 1):
            valid = np.flatnonzero((rows[:, -2] >= distance) & (rows[:, -1] >= window - distance))
            least = smallest_holder(rows[valid, before - distance:before - distance + window], first[valid])
            hit = valid[least < first[valid]]
            own[hit, 0] = np.minimum(own[hit, 0], distance)
            own[hit, 1] = distance
        whole = np.stack([window - around[:, -1], around[:, -2]], axis=1)
        reply = np.where((ids > first[of])[:, None], whole, own[of])
        return _replies(table, [r.tobytes() for r in np.split(reply, np.cumsum(sizes)[:-1])])
    return answer


def _digits(rows: np.ndarray) -> np.ndarray:
    """Eight bytes at a time as numbers in the order of the bytes."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, :rows.shape[1]] = rows
    return wide.view(np.uint64).byteswap(inplace=True)


def _equal_rows(rows: np.ndarray, ids: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal rows side by side, smallest id first, and where in it each different row begins."""
    digits = _digits(rows).T
    order = np.lexsort((ids, *digits[::-1], *before))
    new = np.arange(len(order)) == 0
    for digit in digits:
        digit = digit[order]
        new[1:] |= digit[1:] != digit[:-1]
    return order, new


def smallest_holder(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest id among the equal ones, by radix passes from the most significant digit on."""
    least, digits = ids.copy(), _digits(windows)
    alive, group = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for k in range(digits.shape[1]):
        order = np.lexsort((digits[alive, k], group))
        alive, group, digit = alive[order], group[order], digits[alive[order], k]
        new = np.ones(len(alive) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        several = ~(new[:-1] & new[1:])
        alive, group = alive[several], np.cumsum(new[:-1])[several]
    if len(alive):
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        least[alive] = np.repeat(np.minimum.reduceat(ids[alive], heads), np.diff(np.append(heads, len(alive))))
    return least


def covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in one of the ranges from `begin` to before `end`."""
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    apart = begin[1:] > reach[:-1]
    change = np.zeros(size + 1, np.int8)
    change[begin[np.append(True, apart)] if len(begin) else begin] = 1
    change[reach[np.append(apart, True)] if len(begin) else begin] = -1
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, ids = np.frombuffer(row["data"], np.uint8), np.array(row["ids"], np.int64)
            starts = np.array([0, *row["ends"]], np.int64)
            at, entry, later = np.frombuffer(zlib.decompress(row["places"]), np.int32).reshape(3, -1).astype(np.int64)
            reply = np.frombuffer(b"".join(r["reply"] for r in row["replies"] or []), np.uint8).reshape(-1, 2).astype(np.int64)[entry]
            text = np.searchsorted(starts, at, "right") - 1
            begin = np.where(later, np.maximum(at - (window - GRAM), starts[text]), at - reply[:, 1])
            end = np.where(later, np.minimum(at + window, starts[text + 1]), at - reply[:, 0] + window)
            hit = (later > 0) | (reply[:, 0] != 255)
            gone = covered(begin[hit], end[hit], len(data))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = starts[:-1][starts[:-1] < len(data)]
            opens[edges] = gone[edges]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int32)], dtype=np.int32)[starts]).astype(np.int64)
            kept = np.split(data[~gone], np.cumsum(count(~gone))[:-1])
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, mask=ids == LAST), "n_bytes": np.diff(starts), "n_removed": count(gone), "n_spans": count(opens),
                "kept": pa.array([k.tobytes() for k in kept], pa.binary())})
    return cut
