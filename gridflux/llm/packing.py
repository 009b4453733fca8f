"""Pack tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch
from gridflux.llm.words import pieces as text_pieces

#: Pieces of one length are numbered in so many separate groups, so that a very common length is no single task's work.
SPREAD = 128
#: How the vocabulary's byte-level pre-tokeniser cuts a text before byte pairs are merged.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack_documents(docs: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document, cut only where it is longer than a sequence, into as few sequences as best fit finds.

    A document is its text's token ids and then `end_id`; a null text is empty
    and so a single id. One longer than `capacity` becomes full pieces after a
    first piece with what is left over. Returns one row per piece: the id,
    `piece`, `start`, `length`, `ids_crc32` (of its ids as little-endian unsigned
    32-bit integers), `sequence_id` and `offset`. Sequences have no gaps. Rows
    repeating an id, or without one, are packed as documents of their own.

    Best-fit decreasing looks at lengths only, so the driver plans it over the
    count of pieces of each length, at most `capacity` numbers whatever the size
    of the corpus. Every piece then finds its place from its number among the
    pieces of its length. `tokenizer_file` must be readable on all executors.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    cut = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _cutter(tokenizer_file, capacity, end_id), schema)
    cut = scratch.save(cut.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(SPREAD)).cast("int")), "pieces")
    counts = np.zeros((capacity + 1, SPREAD), np.int64)
    for length, part, n in cut.groupBy("length", "part").count().collect():  # at most capacity * SPREAD rows
        counts[length, part] = n
    plan = BestFit(capacity).pack(counts.sum(axis=1))
    before = np.cumsum(counts, axis=1) - counts
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "start", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(within).cast("bigint") - 1)
    placed = numbered.mapInArrow(_placer(plan, before), f"{schema}, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("id", id_column)


class BestFit:
    """Best-fit decreasing over counts of lengths.

    Open sequences with equal room are interchangeable. A segment tree over the
    possible rooms knows which of them have open sequences and finds the tightest
    that a piece fits in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)

    def _add(self, room: int, first: int, count: int) -> None:
        """Open `count` sequences numbered from `first` on, each with this room."""
        if count and room:
            self.runs[room].append((first, count))
            self._change(room, count)

    def _change(self, room: int, count: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += count
            node //= 2

    def _tightest(self, length: int) -> int:
        """The smallest room of at least `length` that an open sequence has, or 0."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return 0

    def pack(self, counts: np.ndarray) -> np.ndarray:
        """Rows of (length, number of the first piece, pieces per sequence, first sequence, offset), sorted.

        A row holds from its first piece on until the next row of that length.
        """
        plan, sequences = [], 0
        for length in range(self.capacity, 0, -1):
            done, total = 0, int(counts[length])
            while done < total:
                room = self._tightest(length)
                if room:
                    first, count = self.runs[room].popleft()
                    self._change(room, -count)
                else:
                    room, first = self.capacity, sequences
                    count = -(-(total - done) // (room // length))
                    sequences += count
                each = room // length  # the tightest sequence stays the tightest until the length no longer fits
                full, part = divmod(min(total - done, count * each), each)
                plan.append((length, done, each, first, self.capacity - room))
                done += full * each + part
                self._add(room - each * length, first, full)
                if part:
                    self._add(room - part * length, first + full, 1)
                self._add(room, first + full + bool(part), count - full - bool(part))
        return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _placer(plan: np.ndarray, before: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "part", "number"))
            number = number + before[length, part]
            row = plan[np.searchsorted(keys, length << 48 | number, "right") - 1]
            sequence, turn = np.divmod(number - row[:, 1], np.maximum(row[:, 2], 1))
            kept = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + turn * length)],
                                             ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place


def _cutter(tokenizer_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_file)
        for whole in batches:
            for batch in text_pieces(whole, "text"):
                rows = []
                for k, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((k, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                k, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(k)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"])
    return cut


def token_encoder(tokenizer_file: str):
    """A function from a text to its token ids under a byte-level vocabulary in the `tokenizers` format.

    The strings of special tokens count as ordinary text. `tiktoken` merges the
    same byte pairs several times as fast; a text that it gives up on (one run of
    very many like characters) goes through `tokenizers`.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"] for t in saved["added_tokens"]}
    letters = {c: b for b, c in _byte_letters().items()}
    ranks = {bytes(letters[c] for c in token): k for token, k in saved["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(tokenizer_file)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        try:
            return fast.encode_ordinary(text)
        except BaseException as error:  # a Rust panic is no Exception
            if type(error).__name__ != "PanicException" and not isinstance(error, ValueError):
                raise
            return slow.encode(text, add_special_tokens=False).ids
    return encode


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
