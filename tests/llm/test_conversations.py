"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from gridflux.llm import conversations
from gridflux.llm.conversations import repair_conversations, report_repairs

WHITE = " \t\n\x0b\f\r"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_search(rows):
    """The report that is to come out, from every way to edit the rows."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @functools.cache
    def best(k, last, inserted):
        """(cost, initials, lines) of the best way on from row k, when `last` spoke last."""
        ways = [(0, "", ())] if k == len(rows) and last in ("", "a") else []

        def add(cost, initial, line, *now):
            rest = best(*now)
            if rest:
                ways.append((cost + rest[0], initial + rest[1], line + rest[2]))

        speaker = FOLLOWS[last]
        if inserted < 2:
            add(2, "I", (f"{NAMES[speaker]}:",), k, speaker, inserted + 1)
        if k < len(rows):
            _, role, text = rows[k]
            add(3, "D", (), k + 1, last, 0)
            if faults[k] in ("", "truncated"):
                extra = faults[k] == "truncated"
                add(2 + extra, "R", (f"{NAMES[speaker]}:{text}",), k + 1, speaker, 0)
                if role[:1] == speaker or (role[:1] == "s" and last == ""):
                    add(extra, "K", (f"{role}:{text}",), k + 1, role[:1], 0)
        return min(ways, default=None)

    turns = [t for (known, t), _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, lines = best(0, "", 0)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, size):
    """Invented turns; some numbers are missing or repeated, and some texts come again."""
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]
    texts = ["Is load high?", "It is.", "No. ", "It rose", "", " \t", None, "Überlast!\n", "a.b", "\x0b"]
    return [(rng.choice([None, *range(size)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Answer {rng.random()}.")
            for _ in range(rng.randrange(1, size))]


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_are_those_of_a_full_search(spark, partitions):
    rng = random.Random(partitions)
    made = {k: made_up(rng, rng.choice([3, 6, 12])) for k in [None, *range(150)]}
    made[1000] = [(k, ["user", "assistant"][k % 2 if k % 9 else k % 4 // 2], f"Turn {k}" + "." * (k % 5 > 0)) for k in range(90)]
    table = spark.createDataFrame([(k, *row, "x", 1) for k, rows in made.items() for row in rows],
                                  "conv_id bigint, turn bigint, role string, text string, `key` string, block int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)  # else conversations run across blocks
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.conv_id: tuple(r)[1:] for r in report_repairs(table).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert found == {k: by_search(tuple(rows)) for k, rows in made.items()}


def test_a_conversation_in_many_blocks_is_repaired_as_one():
    """The same messages as one block and cut into blocks of two."""
    import pyarrow as pa

    def edits(size, rows):
        tables = [pa.table({"key": [1] * len(part), "place": [k for k, _, _ in part], "block": [part[0][0] // size] * len(part),
                            "initial": [i for _, i, _ in part], "fault": [f for _, _, f in part]})
                  for part in (rows[k:k + size] for k in range(0, len(rows), size))]
        crossings = conversations._cross(pa.concat_tables(conversations._edge_costs(t) for t in tables))
        done = [conversations._edit_block(t, crossings.slice(k, 1)) for k, t in enumerate(tables)]
        return [(e["edit"], e["new_role"], e["place"]) for t in done for e in t.sort_by("step").to_pylist()]

    rng = random.Random(7)
    for _ in range(200):
        rows = [(k, rng.choice([0, 1, 1, 2, 2, 3]), rng.choice([0, 0, 0, 1, 2, 3])) for k in range(rng.randrange(1, 14))]
        assert edits(2, rows) == edits(3, rows) == edits(100, rows)


def test_edits_carry_the_repaired_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "user", ""), (1, 3, "user", "Load?")],
                                  "conv_id bigint, turn bigint, role string, text string")
    found = repair_conversations(turns).orderBy("block", "step").select("edit", "role", "text", "fault", "unruly").collect()
    assert [tuple(r) for r in found] == [
        ("K", "system", "Be brief.", 0, False), ("I", "user", "", 0, False), ("K", "assistant", "Hello.", 0, True),
        ("D", None, None, 1, False), ("K", "user", "Load?", 0, True), ("I", "assistant", "", 0, False)]
    assert report_repairs(turns.limit(0)).count() == 0
