"""Repair the order of roles in conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

#: Rows are edited in blocks of so many; a conversation longer than that runs through several.
BLOCK_BITS = 16

WHITE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# What has been said so far: nothing, the system's message, a user's message without an answer, answers to all.
STATES = 4
NOTHING = 0
#: The state after the next message, which is the assistant's after a user's and else a user's.
NEXT = np.array([2, 2, 3, 2])
#: The state after keeping a message of the system, a user, the assistant or anyone else; -1 where it may not stand.
KEEP = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
#: What it costs to end a conversation in each state, by adding the messages that are missing.
ENDING = np.array([0, 4, 2, 0])
#: Edits in the order of their initials, and what each costs.
EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
FAR = 1 << 40


def repair_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The edits that give every conversation the roles `(system? (user assistant)+)?` at the least cost.

    Keeping a message is free, changing its role to user or assistant costs 2,
    deleting it 3 and inserting an empty one 2. Blank messages, and those whose
    role and text stand earlier in the conversation, must go; a message whose text
    does not end in `.`, `!` or `?` costs 1 more if it stays. Of equally cheap ways
    the one whose initials come first in the alphabet is taken. Roles count by their
    first letter.

    Returns one row per edit: the conversation, `block` and `step` (together the
    order), `edit` (D, I, K or R), and what the conversation then says there, `role`
    and `text` (null for a deletion). Rows of the input also have `fault` (1 blank,
    2 duplicate, 3 truncated, else 0) and `unruly` (this role may not follow the one
    before). Messages are taken by turn, nulls first, then role and text; a null role
    or text is one space, a null conversation one of its own.

    The least cost is found backwards from each way a block may end. Nodes on the
    cheapest edits are then ranked by the first letter of what follows, by the first
    two, four and so on; the ranks choose among ways of equal cost, and pointers
    doubled along the way read the chosen edits. Conversations at the edges of a block
    pass on only the costs and ranks between their states.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    key_type = turns.schema[conversation].dataType.simpleString()
    said = _in_order(turns, conversation, turn, role, text, scratch)
    marked = scratch.save(_faults(said), "faults").groupBy("block")
    edges = marked.applyInArrow(_edge_costs, f"key {key_type}, block bigint, segment int, last int, costs array<bigint>, ranks array<bigint>")
    crossings = edges.groupBy("key").applyInArrow(_cross, "block bigint, segment int, before int, entry int, leave int, final boolean")
    edits = marked.cogroup(crossings.groupBy("block")).applyInArrow(
        _edit_block, f"key {key_type}, block bigint, step int, place bigint, edit string, new_role string, fault int, unruly boolean")
    old = said.select("place", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    stays = F.col("edit") != "D"
    return edits.join(old, "place", "left").select(
        F.col("key").alias(conversation), "block", "step", "edit", F.when(stays, F.coalesce("new_role", "old_role")).alias("role"),
        F.when(stays, F.coalesce("old_text", F.lit(""))).alias("text"), "fault", "unruly")


def report_repairs(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Per conversation what is wrong with it and how repair_conversations mends it.

    `gaps` counts the turn numbers missing between the first and the last, `blank`,
    `duplicate` and `truncated` the messages with each fault, and `illegal` the
    roles that may not follow the one before. `cost` and `audit` are the cost and
    initials of the edits, and `repaired_sha256` is the digest of the repaired
    conversation, one `role:text` a line. It is worked out over a sorted stream,
    so a long conversation needs time and not memory.
    """
    edits = repair_conversations(turns, conversation=conversation, turn=turn, role=role, text=text)
    key_type = turns.schema[conversation].dataType.simpleString()
    lines = edits.select(F.col(conversation).alias("key"), "block", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"),
                         "fault", "unruly").repartition("key").sortWithinPartitions("key", "block", "step")
    reports = lines.mapInArrow(_report, f"key {key_type}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                                        "audit string, repaired_sha256 string")
    number = F.col(turn)
    gaps = turns.groupBy(F.col(conversation).alias("id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("bigint").alias("gaps"))
    return gaps.join(reports, F.col("id").eqNullSafe(F.col("key"))).select(
        F.col("id").alias(conversation), "gaps", *reports.columns[1:])


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str, scratch: Scratch) -> DataFrame:
    """All messages numbered through by `place`; rows that are equal in all columns are spread like any others."""
    space = F.lit(" ")
    said = turns.select(F.col(conversation).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), space).alias("role"),
                        F.coalesce(F.col(text), space).alias("text"), F.monotonically_increasing_id().alias("copy"))
    said = said.withColumns({"opening": F.substring("text", 1, 64), "digest": F.xxhash64("text")})
    order = ["key", "turn", "role", "opening", "digest", "copy"]
    placed = said.repartitionByRange(*order).sortWithinPartitions(*order)
    return scratch.save(placed.select("key", "role", "text", F.monotonically_increasing_id().alias("place")), "said")


def _faults(said: DataFrame) -> DataFrame:
    """Per message its block, the kind of its role, and its first fault."""
    initial, end = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = said.select("key", "place", "role", F.sha2("text", 256).alias("digest"), end.alias("end"),
                       F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"))
    firsts = rows.where("end <> ''").groupBy("key", "role", "digest").agg(F.min("place").alias("first"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(
        ~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return rows.join(firsts.select("first"), F.col("place") == F.col("first"), "left").select(
        "key", "place", F.shiftright("place", BLOCK_BITS).alias("block"), "initial", fault.alias("fault"))


class _Block:
    """The messages of one block, and the least costs and their ranks between all states of each conversation in it.

    A conversation of n messages has n + 1 positions here. A node is a position, the state there, and the state in
    which the conversation is to leave the block.
    """

    def __init__(self, messages: pa.Table):
        self.messages = messages.sort_by("place")
        self.initial, self.fault = (self.messages[c].to_numpy() for c in ("initial", "fault"))
        keys = self.messages["key"].combine_chunks()
        missing = pc.is_null(keys).to_numpy(zero_copy_only=False)
        other = pc.fill_null(pc.not_equal(keys[1:], keys[:-1]), False).to_numpy(zero_copy_only=False)
        self.first = np.flatnonzero(np.append(True, other | (missing[1:] != missing[:-1])))
        self.length = np.diff(np.append(self.first, len(keys)))
        self.start = self.first + np.arange(len(self.first))
        self.segment = np.repeat(np.arange(len(self.first)), self.length)
        self.cost = self._costs()
        self.letter, self.jumps, self.rank = self._ranks()

    def _edits(self, rows: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Costs of deleting, keeping and changing these messages, given the costs from the next position on."""
        fault, kept = self.fault[rows, None, None], KEEP[self.initial[rows]][:, :, None]
        stays = np.where(fault == TRUNCATED, TRUNCATED_COST, np.where(fault == 0, 0, FAR))
        keep = np.where(kept < 0, FAR, np.take_along_axis(after, np.maximum(kept, 0), 1)) + stays
        return after + DELETE_COST, keep, after[:, NEXT] + REROLE_COST + stays

    def _costs(self) -> np.ndarray:
        cost = np.full((len(self.segment) + len(self.first), STATES, STATES), FAR)
        longest = np.argsort(-self.length)
        end, lengths = (self.start + self.length)[longest], self.length[longest]
        cost[end] = np.where(np.eye(STATES, dtype=bool), 0, FAR)
        for back in range(1, int(lengths[0]) + 1):  # one message of every conversation at a time, from its last one
            at = end[:np.searchsorted(-lengths, -back, "right")] - back
            least = np.minimum.reduce(self._edits(at - longest[:len(at)], cost[at + 1]))
            for _ in range(2):
                least = np.minimum(least, least[:, NEXT] + INSERT_COST)
            cost[at] = np.minimum(least, FAR)
        return cost

    def _ranks(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Of every node the next edit (from 1, 0 at the end), the nodes 1, 2, 4, ... edits on, and its rank by all that follows."""
        rows = np.arange(len(self.segment))
        at = rows + self.segment
        here, state = self.cost[at], np.arange(STATES)[None, :, None]
        delete, keep, change = self._edits(rows, self.cost[at + 1])
        best = [delete == here, here[:, NEXT] + INSERT_COST == here, keep == here, change == here]
        kept, following = KEEP[self.initial][:, :, None], NEXT[None, :, None]
        position = at[:, None, None]
        ways = [((position + 1) * STATES + state), position * STATES + following, (position + 1) * STATES + kept,
                (position + 1) * STATES + following]
        leave = np.arange(STATES)
        letter, jump = np.zeros(self.cost.shape, np.int64), np.arange(self.cost.size).reshape(self.cost.shape)
        reached = here < FAR
        letter[at] = np.where(reached, np.select(best, [1, 2, 3, 4]), 0)
        jump[at] = np.where(reached, np.select(best, [way * STATES + leave for way in ways]), jump[at])
        letter, jump = letter.ravel(), jump.ravel()
        rank, jumps = letter, [jump]
        while True:
            rank = np.unique(rank * len(rank) + rank[jump], return_inverse=True)[1]
            further = jump[jump]
            if np.array_equal(further, jump):
                return letter, jumps, rank
            jump = further
            jumps.append(jump)

    def node(self, segments: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> np.ndarray:
        return (self.start[segments] * STATES + entry) * STATES + leave


def _edge_costs(messages: pa.Table) -> pa.Table:
    """What a block's first and last conversation cost from each state to each, and how the ways between them rank."""
    block = _Block(messages)
    edge = np.unique([0, len(block.first) - 1])
    last = block.first[edge] + block.length[edge] - 1
    ranks = block.rank.reshape(block.cost.shape)
    return pa.table({
        "key": block.messages["key"].take(pa.array(last)), "block": block.messages["block"].take(pa.array(last)),
        "segment": pa.array(edge.astype(np.int32)), "last": pa.array(block.initial[last].astype(np.int32)),
        "costs": pa.array([block.cost[s].ravel() for s in block.start[edge]], pa.list_(pa.int64())),
        "ranks": pa.array([ranks[s].ravel() for s in block.start[edge]], pa.list_(pa.int64()))})


def _cross(parts: pa.Table) -> pa.Table:
    """The states in which a conversation enters and leaves each of its blocks."""
    parts = parts.sort_by("block")
    costs, ranks = (np.array(parts[c].to_pylist()).reshape(-1, STATES, STATES) for c in ("costs", "ranks"))
    least, leave = ENDING, []
    for cost, rank in zip(costs[::-1], ranks[::-1]):
        total = cost + least
        leave.append(np.lexsort((rank, total), axis=1)[:, 0])
        least = total.min(axis=1)
    states = [NOTHING]
    for choice in reversed(leave):
        states.append(int(choice[states[-1]]))
    n = parts.num_rows
    before = np.append(-1, parts["last"].to_numpy()[:-1])
    return pa.table({"block": parts["block"], "segment": parts["segment"], "before": pa.array(before.astype(np.int32)),
                     "entry": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32()),
                     "final": pa.array([k == n - 1 for k in range(n)])})


def _edit_block(messages: pa.Table, crossings: pa.Table) -> pa.Table:
    block = _Block(messages)
    every = np.arange(len(block.first))
    entry, before, final = np.full(len(every), NOTHING), np.full(len(every), -1), np.ones(len(every), bool)
    starts = block.node(every[:, None], NOTHING, np.arange(STATES))
    leave = np.lexsort((block.rank[starts], block.cost[block.start, NOTHING] + ENDING), axis=1)[:, 0]
    edge = crossings["segment"].to_numpy()
    entry[edge], leave[edge], before[edge] = (crossings[c].to_numpy() for c in ("entry", "leave", "before"))
    final[edge] = crossings["final"].to_numpy()

    node = first = block.node(every, entry, leave)
    steps = np.ones(len(every), np.int64)
    for k, jump in reversed(list(enumerate(block.jumps))):
        more = block.letter[jump[node]] > 0
        node, steps = np.where(more, jump[node], node), steps + (more << k)
    segment = np.repeat(every, steps)
    step = np.arange(len(segment)) - np.repeat(np.cumsum(steps) - steps, steps)
    node = first[segment]
    for k, jump in enumerate(block.jumps):
        node = np.where(step >> k & 1, jump[node], node)
    letter, state = block.letter[node], node // STATES % STATES
    row = np.where(letter == 2, -1, node // STATES**2 - segment)

    missing = np.where(final, ENDING[leave] // INSERT_COST, 0)  # messages to add at the end
    tail = np.repeat(every, missing)
    nth = np.arange(len(tail)) - np.repeat(np.cumsum(missing) - missing, missing)
    segment, step = np.append(segment, tail), np.append(step, steps[tail] + nth)
    letter, row = np.append(letter, np.full(len(tail), 2)), np.append(row, np.full(len(tail), -1))
    state = np.append(state, np.where(nth == missing[tail] - 1, 2, 1))

    previous = np.append(-1, block.initial[:-1])
    previous[block.first] = before
    follows = np.isin(previous * 4 + block.initial, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]) | (previous < 0)
    role = np.where(letter % 2 == 1, None, np.where(NEXT[state] == 2, "user", "assistant"))
    place = pa.array(row, pa.int64(), mask=row < 0)
    return pa.table({
        "key": block.messages["key"].take(pa.array(block.first[segment])), "block": block.messages["block"].take(pa.array(block.first[segment])),
        "step": pa.array(step.astype(np.int32)), "place": block.messages["place"].take(place),
        "edit": pa.array(np.array(list("-" + EDITS))[letter].tolist(), pa.string()), "new_role": pa.array(role.tolist(), pa.string()),
        "fault": pa.array(np.where(row < 0, 0, block.fault[row]).astype(np.int32)), "unruly": pa.array((row >= 0) & ~follows[row])})


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each conversation of a sorted stream; one may run through many batches."""
    names = ["key", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    prices = {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}
    current = None

    def row() -> tuple:
        key, faults, illegal, cost, audit, lines, digest = current
        return (key, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest())

    for batch in batches:
        done = []
        for key, edit, line, fault, unruly in zip(*(batch.column(c).to_pylist() for c in ("key", "edit", "line", "fault", "unruly"))):
            if current is None or current[0] != key:
                if current:
                    done.append(row())
                current = [key, [0, 0, 0, 0], 0, 0, [], 0, hashlib.sha256()]
            current[1][fault] += 1
            current[2] += unruly
            current[3] += prices[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0)
            current[4].append(edit)
            if line is not None:
                current[6].update(("\n" * (current[5] > 0) + line).encode())
                current[5] += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), _types(batch))], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), _types(batch))], names)


def _types(batch: pa.RecordBatch) -> list[pa.DataType]:
    return [batch.schema.field("key").type, *[pa.int64()] * 5, pa.string(), pa.string()]
