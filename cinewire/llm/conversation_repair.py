"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all.  Every turn is kept, given another role or
deleted, and empty turns can be inserted anywhere.  Blank and repeated turns must
go.  Of equally cheap ways, the one whose edit letters sort first is taken.

The least cost from a turn to the conversation's end depends only on what may come
next, so a vector of four costs stands for all that follows.  A conversation of n
turns is cut into blocks of about sqrt(n), and these vectors are stored only at the
blocks' ends.  Each block first gives the costs of crossing it; going backward over
the blocks yields the vectors.  Each block then recomputes its own vectors and finds
where it leads to, so that going forward over the blocks tells how each is entered.
Last, all blocks emit their edits.  Blocks are spread over all tasks, so a very long
conversation is no task of its own, and texts stay out of the Python workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.operators.relational import number_rows
from cinewire.workspace import cut_lineage

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# What a repaired conversation has just had.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state after one more user's or assistant's turn, whichever may come.
ONWARD = (USER, USER, ASSISTANT, USER)
UNREACHABLE = 1 << 50
SOUND_PAIRS = ("su", "ua", "au")
SPACE = r"\x20\x09-\x0D"
WRITE_ROWS = 10_000


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` as (place, conv_id, turn, role, text, first, block, initial, fault, sound).

    ``turns`` has conv_id, turn, role and text, any of them null; other columns are
    left out.  A null role or text counts as an empty one, a null conv_id as a
    conversation of its own.  Turns of a conversation are ordered by turn, nulls
    first, and equal ones by role and text.  ``place`` numbers all rows, ``first`` is
    that of the conversation's first one.  ``fault`` is null, "blank", "duplicate"
    (role and text occurred earlier) or "truncated" (no end mark), whichever comes
    first.  ``sound`` tells whether the turn may follow the one before it.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = number_rows(turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]]),
                         order, name="place")
    placed = placed.withColumn("initial", F.substring("role", 1, 1))
    extents = placed.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    fresh = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("fresh"))
    before = placed.select((F.col("place") + 1).alias("place"), F.col("initial").alias("previous"))
    ends_well = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("fresh").isNull(), "duplicate")
             .when(~ends_well, "truncated"))
    return cut_lineage(
        placed.join(extents, F.col("conv_id").eqNullSafe(F.col("_conv"))).join(fresh, "place", "left")
        .join(before, "place", "left").select(
            "place", *order, "first", F.floor((F.col("place") - F.col("first")) / F.ceil(F.sqrt("n"))).alias("block"),
            "initial", fault.alias("fault"),
            ((F.col("place") == F.col("first"))
             | F.concat("previous", "initial").isin(*SOUND_PAIRS)).alias("sound")))


def map_groups(rows: DataFrame, keys: list[str], order: Column, function: Callable[..., Iterable[tuple]],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each group of ``keys``, as an iterator of tuples sorted by ``order``.

    Groups pass through a task one after the other and are not held in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        results = (out for _, group in groupby(tuples, lambda row: [row[i] for i in places]) for out in function(group))
        while chunk := list(islice(results, WRITE_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*chunk)], names=names)

    places, names = [rows.columns.index(k) for k in keys], [field.split()[0] for field in schema.split(", ")]
    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(run, schema)


@lru_cache(maxsize=None)
def edits(initial: str, fault: str | None, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of all that can be done to a turn after ``state``."""
    found = [(DELETE, DELETE_COST, state)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST if fault else 0
        if initial == "s" and state == NOTHING:
            found.append((KEEP, more, SYSTEM))
        if initial == ("a" if ONWARD[state] == ASSISTANT else "u"):
            found.append((KEEP, more, ONWARD[state]))
        found.append((REROLE, REROLE_COST + more, ONWARD[state]))
    return found


def with_inserts(costs: list[int]) -> list[int]:
    """The least costs when turns may be inserted first."""
    user, assistant = (min(costs[a], INSERT_COST + costs[b]) for a, b in ((USER, ASSISTANT), (ASSISTANT, USER)))
    return [min(costs[NOTHING], INSERT_COST + user), min(costs[SYSTEM], INSERT_COST + user), user, assistant]


# The least costs after a conversation's last turn: it may end after nothing or an assistant's turn.
AT_END = with_inserts([0, UNREACHABLE, UNREACHABLE, 0])


def backward_costs(turns: list[tuple[str, str | None]], end: list[int]) -> list[list[int]]:
    """The cost vectors before each of ``turns``, pairs of initial and fault, and after the last."""
    vectors = [end]
    for initial, fault in reversed(turns):
        after = vectors[-1]
        vectors.append(with_inserts([min(cost + after[state] for _, cost, state in edits(initial, fault, before))
                                     for before in STATES]))
    return vectors[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]], end: list[int], state: int,
                   last: bool) -> Iterator[tuple[int, str, int, int]]:
    """(number of the turn, edit, cost, next state) from ``state`` on; the least letters among the cheapest.

    Turns inserted after the ``last`` block's last turn carry that turn's number.
    """
    vectors = backward_costs(turns, end)
    for i, (initial, fault) in enumerate(turns):
        edit = INSERT
        while edit == INSERT:
            left = vectors[i][state]
            tight = [e for e in edits(initial, fault, state) if e[1] + vectors[i + 1][e[2]] == left]
            if INSERT_COST + vectors[i][ONWARD[state]] == left:
                tight.append((INSERT, INSERT_COST, ONWARD[state]))
            edit, cost, state = min(tight)
            yield i, edit, cost, state
    while last and state in (SYSTEM, USER):
        state = ONWARD[state]
        yield len(turns) - 1, INSERT, INSERT_COST, state


def crossing_costs(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The least cost of crossing a block from each state to each state."""
    rows = list(rows)
    turns = [row[3:5] for row in rows]
    to = [backward_costs(turns, [0 if s == state else UNREACHABLE for s in STATES])[0] for state in STATES]
    yield *rows[0][:2], [to[state][before] for before in STATES for state in STATES]


def block_ends(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """The cost vector at the end of each block of a conversation, whose blocks come last to first."""
    end, last = AT_END, True
    for first, block, costs in blocks:
        yield first, block, end, last
        end, last = [min(costs[4 * before + state] + end[state] for state in STATES) for before in STATES], False


def block_exits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The state in which a block is left, for each state in which it may be entered."""
    rows = list(rows)
    first, block, *_, end, last = rows[0]
    exits = []
    for state in STATES:
        for *_, state in cheapest_edits([row[3:5] for row in rows], end, state, last):
            pass
        exits.append(state)
    yield first, block, end, last, exits


def block_entries(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """The state in which each block of a conversation is entered, whose blocks come first to last."""
    state = NOTHING
    for first, block, end, last, exits in blocks:
        yield first, block, end, last, state
        state = exits[state]


def block_edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """All edits of a block: the turn's place, number at that place, edit, cost and new role."""
    rows = list(rows)
    *_, end, last, state = rows[0]
    step = at = -1
    for i, edit, cost, state in cheapest_edits([row[3:5] for row in rows], end, state, last):
        step, at = (step + 1 if i == at else 0), i
        yield rows[i][2], step, edit, cost, "assistant" if state == ASSISTANT else "user"


def repair(faulty: DataFrame) -> DataFrame:
    """The edits that repair the conversations of ``with_faults``, in the order of ``place`` and ``step``.

    Returns (conv_id, place, step, edit, cost, role, text), one row for each edit:
    "K" a turn kept, "R" kept with another role, "I" an empty turn inserted, "D" a
    turn deleted, with null role and text.  Without the deleted rows, this is the
    repaired conversation.  No turns give no edits.
    """
    codes = faulty.select("first", "block", "place", "initial", "fault")
    block, backward, forward = ["first", "block"], F.col("block").desc(), F.col("block")
    costs = map_groups(codes, block, F.col("place"), crossing_costs, "first long, block long, costs array<long>")
    ends = map_groups(costs, ["first"], backward, block_ends, "first long, block long, end array<long>, last boolean")
    exits = map_groups(codes.join(ends, block), block, F.col("place"), block_exits,
                       "first long, block long, end array<long>, last boolean, exits array<long>")
    entries = map_groups(exits, ["first"], forward, block_entries,
                         "first long, block long, end array<long>, last boolean, state long")
    found = map_groups(codes.join(entries, block), block, F.col("place"), block_edits,
                       "place long, step long, edit string, cost long, new_role string")
    edit = F.col("edit")
    return found.join(faulty.select("place", "conv_id", "role", "text"), "place").select(
        "conv_id", "place", "step", "edit", "cost",
        F.when(edit == KEEP, F.col("role")).when(edit != DELETE, F.col("new_role")).alias("role"),
        F.when(edit == INSERT, "").when(edit != DELETE, F.col("text")).alias("text"))
