"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns can be kept, deleted or given another role, and missing
turns can be inserted without text. Blank and repeated turns must go.

Rows are partitioned by conversation and sorted by turn, last turn first. A task
streams them and carries, for each state the repaired conversation can be in before a
turn, what the rest costs at least. For every turn it notes the best edit in each state
in one byte. At the conversation's first turn these notes, read backwards, give the
cheapest edits in order. Notes and texts of a giant conversation go to a temporary file
block by block, so a task holds a bounded part of it. A task that is run again builds
the file again.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Edits by the letter that names them in an audit, in the order that breaks ties.
DELETE, INSERT, KEEP, RELABEL = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, RELABEL_COST, TRUNCATED_COST = 3, 2, 2, 1

# States of the repaired conversation: nothing yet, or its last role.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# Faults of a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# Characters of text held in memory for one conversation; more go to a file.
HELD_CHARACTERS = 1 << 23
# Repaired turns handed to Spark at once.
FRAME_ROWS = 4096


def expected(state: int) -> int:
    """The role that must come next."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role begins with ``initial``; None where that isn't allowed."""
    if initial == "s":
        return SYSTEM if state == START else None
    return expected(state) if initial == ("a" if state == USER else "u") else None


@cache
def best_edits(rest: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int, int]:
    """One step back over a turn, given what the turns after it cost in each state.

    Returns the costs from this turn on less the lowest one, that lowest cost, and the
    edits that reach them, two bits a state. Of equally cheap edits the one whose letter
    comes first is taken.
    """
    options = []
    for state in STATES:
        found = {DELETE: DELETE_COST + rest[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            after = kept(state, initial)
            if after is not None:
                found[KEEP] = extra + rest[after]
            found[RELABEL] = RELABEL_COST + extra + rest[expected(state)]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in STATES:  # inserted turns come before this one
        costs = [min(costs[s], INSERT_COST + costs[expected(s)]) for s in STATES]
    notes = 0
    for state, found in zip(STATES, options):
        found[INSERT] = INSERT_COST + costs[expected(state)]
        notes |= (DELETE + INSERT + KEEP + RELABEL).index(min(e for e, c in found.items() if c == costs[state])) << 2 * state
    low = min(costs)
    return tuple(c - low for c in costs), low, notes


class Backlog:
    """Records written one after another and read back from the last to the first."""

    def __init__(self, limit: int):
        self.limit, self.held, self.size, self.file, self.blocks = limit, [], 0, None, []

    def add(self, record: tuple, size: int) -> None:
        """Appends a record of about ``size`` characters."""
        self.held.append(record)
        self.size += size
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.blocks.append(self.file.tell())
            pickle.dump(self.held, self.file)
            self.held, self.size = [], 0

    def __reversed__(self) -> Iterator[tuple]:
        yield from reversed(self.held)
        for place in reversed(self.blocks):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class Conversation:
    """One conversation, read from its last turn to its first."""

    def __init__(self, conv_id: str | None, limit: int = HELD_CHARACTERS):
        self.conv_id = conv_id
        self.turns = Backlog(limit)
        # An open system turn needs a whole pair after it, an open user turn an answer.
        self.rest, self.cost = (0, 2 * INSERT_COST, INSERT_COST, 0), 0
        self.faults = [0] * 4
        self.illegal, self.later = 0, None
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        """Takes the turn before those already read."""
        initial = role[:1]
        self.rest, low, notes = best_edits(self.rest, initial if initial in "sua" else "", fault)
        self.cost += low
        self.turns.add((notes, role, text), len(text) + 16)
        self.faults[fault] += 1
        if self.later is not None:
            self.illegal += initial + self.later not in LEGAL_NEIGHBOURS
        self.later = initial
        if turn is not None:
            number = int(turn)
            self.distinct_turns += number != self.first_turn
            self.first_turn = number
            self.last_turn = number if self.last_turn is None else self.last_turn

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def edits(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The cheapest edits in order, with the repaired turn's role and text (None where deleted)."""
        state = START
        for notes, role, text in reversed(self.turns):
            while (edit := (DELETE + INSERT + KEEP + RELABEL)[notes >> 2 * state & 3]) == INSERT:
                state = expected(state)
                yield INSERT, ROLE_NAMES[state], ""
            if edit == DELETE:
                yield DELETE, None, None
                continue
            state = expected(state) if edit == RELABEL else kept(state, role[:1])
            yield edit, role if edit == KEEP else ROLE_NAMES[state], text
        while state in (SYSTEM, USER):
            state = expected(state)
            yield INSERT, ROLE_NAMES[state], ""


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their faults, each conversation in one partition and last turn first."""
    named = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # One shuffle: equal turns of a conversation lie in its partition too.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (
        F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~end.isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND)
    )
    marked = named.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
    order = ["conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    return marked.sortWithinPartitions(*order).select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault")


def each_conversation(turns: DataFrame, result: Callable[[Conversation], Iterator[tuple]], schema: str, held: int) -> DataFrame:
    """The rows that ``result`` gives for each conversation, with ``conv_id`` as in ``turns``."""
    names = ["conv_id", *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for open_one in finished(batches):
            for row in result(open_one):
                rows.append((open_one.conv_id, *row))
                if len(rows) >= FRAME_ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
        current = None
        for batch in batches:
            for conv_id, *turn in batch.itertuples(index=False, name=None):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield current
                    current = Conversation(conv_id, held)
                current.add(*turn)
        if current is not None:
            yield current

    found = ordered_turns(turns).mapInPandas(run, f"conv_id string, {schema}")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame, held_characters: int = HELD_CHARACTERS) -> DataFrame:
    """The repaired turns of all conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by number, NULL first, equal numbers by role and text. A NULL role or
    text counts as one space, so such a text is blank. A turn is a duplicate if its role
    and text came earlier. ``edit`` is K (kept), R (given another role) or I (inserted). A
    conversation of which nothing is left has no rows. A NULL ``conv_id`` is a conversation too.
    """

    def rows(conversation: Conversation) -> Iterator[tuple]:
        left = (edit for edit in conversation.edits() if edit[0] != DELETE)
        return ((place, *edit) for place, edit in enumerate(left))

    return each_conversation(turns, rows, "place long, edit string, role string, text string", held_characters)


def repair_report(turns: DataFrame, held_characters: int = HELD_CHARACTERS) -> DataFrame:
    """What is wrong with each conversation and what its repair costs; rules as in ``repair_conversations``.

    Returns per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn counts for its first fault), ``illegal`` neighbouring
    roles, ``cost``, ``audit`` (one letter per edit, also D for deleted turns) and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.
    """

    def row(conversation: Conversation) -> Iterator[tuple]:
        audit, digest, between = [], hashlib.sha256(), ""
        for edit, role, text in conversation.edits():
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        _, blank, duplicate, truncated = conversation.faults
        cost = conversation.cost + conversation.rest[START]
        yield conversation.gaps, blank, duplicate, truncated, conversation.illegal, cost, "".join(audit), digest.hexdigest()

    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return each_conversation(turns, row, schema, held_characters)
