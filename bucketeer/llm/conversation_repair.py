"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation has user and assistant in turn, user first and assistant last,
perhaps after one system row. The repair keeps, reroles, deletes or inserts rows at the
lowest total cost; its audit has one letter for each edit, and of equally cheap audits
the least one wins. Rows come in order of turn, null first, then of role and text digest.

What follows an edit depends only on the role that came last, so four audits are held at
a time. They share their beginnings: an audit is a chain of edits, each linked to the
edit before it. Edits also link to those 2, 4, 8... before them and carry a hash of the
audit so far, so two audits are compared by a binary search for where they part; edits
that were taken for equal by their hashes are then compared themselves.

Rows are streamed through a task in order, first without their texts, to find the audits,
then with them, to apply these. A conversation is never gathered, however long it is:
only its edits and the digests of its texts are held. Null roles and texts count as one
space, which makes a row blank or of no known role. Repeated rows are duplicates. An
empty table has no conversations. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bucketeer.llm.common import prepare_python

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: The role that may follow once a role's row was kept ("" at the start), by initials.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Two adjacent rows are in turn if their roles have these initials.
IN_TURN = {("s", "u"), ("u", "a"), ("a", "u")}
SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", ".!?"
MODULUS, BASE = (1 << 61) - 1, 1_000_003
#: Rows that a task hands on at once.
BATCH_ROWS = 200


class Edit:
    """The last edit of an audit, linked to the edits 1, 2, 4... before it."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.back = letter, []
        self.length, self.hash = (before.length + 1, (before.hash * BASE + ord(letter)) % MODULUS) if before else (0, 0)
        while before:
            self.back.append(before)
            step = len(self.back) - 1
            before = before.back[step] if step < len(before.back) else None

    def at(self, length: int) -> Edit:
        """The audit's edit of that number."""
        edit = self
        while edit.length > length:
            edit = edit.back[(edit.length - length).bit_length() - 1]
        return edit

    def __lt__(self, other: Edit) -> bool:
        """Whether the audit that ends here comes first in ASCII order."""
        shared = min(self.length, other.length)
        x, y = self.at(shared), other.at(shared)
        parted = None
        if x.hash != y.hash:
            for step in reversed(range(len(x.back))):
                if step < len(x.back) and x.back[step].hash != y.back[step].hash:
                    x, y = x.back[step], y.back[step]
            parted, x, y = (x, y), x.back[0], y.back[0]
        while x.length and x is not y:  # equal by their hashes: compare the edits up to where both are the same chain
            if x.letter != y.letter:
                parted = x, y
            x, y = x.back[0], y.back[0]
        return parted[0].letter < parted[1].letter if parted else self.length < other.length

    def __str__(self) -> str:
        letters, edit = [], self
        while edit.length:
            letters.append(edit.letter)
            edit = edit.back[0]
        return "".join(reversed(letters))


class Conversation:
    """What is known of a conversation after some of its rows."""

    def __init__(self):
        self.audits = {"": (0, Edit())}  # by the initial of the last role that stays: cost and last edit
        self.seen, self.turns, self.first, self.last, self.before = set(), 0, None, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, digest: bytes, blank: bool, cut_off: bool) -> None:
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += self.before is not None and (self.before, role[:1]) not in IN_TURN
        self.before = role[:1]
        repeated = (role, digest) in self.seen
        self.seen.add((role, digest))
        self.blank += blank
        self.duplicate += repeated and not blank
        cut_off = cut_off and not repeated and not blank
        self.truncated += cut_off
        self.edit(role[:1], blank or repeated, CUT_OFF * cut_off)

    def edit(self, initial: str, must_go: bool, cut_off: int) -> None:
        """Move all audits on by one row."""
        after: dict[str, tuple[int, Edit]] = {}
        for last, (cost, edit) in with_inserts(self.audits).items():
            keep(after, last, cost + DELETE, "D", edit)
            for role in () if must_go else FOLLOWS[last]:
                if role == initial:
                    keep(after, role, cost + cut_off, "K", edit)
                elif role in ROLES:
                    keep(after, role, cost + REROLE + cut_off, "R", edit)
        self.audits = after

    def report(self) -> tuple:
        cost, edit = min(x for last, x in with_inserts(self.audits).items() if last in ("", "a"))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, str(edit)


def keep(audits: dict[str, tuple[int, Edit]], last: str, cost: int, letter: str, before: Edit) -> bool:
    """Add an edit to an audit, if that gives the best one that ends in this role."""
    known = audits.get(last)
    if known and known[0] < cost:
        return False
    edit = Edit(letter, before)
    if known and not (cost, edit) < known:
        return False
    audits[last] = cost, edit
    return True


def with_inserts(audits: dict[str, tuple[int, Edit]]) -> dict[str, tuple[int, Edit]]:
    """The audits and those that inserted rows lead to; each insert costs, so no role comes twice in a row of them."""
    audits = dict(audits)
    again = list(audits)
    while again:
        last = again.pop(0)
        cost, edit = audits[last]
        role = "a" if last == "u" else "u"
        if keep(audits, role, cost + INSERT, "I", edit):
            again.append(role)
    return audits


def streamed(turns: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], *columns: StructField) -> DataFrame:
    """conv_id and the columns that ``work`` makes of the rows of each partition, one after another."""
    prepare_python(turns.sparkSession)
    schema = StructType([turns.schema["conv_id"], *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(row for batch in batches for row in zip(*[x.to_pylist() for x in batch.columns]))
        kinds = to_arrow_schema(schema)
        while rows := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.types)], schema=kinds)

    return turns.mapInArrow(run, schema)


def prepared(turns: DataFrame) -> DataFrame:
    """The rows with nulls replaced and the SHA-256 of their texts."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """The rows with each conversation in one partition and in order."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def audits(turns: DataFrame) -> DataFrame:
    """For every conversation of ``turns`` (conv_id, turn, role, text) its faults, and cost and audit of its repair.

    A row's first fault counts: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no sentence ends it). ``gaps`` are missing turn numbers, ``illegal``
    adjacent rows whose roles are out of turn. In the audit K keeps a row, R gives it the
    other role, D deletes it and I inserts one without text.
    """
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, members in groupby(rows, key=lambda row: row[0]):
            conversation = Conversation()
            for _, *row in members:
                conversation.add(*row)
            yield conv_id, *conversation.report()

    visible = F.rtrim("text", F.lit(SPACE))
    narrow = prepared(turns).select("conv_id", "turn", "role", "digest", (visible == "").alias("blank"),
                                    (~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS)).alias("cut_off"))
    counts = [StructField(x, LongType()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return streamed(in_order(narrow), work, *counts, StructField("audit", StringType()))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of the repaired conversations (conv_id, place from 0, role, text), given their audits.

    Each conversation's rows come in order and in one partition.
    """
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, members in groupby(rows, key=lambda row: row[0]):
            edits = iter(next(members)[3])  # the audit comes first
            place, last = 0, ""
            for letter in edits:
                _, role, text, _ = next(members) if letter != "I" else (None, "", "", None)
                if letter == "D":
                    continue
                if letter != "K":
                    role = "assistant" if last == "u" else "user"
                yield conv_id, place, role, text
                place, last = place + 1, role[:1]

    rows = prepared(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        found.select("conv_id", "audit"), allowMissingColumns=True).withColumn("is_row", F.col("audit").isNull())
    return streamed(in_order(rows, "is_row").select("conv_id", "role", "text", "audit"), work,
                    StructField("place", LongType()), StructField("role", StringType()), StructField("text", StringType()))


def text_digests(rows: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256`` over the lines ``role:text`` of each conversation, taken as ``repaired`` returns them."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, members in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in members:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return streamed(rows, work, StructField("repaired_sha256", StringType()))
