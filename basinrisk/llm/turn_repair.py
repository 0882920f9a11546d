"""Repair conversations so that they start with an optional system turn and then alternate.

A repair is derived step by step from the end of a conversation. An item says:
the rows from ``i`` on can be repaired if the turns before them leave the grammar
in state ``q``. Each deduction puts one edit before an item and gives another.
Items wait on an agenda and are taken lightest first, so the first derivation of
an item is its best one, and the search ends when the whole conversation's item
is taken (Knuth's generalisation of shortest paths).

The order on the agenda is (cost, rows covered, edit). Every deduction makes that
larger, and the state and the edit alone decide which item follows. So between two
equally cheap derivations of an item, the first letter decides which audit is
smaller, and no audit has to be compared as a whole.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinrisk.session import ship_package

#: ``(s?(ua)+)?`` over role initials: the state after each initial, by state; 0 and 3 may end.
GRAMMAR = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
#: Conversations of up to this many rows have their repairs remembered by pattern.
SHORT = 64


def lightest_repair(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation; the ASCII-least audit on ties.

    ``rows`` holds two characters a row: the role's initial, then ``x`` if the row
    must go, ``t`` if its text is cut short, or ``.``. The audit has a letter per
    edit: K keep, R give the other role, D delete, I insert an empty turn.
    """
    agenda = [(0, 0, "", len(rows) // 2, end, end) for end in ENDS]
    best: dict[tuple[int, int], tuple[str, int]] = {}
    while True:
        cost, covered, edit, i, state, after = heapq.heappop(agenda)
        if (i, state) in best:
            continue
        best[i, state] = edit, after
        if (i, state) == (0, 0):
            break
        before = [(q, initial) for q, moves in GRAMMAR.items() for initial, to in moves.items() if to == state]
        for q, initial in before:
            if initial in ROLES:
                heapq.heappush(agenda, (cost + INSERT, covered, "I", i, q, state))
        if i:
            role, fault = rows[2 * i - 2], rows[2 * i - 1]
            heapq.heappush(agenda, (cost + DELETE, covered + 1, "D", i - 1, state, state))
            stay = cost + (TRUNCATED if fault == "t" else 0)
            for q, initial in before if fault != "x" else ():
                if initial == role:
                    heapq.heappush(agenda, (stay, covered + 1, "K", i - 1, q, state))
                elif initial in ROLES:
                    heapq.heappush(agenda, (stay + REROLE, covered + 1, "R", i - 1, q, state))
    audit, i, state = [], 0, 0
    while best[i, state][0]:
        edit, after = best[i, state]
        audit.append(edit)
        i, state = i + (edit != "I"), after
    return cost, "".join(audit)


_remembered = lru_cache(maxsize=20_000)(lightest_repair)


class _Conversation:
    """What is known of a conversation before its texts arrive: a few bytes a row."""

    def __init__(self, key):
        self.key = key
        self.rows: list[str] = []
        self.seen: set[tuple[int, int]] = set()
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.audit: str | None = None

    def add(self, turn: int | None, code: str, content: tuple[int, int]) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.last_turn = turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.rows.append(code[0] + "d" if code[1] != "b" and content in self.seen else code)
        self.seen.add(content)

    def plan(self) -> None:
        """Choose the edits and count the faults."""
        rows, self.rows, self.seen = "".join(self.rows), [], set()
        roles, faults = rows[::2], rows[1::2]
        pattern = "".join(r + ("x" if f in "bd" else f) for r, f in zip(roles, faults))
        self.cost, self.audit = (_remembered if len(roles) <= SHORT else lightest_repair)(pattern)
        self.blank, self.duplicate, self.truncated = (faults.count(f) for f in "bdt")
        self.illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        self.gaps = 0 if self.turns == 0 else self.last_turn - self.first_turn + 1 - self.turns
        self.at = self.state = 0

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """The turns to insert before the next row."""
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            initial = next(r for r in GRAMMAR[self.state] if r in ROLES)
            self.state = GRAMMAR[self.state][initial]
            yield "I", ROLES[initial], ""

    def edit(self, role: str | None, text: str | None) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits up to and with the next row, in order."""
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            initial = next(r for r in GRAMMAR[self.state] if r in ROLES)
            role = ROLES[initial]
        if edit != "D":
            self.state = GRAMMAR[self.state][role[0]]
        yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple | None]]:
    """Each conversation with its edits one by one, then once with None at its end."""
    now = None
    for batch in batches:
        for key, with_text, turn, code, one, two, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or key != now.key:
                if now is not None:
                    yield from ((now, e) for e in now.inserted())
                    yield now, None
                now = _Conversation(key)
            if not with_text:
                now.add(turn, code, (one, two))
                continue
            if now.audit is None:
                now.plan()
            yield from ((now, e) for e in now.edit(role, text))
    if now is not None:
        yield from ((now, e) for e in now.inserted())
        yield now, None


def _codes_then_texts(turns: DataFrame, key: str) -> DataFrame:
    """Every row twice, by conversation: first all rows as short codes, then all with their texts.

    A task can so plan a conversation before its texts pass by, and holds only a few
    bytes of each row however long the conversation is.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    stripped = F.btrim(text, F.lit(WHITE))
    initial = F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise("-")
    fault = F.when(stripped == "", "b").when(F.right(stripped, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    rows = turns.select(F.col(key).alias("key"), F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"),
                        F.col("turn").cast("bigint").alias("turn"), F.concat(initial, fault).alias("code"),
                        F.xxhash64(role, text).alias("one"), F.hash(text, role).alias("two"),
                        role.alias("role"), text.alias("text"))
    full = F.col("with_text")
    return (rows.repartition("key").sortWithinPartitions("key", "with_text", F.col("turn").asc_nulls_first(), "one", "two")
            .select("key", "with_text", "turn", "code", "one", "two",
                    F.when(full, F.col("role")).alias("role"), F.when(full, F.col("text")).alias("text")))


def _output(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The edited conversations: ``key``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    Rows are taken by ``turn``, nulls first; rows of one turn are taken in a fixed order.
    Deleted rows are listed too, with edit D. Blank rows and repeats of an earlier row
    always go; a null text counts as empty and a null role as no known role. Rows with
    a null key form one conversation. An empty table gives an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ship_package(turns.sparkSession)
    kind = turns.schema[key].dataType
    schema = pa.schema([("key", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            place = 0
            for talk, edit in _conversations(batches):
                if edit is None:
                    place = 0
                else:
                    yield talk.key, place, *edit
                    place += 1
        return _output(rows(), schema)

    return (_codes_then_texts(turns, key)
            .mapInArrow(edits, f"key {kind.simpleString()}, place bigint, edit string, role string, text string")
            .withColumnRenamed("key", key))


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Columns: ``key``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours, the repair's
    ``cost`` and ``audit``, and ``repaired_sha256`` of its ``role:text`` lines. Odd rows
    are treated as by ``repaired_turns``.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ship_package(turns.sparkSession)
    kind = turns.schema[key].dataType
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("key", to_arrow_type(kind)), *((c, pa.int64()) for c in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            digest, gap = hashlib.sha256(), ""
            for talk, edit in _conversations(batches):
                if edit is None:
                    yield talk.key, *(getattr(talk, c) for c in counts), talk.audit, digest.hexdigest()
                    digest, gap = hashlib.sha256(), ""
                elif edit[0] != "D":
                    digest.update(f"{gap}{edit[1]}:{edit[2]}".encode())
                    gap = "\n"
        return _output(rows(), schema)

    listed = ", ".join(f"{c} bigint" for c in counts)
    return (_codes_then_texts(turns, key)
            .mapInArrow(reports, f"key {kind.simpleString()}, {listed}, audit string, repaired_sha256 string")
            .withColumnRenamed("key", key))


def missing_reports(report: DataFrame, keys: DataFrame, key: str = "conv_id") -> DataFrame:
    """Add a report without faults or turns for each of ``keys`` that has none."""
    def otherwise(name: str) -> Column:
        if name in ("audit", "repaired_sha256"):
            return F.lit("" if name == "audit" else hashlib.sha256().hexdigest())
        return F.lit(0)

    found = report.withColumnRenamed(key, "_key")
    joined = keys.select(key).distinct().join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(key, *(F.coalesce(F.col(c), otherwise(c)).alias(c) for c in report.columns if c != key))
