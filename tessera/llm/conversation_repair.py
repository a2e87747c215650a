"""Repair of the turn structure of conversations by their cheapest edits.

A repaired conversation is empty, or an optional system row and then turns of a user and an assistant. Rows are
kept (K), get another role (R), are deleted (D), or are inserted with an empty text (I). A conversation's
audit is the letters of its edits in order; of equally cheap audits the first in ASCII order counts.

All rows are sorted by conversation and cut into segments of bounded size, so that a very long conversation is
shared by many tasks. For each segment and conversation in it, a dynamic program finds the cheapest edits from
every state in which the part may begin to every state in which it may end. A second pass joins the parts.

Edits are kept as nodes that share their beginnings. Each node holds a hash of all letters so far and links to
its 1st, 2nd, 4th, 8th ... ancestor, so the longest common beginning of two audits is found in a few steps.
Nodes with equal hashes are compared letter by letter back to the node they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep
from tessera.operators.records import positions

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

#: Rows of one segment.
SEGMENT = 8192

EMPTY, SYSTEM, USER, ANSWERED = range(4)
#: The roles that may follow in each state, the one that can be made first, and the state a role leads to.
FOLLOW = {EMPTY: "us", SYSTEM: "u", USER: "a", ANSWERED: "u"}
LEADS = {"s": SYSTEM, "u": USER, "a": ANSWERED}
ROLES = {"u": "user", "a": "assistant"}

SPACES = " \t\n\x0b\x0c\r"
BASE, PRIME = 911_382_323, (1 << 61) - 1


class Trail:
    """Edits so far: a node with its own letters and links to the nodes before it."""

    __slots__ = ("code", "edits", "length", "up")

    def __init__(self, before: Trail | None = None, edits: str = ""):
        self.edits, self.up = edits, []
        self.length, self.code = (before.length, before.code) if before else (0, 0)
        self.length += len(edits)
        self.code = _extend(self.code, edits)
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def holder(self, n: int) -> Trail:
        """The node that holds the n-th letter."""
        node = self
        for k in range(len(self.up) - 1, -1, -1):
            if k < len(node.up) and node.up[k].length >= n:
                node = node.up[k]
        return node

    def prefix_code(self, n: int) -> int:
        node = self.holder(n)
        if node.length == n:
            return node.code
        before = node.up[0]
        return _extend(before.code, node.edits[:n - before.length])

    def common(self, other: Trail) -> int:
        """Length of the longest common beginning."""
        low, high = 0, min(self.length, other.length)
        while low < high:
            middle = (low + high + 1) // 2
            if self.prefix_code(middle) == other.prefix_code(middle):
                low = middle
            else:
                high = middle - 1
        a, b = self.holder(low), other.holder(low)
        left, right = [], []
        while a is not b:  # equal codes may belong to different letters
            if a.length >= b.length and a.up:
                left.append(a.edits)
                a = a.up[0]
            else:
                right.append(b.edits)
                b = b.up[0]
        return a.length + len(commonprefix(["".join(reversed(left)), "".join(reversed(right))]))

    def letter(self, n: int) -> str:
        """The letter after the first n, or none."""
        if n >= self.length:
            return ""
        node = self.holder(n + 1)
        return node.edits[n - node.length]

    def precedes(self, other: Trail) -> bool:
        n = self.common(other)
        return self.letter(n) < other.letter(n)

    def __str__(self) -> str:
        node, parts = self, []
        while node:
            parts.append(node.edits)
            node = node.up[0] if node.up else None
        return "".join(reversed(parts))


def _extend(code: int, letters: str) -> int:
    for letter in letters:
        code = (code * BASE + ord(letter)) % PRIME
    return code


Best = dict[int, tuple[int, Trail]]


def _offer(best: Best, state: int, cost: int, before: Trail, edits: str) -> None:
    """Keep the cheaper way into a state, or the first in ASCII order."""
    now = best.get(state)
    if now is None or cost <= now[0]:
        trail = Trail(before, edits)
        if now is None or cost < now[0] or trail.precedes(now[1]):
            best[state] = cost, trail


def _insert(best: Best) -> None:
    """Add the states that inserted rows reach."""
    for _ in LEADS:
        for state, (cost, trail) in list(best.items()):
            _offer(best, LEADS[FOLLOW[state][0]], cost + INSERT, trail, "I")


def cheapest(rows: Iterable[tuple[str, str]], start: int) -> Best:
    """Cheapest edits of rows ``(role's initial, fault)`` from one state to every state after the last row."""
    best: Best = {start: (0, Trail())}
    for initial, fault in rows:
        _insert(best)
        after: Best = {}
        for state, (cost, trail) in best.items():
            _offer(after, state, cost + DELETE, trail, "D")
            if fault in ("", "truncated"):
                more = UNFINISHED if fault else 0
                for role in FOLLOW[state]:
                    if role == initial:
                        _offer(after, LEADS[role], cost + more, trail, "K")
                    elif role in ROLES:
                        _offer(after, LEADS[role], cost + more + REROLE, trail, "R")
        best = after
    return best


@dataclass
class Findings:
    """Counts of one conversation, or of a part of it; parts are added in order."""

    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    first_role: str | None = None
    last_role: str | None = None
    choices: list[dict] = field(default_factory=list)

    def add(self, other: Findings) -> None:
        for name in ("blank", "duplicate", "truncated", "illegal", "turns"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        if self.last_role is not None:
            self.illegal += self.last_role + other.first_role not in ("su", "ua", "au")
        if other.first_turn is not None:
            self.turns -= self.last_turn == other.first_turn
            self.first_turn = other.first_turn if self.first_turn is None else self.first_turn
            self.last_turn = other.last_turn
        self.first_role = other.first_role if self.first_role is None else self.first_role
        self.last_role = other.last_role

    @property
    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns


PART = ("segment long, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, "
        "first_role string, last_role string, choices array<struct<start: int, end: int, cost: long, edits: string>>")


def _part(rows: list[dict], starts: Iterable[int]) -> Findings:
    part = Findings()
    for row in rows:
        turn = row["turn"]
        part.add(Findings(**({row["fault"]: 1} if row["fault"] else {}), turns=int(turn is not None), first_turn=turn,
                          last_turn=turn, first_role=row["initial"], last_role=row["initial"]))
    edited = [(row["initial"], row["fault"]) for row in rows]
    part.choices = [{"start": start, "end": end, "cost": cost, "edits": str(trail)}
                    for start in starts for end, (cost, trail) in cheapest(edited, start).items()]
    return part


def _runs(rows: Iterable[dict]) -> Iterator[tuple[object, list[dict]]]:
    """Neighbouring rows of one conversation."""
    run: list[dict] = []
    for row in rows:
        if run and row["conv_id"] != run[0]["conv_id"]:
            yield run[0]["conv_id"], run
            run = []
        run.append(row)
    if run:
        yield run[0]["conv_id"], run


def _records(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _rows(conversations: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                                F.unhex(F.sha2(text, 256)).alias("digest"))


def find_faults(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, initial, fault, position)`` for every row, without its text.

    A row is ``blank`` if its text is null or white space, ``duplicate`` if an earlier row of the conversation
    has its role and text, ``truncated`` if its text does not end in ``.``, ``!`` or ``?``, else its fault is
    empty. Rows are in order of turn, nulls first; equal turns are ordered by role, then by the text's digest."""
    ending = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    rows = _rows(conversations).select("conv_id", "turn", "role", "digest", ending.alias("ending"))
    placed = positions(rows, [F.col("conv_id"), *_order()])
    repeated = (placed.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").alias("r"))
    same = [F.col(f"p.{name}").eqNullSafe(F.col(f"r.{name}")) for name in ("conv_id", "role", "digest")]
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise(""))
    return placed.alias("p").join(repeated, same, "left").select(
        "p.conv_id", "p.turn", F.substring("p.role", 1, 1).alias("initial"), fault.alias("fault"), "position")


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` per conversation.

    ``gaps`` counts the turns missing between the first and the last one, ``illegal`` the neighbouring rows
    whose roles may not follow each other. Other columns than conv_id, turn, role and text are ignored."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    part_schema, audit_schema = f"conv_id {kind}, {PART}", (
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    spark = conversations.sparkSession
    part_arrow, audit_arrow = (_arrow(spark, s) for s in (part_schema, audit_schema))

    def part(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["position"])
        runs = list(_runs(rows))
        out = []
        for i, (conversation, run) in enumerate(runs):
            # Only a conversation that may have begun in the segment before can begin in another state.
            found = _part(run, [EMPTY, SYSTEM, USER, ANSWERED] if i == 0 else [EMPTY])
            out.append({"conv_id": conversation, "segment": key[0].as_py(), **vars(found)})
        return pa.Table.from_pylist(out, part_arrow)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audits() -> Iterator[dict]:
            conversation, total, best = None, None, {}
            for row in (row for batch in batches for row in batch.to_pylist()):
                if total is None or row["conv_id"] != conversation:
                    if total:
                        yield _audit(conversation, total, best)
                    conversation, total, best = row["conv_id"], Findings(), {EMPTY: (0, Trail())}
                after: Best = {}
                for way in row["choices"]:
                    if way["start"] in best:
                        cost, trail = best[way["start"]]
                        _offer(after, way["end"], cost + way["cost"], trail, way["edits"])
                best = after
                total.add(Findings(**{name: row[name] for name in vars(total)}))
            if total:
                yield _audit(conversation, total, best)

        block: list[dict] = []
        size = 0
        for row in audits():
            block.append(row)
            size += 100 + len(row["audit"])
            if size > 1 << 22:
                yield from _records(block, audit_arrow)
                block, size = [], 0
        yield from _records(block, audit_arrow)

    segments = find_faults(conversations).withColumn("segment", F.floor(F.col("position") / SEGMENT))
    parts = segments.groupBy("segment").applyInArrow(part, part_schema)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(join, audit_schema)


def _arrow(spark, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _audit(conversation: object, total: Findings, best: Best) -> dict:
    _insert(best)
    ends: Best = {}
    for state in (EMPTY, ANSWERED):
        if state in best:
            _offer(ends, 0, *best[state], "")
    cost, trail = ends[0]
    return {"conv_id": conversation, "gaps": total.gaps, "blank": total.blank, "duplicate": total.duplicate,
            "truncated": total.truncated, "illegal": total.illegal, "cost": cost, "audit": str(trail)}


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text)``: the rows of every repaired conversation, numbered from 0.

    ``audits`` are those of ``audit_conversations`` for the same rows. All rows of a conversation stand in one
    partition, in order; they pass through as a stream, whatever their number."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, edit string, role string, text string"
    arrow = _arrow(conversations.sparkSession, schema)

    def edited(rows: Iterator[dict]) -> Iterator[dict]:
        conversation, audit, at, place, state = None, "", 0, 0, EMPTY

        def made(edit: str, role: str, text: str) -> dict:
            nonlocal place, state
            place, state = place + 1, LEADS[role[0]]
            return {"conv_id": conversation, "place": place - 1, "edit": edit, "role": role, "text": text}

        def inserted() -> Iterator[dict]:
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                yield made("I", ROLES[FOLLOW[state][0]], "")

        for row in rows:
            if row["audit"] is not None:
                yield from inserted()
                conversation, audit, at, place, state = row["conv_id"], row["audit"], 0, 0, EMPTY
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                yield made(edit, row["role"] if edit == "K" else ROLES[FOLLOW[state][0]], row["text"])
        yield from inserted()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        size = 0
        for row in edited(row for batch in batches for row in batch.to_pylist()):
            block.append(row)
            size += 100 + len(row["text"])
            if size > 1 << 22:
                yield from _records(block, arrow)
                block, size = [], 0
        yield from _records(block, arrow)

    rows = _rows(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    together = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, schema)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: the digest of each repaired conversation's ``role:text`` lines. Takes the
    rows as ``repair_conversations`` gives them and moves none."""
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    arrow = _arrow(repaired.sparkSession, schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, conversation = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if state:
                        out.append({"conv_id": conversation, "repaired_sha256": state.hexdigest()})
                    state, conversation = hashlib.sha256(), row["conv_id"]
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield from _records(out, arrow)
        if state:
            yield from _records([{"conv_id": conversation, "repaired_sha256": state.hexdigest()}], arrow)

    return repaired.mapInArrow(digest, schema)


def conversation_report(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """Findings, audit and digest of the repaired rows for every ``conv_id`` of ``known``. A conversation without
    any row has no findings, an empty audit and the digest of an empty text."""
    audits = keep(audit_conversations(conversations), "conversation-audits")
    digests = digest_conversations(repair_conversations(conversations, audits)).alias("d")
    ids = known.select("conv_id").distinct().alias("k")
    found = (ids.join(audits.alias("a"), F.col("k.conv_id").eqNullSafe(F.col("a.conv_id")), "left")
             .join(digests, F.col("k.conv_id").eqNullSafe(F.col("d.conv_id")), "left"))
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("k.conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
