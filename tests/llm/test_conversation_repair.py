"""Conversation repair, compared with trying every way to edit. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tessera.llm import conversation_repair as repair
from tessera.llm.conversation_repair import (ANSWERED, EMPTY, Trail, audit_conversations, cheapest, conversation_report,
                                             repair_conversations)

SCHEMA = "conv_id long, turn long, role string, text string, position long, audit string"  # the last two clash


def every_audit(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest audit over all edits with up to two inserted rows at each place."""
    found = []
    for kinds in product("KRD", repeat=len(rows)):
        for inserts in product(range(3), repeat=len(rows) + 1):
            for made in product("ua", repeat=sum(inserts) + kinds.count("R")):
                new, cost, letters, roles = iter(made), 0, "", ""
                for i, n in enumerate(inserts):
                    for _ in range(n):
                        letters, roles, cost = letters + "I", roles + next(new), cost + 3
                    if i < len(rows):
                        initial, fault = rows[i]
                        letters += kinds[i]
                        if kinds[i] == "D":
                            cost += 4
                            continue
                        cost += (3 if kinds[i] == "R" else 0) + (3 if fault == "truncated" else 0)
                        cost += 1000 if fault in ("blank", "duplicate") else 0
                        roles += next(new) if kinds[i] == "R" else initial
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, letters))
    return min(found)


def test_edits_are_the_cheapest_and_first(spark):
    rng = random.Random(6)
    for _ in range(40):
        rows = [(rng.choice("suat"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 3))]
        best = cheapest(rows, EMPTY)
        repair._insert(best)
        got = min((best[state][0], str(best[state][1])) for state in (EMPTY, ANSWERED) if state in best)
        assert got == every_audit(rows), rows


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])
def test_trails_compare_like_their_letters(monkeypatch, prime):
    monkeypatch.setattr(repair, "PRIME", prime)  # with 3, most codes collide
    rng = random.Random(7)
    trails = [Trail()]
    for _ in range(300):
        trails.append(Trail(rng.choice(trails[-20:]), "".join(rng.choice("DIKR") for _ in range(rng.choice([1, 1, 1, 5])))))
    for _ in range(3000):
        a, b = rng.choice(trails), rng.choice(trails)
        if prime > 3 or not str(a).startswith(str(b)) and not str(b).startswith(str(a)):
            assert a.precedes(b) == (str(a) < str(b))


@pytest.mark.parametrize("segment", [8192, 3])
def test_long_and_odd_conversations(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    talk = [(1, i, "ua"[i % 2] + "x", f"Line {i}.", 0, "x") for i in range(60)]
    rows = [*talk, (2, 1, "user", "Hello.", 0, "x"), (2, 1, "user", "Hello.", 0, "x"), (2, None, "system", "Be kind.", 0, "x"),
            (2, 5, "assistant", "Yes", 0, "x"), (3, None, None, None, 0, None), (None, 1, "user", "No id?", 0, "x")]
    made = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(made)
    got = {r[0]: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "K" * 60), 2: (3, 0, 1, 1, 1, 7, "KKDK"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI")}
    fixed = [tuple(r) for r in repair_conversations(made, audits).where("conv_id is null or conv_id = 2").collect()]
    assert sorted(fixed, key=str) == [
        (2, 0, "K", "system", "Be kind."), (2, 1, "K", "user", "Hello."), (2, 2, "K", "assistant", "Yes"),
        (None, 0, "K", "user", "No id?"), (None, 1, "I", "assistant", "")]


def test_report_covers_conversations_without_rows(spark):
    known = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    made = spark.createDataFrame([(1, 1, "assistant", "é!", 0, "x")], SCHEMA)
    empty = hashlib.sha256(b"").hexdigest()
    fixed = hashlib.sha256("user:\nassistant:é!".encode()).hexdigest()  # a question is put before the answer
    got = {r[0]: tuple(r)[1:] for r in conversation_report(made, known).collect()}
    assert got[2] == (0, 0, 0, 0, 0, 0, "", empty)
    assert got[1] == (0, 0, 0, 0, 0, 3, "IK", fixed)
    assert {tuple(r)[1:] for r in conversation_report(made.limit(0), known).collect()} == {(0, 0, 0, 0, 0, 0, "", empty)}
