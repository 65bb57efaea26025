"""Conversation repair against a search of all edits; the chats are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from ledgerline.llm import conversation_repair as repair
from ledgerline.llm.role_repair import cheapest_repair

WELL_FORMED = re.compile("(s?(ua)+)?")
ROWS = "conv_id long, turn long, role string, text string, place string, extra int"


@cache
def plain_repair(marks: str) -> tuple[int, str, str]:
    """Cost, audit and role initials of the best repair among all, with up to two insertions a gap."""
    best = None
    gaps = ["", "u", "a", "ua", "au"] if len(marks) < 4 else ["", "u", "a"]
    choices = [[("D", "", 4)] if m == "-" else
               [("D", "", 4)] + [("K" if r == m.lower() else "R", r, (r != m.lower()) * 3 + m.isupper() * 3)
                                 for r in {m.lower(), "u", "a"}] for m in marks]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(marks) + 1):
            roles = inserted[0] + "".join(e[1] + i for e, i in zip(edits, inserted[1:]))
            if WELL_FORMED.fullmatch(roles):
                audit = "I" * len(inserted[0]) + "".join(e[0] + "I" * len(i) for e, i in zip(edits, inserted[1:]))
                found = sum(e[2] for e in edits) + 3 * sum(map(len, inserted)), audit, roles
                best = min(best or found, found)
    return best


@pytest.mark.parametrize("length", range(4))
def test_parser_finds_the_cheapest_first_audit(length):
    for marks in map("".join, itertools.product("suaxSUX-", repeat=length)):
        assert cheapest_repair(marks.encode()) == plain_repair(marks)[:2], marks


def test_parser_on_longer_conversations():
    r = random.Random(4)
    for _ in range(25):
        marks = "".join(r.choices("suaxUA-", k=5))
        assert cheapest_repair(marks.encode()) == plain_repair(marks)[:2], marks


def test_parser_joins_the_parts_of_a_long_audit():
    pairs = 20_000
    assert cheapest_repair(b"s" + b"ua" * pairs + b"-u") == (7, "K" * (2 * pairs + 1) + "DKI")


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    faults, seen, marks = [], set(), ""
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        mark = role[:1] if role[:1] in ("s", "u", "a") else "x"
        marks += "-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark
    turns = {t for t, *_ in rows if t is not None}
    cost, audit, roles = plain_repair(marks)
    left, kept, names = iter(rows), [], iter(roles)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            new = {"u": "user", "a": "assistant", "s": "system"}[next(names)]
            kept.append(f"{role if edit == 'K' else new}:{text}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, (
        "blank", "duplicate", "truncated")), sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au")
                                                 for a, b in itertools.pairwise(rows)),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_report_matches_a_plain_search(spark):
    r = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "User", "", None]
    texts = ["One.", "Two?", "Zwei\n!\t", "cut off", "end. ", "end. ", "", " \n\v", None, "ü" * 100_000 + "."]
    chats = {c: [(r.choice([None, *range(9)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 5))]
             for c in [None, *range(60)]}
    chats[7] = chats[7][:2] * 2  # repeated rows
    rows = [(c, *row, "own", 1) for c, chat in chats.items() for row in chat]
    df = spark.createDataFrame(rows, ROWS)
    every = spark.createDataFrame([(c,) for c in [*chats, 99, 99]], "conv_id long")
    got = repair.repair_report(df, every).collect()
    want = {c: plain_report(chat) for c, chat in chats.items()} | {99: plain_report([])}
    assert len(got) == len(want)
    assert {row[0]: (*row[1:6], row.cost, row.audit, row.repaired_sha256) for row in got} == want


def test_no_messages(spark):
    none = spark.createDataFrame([], ROWS)
    assert repair.repair_report(none, none).count() == 0
