"""Generalised LR repair of a conversation's role sequence.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user and an assistant message.  The parser reads one message after
the other and tries every edit at once: keep it, give it another role, delete
it, or insert a missing message before it.  Its graph-structured stack has one
top for each state of the grammar; where paths meet in the same state, the one
with the least ``(cost, audit)`` stays.

An audit names the edits in order: K keep, R rerole, D delete, I insert.  The
paths compared at one state have deleted or used the same messages, so none is
the start of another, and their order never changes by what follows.
"""

from __future__ import annotations

from collections.abc import Iterator

#: What follows each state of the grammar: the next state for each role's initial.
GRAMMAR = {"empty": {"s": "system", "u": "user"}, "system": {"u": "user"},
           "user": {"a": "pair"}, "pair": {"u": "user"}}
ACCEPTED = ("pair", "empty")
INSERTED = "ua"  # roles that an edit can give, by their initials

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: An audit is joined to its shared older part after so many edits.
LINK = 4096


class _Top:
    """A stack top: its cost and its audit, of which long older parts are shared."""

    __slots__ = ("cost", "rank", "recent", "older")

    def __init__(self, cost: int, rank: int, recent: str, older: tuple | None):
        self.cost, self.rank, self.recent, self.older = cost, rank, recent, older

    def audit(self) -> str:
        parts, older = [self.recent], self.older
        while older:
            older, part = older
            parts.append(part)
        return "".join(reversed(parts))


def _with_inserts(tops: dict[str, _Top]) -> list[tuple[str, int, int, str, _Top]]:
    """Every state that insertions lead to: ``(state, cost, parent's rank, edits, parent)``."""
    paths, new = [], [(state, top.cost, top.rank, "", top) for state, top in tops.items()]
    while new:
        paths += new
        # More than one insertion for each state of the grammar only goes round in a circle.
        new = [(GRAMMAR[state][role], cost + INSERT, rank, edits + "I", top)
               for state, cost, rank, edits, top in new if len(edits) < len(GRAMMAR)
               for role in INSERTED if role in GRAMMAR[state]]
    return paths


def cheapest_repair(messages: bytes) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair; of equal cost, the first audit in ASCII order.

    ``messages`` has one byte for each: the initial of its role, as a capital if its
    text is cut off, or ``-`` if it must be deleted.  Any other byte is a role that
    no place in the grammar fits.
    """
    tops = {"empty": _Top(0, 0, "", None)}
    for byte in messages:
        mark = chr(byte)
        role, extra = mark.lower(), TRUNCATED if mark.isupper() else 0
        best: dict[str, tuple] = {}

        def offer(state: str, cost: int, rank: int, edits: str, top: _Top) -> None:
            # Parents differ before their ends, so their ranks decide; then the new edits do.
            if state not in best or (cost, rank, edits) < best[state][:3]:
                best[state] = cost, rank, edits, top

        for state, cost, rank, edits, top in _with_inserts(tops):
            offer(state, cost + DELETE, rank, edits + "D", top)
            if mark == "-":
                continue
            for fit, after in GRAMMAR[state].items():
                if fit == role:
                    offer(after, cost + extra, rank, edits + "K", top)
                elif fit in INSERTED:
                    offer(after, cost + extra + REROLE, rank, edits + "R", top)
        places = sorted(best, key=lambda state: best[state][1:3])
        tops = {}
        for place, state in enumerate(places):
            cost, _, edits, top = best[state]
            recent, older = top.recent + edits, top.older
            if len(recent) >= LINK:
                recent, older = "", (older, recent)
            tops[state] = _Top(cost, place, recent, older)
    ends = [(cost, rank, edits, top) for state, cost, rank, edits, top in _with_inserts(tops)
            if state in ACCEPTED]
    cost, _, edits, top = min(ends, key=lambda end: end[:3])
    return cost, top.audit() + edits


def edits_by_message(messages: int, audit: str) -> Iterator[tuple[int, str, str]]:
    """``(place, edits, roles)`` of each message, from 1, that was not just kept.

    ``edits`` are the insertions before the message and its own edit, and behind the
    last message also those at the end; ``roles`` has the initial that each edit
    gives, or ``-`` for a deletion.  The audit determines them: with an odd number
    of messages left, the first is the system's.
    """
    left = len(audit) - audit.count("D")
    given = -(left % 2)  # counts the messages from the first user message on
    place, start, roles = 1, 0, ""
    for end, edit in enumerate(audit, 1):
        if edit == "D":
            roles += "-"
        else:
            roles += "s" if given < 0 else "ua"[given % 2]
            given += 1
        if end < len(audit) and (edit == "I" or place == messages):
            continue
        if audit[start:end] != "K":
            yield place, audit[start:end], roles
        place, start, roles = place + 1, end, ""
