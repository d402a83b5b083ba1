"""Conversation repair against a plain search of all edits. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.turn_repair import INITIALS, MUST_GO, cheapest_edits, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, copies string, same int"
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(kinds: bytes) -> tuple[int, str]:
    """Least (cost, edits) of all ways to reach an order of speakers (s?(ua)+)?."""
    @cache
    def finish(at: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(kinds) and last in ("", "a") else []

        def add(cost, edit, rest):
            ways.append((cost + rest[0], edit + rest[1]))

        if inserted < 3:
            for role in "ua":
                if role in LEGAL[last]:
                    add(3, "I", finish(at, role, inserted + 1))
        if at < len(kinds):
            add(4, "D", finish(at + 1, last, 0))
            if kinds[at] != MUST_GO:
                extra = 3 * (kinds[at] >= len(INITIALS))
                for role in "sua":
                    if role in LEGAL[last]:
                        if role == INITIALS[kinds[at] % len(INITIALS)]:
                            add(extra, "K", finish(at + 1, role, 0))
                        if role != "s":
                            add(3 + extra, "R", finish(at + 1, role, 0))
        return min(ways, default=(10**6, ""))
    return finish(0, "", 0)


@settings(max_examples=400, deadline=None)
@given(st.binary(max_size=14).map(lambda b: bytes(c % (MUST_GO + 1) for c in b)))
def test_blocks_find_the_first_of_the_cheapest_repairs(kinds):
    assert cheapest_edits(kinds) == plain_repair(kinds)


def test_reports_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi!"),
        # Out of order, one turn repeated, one blank, one without an end, and a number that is missing.
        (2, 5, "assistant", "Yes. "), (2, 1, "user", "Well?"), (2, 2, "user", "Well?"), (2, 3, "user", "\t\n"), (2, 6, "user", "So"),
        (3, None, None, None), (3, None, "user", "A."), (3, 9, "tool", "B."),
        (None, 1, "user", "C."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert found[1][1:8] == (2, 0, 0, 0, 0, 0, "KKK")
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Hi!").hexdigest()
    assert found[2][1:8] == (1, 1, 1, 1, 2, 12, "KDDKD")
    assert found[3][1:8] == (0, 1, 0, 0, 2, 7, "DKR")
    assert found[None].audit == "KI"

    texts = {(r.conv_id, r.place): (r.edit, r.role, r.text) for r in repaired_turns(turns).collect()}
    assert texts[2, 1] == ("K", "assistant", "Yes. ")
    assert texts[3, 1] == ("R", "assistant", "B.")
    assert texts[None, 1] == ("I", "assistant", "")
    assert len(texts) == 3 + 2 + 2 + 2


def test_long_conversations_repeated_turns_and_empty_tables(spark):
    turns = [(1, k // 3, "user" if k % 2 else "assistant", f"{k}. " + "word " * 50) for k in range(1999)]
    turns += [(2, 7, "user", "Same.")] * 500 + [(3, 0, "user", "x" * 2_000_000 + "!"), (3, 1, "assistant", "Long.")]
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)).collect()}
    assert len(found[1].audit.replace("I", "")) == 1999 and found[1].truncated == 1999
    assert (found[2].duplicate, found[2].illegal, found[2].audit) == (499, 499, "K" + "D" * 499 + "I")
    assert found[3].audit == "KK"
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
