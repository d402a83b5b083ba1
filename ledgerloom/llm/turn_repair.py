"""Cheapest repair of a conversation's order of speakers.

A conversation in order may open with the system and then alternates between user and
assistant, ending with the assistant. A small automaton checks that, so the cheapest way to
finish from any turn is a vector with one cost for each of its states. Once the least cost is
taken off, only a few dozen such vectors exist, whatever the conversation. How a block of
``BLOCK`` turns changes each of them is worked out beforehand for every possible block (the
method of the Four Russians, Masek and Paterson, 1980). A conversation is then read backward,
one lookup a block, and only the vectors between blocks are kept. To write down the edits, each
block is opened again from its end, which shows every cheapest edit at every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
BLOCK = 4

#: States: nothing said yet; the system has spoken; the user has; the assistant has.
STATES = 4
#: Which state a speaker's initial leads to, and what each state lacks: the speaker and the state after.
SPEAKS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
LACKS = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
ENDS = np.array([0, 2 * INSERT, INSERT, 0])

#: Kinds of turn: the initials s, u, a and any other, whole and then truncated; last, one that has to go.
INITIALS = "sua?"
MUST_GO = 2 * len(INITIALS)
KINDS = MUST_GO + 1

#: Runs of anything but ASCII white space, and marks that end a sentence.
BLANK = r"^[\x20\x09-\x0D]*$"
CLOSED = r"[.!?][\x20\x09-\x0D]*$"

Batches = Iterator[pa.RecordBatch]
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def before(kind: int, after: np.ndarray) -> np.ndarray:
    """Least cost from each state with a turn of ``kind`` ahead, given the costs behind it."""
    cost = after + DELETE
    if kind != MUST_GO:
        extra = KEEP_TRUNCATED * (kind >= len(INITIALS))
        for state in range(STATES):
            kept = SPEAKS[state].get(INITIALS[kind % len(INITIALS)])
            if kept is not None:
                cost[state] = min(cost[state], extra + after[kept])
            cost[state] = min(cost[state], RELABEL + extra + after[LACKS[state][1]])
    for _ in range(STATES):
        cost = np.minimum(cost, INSERT + cost[[state for _, state in LACKS]])
    return cost


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All vectors with least cost 0, that of an ended conversation first; and for each of them and each
    block of kinds (as digits of a number), the vector before the block and what the block adds."""
    vectors, number, steps = [ENDS], {tuple(ENDS): 0}, []
    for vector in vectors:  # grows while new ones are found
        for kind in range(KINDS):
            cost = before(kind, vector)
            key = tuple(cost - cost.min())
            if key not in number:
                number[key] = len(vectors)
                vectors.append(cost - cost.min())
            steps.append((number[key], cost.min()))
    to, adds = np.array(steps).reshape(len(vectors), KINDS, 2).transpose(2, 0, 1)
    block_to, block_adds = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # one more kind in front of each block
        block_adds = (block_adds[:, None, :] + adds[block_to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return np.array(vectors), block_to, block_adds


def cheapest_edits(kinds: bytes | bytearray) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: K(eep), R(ename the speaker), D(elete) or I(nsert).
    Of equally cheap ones, the alphabetically first."""
    vectors, block_to, block_adds = tables()
    cuts = range(len(kinds) % BLOCK, len(kinds), BLOCK)
    total, number, ends = 0, 0, []
    for cut in reversed(cuts):
        code = 0
        for kind in kinds[cut:cut + BLOCK]:
            code = code * KINDS + kind
        ends.append(number)
        total += int(block_adds[number, code])
        number = int(block_to[number, code])
    first = [vectors[number]]
    for kind in reversed(kinds[:len(kinds) % BLOCK]):
        first.append(before(kind, first[-1]))
    edits: list[str] = []
    state = _trace(kinds[:len(kinds) % BLOCK], first, 0, edits)
    for cut in cuts:
        block = kinds[cut:cut + BLOCK]
        costs = [vectors[ends.pop()]]
        for kind in reversed(block):
            costs.append(before(kind, costs[-1]))
        state = _trace(block, costs, state, edits)
    while ENDS[state]:
        edits.append("I")
        state = LACKS[state][1]
    return total + int(first[-1][0]), "".join(edits)


def _trace(kinds: bytes | bytearray, costs: list[np.ndarray], state: int, edits: list[str]) -> int:
    """Adds the edits of a block and gives the state after it. ``costs`` runs from its end to its start."""
    for at, kind in enumerate(kinds):
        here, after = costs[len(kinds) - at], costs[len(kinds) - at - 1]
        while here[state] != DELETE + after[state]:
            lacks = LACKS[state][1]
            if here[state] == INSERT + here[lacks]:
                edits.append("I")
                state = lacks
                continue
            extra = KEEP_TRUNCATED * (kind >= len(INITIALS))
            kept = SPEAKS[state].get(INITIALS[kind % len(INITIALS)])
            keep = kept is not None and here[state] == extra + after[kept]
            edits.append("K" if keep else "R")
            state = kept if keep else lacks
            break
        else:
            edits.append("D")
    return state


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair and the SHA-256 of the repaired turns.

    ``turns`` needs ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other columns are
    not read. Turns are taken in order of ``turn``, null first, and those with equal numbers in order
    of role and text. A null role or text is read as one blank, and rows without a ``conv_id`` are one
    conversation. An empty table gives no rows.

    ``gaps`` counts the numbers missing between the first and the last turn. A turn is ``blank``, or
    else a ``duplicate`` of an earlier one, or else ``truncated`` if it ends without ``.``, ``!`` or
    ``?``. ``illegal`` counts neighbours whose roles don't begin with su, ua or au. ``audit`` has a
    letter for each edit (see :func:`cheapest_edits`). The digest is that of ``role:text`` lines.
    """
    return _in_order(turns).mapInArrow(_reports, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair, numbered from 0, each with the edit that
    kept, renamed or inserted it. Reads ``turns`` as :func:`repair_reports` does."""
    return _in_order(turns).mapInArrow(_turns, TURNS)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's facts, one small row for all copies of a turn, and then its texts, both in order.

    The edits are thus known before the first text arrives, and texts are never held together, so a
    long conversation needs memory for its edits only. Copies are counted before they meet.
    """
    def known(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" "))

    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), known("role").alias("role"),
                         known("text").alias("text"))
    same = F.concat_ws(":", "conv_id", F.length("role"), "role", "text")
    turns = turns.withColumns({"start": F.substring("text", 1, 64), "same": F.unhex(F.sha2(same, 256))})
    order = ["turn", "role", "start", "same"]
    fault = F.when(F.col("text").rlike(BLANK), "blank").when(~F.col("text").rlike(CLOSED), "truncated")
    facts = (turns.select("conv_id", *order, fault.alias("fault"))
             .groupBy("conv_id", *order, "fault").agg(F.count(F.lit(1)).alias("copies")))
    first = facts.groupBy("same").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    facts = facts.join(first, "same").withColumn("is_first", F.col("first.turn").eqNullSafe(F.col("turn")))
    both = facts.select("conv_id", F.lit(0).alias("part"), *order, "fault", "copies", "is_first",
                        F.lit(None).cast("string").alias("text")).unionByName(
        turns.select("conv_id", F.lit(1).alias("part"), *order, "text"), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *order)
            .select("conv_id", "part", "turn", "role", "fault", "copies", "is_first", "text"))


def _conversations(batches: Batches) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """For each conversation its report and its repaired turns (edit, role, text), to be read at once."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, own in groupby(rows, itemgetter(0)):
        parts = groupby(own, itemgetter(1))
        report, audit = _report(next(parts)[1])
        yield {"conv_id": conv_id} | report, _repaired(audit, (row for _, part in parts for row in part))


def _report(facts: Iterator[tuple]) -> tuple[dict, str]:
    counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    kinds, last, low, high, numbers = bytearray(), None, None, None, 0
    for _, _, turn, role, fault, copies, is_first, _ in facts:
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        initial = role[:1]
        counts["illegal"] += copies - 1 + (last is not None and last + initial not in ("su", "ua", "au"))
        last = initial
        repeats = 0 if fault == "blank" else copies - is_first
        counts["duplicate"] += repeats
        if fault:
            counts[fault] += copies - repeats
        if fault != "blank" and is_first:
            at = INITIALS.find(initial) if initial in ("s", "u", "a") else len(INITIALS) - 1
            kinds.append(at + len(INITIALS) * (fault == "truncated"))
            copies -= 1
        kinds += bytes([MUST_GO]) * copies
    if numbers:
        counts["gaps"] = high - low + 1 - numbers
    counts["cost"], audit = cheapest_edits(kinds)
    return counts | {"audit": audit}, audit


def _repaired(audit: str, texts: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    state = 0
    for edit in audit:
        role, text = LACKS[state][0], ""
        if edit != "I":
            *_, said_by, _, _, _, text = next(texts)
            role = said_by if edit == "K" else role
        if edit != "D":
            state = SPEAKS[state][role[0]]
            yield edit, role, text


def _reports(batches: Batches) -> Batches:
    def report(found: dict, turns: Iterator[tuple[str, str, str]]) -> dict:
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
        return found | {"repaired_sha256": digest.hexdigest()}

    return _batched((report(*one) for one in _conversations(batches)), REPORT)


def _turns(batches: Batches) -> Batches:
    return _batched(({"conv_id": found["conv_id"], "place": place, "edit": edit, "role": role, "text": text}
                     for found, turns in _conversations(batches)
                     for place, (edit, role, text) in enumerate(turns)), TURNS)


def _batched(rows: Iterator[dict], columns: str, most: int = 1000) -> Batches:
    kinds: dict[str, Callable[[], pa.DataType]] = {"long": pa.int64, "string": pa.string}
    schema = pa.schema([(name, kinds[kind]()) for name, kind in (c.split() for c in columns.split(", "))])
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)
