"""Groups of near-duplicate documents.

1. Every distinct set of word shingles gets a SetSketch. Documents with equal sets are one
   node from here on, so copies cost nothing.
2. Sets that agree on all registers of a band meet. Those whose sketches agree often enough for
   the threshold are tied, so that a passage shared by many texts ties none of them. Connected
   ties form neighbourhoods in which all similar sets meet.
3. Each neighbourhood is compared in blocks of bounded size, spread over tasks. A joint
   likelihood estimate from the sketches rules out most pairs; the rest are confirmed on
   their full sets. A block reports a spanning star of what it linked, never its pairs.
4. The links of all blocks are connected into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.setsketch import REGISTERS, may_reach, sketch
from ledgerloom.llm.staging import stage

SHINGLE_WORDS = 5
BANDS = 88
BAND_REGISTERS = 8
#: Bounds of a block: sets, and shingles in all of them (one larger set is a block of its own).
BLOCK_SETS = 1000
BLOCK_SHINGLES = 300_000

#: Registers of each band. A register may serve several bands.
_BANDS = np.stack([np.random.default_rng(band).choice(REGISTERS, BAND_REGISTERS, replace=False)
                   for band in range(BANDS)])
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], np.uint64)

Batches = Iterator[pa.RecordBatch]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: one row per input row.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text's set
    holds its distinct runs of five words, or all its words if it has fewer. Two documents are
    linked if their sets' intersection is at least ``threshold`` of their union. The component
    id is the smallest id that links lead to; the document of that id is kept.

    Ids are integers. Null texts and texts without words have empty sets and no links. Rows
    that repeat an id share its fate through their texts. A row without an id takes its
    component from rows with the same set, or else has none and is kept. An empty table gives
    an empty result; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shingled = stage(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, key binary, registers binary"),
                     "sketches")
    nodes = stage(shingled.where("doc_id is not null and key is not null").groupBy("key")
                  .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                       F.first("registers").alias("registers")), "nodes")

    bands = nodes.select("node", "registers").mapInArrow(_bands, "band long, node long")
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = bands.join(shared.select("band"), "band").join(nodes, "node")
    ties = (_meetings(met.withColumnRenamed("band", "group"))
            .repartition(*MEETING).sortWithinPartitions(*MEETING)
            .select(*MEETING, "own", "node", "n_shingles", "registers").mapInArrow(_tied(threshold), "a long, b long"))
    links = _confirmed_links(docs, nodes, connected_components(ties), threshold)

    groups = connected_components(links)
    of_key = (nodes.join(groups, "node", "left")
              .select("key", F.coalesce("component", "node").alias("component_id")))
    found = shingled.select("doc_id", "n_shingles", "key").join(of_key, "key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


MEETING = ["group", "low", "high"]


def _meetings(members: DataFrame) -> DataFrame:
    """``members(group, node, n_shingles, registers)`` split into blocks of bounded size. A set meets those
    of its own block (``low = high``), and those of each other block, once."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = members.groupBy("group").agg(blocks.cast("int").alias("blocks"))
    members = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select("node", "group", "n_shingles", "registers", "own",
                          F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _confirmed_links(docs: DataFrame, nodes: DataFrame, hoods: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect whatever is similar within each neighbourhood."""
    members = nodes.join(hoods.withColumnRenamed("component", "group"), "node")
    meetings = stage(_meetings(members.select("group", "node", "n_shingles", "registers")), "meetings")
    # Rows that repeat an id may hold other texts; the node's own has its number of shingles and its sketch.
    texts = docs.join(meetings, F.col("doc_id") == F.col("node"))
    return (texts.select(*MEETING, "own", "node", "n_shingles", "registers", "text")
            .repartition(*MEETING).sortWithinPartitions(*MEETING).mapInArrow(_linked(threshold), "a long, b long"))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * _MIX[k]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _sketches(batches: Batches) -> Batches:
    for batch in batches:
        sizes, keys, registers = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            registers.append(sketch(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "key", "registers"])


def _bands(batches: Batches) -> Batches:
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
        bands = np.empty((len(registers), BANDS), np.uint64)
        for band, chosen in enumerate(_BANDS):
            mixed = np.full(len(registers), band + 1, np.uint64)
            for register in chosen:
                mixed = (mixed ^ registers[:, register]) * _MIX[0]
                mixed ^= mixed >> np.uint64(29)
            bands[:, band] = mixed
        nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(bands.ravel().view(np.int64)), pa.array(nodes)], ["band", "node"])


def _tied(threshold: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for meeting, rows in groupby(_rows(batches), lambda row: row[:3]):
            own, nodes, sizes, registers = zip(*(row[3:] for row in rows), strict=True)
            yield _edges(likely_links(np.array(own), np.array(nodes), np.array(sizes), np.frombuffer(b"".join(registers), np.uint16)
                                      .reshape(-1, REGISTERS), threshold, within=meeting[1] == meeting[2]))
    return run


def _linked(threshold: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for meeting, rows in groupby(_rows(batches), lambda row: row[:3]):
            sets = [(own, node, np.frombuffer(registers, np.uint16), found) for *_, own, node, size, registers, text in rows
                    if len(found := shingles(text)) == size]
            yield _edges(spanning_links(sets, threshold, within=meeting[1] == meeting[2]))
    return run


def _rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def likely_links(own: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, registers: np.ndarray, threshold: float,
                 within: bool = True) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that may be similar, going by their sketches: two registers agree
    at least as often as the sets' similarity, so similar sets have fewer in common than ``least`` once in
    millions of times."""
    least = REGISTERS * threshold - 5 * (REGISTERS * threshold * (1 - threshold)) ** 0.5
    order = np.lexsort((nodes, sizes))
    own, nodes, sizes, registers = own[order], nodes[order], sizes[order], registers[order]
    ends = np.searchsorted(sizes, sizes / threshold + 1e-9, "right")
    group = np.arange(len(nodes))
    for i, end in enumerate(ends):
        near = np.arange(i + 1, end)
        near = near[(group[near] != group[i]) & (within | (own[near] != own[i]))]
        near = near[np.count_nonzero(registers[near] == registers[i], axis=1) >= least]
        if len(near):
            group[np.isin(group, group[near])] = group[i]
    return _stars(nodes, group)


def _stars(nodes: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Every node of a group with the smallest of it."""
    lowest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, nodes)
    return [(int(a), int(b)) for a, b in zip(nodes, lowest[group], strict=True) if a != b]


def spanning_links(rows: list[tuple[int, int, np.ndarray, np.ndarray]], threshold: float,
                   within: bool = True) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block as (larger node, smallest of its group).

    ``rows`` holds (block, node, registers, shingles); with ``within`` false only sets of
    different blocks are compared.
    """
    if len(rows) < 2:
        return []
    rows = sorted(rows, key=lambda r: (len(r[3]), r[1]))
    own = np.array([r[0] for r in rows])
    nodes = np.array([r[1] for r in rows], np.int64)
    registers = np.stack([r[2] for r in rows])
    sizes = np.array([len(r[3]) for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.concatenate([r[3] for r in rows]), return_inverse=True)
    held = np.zeros(ids.max() + 1, bool)
    group = np.arange(len(rows))
    for i in range(len(rows) - 1):
        # Sets come in order of size, so those small enough to reach the threshold follow directly.
        end = np.searchsorted(sizes, sizes[i] / threshold + 1e-9, "right")
        near = np.arange(i + 1, end)
        near = near[(group[near] != group[i]) & (within | (own[near] != own[i]))]
        if len(near):
            near = near[may_reach(threshold, registers[i], sizes[i], registers[near], sizes[near])]
        if not len(near):
            continue
        mine = ids[starts[i]:starts[i + 1]]
        held[mine] = True
        for j in near:
            if group[j] == group[i]:
                continue
            both = np.count_nonzero(held[ids[starts[j]:starts[j + 1]]])
            if both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9:
                group[group == group[j]] = group[i]
        held[mine] = False
    return _stars(nodes, group)
