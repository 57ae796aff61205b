"""Repair of conversations whose turns don't alternate.

A good conversation is empty, or user and assistant take turns, perhaps after a
system message. Generalised LR parsing with repairs finds the cheapest way
there: all stacks that the parser could have by now are read side by side, their
lower parts shared, and each turn may be kept, given another role or deleted,
and missing turns inserted. Of equal stacks the one with the smallest cost goes
on, then the one whose edits come first in the alphabet.

Conversations are cut into slices, so that one of any length is read by many
tasks. A slice tells the cost from every stack to every other; a conversation's
slices are then joined from the last to the first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_path

SPACES = " \t\n\v\f\r"
SLICE_ROWS, SLICE_CHARS = 1024, 4 << 20
RECAST, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; an unfinished turn that stays costs extra

# Parser states of the grammar
#   conversation = nothing | turns | s turns;  turns = pair | turns pair;  pair = u a
# by the first letters of the roles.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (5, "u"): 2, (6, "u"): 2}
REDUCE = {3: (2, "pair"), 4: (1, "turns"), 7: (2, "turns")}
GOTO = {(0, "pair"): 4, (0, "turns"): 5, (1, "pair"): 4, (1, "turns"): 6, (5, "pair"): 7, (6, "pair"): 7}
COMPLETE = {0, 5, 6}

Stack = tuple  # a state and the stack below it, which other stacks may share
START: Stack = (0, None)


@lru_cache(None)
def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after one more turn, or None if the grammar has no place for it."""
    if (stack[0], role) not in SHIFT:
        return None
    stack = (SHIFT[stack[0], role], stack)
    while stack[0] in REDUCE:
        size, phrase = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], phrase], stack)
    return stack


def reachable() -> list[Stack]:
    found = [START]
    for stack in found:
        found += [s for s in (shift(stack, r) for r in "sua") if s and s not in found]
    return found


STACKS = reachable()


def offer(tops: dict, stack: Stack | None, cost: int, audit: str) -> bool:
    """Merge a stack into those reached so far; whether it is new or better."""
    better = stack is not None and (stack not in tops or (cost, audit) < tops[stack])
    if better:
        tops[stack] = cost, audit
    return better


def with_inserts(tops: dict) -> dict:
    tops, todo = dict(tops), list(tops)
    while todo:
        stack = todo.pop()
        cost, audit = tops[stack]
        todo += [s for s in (shift(stack, r) for r in "ua") if offer(tops, s, cost + INSERT, audit + "I")]
    return tops


@lru_cache(1 << 16)
def read(roles: str, faults: str, start: Stack) -> dict[Stack, tuple[int, str]]:
    """Cheapest edits of some turns from one stack to every other. Inserted turns
    stand before a turn, never after the last one."""
    tops = {start: (0, "")}
    for role, fault in zip(roles, faults):
        before, tops = with_inserts(tops), {}
        for stack, (cost, audit) in before.items():
            offer(tops, stack, cost + DELETE, audit + "D")
            if fault in "-t":
                stays = cost + (UNFINISHED if fault == "t" else 0)
                offer(tops, shift(stack, role), stays, audit + "K")
                for other in "ua":
                    offer(tops, shift(stack, other), stays + RECAST, audit + "R")
    return tops


@lru_cache(None)
def closing(stack: Stack) -> tuple[int, str]:
    """The cheapest inserts that complete a conversation."""
    return min(edits for top, edits in with_inserts({stack: (0, "")}).items() if top[0] in COMPLETE)


def join_slices(tables: list[dict[Stack, dict[Stack, tuple[int, str]]]]) -> tuple[int, list[tuple[Stack, str]]]:
    """Total cost, and for every slice its first stack and its edits.

    Edits of one slice are never the beginning of others, as each ends with the
    edit of its last turn; so the order of what follows settles equal ones."""
    ends = {s: closing(s) for s in STACKS}
    order = sorted({audit for _, audit in ends.values()})
    after = {s: (cost, order.index(audit)) for s, (cost, audit) in ends.items()}
    choices = []
    for table in reversed(tables):
        best = {start: min((cost + after[end][0], audit, after[end][1], STACKS.index(end))
                           for end, (cost, audit) in edits.items()) for start, edits in table.items()}
        order = sorted({x[1:3] for x in best.values()})
        after = {start: (x[0], order.index(x[1:3])) for start, x in best.items()}
        choices.append(best)
    stack, pieces = START, []
    for best in reversed(choices):
        _, audit, _, end = best[stack]
        pieces.append((stack, audit))
        stack = STACKS[end]
    pieces[-1] = pieces[-1][0], pieces[-1][1] + closing(stack)[1]
    return after[START][0], pieces


def cut(batches: Iterable[pa.RecordBatch], limit: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Sorted turns as slices of up to ``limit`` turns of one conversation. ``opens`` tells that no
    other task can hold an earlier slice of it."""
    number, first, held, size, key = TaskContext.get().partitionId() << 32, True, [], 0, None

    def piece(opens: bool) -> pa.RecordBatch:
        roles, texts, initials, faults = zip(*held)
        return pa.RecordBatch.from_pydict({
            "slice": pa.array([number], pa.int64()), "opens": [opens], "conv_id": pa.array([key], pa.int64()),
            "roles": pa.array([roles], pa.list_(pa.string())), "texts": pa.array([texts], pa.list_(pa.string())),
            "initials": ["".join(initials)], "faults": ["".join(faults)]})

    opens, out = False, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "initial", "fault")]
        for conversation, *turn in zip(*columns):
            if held and (conversation != key or len(held) == limit or size > SLICE_CHARS):
                out.append(piece(opens))
                opens, number, held, size = conversation != key, number + 1, [], 0
            key = conversation
            held.append(turn)
            size += len(turn[1])
            if len(out) == 1000:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out = []
    if held:
        out.append(piece(opens))
    if out:
        yield from pa.Table.from_batches(out).combine_chunks().to_batches()


def weigh(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of every slice, from each stack that it may begin with."""
    for rows in batches:
        out = []
        for x in rows.itertuples():
            faults = list(x.faults)
            for place in x.repeated if x.repeated is not None else ():
                faults[place] = "b" if faults[place] == "b" else "d"
            faults = "".join(faults)
            edits = [(STACKS.index(start), STACKS.index(end), *found) for start in (STACKS[:1] if x.opens else STACKS)
                     for end, found in read(x.initials, faults, start).items()]
            pairs = [a + b for a, b in zip(x.initials, x.initials[1:])]
            out.append((x.conv_id, x.slice, x.initials[0], x.initials[-1], faults.count("b"), faults.count("d"),
                        faults.count("t"), sum(p not in ("su", "ua", "au") for p in pairs), edits))
        yield pd.DataFrame(out, columns=["conv_id", "slice", "first", "last", "blank", "duplicate", "truncated",
                                         "illegal", "edits"])


def settle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join each conversation's slices: its figures, and the edits of every slice."""
    for rows in batches:
        out = []
        for conversation, slices in zip(rows["conv_id"], rows["slices"]):
            slices, tables = sorted(slices, key=lambda s: s["slice"]), []
            for s in slices:
                table: dict = {}
                for e in s["edits"]:
                    table.setdefault(STACKS[e["start"]], {})[STACKS[e["end"]]] = e["cost"], e["audit"]
                tables.append(table)
            cost, pieces = join_slices(tables)
            illegal = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(slices, slices[1:]))
            out.append((conversation, *(sum(s[c] for s in slices) for c in ("blank", "duplicate", "truncated")),
                        illegal + sum(s["illegal"] for s in slices), cost, "".join(audit for _, audit in pieces),
                        [(s["slice"], stack[0] == 2, audit) for s, (stack, audit) in zip(slices, pieces)]))
        yield pd.DataFrame(out, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                         "pieces"])


def apply_edits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that the edits of a slice leave."""
    for rows in batches:
        out = []
        for x in rows.itertuples():
            turns, asked, old = [], x.asked, iter(zip(x.roles, x.texts))
            for edit in x.audit:
                role, text = ("", "") if edit == "I" else next(old)
                if edit == "D":
                    continue
                if edit != "K":
                    role = "assistant" if asked else "user"
                asked = role[:1] == "u"
                turns.append((role, text))
            out.append((x.conv_id, x.slice, turns))
        yield pd.DataFrame(out, columns=["conv_id", "slice", "turns"])


def repair(turns: DataFrame, slice_rows: int = SLICE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns are taken in order of ``turn`` with nulls
    first, then of role and text. A null role or text counts as a space, and a
    null ``conv_id`` names a conversation like any other.

    Returns two frames. The first has a row per conversation: ``conv_id``,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns
    by their first fault: without text, the same role and text as an earlier one, no
    final mark), ``illegal`` (neighbours whose roles may not meet), ``cost`` and
    ``audit``, a letter per edit: K keeps a turn, R gives it the other role, D
    deletes it, I inserts one. The second holds the repaired turns: ``conv_id``,
    ``slice`` and ``place`` (their order), ``role`` and ``text``. A task handles up to
    ``slice_rows`` turns of a conversation at a time."""
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    initial, core = F.substring("role", 1, 1), F.rtrim("text", F.lit(SPACES))
    marked = rows.withColumns({
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        "fault": F.when(core == "", "b").when(F.right(core, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")})
    order = ["conv_id", "turn", "role", "text"]
    path = work_path(spark, "slices")
    (marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        partial(cut, limit=slice_rows), "slice long, opens boolean, conv_id long, roles array<string>, texts array<string>, initials string, "
             "faults string").write.parquet(path))
    slices = spark.read.parquet(path)

    # Copies are found by digest, so that no text travels again.
    seen = slices.select("slice", "conv_id", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "said")) \
        .select("slice", "place", F.unhex(F.sha2(F.concat_ws("\0", F.col("conv_id").cast("string"), "said.roles",
                                                           "said.texts"), 256)).alias("same"))
    at = F.struct("slice", "place")
    first = seen.groupBy("same").agg(F.min(at).alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = seen.join(first, "same").where(at > F.col("first")).groupBy("slice") \
        .agg(F.collect_list("place").alias("repeated"))
    weighed = slices.select("slice", "opens", "conv_id", "initials", "faults").join(repeated, "slice", "left") \
        .mapInPandas(weigh, "conv_id long, slice long, first string, last string, blank long, duplicate long, "
                            "truncated long, illegal long, edits array<struct<start int, end int, cost long, audit string>>")
    path = work_path(spark, "repairs")
    weighed.groupBy("conv_id").agg(F.collect_list(F.struct(*[c for c in weighed.columns if c != "conv_id"]))
                                   .alias("slices")) \
        .mapInPandas(settle, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                             "audit string, pieces array<struct<slice long, asked boolean, audit string>>") \
        .write.parquet(path)
    repairs = spark.read.parquet(path)

    gaps = rows.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = repairs.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    repaired = (slices.select("slice", "conv_id", "roles", "texts")
                .join(repairs.select(F.inline("pieces")), "slice")
                .mapInPandas(apply_edits, "conv_id long, slice long, turns array<struct<role string, text string>>")
                .select("conv_id", "slice", F.posexplode("turns").alias("place", "said"))
                .select("conv_id", "slice", "place", "said.role", "said.text"))
    return report, repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of every repaired conversation (``conv_id``, ``repaired_sha256``), written as lines
    ``role:text``. Such a digest can only be computed from start to end, so a task reads
    a conversation's turns one after another, but holds none of them."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state and conversation == key:
                    state.update(b"\n")
                else:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = conversation, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            yield rows(done)
        yield rows([(key, state.hexdigest())] if state else [])

    def rows(found: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                           pa.array([x[1] for x in found], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "slice", "place")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))
