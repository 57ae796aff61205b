"""Similarity join of word shingle sets by partitioning the universe.

Hashing deals all shingles to the segments of a size band. Sets that are similar
differ in few shingles, so some segments hold the same subset in both, or subsets
that differ by one. Each set is therefore listed under the subsets of its
segments and, in some of them, under what is left after deleting any one shingle.
A cost estimate decides how many segments there are, which of them get deletions,
and how many may be left out; every set leaves out its smallest subsets, which
unrelated sets share by chance. Full sets confirm every candidate."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components, lowest_reachable
from quire.llm.near_dedup import link_groups, marked, shingle_sets, similar_sets
from quire.llm.text import mix, slices, utf8
from quire.session import work_path

#: What it costs, in listed subsets, if a set meets unrelated ones.
CHANCE_MEETING = 300


#: Shingles per class, in the largest sets, whose counts tell most sets apart before their shingles are compared.
CLASS_SHINGLES = 12
#: Two counts modulo 16 as codes of eight bits that differ in as many places as the counts lie apart on a circle.
CIRCLE = np.array([(1 << v) - 1 if v <= 8 else 256 - (1 << v - 8) for v in range(16)], np.uint8)
CIRCLES = np.stack([np.tile(CIRCLE, 16), np.repeat(CIRCLE, 16)], axis=1)
#: Mark of subsets that only count towards ``needed``.
LEFT_OUT = 2
#: Documents with the same subset that are compared at once.
PART = 1024
#: Bytes of class counts that are compared at once.
PAIR_BYTES = 8 << 20


class Plan(NamedTuple):
    """Segments of a band: ``exact`` ones, then ``deleting`` ones; each set leaves out ``spare``."""

    exact: int
    deleting: int
    spare: int


@lru_cache(None)
def band_start(band: int) -> int:
    """The smallest size in a band. Sets with 80 percent in common lie in the same or neighbouring bands."""
    return 1 if band == 0 else -(-5 * band_start(band - 1) // 4)


@lru_cache(None)
def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(None)
def allocate(band: int) -> Plan | None:
    """The cheapest segments for pairs whose larger set lies in ``band``; None
    if such pairs can only be equal.

    Two sets of up to n shingles differ in at most 2n/9. An exact segment is lost with one
    difference, a deleting one with two; after the worst choice of lost segments,
    one more than both sets leave out must remain."""
    largest = band_start(band + 1) - 1
    apart = 2 * largest // 9
    if not apart:
        return None

    def cost(plan: Plan) -> float:
        size = 0.9 * largest / (plan.exact + plan.deleting)
        small = math.exp(-size) * (plan.exact + plan.deleting * (1 + size))  # that have no shingle left
        tail = 1 - sum(math.exp(-small) * small ** i / math.factorial(i) for i in range(plan.spare + 1))
        return plan.exact + plan.deleting * (1 + size) + CHANCE_MEETING * tail

    plans = [Plan(apart + 1 + 2 * spare, 0, spare) for spare in range(min(apart, 100) + 1)]
    plans += [Plan(exact, (apart - exact) // 2 + 1 + 2 * spare, spare) for exact in range(0, apart + 1, 1 + apart // 20)
              for spare in range(min(apart // 2, 20) + 1)]
    return min(plans, key=cost)


def listed(sets: list[np.ndarray], band: int, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the subsets under which some sets are listed in a band, and whose they are.
    The last bit of a key tells whether the band is odd, the one before it whether the set leaves this subset out."""
    segments = plan.exact + plan.deleting
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    segment = ((values >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    cell = owner * segments + segment
    order = np.argsort(cell, kind="stable")
    counts = np.bincount(cell, minlength=len(sets) * segments)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[order])])
    ends = np.cumsum(counts)
    subsets = sums[ends] - sums[ends - counts]
    left_out = np.zeros((len(sets), segments), bool)
    if plan.spare:
        smallest = np.argpartition(counts.reshape(-1, segments), plan.spare - 1, axis=1)[:, :plan.spare]
        np.put_along_axis(left_out, smallest, True, axis=1)
    left_out = left_out.ravel()
    whole = np.flatnonzero(~left_out | (plan.deleting == 0))
    less = np.flatnonzero(~left_out[cell] & (segment >= plan.exact))
    place = np.concatenate([whole % segments, segment[less]]).astype(np.uint64)
    subset = np.concatenate([subsets[whole], subsets[cell[less]] - values[less]])
    marks = np.concatenate([left_out[whole], np.zeros(len(less), bool)]) * LEFT_OUT + band % 2
    keys = mix(subset ^ mix(place + np.uint64((band + 1) << 32))) & ~np.uint64(3) | marks.astype(np.uint64)
    return keys, np.concatenate([whole // segments, owner[less]])


def bands_of(size: int) -> list[int]:
    """The even and the odd band in which a set is listed."""
    return sorted((band_of(size), band_of(size) + 1), key=lambda b: b % 2)


def by_band(sets: list[np.ndarray]) -> dict[int, list[int]]:
    """Which of some sets are listed in each band."""
    bands: dict[int, list[int]] = {}
    for i, one in enumerate(sets):
        for band in bands_of(len(one)) if len(one) else ():
            bands.setdefault(band, []).append(i)
    return bands


def needed(size: int) -> list[int]:
    """How many listed subsets a set must share with others, in even and in odd bands.

    Where all segments are exact, two similar sets have more subsets in common than both leave out."""
    plans = [allocate(b) for b in bands_of(size)]
    return [1 + 2 * p.spare if p and not p.deleting else 1 for p in plans]


def class_counts(sets: list[np.ndarray], band: int) -> np.ndarray:
    """How many shingles some sets of a band have in each class, modulo 16 and two to a
    byte. Longer sets have more classes, so that their counts tell as much."""
    classes = 32 + 16 * -(-band_start(band + 1) // (16 * CLASS_SHINGLES))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate(sets) % np.uint64(classes)).astype(np.int64)
    counts = np.bincount(owner * classes + place, minlength=len(sets) * classes).reshape(len(sets), classes) % 16
    return (counts[:, ::2] + 16 * counts[:, 1::2]).astype(np.uint8)


def may_match(codes: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes and class counts allow the sets ``a`` and ``b`` to be similar. Two
    sets differ in at least as many shingles as their counts do."""
    x, y = sizes[a], sizes[b]
    apart = np.bitwise_count(codes[a] ^ codes[b]).sum(axis=-1, dtype=np.int64)
    return (9 * apart <= x + y) & (5 * np.minimum(x, y) >= 4 * np.maximum(x, y))


def link_runs(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between entries of equal keys (sorted) that may match, as few as
    connect them: each entry to the smallest id that it reaches."""
    a, b = [ids[:0]], [ids[:0]]
    here, step = np.arange(len(keys)), 1
    at_once = max(1, PAIR_BYTES // codes[:1].nbytes)
    while len(here):
        here = here[here + step < len(keys)]
        here = here[keys[here] == keys[here + step]]
        for i in range(0, len(here), at_once):
            part = here[i:i + at_once]
            part = part[may_match(codes, sizes, part, part + step)]
            a.append(ids[part])
            b.append(ids[part + step])
        if step % 32 == 0:  # bounds the links held
            nodes, roots = lowest_reachable(np.concatenate(a), np.concatenate(b))
            a, b = [nodes], [roots]
        step += 1
    nodes, roots = lowest_reachable(np.concatenate(a), np.concatenate(b))
    return nodes[nodes != roots], roots[nodes != roots]


def candidates(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents that are listed under the same
    subset and may match. ``sets`` has the ``id``, size (``n_shingles``), ``classes`` and ``needed`` of one document of each set."""

    subset = F.col("key").bitwiseAND(~LEFT_OUT)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, found = batch.column("doc_id").to_numpy(), shingle_sets(batch.column("text"), width)
            for band, members in by_band(found).items():
                if plan := allocate(band):
                    key, owner = listed([found[i] for i in members], band, plan)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[members][owner])],
                                                     ["key", "id"])

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries whose key has several, numbered within it."""
        keys, ids, before = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

        def numbered(count: int) -> pa.RecordBatch:
            same = keys & ~LEFT_OUT
            first = np.concatenate([[True], same[1:] != same[:-1]])
            start = np.flatnonzero(first)
            place = np.arange(len(keys)) - start[np.cumsum(first) - 1]
            place[:start[1] if len(start) > 1 else None] += before
            several = ~first
            several[:-1] |= ~first[1:]
            several[0] |= before > 0
            chosen = np.flatnonzero(several[:count])
            return pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in (keys, ids, place)], ["key", "id", "place"])

        for batch in batches:
            if batch.num_rows:
                keys, ids = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in ((keys, "key"), (ids, "id")))
                yield numbered(len(keys) - 1)  # the last entry waits, as more may follow
                run = int(np.searchsorted(keys & ~LEFT_OUT, keys[-1] & ~LEFT_OUT))
                before = len(keys) - 1 - run + (before if run == 0 else 0)
                keys, ids = keys[-1:], ids[-1:]
        if len(keys):
            yield numbered(1)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([rest, table]) if rest else table).combine_chunks()
            if table.num_rows:
                keys = table.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                yield from link(table.slice(0, cut))
                rest = table.slice(cut)  # may go on in the next batch
        if rest:
            yield from link(rest)

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes = (table.column(c).to_numpy() for c in ("key", "id", "n_shingles"))
        data, bounds = utf8(table.column("classes"))
        lengths = np.diff(bounds)
        for length in np.unique(lengths):  # the same for all entries of a key
            chosen = np.flatnonzero(lengths == length)
            codes = CIRCLES[data[bounds[chosen][:, None] + np.arange(length)]].reshape(len(chosen), -1).view(np.uint64)
            a, b = link_runs(keys[chosen], ids[chosen], sizes[chosen], codes)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found = (docs.mapInArrow(entries, "key long, id long").repartition(subset).sortWithinPartitions(subset)
             .mapInArrow(shared, "key long, id long, place long").withColumn("odd", F.col("key").bitwiseAND(1).cast("int")))
    # Few documents share enough subsets to be similar to any other.
    enough = (found.groupBy("id", "odd").count().join(sets, "id")
              .where(F.col("count") >= F.element_at("needed", F.col("odd") + 1))
              .withColumn("classes", F.element_at("classes", F.col("odd") + 1)).drop("count", "needed"))
    found = found.where(F.col("key").bitwiseAND(LEFT_OUT) == 0)
    # Very common subsets are cut into parts, and every pair of parts is compared on its own.
    large = found.where(F.col("place") >= PART).groupBy("key").agg((F.floor(F.max("place") / PART) + 1).alias("parts"))
    part, other = F.floor(F.col("place") / PART), F.col("other")
    dealt = (found.join(enough, ["id", "odd"]).join(large, "key", "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .select(F.when(F.col("parts").isNull(), F.col("key"))
                     .otherwise(F.xxhash64("key", F.least(part, other), F.greatest(part, other))).alias("key"),
                     "id", "n_shingles", "classes"))
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5) -> DataFrame:
    """Group documents that are linked, directly or through others, by sets of
    ``width``-word shingles (A-Z in lower case) that share 80 percent of their union.

    Returns a row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` in the group. A text with fewer words has one shingle, the whole
    of it; texts without words, null ones included, are linked with nothing. Rows
    that share a ``doc_id`` count as one document with all their texts' links; rows
    with a null one are not compared and have no component. Other columns are ignored."""
    spark = docs.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            classes: list[list[bytes]] = [[b"", b""] for _ in sets]
            for band, members in by_band(sets).items():
                for i, counts in zip(members, class_counts([sets[i] for i in members], band)):
                    classes[i][band % 2] = counts.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                 pa.array(classes, pa.list_(pa.binary())),
                 pa.array([needed(len(s)) for s in sets], pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "same", "classes", "needed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = written(texts.mapInArrow(measure, "doc_id long, n_shingles long, same binary, classes array<binary>, "
                                               "needed array<int>"), "measured")
    # Documents with the same set need one representative.
    sets = written(measured.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same")
                   .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                        F.first("classes").alias("classes"), F.first("needed").alias("needed")), "sets")

    groups = connected_components(candidates(texts.where("doc_id IS NOT NULL"), sets.drop("same"), width))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    chosen = written(groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members"),
                     "candidates")

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("members"),
                                              batch.column("doc_id"), pa.array(found, pa.binary())],
                                             ["group", "members", "id", "hashes"])

    confirmed = link_groups(marked(texts, chosen.select("doc_id")).join(chosen, "doc_id").mapInArrow(
        full, "group long, members long, id long, hashes binary"), similar_sets)
    equal = measured.where("n_shingles > 0").join(sets.select("same", "id"), "same").where("doc_id <> id") \
        .select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(confirmed.unionByName(equal))
    return (measured.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
