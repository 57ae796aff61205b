"""Near-duplicates by MinHash sketches.

One hash function orders all word shingles; a document's sketch is its smallest
hashes. Inverted lists of these values bring together documents whose sketches
overlap, an estimate from the union of two sketches leaves out pairs that are
not similar, and the full shingle sets confirm the others exactly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.text import LOWER, hand_back_memory, hash_spans, hash_windows, slices, utf8, words
from quire.session import work_path

#: Percent of two sets' union that must be in both.
SIMILARITY = 80
#: Hashes in a sketch, and how many of them are listed. Chance decides how many
#: of them a similar pair shares; below DEVIATIONS standard deviations (less
#: than one pair in ten million) nothing is expected.
SKETCH = 64
LISTED = 32
DEVIATIONS = 5.5
#: Members compared at once. Longer lists and groups are cut into parts, and
#: every pair of parts is compared on its own.
PART = 512
#: Bits that mark which documents are candidates (8 MB in all).
MARKS = 1 << 26


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``width`` words, in
    lower case (A-Z). A shorter text has one, the whole of it, and one without
    words has none."""
    data, bounds = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, bounds)
    hashes = hash_spans(data, starts, ends)
    runs = hash_windows(hashes, width)
    return [np.unique(runs[a:b - width + 1]) if b - a >= width else hash_windows(hashes[a:b], b - a) if b > a
            else np.zeros(0, np.uint64) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of some sorted sets share."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (4 << 20) // len(sets))  # bounds the matrix of sets by values
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), min(step, int(column[-1]) + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared


def similar_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """Pairs whose union sketch does not rule out enough similarity."""
    shared = overlaps(sketches)
    # Up to the smaller of two sketches' ends, both sets are known in full. A
    # sketch that is not full ends nowhere.
    ends = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.uint64).max for s in sketches], np.uint64)
    upto = np.stack([np.searchsorted(s, ends, "right") for s in sketches])  # of each, up to each other's end
    upto = np.minimum(upto, np.array([len(s) for s in sketches])[:, None])
    union = upto + upto.T - shared
    rate = SIMILARITY / 100
    return shared >= rate * union - DEVIATIONS * np.sqrt(rate * (1 - rate) * union)


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Pairs that are similar."""
    shared, sizes = overlaps(sets).astype(np.int64), np.array([len(s) for s in sets])
    return 100 * shared >= SIMILARITY * (sizes[:, None] + sizes - shared)


def stars(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Each connected part of a small graph, as links to its smallest id."""
    found, waiting = [], np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable").tolist():
        if not waiting[start]:
            continue
        waiting[start] = False
        todo = [start]
        while todo:
            near = np.flatnonzero(linked[todo.pop()] & waiting)
            waiting[near] = False
            todo.extend(near.tolist())
            found.extend((int(i), int(ids[start])) for i in ids[near])
    return found


def link_groups(members: DataFrame, compare) -> DataFrame:
    """Links among the members of every group, as ``a`` and ``b``.

    ``members`` has ``group`` and ``members`` (how many it has), ``id`` and
    ``hashes``. Groups above ``PART`` members are cut into parts, and a task
    compares two parts at a time; it returns fewer links than it has members."""
    parts = F.ceil(F.col("members") / PART).cast("int")
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("other")
    dealt = (members.withColumn("parts", parts).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("group", F.least("part", other), F.greatest("part", other)).alias("key"),
                     "id", "hashes"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> list[tuple[int, int]]:
            if table.num_rows < 2:
                return []
            sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
            return stars(table.column("id").to_numpy(), compare(sets))

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            keys = table.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            links = [x for a, b in zip(cuts, cuts[1:]) for x in settle(table.slice(a, b - a))]
            rest = table.slice(cuts[-1])  # may go on in the next batch
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in links], pa.int64()),
                                              "b": pa.array([x[1] for x in links], pa.int64())})
        links = settle(rest) if rest else []
        yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in links], pa.int64()),
                                          "b": pa.array([x[1] for x in links], pa.int64())})

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` may be among ``ids``, and few others.

    Every id sets one of ``MARKS`` bits, which all tasks hold, so that most other
    texts need not be shuffled to find out. A join must settle the rest."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    bits = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    place = F.bitmap_bit_position("slot").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("slot", slot).withColumn("bucket", F.bitmap_bucket_number("slot"))
            .join(F.broadcast(bits), "bucket").where(F.getbit(byte, place % 8) == 1).select(texts.columns))


def near_duplicates(docs: DataFrame, width: int = 4) -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle
    sets of ``width`` words that share ``SIMILARITY`` percent of their union.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in the group) and ``kept`` (whether that is this
    one). Texts without words, null ones included, are linked with nothing.
    Rows that share a ``doc_id`` count as one document that holds all their
    texts' links; rows with a null one are not compared and stay."""
    spark = docs.sparkSession

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary()),
                 pa.array([s[:LISTED].view(np.int64).tolist() for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "hashes", "listed"])
        hand_back_memory()

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(texts.mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, hashes binary, listed array<long>"), "sketches")
    # Documents with the same set need one representative.
    sets = written(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same")
                   .agg(F.min("doc_id").alias("id")), "sets")
    single = sketches.join(sets.withColumnRenamed("id", "doc_id"), ["doc_id", "same"], "left_semi")

    # A similar pair shares so many listed values that it meets even if every
    # document leaves out its most common ones. Values of one document only
    # need no list, but count among its rarest.
    values = single.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("listed").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    rate = SIMILARITY / 100
    needed = int(rate * LISTED - DEVIATIONS * (rate * (1 - rate) * LISTED) ** 0.5)
    spare = F.when(F.col("n_shingles") <= rate * LISTED,
                   F.col("n_shingles") - F.ceil(F.col("n_shingles") * F.lit(SIMILARITY) / 100)
                   ).otherwise(F.least("n_shingles", F.lit(LISTED)) - needed) + 1
    entries = (values.join(common, "value").groupBy("id", "n_shingles")
               .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("lists"))
               .withColumn("alone", F.least("n_shingles", F.lit(LISTED)) - F.size("lists"))
               .select("id", F.explode(F.slice("lists", F.lit(1), F.greatest(spare - F.col("alone"), F.lit(0))
                                               .cast("int"))).alias("list")))
    entries = entries.join(single.select(F.col("doc_id").alias("id"), "hashes"), "id")
    maybe = link_groups(entries.select(F.col("list.value").alias("group"), F.col("list.count").alias("members"),
                                       "id", "hashes"), similar_sketches)

    # Only within groups that may hold links are the full sets compared.
    groups = connected_components(maybe)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    chosen = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members")

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("members"),
                                              batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             ["group", "members", "id", "hashes"])
        hand_back_memory()

    candidates = marked(texts, chosen.select("doc_id")).join(chosen, "doc_id").mapInArrow(
        full, "group long, members long, id long, hashes binary")
    found = connected_components(link_groups(candidates, similar_sets))
    named = written(sets.join(found.withColumnRenamed("node", "id"), "id", "left")
                    .select("same", F.coalesce("component", "id").alias("component_id")), "named")
    return (sketches.select("doc_id", "n_shingles", "same").join(named, "same", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group that ``near_duplicates`` finds,
    the one with the smallest ``doc_id``. All columns are kept. Of rows that
    share a ``doc_id`` one stays; rows with a null one all stay."""
    kept = near_duplicates(docs, width).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, docs["doc_id"].cast("long") == kept["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
