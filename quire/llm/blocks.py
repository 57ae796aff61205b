"""Documents in blocks, and questions between blocks.

Finding text that occurs anywhere else in a corpus takes many small facts that
have to travel. Documents are therefore written as blocks of a few megabytes;
a block sends hashes, packed in arrays, to the buckets that own them, and each
bucket tells the blocks which ones it found elsewhere. One row then carries
thousands of values, and the texts themselves never move."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.text import hand_back_memory, slices
from quire.session import work_path

Found = dict[str, np.ndarray]


def partitions(blocks: DataFrame) -> int:
    return int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_blocks(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (which has ``doc_id`` and ``text``) in blocks: ``block``,
    a unique number, and ``rows``, the compressed rows in order of ``doc_id``
    with nulls last.

    They are written to the shared work folder, so a block holds the same rows
    whenever a task is repeated, and bucketed by number, so that answers can
    join them without moving any text."""
    spark = docs.sparkSession

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            order = pc.sort_indices(batch.column("doc_id"))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.take(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                ["block", "rows"])
            number += 1

    name = f"blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(pack, "block long, rows binary").write.format("parquet").option("compression", "none")
     .option("path", work_path(spark, "blocks")).bucketBy(partitions(docs), "block").saveAsTable(name))
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay, and the frame knows where they are
    return blocks


def visit(blocks: DataFrame, found: dict[str, DataFrame], look: Callable, schema) -> DataFrame:
    """``look(block, rows, found)`` for every block, which yields record batches
    of ``schema``. ``found`` maps names to what ``ask`` returned; ``look`` gets
    the sorted hashes that came back to its block."""
    for name, answers in found.items():
        blocks = blocks.join(answers.withColumnRenamed("hashes", name).hint("shuffle_hash"), "block", "left")
    names = list(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = pa.ipc.open_stream(batch.column("rows")[i].as_buffer()).read_next_batch()
                yield from look(batch.column("block")[i].as_py(), rows, {
                    name: np.sort(np.frombuffer(b"".join(batch.column(name)[i].as_py() or []), np.uint64))
                    for name in names})
        hand_back_memory()

    return blocks.mapInArrow(run, schema)


def ask(blocks: DataFrame, found: dict[str, DataFrame], question: Callable, answer: Callable) -> DataFrame:
    """The hashes that each block got back, as ``block`` and ``hashes``.

    ``question(rows, found)`` gives a block's distinct hashes and the ``doc_id``
    where each occurs first, or None if the answer does not need it. ``answer(hashes, docs, senders)`` sees all that was
    sent to one bucket, and marks what goes back to its sender."""
    buckets = partitions(blocks)

    def send(block: int, rows: pa.RecordBatch, known: Found) -> Iterator[pa.RecordBatch]:
        hashes, docs = question(rows, known)
        bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        packed = [[b"" if part is None else part[order[cuts[k]:cuts[k + 1]]].tobytes() for k in used]
                  for part in (hashes, docs)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()),
             *(pa.array(part, pa.binary()) for part in packed)], ["bucket", "block", "hashes", "docs"])

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        hashes, docs = (np.frombuffer(b"".join(group[c]), t) for c, t in (("hashes", np.uint64), ("docs", np.int64)))
        sizes = group["hashes"].map(len).to_numpy() // 8
        back = answer(hashes, docs, np.repeat(group["block"].to_numpy(), sizes))
        cuts = np.cumsum(sizes)
        return pd.DataFrame({"block": group["block"], "hashes": [
            hashes[a:b][back[a:b]].tobytes() for a, b in zip(cuts - sizes, cuts)]})

    path = work_path(blocks.sparkSession, "answers")
    (visit(blocks, found, send, "bucket int, block long, hashes binary, docs binary")
     .groupBy("bucket").applyInPandas(settle, "block long, hashes binary").where(F.length("hashes") > 0)
     .groupBy("block").agg(F.collect_list("hashes").alias("hashes")).write.parquet(path))
    return blocks.sparkSession.read.parquet(path)


def elsewhere(hashes: np.ndarray, docs: np.ndarray, senders: np.ndarray) -> np.ndarray:
    """Answer: hashes that another block sent too."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    back = np.zeros(len(hashes), bool)
    back[order[1:][same]] = back[order[:-1][same]] = True
    return back


def earlier(hashes: np.ndarray, docs: np.ndarray, senders: np.ndarray) -> np.ndarray:
    """Answer: hashes that occur in an earlier document of another block."""
    order = np.lexsort((senders, docs, hashes))
    back = np.zeros(len(hashes), bool)
    back[order[1:][hashes[order][1:] == hashes[order][:-1]]] = True
    return back


def among(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(hashes), bool)
    return found[np.minimum(np.searchsorted(found, hashes), len(found) - 1)] == hashes


def first_of_each(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first occurrence of every distinct hash, and a mark on all
    hashes that occur more than once."""
    _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return first, counts[which] > 1


def doc_order(rows: pa.RecordBatch) -> np.ndarray:
    """``doc_id`` as a sort key; nulls come last."""
    return rows.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def covered(marks: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``width`` that starts at a mark."""
    steps = np.zeros(size + 1, np.int32)
    starts = np.flatnonzero(marks)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:-1]) > 0
