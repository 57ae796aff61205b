"""Removing byte strings that occur earlier in the corpus, in the manner of a
suffix array that is sorted only as deep as the threshold.

Suffixes are told apart by digits, most significant first, and a suffix that is
alone in its group is settled and sorted no further:

1. The first digit is the smallest hash among the short strings of a window.
   It is the same wherever the window occurs, and neighbouring windows share
   it, so one digit settles a whole run of them.
2. The second digit is the text that such a run covers. Runs that occur
   earlier as a whole are repeated throughout.
3. The last digit reaches the threshold: single windows of what is left. Equal
   groups are exactly the repeated strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quire.llm.blocks import (Found, among, ask, covered, doc_order, earlier, elsewhere, first_of_each, visit,
                              write_blocks)
from quire.llm.text import BYTE_HASHES, hash_spans, hash_windows, utf8

WINDOW = 100
GRAM = 50
SPAN = WINDOW - GRAM + 1  # short strings in a window


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of every ``width`` consecutive hashes, the first of equal ones."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    best, size = np.arange(len(hashes), dtype=np.int32), 1
    while 2 * size <= width:
        best = better(best[:-size], best[size:])
        size *= 2
    return better(best[:len(best) - (width - size)], best[width - size:]) if width > size else best


class Runs:
    """Runs of consecutive windows of a block that share their first digit."""

    def __init__(self, rows: pa.RecordBatch):
        self.data, self.bounds = utf8(rows.column("text"))
        self.values = BYTE_HASHES[self.data]
        sizes = np.diff(self.bounds)
        empty = np.zeros(0, np.int64)
        if len(self.data) < WINDOW:
            self.start = self.stop = self.doc = empty
            self.digit = empty.astype(np.uint64)
            return
        grams = hash_windows(self.values, GRAM)
        chosen = smallest(grams, SPAN)
        # Windows within one document begin up to WINDOW bytes before its end.
        whole = np.zeros(len(self.data) + 1, np.int32)
        long = np.flatnonzero(sizes >= WINDOW)
        whole[self.bounds[long]] += 1
        whole[self.bounds[long + 1] - WINDOW + 1] -= 1
        inside = np.cumsum(whole)[:len(chosen)] > 0
        head = np.ones(len(chosen), bool)
        head[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
        self.start = np.flatnonzero(head & inside)
        tail = np.ones(len(chosen), bool)
        tail[:-1] = head[1:] | ~inside[1:]
        self.stop = np.flatnonzero(tail & inside) + 1
        self.digit = grams[chosen[self.start]]
        self.doc = np.searchsorted(self.bounds, self.start, "right") - 1

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """Runs whose first digit occurs again here or elsewhere."""
        return np.flatnonzero(first_of_each(self.digit)[1] | among(self.digit, elsewhere))

    def texts(self, runs: np.ndarray) -> np.ndarray:
        """A hash of the text under each run, from its first window to the end of its last."""
        return hash_spans(self.data, self.start[runs], self.stop[runs] + WINDOW - 1)

    def windows(self, runs: np.ndarray, hashed: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Starts and (if ``hashed``) hashes of the single windows of some runs."""
        marks = np.zeros(len(self.data) + 1, np.int32)
        marks[self.start[runs]] += 1
        marks[self.stop[runs]] -= 1
        starts = np.flatnonzero(np.cumsum(marks[:-1]))
        if not hashed or not len(starts):
            return starts, np.zeros(0, np.uint64)
        return starts, hash_windows(self.values, WINDOW)[starts]

    def unsettled(self, found: Found) -> tuple[np.ndarray, np.ndarray]:
        """Runs that must be sorted to full depth, and runs repeated as a whole."""
        runs = self.shared(found["digits"])
        texts = self.texts(runs)
        later = np.ones(len(runs), bool)
        later[first_of_each(texts)[0]] = False
        later |= among(texts, found["runs"])
        return runs[~later], runs[later]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``WINDOW`` bytes that also starts
    earlier: in a document with a smaller ``doc_id`` or before it in the same
    one. Overlaps count, and strings are judged on the input, not on what is left.

    Texts are read as UTF-8 bytes, and a null one as empty; strings never cross
    documents. All columns are kept but ``text``, in whose place come ``kept``
    (the remaining bytes, which may cut through a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (unbroken removed stretches). Rows that share a
    ``doc_id`` are separate documents, and null ids come last."""
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    blocks = write_blocks(docs)

    def send_digits(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, None]:
        return np.unique(Runs(rows).digit), None

    def send_runs(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, np.ndarray]:
        block = Runs(rows)
        runs = block.shared(found["digits"])
        texts = block.texts(runs)
        first, _ = first_of_each(texts)
        return texts[first], doc_order(rows)[block.doc[runs[first]]]

    def send_windows(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, np.ndarray]:
        block = Runs(rows)
        starts, hashes = block.windows(block.unsettled(found)[0])
        first, _ = first_of_each(hashes)
        return hashes[first], doc_order(rows)[np.searchsorted(block.bounds, starts[first], "right") - 1]

    def clean(number: int, rows: pa.RecordBatch, found: Found) -> Iterator[pa.RecordBatch]:
        block = Runs(rows)
        open_runs, repeated = block.unsettled(found)
        starts, hashes = block.windows(open_runs)
        later = np.ones(len(hashes), bool)
        later[first_of_each(hashes)[0]] = False
        marks = np.zeros(len(block.data), bool)
        marks[block.windows(repeated, False)[0]] = True
        marks[starts[later | among(hashes, found["windows"])]] = True
        gone = covered(marks, WINDOW, len(marks))
        begins = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
        heads = block.bounds[:-1][np.diff(block.bounds) > 0]
        begins[heads] = gone[heads]
        sizes = np.diff(block.bounds)
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.bounds]) for x in (gone, begins))
        kept = block.data[~gone].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes - removed)])
        kept = pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
        rest = [(n, c) for n, c in zip(rows.schema.names, rows.columns) if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(c for _, c in rest), kept, *(pa.array(x.astype(np.int64)) for x in (sizes, removed, spans))],
            [*(n for n, _ in rest), "kept", "n_bytes", "n_removed", "n_spans"])

    found: dict[str, DataFrame] = {}
    found["digits"] = ask(blocks, found, send_digits, elsewhere)
    found["runs"] = ask(blocks, found, send_runs, earlier)
    found["windows"] = ask(blocks, found, send_windows, earlier)
    added = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return visit(blocks, found, clean, StructType([*docs.drop("text").schema.fields, *added]))
