"""Removing passages that occur earlier in the corpus.

Words are hashed in short windows at the positions of a difference cover only.
Wherever two long passages match, some shift brings both onto cover positions,
so they share such an anchor; only around shared anchors are the matches then
extended to full windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from quire.llm.blocks import (Found, among, ask, covered, doc_order, earlier, elsewhere, first_of_each, visit,
                              write_blocks)
from quire.llm.text import hash_spans, hash_windows, utf8, words

WINDOW = 20
#: Any two residues modulo the period differ by a difference of two members.
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


class Words:
    """The words of a block, with the windows that lie within one document."""

    def __init__(self, rows: pa.RecordBatch):
        self.data, self.bounds = utf8(rows.column("text"))
        self.starts, self.ends, self.first = words(self.data, self.bounds)
        self.doc = np.repeat(np.arange(rows.num_rows), np.diff(self.first))
        self.place = np.arange(len(self.starts)) - self.first[self.doc]
        self.left = self.first[self.doc + 1] - np.arange(len(self.starts))  # words up to the document's end
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts marked in ``where`` of whole windows, and the windows' hashes."""
        starts = np.flatnonzero(where & (self.left >= width))
        return starts, hash_windows(self.hashes, width)[starts] if len(starts) else np.zeros(0, np.uint64)


def anchors(text: Words) -> tuple[np.ndarray, np.ndarray]:
    return text.windows(ANCHOR, np.isin(text.place % PERIOD, COVER))


def near_anchors(text: Words, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows around anchors that occur more than once in this block or in ``shared``."""
    starts, hashes = anchors(text)
    _, again = first_of_each(hashes)
    marks = np.zeros(len(text.starts), bool)
    marks[starts[again | among(hashes, shared)]] = True
    # A window holds the anchors that start up to PERIOD - 1 words after it does.
    upto = np.concatenate([[0], np.cumsum(marks)])
    at = np.arange(len(marks))
    near = upto[np.minimum(at + PERIOD, len(marks))] > upto[at]
    return text.windows(WINDOW, near)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words that also
    starts earlier: in a document with a smaller ``doc_id`` or before it in the
    same one. Windows are judged on the input, not on what is left.

    Words are separated by ``[\\x20\\x09-\\x0D]``. A text that loses words is
    rewritten as the others joined by single spaces; other texts, null and empty
    ones included, stay as they are. All columns are kept; ``n_words`` and
    ``n_removed`` are added, in place of any columns of those names. Rows that
    share a ``doc_id`` are separate documents, and null ids come last."""
    docs = docs.drop("n_words", "n_removed")
    blocks = write_blocks(docs)

    def send_anchors(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, None]:
        hashes = np.unique(anchors(Words(rows))[1])
        return hashes, None

    def send_windows(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, np.ndarray]:
        text = Words(rows)
        starts, hashes = near_anchors(text, found["anchors"])
        first, _ = first_of_each(hashes)
        return hashes[first], doc_order(rows)[text.doc[starts[first]]]

    def clean(block: int, rows: pa.RecordBatch, found: Found) -> Iterator[pa.RecordBatch]:
        text = Words(rows)
        starts, hashes = near_anchors(text, found["anchors"])
        later = np.ones(len(hashes), bool)
        later[first_of_each(hashes)[0]] = False
        marks = np.zeros(len(text.starts), bool)
        marks[starts[later | among(hashes, found["windows"])]] = True
        gone = covered(marks, WINDOW, len(marks))
        upto = np.concatenate([[0], np.cumsum(gone)])
        removed = upto[text.first[1:]] - upto[text.first[:-1]]
        texts, raw = rows.column("text").to_pylist(), text.data
        for i in np.flatnonzero(removed).tolist():
            a, b = text.first[i], text.first[i + 1]
            kept = a + np.flatnonzero(~gone[a:b])
            texts[i] = b" ".join([raw[s:e].tobytes() for s, e in zip(text.starts[kept], text.ends[kept])]).decode()
        columns = [pa.array(texts, pa.string()) if name == "text" else column
                   for name, column in zip(rows.schema.names, rows.columns)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(text.first)), pa.array(removed)],
                                         [*rows.schema.names, "n_words", "n_removed"])

    found = {"anchors": ask(blocks, {}, send_anchors, elsewhere)}
    found["windows"] = ask(blocks, found, send_windows, earlier)
    return visit(blocks, found, clean, StructType(
        [*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]))
