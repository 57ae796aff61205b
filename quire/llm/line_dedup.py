"""Removing runs of lines that occur earlier in the corpus.

A run of lines goes when it occurs earlier and is long enough: it has
``MIN_LINES`` lines or ``MIN_WORDS`` words, so a single long line will do. Every
line of such a run, however long the run is, lies in a shortest run that is long
enough and starts or ends at some line. Only these are compared, in two rounds:
first single lines, then runs whose lines all occur more than once. Names of
runs are made of the names of their parts by doubling. The first copy stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from quire.llm.blocks import Found, among, ask, doc_order, earlier, elsewhere, first_of_each, visit, write_blocks
from quire.llm.text import hash_spans, hash_windows, utf8, words

#: A repeated run is removed if it has so many lines or so many words.
MIN_LINES = 4
MIN_WORDS = 20


class Lines:
    """The lines of a block. Each text is followed by a line feed here, so that
    every line has an end of its own."""

    def __init__(self, rows: pa.RecordBatch):
        data, bounds = utf8(rows.column("text"))
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        self.raw = b"".join([t + b"\n" for t in texts])
        data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.flatnonzero(data == 0x0A)
        self.starts = np.concatenate([[0], self.ends + 1])[:len(self.ends)]
        self.first = np.searchsorted(self.starts, bounds + np.arange(len(bounds)))
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.names = hash_spans(data, self.starts, self.ends)
        heads, _, _ = words(data, np.array([0, len(data)]))
        self.words = np.searchsorted(heads, np.append(self.starts, len(data)))  # words before each line

    def runs(self, found: Found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, numbers of lines and names of the shortest runs that are long
        enough and whose lines all occur more than once, in order of their starts."""
        n = len(self.names)
        edges = np.arange(n)
        # The shortest run from every line on, and the shortest one up to every line.
        ends = np.minimum(np.searchsorted(self.words, self.words[:-1] + MIN_WORDS), edges + MIN_LINES)
        starts = np.maximum(np.searchsorted(self.words, self.words[1:] - MIN_WORDS, "right") - 1, edges + 1 - MIN_LINES)
        starts, ends = np.concatenate([edges, starts]), np.concatenate([ends, edges + 1])
        inside = (starts >= 0) & (ends <= n)
        starts, ends = starts[inside], ends[inside]
        again = first_of_each(self.names)[1] | among(self.names, found["lines"])
        single = np.concatenate([[0], np.cumsum(~again)])
        open_ = (self.doc[starts] == self.doc[ends - 1]) & (single[starts] == single[ends])
        spans = np.unique(starts[open_] * (MIN_LINES + 1) + (ends - starts)[open_])
        starts, sizes = spans // (MIN_LINES + 1), spans % (MIN_LINES + 1)
        names = np.zeros(len(spans), np.uint64)
        for size in np.unique(sizes).tolist():
            names[sizes == size] = hash_windows(self.names, size)[starts[sizes == size]] + np.uint64(size)
        return starts, sizes, names


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every line in a run of ``MIN_LINES`` lines or ``MIN_WORDS`` words
    that also starts earlier: in a document with a smaller ``doc_id`` or before
    it in the same one. Runs are judged on the input, not on what is left.

    All columns are kept; ``n_lines`` and ``n_removed`` are added, in place of any
    columns of those names. A null text stays null and an empty one is one empty
    line. Rows that share a ``doc_id`` are separate documents, and null ids come
    last."""
    docs = docs.drop("n_lines", "n_removed")
    blocks = write_blocks(docs)

    def lines(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, None]:
        return np.unique(Lines(rows).names), None

    def runs(rows: pa.RecordBatch, found: Found) -> tuple[np.ndarray, np.ndarray]:
        text = Lines(rows)
        starts, _, names = text.runs(found)
        first, _ = first_of_each(names)
        return names[first], doc_order(rows)[text.doc[starts[first]]]

    def clean(block: int, rows: pa.RecordBatch, found: Found) -> Iterator[pa.RecordBatch]:
        text = Lines(rows)
        starts, sizes, names = text.runs(found)
        later = np.ones(len(names), bool)
        later[first_of_each(names)[0]] = False
        later |= among(names, found["runs"])
        steps = np.zeros(len(text.starts) + 1, np.int64)
        np.add.at(steps, starts[later], 1)
        np.add.at(steps, (starts + sizes)[later], -1)
        gone = np.cumsum(steps[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[text.first])
        texts = rows.column("text").to_pylist()
        for i in np.flatnonzero(removed).tolist():
            kept = text.first[i] + np.flatnonzero(~gone[text.first[i]:text.first[i + 1]])
            texts[i] = b"\n".join([text.raw[a:b] for a, b in zip(text.starts[kept], text.ends[kept])]).decode()
        columns = [pa.array(texts, pa.string()) if name == "text" else column
                   for name, column in zip(rows.schema.names, rows.columns)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(text.first)), pa.array(removed)],
                                         [*rows.schema.names, "n_lines", "n_removed"])

    found = {"lines": ask(blocks, {}, lines, elsewhere)}
    found["runs"] = ask(blocks, found, runs, earlier)
    return visit(blocks, found, clean, StructType(
        [*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_removed", LongType())]))
