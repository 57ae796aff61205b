"""Language identification by cross-parsing.

For every language, a suffix automaton of labelled text gives the longest
match at any point of an unknown text. Reading greedily, a text falls into few
long phrases in its own language and into many short ones in the others; the
language that needs the fewest phrases, normalised by how much text its
automaton holds, wins."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quire.llm.text import hand_back_memory, hash_spans, slices, utf8, words

UNDETERMINED = "und"
#: The bounded sample that each language is learned from: so many distinct
#: labelled texts, so many characters of each, so many bytes of distinct words.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 4000
SAMPLE_BYTES = 60_000
SLICE = 2 << 20  # bytes of text read at a time
FEW = 16  # so few words are read one by one


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


class SuffixAutomaton:
    """Every substring of a text, as the paths of a graph."""

    def __init__(self, text: bytes):
        # One table for all states, and the bytes that lead on from each: a table per state takes far more memory.
        length, link, ways, after = [0], [-1], [b""], {}
        last = 0
        for byte in text:
            new, way = len(length), bytes((byte,))
            length.append(length[last] + 1)
            link.append(0)
            ways.append(b"")
            at = last
            while at >= 0 and at << 8 | byte not in after:
                after[at << 8 | byte] = new
                ways[at] += way
                at = link[at]
            if at >= 0:
                found = after[at << 8 | byte]
                if length[found] > length[at] + 1:  # split a state whose paths now end differently
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[found])
                    ways.append(ways[found])
                    after.update([(copy << 8 | b, after[found << 8 | b]) for b in ways[found]])
                    while at >= 0 and after.get(at << 8 | byte) == found:
                        after[at << 8 | byte] = copy
                        at = link[at]
                    link[found] = copy
                    found = copy
                link[new] = found
            last = new
        # Arrays take a tenth of the table's memory. The last key is never asked for.
        self.size = len(text)
        self.keys = np.fromiter(after, np.int64, len(after))
        order = np.argsort(self.keys)
        self.keys = np.append(self.keys[order], np.iinfo(np.int64).max)
        self.to = np.append(np.fromiter(after.values(), np.int32, len(after))[order], np.int32(0))

    def follow(self, keys: np.ndarray) -> np.ndarray:
        """Where each key (256 * state + byte) leads, 0 if nowhere."""
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.to[place], 0)

    def phrases(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Greedy longest matches, end to end, that make up each span of bytes; a
        byte that the automaton never saw is a phrase of its own."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        begin, lengths = starts[order], (ends - starts)[order]
        first = self.follow(np.arange(256))
        count, state = np.zeros((2, len(order)), np.int64)
        step, left = 0, int(np.count_nonzero(lengths))
        while left > FEW:
            byte = data[begin[:left] + step]
            to = self.follow(state[:left] << 8 | byte)
            lost = np.flatnonzero(to == 0)  # the phrase so far ends, and this byte begins the next
            to[lost] = first[byte[lost]]
            count[lost] += np.add(state[lost] > 0, to[lost] == 0, dtype=np.int64)
            state[:left] = to
            step += 1
            left = int(np.searchsorted(-lengths, -step))
        keys, leads = memoryview(self.keys), memoryview(self.to)
        for i in range(left):  # too few to be worth a step of all
            at, n = int(state[i]), int(count[i])
            for byte in data[begin[i] + step:begin[i] + lengths[i]].tobytes():
                place = bisect_left(keys, at << 8 | byte)
                if keys[place] == at << 8 | byte:
                    at = leads[place]
                else:
                    n, at = n + (at > 0), int(first[byte])
                    n += at == 0
            state[i], count[i] = at, n
        found = np.empty(len(order), np.int64)
        found[order] = count + (state > 0)
        return found


def learn(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """A text of distinct words for every language of ``labelled`` (``doc_id``,
    ``text``, ``lang``), learned from a bounded sample: the distinct texts first
    in order of their hash. Rows without a language or text are left out."""
    texts = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
             .select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
             .withColumn("place", F.xxhash64("text")))
    # Copies of a text share a place and count once.
    chosen = (texts.select("lang", "place").distinct()
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
              .where(F.col("number") <= SAMPLE_DOCUMENTS).drop("number"))
    sample = (texts.join(F.broadcast(chosen), ["lang", "place"]).groupBy("lang", "place")
              .agg(F.min("text").alias("text")))

    def vocabulary(rows: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, None] = {}
        size = 0
        for text in rows.sort_values("place")["text"]:
            for word in map(letters, text.split()):
                if word and word not in found and size < SAMPLE_BYTES:
                    found[word] = None
                    size += len(word.encode()) + 1
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "words": [" ".join(["", *found, ""]).encode()]})

    learned = sample.groupBy("lang").applyInPandas(vocabulary, "lang string, words binary")
    return sorted((r.lang, bytes(r.words)) for r in learned.collect() if len(r.words) > 2)


def identify(docs: DataFrame, languages: list[tuple[str, bytes]]) -> DataFrame:
    """Predict the language of every whole text from what ``learn`` returned.

    Adds ``lang_pred`` and ``score`` (0 to 1, how clearly it wins) to the rows;
    columns of those names are replaced. A null text, one without a letter, and
    any text when no language was learned give ``UNDETERMINED`` and 0. Ties go
    to the language first in the alphabet."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    kept = docs.drop("lang_pred", "score")
    names = [n for n, _ in languages]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [SuffixAutomaton(text) for _, text in shared.value]
        hand_back_memory()  # building takes more than keeping
        # A phrase costs about the bits that name its place in the automaton.
        bits = np.array([math.log2(a.size) for a in automata])
        for batch in slices(batches, limit=SLICE):
            data, bounds = utf8(batch.column("text"))
            starts, ends, first = words(data, bounds)
            _, where, chosen = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            raw = data.tobytes()
            kinds = [letters(raw[a:b].decode()) for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            # Neighbours share the space between them.
            text = np.frombuffer(" ".join(["", *kinds, ""]).encode(), np.uint8)
            gaps = np.flatnonzero(text == 0x20)
            sizes = np.array([len(k) for k in kinds], np.int64)
            counts = [np.where(sizes > 0, a.phrases(text, gaps[:-1], gaps[1:] + 1), 0) for a in automata]
            table = np.stack([sizes, *counts], axis=1)[chosen]
            sums = np.concatenate([np.zeros((1, table.shape[1]), np.int64), np.cumsum(table, axis=0)])
            totals = sums[first[1:]] - sums[first[:-1]]
            pred, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if names:
                costs = totals[:, 1:] * bits
                best = costs.argmin(axis=1)
                # Per letter, so that the score does not saturate on long texts.
                gap = (costs - costs.min(axis=1, keepdims=True)) / np.maximum(totals[:, :1], 1)
                share = 1 / np.exp(-4 * gap).sum(axis=1)
                for i in np.flatnonzero(totals[:, 0]).tolist():
                    pred[i], score[i] = names[best[i]], share[i]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pred, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])
        automata.clear()
        hand_back_memory()

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)
