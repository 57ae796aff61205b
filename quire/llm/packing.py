"""Packing tokenized documents into fixed-size training sequences.

Full sequences are cut from long documents; what remains is spread over
windows by Karmarkar-Karp multiway differencing: partial partitions merge with
opposing imbalances, which gives windows of nearly equal length."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.text import gather, hand_back_memory, hash_spans, slices, utf8

CAPACITY = 2048
#: Remainders spread together, at least so many and enough to fill so many
#: windows; more give more even windows and cost more time.
GROUP = 256
GROUP_WINDOWS = 32
#: One remainder in ``FINE_EVERY`` is cut into pieces of at most ``FINE_TOKENS``,
#: which level the windows; this halves the padding.
FINE_EVERY = 16
FINE_TOKENS = 64
SLICE = 2 << 20  # bytes of text tokenized at a time
JOINED = 1000  # chunks that are encoded as one text
REMEMBERED = 1_000_000  # encoded chunks that a process keeps, about 30 MB
END_ID = 1

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Items dealt to ``windows`` lists with nearly equal sums, by multiway
    differencing."""
    # Each entry: minus the spread, a tie-breaker, ascending sums and their items.
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [[]] * (windows - 1) + [[i]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        items = [x + y if x and y else x or y for x, y in zip(left, reversed(right))]
        sums = sums[order]
        sums -= sums[0]
        heapq.heappush(heap, (int(-sums[-1]), i, sums, [items[k] for k in order]))
    return heap[0][3] if heap else []


def windows_of(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows holding every item, none above ``capacity``. Starts from the
    fewest windows that could do and adds one whenever one overflows."""
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        found = [w for w in spread(sizes, count) if w]
        if all(sum(sizes[i] for i in w) <= capacity for w in found):
            return found
        count += 1 + count // 200


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where text can be cut without changing its tokens: before white space
    that follows a visible character. Byte-level tokenizers split there first."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = (data == 0x20) | (data == 0x0A)
    before = np.concatenate([[0], data[:-1]])
    lead = np.concatenate([[0, 0], data[:-2]])[:len(data)]
    # Beyond ASCII only two-byte letters count as visible: some longer
    # characters, and U+0085 and U+00A0, are white space themselves.
    visible = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)
    cut = space & visible
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def opening_tokens(tokenizer_path: str) -> np.ndarray:
    """Which token ids begin with a space or a line break."""
    vocabulary = _tokenizer(tokenizer_path).get_vocab()
    opening = np.zeros(max(vocabulary.values()) + 1, bool)
    opening[[i for token, i in vocabulary.items() if token[:1] in ("\u0120", "\u010a")]] = True
    return opening


def encode_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokenizer_path: str
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of some chunks end to end, and how many each one has.

    Most chunks are a space or line break and a word. Many of them are encoded as one text; each token
    that begins with white space then opens the next chunk. The others are encoded one by one."""
    tokenizer, raw = _tokenizer(tokenizer_path), data.tobytes()
    odd = np.concatenate([[0], np.cumsum((data <= 0x20) | (data == 0x7F) | (data == 0xC2) | (data >= 0xE0))])
    plain = (odd[ends] - odd[starts] == 1) & ((data[starts] == 0x20) | (data[starts] == 0x0A)) & (ends - starts > 1)
    words, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
    texts = [data[gather(ends - starts, starts, part)].tobytes().decode()
             for part in np.split(words, range(JOINED, len(words), JOINED))] if len(words) else []
    found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, np.uint32), *found])
    opens = np.flatnonzero(opening_tokens(tokenizer_path)[ids])
    if len(opens) != len(words):  # another kind of tokenizer
        words, rest, ids, opens = words[:0], np.arange(len(starts)), ids[:0], opens[:0]
    alone = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(
        [raw[a:b].decode() for a, b in zip(starts[rest].tolist(), ends[rest].tolist())], add_special_tokens=False)]
    counts = np.zeros(len(starts), np.int64)
    counts[words] = np.diff(np.append(opens, len(ids)))
    counts[rest] = [len(x) for x in alone]
    order = np.concatenate([words, rest])
    offsets = np.zeros(len(starts), np.int64)
    offsets[order] = np.cumsum(counts[order]) - counts[order]
    pool = np.concatenate([ids, *alone])
    return pool[gather(counts, offsets, np.arange(len(starts)))], counts


class Encoded:
    """Token ids of the chunks that this process has met, by hash. Most text repeats them."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.offsets, self.lengths = np.zeros((2, 0), np.int64)
        self.pool = np.zeros(0, np.uint32)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[place] == hashes

    def add(self, hashes: np.ndarray, pool: np.ndarray, lengths: np.ndarray) -> None:
        """Keep chunks that it does not have yet; their ids lie end to end in ``pool``."""
        everything = np.concatenate([self.hashes, hashes])
        order = np.argsort(everything, kind="stable")
        offsets = len(self.pool) + np.cumsum(lengths) - lengths
        self.hashes = everything[order]
        self.offsets = np.concatenate([self.offsets, offsets])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.pool = np.concatenate([self.pool, pool])


@lru_cache(maxsize=1)
def encoded_before(tokenizer_path: str) -> Encoded:
    return Encoded()


def tokenize(data: np.ndarray, bounds: np.ndarray, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all documents end to end, and the bounds of each one's.
    A chunk that was met before is not encoded again."""
    starts = chunk_starts(data, bounds)
    ends = np.concatenate([starts[1:], [len(data)]]).astype(np.int64)[:len(starts)]
    kinds, first, chosen = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    known = encoded_before(tokenizer_path)
    if max(len(known.hashes) + len(kinds), len(known.pool) // 4) > REMEMBERED:
        encoded_before.cache_clear()
        known = encoded_before(tokenizer_path)
    new = ~known.has(kinds)
    known.add(kinds[new], *encode_chunks(data, starts[first[new]], ends[first[new]], tokenizer_path))
    places = np.searchsorted(known.hashes, kinds)[chosen]
    tokens = known.pool[gather(known.lengths, known.offsets, places)]
    upto = np.concatenate([[0], np.cumsum(known.lengths[places])])
    return tokens, upto[np.searchsorted(starts, bounds)]


class Waiting:
    """Remainders that will be spread together, and full sequences."""

    def __init__(self):
        self.rest: list[tuple] = []
        self.full: list[tuple] = []
        self.seen = self.held = 0  # documents and tokens in ``rest``


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, apart: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its text's ids (a null or empty text has none) followed by
    ``END_ID``. Returns a row per piece: ``doc_id`` (as given, null included),
    ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and the
    ``offset`` in that sequence. Rows with the same ``doc_id`` are packed
    separately. Documents that differ in the column ``apart``, if one is named, never
    share a sequence, and pieces have that column too; others are ignored."""
    kept = [apart] if apart else []

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        sequence = TaskContext.get().partitionId() << 36
        waiting: dict[object, Waiting] = {}

        def rows(pieces: list[tuple], value: object) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*pieces), PIECES)]
            return pa.RecordBatch.from_arrays(columns + [pa.array([value] * len(pieces), k) for k in kinds],
                                              [*PIECES.names, *kept])

        def settle(group: Waiting, value: object) -> pa.RecordBatch:
            nonlocal sequence
            pieces = []
            for window in windows_of([r[2] for r in group.rest], capacity):
                offset = 0
                for i in window:
                    pieces.append((*group.rest[i], sequence, offset))
                    offset += group.rest[i][2]
                sequence += 1
            group.rest, group.seen, group.held = [], 0, 0
            return rows(pieces, value)

        for batch in slices(batches, limit=SLICE):
            kinds = [batch.column(c).type for c in kept]
            values = batch.column(apart).to_pylist() if apart else [None] * batch.num_rows
            tokens, bounds = tokenize(*utf8(batch.column("text")), tokenizer_path)
            for doc, value, a, b in zip(batch.column("doc_id").to_pylist(), values, bounds[:-1].tolist(), bounds[1:].tolist()):
                group = waiting.setdefault(value, Waiting())
                ids = np.append(tokens[a:b], np.uint32(END_ID)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    group.full.append((doc, start, capacity, ids[start:start + capacity].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                step = capacity if group.seen % FINE_EVERY else FINE_TOKENS
                for start in range(whole, len(ids), step):
                    part = ids[start:start + step]
                    group.rest.append((doc, start, len(part), part.tobytes(), len(ids)))
                group.seen += whole < len(ids)
                group.held += len(ids) - whole
                if group.seen >= GROUP and group.held >= GROUP_WINDOWS * capacity:
                    yield settle(group, value)
            tokens = None  # before the next slice takes as much
            for value, group in waiting.items():
                if group.full:
                    yield rows(group.full, value)
                    group.full = []
        for value, group in waiting.items():
            if group.rest:
                yield settle(group, value)
        waiting.clear()
        _tokenizer.cache_clear()
        hand_back_memory()

    schema = StructType([*StructType.fromDDL(PIECES_DDL).fields, *(docs.schema[c] for c in kept)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *kept).mapInArrow(pack, schema)
