"""SentencePiece encoding and decoding with byte offsets.

Text is normalised by longest prefix through the model's compiled character
map, which records where every normalised byte came from; byte-pair merges cut
it into pieces, and each piece is projected back to a span of original bytes."""

from __future__ import annotations

import heapq
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.llm.text import gather, hash_spans, slices, utf8

MARK = "▁".encode()  # stands for a space inside pieces
UNKNOWN_TEXT = b" \xe2\x81\x87 "
CACHE = 300_000  # distinct chunks of text that a task remembers
SHORT = 48
NEVER = float("inf")
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, whose
    values point into a block of zero-terminated replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.texts = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""
        if not self.units:
            return None

        def offset(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        found, node = None, offset(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            unit = self.units[node]
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])])


class PieceModel:
    """Vocabulary, merge ranks and normaliser of a byte-pair SentencePiece model."""

    def __init__(self, data: bytes):
        self.pieces: list[bytes] = []
        self.kinds: list[int] = []
        scores: list[float] = []
        self.dummy_prefix = self.collapse = self.escape = True
        self.map = CharacterMap(b"")
        self.kind = 1
        for field, value in _fields(data):
            if field == 1:
                entry = dict(_fields(value))
                self.pieces.append(entry.get(1, b""))
                scores.append(struct.unpack("<f", entry[2])[0] if 2 in entry else 0.0)
                self.kinds.append(entry.get(3, NORMAL))
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, 1)
            elif field == 3:
                entry = dict(_fields(value))
                self.map = CharacterMap(entry.get(2, b""))
                self.dummy_prefix = bool(entry.get(3, 1))
                self.collapse = bool(entry.get(4, 1))
                self.escape = bool(entry.get(5, 1))
        if self.kind != 2 or not self.escape or USER in self.kinds or UNUSED in self.kinds:
            raise ValueError("only byte-pair models that mark spaces and have no user-defined or unused pieces")
        self.ids = {p.decode(): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == NORMAL}
        # A higher score merges first.
        self.costs = {p: -scores[i] for p, i in self.ids.items()}
        self.unknown = self.kinds.index(UNKNOWN)
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}
        # Text can be cut before a space if no piece goes on past one.
        self.cuts = not any(MARK.decode() in p.lstrip(MARK.decode()) for p in self.ids)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text with plain spaces, led by the dummy space, and for
        each of its bytes (and its end) the original offset."""
        if not text:
            return b"", np.zeros(1, np.int64)
        if not self.map.units and not self.collapse:
            if not self.dummy_prefix:
                return text, np.arange(len(text) + 1)
            return b" " + text, np.concatenate([[0], np.arange(len(text) + 1)])
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size, new = self.map.longest(text, at) or (0, b"")
            if not size:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at:at + size]
            for byte in new:
                if not (self.collapse and byte == 32 and (not out or out[-1] == 32)):
                    out.append(byte)
                    source.append(at)
            at += size
        end = len(text)
        while self.collapse and out and out[-1] == 32:
            out.pop()
            end = source.pop()
        if out and self.dummy_prefix:
            out.insert(0, 32)
            source.insert(0, source[0])
        return bytes(out), np.array([*source, end], np.int64)

    def merge(self, text: str) -> list[str]:
        """Symbols left when no neighbours can merge: best score first, then leftmost."""
        costs, parts = self.costs, list(text)
        if len(parts) <= SHORT:
            pairs = [costs.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            while pairs:
                best = min(pairs)
                if best == NEVER:
                    break
                i = pairs.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del pairs[i]
                if i:
                    pairs[i - 1] = costs.get(parts[i - 1] + parts[i], NEVER)
                if i < len(pairs):
                    pairs[i] = costs.get(parts[i] + parts[i + 1], NEVER)
            return parts
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(costs[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in costs]
        heapq.heapify(queue)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, ""
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (pair := parts[a] + parts[b]) in costs:
                    heapq.heappush(queue, (costs[pair], a, pair))
        return [p for p in parts if p]

    def encode_chunk(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a normalised chunk, and the byte at which each one ends in it."""
        ids, ends, at = [], [], 0
        upto = [*accumulate((len(c.encode()) for c in text), initial=0)]  # marks and spaces differ in size
        for symbol in self.merge(text.replace(" ", "▁")):
            start, at = upto[at], at + len(symbol)
            if symbol in self.ids:
                ids.append(self.ids[symbol])
                ends.append(upto[at])
            elif self.bytes:
                for k, byte in enumerate(symbol.encode()):
                    ids.append(self.bytes[byte])
                    ends.append(start + k + 1)
            elif ids and ids[-1] == self.unknown:
                ends[-1] = upto[at]
            else:
                ids.append(self.unknown)
                ends.append(upto[at])
        return ids, ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        text = b"".join([self.printed[i] for i in ids.tolist()])
        if self.dummy_prefix or self.collapse:
            first = next((i for i in ids.tolist() if self.kinds[i] != CONTROL), None)
            if first is not None and self.printed[first][:1] == b" " and self.kinds[first] == NORMAL:
                text = text.lstrip(b" ") if self.collapse else text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:  # every stray byte gives one replacement character
            out = []
            while text:
                try:
                    out.append(text.decode())
                    break
                except UnicodeDecodeError as wrong:
                    out.append(text[:wrong.start].decode() + "�")
                    text = text[wrong.start + 1:]
            return "".join(out)

    @property
    def printed(self) -> list[bytes]:
        if not hasattr(self, "_printed"):
            show = {NORMAL: lambda p: p.replace(MARK, b" "), BYTE: lambda p: bytes([int(p[3:5], 16)]),
                    CONTROL: lambda p: b"", UNKNOWN: lambda p: UNKNOWN_TEXT}
            self._printed = [show[k](p) for p, k in zip(self.pieces, self.kinds)]
        return self._printed


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode_texts(column: pa.Array, model: PieceModel, known: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts end to end, the original byte at which each piece ends
    in its text, and the bounds of each text's ids."""
    data, bounds = utf8(column)
    raw = data.tobytes()
    normal = [model.normalise(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    text = b"".join([n[0] for n in normal])
    upto = np.cumsum([0, *(len(n[0]) for n in normal)])
    data = np.frombuffer(text, np.uint8)
    cut = np.zeros(len(data), bool)
    if model.cuts and len(data):
        before = np.concatenate([[32], data[:-1]])
        cut = (data == 32) & (before != 32) & (before != MARK[-1])
    cut[upto[:-1][upto[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    stops = np.append(starts[1:], len(data))[:len(starts)]
    _, first, chosen = np.unique(hash_spans(data, starts, stops), return_index=True, return_inverse=True)
    if len(known) > CACHE:
        known.clear()
    parts = []
    for a, b in zip(starts[first].tolist(), stops[first].tolist()):
        key = text[a:b]
        if (part := known.get(key)) is None:
            pairs = chain.from_iterable(zip(*model.encode_chunk(key.decode())))
            part = known[key] = array("i", pairs).tobytes()
        parts.append(part)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 8
    pool = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)
    where = gather(lengths, np.cumsum(lengths) - lengths, chosen)
    ids, ends = pool[where, 0], pool[where, 1] + np.repeat(starts, lengths[chosen])
    pieces = np.concatenate([[0], np.cumsum(lengths[chosen])])[np.searchsorted(starts, upto)]
    # From the normalised text back to the original one.
    which = np.repeat(np.arange(len(normal)), np.diff(pieces))
    origin = np.concatenate([np.zeros(0, np.int64)] + [n[1] for n in normal])
    ends = origin[ends + which] if len(ids) else ends
    return ids, ends.astype(np.int32), pieces


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` and ``ends``, where piece
    ``i`` covers the original UTF-8 bytes from ``ends[i - 1]`` (0 for the first)
    to ``ends[i]``. Null and empty texts have no pieces; rows are independent,
    and other columns are ignored."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_path), {}
        for batch in slices(batches):
            ids, ends, bounds = encode_texts(batch.column("text"), model, known)
            bounds = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, pa.array(ids)),
                 pa.ListArray.from_arrays(bounds, pa.array(ends))], ["doc_id", "ids", "ends"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` of every row into ``text``, keeping the other columns.
    A null list gives a null text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            column = batch.column("ids")
            ids, bounds = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
            valid = column.is_valid().to_pylist()
            texts = [model.decode(ids[a:b]) if ok else None for a, b, ok in zip(bounds, bounds[1:], valid)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("text", StringType())]))
