"""The corpus operators on small made-up texts, against brute force or the
tokenizer libraries. The rows hold nulls, empty texts, copies, repeated ids and
columns whose names the operators use themselves."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from quire.llm import (byte_dedup, exact_dedup, language_id, line_dedup, near_dedup, neighbours, packing,
                       passage_dedup, pieces)
from quire.session import work_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, block long, row long, found string, n_removed string"


def made_up_texts():
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "é", "ß"]) for _ in range(rng.randint(1, 4)))
                        for _ in range(n))

    passage, page = prose(40), "\n".join(prose(6) for _ in range(12))
    texts = [prose(rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{prose(15)} {passage} {prose(15)}" for _ in range(5)] + [page, page, page + "\nmore", passage]
    texts += [None, "", " \n\t", "ka", "ka", "Ka  lo mi \U0001F600", "x" * 700, "x" * 700, texts[3].upper()]
    return texts + [" ".join(texts[9].split()[:-1] + ["changed"]), texts[4].replace(" ", "\n")]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return list(enumerate(texts)) + [(3, texts[3]), (None, texts[5]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "xx", 1, 2, "f", "g") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def without_repeats(rows, split, width):
    """Items that are left of every row, by comparing all windows."""
    seen, out = set(), []
    for doc_id, text in in_order(rows):
        items = split(text or "")
        gone = [False] * len(items)
        for i in range(len(items) - width + 1):
            window = tuple(items[i:i + width])
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        out.append((doc_id, [x for x, g in zip(items, gone) if not g], sum(gone)))
    return out


def same(left, right):
    assert sorted(left, key=repr) == sorted(right, key=repr)


def test_passages_match_brute_force(docs, rows):
    found = passage_dedup.remove_repeats(docs)
    assert found.columns == [c for c in docs.columns if c != "n_removed"] + ["n_words", "n_removed"]
    same([(r.doc_id, WORDS.findall(r.text or ""), r.n_removed) for r in found.collect()],
         without_repeats(rows, WORDS.findall, passage_dedup.WINDOW))


def test_bytes_match_brute_force(docs, rows):
    same([(r.doc_id, list(r.kept), r.n_removed) for r in byte_dedup.remove_repeats(docs).collect()],
         without_repeats(rows, lambda t: list(t.encode()), byte_dedup.WINDOW))


def test_lines_match_brute_force(docs, rows):
    seen, expected = set(), []
    for doc_id, text in in_order(rows):
        lines = (text or "").split("\n")
        gone = [False] * len(lines)
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if j - i >= line_dedup.MIN_LINES or len(WORDS.findall(" ".join(run))) >= line_dedup.MIN_WORDS:
                    if run in seen:
                        gone[i:j] = [True] * (j - i)
                    seen.add(run)
        expected.append((doc_id, "\n".join(x for x, g in zip(lines, gone) if not g), sum(gone)))
    found = line_dedup.remove_repeats(docs).collect()
    same([(r.doc_id, r.text or "", r.n_removed) for r in found], expected)


def test_a_long_line_and_the_short_one_after_it_are_removed(spark):
    long = " ".join(f"w{i}" for i in range(line_dedup.MIN_WORDS))
    texts = spark.createDataFrame([(1, f"{long}\nend"), (2, f"new\n{long}\nend"), (3, "end")], "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_dedup.remove_repeats(texts).collect())
    assert found == [(1, f"{long}\nend"), (2, "new"), (3, "end")]


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    named = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in named}
    for _ in named:
        for i, a in named:
            for j, b in named:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_exact_duplicates_and_a_second_batch(spark, docs, rows):
    index = exact_dedup.DigestIndex(spark, work_path(spark, "index"), buckets=4)
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    found = exact_dedup.deduplicate(docs, index).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep = min(members)
        for r in (r for r in found if r.text_sha256 == digest):
            assert (r.group_size, r.keep_id) == (len(members), None if keep[1] else keep[2])
    again = exact_dedup.deduplicate(docs.limit(9), exact_dedup.DigestIndex(spark, index.path, buckets=4))
    assert not any(r.kept for r in again.collect())


def test_pieces_match_the_library(docs, rows):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.decode_documents(pieces.encode_documents(docs, path), path).collect()
    same([(r.doc_id, r.ids, r.text) for r in found],
         [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows])


def test_character_map_matches_the_library():
    import sentencepiece
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False,
                                                    remove_extra_whitespaces=False, escape_whitespaces=False)
    spec = dict(next(v and list(pieces._fields(v)) for f, v in pieces._fields(library.serialized_model_proto())
                     if f == 3))
    table, text = pieces.CharacterMap(spec[2]), "ﬁ ① Å ½ plain 한"
    raw, at, out = text.encode(), 0, b""
    while at < len(raw):
        size, new = table.longest(raw, at) or (1, raw[at:at + 1])
        out, at = out + new, at + size
    assert out.decode() == library.normalize(text)


def test_chunks_met_before_are_not_encoded_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, asked = packing.encode_chunks, []
    monkeypatch.setattr(packing, "encode_chunks", lambda data, starts, *rest: asked.append(len(starts)) or encode(data, starts, *rest))
    packing.encoded_before.cache_clear()

    def ids(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return packing.tokenize(data, np.array([0, len(data)]), path)[0].tolist()

    texts = ["one two  three", "one two four\n", "", "one two  three"]
    want = [packing._tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids(t) for t in texts] == want and asked[1:] == [2, 0, 0]  # a word and a line break are new
    monkeypatch.setattr(packing, "REMEMBERED", 2)  # forgetting changes nothing
    assert [ids(t) for t in texts] == want


def test_packing_holds_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, capacity=256).collect()
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    expected = [t for _, text in rows for t in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]]
    assert sorted(t for r in found for t in np.frombuffer(r.ids, "<u4").tolist()) == sorted(expected)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "ou"], "bb": ["eau", "que", "é"], "cc": ["sch", "ung", "ß"]}
    made = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(rng.choices(list(parts), k=60))]
    docs = spark.createDataFrame([*made, (60, None, "aa"), (61, "123 ...", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.learn(docs.where("doc_id < 30"))).collect()
    assert all(r.lang_pred == r.lang for r in found if 30 <= r.doc_id < 60)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in found if r.doc_id >= 60)


def test_automata_read_greedily_and_take_little_memory():
    rng = random.Random(5)
    learned = bytes(rng.choices(b"abcd ", k=4000))
    tracemalloc.start()
    automaton = language_id.SuffixAutomaton(learned)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 60 * len(learned)

    def greedy(text):
        count = at = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in learned:
                end += 1
            count, at = count + 1, end
        return count

    texts = [bytes(rng.choices(b"abcdx ", k=k)) for k in [0, 1, 900, 700, *range(2, 60)]]
    ends = np.cumsum([len(t) for t in texts])
    found = automaton.phrases(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends)
    assert found.tolist() == [greedy(t) for t in texts]


def test_copies_take_one_place_in_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 2)
    texts = spark.createDataFrame([(i, "kalo" if i % 2 else "miter", "xx") for i in range(8)],
                                  "doc_id long, text string, lang string")
    (_, learned), = language_id.learn(texts)
    assert set(learned.split()) == {b"kalo", b"miter"}


def test_short_texts_fill_their_windows(spark):
    texts = spark.createDataFrame([(i, "ka") for i in range(3000)], "doc_id long, text string").coalesce(1)
    found = packing.pack_documents(texts, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    tokens = sum(r.length for r in found)
    assert len({r.sequence_id for r in found}) <= -(-tokens // packing.CAPACITY) + 1


@pytest.mark.parametrize("block", [4096, 7])
def test_neighbours_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    # Spark would else merge these few rows into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(90, 8)).round(1).tolist()
    vectors[5] = vectors[6]
    bad = [None, [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None]]
    table = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.vec_id % 10 == 0, k=5).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    scores = np.array(vectors) @ np.array(vectors).T
    for q in range(0, 90, 10):
        order = sorted((i for i in range(90) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order
