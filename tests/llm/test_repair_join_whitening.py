"""Conversation repair, the similarity join, whitening and text hashes, against
brute force. Chat turns, texts and vectors are made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import jaccard_join, line_dedup, passage_dedup
from quire.llm.conversations import repair, transcript_digests
from quire.llm.text import hash_spans
from quire.llm.whitening import leading_components, whiten

TURNS = "conv_id long, turn long, role string, text string, slice string, place int"


def cheapest(turns):
    """All edits of a short conversation, tried out: (cost, audit, what is left)."""
    best = {("", False): (0, "", ())}  # by letters so far: empty, after s, u or a

    def add(found, state, cost, audit, left):
        if state not in found or (cost, audit) < found[state][:2]:
            found[state] = cost, audit, left

    def allowed(last, role):
        return {"s": last == "", "u": last != "u", "a": last == "u"}.get(role[:1], False)

    def inserted(found):
        found = dict(found)
        for _ in range(3):
            for (last, _), (cost, audit, left) in list(found.items()):
                for role in ("user", "assistant"):
                    if allowed(last, role):
                        add(found, (role[0], False), cost + 5, audit + "I", (*left, (role, "")))
        return found

    for role, text, fault in turns:
        before, best = inserted(best), {}
        for (last, _), (cost, audit, left) in before.items():
            add(best, (last, False), cost + 2, audit + "D", left)
            if fault in ("", "truncated"):
                stays = cost + 5 * (fault == "truncated")
                if allowed(last, role):
                    add(best, (role[0], False), stays, audit + "K", (*left, (role, text)))
                for other in ("user", "assistant"):
                    if allowed(last, other):
                        add(best, (other[0], False), stays + 1, audit + "R", (*left, (other, text)))
    return min(v for (last, _), v in inserted(best).items() if last in ("", "a"))


@pytest.mark.parametrize("slice_rows", [2, 1000])
def test_repairs_are_the_cheapest(spark, slice_rows):
    rng = random.Random(3)
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             rng.choice(["Yes.", "Why?\n", "so", "ok", " \t", None, f"{t}!", f"{t}."]), "x", 1)
            for c in [None, *range(40)] for t in range(rng.randint(1, 9))]
    report, repaired = repair(spark.createDataFrame(rows, TURNS).repartition(5), slice_rows)
    report = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(repaired).collect()}
    spaced = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows]
    for conv, turns in itertools.groupby(sorted(spaced, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2:])),
                                         key=lambda r: r[0]):
        seen, judged, turns = set(), [], list(turns)
        for _, _, role, text in turns:
            core = text.rstrip(" \t\n\v\f\r")
            fault = ("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, left = cheapest(judged)
        got = report[conv]
        assert (got.cost, got.audit) == (cost, audit)
        assert [got.blank, got.duplicate, got.truncated] == [sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")]
        pairs = zip([t[2][:1] for t in turns], [t[2][:1] for t in turns[1:]])
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs)
        numbers = [t[1] for t in turns if t[1] is not None]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        text = "\n".join(f"{r}:{x}" for r, x in left)
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    report, repaired = repair(spark.createDataFrame([], TURNS))
    assert report.isEmpty() and repaired.isEmpty() and transcript_digests(repaired).isEmpty()


def shingles(text, width=5):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similarity_join_finds_every_link(spark):
    rng = random.Random(5)

    def changed(words, n):
        words = list(words)
        for i in rng.sample(range(len(words)), min(n, len(words))):
            words[i] = f"new{rng.random()}"
        return words

    base = [[f"w{rng.randint(0, 300)}" for _ in range(size)] for size in (3, 5, 9, 12, 30, 60, 150, 400)]
    texts = [" ".join(changed(words, n)) for words in base for n in (0, 0, 1, 1, 2, 3, 5, 8)]
    texts += [None, "", " \n", "a", "A", "ä", "Ä", texts[30].upper().replace(" ", "\n")] + [" ".join(base[6] + base[4]), " ".join(base[6][:130])]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(1, texts[20], "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, n_shingles int").repartition(6)
    sets, low = [(i, shingles(t)) for i, t, *_ in rows], {i: i for i, *_ in rows}
    for _ in range(6):
        for (i, a), (j, b) in itertools.combinations(sets, 2):
            if i == j or a and b and 100 * len(a & b) >= 80 * len(a | b):
                low[i] = low[j] = min(low[i], low[j])
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(s), low[i]) for i, s in sets)
    assert len({low[i] for i in low}) < len(low) - 20
    assert jaccard_join.similar_documents(docs.limit(0)).isEmpty()


def test_long_texts_with_common_passages_are_told_apart_early(spark, monkeypatch):
    compared, link = [], jaccard_join.link_groups
    monkeypatch.setattr(jaccard_join, "link_groups", lambda members, compare: compared.extend(
        r.id for r in members.select("id").collect()) or link(members, compare))
    common = " ".join(f"c{i}" for i in range(600))
    texts = [common + "".join(f" w{n}.{i}" for i in range(1400)) for n in range(8)]
    texts.append(texts[7] + " and more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: min(i, 7) for i in range(9)}
    assert sorted(compared) == [7, 8]


def test_class_counts_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    for size in (1, 5, 30, 400, 3000):
        values = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        sets = [np.sort(values[i:i + size]) for i in (0, size // 10, size // 2, size)]
        codes = jaccard_join.CIRCLES[jaccard_join.class_counts(sets, jaccard_join.band_of(size))].reshape(4, -1)
        for a, b in itertools.combinations(range(4), 2):
            assert np.bitwise_count(codes[a] ^ codes[b]).sum() <= len(np.setxor1d(sets[a], sets[b]))


def test_similar_sets_always_share_a_listed_subset():
    rng = np.random.default_rng(1)
    for size in [5, 6, 9, 11, 14, 20, 28, 40, 61, 100, 250]:
        for _ in range(30):
            values = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64) * np.uint64(2)
            apart = size // 9  # replaced values; the sets then share at least 80 percent
            a, b = np.unique(values[:size]), np.unique(values[apart:size + apart])
            if 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
                continue
            band = jaccard_join.band_of(max(len(a), len(b)))
            if plan := jaccard_join.allocate(band):
                keys = [jaccard_join.listed([s], band, plan)[0] for s in (a, b)]
                assert len(np.intersect1d(*[k[(k & np.uint64(2)) == 0] for k in keys]))


def test_whitened_vectors_match_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((60, 5)) * [3, 2, 1, .5, .1]).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(0, vectors[4].tolist(), 7), (None, vectors[5].tolist(), 7)]
    odd = [(90, None, 7), (91, [1.0, None, 1.0, 1.0, 1.0], 7), (92, [float("nan")] * 5, 7), (93, [1.0], 7), (94, [], 7)]
    schema = "vec_id long, embedding array<float>, component int"
    got = whiten(spark.createDataFrame(rows + odd, schema).repartition(4), 3).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows]).astype(float)) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = np.abs((x - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    assert len(got) == 3 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for c in (1, 2, 3):
        part = got[got["component"] == c]
        assert np.allclose(np.sort(part["whitened"].abs()), np.sort(want[:, c - 1]))
        assert np.allclose(part["explained"], values[-c] / values.sum())
        assert sorted(part["deviation"]) == sorted(((n * x - total) ** 2).sum(axis=1).astype(int))
    assert whiten(spark.createDataFrame(odd[:3], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 7)] * 3, schema)).isEmpty()  # nothing varies


def test_equal_and_close_eigenvalues_are_all_found():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    for spectrum in ([5.0] * 30, [900.0] + [1 + i * 1e-3 for i in range(29)], [4.0, 4.0, 3.0] + [0.0] * 27):
        matrix = turn * spectrum @ turn.T
        values, vectors = leading_components((matrix + matrix.T) / 2, 16)
        want = np.sort(spectrum)[::-1][:16]
        assert np.allclose(values, want[want > 0]) and np.allclose(matrix @ vectors, vectors * values, atol=1e-9)


@pytest.fixture(scope="module")
def mirrored():
    """Two long words of a and b that hashes modulo a power of two cannot tell apart."""
    word = b"a"
    for _ in range(10):
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    return word.decode(), word.translate(bytes.maketrans(b"ab", b"ba")).decode()


def test_mirrored_words_have_different_hashes(mirrored):
    data = np.frombuffer("".join(mirrored).encode(), np.uint8)
    assert len(set(hash_spans(data, np.array([0, 1024]), np.array([1024, 2048])).tolist())) == 2


def test_text_that_only_looks_repeated_stays(spark, mirrored):
    words = [f"w{i}" for i in range(19)]
    docs = spark.createDataFrame([(i, " ".join([*words, m])) for i, m in enumerate(mirrored)], "doc_id long, text string")
    assert passage_dedup.remove_repeats(docs).agg(F.sum("n_removed")).first()[0] == 0
    lines = spark.createDataFrame([(i, "\n".join([m, "b", "c", "d"])) for i, m in enumerate(mirrored)], "doc_id long, text string")
    assert line_dedup.remove_repeats(lines).agg(F.sum("n_removed")).first()[0] == 0
