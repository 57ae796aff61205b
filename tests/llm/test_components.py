"""Connected components of small random graphs, against repeated merging, and
marks of candidates."""

import random

import pytest

from quire.llm import components, near_dedup


def merged(edges):
    lowest = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(lowest[a], lowest[b])
            changed |= lowest[a] != least or lowest[b] != least
            lowest[a] = lowest[b] = least
    return lowest


@pytest.mark.parametrize("share", [1_000_000, 40])
def test_components_match_merging(spark, monkeypatch, share):
    monkeypatch.setattr(components, "TASK_LINKS", share)
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)]
    edges += [(n + 1, n) for n in range(200, 260)] + [(n, 300) for n in range(301, 330)] + [(5, 5), (201, 200)]
    rng.shuffle(edges)
    linked = [e for e in edges if e[0] != e[1]]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(5)
    found = [tuple(r) for r in components.connected_components(frame).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == merged(linked)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([(4, 4)], "a long, b long")).collect() == []


def test_marked_rows_hold_every_id(spark):
    texts = spark.range(-500, 20_000).selectExpr("id AS doc_id", "'x' AS text")
    ids = spark.range(-400, 20_000, 37).selectExpr("id AS doc_id")
    left = {r.doc_id for r in near_dedup.marked(texts, ids).collect()}
    wanted = {r.doc_id for r in ids.collect()}
    assert wanted <= left and len(left) < len(wanted) + 20
