"""Versions of the catalogue, resumed loads, updates of every kind of field,
pages from folders and changes of terms. All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from quire.operators import pages, terms as tm
from quire.operators.changes import create_nodes, update_replace
from quire.operators.fields import FieldLimits
from quire.operators.prepare import distinct_cells
from quire.tables import read_table
from quire.versions import Change, Versions


@pytest.fixture(scope="module")
def make(spark, data_root):
    """Rows of a catalogue or sheet table from dictionaries; other columns are NULL."""
    def rows(table, *values):
        schema = read_table(spark, f"{data_root}/sf0.001", table).schema
        return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)
    return rows


TERMS = [(1, "subject", "Ships", None), (2, "subject", "ships!", 1), (3, "subject", "Sails", 2), (4, "geographic", "Ships", None),
         (5, "person", "Ada", None), (6, "person", "ADA", None), (7, "media_use", "Original File", None),
         (8, "models", "Page", None), (9, "subject", "--", None), (10, "subject", "?", None)]


@pytest.fixture(scope="module")
def terms(make):
    return make("vocab_terms", *[{"term_id": i, "vocab": v, "name": n, "parent_id": p, "status": True} for i, v, n, p in TERMS])


def agent(rel, term):
    return {"rel_type": rel, "target_id": str(term), "target_type": "taxonomy_term"}


def test_replaced_subjects_may_be_named_by_uri_or_vocabulary(make, terms):
    nodes = make("catalog_nodes", {"node_id": 50, "field_subject": [1]})
    named = terms.withColumn("uri", F.when(F.col("term_id") == 3, "http://sails"))
    sheet = make("update_rows", {"sheet": "a", "row_no": 1, "node_id": "50", "field_subject": "geographic:Ships|http://sails"})
    assert update_replace(sheet, nodes, named).output.first().field_subject == [4, 3]


@pytest.fixture()
def store(spark, scratch, make, terms):
    nodes = make("catalog_nodes", *[{"node_id": i, "title": f"old {i}", "status": True} for i in (1, 2, 3)])
    media = make("catalog_media", {"media_id": 1, "media_of": [1]})
    tables = {"nodes": nodes, "media": media, "terms": terms, "ledger": make("id_ledger", {"job": "x", "key": "k", "node_id": 3})}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/given/{name}")
    return Versions.start(spark, f"{scratch}/store", {name: f"{scratch}/given/{name}" for name in tables})


def titles(store, version=None):
    return {r.node_id: r.title for r in store.read("nodes", version).collect()}


def test_create_update_delete_and_restore(store, make, spark):
    first = titles(store)
    store.commit({"nodes": Change(make("catalog_nodes", {"node_id": 4, "title": "new"}, {"node_id": 2, "title": "changed"}))})
    store.commit({"nodes": Change(make("catalog_nodes", {"node_id": 1, "title": "again"}), spark.createDataFrame([(4,), (3,)], "node_id long"))})
    assert titles(store) == {1: "again", 2: "changed"}
    assert titles(store, 1) == {1: "old 1", 2: "changed", 3: "old 3", 4: "new"}
    assert {r.node_id for r in store.touched("nodes", 1, 2).collect()} == {1, 3, 4}
    assert store.restore(0) == 3 and titles(store) == first == titles(store, 0)
    with pytest.raises(Exception, match="(?i)exists"):
        store._write_list(3, store._list(0))


def test_many_changes_are_written_anew(store, make):
    for i in range(10):
        store.commit({"nodes": Change(make("catalog_nodes", {"node_id": 1, "title": f"step {i}"}))})
    assert titles(store) == {1: "step 9", 2: "old 2", 3: "old 3"} and titles(store, 5)[1] == "step 4"
    assert sum(name == "nodes" for name, _, _ in store._list(10)) < 5


def test_pages_are_numbered_by_the_end_of_their_name(spark):
    paths = ["p/0/k/a-b-007.tif", "p/0/k/12.jpg", "p/0/k/THUMBS.DB", "p/0/k/x-3a.tif", "p/0/k/y_4.tif", "p/0/other/z-1.tif"]
    numbered, rest = pages.numbered_pages(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert {r.path for r in rest.collect()} == {"p/0/k/x-3a.tif", "p/0/k/y_4.tif"}
    parents = spark.createDataFrame([("s", "k", "Book", 9), ("t", "k", "Copy", 8), ("s", "K", "No", 7)],
                                    "sheet string, id string, title string, node_id long")
    got = {(r.sheet, r.path, r.weight, r.page_title, r.media_bundle) for r in pages.pages_of(parents, numbered).collect()}
    assert got == {(s, p, n, f"{t}, page {n}", b) for s, t in (("s", "Book"), ("t", "Copy"))
                   for p, n, b in (("p/0/k/a-b-007.tif", 7, "file"), ("p/0/k/12.jpg", 12, "image"))}


def test_merged_terms_keep_the_order_of_lists_and_change_nothing_twice(make, terms):
    nodes = make("catalog_nodes", {"node_id": 1, "field_subject": [3, 2, 1, 77, 3], "field_linked_agent": [agent("r:a", 6), agent("r:b", 6), agent("r:a", 5)]},
                 {"node_id": 2, "field_subject": [3, 3, 10]})
    mapping = tm.duplicate_terms(terms)
    assert {(r.term_id, r.kept_id) for r in mapping.collect()} == {(2, 1), (6, 5)}
    changed = tm.replace_terms(nodes, mapping)
    row, = changed.collect()
    assert (row.node_id, row.field_subject) == (1, [3, 1, 77])
    assert [(a.rel_type, a.target_id) for a in row.field_linked_agent] == [("r:a", "5"), ("r:b", "5")]
    assert tm.replace_terms(changed, mapping).isEmpty()
    assert {(r.term_id, r.parent_id) for r in tm.merged_terms(terms, mapping).collect()} == {(3, 1)}


def test_terms_move_by_id_or_name(make, terms):
    sheet = make("term_rows", {"sheet": "a", "row_no": 1, "vocab": " Subject", "term_name": "SAILS", "parent": "ships", "published": "0"},
                 {"sheet": "a", "row_no": 2, "vocab": "subject", "term_id": "3", "parent": "nowhere", "published": "perhaps"},
                 {"sheet": "a", "row_no": 3, "vocab": "subject", "term_id": "4", "parent": "1"},
                 {"sheet": "a", "row_no": 4, "vocab": "unknown", "term_id": "3", "parent": "9"})
    updated, issues = tm.move_terms(sheet, terms)
    assert [(r.term_id, r.parent_id, r.status) for r in updated.collect()] == [(3, 1, False)]
    assert {(r.row, r.rule, r.value) for r in issues.collect()} == {(2, "unknown_parent", "nowhere"), (3, "unknown_term", "4")}


def test_rows_are_told_apart_by_cells_that_are_not_asked_for(make):
    row = {"sheet": "s", "row_no": 1, "id": "a", "field_description": "long", "field_rights": None}
    sheet = make("sheet_rows", row, row, {**row, "field_description": None, "field_rights": "long"})
    assert [tuple(r) for r in distinct_cells(sheet, ["id", "absent"]).collect()] == [("s", 1, "a")] * 2
