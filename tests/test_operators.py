"""Operator properties on small frames built here (made-up rows)."""

from pyspark.sql import functions as F

from quire.operators import changes as ch
from quire.operators import ledger as lg


def test_update_append_vectors(spark):
    nodes = spark.createDataFrame(
        [(1, ["70"], [("1", "2")]), (2, None, [("1", "2"), ("3", "4")])],
        "node_id long, field_identifier array<string>, field_coordinates array<struct<lat:string,lng:string>>")
    sheet = spark.createDataFrame(
        [("s", 1, "1", "72|73|73", "5,6|1,2"), ("s", 2, "1", "70| 74", None), ("s", 3, "2", "x", "9,9")],
        "sheet string, row_no long, node_id string, field_identifier string, field_coordinates string")
    result = ch.update_append(sheet, nodes)
    out = {r.node_id: r for r in result.output.collect()}
    assert out[1].field_identifier == ["70", "72", "73", "74"]
    assert out[1].coordinates == ["1,2", "5,6"]
    assert out[2].coordinates == ["1,2", "3,4"]
    warned = {(r.key, r.rule, r.severity) for r in result.issues.collect()}
    assert warned == {("1", "values_capped", "warning"), ("2", "values_capped", "warning")}


def test_update_replace_last_non_blank_wins(spark):
    nodes = spark.createDataFrame([(1, "Old", ["a"], True, [5], None)],
                                  "node_id long, title string, field_identifier array<string>, status boolean, "
                                  "field_subject array<long>, revision_log string")
    terms = spark.createDataFrame([(5, "subject", "Five", None), (6, "subject", "Six", None)],
                                  "term_id long, vocab string, name string, uri string")
    sheet = spark.createDataFrame(
        [("s", 1, "1", "New", "x|y", "0", "Six", None), ("s", 2, "1", "  ", None, "maybe", None, "note")],
        "sheet string, row_no long, node_id string, title string, field_identifier string, published string, "
        "field_subject string, revision_log string")
    r = ch.update_replace(sheet, nodes, terms).output.first()
    assert (r.title, r.field_identifier, r.status, r.field_subject, r.revision_log) == ("New", ["x", "y"], False,
                                                                                       [6], "note")


def test_delete_clears_every_present_field(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node_id long")
    sheet = spark.createDataFrame([("s", 1, "1", "x", None), ("s", 2, "2", None, None)],
                                  "sheet string, row_no long, node_id string, field_subject string, "
                                  "field_identifier string")
    got = sorted(tuple(r) for r in ch.update_clear(sheet, nodes, ["field_subject", "field_identifier"]).output.collect())
    assert got == [(1, "field_subject"), (2, "field_subject")]


def test_rollback_undoes_create(spark):
    sheet = spark.createDataFrame(
        [("s", 1, "p1", None, "Parent", "1", "a.jpg"), ("s", 2, "c1", "p1", "Child", "0", ""),
         ("s", 3, "c1", None, "Dup", "1", None), ("s", 4, "#x", None, "Comment", None, None),
         ("s", 5, "b", None, "  ", None, None)],
        "sheet string, row_no long, id string, parent_id string, title string, published string, file string"
    ).withColumn("field_model", F.lit("Image"))
    terms = spark.createDataFrame([(9, "models", "Image")], "term_id long, vocab string, name string")
    nodes = spark.createDataFrame([(100,)], "node_id long")
    result = ch.create_nodes(sheet, terms, nodes, job="j")
    out = {r.id: r for r in result.output.collect()}
    assert set(out) == {"p1"}
    assert out["p1"].node_id == 101 and out["p1"].model_tid == 9 and out["p1"].status
    assert {r.rule for r in result.issues.collect()} == {"duplicate_key", "blank_title"}
    ledger = result.ledger
    manifest = lg.rollback_manifest(ledger, "j")
    assert sorted(r.node_id for r in manifest.collect()) == [101]
    assert result.extra["media"].count() == 1


def test_created_records_hold_every_field_of_their_row(spark, sf_dir, scratch):
    nodes, terms = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("catalog_nodes", "vocab_terms"))
    subject = terms.filter("vocab = 'subject'").first().term_id
    agent = terms.filter("vocab = 'person'").first().term_id
    sheet = spark.createDataFrame(
        [("s", 1, "a", "A", "/collections/ararel", f"{subject}|{subject}", f"relators:pht:{agent}", "1987|soon",
          "+1.50,-2", "http://x.org%%X", "i1| i2", "fr", "2021-09-28T02:56:06+00:00", "4", None, None, None, None)],
        "sheet string, row_no long, id string, title string, field_member_of string, field_subject string, "
        "field_linked_agent string, field_edtf_date string, field_coordinates string, field_related_link string, "
        "field_identifier string, langcode string, created string, field_weight string, field_model string, "
        "parent_id string, published string, file string")
    ch.write_snapshot(ch.create_nodes(sheet, terms, nodes), scratch)
    written = spark.read.parquet(f"{scratch}/nodes")
    assert written.columns == nodes.columns and written.count() == nodes.count() + 1
    new, = written.join(nodes, "node_id", "left_anti").collect()
    assert (new.langcode, new.weight, new.created.year, new.member_of) == ("fr", 4, 2021, [101])
    assert new.field_subject == [subject] and new.field_edtf_date == ["1987"] and new.field_identifier == ["i1", "i2"]
    assert [tuple(a) for a in new.field_linked_agent] == [("relators:pht", str(agent), "taxonomy_term")]
    assert [tuple(c) for c in new.field_coordinates] == [("+1.50", "-2")]
    assert [tuple(u) for u in new.field_related_link] == [("http://x.org", "X")]


def test_resume_equals_unbroken_run(spark):
    rows = spark.createDataFrame([("s", 1, "a", None), ("s", 2, "b", "a"), ("s", 3, "c", "b")],
                                 "sheet string, row_no long, key string, parent_id string")
    ledger = spark.createDataFrame([("j", "a", 10, None), ("j", "a", 10, None), ("k", "b", 11, None)],
                                   "job string, key string, node_id long, parent_key string")
    got = sorted((r.key, r.done_parent_node_id) for r in lg.resume_rows(rows, ledger, "j").collect())
    assert got == [("b", 10), ("c", None)]


def test_closure_terminates_on_cycles(spark):
    from quire.operators.graph import closure
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, 99)], "child long, parent long")
    got = {(r.child, r.ancestor): r.depth for r in closure(spark, edges).collect()}
    assert got[(4, 3)] == 3 and got[(1, 1)] == 3 and got[(5, 99)] == 1
    assert (99, 5) not in got


def test_chain_parents_prefers_same_then_latest_earlier_sheet(spark):
    rows = spark.createDataFrame([("a", 1, "p", None), ("b", 1, "p", None), ("c", 1, "x", "p"), ("b", 2, "y", "p"),
                                  ("a", 2, "z", "q")], "sheet string, row_no long, key string, parent_id string")
    got = sorted(tuple(r) for r in ch.chain_parents(rows).collect())
    assert got == [("b", "y", "b", "p"), ("c", "x", "b", "p")]


def test_delete_media_keeps_files_still_in_use(spark):
    from quire.operators.media import delete_media
    media = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "media_id long, file_id long")
    doomed = spark.createDataFrame([(1,), (3,), (4,), (4,)], "media_id long")
    got = sorted((r.kind, r.entity_id) for r in delete_media(media, doomed).collect())
    assert got == [("file", 11), ("media", 1), ("media", 3), ("media", 4)]


def test_last_row_of_a_term_wins_as_a_whole(spark):
    from quire.operators.terms import update_terms
    sheet = spark.createDataFrame([("a", 1, "7", "first", "14", None), ("a", 2, "7", "second", " ", "")],
                                  "sheet string, row_no long, term_id string, term_name string, weight string, "
                                  "description string")
    terms = spark.createDataFrame([(7, "old", None, "kept")], "term_id long, name string, weight long, description string")
    assert [tuple(r) for r in update_terms(sheet, terms).collect()] == [(7, "second", None, "kept")]


def test_invalid_last_media_row_keeps_the_old_uses(spark):
    from quire.operators.media import update_media_uses
    sheet = spark.createDataFrame([("a", 1, "5", "1"), ("a", 2, "5", "none"), ("a", 3, "6", "1")],
                                  "sheet string, row_no long, node_id string, media_use_tid string")
    media = spark.createDataFrame([(50, [5]), (60, [6])], "media_id long, media_of array<long>")
    terms = spark.createDataFrame([(1, "media_use", "Original File")], "term_id long, vocab string, name string")
    updated, rejected = update_media_uses(sheet, media, terms)
    assert [tuple(r) for r in updated.collect()] == [(60, [1])]
    assert [r.row_no for r in rejected.collect()] == [2]


def test_appended_terms_number_parents_first(spark):
    from quire.operators.terms import append_terms, create_terms
    # made-up vocabulary and sheet: the grandchild and child rows come
    # before their parent row, and one parent already exists
    terms = spark.createDataFrame([(10, "subject", "Maps", None, None, None, None, True)],
                                  "term_id long, vocab string, name string, uri string, parent_id long, "
                                  "weight long, description string, status boolean")
    sheet = spark.createDataFrame(
        [("t.csv", 1, "subject", "", "Grandchild", "Child", "2", " note ", "0"),
         ("t.csv", 2, "subject", "", "Child", "Parent", "x", None, None),
         ("t.csv", 3, "subject", "", "Parent", None, None, None, None),
         ("t.csv", 4, "subject", "", "Atlas", "maps", None, None, None)],
        "sheet string, row_no long, vocab string, term_id string, term_name string, parent string, weight string, "
        "description string, published string")
    got = {r.name: r for r in append_terms(spark, create_terms(sheet, terms), terms).collect()}
    assert sorted(r.term_id for r in got.values()) == [11, 12, 13, 14]
    assert got["Parent"].term_id < got["Child"].term_id < got["Grandchild"].term_id
    assert got["Child"].parent_id == got["Parent"].term_id
    assert got["Grandchild"].parent_id == got["Child"].term_id
    assert got["Atlas"].parent_id == 10 and got["Parent"].parent_id is None
    assert got["Grandchild"].weight == 2 and got["Grandchild"].description == "note"
    assert got["Grandchild"].status is False and got["Child"].status is True


def test_missing_terms_appended_in_first_use_order(spark):
    from quire.operators.terms import append_terms, missing_term_rows, missing_terms
    # made-up vocabulary and subject values
    terms = spark.createDataFrame([(5, "subject", "Maps", None, None, None, None, True)],
                                  "term_id long, vocab string, name string, uri string, parent_id long, "
                                  "weight long, description string, status boolean")
    values = spark.createDataFrame(
        [("s", 2, 0, "Rivers"), ("s", 1, 1, "geographic:Delta"), ("s", 1, 0, "Lakes"), ("s", 3, 0, "maps"),
         ("s", 4, 0, "rivers")], "sheet string, row_no long, pos int, value string")
    missing = missing_terms(values, terms)
    got = {(r.vocab, r.name): (r.term_id, r.parent_id, r.status)
           for r in append_terms(spark, missing_term_rows(missing), terms, ("sheet", "row_no", "pos")).collect()}
    assert got == {("subject", "Lakes"): (6, None, True), ("geographic", "Delta"): (7, None, True),
                   ("subject", "Rivers"): (8, None, True)}
    assert missing_terms(values, terms, protected=("subject", "geographic")).count() == 0


def test_delete_nodes_reports_unknown_and_writes_snapshots(spark):
    # made-up catalogue: media 20 belongs to nodes 1 and 2, media 21 to node 3
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node_id long")
    media = spark.createDataFrame([(20, [1, 2], 30), (21, [3], 31)], "media_id long, media_of array<long>, file_id long")
    files = spark.createDataFrame([(30,), (31,)], "file_id long")
    sheet = spark.createDataFrame([("d.csv", 1, " 1 "), ("d.csv", 2, "99"), ("d.csv", 3, "x"), ("d.csv", 4, "1")],
                                  "sheet string, row_no long, node_id string")
    result = ch.delete_nodes(sheet, nodes, media, files)
    assert sorted((r.kind, r.entity_id) for r in result.output.collect()) == [("file", 30), ("media", 20), ("node", 1)]
    assert sorted(r.row for r in result.issues.collect()) == [2, 3]
    assert sorted(r.node_id for r in result.extra["nodes"].collect()) == [2, 3]
    assert [r.media_id for r in result.extra["media"].collect()] == [21]
    assert [r.file_id for r in result.extra["files"].collect()] == [31]
