"""Jobs whose result has no DuckDB statement, checked against brute force
computed here, round trips, or re-runs; and the streams, restarted on
made-up ledger files."""

import json
import os
import re

import duckdb
from pyspark.sql import functions as F

from quire.operators import fields as fd
from quire.operators.export import write_sheet
from quire.operators.hooks import map_entities
from quire.operators.media import write_file_bytes
from quire.plans import catalog, changes, sheets
from quire.streaming import jobs
from quire.tables import read_table


def test_entity_json_payloads(spark, sf_dir):
    got = {r.node_id: json.loads(r.payload) for r in catalog.write_entity_json(spark, sf_dir).collect()}
    nodes = read_table(spark, sf_dir, "catalog_nodes").select("node_id", "bundle", "title", "status",
                                                              "field_identifier").collect()
    assert len(got) == len(nodes)
    for n in nodes:
        want = {"type": [{"target_id": n.bundle, "target_type": "node_type"}], "title": [{"value": n.title}],
                "status": [{"value": n.status}]}
        if n.field_identifier:
            want["field_identifier"] = [{"value": v} for v in n.field_identifier]
        assert got[n.node_id] == want


def test_minted_identifiers_are_stable_and_well_formed(spark, sf_dir):
    first = {(r.sheet, r.row_no): r.field_identifier for r in sheets.mint_identifiers(spark, sf_dir).collect()}
    again = {(r.sheet, r.row_no): r.field_identifier for r in sheets.mint_identifiers(spark, sf_dir).collect()}
    assert first == again and len(first) > 0
    shape = re.compile(r"^item-[0-9a-z]{5}-[0-9]{5}-[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(shape.match(v) for v in first.values())
    assert len(set(first.values())) == len(first)


def test_paragraphs_round_trip(spark, sf_dir):
    order = ("source", "uri", "title")
    rows = read_table(spark, sf_dir, "sheet_rows").select("field_authority").distinct()
    decoded = rows.select("field_authority", fd.decode_paragraphs("field_authority", order, "|", "%%").alias("p"))
    back = decoded.select("field_authority", "p", fd.encode_paragraphs("p", order, "|", "%%").alias("text"))
    checked = 0
    for r in back.collect():
        cell = r.field_authority
        if cell is None:
            continue
        parts = [x for x in cell.split("|") if x.strip() != ""]
        if all(x.count("%%") == 2 for x in parts):
            assert r.text == "|".join(parts)
            checked += 1
    assert checked > 0


def test_one_failing_script_does_not_stop_the_rest(spark):
    # made-up entities for the script runner
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 41)], "node_id long, title string").repartition(4)

    def even_only(entity_id, payload):
        if entity_id % 2:
            raise ValueError("odd entity")
        return json.loads(payload)["title"], 0
    got = {(r.entity_id, r.script): (r.output, r.exit_code)
           for r in map_entities(df, "node_id", {"even": even_only, "echo": lambda i, p: (str(i), 0)}).collect()}
    assert len(got) == 80
    assert all(got[(i, "echo")] == (str(i), 0) for i in range(1, 41))
    assert all(got[(i, "even")] == (f"t{i}", 0) for i in range(2, 41, 2))
    assert all(got[(i, "even")][1] == 1 for i in range(1, 41, 2))


def test_profile_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.column: (r.approx_distinct, r.n_null) for r in sheets.approx_sheet_profile(spark, root).collect()}
    con = duckdb.connect()
    table = f"'{root}/sheet_rows.parquet'"
    cols = [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM {table}").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        exact, nulls = con.sql(
            f"SELECT count(DISTINCT regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g')), "
            f"count(*) FILTER (WHERE {c} IS NULL) FROM {table}").fetchall()[0]
        assert got[c][1] == nulls
        assert abs(got[c][0] - exact) <= 0.05 * max(exact, 1)


def test_created_nodes_stream_restarts_without_repeats(spark, scratch):
    # made-up ledger entries: a repeated entry, a late entry, and an entry
    # for a node that does not exist
    nodes = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "node_id long, title string")
    schema = jobs.LEDGER_SCHEMA
    first = [("2024-01-02 00:00:00", "j", None, None, "a", 1, None), ("2024-01-02 00:00:00", "j", None, None, "a", 1, None),
             ("2024-01-03 00:00:00", "j", None, None, "b", 2, None), ("2024-01-03 00:00:00", "j", None, None, "z", 9, None)]
    second = [("2024-01-01 00:00:00", "j", None, None, "a", 1, None), ("2024-01-04 00:00:00", "j", None, None, "c", 3, None)]

    def frame(rows):
        return spark.createDataFrame(rows, "ts string, job string, parent_key string, parent_node_id long, key string, "
                                           "node_id long, host string").withColumn("ts", F.col("ts").cast("timestamp")) \
            .select([f.name for f in schema.fields])
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    frame(first).write.parquet(src)
    jobs.start_created_nodes(spark, src, nodes, out, ckpt).awaitTermination()
    frame(second).write.mode("append").parquet(src)
    jobs.start_created_nodes(spark, src, nodes, out, ckpt).awaitTermination()
    jobs.start_created_nodes(spark, src, nodes, out, ckpt).awaitTermination()
    got = sorted((r.node_id, r.title, str(r.first_ts)) for r in jobs.read_created_nodes(spark, out).collect())
    assert got == [(1, "one", "2024-01-01 00:00:00"), (2, "two", "2024-01-03 00:00:00"),
                   (3, "three", "2024-01-04 00:00:00")]


def test_exported_files_hold_their_bytes(spark, sf_dir, tmp_path):
    got = catalog.export_files_by_use(spark, sf_dir, str(tmp_path)).collect()
    content = {r.file_id: bytes(r.content) for r in read_table(spark, sf_dir, "catalog_files")
               .select("file_id", "content").collect()}
    assert len(got) > 0
    for r in got:
        data = (tmp_path / str(r.node_id) / str(r.file_id) / r.out_name).read_bytes()
        assert r.n_bytes == len(data)
        assert data == content[r.file_id]


def test_equal_file_names_of_one_node_are_all_written(spark, tmp_path):
    # made-up files of one node: two share a name
    files = spark.createDataFrame([(1, 7, "a.txt", b"one"), (1, 8, "a.txt", b"two")],
                                  "node_id long, file_id long, out_name string, content binary")
    paths = {r.file_id: r.path for r in write_file_bytes(files, str(tmp_path)).collect()}
    assert {i: open(p, "rb").read() for i, p in paths.items()} == {7: b"one", 8: b"two"}


def test_small_files_are_written_by_many_tasks(spark, tmp_path):
    files = spark.range(0, 60, 1, 1).selectExpr("id AS node_id", "id AS file_id", "'a.txt' AS out_name", "binary('x') AS content")
    tasks = write_file_bytes(files, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 60


def test_sheet_without_kept_rows_is_reported(spark, scratch):
    # made-up sheets: one holds only a comment row, one a repeated key and a bad date
    rows = spark.createDataFrame(
        [("none", 1, "# note", "bad", None), ("some", 1, "k", None, None), ("some", 2, "k", None, None),
         ("some", 3, "m", "not a date", None), ("some", 4, "n", "2001", None), ("some", 5, None, "bad", None)],
        "sheet string, row_no long, id string, field_edtf_date string, field_coordinates string")
    rows.write.parquet(f"{scratch}/in")
    jobs.start_sheet_validation(spark, f"{scratch}/in", rows.schema, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_sheet_validation(spark, f"{scratch}/out").collect())
    assert got == [("none", 0, 0), ("some", 4, 3)]


def test_rows_with_new_keys_are_found_without_moving_other_cells(spark, scratch):
    rows = [("a", 1, " k1 ", "t"), ("a", 2, "k2", "t"), ("a", 2, "k2", "t"), ("a", 3, "k2", None), ("b", 1, "K1", "t"),
            ("b", 2, "#k3", "t"), ("b", 3, " ", "t"), ("b", 4, None, "t"), ("b", 5, "k4", "t")]
    spark.createDataFrame(rows, "sheet string, row_no long, id string, title string").write.parquet(
        f"{scratch}/sheet_rows.parquet")
    spark.createDataFrame([(1, ["k1", None]), (2, ["k1", "k4"]), (3, []), (4, None)],
                          "node_id long, field_local_identifier array<string>").write.parquet(f"{scratch}/catalog_nodes.parquet")
    new = changes.skip_existing_keys(spark, scratch)
    assert sorted(map(tuple, new.collect())) == [("a", 2, "k2"), ("a", 3, "k2"), ("b", 1, "K1")]
    assert "title" not in new._jdf.queryExecution().executedPlan().toString()
