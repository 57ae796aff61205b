"""Jobs over the ID ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import ledger as lg
from quire.operators.prepare import kept_rows
from quire.plans import sql_text as sq
from quire.session import work_path, written
from quire.tables import read_table


def _ledger(spark, root):
    return read_table(spark, root, "id_ledger")


def _kept(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return kept_rows(read_table(spark, root, "sheet_rows").select("sheet", "row_no", "id", *cols))


def ledger_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per job: entries ingested and the last sheet key and node ID."""
    return lg.ledger_progress(_ledger(spark, root))


def ledger_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries whose sheet key occurs more than once."""
    return lg.ledger_duplicates(_ledger(spark, root), "key").select("ts", "job", "key", "node_id", "host")


def latest_ledger_entry(spark: SparkSession, root: str, hosts: tuple[str, ...] = ()) -> DataFrame:
    """The newest ledger entry of each sheet key."""
    ledger = lg.filter_hosts(_ledger(spark, root), hosts)
    return lg.latest_per_key(ledger, "key").select("key", "ts", "node_id", "job")


def link_parents_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Parent record IDs for sheet rows found in earlier runs' entries, requiring a live record."""
    rows = _kept(spark, root, "parent_id")
    return lg.link_parents_from_ledger(rows, _ledger(spark, root), read_table(spark, root, "catalog_nodes")) \
        .select("sheet", "row_no", "parent_id", "parent_node_id")


# Entries before this (possibly truncated) time are deleted by default.
PRUNE_BEFORE = "2020-01-01"


def prune_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger without entries before or after given times or from given jobs."""
    return written(lg.prune_ledger(_ledger(spark, root), before=PRUNE_BEFORE).select(*lg.LEDGER_COLUMNS), "ledger")


def prune_deleted_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger without entries whose record no longer exists."""
    return written(lg.prune_deleted_nodes(_ledger(spark, root), read_table(spark, root, "catalog_nodes"))
                   .select(*lg.LEDGER_COLUMNS), "ledger")


def ledger_parents(spark: SparkSession, root: str) -> DataFrame:
    """The entries of a job that are the parent of some entry."""
    ledger = _ledger(spark, root)
    return lg.ledger_parents(ledger, lg.most_frequent_job(ledger))


# Hosts whose entries are used; '' admits entries without a host.
ALLOWED_HOSTS = ("https://repo-a.example.net", "")


def filter_ledger_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries of the allowed hosts; an empty host name admits entries without a host."""
    return lg.filter_hosts(_ledger(spark, root), ALLOWED_HOSTS).select("ts", "key", "node_id", "host")


def rollback_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The node IDs a create run made, also written as a sheet that a delete can read."""
    ledger = _ledger(spark, root)
    manifest = written(lg.rollback_manifest(ledger, lg.most_frequent_job(ledger)), "manifest")
    manifest.select("node_id").write.option("header", True).csv(work_path(spark, "manifest_sheet"))
    return manifest


def resume_create_after_stop(spark: SparkSession, root: str, from_node_id: int = 0) -> DataFrame:
    """Sheet rows still to load after an interrupted run, skipping those its job already recorded."""
    ledger = _ledger(spark, root)
    rows = _kept(spark, root, "parent_id")
    out = lg.resume_rows(rows, ledger, lg.most_frequent_job(ledger), from_node_id)
    return out.select("sheet", "row_no", F.col("key").alias("id"), "done_parent_node_id")


def ingest_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Created records joined back to the sheet rows they came from."""
    entries = _ledger(spark, root).select("key", "node_id").distinct()
    rows = _kept(spark, root, "title")
    return (entries.join(rows, "key").select("node_id", "sheet", "row_no", "title")
            .dropDuplicates(["node_id", "sheet", "row_no"]))


# ---- DuckDB statements of what the jobs above return ----------------------

_TOP_JOB = "(SELECT job FROM id_ledger GROUP BY job ORDER BY count(*) DESC, job LIMIT 1)"

LEDGER_PROGRESS_SQL = """SELECT job, count(*) AS n_rows, arg_max(key, (ts, node_id)) AS last_key,
  arg_max(node_id, (ts, node_id)) AS last_node_id FROM id_ledger GROUP BY job"""

LEDGER_DUPLICATES_SQL = """SELECT ts, job, key, node_id, host FROM id_ledger
WHERE key IN (SELECT key FROM id_ledger WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2)"""

LATEST_LEDGER_ENTRY_SQL = """SELECT key, arg_max(ts, (ts, node_id)) AS ts, arg_max(node_id, (ts, node_id)) AS node_id,
  arg_max(job, (ts, node_id)) AS job FROM id_ledger WHERE key IS NOT NULL GROUP BY key"""

LINK_PARENTS_FROM_LEDGER_SQL = f"""WITH {sq.KEPT},
c AS (SELECT key AS pkey, arg_max(node_id, (ts, node_id)) AS nid FROM id_ledger
      WHERE node_id IN (SELECT node_id FROM catalog_nodes) GROUP BY key),
k AS (SELECT DISTINCT sheet, row_no, {sq.strip('parent_id')} AS parent_id FROM kept)
SELECT k.sheet, k.row_no, k.parent_id, c.nid AS parent_node_id FROM k LEFT JOIN c ON c.pkey = k.parent_id
WHERE coalesce(k.parent_id, '') <> ''"""

PRUNE_LEDGER_SQL = """SELECT ts, job, parent_key, parent_node_id, key, node_id, host FROM id_ledger
WHERE coalesce(ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00', true)"""

PRUNE_DELETED_NODES_SQL = """SELECT ts, job, parent_key, parent_node_id, key, node_id, host FROM id_ledger
WHERE node_id IN (SELECT node_id FROM catalog_nodes)"""

LEDGER_PARENTS_SQL = f"""WITH j AS (SELECT * FROM id_ledger WHERE job = {_TOP_JOB})
SELECT DISTINCT node_id FROM j WHERE node_id IN (SELECT parent_node_id FROM j WHERE parent_node_id IS NOT NULL)"""

FILTER_LEDGER_HOSTS_SQL = """SELECT ts, key, node_id, host FROM id_ledger
WHERE host IS NULL OR host = 'https://repo-a.example.net'"""

ROLLBACK_MANIFEST_SQL = f"""SELECT node_id, arg_max(key, (ts, key)) AS key FROM id_ledger WHERE job = {_TOP_JOB}
GROUP BY node_id"""

RESUME_CREATE_AFTER_STOP_SQL = f"""WITH {sq.KEPT},
d AS (SELECT key, max(node_id) AS nid FROM id_ledger WHERE job = {_TOP_JOB} AND node_id >= 0 GROUP BY key),
k AS (SELECT DISTINCT sheet, row_no, key, parent_id FROM kept)
SELECT k.sheet, k.row_no, k.key AS id, p.nid AS done_parent_node_id FROM k
LEFT JOIN d p ON p.key = {sq.strip('k.parent_id')} WHERE k.key NOT IN (SELECT key FROM d)"""

INGEST_RECEIPT_SQL = f"""WITH {sq.KEPT}
SELECT DISTINCT l.node_id, k.sheet, k.row_no, k.title FROM id_ledger l JOIN kept k ON k.key = l.key"""
