"""The ID ledger: an append-only log ``(ts, job, parent_key, parent_node_id,
key, node_id, host)`` of records created from sheet keys.

Per-key and per-job questions are answered with aggregates (``max_by``)
rather than windows, so a hot key or job is pre-aggregated on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import strip

LEDGER_COLUMNS = ["ts", "job", "parent_key", "parent_node_id", "key", "node_id", "host"]


def most_frequent_job(ledger: DataFrame) -> Column:
    """Scalar subquery: the job with most entries (ties: the smallest name)."""
    counts = ledger.groupBy("job").agg(F.count("*").alias("n"))
    return counts.agg(F.min_by("job", F.struct(-F.col("n"), F.col("job"))).alias("job")).scalar()


def filter_hosts(ledger: DataFrame, hosts: Sequence[str] = ()) -> DataFrame:
    """Entries of allowed hosts; an empty list keeps all and '' admits NULL
    hosts (the two tests are combined with an explicit OR)."""
    hosts = list(hosts)
    if not hosts:
        return ledger
    named = [h for h in hosts if h != ""]
    cond = F.col("host").isin(named) if named else F.lit(False)
    if "" in hosts:
        cond = F.col("host").isNull() | cond
    return ledger.filter(F.coalesce(cond, F.lit(False)))


def latest_per_key(ledger: DataFrame, key: str = "key") -> DataFrame:
    """The newest entry per key (greatest ts, ties to the greatest node_id)."""
    cols = [c for c in ledger.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct("ts", "node_id")).alias("e")
    return ledger.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, "e.*")


def ledger_progress(ledger: DataFrame) -> DataFrame:
    """Per job: entries (repeats counted) and the last key and node ID."""
    return (ledger.groupBy("job")
            .agg(F.count("*").alias("n_rows"),
                 F.max_by(F.struct("key", "node_id"), F.struct("ts", "node_id")).alias("last"))
            .select("job", "n_rows", F.col("last.key").alias("last_key"),
                    F.col("last.node_id").alias("last_node_id")))


def ledger_duplicates(ledger: DataFrame, column: str = "key") -> DataFrame:
    """All entries whose non-NULL value in ``column`` occurs more than once."""
    repeated = (ledger.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
                .filter("_n >= 2").select(column))
    return ledger.join(repeated, column, "left_semi")


def period_start(value: str) -> _dt.datetime:
    """A possibly truncated time (``2020``, ``2020-05``, ``2020-05-17``,
    ``2020-05-17T10:30``...) as the start of that period, in UTC."""
    v = value.strip().replace(" ", "T")
    for fmt in ("%Y", "%Y-%m", "%Y-%m-%d", "%Y-%m-%dT%H", "%Y-%m-%dT%H:%M", "%Y-%m-%dT%H:%M:%S"):
        try:
            return _dt.datetime.strptime(v, fmt).replace(tzinfo=_dt.timezone.utc)
        except ValueError:
            continue
    return _dt.datetime.fromisoformat(v)


def prune_ledger(ledger: DataFrame, before: str | None = None, after: str | None = None,
                 jobs: Iterable[str] | None = None) -> DataFrame:
    """The entries kept after deleting those before ``before``, after
    ``after`` or from ``jobs``. NULL-safe: an entry is only deleted when a
    rule says so."""
    keep = F.lit(True)
    if before is not None:
        keep = keep & F.coalesce(F.col("ts") >= F.lit(period_start(before)), F.lit(True))
    if after is not None:
        keep = keep & F.coalesce(F.col("ts") <= F.lit(period_start(after)), F.lit(True))
    if jobs:
        keep = keep & F.coalesce(~F.col("job").isin(list(jobs)), F.lit(True))
    return ledger.filter(keep)


def merge_ledgers(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union that keeps duplicates."""
    return a.unionByName(b, allowMissingColumns=True)


def ledger_parents(ledger: DataFrame, job: str | Column) -> DataFrame:
    """Distinct node IDs of a job's entries that are the parent of some
    entry of the same job."""
    mine = ledger.filter(F.col("job") == (F.lit(job) if isinstance(job, str) else job))
    parents = mine.select(F.col("parent_node_id").alias("node_id")).filter(F.col("node_id").isNotNull())
    return mine.select("node_id").join(parents, "node_id", "left_semi").distinct()


def prune_deleted_nodes(ledger: DataFrame, nodes: DataFrame) -> DataFrame:
    """Entries whose node still exists."""
    return ledger.join(nodes.select("node_id"), "node_id", "left_semi").select(*ledger.columns)


def rollback_manifest(ledger: DataFrame, job: str | Column) -> DataFrame:
    """Distinct node IDs a job created, each with the key of its newest
    entry (ties to the lexically greatest key)."""
    mine = ledger.filter(F.col("job") == (F.lit(job) if isinstance(job, str) else job))
    return mine.groupBy("node_id").agg(F.max_by("key", F.struct("ts", "key")).alias("key"))


def link_parents_from_ledger(rows: DataFrame, ledger: DataFrame, nodes: DataFrame,
                             latest: bool = True) -> DataFrame:
    """Parent node IDs for rows naming a parent key recorded by earlier runs.

    Candidates are ledger entries for the key whose node still exists. With
    ``latest`` the newest candidate wins (ties to the greatest node ID);
    otherwise a key with several distinct live nodes is ambiguous and gives
    NULL with ``ambiguous`` set.
    """
    live = ledger.join(nodes.select("node_id"), "node_id", "left_semi")
    cand = live.groupBy(F.col("key").alias("pkey")).agg(
        F.max_by("node_id", F.struct("ts", "node_id")).alias("latest_node_id"),
        F.count_distinct("node_id").alias("n_nodes"))
    kids = rows.withColumn("pkey", strip("parent_id")).filter(F.col("pkey") != "")
    out = kids.join(cand, "pkey", "left")
    parent = F.col("latest_node_id") if latest else F.when(F.col("n_nodes") == 1, F.col("latest_node_id"))
    return out.select("sheet", "row_no", F.col("pkey").alias("parent_id"), parent.alias("parent_node_id"),
                      F.coalesce(F.col("n_nodes") > 1, F.lit(False)).alias("ambiguous"))


def resume_rows(rows: DataFrame, ledger: DataFrame, job: str | Column, from_node_id: int = 0) -> DataFrame:
    """Rows still to load after a stop, with the node ID of an already
    created parent.

    A row is done when the job recorded its key at or above
    ``from_node_id``. Remaining children link to the largest such node ID
    of their parent key. Repeated ledger entries change nothing.
    """
    job_col = F.lit(job) if isinstance(job, str) else job
    done = (ledger.filter((F.col("job") == job_col) & (F.col("node_id") >= from_node_id))
            .groupBy("key").agg(F.max("node_id").alias("done_node_id")))
    remaining = rows.join(done, "key", "left_anti")
    parents = done.select(F.col("key").alias("pkey"), F.col("done_node_id").alias("done_parent_node_id"))
    return (remaining.withColumn("pkey", strip("parent_id"))
            .join(parents, "pkey", "left").drop("pkey"))
