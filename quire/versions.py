"""A catalogue in versions.

Every change of the catalogue commits a new version, which the next change
reads. A version is a list of Parquet folders: a base per table and, after it,
the rows that later changes wrote or deleted, so a change costs as much as it
touches. The list is written last, as one small file in a folder of its own:
until it is there, the change has not happened, and a stopped one leaves nothing
that is ever read. No file is changed afterwards, so all versions stay readable,
and restoring one only repeats its list."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The column that names a row of each table; a table without one only grows.
KEYS = {"nodes": "node_id", "media": "media_id", "files": "file_id", "terms": "term_id", "redirects": "source",
        "ledger": None}
#: After so many changes of a table its rows are written anew.
MERGE_AFTER = 8


@dataclass(frozen=True)
class Change:
    """Rows to add, or to put in place of those with the same key, and keys to delete."""

    rows: DataFrame | None = None
    deleted: DataFrame | None = None


class Versions:
    """The versions kept in ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str, keys: Mapping[str, str | None] = KEYS):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), dict(keys)

    @classmethod
    def start(cls, spark: SparkSession, folder: str, tables: Mapping[str, str],
              keys: Mapping[str, str | None] = KEYS) -> Versions:
        """Version 0: existing Parquet folders by table name, which stay where they are."""
        store = cls(spark, folder, keys)
        store._write_list(0, [(name, path, True) for name, path in tables.items()])
        return store

    def latest(self) -> int:
        return self.spark.read.parquet(f"{self.folder}/versions").agg(F.max("version")).first()[0]

    def _list(self, version: int) -> list[tuple[str, str, bool]]:
        """``(table, path, is_base)`` in the order of the changes."""
        rows = self.spark.read.parquet(f"{self.folder}/versions/version={version}").orderBy("position").collect()
        return [(r["table"], r["path"], r["is_base"]) for r in rows]

    def _write_list(self, version: int, entries: list[tuple[str, str, bool]]) -> None:
        rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(table).alias("table"), F.lit(path).alias("path"),
                                  F.lit(is_base).alias("is_base")) for i, (table, path, is_base) in enumerate(entries)])
        # Fails if the version exists, so of two changes at the same time one has to start again.
        (self.spark.range(0, 1, 1, 1).select(F.inline(rows)).write.mode("errorifexists")
         .parquet(f"{self.folder}/versions/version={version}"))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as it is in ``version``, by default the latest."""
        return self._read(table, self._list(self.latest() if version is None else version))

    def _read(self, table: str, entries: list[tuple[str, str, bool]]) -> DataFrame:
        paths = [(path, is_base) for name, path, is_base in entries if name == table]
        base = self.spark.read.parquet(*[path for path, is_base in paths if is_base])
        changes = [self.spark.read.parquet(path) for path, is_base in paths if not is_base]
        if not changes:
            return base
        key = self.keys[table]
        if key is None:
            for change in changes:
                base = base.unionByName(change.select(base.columns))
            return base
        newest = changes[0].withColumn("_at", F.lit(0))
        for i, change in enumerate(changes[1:], 1):
            newest = newest.unionByName(change.withColumn("_at", F.lit(i)))
        if len(changes) > 1:
            newest = newest.groupBy(key).agg(F.max_by(F.struct("_gone", *base.columns), "_at").alias("_row")) \
                .select("_row.*")
        return base.join(newest.select(key), key, "left_anti").select(base.columns).unionByName(
            newest.where("NOT _gone").select(base.columns))

    def commit(self, changes: Mapping[str, Change]) -> int:
        """Write changes of one or more tables as the next version, and return its number."""
        version = self.latest()
        entries = self._list(version)
        for table, change in changes.items():
            key, columns = self.keys[table], self._read(table, entries).schema
            path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
            rows = change.rows
            if rows is not None:
                rows = rows.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in columns],
                                   F.lit(False).alias("_gone"))
            if change.deleted is not None:
                gone = change.deleted.select(*[F.col(key) if c.name == key else F.lit(None).cast(c.dataType).alias(c.name)
                                               for c in columns], F.lit(True).alias("_gone"))
                rows = gone if rows is None else rows.unionByName(gone)
            rows.write.parquet(path)
            entries.append((table, path, False))
            if sum(name == table and not is_base for name, _, is_base in entries) > MERGE_AFTER:
                path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
                self._read(table, entries).write.parquet(path)
                entries = [e for e in entries if e[0] != table] + [(table, path, True)]
        self._write_list(version + 1, entries)
        return version + 1

    def restore(self, version: int) -> int:
        """Make all tables what they were in ``version``, as a new version."""
        latest = self.latest()
        self._write_list(latest + 1, self._list(version))
        return latest + 1

    def touched(self, table: str, old: int, new: int) -> DataFrame:
        """Keys of the rows that may differ between two versions."""
        key, (before, after) = self.keys[table], (
            [e for e in self._list(v) if e[0] == table] for v in (old, new))
        if [e for e in before if e[2]] != [e for e in after if e[2]]:  # written anew in between
            return self.read(table, old).select(key).union(self.read(table, new).select(key)).distinct()
        paths = [path for _, path, _ in set(before) ^ set(after)]
        if not paths:
            return self.read(table, old).select(key).limit(0)
        return self.spark.read.parquet(*paths).select(key).distinct()
