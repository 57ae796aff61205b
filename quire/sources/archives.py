"""Zip archives: one row per member, unpacked on the executors.

Archives listed from storage are opened by the task as seekable files (no
archive is loaded whole), and members are emitted in bounded batches, so
memory stays within a batch however large an archive is.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Members per output batch, and the content bytes after which a batch is
# emitted early.
MEMBERS_PER_BATCH = 256
BATCH_BYTES = 64 << 20

_SCHEMA = "archive string, member string, size long, content binary"


def _members_of(zf: zipfile.ZipFile, path: str, with_content: bool):
    for info in zf.infolist():
        if not info.is_dir():
            yield path, info.filename, info.file_size, zf.read(info) if with_content else None


def _open_zip(fileobj):
    try:
        return zipfile.ZipFile(fileobj)
    except zipfile.BadZipFile:
        return None


def _stored_members(pdf, with_content: bool):
    from quire.session import python_filesystem
    for path in pdf["path"]:
        filesystem, local = python_filesystem(path)
        with filesystem.open_input_file(local) as f:
            zf = _open_zip(f)
            if zf is not None:
                with zf:
                    yield from _members_of(zf, path, with_content)


def _held_members(pdf, with_content: bool):
    for path, data in zip(pdf["path"], pdf["content"]):
        zf = _open_zip(io.BytesIO(bytes(data)))
        if zf is not None:
            with zf:
                yield from _members_of(zf, path, with_content)


def _batched(batches, members, with_content: bool):
    import pandas as pd
    columns = ["archive", "member", "size", "content"]
    for pdf in batches:
        rows, n_bytes = [], 0
        for record in members(pdf, with_content):
            rows.append(record)
            n_bytes += len(record[3] or b"")
            if len(rows) >= MEMBERS_PER_BATCH or n_bytes >= BATCH_BYTES:
                yield pd.DataFrame(rows, columns=columns)
                rows, n_bytes = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def expand_archives(spark: SparkSession, paths: Sequence[str], with_content: bool = True) -> DataFrame:
    """``archive, member, size, content`` for every file inside every zip
    archive found at ``paths``; files that are not zip archives are skipped.
    The listing reads no bytes; each task opens its archives itself."""
    files = spark.read.format("binaryFile").load(list(paths)).select("path")
    return files.mapInPandas(lambda it: _batched(it, _stored_members, with_content), _SCHEMA)


def expand_archive_column(df: DataFrame, path_col: str = "path", content_col: str = "content",
                          with_content: bool = True) -> DataFrame:
    """As ``expand_archives`` for archives already held in a table."""
    return df.select(df[path_col].alias("path"), df[content_col].alias("content")).mapInPandas(
        lambda it: _batched(it, _held_members, with_content), _SCHEMA)
