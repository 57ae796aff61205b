"""Data-quality checks. Each check scans a whole table and returns one row
per problem; ``as_issues`` maps any of them onto the shared ``issues``
schema so a batch can be validated with one union."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import all_digits, basename, is_blank, split_parts, strip, trimmed_parts
from quire.functions.values import (LANGCODES, TRACK_KINDS, TRACK_LANGUAGES, coordinate_valid,
                                    created_valid, edtf_valid, http_uri, media_track_valid)
from quire.operators.prepare import ROW_KEY, distinct_rows
from quire.operators.terms import SUBJECT_VOCABS, resolve_values

ISSUE_COLUMNS = ["source", "row", "key", "field", "position", "value", "rule", "severity"]


def as_issues(df: DataFrame, rule: str | Column, severity: str = "error", field: str | Column | None = None,
              position: str | None = None, value: str | Column | None = None,
              key: str | None = None) -> DataFrame:
    """Project a check's rows onto the issues schema."""
    def pick(c, dtype):
        if c is None:
            return F.lit(None).cast(dtype)
        return (F.col(c) if isinstance(c, str) else c).cast(dtype)
    return df.select(
        F.col("sheet").alias("source"), F.col("row_no").alias("row"),
        pick(key, "string").alias("key"),
        (F.lit(field) if isinstance(field, str) and field not in df.columns else pick(field, "string")).alias("field"),
        pick(position, "int").alias("position"), pick(value, "string").alias("value"),
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"), F.lit(severity).alias("severity"))


def _parts(rows: DataFrame, column: str, delimiter: str = "|", key: Sequence[str] = ROW_KEY) -> DataFrame:
    """``key.., position (1-based), value`` for non-blank parts."""
    return (rows.filter(F.col(column).isNotNull())
            .select(*key, F.posexplode(split_parts(column, delimiter)).alias("pos", "value"))
            .filter(strip("value") != "")
            .select(*key, (F.col("pos") + 1).cast("int").alias("position"), "value"))


def _cells(rows: DataFrame, columns: Mapping[str, Column], value: str) -> DataFrame:
    """``sheet, row_no, field, <value>`` for every column that is not NULL,
    after one pass over the rows. Rows with none are dropped first, so they
    are not shuffled when the rows are still to be de-duplicated."""
    fields = list(columns)
    return (rows.select(*ROW_KEY, *[c.alias(f) for f, c in columns.items()]).dropna("all", subset=fields)
            .unpivot(ROW_KEY, fields, "field", value).dropna(subset=[value]))


def check_sheet_keys(sheet: DataFrame, key_column: str = "id", deduplicate: bool = True) -> DataFrame:
    """Rows with a blank key (``blank_key``) or a key found on two or more
    distinct rows of the sheet (``duplicate_key``); commented rows skipped.
    Pass ``deduplicate=False`` for rows that are already distinct."""
    narrow = sheet.select("sheet", "row_no", key_column)
    rows = ((distinct_rows(narrow) if deduplicate else narrow)
            .withColumn("key", strip(key_column))
            .filter(~F.coalesce(F.col("key").startswith("#"), F.lit(False))))
    blank = rows.filter(F.coalesce(F.col("key"), F.lit("")) == "").select("sheet", "row_no",
                                                                           F.lit("blank_key").alias("rule"))
    keyed = rows.filter(F.col("key") != "")
    repeated = (keyed.groupBy("sheet", "key").agg(F.count("*").alias("n")).filter("n >= 2").drop("n"))
    dup = keyed.join(repeated, ["sheet", "key"], "left_semi").select("sheet", "row_no",
                                                                      F.lit("duplicate_key").alias("rule"))
    return blank.unionByName(dup)


def check_parent_order(rows: DataFrame) -> DataFrame:
    """Kept rows whose parent (same sheet, stripped ``parent_id`` = stripped
    ``id``) comes later. Parents are pre-aggregated to one row per key, so a
    repeated key never multiplies rows."""
    parents = rows.groupBy("sheet", F.col("key").alias("pkey")).agg(F.max("row_no").alias("parent_row_no"))
    children = rows.select("sheet", "row_no", strip("parent_id").alias("pkey")).filter(F.col("pkey") != "")
    return (children.join(parents, ["sheet", "pkey"])
            .filter(F.col("parent_row_no") > F.col("row_no"))
            .select("sheet", "row_no", "parent_row_no"))


def check_edtf_dates(rows: DataFrame, column: str = "field_edtf_date") -> DataFrame:
    """Invalid extended dates, one row per bad part (stripped)."""
    parts = _parts(rows, column).withColumn("value", strip("value"))
    return parts.filter(~edtf_valid("value"))


def check_coordinates(rows: DataFrame, column: str = "field_coordinates") -> DataFrame:
    """Malformed or out-of-range ``lat,lng`` parts."""
    return _parts(rows, column).filter(~coordinate_valid(strip("value")))


def check_links(rows: DataFrame, authority_sources: Sequence[str], link_column: str = "field_related_link",
                authority_column: str = "field_authority") -> DataFrame:
    """Link URIs that are not http(s) and authority sources not allowed for
    the field."""
    start = F.split_part(strip("value"), F.lit("%%"), F.lit(1))
    valid = (F.when(F.col("field") == link_column, http_uri(start))
             .otherwise(F.coalesce(start.isin(list(authority_sources)), F.lit(False))))
    cells = _cells(rows, {c: F.col(c) for c in (link_column, authority_column)}, "cell")
    return _parts(cells, "cell", key=[*ROW_KEY, "field"]).filter(~valid)


def check_media_tracks(rows: DataFrame, column: str = "media_track", kinds=TRACK_KINDS,
                       languages=TRACK_LANGUAGES) -> DataFrame:
    """Tracks with an empty label, unknown kind or language, or a path not
    ending ``.vtt``."""
    return _parts(rows, column).filter(~media_track_valid(strip("value"), kinds, languages))


def check_base_fields(rows: DataFrame, langcodes: Iterable[str] = LANGCODES) -> DataFrame:
    """Unknown language codes, ``created`` without full time and offset, and
    non-numeric weights; non-blank cells only. ``field, value`` per problem."""
    valid = {"langcode": F.coalesce(strip("langcode").isin(list(langcodes)), F.lit(False)),
             "created": created_valid(strip("created")),
             "field_weight": all_digits(strip("field_weight"))}
    return _cells(rows, {f: F.when(~is_blank(f) & ~ok, F.col(f)) for f, ok in valid.items()}, "value")


def check_limits(rows: DataFrame, max_title: int = 255, caps: dict[str, int] | None = None) -> DataFrame:
    """Over-long titles and fields with more non-blank parts than their
    cardinality; ``value_count`` is the length or the part count."""
    caps = caps if caps is not None else {"field_subject": 3, "field_coordinates": 2}
    over = {"title": F.when(F.length("title") > max_title, F.length("title"))}
    for field, cap in caps.items():
        n = F.size(trimmed_parts(field))
        over[field] = F.when(F.col(field).isNotNull() & (n > cap), n)
    return _cells(rows, over, "value_count")


def check_terms(rows: DataFrame, terms: DataFrame, vocabs: Sequence[str] = SUBJECT_VOCABS,
                column: str = "field_subject", relation_column: str = "field_linked_agent") -> DataFrame:
    """Unknown term IDs and URIs, names that would create terms, and typed
    relations with fewer than three ':'-parts."""
    parts = rows.select("sheet", "row_no", F.posexplode(trimmed_parts(column)).alias("pos", "value"))
    resolved = resolve_values(parts, "value", terms, vocabs).filter(F.col("term_id").isNull())
    v = F.col("value")
    problem = (F.when(all_digits(v), F.lit("unknown_id")).when(v.rlike(r"^https?://"), F.lit("unknown_uri"))
               .otherwise(F.lit("new_name")))
    refs = resolved.select("sheet", "row_no", F.lit(column).alias("field"),
                           (F.col("pos") + 1).cast("int").alias("position"), problem.alias("problem"))
    rel = (rows.select("sheet", "row_no", F.posexplode(trimmed_parts(relation_column)).alias("pos", "value"))
           .filter(F.size(F.split("value", ":")) < 3)
           .select("sheet", "row_no", F.lit(relation_column).alias("field"),
                   (F.col("pos") + 1).cast("int").alias("position"), F.lit("bad_relation").alias("problem")))
    return refs.unionByName(rel)


def check_files_exist(rows: DataFrame, files: DataFrame, columns: Sequence[str] = ("file", "transcript")
                      ) -> DataFrame:
    """Blank file cells (``blank``) and local names that no stored file has
    as its base name (``missing``); URLs are not checked here."""
    cells = rows.select("sheet", "row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), strip(c).alias("cell")) for c in columns])).alias("c")
    ).select("sheet", "row_no", "c.column", "c.cell")
    blank = cells.filter(F.coalesce(F.col("cell"), F.lit("")) == "").select(
        "sheet", "row_no", "column", F.lit("blank").alias("problem"))
    local = (cells.filter((F.col("cell") != "") & ~F.col("cell").rlike(r"^https?://"))
             .withColumn("name", basename("cell")))
    stored = files.select(basename("path").alias("name")).distinct()
    missing = local.join(stored, "name", "left_anti").select("sheet", "row_no", "column",
                                                             F.lit("missing").alias("problem"))
    return blank.unionByName(missing)


def check_fixity(files: DataFrame, algorithm: str = "md5") -> DataFrame:
    """Files whose stored checksum differs from the digest of their bytes."""
    digests = {"md5": F.md5("content"), "sha1": F.sha1("content"), "sha256": F.sha2("content", 256)}
    if algorithm not in digests:
        raise ValueError(f"unsupported checksum algorithm {algorithm!r}")
    return (files.filter(F.col("checksum").isNotNull())
            .select("file_id", "checksum", digests[algorithm].alias("actual"))
            .filter(F.lower("checksum") != F.col("actual")))


def check_utf8(files: DataFrame) -> DataFrame:
    """Files whose bytes are not valid UTF-8 (ASCII and a BOM pass)."""
    return files.filter(~F.is_valid_utf8(F.col("content").cast("string"))).select("file_id", "path")


TARGET_NON_FIELDS = ("title", "published", "langcode", "image_alt_text", "file", "media_use_tid",
                     "revision_log")


def check_targets(sheet: DataFrame, nodes: DataFrame, specs: DataFrame, target_column: str = "node_id",
                  non_fields: Sequence[str] = TARGET_NON_FIELDS) -> DataFrame:
    """Update rows with a blank or unknown target, or a non-NULL cell in a
    field the target's bundle does not define."""
    rows = distinct_rows(sheet).withColumn("target", strip(target_column))
    ids = rows.withColumn("tid", F.when(all_digits("target"), F.col("target").try_cast("long")))
    known = nodes.select(F.col("node_id").alias("tid"), "bundle")
    joined = ids.join(known, "tid", "left")
    blank = joined.filter(F.coalesce(F.col("target"), F.lit("")) == "").select(
        "sheet", "row_no", F.lit("blank_target").alias("problem"), F.lit(None).cast("string").alias("field"))
    unknown = joined.filter((F.coalesce(F.col("target"), F.lit("")) != "") & F.col("bundle").isNull()).select(
        "sheet", "row_no", F.lit("unknown_target").alias("problem"), F.lit(None).cast("string").alias("field"))
    fields = [c for c in sheet.columns if c not in ("sheet", "row_no", target_column) and c not in non_fields]
    cells = joined.filter(F.col("bundle").isNotNull()).select(
        "sheet", "row_no", "bundle",
        F.explode(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in fields])).alias("field")
    ).filter(F.col("field").isNotNull())
    allowed = (specs.select(F.col("bundle"), F.col("field_name").alias("field")).distinct())
    bad = cells.join(allowed, ["bundle", "field"], "left_anti").select(
        "sheet", "row_no", F.lit("field_not_in_bundle").alias("problem"), "field")
    return blank.unionByName(unknown).unionByName(bad)
