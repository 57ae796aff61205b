"""Data-quality jobs over create sheets, update sheets and stored files,
and the dry-run validation of a whole batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quire.operators import quality as q
from quire.operators.prepare import distinct_rows, kept_rows
from quire.plans import sql_text as sq
from quire.session import written
from quire.tables import read_table


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(_sheet(spark, root))


def _specs(spark: SparkSession, root: str, *fields: str, bundle: str = "repository_item") -> dict[str, Row]:
    """The definitions of the named fields, by name (from the fixed, small specs table)."""
    rows = read_table(spark, root, "field_specs").filter((F.col("bundle") == bundle) & F.col("field_name").isin(*fields))
    return {r.field_name: r for r in rows.select("field_name", "max_length", "cardinality", "authority_sources").collect()}


def _spec_value(specs: dict[str, Row], field: str, column: str):
    """One setting of a field definition."""
    return specs[field][column] if field in specs else None


def check_sheet_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a blank key or a key repeated within their sheet."""
    return q.check_sheet_keys(_sheet(spark, root))


def check_parent_order(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows whose parent row comes later in the same sheet."""
    return q.check_parent_order(kept_rows(_sheet(spark, root).select("sheet", "row_no", "id", "parent_id")))


def check_edtf_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date values that are not valid extended (EDTF) dates."""
    return q.check_edtf_dates(distinct_rows(_sheet(spark, root).select("sheet", "row_no", "field_edtf_date")))


def check_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate values that are malformed or out of range."""
    return q.check_coordinates(distinct_rows(_sheet(spark, root).select("sheet", "row_no", "field_coordinates")))


def check_links(spark: SparkSession, root: str) -> DataFrame:
    """Link URIs that are not http(s) and authority sources the field does not allow."""
    sources = _spec_value(_specs(spark, root, "field_authority"), "field_authority", "authority_sources") or []
    rows = distinct_rows(_sheet(spark, root).select("sheet", "row_no", "field_related_link", "field_authority"))
    return q.check_links(rows, sources)


def check_media_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Media tracks with an empty label, unknown kind or language, or a path not ending in .vtt."""
    return q.check_media_tracks(distinct_rows(_sheet(spark, root).select("sheet", "row_no", "media_track")))


def check_base_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an unknown language code, a created time without full time and offset, or a non-numeric weight."""
    rows = distinct_rows(_sheet(spark, root).select("sheet", "row_no", "langcode", "created", "field_weight"))
    return q.check_base_fields(rows)


LIMITED_FIELDS = ("title", "field_subject", "field_coordinates")


def _limits(specs: dict[str, Row]) -> tuple[int, dict[str, int]]:
    title = _spec_value(specs, "title", "max_length") or 255
    caps = {f: _spec_value(specs, f, "cardinality") for f in ("field_subject", "field_coordinates")}
    return title, {f: c for f, c in caps.items() if c is not None and c >= 0}


def check_limits(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their field allows and fields holding more values than their cardinality."""
    title, caps = _limits(_specs(spark, root, *LIMITED_FIELDS))
    rows = distinct_rows(_sheet(spark, root).select("sheet", "row_no", *LIMITED_FIELDS))
    return q.check_limits(rows, title, caps)


def check_terms(spark: SparkSession, root: str) -> DataFrame:
    """Subject values naming unknown term IDs or URIs, names that would create terms, and malformed agent relations."""
    rows = kept_rows(_sheet(spark, root).select("sheet", "row_no", "id", "field_subject", "field_linked_agent"))
    return q.check_terms(rows, read_table(spark, root, "vocab_terms"))


def check_files_exist(spark: SparkSession, root: str) -> DataFrame:
    """File cells, main and additional, that are blank or name no stored file."""
    rows = kept_rows(_sheet(spark, root).select("sheet", "row_no", "id", "file", "transcript"))
    return q.check_files_exist(rows, read_table(spark, root, "catalog_files").select("path"))


def check_fixity(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose recorded checksum differs from the digest of their bytes."""
    return q.check_fixity(read_table(spark, root, "catalog_files"))


def check_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose bytes are not valid UTF-8 (ASCII and a byte-order mark pass)."""
    return q.check_utf8(read_table(spark, root, "catalog_files"))


def check_targets(spark: SparkSession, root: str) -> DataFrame:
    """Update rows with a blank or unknown target, or a cell for a field the target's bundle lacks."""
    return q.check_targets(read_table(spark, root, "update_rows"), read_table(spark, root, "catalog_nodes"),
                           read_table(spark, root, "field_specs"))


# The columns that some check of a create batch reads.
CHECKED_COLUMNS = ("sheet", "row_no", "id", "parent_id", "title", "field_weight", "field_subject", "field_linked_agent",
                   "field_edtf_date", "field_coordinates", "field_related_link", "field_authority", "langcode",
                   "created", "media_track")


@dataclass
class Validation:
    summary: DataFrame
    issues: DataFrame


def validate_sheets(spark: SparkSession, root: str) -> Validation:
    """Every check of a create batch as one ``issues`` table, and per sheet
    the number of kept rows, of kept rows with an error, and whether it passes.
    Nothing is written to the catalogue."""
    # Every check reads the same de-duplicated rows: keep them, with only the
    # cells that are checked, after one scan and one shuffle. Lost blocks are
    # recomputed from the scan.
    rows = distinct_rows(_sheet(spark, root).select(*CHECKED_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = kept_rows(rows, deduplicate=False)
    # The names come first because one job then fills the cache. The checks run
    # side by side, and each would otherwise make the missing rows again.
    sheets = written(rows.select("sheet").distinct(), "sheets")
    terms = read_table(spark, root, "vocab_terms")
    specs = _specs(spark, root, *LIMITED_FIELDS, "field_authority")
    title, caps = _limits(specs)
    sources = _spec_value(specs, "field_authority", "authority_sources") or []
    checks = [
        q.as_issues(q.check_sheet_keys(rows, deduplicate=False), F.col("rule")),
        q.as_issues(q.check_parent_order(kept), "parent_after_child", value="parent_row_no"),
        q.as_issues(q.check_edtf_dates(rows), "invalid_edtf", field="field_edtf_date", position="position",
                    value="value"),
        q.as_issues(q.check_coordinates(rows), "invalid_coordinates", field="field_coordinates",
                    position="position", value="value"),
        q.as_issues(q.check_links(rows, sources), "invalid_link", field="field", position="position",
                    value="value"),
        q.as_issues(q.check_base_fields(rows), "invalid_base_field", field="field", value="value"),
        q.as_issues(q.check_limits(rows, title, caps), "over_limit", field="field", value="value_count"),
        q.as_issues(q.check_terms(kept, terms), F.col("problem"), field="field", position="position"),
        q.as_issues(q.check_media_tracks(rows), "invalid_media_track", "warning", field="media_track",
                    position="position", value="value"),
    ]
    issues = checks[0]
    for c in checks[1:]:
        issues = issues.unionByName(c)
    issues = written(issues, "issues")
    errors = issues.filter((F.col("severity") == "error") & ~F.col("rule").isin("new_name", "bad_relation"))
    bad_rows = errors.select(F.col("source").alias("sheet"), F.col("row").alias("row_no")).distinct()
    counts = (kept.select("sheet", "row_no").join(bad_rows.withColumn("bad", F.lit(1)), ["sheet", "row_no"], "left")
              .groupBy("sheet").agg(F.count("*").alias("n_rows"), F.count("bad").alias("n_error_rows")))
    summary = written(sheets.join(counts, "sheet", "left").fillna(0)
                      .withColumn("passed", F.col("n_error_rows") == 0), "summary")
    rows.unpersist()
    return Validation(summary=summary, issues=issues)


def validate_create_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: kept rows, kept rows failing an error rule, and whether the
    sheet may be loaded."""
    return validate_sheets(spark, root).summary


# ---- DuckDB statements of what the jobs above return ----------------------

_ROWS = "(SELECT DISTINCT * FROM sheet_rows)"


def _parts_sql(column: str) -> str:
    """Non-blank '|'-parts with raw 1-based positions."""
    return (f"SELECT * FROM (SELECT sheet, row_no, generate_subscripts(string_split({column}, '|'), 1) AS position, "
            f"unnest(string_split({column}, '|')) AS value FROM {_ROWS} WHERE {column} IS NOT NULL) "
            f"WHERE {sq.strip('value')} <> ''")


CHECK_SHEET_KEYS_SQL = f"""WITH r AS (SELECT DISTINCT sheet, row_no, {sq.strip('id')} AS key FROM sheet_rows),
r2 AS (SELECT * FROM r WHERE NOT coalesce(starts_with(key, '#'), false)),
d AS (SELECT sheet, key FROM r2 WHERE key <> '' GROUP BY sheet, key HAVING count(*) >= 2)
SELECT sheet, row_no, 'blank_key' AS rule FROM r2 WHERE coalesce(key, '') = ''
UNION ALL SELECT r2.sheet, r2.row_no, 'duplicate_key' FROM r2 JOIN d USING (sheet, key)"""

CHECK_PARENT_ORDER_SQL = f"""WITH {sq.KEPT}, k AS (SELECT DISTINCT sheet, row_no, key, parent_id FROM kept)
SELECT c.sheet, c.row_no, max(p.row_no) AS parent_row_no FROM k c
JOIN k p ON p.sheet = c.sheet AND p.key = {sq.strip('c.parent_id')} AND p.row_no > c.row_no
GROUP BY c.sheet, c.row_no"""

_Y = "([0-9]{4}|[0-9]{3}X|[0-9]{2}XX|[0-9]XXX|XXXX)"
_YM = _Y + "(-(0[1-9]|1[0-2]|2[1-9]|3[0-9]|4[01]|XX))?[?~%]?"
_YMD = _Y + "-(0[1-9]|1[0-2]|XX)-(0[1-9]|[12][0-9]|3[01]|XX)[?~%]?"


def _edtf_single(v: str) -> str:
    return (f"coalesce(regexp_full_match({v}, '{_YM}') OR (regexp_full_match({v}, '{_YMD}') AND "
            f"(NOT regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR "
            f"try_strptime(substr({v}, 1, 10), '%Y-%m-%d') IS NOT NULL)), false)")


def _edtf(v: str) -> str:
    a, b = f"split_part({v}, '/', 1)", f"split_part({v}, '/', 2)"
    return (f"((NOT contains({v}, '/') AND {_edtf_single(v)}) OR "
            f"(len(string_split({v}, '/')) = 2 AND {_edtf_single(a)} AND {_edtf_single(b)}))")


CHECK_EDTF_DATES_SQL = (f"SELECT sheet, row_no, CAST(position AS INTEGER) AS position, v AS value FROM "
                        f"(SELECT *, {sq.strip('value')} AS v FROM ({_parts_sql('field_edtf_date')})) "
                        f"WHERE NOT {_edtf('v')}")

_NUM = "[+-]?(0|[1-9][0-9]*)([.][0-9]+)?"


def _coord(v: str) -> str:
    s = f"regexp_replace({v}, '^\\\\', '')"
    lat, lng = sq.strip(f"split_part({s}, ',', 1)"), sq.strip(f"split_part({s}, ',', 2)")
    return (f"coalesce(len(string_split({s}, ',')) = 2 AND regexp_full_match({lat}, '{_NUM}') AND "
            f"regexp_full_match({lng}, '{_NUM}') AND abs(TRY_CAST({lat} AS DOUBLE)) <= 90 AND "
            f"abs(TRY_CAST({lng} AS DOUBLE)) <= 180, false)")


CHECK_COORDINATES_SQL = (f"SELECT sheet, row_no, CAST(position AS INTEGER) AS position, value FROM "
                         f"({_parts_sql('field_coordinates')}) WHERE NOT {_coord(sq.strip('value'))}")

CHECK_LINKS_SQL = f"""WITH src AS (SELECT authority_sources AS s FROM field_specs
                    WHERE bundle = 'repository_item' AND field_name = 'field_authority')
SELECT sheet, row_no, 'field_related_link' AS field, CAST(position AS INTEGER) AS position, value
FROM ({_parts_sql('field_related_link')})
WHERE NOT coalesce(regexp_matches(split_part({sq.strip('value')}, '%%', 1), '^https?://.'), false)
UNION ALL
SELECT sheet, row_no, 'field_authority', CAST(position AS INTEGER), value FROM ({_parts_sql('field_authority')})
WHERE NOT coalesce(list_contains((SELECT s FROM src), split_part({sq.strip('value')}, '%%', 1)), false)"""

_KINDS = "('subtitles', 'captions', 'descriptions', 'chapters', 'metadata')"
_LANGS = "('en', 'fr', 'de', 'es', 'it', 'pt', 'nl', 'ja', 'zh', 'ru', 'ar')"
CHECK_MEDIA_TRACKS_SQL = f"""SELECT sheet, row_no, CAST(position AS INTEGER) AS position, value FROM
(SELECT *, {sq.strip('value')} AS v FROM ({_parts_sql('media_track')}))
WHERE NOT coalesce(len(string_split(v, ':')) >= 4 AND split_part(v, ':', 1) <> ''
  AND split_part(v, ':', 2) IN {_KINDS} AND split_part(v, ':', 3) IN {_LANGS}
  AND ends_with(lower(v), '.vtt'), false)"""

CHECK_BASE_FIELDS_SQL = f"""SELECT sheet, row_no, 'langcode' AS field, langcode AS value FROM {_ROWS}
  WHERE coalesce({sq.strip('langcode')}, '') <> '' AND {sq.strip('langcode')} NOT IN ('en', 'fr', 'de', 'es', 'und', 'zxx')
UNION ALL SELECT sheet, row_no, 'created', created FROM {_ROWS}
  WHERE coalesce({sq.strip('created')}, '') <> '' AND NOT coalesce(regexp_full_match({sq.strip('created')},
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime({sq.strip('created')}, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL, false)
UNION ALL SELECT sheet, row_no, 'field_weight', field_weight FROM {_ROWS}
  WHERE coalesce({sq.strip('field_weight')}, '') <> '' AND NOT {sq.digits(sq.strip('field_weight'))}"""


def _n_parts(c: str) -> str:
    return f"len(list_filter(string_split({c}, '|'), lambda x: {sq.strip('x')} <> ''))"


CHECK_LIMITS_SQL = f"""SELECT sheet, row_no, 'title' AS field, CAST(length(title) AS INTEGER) AS value_count
  FROM {_ROWS} WHERE length(title) > 255
UNION ALL SELECT sheet, row_no, 'field_subject', CAST({_n_parts('field_subject')} AS INTEGER) FROM {_ROWS}
  WHERE {_n_parts('field_subject')} > 3
UNION ALL SELECT sheet, row_no, 'field_coordinates', CAST({_n_parts('field_coordinates')} AS INTEGER) FROM {_ROWS}
  WHERE {_n_parts('field_coordinates')} > 2"""

_KEPT_PARTS = ("SELECT sheet, row_no, row_number() OVER (PARTITION BY sheet, row_no, c ORDER BY pos) AS position, "
               "value FROM (SELECT sheet, row_no, c, pos, {s} AS value FROM (SELECT sheet, row_no, '{col}' AS c, "
               "generate_subscripts(string_split({col}, '|'), 1) AS pos, unnest(string_split({col}, '|')) AS value "
               "FROM (SELECT DISTINCT sheet, row_no, {col} FROM kept) WHERE {col} IS NOT NULL)) WHERE value <> ''")
CHECK_TERMS_SQL = f"""WITH {sq.KEPT}, {sq.term_lookup(('subject', 'geographic'))},
p AS ({_KEPT_PARTS.format(col='field_subject', s=sq.strip('value'))}),
pv AS (SELECT *, {sq.value_key('value', ('subject', 'geographic'))} FROM p),
a AS ({_KEPT_PARTS.format(col='field_linked_agent', s=sq.strip('value'))})
SELECT pv.sheet, pv.row_no, 'field_subject' AS field, CAST(pv.position AS INTEGER) AS position,
  CASE WHEN {sq.digits('pv.value')} THEN 'unknown_id' WHEN regexp_matches(pv.value, '^https?://') THEN 'unknown_uri'
  ELSE 'new_name' END AS problem
FROM pv LEFT JOIN lk ON pv.kind = lk.kind AND pv.voc = lk.voc AND pv.k = lk.k WHERE lk.term_id IS NULL
UNION ALL SELECT sheet, row_no, 'field_linked_agent', CAST(position AS INTEGER), 'bad_relation' FROM a
  WHERE len(string_split(value, ':')) < 3"""

CHECK_FILES_EXIST_SQL = f"""WITH {sq.KEPT},
c AS (SELECT DISTINCT sheet, row_no, 'file' AS "column", {sq.strip('file')} AS cell FROM kept
      UNION ALL SELECT DISTINCT sheet, row_no, 'transcript', {sq.strip('transcript')} FROM kept),
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM catalog_files)
SELECT sheet, row_no, "column", 'blank' AS problem FROM c WHERE coalesce(cell, '') = ''
UNION ALL SELECT sheet, row_no, "column", 'missing' FROM c
  WHERE cell <> '' AND NOT regexp_matches(cell, '^https?://')
  AND regexp_extract(cell, '[^/]*$') NOT IN (SELECT name FROM names)"""

CHECK_FIXITY_SQL = """SELECT file_id, checksum, md5(content) AS actual FROM catalog_files
WHERE checksum IS NOT NULL AND lower(checksum) <> md5(content)"""

CHECK_TARGETS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM update_rows),
t AS (SELECT r.*, {sq.strip('r.node_id')} AS target, n.bundle FROM r LEFT JOIN catalog_nodes n
      ON {sq.digits(sq.strip('r.node_id'))} AND n.node_id = TRY_CAST({sq.strip('r.node_id')} AS BIGINT)),
cells AS (SELECT sheet, row_no, bundle, unnest(['field_subject', 'field_identifier', 'field_coordinates',
          'field_edtf_date', 'field_rights']) AS field,
          unnest([field_subject IS NOT NULL, field_identifier IS NOT NULL, field_coordinates IS NOT NULL,
                  field_edtf_date IS NOT NULL, field_rights IS NOT NULL]) AS present FROM t WHERE bundle IS NOT NULL)
SELECT sheet, row_no, 'blank_target' AS problem, CAST(NULL AS VARCHAR) AS field FROM t WHERE coalesce(target, '') = ''
UNION ALL SELECT sheet, row_no, 'unknown_target', NULL FROM t WHERE coalesce(target, '') <> '' AND bundle IS NULL
UNION ALL SELECT sheet, row_no, 'field_not_in_bundle', field FROM cells
  WHERE present AND (bundle, field) NOT IN (SELECT bundle, field_name FROM field_specs)"""

CHECK_UTF8_SQL = "SELECT file_id, path FROM catalog_files WHERE try(decode(content)) IS NULL"

# Error rows are the kept rows named by the error checks (term checks only
# for unknown IDs and URIs); media track problems are warnings.
VALIDATE_CREATE_SHEETS_SQL = f"""WITH {sq.KEPT},
k AS (SELECT DISTINCT sheet, row_no FROM kept),
bad AS (
  SELECT sheet, row_no FROM ({CHECK_SHEET_KEYS_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_PARENT_ORDER_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_EDTF_DATES_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_COORDINATES_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_LINKS_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_BASE_FIELDS_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_LIMITS_SQL})
  UNION SELECT sheet, row_no FROM ({CHECK_TERMS_SQL}) WHERE problem IN ('unknown_id', 'unknown_uri')),
per AS (SELECT k.sheet, count(*) AS n_rows, count(bad.sheet) AS n_error_rows FROM k
        LEFT JOIN bad USING (sheet, row_no) GROUP BY k.sheet),
sheets AS (SELECT DISTINCT sheet FROM sheet_rows)
SELECT s.sheet, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_error_rows, 0) AS n_error_rows,
       coalesce(p.n_error_rows, 0) = 0 AS passed
FROM sheets s LEFT JOIN per p USING (sheet)"""
