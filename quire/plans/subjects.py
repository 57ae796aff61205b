"""Subject resolution jobs: which terms do sheet values name?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import trimmed_parts
from quire.operators.fields import FieldLimits
from quire.operators.prepare import kept_rows
from quire.operators.terms import (SUBJECT_VOCABS, append_terms, decode_references, missing_term_rows, missing_terms,
                                   resolve_terms)
from quire.plans import sql_text as sq
from quire.plans.records import open_catalogue
from quire.session import written
from quire.tables import read_table
from quire.versions import Change


def _most_subjects(spark: SparkSession, root: str) -> int:
    return FieldLimits.of(read_table(spark, root, "field_specs")).values.get("field_subject", -1)


def subject_resolution_report(spark: SparkSession, root: str) -> DataFrame:
    """Per kept create-sheet row: the subjects it ends up with (``vocab:name``
    joined by '|', de-duplicated, first three), how many values did not
    resolve and whether the cap cut any."""
    rows = kept_rows(read_table(spark, root, "sheet_rows").select("sheet", "row_no", "id", "field_subject"))
    terms = read_table(spark, root, "vocab_terms")
    refs = decode_references(rows, "field_subject", terms, SUBJECT_VOCABS, _most_subjects(spark, root), clean=True)
    return refs.select("sheet", "row_no", F.array_join("labels", "|").alias("subjects"),
                       "n_unresolved", "was_capped")


def decode_subject_references(spark: SparkSession, root: str) -> DataFrame:
    """Per kept row: resolved subject term IDs in value order, de-duplicated
    and cut to the field's cardinality, with the count of unresolved parts."""
    rows = kept_rows(read_table(spark, root, "sheet_rows").select("sheet", "row_no", "id", "field_subject"))
    terms = read_table(spark, root, "vocab_terms")
    refs = decode_references(rows, "field_subject", terms, SUBJECT_VOCABS, _most_subjects(spark, root))
    return refs.select("sheet", "row_no", F.col("ids").alias("subjects"), "n_unresolved")


def resolve_subject_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct subject value of all sheet rows with its term ID (NULL
    when unresolved) and whether several terms tied."""
    sheet = read_table(spark, root, "sheet_rows").select("field_subject")
    values = sheet.select(F.explode(trimmed_parts("field_subject")).alias("value"))
    return resolve_terms(values, "value", read_table(spark, root, "vocab_terms"), SUBJECT_VOCABS)


def missing_subject_terms(spark: SparkSession, root: str) -> DataFrame:
    """Subject terms that a create run adds for names no term matches."""
    rows = kept_rows(read_table(spark, root, "sheet_rows").select("sheet", "row_no", "id", "field_subject"))
    values = rows.select("sheet", "row_no", F.posexplode(trimmed_parts("field_subject")).alias("pos", "value"))
    store = open_catalogue(spark, root)
    missing = written(missing_terms(values, store.read("terms"), SUBJECT_VOCABS, "subject"), "missing_terms")
    store.commit({"terms": Change(append_terms(spark, missing_term_rows(missing), store.read("terms"),
                                               ("sheet", "row_no", "pos")))})
    return missing.select("vocab", "normalized", "name", "n_rows")


# ---- DuckDB statements of what the jobs above return ----------------------

def _resolved_parts_sql(cleaned: bool) -> str:
    cell = sq.clean("field_subject") if cleaned else "field_subject"
    return f"""WITH {sq.KEPT},
{sq.term_lookup(SUBJECT_VOCABS)},
p AS (SELECT sheet, row_no, pos, {sq.strip('value')} AS value FROM ({sq.parts('kept', cell)})),
pv AS (SELECT *, {sq.value_key('value', SUBJECT_VOCABS)} FROM p WHERE value <> ''),
r AS (SELECT pv.sheet, pv.row_no, pv.pos, lk.term_id, lk.label FROM pv
      LEFT JOIN lk ON pv.kind = lk.kind AND pv.voc = lk.voc AND pv.k = lk.k),
firsts AS (SELECT sheet, row_no, term_id, any_value(label) AS label, min(pos) AS mp FROM r
           WHERE term_id IS NOT NULL GROUP BY sheet, row_no, term_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sheet, row_no ORDER BY mp) AS rn,
                  count(*) OVER (PARTITION BY sheet, row_no) AS nd FROM firsts),
un AS (SELECT sheet, row_no, count(*) FILTER (WHERE term_id IS NULL) AS n FROM r GROUP BY sheet, row_no),
rows AS (SELECT DISTINCT sheet, row_no FROM kept)"""


SUBJECT_RESOLUTION_REPORT_SQL = _resolved_parts_sql(True) + """,
agg AS (SELECT sheet, row_no, string_agg(label, '|' ORDER BY rn) FILTER (WHERE rn <= 3) AS subjects,
               max(nd) > 3 AS was_capped FROM ranked GROUP BY sheet, row_no)
SELECT k.sheet, k.row_no, coalesce(a.subjects, '') AS subjects, CAST(coalesce(u.n, 0) AS INTEGER) AS n_unresolved,
       coalesce(a.was_capped, false) AS was_capped
FROM rows k LEFT JOIN agg a USING (sheet, row_no) LEFT JOIN un u USING (sheet, row_no)"""

DECODE_SUBJECT_REFERENCES_SQL = _resolved_parts_sql(False) + """,
agg AS (SELECT sheet, row_no, list(term_id ORDER BY rn) FILTER (WHERE rn <= 3) AS subjects
        FROM ranked GROUP BY sheet, row_no)
SELECT k.sheet, k.row_no, coalesce(a.subjects, []::BIGINT[]) AS subjects,
       CAST(coalesce(u.n, 0) AS INTEGER) AS n_unresolved
FROM rows k LEFT JOIN agg a USING (sheet, row_no) LEFT JOIN un u USING (sheet, row_no)"""

RESOLVE_SUBJECT_VALUES_SQL = f"""WITH {sq.term_lookup(SUBJECT_VOCABS)},
v AS (SELECT DISTINCT {sq.strip('value')} AS value FROM ({sq.parts('sheet_rows', 'field_subject')})),
vk AS (SELECT value, {sq.value_key('value', SUBJECT_VOCABS)} FROM v WHERE value <> '')
SELECT vk.value, lk.term_id, coalesce(lk.n_tied >= 2, false) AS ambiguous
FROM vk LEFT JOIN lk ON vk.kind = lk.kind AND vk.voc = lk.voc AND vk.k = lk.k"""

_PREFIXED = "(contains(value, ':') AND split_part(value, ':', 1) IN ('subject', 'geographic'))"
MISSING_SUBJECT_TERMS_SQL = f"""WITH {sq.KEPT},
{sq.term_lookup(SUBJECT_VOCABS)},
p AS (SELECT sheet, row_no, pos, {sq.strip('value')} AS value FROM ({sq.parts('kept', 'field_subject')})),
pv AS (SELECT *, {sq.value_key('value', SUBJECT_VOCABS)} FROM p
       WHERE value <> '' AND NOT {sq.digits('value')} AND NOT regexp_matches(value, '^https?://')),
un AS (SELECT pv.* FROM pv LEFT JOIN lk ON pv.kind = lk.kind AND pv.voc = lk.voc AND pv.k = lk.k
       WHERE lk.term_id IS NULL),
named AS (SELECT sheet, row_no, pos,
                 CASE WHEN {_PREFIXED} THEN split_part(value, ':', 1) ELSE 'subject' END AS vocab,
                 {sq.strip(f"CASE WHEN {_PREFIXED} THEN substr(value, strpos(value, ':') + 1) ELSE value END")} AS name
          FROM un)
SELECT vocab, {sq.norm('name')} AS normalized, arg_min(name, (sheet, row_no, pos)) AS name,
       count(DISTINCT (sheet, row_no)) AS n_rows
FROM named WHERE {sq.norm('name')} <> '' GROUP BY vocab, {sq.norm('name')}"""
