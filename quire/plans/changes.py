"""Jobs that change the catalogue: create, update, delete, terms,
redirects and aliases. Each returns the rows it creates or changes; the
operators behind them also return ledger entries, issues and manifests for
``write_snapshot``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import basename, strip
from quire.operators import changes as ch
from quire.operators import media as md
from quire.operators.fields import FieldLimits
from quire.operators.ids import assign_ids_after
from quire.operators.prepare import kept_rows
from quire.operators.terms import append_terms, create_terms, update_terms as apply_term_updates
from quire.plans import sql_text as sq
from quire.plans.records import open_catalogue, roll_back
from quire.plans.sheets import media_bundle_sql
from quire.session import work_path, written
from quire.tables import read_table
from quire.versions import Change


def _kept(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Kept create-sheet rows. Name the columns that are needed, ``sheet``,
    ``row_no`` and ``id`` among them, and no others are shuffled."""
    return kept_rows(read_table(spark, root, "sheet_rows").select(*columns or ["*"]))


def _written(spark: SparkSession, result: ch.ChangeResult, name: str) -> DataFrame:
    """Write everything a change produces, the new catalogue included, to a
    fresh folder under the checkpoint folder, and return its output from there."""
    path = work_path(spark, name)
    ch.write_snapshot(result, path)
    return spark.read.parquet(f"{path}/output")


def create_nodes_from_sheets(spark: SparkSession, root: str) -> DataFrame:
    """One new record per kept create-sheet row, with cleaned title, model and parent links."""
    result = ch.create_nodes(read_table(spark, root, "sheet_rows"), read_table(spark, root, "vocab_terms"),
                             read_table(spark, root, "catalog_nodes"),
                             limits=FieldLimits.of(read_table(spark, root, "field_specs")))
    return _written(spark, result, "created_nodes")


def create_nodes_from_files(spark: SparkSession, root: str) -> DataFrame:
    """One record and one media per input file name, titled from the file stem."""
    cells = read_table(spark, root, "sheet_rows").select(strip("file").alias("f"))
    names = (cells.filter(F.coalesce(F.col("f"), F.lit("")) != "")
             .select(basename("f").alias("file_name")).distinct())
    store = open_catalogue(spark, root)
    nodes, media = store.read("nodes"), store.read("media")
    created = written(assign_ids_after(ch.create_from_files(names).withColumn("_n", F.lit(0)), nodes, "node_id",
                                       ("file_name", "_n"), "node_id").drop("_n"), "created_from_files")
    uses = F.array(md.use_term_id(store.read("terms"), md.ORIGINAL_FILE))
    new_media = created.select("node_id", F.col("file_name").alias("file"), "media_bundle", uses.alias("uses"))
    entries = created.select(F.current_timestamp().alias("ts"), F.lit("files").alias("job"), F.lit(None).alias("parent_key"),
                             F.lit(None).alias("parent_node_id"), F.col("file_name").alias("key"), "node_id",
                             F.lit(None).alias("host"))
    store.commit({"ledger": Change(entries), "nodes": Change(ch.plain_records(created, nodes, "files", title=F.col("title"))),
                  "media": Change(md.catalogue_media(new_media, media, ("node_id",)))})
    return created.drop("node_id")


def create_page_children(spark: SparkSession, root: str) -> DataFrame:
    """Child pages of paged parents, titled from the parent and numbered by weight."""
    return ch.page_children(_kept(spark, root))


def ingest_chained_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Parents across sheets loaded in turn, so a later sheet may name rows of an earlier one."""
    return ch.chain_parents(_kept(spark, root)).distinct()


def add_media_to_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One new media per distinct record and file of media sheets, with its uses and bundle."""
    store = open_catalogue(spark, root)
    media, rejected = md.add_media(read_table(spark, root, "update_rows"), store.read("nodes"), store.read("terms"))
    media = written(media, "added_media")
    written(rejected, "rejected_rows")
    store.commit({"media": Change(md.catalogue_media(media.withColumn("uses", F.col("use_tids")), store.read("media"),
                                                     ("file", "node_id")))})
    return media


def update_nodes_replace(spark: SparkSession, root: str) -> DataFrame:
    """Records after replace-mode updates: the last non-blank cell replaces each field."""
    result = ch.update_replace(read_table(spark, root, "update_rows"), read_table(spark, root, "catalog_nodes"),
                               read_table(spark, root, "vocab_terms"))
    out = _written(spark, result, "replaced_nodes")
    return out.select("node_id", "title", "field_identifier", "status", "field_subject")


def update_nodes_append(spark: SparkSession, root: str) -> DataFrame:
    """Records after append-mode updates: new values follow old ones, de-duplicated and capped."""
    result = ch.update_append(read_table(spark, root, "update_rows"), read_table(spark, root, "catalog_nodes"))
    out = _written(spark, result, "appended_nodes")
    return out.select("node_id", "field_identifier", "coordinates")


# Fields emptied by a delete-mode update sheet that has their column.
CLEARABLE_FIELDS = ("field_subject", "field_identifier", "field_coordinates", "field_edtf_date")


def update_nodes_clear(spark: SparkSession, root: str) -> DataFrame:
    """Record fields emptied by delete-mode update sheets."""
    result = ch.update_clear(read_table(spark, root, "update_rows"), read_table(spark, root, "catalog_nodes"),
                             CLEARABLE_FIELDS)
    return _written(spark, result, "cleared_nodes")


def delete_nodes_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Records named by update sheets, with their media and files, to delete."""
    result = ch.delete_nodes(read_table(spark, root, "update_rows").select("sheet", "row_no", "node_id"),
                             read_table(spark, root, "catalog_nodes"), read_table(spark, root, "catalog_media"),
                             read_table(spark, root, "catalog_files"))
    return _written(spark, result, "deleted_nodes")


def rollback_created_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Undo a create run: its records and the media and files only they own are deleted."""
    return roll_back(open_catalogue(spark, root))


def update_media(spark: SparkSession, root: str) -> DataFrame:
    """New use terms for the media of the records named in media sheets."""
    store = open_catalogue(spark, root)
    updated, rejected = md.update_media_uses(read_table(spark, root, "update_rows"), store.read("media"), store.read("terms"))
    updated = written(updated, "updated_media")
    written(rejected, "rejected_rows")
    store.commit({"media": Change(ch.replaced(store.read("media"), updated, "media_id"))})
    return updated


# Uses whose media are deleted by default, keeping the records.
DELETE_USES = ("Thumbnail Image", "Service File")


def delete_media_by_use(spark: SparkSession, root: str) -> DataFrame:
    """Media of given uses and their files are deleted; the records stay, and so do files in other use."""
    store = open_catalogue(spark, root)
    media = store.read("media")
    uses = md.use_term_ids(store.read("terms"), DELETE_USES).agg(F.collect_list("use_id")).scalar()
    deleted = written(md.delete_media_by_use(media, uses, store.read("nodes")), "deleted_media")
    gone = md.delete_media(media, deleted)
    store.commit({"media": Change(deleted=deleted.select("media_id")),
                  "files": Change(deleted=gone.where("kind = 'file'").select(F.col("entity_id").alias("file_id")))})
    return deleted


def set_image_alt_text(spark: SparkSession, root: str, mode: str = "replace") -> DataFrame:
    """New alt text for every image media of the records named in alt-text sheets."""
    store = open_catalogue(spark, root)
    changed = written(md.set_alt_text(read_table(spark, root, "update_rows"), store.read("media"), mode), "alt_texts")
    store.commit({"media": Change(ch.replaced(store.read("media"), changed, "media_id"))})
    return changed


def create_terms_from_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Terms vocabulary sheets add, parents before children, skipping names already present."""
    store = open_catalogue(spark, root)
    created = written(create_terms(read_table(spark, root, "term_rows"), store.read("terms")), "created_terms")
    store.commit({"terms": Change(append_terms(spark, created, store.read("terms")))})
    return created.select("vocab", "name", "parent_name", "weight")


def append_created_terms(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary rows a vocabulary-sheet run appends: IDs after the
    highest existing one, parents created in the run numbered before their
    children, and parent IDs resolved."""
    terms = read_table(spark, root, "vocab_terms")
    return append_terms(spark, create_terms(read_table(spark, root, "term_rows"), terms), terms)


def update_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms after vocabulary-sheet updates addressed by term ID."""
    store = open_catalogue(spark, root)
    updated = written(apply_term_updates(read_table(spark, root, "term_rows"), store.read("terms")), "updated_terms")
    store.commit({"terms": Change(ch.replaced(store.read("terms"), updated, "term_id"))})
    return updated


def create_redirects(spark: SparkSession, root: str) -> DataFrame:
    """New URL redirects from redirect sheets, rejecting blank, absolute and existing sources."""
    store = open_catalogue(spark, root)
    result = ch.create_redirects(read_table(spark, root, "redirect_rows"), store.read("redirects"))
    created = written(result.output, "created_redirects")
    written(result.issues, "rejected_rows")
    store.commit({"redirects": Change(created)})
    return created


def set_url_aliases(spark: SparkSession, root: str) -> DataFrame:
    """URL aliases recorded from create sheets; an alias already taken is reported instead."""
    return ch.set_url_aliases(_kept(spark, root), read_table(spark, root, "catalog_nodes"))


def skip_existing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows whose key is already a local identifier on a record, which a load skips."""
    return ch.skip_existing(_kept(spark, root, "sheet", "row_no", "id"), read_table(spark, root, "catalog_nodes")) \
        .select("sheet", "row_no", F.col("key").alias("id"))


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Member-of values resolved: numbers pass, alias paths are looked up, misses reported."""
    return ch.resolve_aliases(_kept(spark, root), read_table(spark, root, "catalog_nodes"))


def created_media(spark: SparkSession, root: str) -> DataFrame:
    """Media a create run adds: one per non-blank main or additional file
    cell of each created record, with the column's media use."""
    result = ch.create_nodes(read_table(spark, root, "sheet_rows"), read_table(spark, root, "vocab_terms"),
                             read_table(spark, root, "catalog_nodes"))
    return result.extra["media"]


def delete_orphan_media(spark: SparkSession, root: str) -> DataFrame:
    """Clean-up of media no published record owns: the media and the files
    only they use, as ``(kind, entity_id)``."""
    media = read_table(spark, root, "catalog_media")
    return md.delete_media(media, md.orphan_media(media, read_table(spark, root, "catalog_nodes")))


# ---- DuckDB statements of what the jobs above return ----------------------

_DIGIT_TARGET = f"CASE WHEN {sq.digits(sq.strip('node_id'))} THEN TRY_CAST({sq.strip('node_id')} AS BIGINT) END"

CREATE_NODES_FROM_SHEETS_SQL = f"""WITH {sq.KEPT},
k AS (SELECT DISTINCT * FROM kept),
dup AS (SELECT sheet, key FROM k GROUP BY sheet, key HAVING count(*) >= 2),
ok AS (SELECT * FROM k WHERE (sheet, key) NOT IN (SELECT sheet, key FROM dup)
       AND coalesce({sq.clean('title')}, '') <> ''),
m AS (SELECT term_id, lower(name) AS lname FROM vocab_terms WHERE vocab = 'models'),
n AS (SELECT ok.*, (SELECT coalesce(max(node_id), 0) FROM catalog_nodes)
        + row_number() OVER (ORDER BY sheet, row_no) AS node_id,
      {sq.clean('field_model')} AS fm FROM ok)
SELECT n.sheet, n.key AS id, n.node_id, substr({sq.clean('n.title')}, 1, 255) AS title,
  CASE WHEN {sq.digits('n.fm')} THEN (SELECT term_id FROM m WHERE term_id = TRY_CAST(n.fm AS BIGINT))
       ELSE (SELECT min(term_id) FROM m WHERE m.lname = lower(CASE WHEN starts_with(lower(n.fm), 'models:')
             THEN substr(n.fm, 8) ELSE n.fm END)) END AS model_tid,
  p.node_id AS parent_node_id,
  NOT coalesce(lower({sq.clean('n.published')}) IN ('0', 'false'), false) AS status
FROM n LEFT JOIN n p ON p.sheet = n.sheet AND p.key = {sq.clean('n.parent_id')}"""

CREATE_NODES_FROM_FILES_SQL = f"""WITH f AS (SELECT DISTINCT regexp_extract({sq.strip('file')}, '[^/]*$') AS file_name
  FROM sheet_rows WHERE coalesce({sq.strip('file')}, '') <> ''),
g AS (SELECT file_name,
  CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END AS stem,
  lower(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\\.([^.]*)$', 1) ELSE '' END) AS extension
  FROM f),
b AS (SELECT *, CASE WHEN extension IN ('jpg', 'jpeg', 'png', 'gif') THEN 'image'
  WHEN extension IN ('tif', 'tiff', 'jp2') THEN 'file' WHEN extension IN ('pdf', 'docx', 'doc', 'txt') THEN 'document'
  WHEN extension IN ('mp3', 'wav', 'aac') THEN 'audio' WHEN extension IN ('mp4', 'mov') THEN 'video'
  ELSE 'file' END AS media_bundle FROM g)
SELECT file_name, substr(stem, 1, 255) AS title, extension, media_bundle,
  CASE WHEN media_bundle = 'image' THEN substr(stem, 1, 255) END AS alt_text FROM b"""

CREATE_PAGE_CHILDREN_SQL = f"""WITH {sq.KEPT}, k AS (SELECT DISTINCT * FROM kept),
par AS (SELECT sheet, key, arg_min({sq.clean('title')}, row_no) AS ptitle FROM k GROUP BY sheet, key),
c AS (SELECT k.sheet, k.key AS id, {sq.strip('k.parent_id')} AS parent_id, {sq.strip('k.field_weight')} AS w, par.ptitle
      FROM k JOIN par ON par.sheet = k.sheet AND par.key = {sq.strip('k.parent_id')}
      WHERE coalesce({sq.strip('k.parent_id')}, '') <> '')
SELECT sheet, id, parent_id, CASE WHEN {sq.digits('w')} THEN TRY_CAST(w AS BIGINT) END AS weight,
  CASE WHEN {sq.digits('w')} THEN ptitle || ', page ' || w END AS page_title FROM c"""

INGEST_CHAINED_SHEETS_SQL = f"""WITH {sq.KEPT}, k AS (SELECT DISTINCT * FROM kept),
c AS (SELECT sheet, key AS id, {sq.clean('parent_id')} AS pid FROM k WHERE coalesce({sq.clean('parent_id')}, '') <> ''),
p AS (SELECT DISTINCT sheet AS psheet, key FROM k)
SELECT c.sheet, c.id, max(p.psheet) AS parent_sheet, c.pid AS parent_id FROM c
JOIN p ON p.key = c.pid AND p.psheet <= c.sheet GROUP BY c.sheet, c.id, c.pid"""

UPDATE_NODES_CLEAR_SQL = f"""WITH r AS (SELECT DISTINCT * FROM update_rows),
t AS (SELECT DISTINCT r.sheet, {_DIGIT_TARGET} AS node_id FROM r),
pres AS (SELECT sheet, f AS field FROM (SELECT sheet,
  unnest(['field_subject', 'field_identifier', 'field_coordinates', 'field_edtf_date']) AS f,
  unnest([field_subject IS NOT NULL, field_identifier IS NOT NULL, field_coordinates IS NOT NULL,
          field_edtf_date IS NOT NULL]) AS p FROM r) WHERE p GROUP BY sheet, f)
SELECT DISTINCT t.node_id, pres.field FROM t JOIN pres USING (sheet)
WHERE t.node_id IN (SELECT node_id FROM catalog_nodes)"""

DELETE_NODES_CASCADE_SQL = f"""WITH d AS (SELECT DISTINCT {_DIGIT_TARGET} AS node_id FROM update_rows),
dn AS (SELECT node_id FROM d WHERE node_id IN (SELECT node_id FROM catalog_nodes)),
dm AS (SELECT DISTINCT media_id, file_id FROM catalog_media m, unnest(m.media_of) AS u(o)
       WHERE o IN (SELECT node_id FROM dn))
SELECT 'node' AS kind, node_id AS entity_id FROM dn
UNION ALL SELECT 'media', media_id FROM dm
UNION SELECT 'file', file_id FROM dm WHERE file_id IS NOT NULL"""

_TOP_JOB = "(SELECT job FROM id_ledger GROUP BY job ORDER BY count(*) DESC, job LIMIT 1)"
ROLLBACK_CREATED_NODES_SQL = f"""WITH rn AS (SELECT DISTINCT node_id FROM id_ledger WHERE job = {_TOP_JOB}
    AND node_id IN (SELECT node_id FROM catalog_nodes)),
own AS (SELECT media_id, file_id, o, o IN (SELECT node_id FROM rn) AS hit
        FROM catalog_media m, unnest(m.media_of) AS u(o)),
dm AS (SELECT media_id, any_value(file_id) AS file_id FROM own GROUP BY media_id
       HAVING bool_and(coalesce(hit, false)) AND bool_or(coalesce(hit, false)))
SELECT 'node' AS kind, node_id AS entity_id FROM rn
UNION ALL SELECT 'media', media_id FROM dm
UNION SELECT 'file', file_id FROM dm WHERE file_id IS NOT NULL"""

_UID = "(SELECT min(term_id) FROM vocab_terms WHERE vocab = 'media_use' AND name = '{}')"
DELETE_MEDIA_BY_USE_SQL = f"""SELECT media_id, file_id FROM catalog_media m
WHERE (list_contains(media_use, {_UID.format('Thumbnail Image')}) OR list_contains(media_use, {_UID.format('Service File')}))
AND media_id IN (SELECT media_id FROM catalog_media, unnest(media_of) AS u(o)
                 WHERE o IN (SELECT node_id FROM catalog_nodes))"""

SET_IMAGE_ALT_TEXT_SQL = f"""WITH r AS (SELECT DISTINCT * FROM update_rows),
a AS (SELECT {_DIGIT_TARGET} AS node_id, arg_max({sq.strip('image_alt_text')}, (sheet, row_no)) AS alt FROM r
      WHERE coalesce({sq.strip('image_alt_text')}, '') <> '' AND {_DIGIT_TARGET} IS NOT NULL GROUP BY 1),
m AS (SELECT media_id, unnest(media_of) AS node_id FROM catalog_media WHERE bundle = 'image')
SELECT m.media_id, arg_max(a.alt, a.node_id) AS alt_text FROM m JOIN a USING (node_id) GROUP BY m.media_id"""

UPDATE_TERMS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM term_rows),
t AS (SELECT r.*, TRY_CAST({sq.strip('term_id')} AS BIGINT) AS tid FROM r WHERE {sq.digits(sq.strip('term_id'))}),
w AS (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY sheet DESC, row_no DESC) AS k FROM t),
p AS (SELECT tid, nullif({sq.clean('term_name')}, '') AS nm, nullif({sq.strip('description')}, '') AS d,
  CASE WHEN {sq.digits(sq.strip('weight'))} THEN TRY_CAST({sq.strip('weight')} AS BIGINT) END AS w FROM w WHERE k = 1)
SELECT v.term_id, coalesce(p.nm, v.name) AS name, coalesce(p.w, v.weight) AS weight,
  coalesce(p.d, v.description) AS description FROM p JOIN vocab_terms v ON v.term_id = p.tid"""

CREATE_REDIRECTS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM redirect_rows),
s AS (SELECT sheet, row_no, regexp_replace({sq.strip('redirect_source')}, '^/', '') AS source,
  {sq.strip('redirect_target')} AS t,
  CASE WHEN {sq.digits(sq.strip('redirect_status'))} THEN TRY_CAST({sq.strip('redirect_status')} AS INTEGER)
       ELSE 301 END AS status_code FROM r),
c AS (SELECT * FROM s WHERE coalesce(source, '') <> '' AND coalesce(t, '') <> '' AND NOT starts_with(source, 'http')
      AND source NOT IN (SELECT source FROM url_redirects)),
f AS (SELECT source, arg_min(t, (sheet, row_no)) AS t, arg_min(status_code, (sheet, row_no)) AS status_code
      FROM c GROUP BY source)
SELECT source, CASE WHEN starts_with(t, 'http') OR starts_with(t, 'internal:') THEN t
  ELSE 'internal:/' || regexp_replace(t, '^/', '') END AS target, status_code FROM f"""

SET_URL_ALIASES_SQL = f"""WITH {sq.KEPT},
a AS (SELECT DISTINCT sheet, row_no, {sq.strip('url_alias')} AS alias FROM kept
      WHERE coalesce({sq.strip('url_alias')}, '') <> ''),
f AS (SELECT alias, min((sheet, row_no)) AS first FROM a GROUP BY alias)
SELECT a.sheet, a.row_no, a.alias, (a.sheet, a.row_no) = f.first
  AND a.alias NOT IN (SELECT url_alias FROM catalog_nodes WHERE url_alias IS NOT NULL) AS accepted
FROM a JOIN f USING (alias)"""

SKIP_EXISTING_KEYS_SQL = f"""WITH {sq.KEPT}
SELECT DISTINCT sheet, row_no, key AS id FROM kept WHERE key NOT IN (
  SELECT DISTINCT unnest(field_local_identifier) FROM catalog_nodes WHERE field_local_identifier IS NOT NULL)
  OR NOT EXISTS (SELECT 1 FROM catalog_nodes WHERE list_contains(field_local_identifier, kept.key))"""

RESOLVE_ALIASES_SQL = f"""WITH {sq.KEPT},
p AS (SELECT sheet, row_no, pos, {sq.strip('value')} AS value FROM (SELECT DISTINCT sheet, row_no, field_member_of,
  generate_subscripts(string_split(field_member_of, '|'), 1) AS pos, unnest(string_split(field_member_of, '|')) AS value
  FROM (SELECT DISTINCT sheet, row_no, field_member_of FROM kept) WHERE field_member_of IS NOT NULL)),
al AS (SELECT url_alias, min(node_id) AS nid FROM catalog_nodes WHERE url_alias IS NOT NULL GROUP BY url_alias)
SELECT sheet, row_no, CAST(pos AS INTEGER) AS position, value,
  CASE WHEN {sq.digits('value')} THEN TRY_CAST(value AS BIGINT) ELSE al.nid END AS node_id
FROM p LEFT JOIN al ON al.url_alias = p.value WHERE value <> ''"""

_TARGETS = f"""r AS (SELECT DISTINCT * FROM update_rows),
t AS (SELECT r.*, {_DIGIT_TARGET} AS target FROM r
      WHERE {_DIGIT_TARGET} IN (SELECT node_id FROM catalog_nodes))"""

UPDATE_NODES_REPLACE_SQL = f"""WITH {_TARGETS},
{sq.term_lookup(('subject', 'geographic'))},
st AS (SELECT *, lower({sq.strip('published')}) AS pub FROM t),
patch AS (
  SELECT target,
    arg_max(substr({sq.clean('title')}, 1, 255), (sheet, row_no)) FILTER (WHERE {sq.non_blank(sq.clean('title'))}) AS p_title,
    arg_max(field_identifier, (sheet, row_no)) FILTER (WHERE {sq.non_blank('field_identifier')}) AS p_identifier,
    arg_max(pub IN ('1', 'true'), (sheet, row_no)) FILTER (WHERE pub IN ('1', 'true', '0', 'false')) AS p_status,
    arg_max(field_subject, (sheet, row_no)) FILTER (WHERE {sq.non_blank('field_subject')}) AS p_subject
  FROM st GROUP BY target),
sp AS (SELECT target, generate_subscripts(l, 1) AS pos, unnest(l) AS value
       FROM (SELECT target, {sq.stripped_parts('p_subject')} AS l FROM patch WHERE p_subject IS NOT NULL)),
sk AS (SELECT target, pos, {sq.value_key('value', ('subject', 'geographic'))} FROM sp),
sr AS (SELECT sk.target, sk.pos, lk.term_id FROM sk LEFT JOIN lk USING (kind, voc, k)),
sf AS (SELECT target, term_id, min(pos) AS mp FROM sr WHERE term_id IS NOT NULL GROUP BY target, term_id),
subj AS (SELECT p.target, coalesce((SELECT list(term_id ORDER BY mp) FROM sf WHERE sf.target = p.target), [])[1:3] AS ids
         FROM patch p WHERE p.p_subject IS NOT NULL)
SELECT n.node_id, coalesce(p.p_title, n.title) AS title,
       CASE WHEN p.p_identifier IS NOT NULL THEN {sq.dedupe(sq.stripped_parts('p.p_identifier'))} ELSE n.field_identifier END
         AS field_identifier,
       coalesce(p.p_status, n.status) AS status,
       CASE WHEN p.p_subject IS NOT NULL THEN s.ids ELSE n.field_subject END AS field_subject
FROM patch p JOIN catalog_nodes n ON n.node_id = p.target LEFT JOIN subj s ON s.target = p.target"""

_NEW_COORDS = (f"list_transform(list_filter(list_transform({sq.stripped_parts('field_coordinates')}, "
               "lambda x: regexp_replace(x, '^\\\\', '')), lambda x: contains(x, ',')), "
               f"lambda x: {sq.strip('split_part(x, chr(44), 1)')} || ',' || {sq.strip('substr(x, strpos(x, chr(44)) + 1)')})")
UPDATE_NODES_APPEND_SQL = f"""WITH {_TARGETS},
patch AS (SELECT target,
            flatten(list(coalesce({sq.stripped_parts('field_identifier')}, []) ORDER BY sheet, row_no)) AS new_ids,
            flatten(list(coalesce({_NEW_COORDS}, []) ORDER BY sheet, row_no)) AS new_coords
          FROM t GROUP BY target),
m AS (SELECT p.target, coalesce(n.field_identifier, []) AS old_ids,
             coalesce(list_transform(n.field_coordinates, lambda c: c.lat || ',' || c.lng), []) AS old_coords,
             p.new_ids, p.new_coords
      FROM patch p JOIN catalog_nodes n ON n.node_id = p.target)
SELECT target AS node_id, {sq.dedupe('list_concat(old_ids, new_ids)')} AS field_identifier,
       CASE WHEN len(old_coords) >= 2 THEN old_coords
            ELSE {sq.dedupe('list_concat(old_coords, new_coords)[1:2]')} END AS coordinates
FROM m"""

_USE_IDS = "u_ids"
_USE_IDS_CTE = "ui AS (SELECT list(CAST(term_id AS VARCHAR)) AS u_ids FROM vocab_terms WHERE vocab = 'media_use')"
_ORIGINAL = "(SELECT min(term_id) FROM vocab_terms WHERE vocab = 'media_use' AND name = 'Original File')"
UPDATE_MEDIA_SQL = f"""WITH {_USE_IDS_CTE}, r AS (SELECT DISTINCT * FROM update_rows WHERE media_use_tid IS NOT NULL),
pr AS (SELECT sheet, row_no, {_DIGIT_TARGET} AS target,
              CASE WHEN {sq.strip('media_use_tid')} = '' THEN [{_ORIGINAL}]
                   ELSE {sq.dedupe(f"list_transform(list_filter(list_transform(string_split(media_use_tid, '|'), lambda x: {sq.strip('x')}), lambda x: list_contains({_USE_IDS}, x)), lambda x: CAST(x AS BIGINT))")}
              END AS uses
       FROM r, ui),
good AS (SELECT * FROM pr WHERE target IS NOT NULL),
owned AS (SELECT media_id, unnest(media_of) AS target FROM catalog_media)
SELECT * FROM (SELECT o.media_id, arg_max(g.uses, (g.sheet, g.row_no)) AS media_use
FROM owned o JOIN good g ON g.target = o.target GROUP BY o.media_id) WHERE len(media_use) > 0"""

ADD_MEDIA_TO_NODES_SQL = f"""WITH {_USE_IDS_CTE}, r AS (SELECT DISTINCT * FROM update_rows),
t AS (SELECT sheet, row_no, {_DIGIT_TARGET} AS node_id, {sq.strip('file')} AS file, media_use_tid FROM r
      WHERE {sq.non_blank('file')} AND {_DIGIT_TARGET} IN (SELECT node_id FROM catalog_nodes)),
f AS (SELECT node_id, file, arg_min(media_use_tid, (sheet, row_no)) AS cell FROM t GROUP BY node_id, file),
u AS (SELECT node_id, file, {sq.dedupe(f"list_transform(list_filter(coalesce({sq.stripped_parts('cell')}, []), lambda x: {sq.digits('x')} AND list_contains({_USE_IDS}, x)), lambda x: CAST(x AS BIGINT))")} AS ids FROM f, ui)
SELECT node_id, file, CASE WHEN len(ids) > 0 THEN ids ELSE [{_ORIGINAL}] END AS use_tids,
       {media_bundle_sql('file')} AS media_bundle
FROM u"""

CREATE_TERMS_FROM_SHEET_SQL = f"""WITH r AS (SELECT DISTINCT * FROM term_rows),
c AS (SELECT sheet, row_no, lower({sq.strip('vocab')}) AS vocab, {sq.clean('term_name')} AS name, parent, weight FROM r
      WHERE coalesce({sq.strip('term_id')}, '') = ''),
k AS (SELECT *, {sq.norm('name')} AS nm FROM c
      WHERE coalesce(name, '') <> '' AND vocab IN (SELECT vocab FROM vocab_terms)),
ex AS (SELECT DISTINCT vocab, {sq.norm('name')} AS nm FROM vocab_terms),
fresh AS (SELECT * FROM k WHERE (vocab, nm) NOT IN (SELECT (vocab, nm) FROM ex)),
firsts AS (SELECT vocab, nm, arg_min(name, (sheet, row_no)) AS name, arg_min(parent, (sheet, row_no)) AS parent,
                  arg_min(weight, (sheet, row_no)) AS weight
           FROM fresh GROUP BY vocab, nm),
known AS (SELECT vocab, nm FROM firsts UNION SELECT vocab, nm FROM ex),
p AS (SELECT *, {sq.strip('parent')} AS pc FROM firsts)
SELECT p.vocab, p.name,
       coalesce((SELECT min_by(v.name, v.term_id) FROM vocab_terms v
                 WHERE {sq.digits('p.pc')} AND v.vocab = p.vocab AND v.term_id = TRY_CAST(p.pc AS BIGINT)),
                CASE WHEN p.pc <> '' AND EXISTS (SELECT 1 FROM known kn WHERE kn.vocab = p.vocab AND kn.nm = {sq.norm('p.pc')})
                     THEN p.pc END) AS parent_name,
       CASE WHEN {sq.digits(sq.strip('p.weight'))} THEN TRY_CAST({sq.strip('p.weight')} AS BIGINT) END AS weight
FROM p"""

CREATED_MEDIA_SQL = f"""WITH c AS ({CREATE_NODES_FROM_SHEETS_SQL}),
{sq.KEPT},
k AS (SELECT DISTINCT sheet, key, file, transcript FROM kept),
ck AS (SELECT c.node_id, k.file, k.transcript FROM c JOIN k ON k.sheet = c.sheet AND k.key = c.id),
u AS (SELECT node_id, 'file' AS file_column, {sq.strip('file')} AS file, 'Original File' AS use_name FROM ck
      UNION ALL SELECT node_id, 'transcript', {sq.strip('transcript')}, 'Transcript' FROM ck),
ids AS (SELECT name, min(term_id) AS tid FROM vocab_terms WHERE vocab = 'media_use' GROUP BY name)
SELECT node_id, file_column, file, {media_bundle_sql('file')} AS media_bundle, ids.tid AS use_tid
FROM u LEFT JOIN ids ON ids.name = u.use_name WHERE coalesce(file, '') <> ''"""

DELETE_ORPHAN_MEDIA_SQL = """WITH live AS (SELECT node_id FROM catalog_nodes WHERE status),
owned AS (SELECT DISTINCT m.media_id FROM (SELECT media_id, unnest(media_of) AS node_id FROM catalog_media) m
          JOIN live USING (node_id)),
doomed AS (SELECT * FROM catalog_media WHERE media_id NOT IN (SELECT media_id FROM owned)),
kept_files AS (SELECT file_id FROM catalog_media
               WHERE media_id NOT IN (SELECT media_id FROM doomed) AND file_id IS NOT NULL)
SELECT 'media' AS kind, media_id AS entity_id FROM doomed
UNION ALL SELECT DISTINCT 'file', file_id FROM doomed
WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM kept_files)"""

APPEND_CREATED_TERMS_SQL = f"""WITH RECURSIVE r AS (SELECT DISTINCT * FROM term_rows),
c AS (SELECT sheet, row_no, lower({sq.strip('vocab')}) AS vocab, {sq.clean('term_name')} AS name, parent, weight,
             description, published FROM r WHERE coalesce({sq.strip('term_id')}, '') = ''),
k AS (SELECT *, {sq.norm('name')} AS nm FROM c
      WHERE coalesce(name, '') <> '' AND vocab IN (SELECT vocab FROM vocab_terms)),
ex AS (SELECT DISTINCT vocab, {sq.norm('name')} AS nm FROM vocab_terms),
fresh AS (SELECT * FROM k WHERE (vocab, nm) NOT IN (SELECT (vocab, nm) FROM ex)),
firsts AS (SELECT vocab, nm, min((sheet, row_no)) AS o, arg_min(name, (sheet, row_no)) AS name,
                  arg_min(parent, (sheet, row_no)) AS parent, arg_min(weight, (sheet, row_no)) AS weight,
                  arg_min(description, (sheet, row_no)) AS description, arg_min(published, (sheet, row_no)) AS published
           FROM fresh GROUP BY vocab, nm),
known AS (SELECT vocab, nm FROM firsts UNION SELECT vocab, nm FROM ex),
p AS (SELECT *, {sq.strip('parent')} AS pc FROM firsts),
t AS (SELECT p.vocab, p.nm, p.o, p.name,
             coalesce((SELECT min_by(v.name, v.term_id) FROM vocab_terms v
                       WHERE {sq.digits('p.pc')} AND v.vocab = p.vocab AND v.term_id = TRY_CAST(p.pc AS BIGINT)),
                      CASE WHEN p.pc <> '' AND EXISTS (SELECT 1 FROM known kn WHERE kn.vocab = p.vocab
                                                       AND kn.nm = {sq.norm('p.pc')}) THEN p.pc END) AS parent_name,
             CASE WHEN {sq.digits(sq.strip('p.weight'))} THEN TRY_CAST({sq.strip('p.weight')} AS BIGINT) END AS weight,
             nullif({sq.strip('p.description')}, '') AS description,
             NOT coalesce(lower({sq.strip('p.published')}) IN ('0', 'false'), false) AS status
      FROM p),
e AS (SELECT t.vocab || chr(0) || t.nm AS child, pt.vocab || chr(0) || pt.nm AS parent
      FROM t JOIN t pt ON pt.vocab = t.vocab AND pt.nm = {sq.norm('t.parent_name')}),
cl(child, anc) USING KEY (child, anc) AS (
  SELECT child, parent FROM e
  UNION SELECT cl.child, e.parent FROM cl JOIN e ON e.child = cl.anc
    LEFT JOIN recurring.cl AS seen ON seen.child = cl.child AND seen.anc = e.parent WHERE seen.child IS NULL),
lv AS (SELECT child, count(*) AS lvl FROM cl WHERE child <> anc GROUP BY child),
n AS (SELECT t.*, (SELECT coalesce(max(term_id), 0) FROM vocab_terms)
                  + row_number() OVER (ORDER BY coalesce(lv.lvl, 0), t.o) AS term_id
      FROM t LEFT JOIN lv ON lv.child = t.vocab || chr(0) || t.nm),
old AS (SELECT vocab, {sq.norm('name')} AS nm, min(term_id) AS tid FROM vocab_terms GROUP BY vocab, {sq.norm('name')})
SELECT n.term_id, n.vocab, n.name, CAST(NULL AS VARCHAR) AS uri,
       coalesce(np.term_id, old.tid) AS parent_id, n.weight, n.description, n.status
FROM n LEFT JOIN n np ON n.parent_name IS NOT NULL AND np.vocab = n.vocab AND np.nm = {sq.norm('n.parent_name')}
LEFT JOIN old ON n.parent_name IS NOT NULL AND old.vocab = n.vocab AND old.nm = {sq.norm('n.parent_name')}"""
