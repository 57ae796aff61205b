"""Jobs over the catalogue tables: encoding, exports, media reports,
hierarchies, references and stored files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import basename
from quire.operators import export as ex
from quire.operators import fields as fd
from quire.operators import files as fl
from quire.operators import graph
from quire.operators import media as md
from quire.operators.hooks import after_change, map_entities
from quire.operators.terms import encode_references as encode_refs
from quire.operators.terms import match_normalized
from quire.sources.entity_json import entity_payload
from quire.plans import sql_text as sq
from quire.session import work_path
from quire.tables import read_table


def _nodes(spark, root):
    return read_table(spark, root, "catalog_nodes")


def _terms(spark, root):
    return read_table(spark, root, "vocab_terms")


def _cardinality(spark: SparkSession, root: str, field: str, bundle: str = "repository_item") -> int:
    row = (read_table(spark, root, "field_specs")
           .filter((F.col("bundle") == bundle) & (F.col("field_name") == field)).select("cardinality").first())
    return -1 if row is None or row[0] is None else int(row[0])


def dedupe_values(spark: SparkSession, root: str) -> DataFrame:
    """Record fields with later repeats removed, first occurrences kept in order."""
    return _nodes(spark, root).select("node_id", F.array_distinct("field_subject").alias("field_subject"),
                                      F.array_distinct("field_linked_agent").alias("field_linked_agent"))


def cap_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Subjects and coordinates cut to their field cardinality; flags rows
    that lost a value."""
    n_subj = _cardinality(spark, root, "field_subject")
    n_coord = _cardinality(spark, root, "field_coordinates")
    nodes = _nodes(spark, root)
    coords = F.transform("field_coordinates", lambda x: F.concat_ws(",", x["lat"], x["lng"]))
    subj = fd.cap(F.col("field_subject"), n_subj)
    cut = fd.cap(coords, n_coord)
    lost = (F.coalesce(F.size(F.col("field_subject")) > F.size(subj), F.lit(False))
            | F.coalesce(F.size(coords) > F.size(cut), F.lit(False)))
    return nodes.select("node_id", subj.alias("field_subject"), cut.alias("coordinates"), lost.alias("was_capped"))


def encode_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed record fields printed back as sheet text, the inverse of decoding."""
    return _nodes(spark, root).select("node_id", fd.encode_geolocations("field_coordinates").alias("coordinates"),
                                      fd.encode_links("field_related_link").alias("links"),
                                      fd.encode_values("field_identifier").alias("identifiers"))


def encode_references(spark: SparkSession, root: str) -> DataFrame:
    """Subject references printed as vocab:name and agent relations with their relation prefix."""
    nodes = _nodes(spark, root)
    subjects = encode_refs(nodes.select("node_id", "field_subject"), "field_subject", _terms(spark, root))
    return (nodes.select("node_id", fd.encode_typed_relations("field_linked_agent").alias("agents"))
            .join(subjects, "node_id", "left")
            .select("node_id", F.coalesce("text", F.lit("")).alias("subjects"), "agents"))


# Linked agents written as paragraphs: these sub-fields, '%%' between them.
AGENT_PARAGRAPH_ORDER = ("rel_type", "target_id", "target_type")


def encode_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Linked agents encoded as paragraph sub-records in field order; empty
    slots are kept so the sub-fields never shift."""
    return _nodes(spark, root).select(
        "node_id", fd.encode_paragraphs("field_linked_agent", AGENT_PARAGRAPH_ORDER, "|", "%%").alias("paragraphs"))


def filter_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Records of one content type; the others are left out."""
    return _nodes(spark, root).select("node_id", F.coalesce(F.col("bundle") == "repository_item",
                                                            F.lit(False)).alias("kept"))


def write_entity_json(spark: SparkSession, root: str) -> DataFrame:
    """Each record as a JSON payload in list-of-values form, fields without values omitted."""
    nodes = _nodes(spark, root)
    return nodes.select("node_id", entity_payload(nodes).alias("payload"))


def _session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def _export_sheet(spark: SparkSession, root: str) -> DataFrame:
    return ex.export_nodes(_nodes(spark, root), _terms(spark, root), "repository_item", _session_tz(spark))


def export_nodes_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records flattened into an export sheet: base columns and text-encoded
    fields. The sheet is written to ``out_dir`` as CSV (by default a new folder
    under the shared checkpoint folder)."""
    sheet = _export_sheet(spark, root)
    ex.write_sheet(sheet, out_dir or work_path(spark, "exported-nodes"), order_by=["node_id"])
    return sheet


# The saved view exported by default: members of collection 101 that are published.
def default_view_predicate():
    return F.coalesce(F.array_contains("member_of", F.lit(101).cast("long")), F.lit(False)) & F.col("status")


def export_view_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records chosen by a predicate, de-duplicated, exported with node_id,
    title and the requested fields. The sheet is written to ``out_dir`` as CSV
    (by default a new folder under the shared checkpoint folder)."""
    sheet = ex.export_view(_nodes(spark, root), default_view_predicate(), ["field_identifier"])
    ex.write_sheet(sheet, out_dir or work_path(spark, "exported-view"), order_by=["node_id"])
    return sheet


def write_sheet_with_meta_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """An export sheet with field label and cardinality rows before the
    records, written to ``out_dir`` as CSV (by default a new folder under the
    shared checkpoint folder). Returns the labels and cardinalities."""
    meta = ex.meta_rows(read_table(spark, root, "field_specs"), "repository_item")
    ex.write_sheet(_export_sheet(spark, root), out_dir or work_path(spark, "exported-sheet"), meta, ["node_id"])
    return meta


def media_report(spark: SparkSession, root: str) -> DataFrame:
    """Per record: ID, title, bundle, model name and the sorted names of its media uses."""
    return md.media_report(_nodes(spark, root), read_table(spark, root, "catalog_media"), _terms(spark, root))


# Uses exported as file columns, with their column names.
PIVOT_USES = ("Original File", "Thumbnail Image", "Extracted Text")
PIVOT_COLUMNS = ("original_file", "thumbnail_image", "extracted_text")


def pivot_media_by_use(spark: SparkSession, root: str) -> DataFrame:
    """One column per configured media use holding the record's file path of that use."""
    return md.pivot_media_by_use(_nodes(spark, root), read_table(spark, root, "catalog_media"),
                                 read_table(spark, root, "catalog_files"), _terms(spark, root),
                                 PIVOT_USES, PIVOT_COLUMNS)


def media_of_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Each record's media, optionally only those of given uses."""
    terms = _terms(spark, root)
    return md.media_of_nodes(read_table(spark, root, "catalog_media"),
                             F.array(md.use_term_id(terms, md.ORIGINAL_FILE)))


def collection_media_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: members, members with an original file, and the total bytes of their files."""
    return md.collection_media_summary(_nodes(spark, root), read_table(spark, root, "catalog_media"),
                                       read_table(spark, root, "catalog_files"), _terms(spark, root))


def orphan_media(spark: SparkSession, root: str) -> DataFrame:
    """Media that no published record owns."""
    return md.orphan_media(read_table(spark, root, "catalog_media"), _nodes(spark, root))


def export_files_by_use(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy each record's original files into
    ``out_dir/<node_id>/<file_id>/<name>`` (by default a new folder under the shared checkpoint folder) and list
    them with their output name and size. The bytes are written by the
    tasks when the result is computed."""
    terms = _terms(spark, root)
    listing = md.files_by_use(_nodes(spark, root), read_table(spark, root, "catalog_media"),
                              read_table(spark, root, "catalog_files"), md.use_term_id(terms, md.ORIGINAL_FILE))
    target = out_dir if out_dir is not None else work_path(spark, "exported-files")
    written = md.write_file_bytes(listing, target)
    return written.select("node_id", "file_id", "out_name", "n_bytes")


def dangling_references_report(spark: SparkSession, root: str) -> DataFrame:
    """References that point at nothing: member_of and media_of IDs that are
    not nodes, subject IDs that are not terms, file IDs with no file."""
    nodes = _nodes(spark, root)
    media = read_table(spark, root, "catalog_media")
    node_ids = nodes.select(F.col("node_id").alias("target_id"))
    term_ids = _terms(spark, root).select(F.col("term_id").alias("target_id"))
    file_ids = read_table(spark, root, "catalog_files").select(F.col("file_id").alias("target_id"))

    def edges(df, kind, src, arr):
        return df.select(F.lit(kind).alias("kind"), F.col(src).alias("source_id"),
                         F.explode(arr).alias("target_id")).filter(F.col("target_id").isNotNull())
    parts = [
        edges(nodes, "member_of", "node_id", "member_of").join(node_ids, "target_id", "left_anti"),
        edges(nodes, "subject", "node_id", "field_subject").join(term_ids, "target_id", "left_anti"),
        edges(media, "media_of", "media_id", "media_of").join(node_ids, "target_id", "left_anti"),
        media.filter(F.col("file_id").isNotNull()).select(F.lit("file").alias("kind"),
                                                          F.col("media_id").alias("source_id"),
                                                          F.col("file_id").alias("target_id"))
        .join(file_ids, "target_id", "left_anti"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "source_id", "target_id").distinct()


def term_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many records use each term in their subject and agent fields."""
    nodes = _nodes(spark, root)
    used = (nodes.select("node_id", F.explode("field_subject").alias("term_id"))
            .unionByName(nodes.select("node_id", F.explode("field_linked_agent").alias("a"))
                         .select("node_id", F.col("a.target_id").try_cast("long").alias("term_id")))
            .filter(F.col("term_id").isNotNull()))
    known = used.join(_terms(spark, root).select("term_id"), "term_id", "left_semi")
    return known.groupBy("term_id").agg(F.count_distinct("node_id").alias("n_nodes"))


def collection_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every record through repeated member-of links, with the shortest depth."""
    edges = graph.edges_from_arrays(_nodes(spark, root), "node_id", "member_of")
    return graph.closure(spark, edges).select(F.col("child").alias("node_id"),
                                              F.col("ancestor").alias("ancestor_id"), "depth")


def term_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every term through parent links, with the shortest depth."""
    edges = _terms(spark, root).select(F.col("term_id").alias("child"), F.col("parent_id").alias("parent")) \
        .filter(F.col("parent").isNotNull())
    return graph.closure(spark, edges).select(F.col("child").alias("term_id"),
                                              F.col("ancestor").alias("ancestor_id"), "depth")


def detect_parent_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Records and terms that lie on a loop of parent links."""
    node_edges = graph.edges_from_arrays(_nodes(spark, root), "node_id", "member_of")
    term_edges = _terms(spark, root).select(F.col("term_id").alias("child"), F.col("parent_id").alias("parent")) \
        .filter(F.col("parent").isNotNull())
    return (graph.on_cycle(spark, node_edges).select(F.lit("node").alias("kind"), F.col("id").alias("entity_id"))
            .unionByName(graph.on_cycle(spark, term_edges).select(F.lit("term").alias("kind"),
                                                                  F.col("id").alias("entity_id"))))


def match_normalized_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of terms of one vocabulary whose names match ignoring case, punctuation and spacing."""
    return match_normalized(_terms(spark, root))


def _files(spark, root):
    return read_table(spark, root, "catalog_files")


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files listed as path, base name, stem and extension."""
    return fl.scan_names(_files(spark, root).select("file_id", "path")).select("file_id", "name", "stem",
                                                                              "extension")


# Exclusion patterns for file listings.
IGNORE_PATTERNS = ("*.xml", "readme.*", "manifest.part.txt")


def ignore_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files minus those matching the ignore patterns (exact name, stem.* or *.ext, any case)."""
    files = _files(spark, root).select("file_id", basename("path").alias("name"))
    return files.filter(~fl.ignored("name", IGNORE_PATTERNS))


def unique_file_names(spark: SparkSession, root: str) -> DataFrame:
    """A distinct output name for every stored file, clashes renamed with a raised numeric suffix."""
    return fl.unique_file_names(_files(spark, root).select("file_id", "path"))


def assign_mime_types(spark: SparkSession, root: str) -> DataFrame:
    """MIME type of every stored file by its extension; unknown extensions give NULL."""
    return _files(spark, root).select("file_id", fl.mime_type("path").alias("mime_type"))


def _title_words(entity_id: int, payload: str) -> tuple[str, int]:
    """Sample script: number of words in the title; fails on an empty one."""
    title = json.loads(payload).get("title") or ""
    words = title.split()
    if not words:
        raise ValueError(f"node {entity_id} has an empty title")
    return str(len(words)), 0


def run_entity_scripts(spark: SparkSession, root: str) -> DataFrame:
    """A sample script run on every node, keeping output and exit code."""
    nodes = _nodes(spark, root).select("node_id", "title")
    return map_entities(nodes, "node_id", {"title_words": _title_words})


def _log_change(entity_id: int, status: str, entity: str) -> str:
    """Sample hook: a one-line log entry per changed entity."""
    return f"{status}:{entity_id}:{len(json.loads(entity))}"


def after_change_hooks(spark: SparkSession, root: str) -> DataFrame:
    """A sample hook given the status and JSON of each node as exported."""
    nodes = _nodes(spark, root)
    changes = nodes.select("node_id", F.when(F.col("status"), "published").otherwise("unpublished")
                           .alias("status"), "title", "bundle", "langcode")
    return after_change(changes, "node_id", "status", _log_change)


# ---- DuckDB statements of what the jobs above return ----------------------

DEDUPE_VALUES_SQL = """SELECT node_id,
  list_filter(field_subject, lambda x, i: list_position(field_subject, x) = i) AS field_subject,
  list_filter(field_linked_agent, lambda x, i: list_position(field_linked_agent, x) = i) AS field_linked_agent
FROM catalog_nodes"""

CAP_CARDINALITY_SQL = """SELECT node_id, field_subject[1:3] AS field_subject,
  list_transform(field_coordinates, lambda c: c.lat || ',' || c.lng)[1:2] AS coordinates,
  coalesce(len(field_subject) > 3, false) OR coalesce(len(field_coordinates) > 2, false) AS was_capped
FROM catalog_nodes"""

ENCODE_FIELDS_SQL = """SELECT node_id,
  coalesce(array_to_string(list_transform(field_coordinates, lambda c: c.lat || ',' || c.lng), '|'), '') AS coordinates,
  coalesce(array_to_string(list_transform(field_related_link, lambda l: CASE WHEN coalesce(l.title, '') <> ''
    THEN l.uri || '%%' || l.title ELSE l.uri END), '|'), '') AS links,
  coalesce(array_to_string(field_identifier, '|'), '') AS identifiers
FROM catalog_nodes"""

ENCODE_REFERENCES_SQL = """WITH s AS (SELECT n.node_id, string_agg(t.vocab || ':' || t.name, '|' ORDER BY u.pos) AS subjects
  FROM (SELECT node_id, unnest(field_subject) AS tid, generate_subscripts(field_subject, 1) AS pos
        FROM catalog_nodes) u JOIN vocab_terms t ON t.term_id = u.tid JOIN catalog_nodes n USING (node_id)
  GROUP BY n.node_id)
SELECT n.node_id, coalesce(s.subjects, '') AS subjects,
  coalesce(array_to_string(list_transform(field_linked_agent, lambda a: a.rel_type || ':' || a.target_id), '|'), '')
    AS agents
FROM catalog_nodes n LEFT JOIN s USING (node_id)"""

FILTER_BUNDLE_SQL = "SELECT node_id, coalesce(bundle = 'repository_item', false) AS kept FROM catalog_nodes"

EXPORT_NODES_CSV_SQL = """WITH s AS (SELECT u.node_id, string_agg(t.vocab || ':' || t.name, '|' ORDER BY u.pos) AS subjects
  FROM (SELECT node_id, unnest(field_subject) AS tid, generate_subscripts(field_subject, 1) AS pos
        FROM catalog_nodes) u JOIN vocab_terms t ON t.term_id = u.tid GROUP BY u.node_id)
SELECT node_id, title, url_alias, langcode, uuid, uid,
  strftime(created AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created,
  strftime(changed AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS changed,
  coalesce(array_to_string(list_transform(member_of, lambda x: CAST(x AS VARCHAR)), '|'), '') AS field_member_of,
  coalesce(s.subjects, '') AS field_subject,
  coalesce(array_to_string(field_edtf_date, '|'), '') AS field_edtf_date,
  coalesce(array_to_string(list_transform(field_coordinates, lambda c: c.lat || ',' || c.lng), '|'), '')
    AS field_coordinates
FROM catalog_nodes LEFT JOIN s USING (node_id) WHERE bundle = 'repository_item'"""

EXPORT_VIEW_CSV_SQL = """SELECT DISTINCT node_id, title, coalesce(array_to_string(field_identifier, '|'), '') AS field_identifier
FROM catalog_nodes WHERE list_contains(member_of, 101) AND status"""

WRITE_SHEET_WITH_META_ROWS_SQL = """SELECT 'label' AS kind, field_name, label AS value FROM
  (SELECT DISTINCT bundle, field_name, label FROM field_specs) WHERE bundle = 'repository_item'
UNION ALL SELECT 'cardinality', field_name, CASE WHEN cardinality = -1 THEN 'unlimited'
  ELSE CAST(cardinality AS VARCHAR) END FROM (SELECT DISTINCT bundle, field_name, cardinality FROM field_specs)
  WHERE bundle = 'repository_item'"""

MEDIA_REPORT_SQL = """WITH u AS (SELECT m.node_id, t.name FROM (SELECT unnest(media_of) AS node_id, media_use FROM catalog_media) m,
    unnest(m.media_use) AS x(tid) JOIN vocab_terms t ON t.term_id = x.tid),
agg AS (SELECT node_id, list_sort(list_distinct(list(name))) AS uses FROM u GROUP BY node_id)
SELECT n.node_id, n.title, n.bundle, t.name AS model, coalesce(agg.uses, []::VARCHAR[]) AS uses
FROM catalog_nodes n LEFT JOIN vocab_terms t ON t.term_id = n.field_model[1] LEFT JOIN agg USING (node_id)"""

_USE = "(SELECT min(term_id) FROM vocab_terms WHERE vocab = 'media_use' AND name = '{}')"
PIVOT_MEDIA_BY_USE_SQL = f"""WITH mu AS (SELECT m.media_id, f.path, unnest(m.media_of) AS node_id, m.media_use
  FROM catalog_media m JOIN catalog_files f ON f.file_id = m.file_id),
pick AS (SELECT node_id,
  arg_min(path, media_id) FILTER (WHERE list_contains(media_use, {_USE.format('Original File')})) AS o,
  arg_min(path, media_id) FILTER (WHERE list_contains(media_use, {_USE.format('Thumbnail Image')})) AS t,
  arg_min(path, media_id) FILTER (WHERE list_contains(media_use, {_USE.format('Extracted Text')})) AS e
  FROM mu GROUP BY node_id)
SELECT n.node_id, coalesce(o, '') AS original_file, coalesce(t, '') AS thumbnail_image,
  coalesce(e, '') AS extracted_text FROM catalog_nodes n LEFT JOIN pick USING (node_id)"""

MEDIA_OF_NODES_SQL = f"""SELECT DISTINCT node_id, media_id FROM (SELECT unnest(media_of) AS node_id, media_id, media_use
  FROM catalog_media) WHERE node_id IS NOT NULL AND list_contains(media_use, {_USE.format('Original File')})"""

COLLECTION_MEDIA_SUMMARY_SQL = f"""WITH c AS (SELECT node_id AS collection_id FROM catalog_nodes
    WHERE list_contains(field_model, (SELECT min(term_id) FROM vocab_terms WHERE vocab = 'models' AND name = 'Collection'))),
mem AS (SELECT DISTINCT node_id AS member_id, unnest(member_of) AS collection_id FROM catalog_nodes),
m AS (SELECT mem.* FROM mem JOIN c USING (collection_id)),
orig AS (SELECT DISTINCT unnest(media_of) AS member_id FROM catalog_media
         WHERE list_contains(media_use, {_USE.format('Original File')})),
mf AS (SELECT DISTINCT m.collection_id, f.file_id, coalesce(f.size, 0) AS size
       FROM m JOIN (SELECT unnest(media_of) AS member_id, file_id FROM catalog_media) x USING (member_id)
       JOIN catalog_files f USING (file_id))
SELECT c.collection_id,
  (SELECT count(DISTINCT member_id) FROM m WHERE m.collection_id = c.collection_id) AS n_members,
  (SELECT count(DISTINCT member_id) FROM m WHERE m.collection_id = c.collection_id
     AND member_id IN (SELECT member_id FROM orig)) AS n_with_original,
  CAST(coalesce((SELECT sum(size) FROM mf WHERE mf.collection_id = c.collection_id), 0) AS BIGINT) AS total_bytes
FROM c"""

ORPHAN_MEDIA_SQL = """SELECT media_id FROM catalog_media m WHERE NOT EXISTS (
  SELECT 1 FROM catalog_nodes n WHERE n.status AND list_contains(m.media_of, n.node_id))"""

EXPORT_FILES_BY_USE_SQL = f"""SELECT DISTINCT x.node_id, f.file_id, regexp_extract(f.path, '[^/]*$') AS out_name,
  CAST(octet_length(f.content) AS BIGINT) AS n_bytes
FROM (SELECT unnest(media_of) AS node_id, file_id, media_use FROM catalog_media) x
JOIN catalog_files f USING (file_id) JOIN catalog_nodes n ON n.node_id = x.node_id
WHERE list_contains(x.media_use, {_USE.format('Original File')})"""

DANGLING_REFERENCES_REPORT_SQL = """SELECT DISTINCT * FROM (
  SELECT 'member_of' AS kind, node_id AS source_id, t AS target_id FROM catalog_nodes, unnest(member_of) AS u(t)
    WHERE t IS NOT NULL AND t NOT IN (SELECT node_id FROM catalog_nodes)
  UNION ALL SELECT 'subject', node_id, t FROM catalog_nodes, unnest(field_subject) AS u(t)
    WHERE t IS NOT NULL AND t NOT IN (SELECT term_id FROM vocab_terms)
  UNION ALL SELECT 'media_of', media_id, t FROM catalog_media, unnest(media_of) AS u(t)
    WHERE t IS NOT NULL AND t NOT IN (SELECT node_id FROM catalog_nodes)
  UNION ALL SELECT 'file', media_id, file_id FROM catalog_media
    WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM catalog_files))"""

TERM_USAGE_COUNTS_SQL = """WITH u AS (SELECT node_id, unnest(field_subject) AS term_id FROM catalog_nodes
  UNION ALL SELECT node_id, TRY_CAST(unnest(field_linked_agent).target_id AS BIGINT) FROM catalog_nodes)
SELECT term_id, count(DISTINCT node_id) AS n_nodes FROM u WHERE term_id IN (SELECT term_id FROM vocab_terms)
GROUP BY term_id"""

MATCH_NORMALIZED_NAMES_SQL = f"""WITH t AS (SELECT vocab, term_id, {sq.norm('name')} AS k FROM vocab_terms)
SELECT a.vocab, a.term_id AS left_id, b.term_id AS right_id FROM t a JOIN t b
  ON a.vocab = b.vocab AND a.k = b.k AND a.term_id < b.term_id"""

SCAN_FILES_SQL = """SELECT file_id, regexp_extract(path, '[^/]*$') AS name,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\\.[^.]*$', 1)
    ELSE regexp_extract(path, '[^/]*$') END AS stem,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '\\.([^.]*)$', 1)
    ELSE '' END AS extension
FROM catalog_files"""

IGNORE_FILES_SQL = """WITH f AS (SELECT file_id, regexp_extract(path, '[^/]*$') AS name FROM catalog_files)
SELECT file_id, name FROM f WHERE NOT (lower(name) = 'manifest.part.txt'
  OR (contains(name, '.') AND lower(regexp_extract(name, '^(.*)\\.[^.]*$', 1)) = 'readme')
  OR (contains(name, '.') AND lower(regexp_extract(name, '\\.([^.]*)$', 1)) = 'xml'))"""

ASSIGN_MIME_TYPES_SQL = """WITH f AS (SELECT file_id, lower(CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.')
  THEN regexp_extract(regexp_extract(path, '[^/]*$'), '\\.([^.]*)$', 1) ELSE '' END) AS ext FROM catalog_files)
SELECT file_id, CASE ext WHEN 'jpg' THEN 'image/jpeg' WHEN 'tif' THEN 'image/tiff' WHEN 'tiff' THEN 'image/tiff'
  WHEN 'png' THEN 'image/png' WHEN 'jp2' THEN 'image/jp2' WHEN 'pdf' THEN 'application/pdf'
  WHEN 'mp3' THEN 'audio/mpeg' WHEN 'wav' THEN 'audio/x-wav' WHEN 'mp4' THEN 'video/mp4'
  WHEN 'mov' THEN 'video/quicktime' WHEN 'txt' THEN 'text/plain' WHEN 'xml' THEN 'application/xml'
  WHEN 'zip' THEN 'application/zip' WHEN 'vtt' THEN 'text/vtt' END AS mime_type FROM f"""

COLLECTION_CLOSURE_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT node_id AS child, unnest(member_of) AS parent FROM catalog_nodes),
r(node_id, ancestor_id, depth) USING KEY (node_id, ancestor_id) AS (
  SELECT child, parent, 1 FROM e WHERE parent IS NOT NULL
  UNION SELECT r.node_id, e.parent, r.depth + 1 FROM r JOIN e ON e.child = r.ancestor_id
    LEFT JOIN recurring.r AS seen ON seen.node_id = r.node_id AND seen.ancestor_id = e.parent
    WHERE e.parent IS NOT NULL AND seen.node_id IS NULL)
SELECT node_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM r"""

TERM_ANCESTORS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT term_id AS child, parent_id AS parent FROM vocab_terms
                          WHERE parent_id IS NOT NULL),
r(term_id, ancestor_id, depth) USING KEY (term_id, ancestor_id) AS (
  SELECT child, parent, 1 FROM e
  UNION SELECT r.term_id, e.parent, r.depth + 1 FROM r JOIN e ON e.child = r.ancestor_id
    LEFT JOIN recurring.r AS seen ON seen.term_id = r.term_id AND seen.ancestor_id = e.parent
    WHERE seen.term_id IS NULL)
SELECT term_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM r"""


def _on_cycle_sql(edges: str) -> str:
    """IDs that reach themselves over ``edges(child, parent)``."""
    return f"""SELECT DISTINCT a FROM (WITH RECURSIVE e AS ({edges}),
r(c, a) USING KEY (c, a) AS (
  SELECT child, parent FROM e
  UNION SELECT r.c, e.parent FROM r JOIN e ON e.child = r.a
    LEFT JOIN recurring.r AS seen ON seen.c = r.c AND seen.a = e.parent WHERE seen.c IS NULL)
SELECT a FROM r WHERE c = a)"""


DETECT_PARENT_CYCLES_SQL = (
    "SELECT 'node' AS kind, a AS entity_id FROM (" + _on_cycle_sql(
        "SELECT DISTINCT child, parent FROM (SELECT node_id AS child, unnest(member_of) AS parent FROM catalog_nodes) "
        "WHERE parent IS NOT NULL") + ") "
    "UNION ALL SELECT 'term', a FROM (" + _on_cycle_sql(
        "SELECT DISTINCT term_id AS child, parent_id AS parent FROM vocab_terms WHERE parent_id IS NOT NULL") + ")")

UNIQUE_FILE_NAMES_SQL = r"""WITH n AS (SELECT file_id, regexp_extract(path, '[^/]*$') AS name FROM catalog_files),
s AS (SELECT *, CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
             CASE WHEN contains(name, '.') THEN '.' || regexp_extract(name, '\.([^.]*)$', 1) ELSE '' END AS ext FROM n),
b AS (SELECT *, CASE WHEN regexp_matches(stem, '_[0-9]{1,17}$') THEN regexp_extract(stem, '^(.*)_[0-9]+$', 1) ELSE stem END AS base,
             CASE WHEN regexp_matches(stem, '_[0-9]{1,17}$') THEN TRY_CAST(regexp_extract(stem, '_([0-9]+)$', 1) AS BIGINT)
                  ELSE 0 END AS suffix FROM s),
f AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_id) AS rk FROM b),
hi AS (SELECT base, max(suffix) AS hi FROM b GROUP BY base),
c AS (SELECT file_id, base, ext, row_number() OVER (PARTITION BY base, ext ORDER BY file_id) AS k FROM f WHERE rk > 1)
SELECT file_id, name AS new_name FROM f WHERE rk = 1
UNION ALL SELECT c.file_id, c.base || '_' || CAST(hi.hi + c.k AS VARCHAR) || c.ext FROM c JOIN hi USING (base)"""
