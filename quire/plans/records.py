"""Jobs that change a versioned catalogue, each reading the version before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import changes as ch
from quire.operators import export as ex
from quire.operators import ledger as lg
from quire.operators import terms as tm
from quire.operators.fields import FieldLimits
from quire.operators.ids import assign_ids_after
from quire.operators.loading import full_records, load_sheets
from quire.operators.media import ORIGINAL_FILE, catalogue_media, pivot_media_by_use, use_term_id
from quire.operators.pages import numbered_pages, pages_of
from quire.plans import sql_text as sq
from quire.session import work_path, written
from quire.tables import read_table, table_path
from quire.versions import Change, Versions

TABLES = {"nodes": "catalog_nodes", "media": "catalog_media", "files": "catalog_files", "terms": "vocab_terms",
          "ledger": "id_ledger", "redirects": "url_redirects"}


def open_catalogue(spark: SparkSession, root: str) -> Versions:
    """A versioned catalogue whose version 0 is the given tables."""
    return Versions.start(spark, work_path(spark, "catalogue"), {t: table_path(root, f) for t, f in TABLES.items()})


def agent_texts(agents: str | Column = "field_linked_agent") -> Column:
    return F.coalesce(F.transform(agents, lambda a: F.concat_ws(":", a["rel_type"], a["target_id"])),
                      F.array().cast("array<string>"))


def load_full_records(spark: SparkSession, root: str) -> DataFrame:
    """Records created with every field their sheet row gives, and their media with name and tracks."""
    store, limits = open_catalogue(spark, root), FieldLimits.of(read_table(spark, root, "field_specs"))
    plan = load_sheets(store, read_table(spark, root, "sheet_rows"), "load", limits)
    written(plan.issues, "issues")
    pairs = F.transform("field_coordinates", lambda c: F.concat_ws(",", c["lat"], c["lng"]))
    return full_records(plan).select(
        "sheet", "id", "langcode", "created", "member_of", "field_subject", agent_texts().alias("agents"),
        "field_edtf_date", "field_related_link", pairs.alias("coordinates"), "field_identifier", "media_name", "tracks")


def create_pages_from_folders(spark: SparkSession, root: str) -> DataFrame:
    """A page record and its media for every numbered file in the folder of a created record."""
    store, limits = open_catalogue(spark, root), FieldLimits.of(read_table(spark, root, "field_specs"))
    plan = load_sheets(store, read_table(spark, root, "sheet_rows"), "load", limits)
    files, unnumbered = numbered_pages(read_table(spark, root, "page_files"))
    written(unnumbered, "files_without_number")
    terms, nodes = store.read("terms"), store.read("nodes")
    pages = pages_of(plan.output, files)
    pages = written(assign_ids_after(pages.withColumn("_order", F.col("parent_node_id")), nodes, "node_id",
                                     ("path", "_order"), "node_id").drop("_order"), "pages")
    model = terms.where("vocab = 'models' AND name = 'Page'").agg(F.min("term_id")).scalar()
    records = ch.plain_records(pages, nodes, "pages", title=F.col("page_title"), weight=F.col("weight"),
                               member_of=F.array("parent_node_id"), field_model=F.array(model))
    media = catalogue_media(pages.select("node_id", F.col("name").alias("file"), "media_bundle", F.array(
        use_term_id(terms, ORIGINAL_FILE)).alias("uses")), store.read("media"), ("node_id",))
    entries = pages.select(F.current_timestamp().alias("ts"), F.concat_ws(":", F.lit("pages"), "sheet").alias("job"),
                           F.col("id").alias("parent_key"), "parent_node_id", F.col("path").alias("key"), "node_id",
                           F.lit(None).cast("string").alias("host"))
    store.commit({"ledger": Change(entries), "nodes": Change(records), "media": Change(media)})
    return pages.select("sheet", "id", "path", "weight", "page_title", "media_bundle")


def merge_terms_in(store: Versions) -> DataFrame:
    """Merge duplicate terms and point records at those kept; returns the changed records."""
    nodes, terms = store.read("nodes"), store.read("terms")
    mapping = written(tm.duplicate_terms(terms), "merged_terms")
    changed = written(tm.replace_terms(nodes, mapping), "changed_nodes")
    store.commit({"nodes": Change(changed), "terms": Change(tm.merged_terms(terms, mapping), mapping.select("term_id"))})
    return changed


def merge_duplicate_terms(spark: SparkSession, root: str) -> DataFrame:
    """Records changed by merging terms that differ only in case, punctuation or spacing."""
    return merge_terms_in(open_catalogue(spark, root)).select(
        "node_id", F.coalesce("field_subject", F.array().cast("array<bigint>")).alias("field_subject"),
        agent_texts().alias("agents"))


def move_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms that vocabulary sheets name, with their parent and status afterwards."""
    store = open_catalogue(spark, root)
    updated, issues = tm.move_terms(read_table(spark, root, "term_rows"), store.read("terms"))
    updated = written(updated, "moved_terms")
    store.commit({"terms": Change(updated)})
    written(issues, "issues")
    return updated.select("term_id", "parent_id", "status")


def differences(store: Versions, old: int, new: int) -> DataFrame:
    """Records whose title, status, identifiers, subjects or agents differ between two versions."""
    def state(version: int, name: str) -> DataFrame:
        lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("field_identifier",)]
        return store.read("nodes", version).join(touched, "node_id", "left_semi").select("node_id", F.struct(
            "title", "status", F.coalesce("field_subject", F.array().cast("array<bigint>")).alias("field_subject"),
            agent_texts().alias("agents"), *lists).alias(name))

    touched = store.touched("nodes", old, new)
    both = state(old, "before").join(state(new, "after"), "node_id", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "created").when(F.col("after").isNull(), "deleted").otherwise("updated")
    return both.select(F.lit(new).alias("version"), "node_id", change.alias("change"), "after.title", "after.status",
                       "after.field_subject")


def catalogue_history(spark: SparkSession, root: str) -> DataFrame:
    """What an update, a merge of terms, a rollback and a restore did to every record."""
    store = open_catalogue(spark, root)
    limits = FieldLimits.of(read_table(spark, root, "field_specs"))
    nodes = store.read("nodes")
    result = ch.update_replace(read_table(spark, root, "update_rows"), nodes, store.read("terms"),
                               limits.values.get("field_subject", -1))
    store.commit({"nodes": Change(ch.replaced(nodes, result.output))})
    merge_terms_in(store)
    roll_back(store)
    store.restore(0)
    found = [differences(store, version - 1, version) for version in range(1, store.latest() + 1)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def roll_back(store: Versions, job: str | None = None) -> DataFrame:
    """Delete the records that ``job`` (by default the most frequent one) created, with the media and files
    that only they use; returns what was deleted."""
    ledger = store.read("ledger")
    manifest = lg.rollback_manifest(ledger, job or lg.most_frequent_job(ledger))
    ids = manifest.select("node_id").join(store.read("nodes").select("node_id"), "node_id", "left_semi")
    deleted = written(ch.delete_cascade(ids, store.read("media"), only_exclusive_media=True), "deleted")
    store.commit({table: Change(deleted=deleted.where(F.col("kind") == kind).select(F.col("entity_id").alias(key)))
                  for table, kind, key in (("nodes", "node", "node_id"), ("media", "media", "media_id"),
                                           ("files", "file", "file_id"))})
    return deleted


# Fields of the export below; any others with a definition may be chosen.
LISTED_FIELDS = ("field_model", "field_subject", "field_linked_agent", "field_related_link", "field_identifier")


def export_listed_records(spark: SparkSession, root: str, fields: Sequence[str] = LISTED_FIELDS,
                          term_mode: str = ex.TERM_NAMES) -> DataFrame:
    """Records that a sheet names, as a sheet of the chosen fields, with the paths of their files."""
    nodes, terms = read_table(spark, root, "catalog_nodes"), read_table(spark, root, "vocab_terms")
    chosen, missed = ex.listed_nodes(read_table(spark, root, "update_rows"), nodes)
    chosen = chosen.where("bundle = 'repository_item'")
    files = pivot_media_by_use(chosen, read_table(spark, root, "catalog_media"), read_table(spark, root, "catalog_files"),
                               terms, [ORIGINAL_FILE, "Transcript"], ["file", "transcript"])
    texts = ex.export_fields(chosen, fields, read_table(spark, root, "field_specs"), terms, term_mode)
    base = chosen.select("node_id", "title", "url_alias", "langcode", "uuid", "uid", ex.utc_text("created").alias("created"),
                         ex.utc_text("changed").alias("changed"))
    sheet = written(base.join(texts, "node_id").join(files, "node_id"), "listed_records")
    ex.write_sheet(sheet, work_path(spark, "listed_records_sheet"))
    written(missed, "cells_without_record")
    return sheet.select("node_id", "title", *fields, "file", "transcript")


EXPORT_LISTED_RECORDS_SQL = f"""WITH c AS (SELECT DISTINCT {sq.strip('node_id')} AS cell FROM update_rows),
ids AS (SELECT TRY_CAST(cell AS BIGINT) AS node_id FROM c WHERE {sq.digits('cell')}
        UNION SELECT min(n.node_id) FROM c JOIN catalog_nodes n ON n.url_alias = c.cell WHERE NOT {sq.digits('cell')} GROUP BY cell),
n AS (SELECT * FROM catalog_nodes WHERE bundle = 'repository_item' AND node_id IN (SELECT node_id FROM ids)),
t AS (SELECT term_id, vocab || ':' || name AS label FROM vocab_terms),
r AS (SELECT node_id, 'm' AS f, generate_subscripts(field_model, 1) AS pos, '' AS before, unnest(field_model) AS id FROM n
      UNION ALL SELECT node_id, 's', generate_subscripts(field_subject, 1), '', unnest(field_subject) FROM n
      UNION ALL SELECT node_id, 'a', pos, a.rel_type || ':', TRY_CAST(a.target_id AS BIGINT) FROM (
        SELECT node_id, generate_subscripts(field_linked_agent, 1) AS pos, unnest(field_linked_agent) AS a FROM n)),
l AS (SELECT node_id, f, string_agg(before || label, '|' ORDER BY pos) AS text FROM r JOIN t ON t.term_id = r.id GROUP BY node_id, f),
u AS (SELECT name, min(term_id) AS id FROM vocab_terms WHERE vocab = 'media_use' GROUP BY name),
p AS (SELECT o AS node_id, u.name, arg_min(path, media_id) AS path FROM (SELECT media_id, file_id, media_use, unnest(media_of) AS o
      FROM catalog_media) m JOIN catalog_files USING (file_id) JOIN u ON list_contains(m.media_use, u.id) GROUP BY o, u.name)
SELECT n.node_id, n.title, coalesce(m.text, '') AS field_model, coalesce(s.text, '') AS field_subject,
  coalesce(a.text, '') AS field_linked_agent,
  coalesce(array_to_string(list_transform(field_related_link, lambda x: CASE WHEN coalesce(x.title, '') = '' THEN x.uri
           ELSE x.uri || '%%' || x.title END), '|'), '') AS field_related_link,
  coalesce(array_to_string(field_identifier, '|'), '') AS field_identifier,
  coalesce(o.path, '') AS file, coalesce(tr.path, '') AS transcript
FROM n LEFT JOIN l m ON m.node_id = n.node_id AND m.f = 'm' LEFT JOIN l s ON s.node_id = n.node_id AND s.f = 's'
LEFT JOIN l a ON a.node_id = n.node_id AND a.f = 'a' LEFT JOIN p o ON o.node_id = n.node_id AND o.name = 'Original File'
LEFT JOIN p tr ON tr.node_id = n.node_id AND tr.name = 'Transcript'"""
