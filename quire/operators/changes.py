"""Changes to the catalogue: create, update, delete, rollback, redirects,
aliases, chained sheets and paged children.

A change never mutates its inputs: it returns new DataFrames (the created
or changed rows, ledger entries, issues, a rollback manifest) and
``write_snapshot`` writes them as a new Parquet snapshot. Several sheet
rows aimed at one target are first reduced to one patch per target (the
last non-blank cell wins), so a join never duplicates a record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.text import all_digits, clean_cell, split_parts, stem, strip, trimmed_parts
from quire.functions.values import created_valid, edtf_valid
from quire.operators.fields import FieldLimits, cap, decode_geolocations, decode_links, split_typed_relations
from quire.operators.files import classify_media
from quire.operators.ids import assign_ids_after
from quire.operators.media import ORIGINAL_FILE, media_from_file_columns
from quire.operators.prepare import distinct_cells, kept_rows
from quire.operators.quality import LANGCODES
from quire.operators.terms import AGENT_VOCABS, ALL_FORMS, SUBJECT_VOCABS, decode_references, resolve_values
from quire.session import written


def _order() -> Column:
    """Sort key of a sheet row: ``(sheet, row_no)``."""
    return F.struct("sheet", "row_no")

MAX_TITLE = 255


@dataclass
class ChangeResult:
    """Everything a change produces. Frames that are not produced are None;
    ``details`` are for callers that go on working, and are not written."""

    output: DataFrame
    ledger: DataFrame | None = None
    issues: DataFrame | None = None
    manifest: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)
    details: dict[str, DataFrame] = field(default_factory=dict)


def write_snapshot(result: ChangeResult, out_dir: str, mode: str = "errorifexists") -> None:
    """Write every frame of a change as ``<out_dir>/<name>`` Parquet (the
    manifest also as CSV with a header). Never point ``out_dir`` at a folder
    being read by the same job."""
    frames = {"output": result.output, "ledger": result.ledger, "issues": result.issues,
              "manifest": result.manifest, **result.extra}
    for name, df in frames.items():
        if df is not None:
            df.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{name}")
    if result.manifest is not None:
        result.manifest.write.mode(mode).option("header", True).csv(f"{out_dir.rstrip('/')}/manifest_csv")


def _title(c: str | Column, max_length: int = MAX_TITLE) -> Column:
    return F.substring(clean_cell(c), 1, max_length)


def resolve_model(rows: DataFrame, terms: DataFrame, column: str = "field_model",
                  vocab: str = "models") -> DataFrame:
    """Add ``model_tid``: the cleaned cell as a term ID of ``vocab`` (digits),
    ``vocab:Name`` or a name compared case-insensitively."""
    t = terms.filter(F.col("vocab") == vocab)
    by_name = t.groupBy(F.lower("name").alias("_k")).agg(F.min("term_id").alias("_by_name"))
    by_id = t.select(F.col("term_id").alias("_by_id"))
    cell = clean_cell(column)
    name = F.when(F.lower(cell).startswith(vocab + ":"), F.substring(cell, len(vocab) + 2, 1 << 30)).otherwise(cell)
    keyed = rows.withColumns({"_k": F.lower(name),
                              "_id": F.when(all_digits(cell), cell.try_cast("long"))})
    out = (keyed.join(by_name, "_k", "left")
           .join(by_id, F.col("_id") == F.col("_by_id"), "left"))
    return out.withColumn("model_tid", F.coalesce("_by_id", F.when(F.col("_id").isNull(), F.col("_by_name")))) \
        .drop("_k", "_id", "_by_name", "_by_id")


def published_status(c: str | Column) -> Column:
    """False when the cleaned cell is '0' or 'false' (any case), else true."""
    return ~F.coalesce(F.lower(clean_cell(c)).isin("0", "false"), F.lit(False))


# Cells that a record is made from, beside its fields and files.
CREATE_CELLS = ("title", "parent_id", "field_model", "published", "file", "media_track")
# File columns of create sheets and the media use each one gets: the main
# file is the original, an additional transcript file gets the transcript use.
CREATE_FILE_COLUMNS = {"file": ORIGINAL_FILE, "transcript": "Transcript"}


def create_nodes(sheet: DataFrame, terms: DataFrame, nodes: DataFrame, job: str = "create",
                 host: str | None = None, ts: Column | None = None,
                 file_columns: Mapping[str, str] = CREATE_FILE_COLUMNS,
                 limits: FieldLimits = FieldLimits(), reserved: DataFrame | None = None) -> ChangeResult:
    """Create one node per kept sheet row.

    Rejected (reported in ``issues``): rows whose key repeats on another
    kept row of the sheet, and rows with a blank cleaned title. Each created
    row gets a new ``node_id`` after the highest existing one, in
    ``(sheet, row_no)`` order; ``parent_node_id`` links to the created row
    of the same sheet whose key equals the cleaned ``parent_id``. The result
    carries ledger entries, a rollback manifest and one media per non-blank
    cell of the ``file_columns`` present in the sheet, with that column's use.
    Rows named in ``reserved`` (``sheet``, ``key``, ``node_id``) take that ID.
    """
    # Kept rows, their numbers, records and fields are each needed several times, and
    # numbers must not change if a task is repeated: each is written once.
    cells = distinct_cells(sheet, ("id", *CREATE_CELLS, *file_columns, *RECORD_CELLS))
    rows = written(kept_rows(cells, deduplicate=False), "kept_rows")
    # Written, so that a few of them are known to be few, and no row has to move to meet them.
    dup_keys = written(rows.groupBy("sheet", "key").agg(F.count("*").alias("_n")).filter("_n >= 2").drop("_n"),
                       "repeated_keys")
    titled = rows.withColumn("title_clean", _title("title"))
    good = (titled.join(dup_keys, ["sheet", "key"], "left_anti")
            .filter(F.coalesce(F.col("title_clean"), F.lit("")) != ""))
    if reserved is None:
        numbered = assign_ids_after(good, nodes, "node_id", ("sheet", "row_no"), "node_id")
    else:
        known = good.join(reserved, ["sheet", "key"])
        taken = nodes.select("node_id").union(reserved.select("node_id"))
        fresh = assign_ids_after(good.join(reserved, ["sheet", "key"], "left_anti"), taken, "node_id",
                                 ("sheet", "row_no"), "node_id")
        numbered = known.unionByName(fresh)
    numbered = written(resolve_model(numbered, terms), "numbered_rows")
    parents = numbered.select("sheet", F.col("key").alias("_pkey"), F.col("node_id").alias("parent_node_id"))
    created = written(
        numbered.withColumn("_pkey", clean_cell("parent_id"))
        .join(parents, ["sheet", "_pkey"], "left")
        .select("sheet", F.col("key").alias("id"), "row_no", "node_id", F.col("title_clean").alias("title"),
                "model_tid", "parent_node_id", published_status("published").alias("status"),
                F.col("_pkey").alias("parent_key"),
                *[c for c in file_columns if c in numbered.columns and c != "file"], "file"), "created_rows")
    stamp = ts if ts is not None else F.current_timestamp()
    ledger = created.select(stamp.alias("ts"), F.lit(job).alias("job"),
                            F.when(F.col("parent_node_id").isNotNull(), F.col("parent_key")).alias("parent_key"),
                            "parent_node_id", F.col("id").alias("key"), "node_id",
                            F.lit(host).cast("string").alias("host"))
    dup_issue = (rows.join(dup_keys, ["sheet", "key"], "left_semi")
                 .select("sheet", "row_no", "key", F.lit("duplicate_key").alias("rule")))
    blank_issue = (titled.filter(F.coalesce(F.col("title_clean"), F.lit("")) == "")
                   .select("sheet", "row_no", "key", F.lit("blank_title").alias("rule")))
    issues = dup_issue.unionByName(blank_issue).select(
        F.col("sheet").alias("source"), F.col("row_no").alias("row"), "key", F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("value"), "rule",
        F.lit("error").alias("severity"))
    present = {c: u for c, u in file_columns.items() if c in created.columns}
    media = media_from_file_columns(created, terms, present)
    manifest = created.select("node_id", "id", "title", "file", "parent_node_id")
    output = created.select("sheet", "id", "node_id", "title", "model_tid", "parent_node_id", "status")
    fields = written(record_fields(numbered, terms, nodes, limits), "record_fields")
    new_nodes = _new_node_rows(created, fields, job)
    return ChangeResult(output=output, ledger=ledger, issues=issues, manifest=manifest,
                        extra={"media": media, "nodes": nodes.unionByName(new_nodes, allowMissingColumns=True)},
                        details={"new_nodes": new_nodes, "created": created, "fields": fields, "rows": numbered})


def stable_uuid(*parts: str | Column) -> Column:
    """A UUID-shaped identifier hashed from ``parts``, so a task that is
    recomputed after a lost executor gives the same value again."""
    h = F.sha2(F.concat_ws("\u0000", *[F.col(p) if isinstance(p, str) else p for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


# Columns that record fields are read from, beside the key; a sheet may lack some.
RECORD_CELLS = ("field_member_of", "field_weight", "field_subject", "field_linked_agent", "field_edtf_date",
                "field_coordinates", "field_related_link", "field_identifier", "langcode", "created", "url_alias",
                "revision_log")
# Fields whose values are looked up.
LOOKED_UP = ("field_subject", "field_linked_agent", "member_of", "url_alias")


def _with_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with a column of NULL texts for each of ``columns`` that it lacks."""
    return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})


def record_fields(rows: DataFrame, terms: DataFrame, nodes: DataFrame, limits: FieldLimits = FieldLimits(),
                  look_up: Sequence[str] = LOOKED_UP) -> DataFrame:
    """Every catalogue field that a sheet row gives, by ``(sheet, row_no)``.

    Cells are cleaned first. Values that do not resolve or are not valid are
    left out; a list without values is empty, a single field without one NULL.
    Of ``LOOKED_UP`` only the fields in ``look_up`` are filled."""
    key = ["sheet", "row_no"]
    cells = _with_columns(rows, RECORD_CELLS).select(
        *key, *[F.array_join(trimmed_parts(clean_cell(c)), "|").alias(c) for c in RECORD_CELLS])
    terms = _with_columns(terms, ["uri"])
    nodes = _with_columns(nodes, ["url_alias"])
    subjects = decode_references(cells, "field_subject", terms, SUBJECT_VOCABS,
                                 limits.values.get("field_subject", -1)) \
        .select(*key, F.col("ids").alias("_subjects"))
    relations = (cells.select(*key, F.posexplode(split_typed_relations("field_linked_agent")).alias("pos", "r"))
                 .select(*key, "pos", "r.rel_type", "r.target"))
    agents = (resolve_values(relations, "target", terms, AGENT_VOCABS).filter("term_id IS NOT NULL").groupBy(*key)
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "rel_type", "term_id"))), lambda a: F.struct(
                  a["rel_type"].alias("rel_type"), a["term_id"].cast("string").alias("target_id"),
                  F.lit("taxonomy_term").alias("target_type"))).alias("_agents")))
    members = (resolve_aliases(cells, nodes).filter("node_id IS NOT NULL").groupBy(*key)
               .agg(F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("position", "node_id"))),
                                                 lambda m: m["node_id"])).alias("_members")))
    aliases = set_url_aliases(cells, nodes).filter("accepted").select(*key, F.col("alias").alias("_alias"))

    def filled(values: Column, kind: str) -> Column:
        return F.coalesce(values, F.array().cast(kind))

    for name, column, found in zip(LOOKED_UP, ("_subjects", "_agents", "_members", "_alias"),
                                   (subjects, agents, members, aliases)):
        cells = cells.join(found, key, "left") if name in look_up else cells.withColumn(column, F.lit(None))
    return cells.select(
        *key, filled(F.col("_members"), "array<bigint>").alias("member_of"), F.col("_alias").alias("url_alias"),
        F.when(all_digits("field_weight"), F.col("field_weight").try_cast("long")).alias("weight"),
        filled(F.col("_subjects"), "array<bigint>").alias("field_subject"),
        filled(F.col("_agents"), "array<struct<rel_type:string,target_id:string,target_type:string>>")
        .alias("field_linked_agent"),
        filled(F.array_distinct(F.filter(trimmed_parts("field_edtf_date"), edtf_valid)), "array<string>")
        .alias("field_edtf_date"),
        filled(limits.cap(decode_geolocations("field_coordinates"), "field_coordinates"),
               "array<struct<lat:string,lng:string>>")
        .alias("field_coordinates"),
        filled(decode_links("field_related_link"), "array<struct<uri:string,title:string>>").alias("field_related_link"),
        filled(F.array_distinct(F.transform(trimmed_parts("field_identifier"),
                                            lambda x: limits.cut(x, "field_identifier"))), "array<string>")
        .alias("field_identifier"),
        F.when(F.col("langcode").isin(list(LANGCODES)), F.col("langcode")).alias("langcode"),
        F.when(created_valid("created"), F.try_to_timestamp("created", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .alias("created"),
        F.nullif("revision_log", F.lit("")).alias("revision_log"))


def _new_node_rows(created: DataFrame, fields: DataFrame, job: str = "create") -> DataFrame:
    """Created rows in the catalogue node layout. A parent created from the
    same sheet is the only one."""
    return created.join(fields, ["sheet", "row_no"]).select(
        "node_id", F.lit("repository_item").alias("bundle"), "title",
        stable_uuid(F.lit(job), F.col("node_id").cast("string")).alias("uuid"),
        F.lit(1).cast("long").alias("uid"), F.coalesce("langcode", F.lit("en")).alias("langcode"), "status",
        F.lit(False).alias("promote"), F.coalesce("created", F.current_timestamp()).alias("created"), F.current_timestamp().alias("changed"), "url_alias", "revision_log",
        F.when(F.col("parent_node_id").isNotNull(), F.array("parent_node_id")).otherwise(F.col("member_of"))
        .alias("member_of"), "weight",
        F.when(F.col("model_tid").isNotNull(), F.array("model_tid"))
        .otherwise(F.array().cast("array<long>")).alias("field_model"),
        "field_subject", "field_linked_agent", "field_edtf_date", "field_coordinates", "field_related_link",
        "field_identifier", F.array().cast("array<string>").alias("field_local_identifier"))


def plain_records(rows: DataFrame, like: DataFrame, job: str, **values: Column) -> DataFrame:
    """Published records in the layout of ``like`` for rows that have a ``node_id`` and few other
    ``values``, given by column."""
    values = {"node_id": F.col("node_id"), "bundle": F.lit("repository_item"), "langcode": F.lit("en"),
              "uuid": stable_uuid(F.lit(job), F.col("node_id").cast("string")), "uid": F.lit(1), "status": F.lit(True),
              "promote": F.lit(False), "created": F.current_timestamp(), "changed": F.current_timestamp(),
              "member_of": F.array(), "field_model": F.array()} | values
    return rows.select(*[values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in like.schema])


def patched(nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """All nodes, with the columns of ``changes`` replaced where it has the ``node_id``."""
    names = [c for c in changes.columns if c != "node_id"]
    new = changes.select("node_id", F.struct(*names).alias("_new"))
    joined = nodes.join(new, "node_id", "left")
    return joined.select(*[F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
                           if c in names else F.col(c) for c in nodes.columns])


def replaced(table: DataFrame, changes: DataFrame, key: str = "node_id") -> DataFrame:
    """The rows of ``table`` that ``changes`` names, with its other columns in place of theirs."""
    new = [c for c in changes.columns if c != key and c in table.columns]
    return table.drop(*new).join(changes.select(key, *new), key).select(table.columns)


def chain_parents(rows: DataFrame) -> DataFrame:
    """Parents across sheets loaded in ascending name order: the row of the
    same sheet with the parent key, else the row in the latest earlier
    sheet holding it. Later sheets never serve earlier ones.

    This is an as-of lookup on the sheet name within each key. It runs on
    distinct ``(key, sheet)`` pairs only: parent pairs and child pairs of
    one key are merged in sheet order and each child pair takes the last
    parent sheet seen. A key named by very many children therefore costs
    one row per sheet in the window, and the children get their answer
    back with an equi-join on ``(key, sheet)``.
    """
    parents = rows.select(F.col("key").alias("k"), F.col("sheet").alias("s"), F.lit(0).alias("_child")).distinct()
    kids = (rows.withColumn("k", clean_cell("parent_id")).filter(F.coalesce(F.col("k"), F.lit("")) != "")
            .select("k", F.col("sheet").alias("s"), F.col("key").alias("id")))
    kid_pairs = kids.select("k", "s", F.lit(1).alias("_child")).distinct()
    merged = parents.unionByName(kid_pairs)
    w = Window.partitionBy("k").orderBy("s", "_child").rowsBetween(Window.unboundedPreceding, 0)
    found = (merged.withColumn("parent_sheet", F.last(F.when(F.col("_child") == 0, F.col("s")), True).over(w))
             .filter((F.col("_child") == 1) & F.col("parent_sheet").isNotNull())
             .select("k", "s", "parent_sheet"))
    return (kids.join(found, ["k", "s"])
            .select(F.col("s").alias("sheet"), "id", "parent_sheet", F.col("k").alias("parent_id")))


def page_children(rows: DataFrame) -> DataFrame:
    """Children (kept rows whose stripped ``parent_id`` is the key of a kept
    row of the same sheet) with their weight and page title
    ``<parent title>, page <weight>``. A child may precede its parent."""
    parents = (rows.groupBy("sheet", F.col("key").alias("pkey"))
               .agg(F.min_by(clean_cell("title"), "row_no").alias("parent_title")))
    kids = rows.withColumn("pkey", strip("parent_id")).filter(F.coalesce(F.col("pkey"), F.lit("")) != "")
    w = strip("field_weight")
    return (kids.join(parents, ["sheet", "pkey"])
            .select("sheet", F.col("key").alias("id"), F.col("pkey").alias("parent_id"),
                    F.when(all_digits(w), w.try_cast("long")).alias("weight"),
                    F.when(all_digits(w), F.concat(F.col("parent_title"), F.lit(", page "), w)).alias("page_title")))


def create_from_files(names: DataFrame, name_col: str = "file_name", max_title: int = MAX_TITLE) -> DataFrame:
    """One record and one media per file name: title from the stem (cut to
    ``max_title``), extension, bundle, and alt text for images."""
    bundle = classify_media(F.col(name_col))
    title = F.substring(stem(name_col), 1, max_title)
    ext = F.when(F.col(name_col).contains("."), F.lower(F.regexp_extract(name_col, r"\.([^.]*)$", 1))) \
        .otherwise(F.lit(""))
    return names.select(name_col, title.alias("title"), ext.alias("extension"), bundle.alias("media_bundle"),
                        F.when(bundle == "image", title).alias("alt_text"))


# ---- updates ---------------------------------------------------------------

def update_targets(sheet: DataFrame, nodes: DataFrame, target_col: str = "node_id"
                   ) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: distinct update rows whose stripped target is
    all digits and names a node (with ``target`` as bigint), and the others."""
    t = strip(target_col)
    rows = sheet.dropDuplicates(["sheet", "row_no"]).withColumn(
        "target", F.when(all_digits(t), t.try_cast("long")))
    ok = rows.join(nodes.select(F.col("node_id").alias("target")), "target", "left_semi")
    rejected = rows.join(ok.select("sheet", "row_no"), ["sheet", "row_no"], "left_anti")
    return ok, rejected


def last_non_blank(value: Column) -> Column:
    """Aggregate: the value of the latest ``(sheet, row_no)`` row where it is
    non-blank."""
    ok = F.coalesce(strip(value) != "", F.lit(False))
    return F.max_by(F.when(ok, value), F.when(ok, _order()))


def update_replace(sheet: DataFrame, nodes: DataFrame, terms: DataFrame,
                   subject_cardinality: int = 3, subject_forms: Sequence[str] = ALL_FORMS) -> ChangeResult:
    """Replace mode: each non-blank cell replaces the whole field; several
    rows on one node apply in order, so the last non-blank cell wins.
    Subject values resolve in the forms ``subject_forms`` (by default all:
    term ID digits, a URI, ``vocab:name`` or a bare name)."""
    rows, rejected = update_targets(sheet, nodes)
    published = F.lower(strip("published"))
    status_value = F.when(published.isin("1", "true"), F.lit(True)).when(published.isin("0", "false"), F.lit(False))
    patch = rows.groupBy("target").agg(
        last_non_blank(F.substring(clean_cell("title"), 1, MAX_TITLE)).alias("p_title"),
        last_non_blank(F.col("field_identifier")).alias("p_identifier"),
        F.max_by(status_value, F.when(status_value.isNotNull(), _order())).alias("p_status"),
        last_non_blank(F.col("field_subject")).alias("p_subject"),
        last_non_blank(F.col("revision_log")).alias("p_log"))
    subj = decode_references(patch.filter(F.col("p_subject").isNotNull())
                             .select(F.col("target").alias("sheet"), F.lit(0).alias("row_no"), "p_subject"),
                             "p_subject", terms, SUBJECT_VOCABS, subject_cardinality, forms=subject_forms)
    subj = subj.select(F.col("sheet").alias("target"), F.col("ids").alias("p_subject_ids"))
    merged = (patch.join(subj, "target", "left")
              .join(nodes.withColumnRenamed("node_id", "target"), "target"))
    identifiers = F.array_distinct(trimmed_parts("p_identifier"))
    output = merged.select(
        F.col("target").alias("node_id"),
        F.coalesce("p_title", "title").alias("title"),
        F.when(F.col("p_identifier").isNotNull(), identifiers).otherwise(F.col("field_identifier"))
        .alias("field_identifier"),
        F.coalesce("p_status", "status").alias("status"),
        F.when(F.col("p_subject").isNotNull(), F.col("p_subject_ids")).otherwise(F.col("field_subject"))
        .alias("field_subject"),
        F.coalesce("p_log", "revision_log").alias("revision_log"))
    return ChangeResult(output=output, issues=rejected_issues(rejected, "unknown_target"),
                        extra={"nodes": patched(nodes, output)})


def rejected_issues(rejected: DataFrame, rule: str) -> DataFrame:
    return rejected.select(F.col("sheet").alias("source"), F.col("row_no").alias("row"),
                           F.col("node_id").cast("string").alias("key"), F.lit(None).cast("string").alias("field"),
                           F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("value"),
                           F.lit(rule).alias("rule"), F.lit("error").alias("severity"))


def update_append(sheet: DataFrame, nodes: DataFrame, coordinate_cap: int = 2) -> ChangeResult:
    """Append mode: old values first, then each target row's new values in
    ``(sheet, row_no)`` order, de-duplicated; geolocations are capped before
    de-duplication; a field already at its cap keeps its old values.

    No target's rows are gathered whole: identifiers are first reduced to
    one row per distinct ``(target, value)`` with its first position (a
    map-side combined aggregate), and only the first ``coordinate_cap``
    coordinates per target are kept, with a ``row_number`` filter that Spark
    applies per map task before the shuffle. Nodes whose coordinates lost
    values to the cap get a ``values_capped`` warning in the issues.
    """
    rows, rejected = update_targets(sheet, nodes)
    order = F.struct("sheet", "row_no", "pos")
    ids = rows.select("target", "sheet", "row_no",
                      F.posexplode(trimmed_parts("field_identifier")).alias("pos", "value"))
    first_seen = ids.groupBy("target", "value").agg(F.min(order).alias("_o"))
    new_ids = first_seen.groupBy("target").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_o", "value"))), lambda x: x["value"]).alias("new_ids"))
    cells = F.transform(trimmed_parts("field_coordinates"), lambda x: F.regexp_replace(x, r"^\\", ""))
    cells = F.transform(F.filter(cells, lambda x: x.contains(",")), lambda x: F.concat_ws(
        ",", strip(F.substring_index(x, ",", 1)), strip(F.regexp_extract(x, r"^[^,]*,(.*)$", 1))))
    coords = rows.select("target", "sheet", "row_no", F.posexplode(cells).alias("pos", "value"))
    n_new = coords.groupBy("target").agg(F.count("*").alias("_n_new"))
    w = Window.partitionBy("target").orderBy("sheet", "row_no", "pos")
    head = coords.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= coordinate_cap)
    new_coords = head.groupBy("target").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_rn", "value"))), lambda x: x["value"]).alias("new_coords"))
    empty = F.array().cast("array<string>")
    merged = (rows.select("target").distinct()
              .join(new_ids, "target", "left").join(new_coords, "target", "left").join(n_new, "target", "left")
              .join(nodes.withColumnRenamed("node_id", "target"), "target"))
    old_coords = F.coalesce(F.transform("field_coordinates", lambda x: F.concat_ws(",", x["lat"], x["lng"])), empty)
    old_ids = F.coalesce("field_identifier", empty)
    full = F.size(old_coords) >= coordinate_cap
    coords_out = F.when(full, old_coords).otherwise(
        F.array_distinct(cap(F.concat(old_coords, F.coalesce("new_coords", empty)), coordinate_cap)))
    output = merged.select(F.col("target").alias("node_id"),
                           F.array_distinct(F.concat(old_ids, F.coalesce("new_ids", empty))).alias("field_identifier"),
                           coords_out.alias("coordinates"),
                           (F.size(old_coords) + F.coalesce("_n_new", F.lit(0)) > coordinate_cap).alias("was_capped"))
    capped = output.filter("was_capped").select(
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("row"),
        F.col("node_id").cast("string").alias("key"), F.lit("field_coordinates").alias("field"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("value"),
        F.lit("values_capped").alias("rule"), F.lit("warning").alias("severity"))
    issues = rejected_issues(rejected, "unknown_target").unionByName(capped)
    pairs = F.transform("coordinates", lambda x: F.struct(F.substring_index(x, ",", 1).alias("lat"),
                                                          F.regexp_extract(x, r"^[^,]*,(.*)$", 1).alias("lng")))
    changed = output.select("node_id", "field_identifier", pairs.alias("field_coordinates"))
    return ChangeResult(output=output, issues=issues, extra={"nodes": patched(nodes, changed)})


def update_clear(sheet: DataFrame, nodes: DataFrame, fields: Sequence[str]) -> ChangeResult:
    """Delete mode: every listed field that has a column in a sheet (some
    row of that sheet has a non-NULL cell) is emptied on the sheet's target
    nodes. Base fields are never cleared. Output ``(node_id, field)``."""
    rows, rejected = update_targets(sheet, nodes)
    present = (sheet.select("sheet", F.explode(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in fields]))
                           .alias("field")).filter(F.col("field").isNotNull()).distinct())
    targets = rows.select("sheet", "target").distinct()
    output = targets.join(present, "sheet").select(F.col("target").alias("node_id"), "field").distinct()
    cleared = nodes.join(output.groupBy("node_id").agg(F.collect_set("field").alias("_cleared")), "node_id", "left")
    left = cleared.select(*[
        F.when(F.array_contains("_cleared", c), F.array().cast(nodes.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in fields else F.col(c) for c in nodes.columns])
    return ChangeResult(output=output, issues=rejected_issues(rejected, "unknown_target"), extra={"nodes": left})


# ---- deletes -----------------------------------------------------------------

def delete_cascade(node_ids: DataFrame, media: DataFrame, cascade: bool = True,
                   only_exclusive_media: bool = False) -> DataFrame:
    """``(kind, entity_id)`` for deleted nodes and, with ``cascade``, media
    owning one of them (or, with ``only_exclusive_media``, owning only
    deleted nodes) and those media's non-NULL files."""
    nodes_out = node_ids.select(F.lit("node").alias("kind"), F.col("node_id").alias("entity_id")).distinct()
    if not cascade:
        return nodes_out
    owners = media.select("media_id", "file_id", F.explode("media_of").alias("node_id"))
    flagged = owners.join(node_ids.select("node_id").distinct().withColumn("_del", F.lit(True)), "node_id", "left")
    per_media = flagged.groupBy("media_id").agg(
        F.max(F.coalesce("_del", F.lit(False))).alias("_any"),
        F.min(F.coalesce("_del", F.lit(False))).alias("_all"),
        F.first("file_id").alias("file_id"))
    chosen = per_media.filter("_all" if only_exclusive_media else "_any")
    media_out = chosen.select(F.lit("media").alias("kind"), F.col("media_id").alias("entity_id"))
    files_out = chosen.filter(F.col("file_id").isNotNull()).select(
        F.lit("file").alias("kind"), F.col("file_id").alias("entity_id")).distinct()
    return nodes_out.unionByName(media_out).unionByName(files_out)


def apply_deletes(deleted: DataFrame, nodes: DataFrame, media: DataFrame, files: DataFrame
                  ) -> dict[str, DataFrame]:
    """New node, media and file snapshots without the deleted entities."""
    def minus(df, kind, id_col):
        gone = deleted.filter(F.col("kind") == kind).select(F.col("entity_id").alias(id_col))
        return df.join(gone, id_col, "left_anti")
    return {"nodes": minus(nodes, "node", "node_id"), "media": minus(media, "media", "media_id"),
            "files": minus(files, "file", "file_id")}


def delete_nodes(sheet: DataFrame, nodes: DataFrame, media: DataFrame, files: DataFrame,
                 cascade: bool = True, target_col: str = "node_id") -> ChangeResult:
    """Delete the nodes that sheet rows name (stripped digits naming a
    node), by default with their media and those media's files. Rows naming
    no node become ``unknown_target`` issues; ``extra`` holds the node,
    media and file snapshots without the deleted rows."""
    rows, rejected = update_targets(sheet, nodes, target_col)
    deleted = delete_cascade(rows.select(F.col("target").alias("node_id")).distinct(), media, cascade)
    return ChangeResult(output=deleted, issues=rejected_issues(rejected, "unknown_target"),
                        extra=apply_deletes(deleted, nodes, media, files))


# ---- redirects and aliases ----------------------------------------------------

def create_redirects(sheet: DataFrame, existing: DataFrame, default_status: int = 301
                     ) -> ChangeResult:
    """Redirects from redirect sheets. Rejected: a blank source or target, a
    source starting ``http``, a source that already redirects, or one
    created by an earlier ``(sheet, row_no)`` row."""
    rows = sheet.dropDuplicates(["sheet", "row_no"])
    src = F.regexp_replace(strip("redirect_source"), r"^/", "")
    tgt = strip("redirect_target")
    status = strip("redirect_status")
    prepared = rows.select("sheet", "row_no", src.alias("source"), tgt.alias("_t"),
                           F.when(all_digits(status), status.try_cast("int")).otherwise(F.lit(default_status))
                           .alias("status_code"))
    bad = ((F.coalesce(F.col("source"), F.lit("")) == "") | (F.coalesce(F.col("_t"), F.lit("")) == "")
           | F.col("source").startswith("http"))
    candidates = prepared.filter(~bad).join(existing.select("source"), "source", "left_anti")
    first = candidates.groupBy("source").agg(F.min_by(F.struct("_t", "status_code"), _order()).alias("r"))
    target = F.when(F.col("r._t").startswith("http") | F.col("r._t").startswith("internal:"), F.col("r._t")) \
        .otherwise(F.concat(F.lit("internal:/"), F.regexp_replace("r._t", r"^/", "")))
    output = first.select("source", target.alias("target"), F.col("r.status_code").alias("status_code"))
    accepted = candidates.groupBy("source").agg(F.min_by(F.struct("sheet", "row_no"), _order()).alias("w")) \
        .select("w.sheet", "w.row_no")
    rejected = prepared.join(accepted, ["sheet", "row_no"], "left_anti")
    issues = rejected.select(F.col("sheet").alias("source"), F.col("row_no").alias("row"),
                             F.col("source").alias("key"), F.lit("redirect_source").alias("field"),
                             F.lit(None).cast("int").alias("position"), F.col("source").alias("value"),
                             F.lit("redirect_rejected").alias("rule"), F.lit("warning").alias("severity"))
    return ChangeResult(output=output, issues=issues)


def set_url_aliases(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``sheet, row_no, alias, accepted``: an alias is taken when a node has
    it or an earlier kept row claims it."""
    claims = rows.select("sheet", "row_no", strip("url_alias").alias("alias")).filter(
        F.coalesce(F.col("alias"), F.lit("")) != "")
    first = claims.groupBy("alias").agg(F.min(_order()).alias("_first"))
    taken = nodes.select(F.col("url_alias").alias("alias")).filter(F.col("alias").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    return (claims.join(first, "alias").join(taken, "alias", "left")
            .select("sheet", "row_no", "alias",
                    ((F.struct("sheet", "row_no") == F.col("_first")) & F.col("_taken").isNull()).alias("accepted")))


def resolve_aliases(rows: DataFrame, nodes: DataFrame, column: str = "field_member_of") -> DataFrame:
    """``sheet, row_no, position, value, node_id`` per stripped part: digits
    pass through, other values are looked up as a node's URL alias (lowest
    node on ties), misses give NULL."""
    parts = rows.select("sheet", "row_no", F.posexplode(split_parts(column)).alias("pos", "value")) \
        .withColumn("value", strip("value")).filter(F.col("value") != "")
    aliases = nodes.filter(F.col("url_alias").isNotNull()).groupBy(F.col("url_alias").alias("value")) \
        .agg(F.min("node_id").alias("_alias_id"))
    return (parts.join(aliases, "value", "left")
            .select("sheet", "row_no", (F.col("pos") + 1).cast("int").alias("position"), "value",
                    F.when(all_digits("value"), F.col("value").try_cast("long")).otherwise(F.col("_alias_id"))
                    .alias("node_id")))


def skip_existing(rows: DataFrame, nodes: DataFrame, field_name: str = "field_local_identifier") -> DataFrame:
    """Rows whose key is not already a value of ``field_name`` on a node."""
    existing = nodes.select(F.explode(field_name).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return rows.join(existing, "key", "left_anti")
