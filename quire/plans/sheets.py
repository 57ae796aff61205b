"""Jobs over create sheets: preparing, cleaning, decoding and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean_cell, is_blank, split_parts, strip
from quire.operators import fields as fd
from quire.operators import files as fl
from quire.operators import prepare as pp
from quire.operators.ids import assign_ids
from quire.operators.terms import AGENT_VOCABS, resolve_values
from quire.plans import sql_text as sq
from quire.tables import read_table

SHEET_CELLS = ["id", "parent_id", "file", "title", "field_model", "field_member_of", "field_weight",
               "field_description", "field_subject", "field_linked_agent", "field_edtf_date",
               "field_coordinates", "field_related_link", "field_authority", "field_identifier",
               "field_rights", "field_page_count", "langcode", "created", "published", "url_alias",
               "checksum", "transcript", "media_track"]


def _sheet(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_table(spark, root, "sheet_rows")
    return df.select("sheet", "row_no", *cols) if cols else df


def _kept(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return pp.kept_rows(_sheet(spark, root, "id", *[c for c in cols if c != "id"]))


def clean_cell_values(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title, subjects and description of every distinct row."""
    rows = pp.distinct_rows(_sheet(spark, root, "title", "field_subject", "field_description"))
    return pp.clean_values(rows, ["title", "field_subject", "field_description"])


def drop_comment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows whose first cell does not start with '#'."""
    return pp.drop_comment_rows(_sheet(spark, root, "id")).select("sheet", "row_no", "id")


# Row filters: is-rules are ORed, an isnot-rule vetoes.
ROW_FILTERS = ["field_model:is:Image", "field_model:is:Page", "langcode:isnot:fr"]


def filter_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose model is Image or Page and whose language is not fr."""
    return pp.filter_rows(_sheet(spark, root, "field_model", "langcode"), ROW_FILTERS).select("sheet", "row_no")


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ignored instruction columns dropped, label headers mapped to field
    names (labels come from the field definitions)."""
    specs = read_table(spark, root, "field_specs").filter(F.col("bundle") == "repository_item")
    headers = {r["label"]: r["field_name"] for r in specs.select("label", "field_name").collect()}
    rows = pp.distinct_rows(_sheet(spark, root, "title", "field_model", "checksum", "transcript"))
    return pp.select_columns(rows, ["checksum", "transcript"], headers).select("sheet", "row_no", "title",
                                                                                "field_model")


# Defaults for columns a sheet lacks.
FIELD_DEFAULTS = {"field_rights": "unknown", "field_extent": "1 item", "langcode": "en"}


def add_field_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows with constant default columns added where the sheet lacks them; an existing column wins."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_rights", "langcode"))
    return pp.add_field_defaults(rows, FIELD_DEFAULTS).select("sheet", "row_no", "field_rights", "field_extent",
                                                              "langcode")


IDENTIFIER_TEMPLATE = "local:$csv_value:$filename_without_extension"


def apply_value_templates(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers rewritten through a template, per sub-value."""
    rows = pp.distinct_rows(_sheet(spark, root, "file", "field_identifier", "field_weight"))
    out = pp.apply_templates(rows, {"field_identifier": IDENTIFIER_TEMPLATE}, blank_as_null=True)
    return out.select("sheet", "row_no", "field_identifier")


MINT_TEMPLATE = "item-$random_alphanumeric_string-$random_number_string-$uuid_string"


def mint_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """A minted identifier per kept row, stable across re-runs."""
    rows = _kept(spark, root)
    return pp.mint_identifiers(rows, {"field_identifier": MINT_TEMPLATE}).select("sheet", "row_no",
                                                                                "field_identifier")


def fingerprint_rows(spark: SparkSession, root: str) -> DataFrame:
    """MD5 fingerprint of each distinct sheet row, for detecting changed rows between loads."""
    rows = pp.distinct_rows(_sheet(spark, root, *SHEET_CELLS))
    return pp.fingerprint_rows(rows, SHEET_CELLS).select("sheet", "row_no", "fingerprint")


def slice_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows 2 to 10 of every sheet."""
    return pp.slice_rows(_sheet(spark, root, "id"), 2, 10).select("sheet", "row_no", "id")


def preprocess_fields_udf(spark: SparkSession, root: str) -> DataFrame:
    """A user function (upper-casing each sub-value) run over identifier
    cells before decoding."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_identifier"))
    out = pp.preprocess_fields(rows, {"field_identifier": [pp.per_part(F.upper)]})
    return out.select("sheet", "row_no", "field_identifier")


def assign_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense IDs from 1 over kept rows in (sheet, row_no) order."""
    return assign_ids(_kept(spark, root).select("sheet", "row_no"), ("sheet", "row_no"), 1, "node_id")


def assign_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Viewer per kept row: the row's own value, else the rule for its file extension, else the rule for its model."""
    rows = _kept(spark, root, "file", "field_model")
    v = fl.viewer(F.lit(None).cast("string"), strip("file"), clean_cell("field_model"))
    return rows.select("sheet", "row_no", v.alias("viewer"))


def plan_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Staging path of each kept row whose file is a URL: folder, row key and the URL's base name."""
    rows = _kept(spark, root, "file")
    return fl.plan_file_paths(rows).select("sheet", "row_no", "path")


def _file_names(spark: SparkSession, root: str) -> DataFrame:
    return (_sheet(spark, root, "file").select(strip("file").alias("file"))
            .filter(F.coalesce(F.col("file"), F.lit("")) != "").distinct())


def classify_media_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Media bundle of every distinct file cell: oEmbed URL prefix, then the extension rule, else 'file'."""
    return _file_names(spark, root).select("file", fl.classify_media("file").alias("media_bundle"))


def assign_models(spark: SparkSession, root: str) -> DataFrame:
    """Content model term of each file by extension."""
    terms = read_table(spark, root, "vocab_terms").filter(F.col("vocab") == "models")
    ids = terms.groupBy(F.col("name").alias("_model")).agg(F.min("term_id").alias("model_tid"))
    named = _file_names(spark, root).withColumn("_model", fl.model_name("file"))
    return named.join(ids, "_model", "left").select("file", "model_tid")


def truncate_values(spark: SparkSession, root: str) -> DataFrame:
    """Titles and identifiers cut to their fields' maximum lengths."""
    rows = pp.distinct_rows(_sheet(spark, root, "title", "field_identifier"))
    limits = fd.FieldLimits.of(read_table(spark, root, "field_specs"))
    return rows.select("sheet", "row_no", limits.cut(F.col("title"), "title").alias("title"), F.transform(
        split_parts("field_identifier"), lambda x: limits.cut(x, "field_identifier")).alias("field_identifier"))


def decode_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Identifier and description cells decoded into arrays; the description carries its text format."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_identifier", "field_description"))
    return rows.select("sheet", "row_no", fd.decode_text("field_identifier").alias("field_identifier"),
                       fd.decode_formatted("field_description").alias("field_description"))


def _or_empty(arr):
    return F.coalesce(arr, F.array().cast("array<string>"))


def decode_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Page-count and weight cells decoded to integers, de-duplicated after the cast, with non-numbers reported."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_page_count", "field_weight"))
    pages, bad_pages = fd.decode_integers("field_page_count")
    weights, bad_weights = fd.decode_integers("field_weight")
    return rows.select("sheet", "row_no",
                       F.when(~is_blank("field_page_count"), pages).alias("page_count"),
                       F.when(~is_blank("field_weight"), weights).alias("weight"),
                       F.concat(_or_empty(bad_pages), _or_empty(bad_weights)).alias("invalid"))


def decode_enums(spark: SparkSession, root: str) -> DataFrame:
    """Rights cells reduced to the allowed list values, with the rejected values reported per row."""
    specs = read_table(spark, root, "field_specs")
    spec = (specs.filter((F.col("field_name") == "field_rights") & (F.col("bundle") == "repository_item"))
            .select("allowed_values").first())
    allowed = F.array(*[F.lit(v) for v in ((spec[0] or []) if spec else [])]).cast("array<string>")
    rows = pp.distinct_rows(_sheet(spark, root, "field_rights"))
    kept, rejected = fd.decode_enums("field_rights", allowed)
    return rows.select("sheet", "row_no", F.when(~is_blank("field_rights"), kept).alias("rights"),
                       _or_empty(rejected).alias("rejected"))


def decode_geolocations(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate cells decoded into (lat, lng) text pairs, keeping signs and trailing zeros, as many as the field holds."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_coordinates"))
    most = fd.FieldLimits.of(read_table(spark, root, "field_specs")).values.get("field_coordinates", -1)
    return rows.select("sheet", "row_no", F.when(~is_blank("field_coordinates"), fd.decode_geolocations(
        "field_coordinates", most)).alias("coordinates"))


def decode_links(spark: SparkSession, root: str) -> DataFrame:
    """Related-link cells decoded into (uri, title) values; a missing title defaults to the URI."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_related_link"))
    return rows.select("sheet", "row_no", F.when(~is_blank("field_related_link"),
                                                 fd.decode_links("field_related_link")).alias("links"))


def decode_authority_links(spark: SparkSession, root: str) -> DataFrame:
    """Authority cells decoded into (source, uri, title) values; a missing title is ''."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_authority"))
    return rows.select("sheet", "row_no", F.when(~is_blank("field_authority"),
                                                 fd.decode_authority_links("field_authority")).alias("authority"))


def decode_media_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Media track cells decoded into (label, kind, srclang, file_path); the path may hold colons."""
    rows = pp.distinct_rows(_sheet(spark, root, "media_track"))
    return rows.select("sheet", "row_no", F.when(~is_blank("media_track"),
                                                 fd.decode_media_tracks("media_track")).alias("tracks"))


def decode_typed_relations(spark: SparkSession, root: str) -> DataFrame:
    """Linked agents: relation plus target resolved among people and
    corporate bodies; unresolved targets dropped."""
    rows = _kept(spark, root, "field_linked_agent")
    terms = read_table(spark, root, "vocab_terms")
    rel = rows.select("sheet", "row_no", F.posexplode_outer(fd.split_typed_relations("field_linked_agent"))
                      .alias("pos", "r")).select("sheet", "row_no", "pos", "r.rel_type", "r.target")
    resolved = resolve_values(rel, "target", terms, AGENT_VOCABS)
    return resolved.groupBy("sheet", "row_no").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("term_id").isNotNull(),
                                                       F.struct("pos", "rel_type", "term_id")))),
                    lambda s: F.struct(s["rel_type"].alias("rel_type"), s["term_id"].alias("target_id")))
        .alias("agents"))


# Authority cells read as paragraphs: '%%'-separated sub-fields in this order.
AUTHORITY_PARAGRAPH_ORDER = ("source", "uri", "title")


def decode_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Authority cells decoded as paragraph sub-records with their own inner
    delimiter and field order (no de-duplication)."""
    rows = pp.distinct_rows(_sheet(spark, root, "field_authority"))
    return rows.select("sheet", "row_no", F.when(~is_blank("field_authority"), fd.decode_paragraphs(
        "field_authority", AUTHORITY_PARAGRAPH_ORDER, "|", "%%")).alias("paragraphs"))


def approx_sheet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stripped values and exact NULL count per sheet
    column. Cells are unpivoted to ``(column, value)`` and aggregated per
    column with one HyperLogLog++ sketch each (2% relative standard
    deviation, so estimates fall within 5% with high probability); the
    sketches are combined on the map side, so only one small row per column
    and task is shuffled."""
    sheet = read_table(spark, root, "sheet_rows")
    cells = sheet.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in sheet.columns]))
        .alias("cell")).select("cell.column", "cell.value")
    return cells.groupBy("column").agg(
        F.approx_count_distinct(strip("value"), 0.02).cast("long").alias("approx_distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("long").alias("n_null"))


# ---- DuckDB statements of what the jobs above return ----------------------

_ROWS = "(SELECT DISTINCT * FROM sheet_rows)"

CLEAN_CELL_VALUES_SQL = (f"SELECT sheet, row_no, {sq.clean('title')} AS title, {sq.clean('field_subject')} AS field_subject, "
                         f"{sq.clean('field_description')} AS field_description FROM {_ROWS}")

DROP_COMMENT_ROWS_SQL = f"SELECT sheet, row_no, id FROM {_ROWS} WHERE id IS NULL OR NOT starts_with(id, '#')"


def _matches(column: str, value: str) -> str:
    return (f"coalesce(list_contains(list_transform(string_split({column}, '|'), lambda x: {sq.strip('x')}), "
            f"'{value}'), false)")


FILTER_SHEET_ROWS_SQL = (f"SELECT sheet, row_no FROM {_ROWS} WHERE ({_matches('field_model', 'Image')} OR "
                         f"{_matches('field_model', 'Page')}) AND NOT {_matches('langcode', 'fr')}")

SELECT_COLUMNS_SQL = f"SELECT sheet, row_no, title, field_model FROM {_ROWS}"

ADD_FIELD_DEFAULTS_SQL = f"SELECT sheet, row_no, field_rights, '1 item' AS field_extent, langcode FROM {_ROWS}"

_FILE_STEM = ("CASE WHEN contains(regexp_extract(coalesce(file, ''), '[^/]*$'), '.') "
              "THEN regexp_extract(regexp_extract(coalesce(file, ''), '[^/]*$'), '^(.*)\\.[^.]*$', 1) "
              "ELSE regexp_extract(coalesce(file, ''), '[^/]*$') END")
APPLY_VALUE_TEMPLATES_SQL = (
    f"SELECT sheet, row_no, CASE WHEN coalesce({sq.strip('field_identifier')}, '') = '' THEN NULL ELSE "
    f"array_to_string(list_transform(string_split(field_identifier, '|'), "
    f"lambda x: 'local:' || x || ':' || {_FILE_STEM}), '|') END AS field_identifier FROM {_ROWS}")

FINGERPRINT_ROWS_SQL = ("SELECT sheet, row_no, md5(concat_ws(' ', "
                        + ", ".join(f"coalesce(trim({c}), '')" for c in SHEET_CELLS)
                        + f")) AS fingerprint FROM {_ROWS}")

SLICE_ROWS_SQL = f"SELECT sheet, row_no, id FROM {_ROWS} WHERE row_no BETWEEN 2 AND 10"

PREPROCESS_FIELDS_UDF_SQL = (f"SELECT sheet, row_no, array_to_string(list_transform(string_split(field_identifier, '|'), "
                             f"lambda x: upper(x)), '|') AS field_identifier FROM {_ROWS}")

ASSIGN_NODE_IDS_SQL = (f"WITH {sq.KEPT} SELECT sheet, row_no, row_number() OVER (ORDER BY sheet, row_no) AS node_id "
                       f"FROM (SELECT DISTINCT sheet, row_no FROM kept)")

_EXT = "lower(CASE WHEN contains({n}, '.') THEN regexp_extract({n}, '\\.([^.]*)$', 1) ELSE '' END)"


def _ext(name: str) -> str:
    return _EXT.format(n=name)


_BASE_FILE = f"regexp_extract({sq.strip('file')}, '[^/]*$')"
ASSIGN_VIEWERS_SQL = (f"WITH {sq.KEPT} SELECT sheet, row_no, CASE WHEN {_ext(_BASE_FILE)} IN ('jp2', 'tif', 'tiff') "
                      f"THEN 'openseadragon' WHEN {_ext(_BASE_FILE)} = 'pdf' THEN 'pdfjs' "
                      f"WHEN lower({sq.clean('field_model')}) = 'paged content' THEN 'mirador' END AS viewer "
                      f"FROM (SELECT DISTINCT * FROM kept)")

PLAN_FILE_PATHS_SQL = (f"WITH {sq.KEPT} SELECT sheet, row_no, 'staging/' || key || '/' || replace(regexp_extract("
                       f"regexp_replace(regexp_replace({sq.strip('file')}, '[?#].*$', ''), '^https?://[^/]*', ''), "
                       f"'[^/]*$'), ' ', '_') AS path FROM (SELECT DISTINCT * FROM kept) "
                       f"WHERE regexp_matches({sq.strip('file')}, '^https?://')")

_FILES = f"(SELECT DISTINCT {sq.strip('file')} AS file FROM sheet_rows WHERE coalesce({sq.strip('file')}, '') <> '')"
_FBASE = "regexp_extract(file, '[^/]*$')"


def media_bundle_sql(file: str) -> str:
    """CASE expression choosing the media bundle of a file cell."""
    base = f"regexp_extract({file}, '[^/]*$')"
    return (f"CASE WHEN starts_with({file}, 'https://www.youtube.com/') OR starts_with({file}, 'https://vimeo.com/') "
            "THEN 'remote_video' "
            f"WHEN {_ext(base)} IN ('jpg', 'jpeg', 'png', 'gif') THEN 'image' "
            f"WHEN {_ext(base)} IN ('tif', 'tiff', 'jp2') THEN 'file' "
            f"WHEN {_ext(base)} IN ('pdf', 'docx', 'doc', 'txt') THEN 'document' "
            f"WHEN {_ext(base)} IN ('mp3', 'wav', 'aac') THEN 'audio' "
            f"WHEN {_ext(base)} IN ('mp4', 'mov') THEN 'video' ELSE 'file' END")


CLASSIFY_MEDIA_BUNDLE_SQL = f"SELECT file, {media_bundle_sql('file')} AS media_bundle FROM {_FILES}"


ASSIGN_MODELS_SQL = (
    "WITH m AS (SELECT name, min(term_id) AS tid FROM vocab_terms WHERE vocab = 'models' GROUP BY name) "
    f"SELECT f.file, m.tid AS model_tid FROM (SELECT file, CASE "
    f"WHEN {_ext(_FBASE)} IN ('jpg', 'png', 'tif', 'tiff', 'jp2') THEN 'Image' "
    f"WHEN {_ext(_FBASE)} IN ('pdf', 'docx') THEN 'Digital Document' "
    f"WHEN {_ext(_FBASE)} IN ('mp3', 'wav') THEN 'Audio' WHEN {_ext(_FBASE)} IN ('mp4', 'mov') THEN 'Video' "
    f"ELSE 'Binary' END AS model FROM {_FILES}) f LEFT JOIN m ON m.name = f.model")

TRUNCATE_VALUES_SQL = (f"SELECT sheet, row_no, substr(title, 1, 255) AS title, list_transform(string_split(field_identifier, '|'), "
                       f"lambda x: substr(x, 1, 64)) AS field_identifier FROM {_ROWS}")

DECODE_TEXT_FIELDS_SQL = (
    f"SELECT sheet, row_no, CASE WHEN coalesce({sq.strip('field_identifier')}, '') <> '' THEN "
    "list_filter(list_filter(string_split(field_identifier, '|'), lambda x: x <> ''), "
    "lambda x, i: list_position(list_filter(string_split(field_identifier, '|'), lambda y: y <> ''), x) = i) END "
    "AS field_identifier, "
    f"CASE WHEN coalesce({sq.strip('field_description')}, '') <> '' THEN "
    "[{'value': field_description, 'format': 'basic_html'}] END AS field_description FROM " + _ROWS)

DECODE_MEDIA_TRACKS_SQL = (
    "WITH t AS (SELECT sheet, row_no, media_track, list_transform(list_filter(string_split(media_track, '|'), "
    "lambda x: len(string_split(x, ':')) >= 4), lambda x: {'label': split_part(x, ':', 1), 'kind': split_part(x, ':', 2), "
    "'srclang': split_part(x, ':', 3), 'file_path': array_to_string(string_split(x, ':')[4:], ':')}) AS l "
    f"FROM {_ROWS}) SELECT sheet, row_no, CASE WHEN coalesce({sq.strip('media_track')}, '') <> '' THEN "
    "list_filter(l, lambda x, i: list_position(l, x) = i) END AS tracks FROM t")

_INT = "'-?[0-9]+'"


def _int_parts_sql(c: str) -> str:
    return (f"CASE WHEN {sq.non_blank(c)} THEN list_filter({sq.dedupe(f'list_transform(list_filter({sq.stripped_parts(c)}, lambda x: regexp_full_match(x, {_INT})), lambda x: TRY_CAST(x AS BIGINT))')}, "
            f"lambda x: x IS NOT NULL) END")


DECODE_NUMBERS_SQL = (
    f"SELECT sheet, row_no, {_int_parts_sql('field_page_count')} AS page_count, {_int_parts_sql('field_weight')} AS weight, "
    f"list_concat(coalesce(list_filter({sq.stripped_parts('field_page_count')}, lambda x: NOT regexp_full_match(x, {_INT})), []), "
    f"coalesce(list_filter({sq.stripped_parts('field_weight')}, lambda x: NOT regexp_full_match(x, {_INT})), []))::VARCHAR[] AS invalid "
    f"FROM (SELECT DISTINCT sheet, row_no, field_page_count, field_weight FROM sheet_rows)")

DECODE_ENUMS_SQL = (
    "WITH a AS (SELECT coalesce(any_value(allowed_values), []::VARCHAR[]) AS av FROM field_specs "
    "WHERE field_name = 'field_rights' AND bundle = 'repository_item'), "
    f"p AS (SELECT sheet, row_no, field_rights, {sq.stripped_parts('field_rights')} AS ps "
    "FROM (SELECT DISTINCT sheet, row_no, field_rights FROM sheet_rows)) "
    f"SELECT sheet, row_no, CASE WHEN {sq.non_blank('field_rights')} THEN list_filter(ps, lambda x: list_contains(av, x)) END AS rights, "
    "coalesce(list_filter(ps, lambda x: NOT list_contains(av, x)), []::VARCHAR[]) AS rejected FROM p, a")

_PAIRS = ("list_transform(list_filter(list_transform(string_split(field_coordinates, '|'), "
          f"lambda x: regexp_replace({sq.strip('x')}, '^\\\\', '')), lambda x: contains(x, ',')), "
          f"lambda x: {{'lat': {sq.strip('split_part(x, chr(44), 1)')}, "
          f"'lng': {sq.strip('substr(x, strpos(x, chr(44)) + 1)')}}})")
DECODE_GEOLOCATIONS_SQL = (
    f"SELECT sheet, row_no, CASE WHEN {sq.non_blank('field_coordinates')} THEN {sq.dedupe(_PAIRS)}[1:2] END AS coordinates "
    "FROM (SELECT DISTINCT sheet, row_no, field_coordinates FROM sheet_rows)")

_LINKS = ("list_transform(list_filter(string_split(field_related_link, '|'), lambda x: " + sq.strip('x') + " <> ''), "
          "lambda x: {'uri': CASE WHEN contains(x, '%%') THEN split_part(x, '%%', 1) ELSE x END, "
          "'title': coalesce(nullif(CASE WHEN contains(x, '%%') THEN substr(x, strpos(x, '%%') + 2) END, ''), "
          "CASE WHEN contains(x, '%%') THEN split_part(x, '%%', 1) ELSE x END)})")
DECODE_LINKS_SQL = (
    f"SELECT sheet, row_no, CASE WHEN {sq.non_blank('field_related_link')} THEN {sq.dedupe(_LINKS)} END AS links "
    "FROM (SELECT DISTINCT sheet, row_no, field_related_link FROM sheet_rows)")

_AUTH = ("list_transform(list_filter(string_split(field_authority, '|'), lambda x: " + sq.strip('x') + " <> ''), "
         "lambda x: {'source': split_part(x, '%%', 1), 'uri': coalesce(string_split(x, '%%')[2], ''), "
         "'title': coalesce(array_to_string(string_split(x, '%%')[3:], '%%'), '')})")
DECODE_AUTHORITY_LINKS_SQL = (
    f"SELECT sheet, row_no, CASE WHEN {sq.non_blank('field_authority')} THEN {sq.dedupe(_AUTH)} END AS authority "
    "FROM (SELECT DISTINCT sheet, row_no, field_authority FROM sheet_rows)")

_RELS = (f"list_transform(list_filter({sq.stripped_parts('field_linked_agent')}, lambda x: len(string_split(x, ':')) >= 3), "
         "lambda x: {'rel_type': split_part(x, ':', 1) || ':' || split_part(x, ':', 2), "
         "'target': array_to_string(string_split(x, ':')[3:], ':')})")
DECODE_TYPED_RELATIONS_SQL = f"""WITH {sq.KEPT},
{sq.term_lookup(AGENT_VOCABS)},
r AS (SELECT DISTINCT sheet, row_no, field_linked_agent FROM kept),
l AS (SELECT sheet, row_no, {sq.dedupe(_RELS)} AS l FROM r),
u AS (SELECT sheet, row_no, generate_subscripts(l, 1) AS pos, unnest(l) AS rt FROM l),
v AS (SELECT sheet, row_no, pos, rt.rel_type AS rel_type, rt.target AS value FROM u),
vk AS (SELECT *, {sq.value_key('value', AGENT_VOCABS)} FROM v),
res AS (SELECT vk.sheet, vk.row_no, list({{'rel_type': vk.rel_type, 'target_id': lk.term_id}} ORDER BY vk.pos) AS agents
        FROM vk JOIN lk ON vk.kind = lk.kind AND vk.voc = lk.voc AND vk.k = lk.k GROUP BY vk.sheet, vk.row_no)
SELECT r.sheet, r.row_no, coalesce(res.agents, []) AS agents FROM r LEFT JOIN res USING (sheet, row_no)"""
