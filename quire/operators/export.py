"""Exports: flattening records into sheet columns and writing CSV with
optional label and cardinality rows after the header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import all_digits, strip
from quire.operators.fields import encode_geolocations, encode_links, encode_typed_relations, encode_values
from quire.operators.terms import encode_references


def utc_text(c: str | Column, session_tz: str = "UTC") -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS+00:00`` whatever the session
    time zone."""
    col = F.col(c) if isinstance(c, str) else c
    utc = F.to_utc_timestamp(col, session_tz) if session_tz != "UTC" else col
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def export_nodes(nodes: DataFrame, terms: DataFrame, bundle: str | None = "repository_item",
                 session_tz: str = "UTC") -> DataFrame:
    """Records of one bundle flattened to text: base columns, times as UTC
    text, member IDs, subjects as ``vocab:name`` (dangling IDs dropped),
    dates and coordinates joined by '|'."""
    picked = nodes if bundle is None else nodes.filter(F.col("bundle") == bundle)
    subjects = encode_references(picked.select("node_id", "field_subject"), "field_subject", terms)
    return (picked.join(subjects, "node_id", "left")
            .select("node_id", "title", "url_alias", "langcode", "uuid", "uid",
                    utc_text("created", session_tz).alias("created"),
                    utc_text("changed", session_tz).alias("changed"),
                    encode_values("member_of").alias("field_member_of"),
                    F.coalesce("text", F.lit("")).alias("field_subject"),
                    encode_values("field_edtf_date").alias("field_edtf_date"),
                    encode_geolocations("field_coordinates").alias("field_coordinates")))


def export_view(nodes: DataFrame, predicate: Column, fields: Sequence[str] = ("field_identifier",)) -> DataFrame:
    """Records chosen by a predicate, one row per node ID, with only
    ``node_id`` and ``title`` fixed plus the requested fields as text."""
    chosen = nodes.filter(predicate).dropDuplicates(["node_id"])
    return chosen.select("node_id", "title", *[encode_values(f).alias(f) for f in fields])


TERM_NAMES, TERM_IDS = "name", "tid"


def export_fields(nodes: DataFrame, fields: Sequence[str], specs: DataFrame, terms: DataFrame,
                  term_mode: str = TERM_NAMES, bundle: str = "repository_item") -> DataFrame:
    """``node_id`` and any ``fields`` as sheet text, each encoded as the type in its definition asks.

    Terms print as ``vocab:name``, or as IDs with ``TERM_IDS``; by name, IDs of no term are
    left out. All references of all fields are looked up in one join."""
    kinds = {r.field_name: (r.field_type, r.target_type) for r in
             specs.where(F.col("bundle") == bundle).select("field_name", "field_type", "target_type").collect()}
    if unknown := [f for f in fields if f not in kinds or f not in nodes.columns]:
        raise ValueError(f"no definition or column for {unknown}")
    named = [f for f in fields if term_mode == TERM_NAMES and kinds[f][1] == "taxonomy_term"]
    plain = {"link": encode_links, "geolocation": encode_geolocations, "typed_relation": encode_typed_relations}
    texts = {f: plain.get(kinds[f][0], encode_values)(f) for f in fields if f not in named}
    if not named:
        return nodes.select("node_id", *[texts[f].alias(f) for f in fields])

    def uses(name: str) -> Column:
        typed = kinds[name][0] == "typed_relation"
        return F.transform(name, lambda x, i: F.struct(
            F.lit(name).alias("field"), i.alias("pos"),
            (F.concat(x["rel_type"], F.lit(":")) if typed else F.lit("")).alias("before"),
            (x["target_id"] if typed else x).cast("string").try_cast("long").alias("term_id")))

    none = F.array().cast("array<struct<field:string,pos:int,before:string,term_id:bigint>>")
    found = (nodes.select("node_id", F.inline(F.concat(*[F.coalesce(uses(f), none) for f in named])))
             .join(terms.select("term_id", F.concat_ws(":", "vocab", "name").alias("label")), "term_id"))
    lists = found.groupBy("node_id").agg(*[F.array_join(F.transform(F.array_sort(F.collect_list(F.when(
        F.col("field") == f, F.struct("pos", F.concat("before", "label").alias("text"))))), lambda x: x["text"]), "|")
        .alias(f"_{f}") for f in named])
    texts |= {f: F.coalesce(f"_{f}", F.lit("")) for f in named}
    return nodes.join(lists, "node_id", "left").select("node_id", *[texts[f].alias(f) for f in fields])


def listed_nodes(rows: DataFrame, nodes: DataFrame, column: str = "node_id") -> tuple[DataFrame, DataFrame]:
    """The nodes that cells name by number or URL alias, each once, and the cells that name none."""
    cells = rows.select(strip(column).alias("cell")).where("cell <> ''").distinct()
    by_alias = nodes.where("url_alias IS NOT NULL").groupBy(F.col("url_alias").alias("cell")).agg(F.min("node_id").alias("_alias"))
    named = cells.join(by_alias, "cell", "left").withColumn("_id", F.when(
        all_digits("cell"), F.col("cell").try_cast("long")).otherwise(F.col("_alias")))
    missed = named.join(nodes.select(F.col("node_id").alias("_id")), "_id", "left_anti").select("cell")
    return nodes.join(named.select(F.col("_id").alias("node_id")).distinct(), "node_id", "left_semi"), missed


def meta_rows(specs: DataFrame, bundle: str) -> DataFrame:
    """``kind, field_name, value``: each field's label and cardinality
    (-1 printed ``unlimited``)."""
    s = specs.filter(F.col("bundle") == bundle).dropDuplicates(["bundle", "field_name"])
    card = F.when(F.col("cardinality") == -1, F.lit("unlimited")).otherwise(F.col("cardinality").cast("string"))
    return (s.select(F.lit("label").alias("kind"), "field_name", F.col("label").alias("value"))
            .unionByName(s.select(F.lit("cardinality").alias("kind"), "field_name", card.alias("value"))))


def write_sheet(df: DataFrame, path: str, meta: DataFrame | None = None, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV that ``read_sheet_files`` reads back, sorted by
    ``order_by`` if given. When ``meta`` (``kind, field_name, value``) is given,
    its label and cardinality rows come first, in a part file of their own.
    Every part file carries the header."""
    cols = df.columns
    body = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    body = body.select(*[F.col(c).cast("string").alias(c) for c in cols])
    if meta is not None:
        first = (meta.groupBy("kind").pivot("field_name", cols).agg(F.first("value"))
                 .coalesce(1).sortWithinPartitions(F.desc("kind")))
        body = first.select(*cols).unionByName(body)
    (body.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def distinct_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """The first copy of each key by ``order`` (an aggregate, so copies of
    one key are combined on the map side)."""
    return df.groupBy(key).agg(F.min_by(F.struct(*df.columns), F.col(order)).alias("_r")).select("_r.*")
