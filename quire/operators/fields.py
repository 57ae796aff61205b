"""Typed field decoding and encoding.

Decoding turns a delimited text cell into a typed array column in one
projection (no shuffle); encoding is the inverse. ``NULL`` (not supplied)
stays distinct from ``[]`` (cleared).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import SUBDELIMITER, all_digits, basename, col, split_parts, strip

TRACK_FIELDS = ("label", "kind", "srclang", "file_path")


def cap(arr: Column, cardinality: int) -> Column:
    """First ``cardinality`` values (-1 means unlimited)."""
    return arr if cardinality is None or cardinality < 0 else F.slice(arr, 1, cardinality)


@dataclass(frozen=True)
class FieldLimits:
    """How many values fields hold and how long each may be, from their definitions.
    A field without a definition has no limit."""

    values: Mapping[str, int] = field(default_factory=dict)
    length: Mapping[str, int] = field(default_factory=dict)

    @staticmethod
    def of(specs: DataFrame, bundle: str = "repository_item") -> FieldLimits:
        rows = specs.filter(F.col("bundle") == bundle).select("field_name", "cardinality", "max_length").collect()
        return FieldLimits({r.field_name: r.cardinality for r in rows if r.cardinality is not None},
                           {r.field_name: r.max_length for r in rows if r.max_length is not None})

    def cap(self, arr: Column, name: str) -> Column:
        return cap(arr, self.values.get(name, -1))

    def cut(self, text: Column, name: str) -> Column:
        return F.substring(text, 1, self.length[name]) if name in self.length else text


def truncate_each(arr: Column, max_length: int) -> Column:
    return F.transform(arr, lambda x: F.substring(x, 1, max_length))


def decode_text(c: str | Column, delimiter: str = SUBDELIMITER, drop_empty: bool = True) -> Column:
    """Split on the subdelimiter without trimming; empty parts dropped;
    first occurrences kept. Blank cell gives NULL."""
    cell = col(c)
    parts = split_parts(cell, delimiter)
    if drop_empty:
        parts = F.filter(parts, lambda x: x != "")
    return F.when(F.coalesce(strip(cell), F.lit("")) != "", F.array_distinct(parts))


def decode_formatted(c: str | Column, text_format: str = "basic_html", cardinality: int = 1,
                     delimiter: str = SUBDELIMITER) -> Column:
    """Formatted text: ``{value, format}`` per value. With cardinality 1 the
    whole cell is one value (it may contain the delimiter)."""
    cell = col(c)
    values = F.array(cell) if cardinality == 1 else split_parts(cell, delimiter)
    return F.when(F.coalesce(strip(cell), F.lit("")) != "",
                  F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(text_format).alias("format"))))


def decode_integers(c: str | Column, delimiter: str = SUBDELIMITER) -> tuple[Column, Column]:
    """``(values, invalid)``: stripped parts that are an optional '-' and
    digits, cast to bigint and de-duplicated after the cast; and the
    rejected non-empty parts in order."""
    parts = F.filter(F.transform(split_parts(col(c), delimiter), strip), lambda x: x != "")
    ok = lambda x: x.rlike(r"^-?[0-9]+$")
    values = F.array_distinct(F.transform(F.filter(parts, ok), lambda x: x.try_cast("long")))
    values = F.filter(values, lambda x: x.isNotNull())
    invalid = F.filter(parts, lambda x: ~ok(x))
    return values, invalid


def decode_enums(c: str | Column, allowed: Column, delimiter: str = SUBDELIMITER) -> tuple[Column, Column]:
    """``(kept, rejected)``: stripped parts that are exact members of the
    ``allowed`` array column, and the other non-empty parts."""
    parts = F.filter(F.transform(split_parts(col(c), delimiter), strip), lambda x: x != "")
    kept = F.filter(parts, lambda x: F.array_contains(allowed, x))
    rejected = F.filter(parts, lambda x: ~F.array_contains(allowed, x))
    return kept, rejected


def decode_geolocations(c: str | Column, cardinality: int = -1, delimiter: str = SUBDELIMITER) -> Column:
    """``array<struct<lat,lng>>`` of text, keeping sign and trailing zeros.

    A leading backslash is removed, each part split at the first ',', both
    sides stripped; parts without ',' are dropped; de-duplicated, capped.
    """
    parts = F.transform(split_parts(col(c), delimiter), lambda x: F.regexp_replace(strip(x), r"^\\", ""))
    pairs = F.transform(F.filter(parts, lambda x: x.contains(",")),
                        lambda x: F.struct(strip(F.substring_index(x, ",", 1)).alias("lat"),
                                           strip(F.regexp_extract(x, r"^[^,]*,(.*)$", 1)).alias("lng")))
    return cap(F.array_distinct(pairs), cardinality)


def decode_links(c: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """``array<struct<uri,title>>``; split at the first '%%'; an empty or
    absent title defaults to the URI. De-duplicated in order."""
    parts = F.filter(split_parts(col(c), delimiter), lambda x: strip(x) != "")

    def one(x):
        uri = F.when(x.contains("%%"), F.substring_index(x, "%%", 1)).otherwise(x)
        title = F.when(x.contains("%%"), F.regexp_extract(x, r"^.*?%%(.*)$", 1))
        return F.struct(uri.alias("uri"), F.coalesce(F.nullif(title, F.lit("")), uri).alias("title"))
    return F.array_distinct(F.transform(parts, one))


def decode_authority_links(c: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """``array<struct<source,uri,title>>``; a missing title is ''."""
    parts = F.filter(split_parts(col(c), delimiter), lambda x: strip(x) != "")

    def one(x):
        p = F.split(x, "%%", 3)
        return F.struct(F.try_element_at(p, F.lit(1)).alias("source"),
                        F.coalesce(F.try_element_at(p, F.lit(2)), F.lit("")).alias("uri"),
                        F.coalesce(F.try_element_at(p, F.lit(3)), F.lit("")).alias("title"))
    return F.array_distinct(F.transform(parts, one))


def decode_media_tracks(c: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """``array<struct<label,kind,srclang,file_path>>``: split on ':' into at
    most four pieces (the path keeps its colons); shorter parts dropped."""
    split4 = F.transform(split_parts(col(c), delimiter), lambda x: F.split(x, ":", 4))
    full = F.filter(split4, lambda p: F.size(p) == 4)
    return F.array_distinct(F.transform(full, lambda p: F.struct(
        *[F.try_element_at(p, F.lit(i + 1)).alias(n) for i, n in enumerate(TRACK_FIELDS)])))


def split_typed_relations(c: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """``array<struct<rel_type,target>>``: stripped parts with at least three
    ':'-parts; the first two form the relation, the rest (colons kept) is
    the target. De-duplicated before any resolution."""
    parts = F.filter(F.transform(split_parts(col(c), delimiter), strip), lambda x: x != "")
    full = F.filter(parts, lambda x: F.size(F.split(x, ":")) >= 3)
    return F.array_distinct(F.transform(full, lambda x: F.struct(
        F.concat_ws(":", F.try_element_at(F.split(x, ":", 3), F.lit(1)), F.try_element_at(F.split(x, ":", 3), F.lit(2)))
        .alias("rel_type"),
        F.try_element_at(F.split(x, ":", 3), F.lit(3)).alias("target"))))


def decode_paragraphs(c: str | Column, field_order: Sequence[str], outer_delimiter: str = SUBDELIMITER,
                      inner_delimiter: str = ":", cardinality: int = -1) -> Column:
    """Sub-records: each outer part is split with the paragraph's own inner
    delimiter and zipped with ``field_order`` (the shorter wins; missing
    slots are NULL). Capped, not de-duplicated."""
    parts = F.filter(split_parts(col(c), outer_delimiter), lambda x: strip(x) != "")
    recs = F.transform(parts, lambda x: F.struct(*[
        F.try_element_at(split_parts(x, inner_delimiter, len(field_order)), F.lit(i + 1)).alias(name)
        for i, name in enumerate(field_order)]))
    return cap(recs, cardinality)


def encode_paragraphs(arr: str | Column, field_order: Sequence[str], outer_delimiter: str = SUBDELIMITER,
                      inner_delimiter: str = ":") -> Column:
    """Inverse of ``decode_paragraphs``: empty slots stay as empty text so
    later sub-fields keep their place."""
    return F.coalesce(F.array_join(F.transform(col(arr), lambda r: F.concat_ws(
        inner_delimiter, *[F.coalesce(r[name].cast("string"), F.lit("")) for name in field_order])),
        outer_delimiter), F.lit(""))


# ---- encoders -------------------------------------------------------------

def _join(arr: Column, fn, delimiter: str = SUBDELIMITER) -> Column:
    return F.coalesce(F.array_join(F.transform(arr, fn), delimiter), F.lit(""))


def encode_values(arr: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """Plain values joined by the subdelimiter, numbers cast first; ''
    for NULL or empty."""
    return _join(col(arr), lambda x: x.cast("string"), delimiter)


def encode_geolocations(arr: str | Column) -> Column:
    return _join(col(arr), lambda x: F.concat_ws(",", x["lat"], x["lng"]))


def encode_links(arr: str | Column) -> Column:
    """``uri`` or ``uri%%title`` when the title is non-NULL and non-empty."""
    return _join(col(arr), lambda x: F.when(F.coalesce(x["title"], F.lit("")) != "",
                                            F.concat(x["uri"], F.lit("%%"), x["title"])).otherwise(x["uri"]))


def encode_authority_links(arr: str | Column) -> Column:
    """``source%%uri%%title``, omitting only a NULL title."""
    return _join(col(arr), lambda x: F.concat_ws("%%", x["source"], x["uri"], x["title"]))


def encode_media_tracks(arr: str | Column) -> Column:
    """``label:kind:lang:name`` with the track file's base name."""
    return _join(col(arr), lambda x: F.concat_ws(":", x["label"], x["kind"], x["srclang"],
                                                 basename(x["file_path"])))


def encode_typed_relations(arr: str | Column) -> Column:
    """``rel_type:target_id`` per value (no existence check)."""
    return _join(col(arr), lambda x: F.concat_ws(":", x["rel_type"], x["target_id"].cast("string")))


def digits_or_null(c: str | Column) -> Column:
    s = strip(c)
    return F.when(all_digits(s), s.try_cast("long"))


def decode_row_fields(df: DataFrame, decoders: dict[str, Column]) -> DataFrame:
    """Apply several decoders in one projection."""
    return df.withColumns(decoders)
