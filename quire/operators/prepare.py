"""Preparing sheets: de-duplicating copies, dropping comments, filtering,
renaming, cleaning, defaults, templates and fingerprints.

A sheet is a DataFrame of string cells plus ``sheet`` (file name) and
``row_no`` (1-based position in its file); ``(sheet, row_no)`` names one row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import (SUBDELIMITER, basename, clean_cell, is_blank, split_parts,
                                  stem, strip)

ROW_KEY = ["sheet", "row_no"]


def distinct_rows(sheet: DataFrame, key: Iterable[str] = ROW_KEY) -> DataFrame:
    """One row per sheet position.

    Rows that share ``(sheet, row_no)`` are whole-row copies, so a
    ``distinct`` over the selected columns gives one row per position. The
    rows are hash-partitioned on the key first: the de-duplication then
    needs no shuffle of its own, and every later step keyed by the row
    (regrouping exploded cells, joining per-row results) reuses the same
    partitioning instead of shuffling again. Select the needed columns first
    so the shuffle stays narrow."""
    key = list(key)
    missing = [k for k in key if k not in sheet.columns]
    if missing:
        raise ValueError(f"rows need their key columns {missing}")
    return sheet.repartition(*key).distinct()


def distinct_cells(sheet: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct rows with only their key and those of ``columns`` that the sheet has.

    Long cells that nobody asks for don't travel: a digest of them tells rows apart."""
    kept = list(dict.fromkeys([*ROW_KEY, *(c for c in columns if c in sheet.columns)]))
    others = [c for c in sheet.columns if c not in kept]
    if not others:
        return distinct_rows(sheet.select(*kept))
    digest = F.unhex(F.md5(F.to_json(F.struct(*others))))
    return distinct_rows(sheet.select(*kept, digest.alias("_others"))).drop("_others")


def kept_rows(sheet: DataFrame, key_column: str = "id", deduplicate: bool = True) -> DataFrame:
    """Distinct rows whose key, stripped, is non-blank and not commented out
    with '#'. Adds ``key`` (the stripped key). Pass ``deduplicate=False``
    for rows that already went through ``distinct_rows``."""
    rows = (distinct_rows(sheet) if deduplicate else sheet).withColumn("key", strip(key_column))
    return rows.filter((F.col("key") != "") & ~F.col("key").startswith("#"))


def drop_comment_rows(sheet: DataFrame, first_column: str = "id") -> DataFrame:
    """Drop rows whose first cell starts with '#' (as written, no trimming)."""
    return distinct_rows(sheet).filter(F.col(first_column).isNull() | ~F.col(first_column).startswith("#"))


def slice_rows(sheet: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Keep rows ``start`` to ``stop`` (1-based, inclusive) of each sheet."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_no") >= start)
    if stop is not None:
        cond = cond & (F.col("row_no") <= stop)
    return distinct_rows(sheet).filter(cond)


def part_matches(c: str | Column, values: Iterable[str], delimiter: str = SUBDELIMITER) -> Column:
    """True when any stripped part of the cell equals one of ``values``."""
    parts = F.transform(split_parts(c, delimiter), strip)
    return F.coalesce(F.arrays_overlap(parts, F.array(*[F.lit(v) for v in values])), F.lit(False))


def parse_row_filters(rules: Iterable[str]) -> list[tuple[str, str, str]]:
    """Parse ``column:is:value`` / ``column:isnot:value`` rules."""
    parsed = []
    for rule in rules:
        column, op, value = rule.split(":", 2)
        if op not in ("is", "isnot"):
            raise ValueError(f"unknown row filter operator {op!r} in {rule!r}")
        parsed.append((column, op, value))
    return parsed


def filter_rows(sheet: DataFrame, rules: Iterable[str], delimiter: str = SUBDELIMITER) -> DataFrame:
    """Keep rows that match some ``is`` rule and no ``isnot`` rule; a rule
    matches when any sub-value equals its value."""
    parsed = parse_row_filters(rules)
    is_rules = [part_matches(c, [v], delimiter) for c, op, v in parsed if op == "is"]
    not_rules = [part_matches(c, [v], delimiter) for c, op, v in parsed if op == "isnot"]
    keep = F.lit(True)
    if is_rules:
        any_is = is_rules[0]
        for r in is_rules[1:]:
            any_is = any_is | r
        keep = any_is
    for r in not_rules:
        keep = keep & ~r
    return distinct_rows(sheet).filter(keep)


def select_columns(sheet: DataFrame, ignore: Iterable[str] = (),
                   headers: Mapping[str, str] | None = None) -> DataFrame:
    """Drop ignored columns, then rename label headers to field names."""
    out = sheet.drop(*list(ignore))
    if headers:
        present = {k: v for k, v in headers.items() if k in out.columns and k != v}
        if present:
            out = out.withColumnsRenamed(present)
    return out


def clean_values(sheet: DataFrame, columns: Iterable[str] | None = None,
                 subdelimiter: str = SUBDELIMITER, skip: Iterable[str] = ()) -> DataFrame:
    """Clean cells in one projection. ``skip`` may name ``smart_quotes``,
    ``inside_spaces`` or ``outside_spaces``."""
    skip = set(skip)
    cols = list(columns) if columns is not None else [
        f.name for f in sheet.schema.fields if f.dataType.simpleString() == "string" and f.name != "sheet"]
    return sheet.withColumns({
        c: clean_cell(c, subdelimiter, smart_quotes="smart_quotes" not in skip,
                      inside_spaces="inside_spaces" not in skip,
                      outside="outside_spaces" not in skip)
        for c in cols})


def add_field_defaults(sheet: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add constant columns the sheet lacks; an existing column wins."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in sheet.columns}
    return sheet.withColumns(missing) if missing else sheet


_TEMPLATE_VARS = ("csv_value", "filename_without_extension", "file", "weight")


def _template_expr(template: str, value: Column, row: DataFrame | None = None) -> Column:
    """Compile a template with ``$csv_value``, ``$file``,
    ``$filename_without_extension`` and ``$weight`` into a concatenation."""
    pieces: list[Column] = []
    pattern = re.compile(r"\$(" + "|".join(_TEMPLATE_VARS) + ")")
    pos = 0
    file_cell = F.coalesce(F.col("file"), F.lit(""))
    name = basename(file_cell)
    for m in pattern.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        var = m.group(1)
        if var == "csv_value":
            pieces.append(value)
        elif var == "file":
            pieces.append(file_cell)
        elif var == "filename_without_extension":
            pieces.append(F.when(name == "", F.lit("")).otherwise(stem(name)))
        elif var == "weight":
            pieces.append(F.coalesce(F.col("field_weight"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def apply_templates(sheet: DataFrame, templates: Mapping[str, str], allow_empty: bool = False,
                    subdelimiter: str = SUBDELIMITER, blank_as_null: bool = False) -> DataFrame:
    """Substitute each sub-value of a cell into its field's template and
    rejoin the parts. Blank cells stay as they are (or become NULL with
    ``blank_as_null``) unless ``allow_empty``."""
    updates = {}
    for field, template in templates.items():
        parts = split_parts(F.coalesce(F.col(field), F.lit("")), subdelimiter)
        rendered = F.array_join(F.transform(parts, lambda v: _template_expr(template, v)), subdelimiter)
        blank = F.lit(None).cast("string") if blank_as_null else F.col(field)
        updates[field] = rendered if allow_empty else F.when(~is_blank(field), rendered).otherwise(blank)
    return sheet.withColumns(updates)


def mint_identifiers(sheet: DataFrame, templates: Mapping[str, str], length: int = 5,
                     seed: str = "quire") -> DataFrame:
    """Fill ``$random_alphanumeric_string``, ``$random_number_string`` and
    ``$uuid_string`` placeholders.

    The values are derived from a hash of the seed, the row key and the
    field, so a retried or resumed run mints the same identifiers.
    """
    updates = {}
    for field, template in templates.items():
        h = F.sha2(F.concat_ws("\u0000", F.lit(seed), F.col("sheet"), F.col("row_no").cast("string"),
                               F.lit(field)), 256)
        alnum = F.substring(F.conv(F.substring(h, 1, 15), 16, 36), 1, length)
        alnum = F.lower(F.lpad(alnum, length, "0"))
        number = F.lpad(F.substring(F.conv(F.substring(h, 16, 15), 16, 10), 1, length), length, "0")
        u = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                        F.concat(F.lit("4"), F.substring(h, 14, 3)),
                        F.concat(F.substring(F.lit("89ab"), 1, 1), F.substring(h, 18, 3)),
                        F.substring(h, 21, 12))
        out = F.lit(template)
        out = F.replace(out, F.lit("$random_alphanumeric_string"), alnum)
        out = F.replace(out, F.lit("$random_number_string"), number)
        out = F.replace(out, F.lit("$uuid_string"), u)
        updates[field] = out
    return sheet.withColumns(updates)


def fingerprint_rows(sheet: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``fingerprint``: hex MD5 of the space-trimmed cells joined by one
    space, NULL cells as ''."""
    cells = [F.coalesce(F.trim(F.col(c)), F.lit("")) for c in columns]
    return sheet.withColumn("fingerprint", F.md5(F.concat_ws(" ", *cells)))


def preprocess_fields(sheet: DataFrame, functions: Mapping[str, Iterable[Callable[[Column], Column]]]
                      ) -> DataFrame:
    """Run user functions over cells, in order, before decoding. Each
    function maps a cell Column to a Column (blank and NULL cells included)."""
    updates = {}
    for field, fns in functions.items():
        out = F.col(field)
        for fn in fns:
            out = fn(out)
        updates[field] = out
    return sheet.withColumns(updates)


def per_part(fn: Callable[[Column], Column], delimiter: str = SUBDELIMITER) -> Callable[[Column], Column]:
    """Lift a per-value function to a cell of delimited values."""
    return lambda c: F.array_join(F.transform(split_parts(c, delimiter), fn), delimiter)

