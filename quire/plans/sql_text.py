"""Fragments for the DuckDB SQL that states what several jobs return.

The jobs themselves never run this SQL; tests run it with DuckDB over the
same Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Remove outer white space (newlines and tabs included)."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def clean(x: str) -> str:
    """Straight quotes, single inner spaces, no outer white space or '|'."""
    quotes = "translate({x}, '‘’“”', '''''\"\"')".format(x=x)
    return rf"regexp_replace(regexp_replace({quotes}, ' {{2,}}', ' ', 'g'), '^(\s|\|)+|(\s|\|)+$', '', 'g')"


def norm(x: str) -> str:
    """Name key: lower case, runs of non-letters/digits as one space, trimmed."""
    return rf"trim(regexp_replace(lower({x}), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"


def digits(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]+'), false)"


KEPT = f"""kept AS (
  SELECT DISTINCT *, {strip('id')} AS key FROM sheet_rows
  WHERE coalesce({strip('id')}, '') <> '' AND NOT starts_with({strip('id')}, '#')
)"""


def term_lookup(vocabs: tuple[str, ...]) -> str:
    """CTE ``lk(kind, voc, k, term_id, n_tied, label)`` as in the term resolver."""
    v = ", ".join(f"'{x}'" for x in vocabs)
    return f"""tv AS (SELECT term_id, vocab, name, uri, vocab || ':' || name AS label, {norm('name')} AS nm
         FROM vocab_terms WHERE vocab IN ({v})),
lk AS (
  SELECT 'id' AS kind, '' AS voc, CAST(term_id AS VARCHAR) AS k, term_id, 1 AS n_tied, label FROM tv
  UNION ALL SELECT 'uri', '', uri, min(term_id), count(*), arg_min(label, term_id) FROM tv
    WHERE uri IS NOT NULL GROUP BY uri
  UNION ALL SELECT 'name', vocab, nm, min(term_id), count(*), arg_min(label, term_id) FROM tv GROUP BY vocab, nm
  UNION ALL SELECT 'name', '*', nm, min(term_id), count(*), arg_min(label, term_id) FROM tv GROUP BY nm
)"""


def value_key(x: str, vocabs: tuple[str, ...]) -> str:
    """``kind, voc, k`` select-list items for a value column."""
    v = ", ".join(f"'{x}'" for x in vocabs)
    has_prefix = f"(contains({x}, ':') AND split_part({x}, ':', 1) IN ({v}))"
    kind = f"CASE WHEN {digits(x)} THEN 'id' WHEN regexp_matches({x}, '^https?://') THEN 'uri' ELSE 'name' END"
    return (f"{kind} AS kind, "
            f"CASE WHEN {kind} <> 'name' THEN '' WHEN {has_prefix} THEN split_part({x}, ':', 1) ELSE '*' END AS voc, "
            f"CASE WHEN {kind} = 'id' THEN CAST(TRY_CAST({x} AS BIGINT) AS VARCHAR) "
            f"WHEN {kind} = 'uri' THEN {x} "
            f"ELSE {norm(f'CASE WHEN {has_prefix} THEN substr({x}, strpos({x}, chr(58)) + 1) ELSE {x} END')} END AS k")


def parts(table: str, column: str, cols: str = "sheet, row_no") -> str:
    """Select of ``cols, pos (1-based), value`` over the '|'-parts of a column."""
    return (f"SELECT {cols}, generate_subscripts(string_split({column}, '|'), 1) AS pos, "
            f"unnest(string_split({column}, '|')) AS value FROM {table} WHERE {column} IS NOT NULL")


def dedupe(lst: str) -> str:
    """A list without later repeats, first occurrences kept in order."""
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


def stripped_parts(column: str, delimiter: str = "|") -> str:
    """The '|'-parts of a cell, each stripped, empty parts dropped."""
    return f"list_filter(list_transform(string_split({column}, '{delimiter}'), lambda x: {strip('x')}), lambda x: x <> '')"


def non_blank(x: str) -> str:
    return f"coalesce({strip(x)}, '') <> ''"
