"""Text helpers for sheet cells: trimming, cleaning, splitting, normalising."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBDELIMITER = "|"

# Curly quotes and their straight replacements: left/right single, left/right double.
CURLY_QUOTES = "‘’“”"
STRAIGHT_QUOTES = "''\"\""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove outer white space, newlines and tabs included (``trim`` only
    removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """NULL or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def non_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def blank_to_null(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s != "", s)


def all_digits(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(r"^[0-9]+$"), F.lit(False))


def clean_cell(c: str | Column, subdelimiter: str = SUBDELIMITER, *, smart_quotes: bool = True,
               inside_spaces: bool = True, outside: bool = True) -> Column:
    """Clean one sheet cell.

    Curly quotes become straight ones, runs of spaces become one space, and
    outer white space (newlines included) and outer subdelimiters are removed
    together, so cleaning twice gives the same text. NULL stays NULL. Each
    step can be skipped.
    """
    out = col(c)
    if smart_quotes:
        out = F.translate(out, CURLY_QUOTES, STRAIGHT_QUOTES)
    if inside_spaces:
        out = F.regexp_replace(out, " {2,}", " ")
    if outside:
        d = re.escape(subdelimiter)
        out = F.regexp_replace(out, rf"^(?:\s|{d})+|(?:\s|{d})+$", "")
    return out


def split_parts(c: str | Column, delimiter: str = SUBDELIMITER, limit: int = -1) -> Column:
    """Split on a literal delimiter (no escaping exists in sheets)."""
    return F.split(col(c), re.escape(delimiter), limit)


def trimmed_parts(c: str | Column, delimiter: str = SUBDELIMITER) -> Column:
    """Parts of a multi-valued cell, each stripped, blanks dropped."""
    return F.filter(F.transform(split_parts(c, delimiter), strip), lambda x: x != "")


def normalize_name(c: str | Column) -> Column:
    """Key for matching names: lower case, every run of characters that are
    not Unicode letters or digits becomes one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(col(c)), r"[^\p{L}\p{N}]+", " "))


def basename(c: str | Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col(c), r"([^/]*)$", 1)


def stem(c: str | Column) -> Column:
    """A file name without its last extension (the whole name if none)."""
    name = col(c)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def extension(c: str | Column) -> Column:
    """Text after the last '.', as written; '' if there is none."""
    name = col(c)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit(""))


def dedupe(arr: Column) -> Column:
    """Drop later repeats, keeping first occurrences in order."""
    return F.array_distinct(arr)
