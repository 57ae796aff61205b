"""Paged records from folders of page images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import basename, stem
from quire.operators.files import classify_media

IGNORED = ("thumbs.db",)


def numbered_pages(files: DataFrame, path_col: str = "path") -> tuple[DataFrame, DataFrame]:
    """``path``, ``folder``, ``name`` and ``weight`` of page files, and the paths of those
    without a page number: the digits after the last '-' of the name."""
    names = files.select(F.col(path_col).alias("path"), basename(path_col).alias("name"),
                         F.regexp_extract(path_col, r"([^/]*)/[^/]*$", 1).alias("folder"))
    names = names.where(~F.lower("name").isin(*IGNORED))
    number = F.substring_index(stem("name"), "-", -1)
    found = names.withColumn("weight", F.when(number.rlike("^[0-9]+$"), number.try_cast("long")))
    return found.where("weight IS NOT NULL"), found.where("weight IS NULL").select("path")


def pages_of(parents: DataFrame, pages: DataFrame) -> DataFrame:
    """One page per parent and file in the folder that its ``id`` names exactly.

    A folder may hold a large share of all pages, and several parents may use it; the
    join is left to Spark, which splits such a folder over many tasks at run time."""
    keyed = parents.select("sheet", F.col("id").alias("folder"), "title", F.col("node_id").alias("parent_node_id"))
    return pages.join(keyed, "folder").select(
        "sheet", F.col("folder").alias("id"), "path", "weight",
        F.concat("title", F.lit(", page "), F.col("weight").cast("string")).alias("page_title"),
        classify_media("name").alias("media_bundle"), "name", "parent_node_id")
