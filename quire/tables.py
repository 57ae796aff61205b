"""Loading the catalogue tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
return lazy DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHEET_TABLES = ("sheet_rows", "update_rows", "term_rows", "redirect_rows")
CATALOG_TABLES = ("catalog_nodes", "catalog_media", "catalog_files", "vocab_terms",
                  "field_specs", "id_ledger", "url_redirects")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalog:
    """The catalogue a change applies to: nodes, media, files and terms."""

    nodes: DataFrame
    media: DataFrame
    files: DataFrame
    terms: DataFrame

    @staticmethod
    def load(spark: SparkSession, root: str) -> "Catalog":
        return Catalog(
            nodes=read_table(spark, root, "catalog_nodes"),
            media=read_table(spark, root, "catalog_media"),
            files=read_table(spark, root, "catalog_files"),
            terms=read_table(spark, root, "vocab_terms"),
        )
