"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new
documents is grouped by digest, matched against the index with a sort-merge
anti-join that leaves the index where it lies, and what is new is appended."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import work_path

SPACES = " \t\n\x0b\x0c\r"
INDEX_SCHEMA = "digest binary, keep_id long, n_chars long"
#: Parts into which the copies of one text are spread.
SALTS = 1024


class DigestIndex:
    """A digest index stored in a folder; opening the same folder again goes on
    with what it holds. ``buckets`` must stay the same for a folder."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, n_chars BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add rows; one task writes each bucket, so an append adds one file to it."""
        (rows.select("digest", "keep_id", "n_chars").repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)


def normalised(text):
    """Text without any white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide which documents stay, and add the new texts to the index.

    Texts are equal when they are equal without white space. Of equal new
    texts, the longest in code points stays, then the smallest ``doc_id`` (a
    null one last, and one of several identical rows). A text that the index
    holds already keeps the document that brought it in.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size`` (equal
    texts in this batch), ``kept`` and ``text_sha256``."""
    spark = docs.sparkSession
    digests = work_path(spark, "digests")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
                 F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                 F.monotonically_increasing_id().alias("row"))
     .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
     .write.parquet(digests))
    rows = spark.read.parquet(digests)
    # The best row of each text. Copies meet in salted parts first, so that a
    # text with very many copies is never gathered in one place.
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                    "doc_id", "row")
    parts = rows.groupBy("digest", "salt").agg(F.min(best).alias("best"), F.count("*").alias("copies"))
    groups = parts.groupBy("digest").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"),
                                         F.collect_list("salt").alias("salts"))
    fresh = groups.hint("merge").join(index.read(), "digest", "left_anti")
    found = work_path(spark, "texts")
    (groups.join(fresh.select("digest", F.lit(True).alias("fresh")), "digest", "left")
     .write.parquet(found))
    groups = spark.read.parquet(found)
    index.append(groups.where("fresh").select("digest", F.col("best.doc_id").alias("keep_id"),
                                              (-F.col("best.shortness")).alias("n_chars")))
    decided = (groups.join(index.read().select("digest", "keep_id"), "digest")
               .select("digest", "keep_id", "group_size", F.explode("salts").alias("salt"),
                       F.when(F.col("fresh"), F.col("best.row")).alias("keep_row")))
    return (rows.join(decided, ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
