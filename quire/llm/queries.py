"""The operators applied to the tables of a folder, each ``(spark, root)``.

The operators return texts, ids and spans; where a job only has to tell whether
two runs agree, the functions here reduce them to counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (byte_dedup, exact_dedup, jaccard_join, language_id, line_dedup, near_dedup, neighbours, packing,
                       passage_dedup, pieces, whitening)
from quire.session import work_path
from quire.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id, folds: int):
    """Which of ``folds`` parts a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the same text but for white space, deduplicated into a new index."""
    index = exact_dedup.DigestIndex(spark, work_path(spark, "index"))
    return exact_dedup.deduplicate(read_table(spark, root, "documents"), index)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    learned = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), learned).drop("text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by shingles of four words that they have in common."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=4)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without runs of lines that occur earlier."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeats(docs).select("doc_id", "n_lines", "n_removed",
                                                  F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passage_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                                     F.sha2(words, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                  F.sha2("kept", 256).alias("kept_sha256"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to pieces and decoded again: counts and digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_documents(read_table(spark, root, "documents"), model)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                             "ids")
    return (pieces.decode_documents(digests, model)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the documents lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by shingles of five words that they have in common."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding projected onto the 16 leading components, each of variance 1."""
    return whitening.whiten(read_table(spark, root, "embeddings"))
