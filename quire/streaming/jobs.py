"""Restart-safe streams.

Both streams keep their progress in a checkpoint folder and write each
micro-batch's output with ``foreachBatch`` into a folder named by the batch
ID, overwriting it. A batch replayed after a failure therefore replaces its
own output instead of adding to it, and the final tables read the latest
value per key across batches.

The streaming state holds one row per node or per seen sheet row and key, so
it grows with the input; for large inputs keep it in RocksDB
(``make_session(stream_state_on_disk=True)`` or the equivalent setting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import strip
from quire.functions.values import coordinate_valid, edtf_valid
from quire.functions.text import split_parts

LEDGER_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("job", T.StringType()),
    T.StructField("parent_key", T.StringType()), T.StructField("parent_node_id", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("node_id", T.LongType()),
    T.StructField("host", T.StringType())])


def _batch_writer(out_dir: str, enrich=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = enrich(batch) if enrich is not None else batch
        out.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")
    return write


def _source(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def start_created_nodes(spark: SparkSession, ledger_dir: str, nodes: DataFrame, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream ledger files; keep, per node that exists, the earliest entry
    time seen so far (streaming aggregate state, one row per node), and
    write every changed node with its title. Each trigger takes all new
    files unless ``max_files_per_trigger`` bounds the micro-batch."""
    entries = _source(spark, LEDGER_SCHEMA, max_files_per_trigger).parquet(ledger_dir)
    live = entries.join(nodes.select("node_id"), "node_id", "left_semi")
    firsts = live.groupBy("node_id").agg(F.min("ts").alias("first_ts"))
    titles = nodes.select("node_id", "title")
    writer = (firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir, lambda b: b.join(titles, "node_id"))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_created_nodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final result: one row per node with its title and earliest entry time."""
    emitted = spark.read.parquet(out_dir)
    return emitted.groupBy("node_id").agg(F.min("first_ts").alias("first_ts"), F.first("title").alias("title")) \
        .select("node_id", "title", "first_ts")


def _row_errors(rows: DataFrame) -> DataFrame:
    """Row-local errors: an invalid EDTF date or coordinate part."""
    def any_bad(column, valid):
        parts = F.filter(F.transform(split_parts(column), strip), lambda x: x != "")
        return F.coalesce(F.exists(parts, lambda x: ~valid(x)), F.lit(False))
    return rows.withColumn("_local_error",
                           any_bad("field_edtf_date", edtf_valid) | any_bad("field_coordinates", coordinate_valid))


def start_sheet_validation(spark: SparkSession, sheet_dir: str, schema: T.StructType, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Validate sheet rows as they arrive.

    Copies of a row are dropped with streaming de-duplication on
    ``(sheet, row_no)``; kept rows are then counted per ``(sheet, key)``
    together with their row-local errors. A key on two or more rows makes
    all of them errors, even when the repeat arrives in a later batch.
    """
    rows = (_source(spark, schema, max_files_per_trigger)
            .parquet(sheet_dir).select("sheet", "row_no", "id", "field_edtf_date", "field_coordinates")
            .dropDuplicates(["sheet", "row_no"]))
    key = strip("id")
    # Rows that are not kept have a null key and count as none: a sheet without others is still reported.
    keyed = rows.withColumn("key", F.when((key != "") & ~key.startswith("#"), key))
    error = F.col("key").isNotNull() & F.col("_local_error")
    per_key = (_row_errors(keyed).groupBy("sheet", "key")
               .agg(F.count("key").alias("n"), F.sum(error.cast("long")).alias("e")))
    writer = (per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sheet_validation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running result per sheet: kept rows and rows with an error."""
    latest = (spark.read.parquet(out_dir).groupBy("sheet", "key")
              .agg(F.max_by(F.struct("n", "e"), "_batch").alias("v")).select("sheet", "v.n", "v.e"))
    return latest.groupBy("sheet").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(F.col("e"))).cast("long").alias("n_error_rows"))
