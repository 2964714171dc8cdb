"""Structured Streaming jobs that keep keyed tables current as input files arrive.

The latest version of each key is held in Spark's checkpointed state store by a
streaming aggregation (update mode), so a micro-batch costs in proportion to its own
rows, not to the size of the table. Each batch's changed keys are prepared and stored
as that batch's change set (``ChangeLog``); a batch replayed after a failure rewrites
the same change set from the same state, so nothing is lost or counted twice. Every
``COMPACT_EVERY`` batches the table is compacted into a base snapshot, so reading it
costs in proportion to the table plus the recent batches. No watermark is set: late
rows are never discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.operators.records import SALE_ORDER, preprocess_sales, version_ranking
from landlens.operators.tender import tender_summary
from landlens.streaming.store import ChangeLog

# Batches written between two compactions of a streamed table.
COMPACT_EVERY = 16


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder of Parquet files, or one file)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        # The file source wants a folder or a glob; a one-character class globs one file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def sale_records_upsert(spark: SparkSession, source: DataFrame, root: str, schema: T.StructType,
                        checkpoint: str, compact_every: int = COMPACT_EVERY) -> ChangeLog:
    """Keep the prepared latest version of each sale record under ``root/records``.

    The state store holds the winning raw version per ``row_id``, ranked as in
    ``latest_versions``: a late, older version changes nothing and arrival order does
    not matter. Each batch prepares only the records whose winner it touched.
    """
    cols = source.columns
    latest = (source.groupBy("row_id")
                    .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), version_ranking(cols, "row_id", SALE_ORDER))
                         .alias("w"))
                    .select(*[F.col(f"w.{c}").alias(c) for c in cols]))
    records = ChangeLog(spark, f"{root}/records", "row_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records.write(preprocess_sales(batch, schema, cast=True), batch_id)
        records.compact_every(batch_id, compact_every)

    _run(latest, handle, checkpoint)
    return records


def tender_summary_upsert(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                          compact_every: int = COMPACT_EVERY) -> ChangeLog:
    """Keep the header summary of each document's page 1 under ``root/summary``.

    The state store holds, per document, the page-1 row with the latest extraction time
    (then the greatest text); a document seen only through other pages is summarised
    from ''. Each batch re-summarises only the documents it touched.
    """
    page_one = F.when(F.col("page_no") == 1, F.struct(F.col("extracted_at").alias("t"), F.col("text").alias("x")))
    state = source.groupBy("doc_id").agg(F.max(page_one).alias("best"))
    summary = ChangeLog(spark, f"{root}/summary", "doc_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select("doc_id", F.coalesce(F.col("best.x"), F.lit("")).alias("text"))
        summary.write(tender_summary(pages, keys=("doc_id",)), batch_id)
        summary.compact_every(batch_id, compact_every)

    _run(state, handle, checkpoint)
    return summary
