"""Structured Streaming versions of the pending sets and of the sync.

The logs arrive as file streams read with their declared schemas; the
catalog and the ledger are static tables joined to each micro-batch.  The
results are minimums per key, which do not depend on arrival order, batch
boundaries or repeats, so the streaming aggregation needs no watermark and
drops nothing as late: its state holds one row per key, the size of the
result itself.  Each micro-batch's changed keys are upserted into a state
table in ``foreachBatch``; the commit is keyed by the batch id, so a batch
replayed after a failure is not applied twice, and the checkpoint lets a
restarted query resume where it stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.operators import interactions as ix
from tessera.operators import queries as qx
from tessera.plans.sync import SyncInputs, SyncState, sync_repeatedly
from tessera.sinks.store import StateTable
from tessera.sources.tables import read_table


def read_stream(spark: SparkSession, location: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``location`` with a declared schema.

    ``location`` is a landing folder or a glob pattern.  A path ending in
    ``.parquet`` (one file, or a table folder) is read through a pattern that
    only it matches, because a file stream source needs a folder or a pattern.
    """
    if location.rstrip("/").endswith(".parquet"):
        location = location.rstrip("/")[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def _tagged_logs(click_stream: DataFrame, saved_stream: DataFrame) -> DataFrame:
    def tagged(log: DataFrame, tag: str) -> DataFrame:
        return (log.where(F.col("point_id").isNotNull())
                .select("user_id", "item_id", "point_id", F.lit(tag).alias("interaction_type")))
    return tagged(click_stream, ix.CLICK).unionByName(tagged(saved_stream, ix.SAVE))


def pending_items_stream(click_stream: DataFrame, saved_stream: DataFrame,
                         item_metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """Streaming aggregate equal to ``pending_items`` over everything that arrived.

    The catalog join and the ledger anti-join are stream-static joins made
    before the aggregation; every candidate of a pair carries its item's
    categories, so the lexicographic minimum of (type, point, category with
    nulls last) is the winner.
    """
    catalog = item_metadata.select(F.col("id").alias("_cat_id"), "category_type")
    candidates = _tagged_logs(click_stream, saved_stream)
    unprocessed = candidates.join(ix.ledger_item_pairs(ledger), ["user_id", "item_id"],
                                  "left_anti")
    categorized = unprocessed.join(catalog, unprocessed["item_id"] == catalog["_cat_id"])
    order = F.struct("interaction_type", "point_id",
                     F.col("category_type").isNull().alias("_cn"), "category_type")
    return (categorized.groupBy("user_id", "item_id").agg(F.min(order).alias("_w"))
            .select("user_id", "item_id", F.col("_w.point_id").alias("point_id"),
                    F.col("_w.interaction_type").alias("interaction_type"),
                    F.col("_w.category_type").alias("category_type")))


def pending_queries_stream(search_stream: DataFrame, ledger: DataFrame) -> DataFrame:
    """Streaming aggregate equal to ``pending_queries`` over everything that arrived."""
    rows = qx.drop_processed_queries(search_stream, ledger)
    order = F.struct(F.col("created_at").isNull().alias("_no_time"),
                     (-F.unix_micros("created_at")).alias("_age"), F.col("id").alias("_id"),
                     "created_at", "device")
    return (rows.groupBy("user_id", "image_url", "text").agg(F.min(order).alias("_w"))
            .select("user_id", "image_url", "text", F.col("_w.created_at").alias("created_at"),
                    F.col("_w.device").alias("device"), F.col("_w._id").alias("query_id"),
                    F.lit(None).cast("string").alias("item_id")))


def _merge_batches(table: StateTable, keys: list[str]):
    """foreachBatch function upserting each batch's changed keys into ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Written once, because the upsert reads the rows several times.
        path = f"{table.root}/_batches/{table.name}-{batch_id}"
        batch.write.mode("overwrite").parquet(path)
        table.upsert(table.spark.read.schema(table.schema).parquet(path), keys, f"batch-{batch_id}", "merge")
    return merge


def run_to_table(stream: DataFrame, table: StateTable, keys: list[str], checkpoint: str,
                 once: bool = True):
    """Start the query that keeps ``table`` equal to the streaming aggregate.

    With ``once`` it processes everything available and stops
    (``availableNow``); otherwise it keeps running.  Returns the query.
    """
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_batches(table, keys)))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


PENDING_ITEMS_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                                     for c in ix.PENDING_COLUMNS])

PENDING_QUERIES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("image_url", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("device", T.StringType()), T.StructField("query_id", T.StringType()),
    T.StructField("item_id", T.StringType())])


def keep_pending_items(spark: SparkSession, inputs: SyncInputs, ledger: DataFrame, root: str,
                       once: bool = True, max_files_per_trigger: int | None = None):
    """Maintain the pending items of streaming logs in the table ``root``/pending_items."""
    table = StateTable(spark, root, "pending_items", PENDING_ITEMS_SCHEMA, user_column="user_id")
    stream = pending_items_stream(
        read_stream(spark, inputs.click_out, schemas.INTERACTION_LOG, max_files_per_trigger),
        read_stream(spark, inputs.saved, schemas.INTERACTION_LOG, max_files_per_trigger),
        read_table(spark, inputs.item_metadata, schemas.ITEM_METADATA), ledger)
    query = run_to_table(stream, table, ["user_id", "item_id"], f"{root}/_checkpoint_items", once)
    return query, table


def keep_pending_queries(spark: SparkSession, search_location: str, ledger: DataFrame,
                         root: str, once: bool = True,
                         max_files_per_trigger: int | None = None):
    """Maintain the pending searches of a streaming search log in ``root``/pending_queries."""
    table = StateTable(spark, root, "pending_queries", PENDING_QUERIES_SCHEMA, user_column="user_id")
    stream = pending_queries_stream(
        read_stream(spark, search_location, schemas.SEARCH_QUERIES, max_files_per_trigger),
        ledger)
    query = run_to_table(stream, table, ["user_id", "image_url", "text"],
                         f"{root}/_checkpoint_queries", once)
    return query, table


BATCH = "batch-"

WAITING = T.StructType([T.StructField(c, T.StringType())
                        for c in ("user_id", "item_id", "point_id", "interaction_type")])


def sync_stream(spark: SparkSession, inputs: SyncInputs, state: SyncState,
                once: bool = True, max_files_per_trigger: int | None = None,
                run_ts: dt.datetime | None = None):
    """Run the user-vector sync on each micro-batch of the streaming logs.

    The best interaction of every pair that the ledger lacks waits in the
    state table ``waiting``.  Each batch adds its rows there and then syncs
    all that wait until nothing more can be recorded, so rows held back by the
    per-listing dedup are written too, and those refused by a sink or still
    without a vector are tried again with the next batch.  The run is named
    after the batch, so a batch replayed after a failure finishes its own run
    instead of starting another.
    """
    candidates = _tagged_logs(
        read_stream(spark, inputs.click_out, schemas.INTERACTION_LOG, max_files_per_trigger),
        read_stream(spark, inputs.saved, schemas.INTERACTION_LOG, max_files_per_trigger))
    catalog = read_table(spark, inputs.item_metadata, schemas.ITEM_METADATA)

    waiting = state.table("waiting", WAITING)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{BATCH}{batch_id}"
        replayed = waiting.completed(run_id, "collect")
        if not replayed:
            rows = waiting.read().unionByName(batch)
            waiting.replace(ix.unprocessed_pairs(rows, state.ledger.read()), run_id, "collect")
        # Other jobs may have recorded pairs before a batch is replayed.
        pairs = ix.drop_processed(waiting.read(), state.ledger.read()) if replayed else waiting.read()
        sync_repeatedly(spark, inputs, state, ix.with_smallest_category(pairs, catalog), run_id, run_ts)

    writer = (candidates.writeStream.option("checkpointLocation", f"{state.root}/_checkpoint")
              .foreachBatch(run_batch))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def published_by_stream(state: SyncState) -> DataFrame:
    """The user-vector rows that ``sync_stream`` wrote and recorded in the ledger."""
    table = state.user_vectors
    runs = [r["run_id"] for r in state.log.rows() if r["table_name"] == table.name and r["run_id"].startswith(BATCH)]
    parts = [table.pages_written(run_id, "publish").withColumn("run_id", F.concat(F.lit(f"{run_id}-page-"), "page"))
             for run_id in runs]
    if not parts:
        return table.written("", "publish")
    written = reduce(DataFrame.unionByName, parts)
    # A user with a refused row isn't recorded in that page. There are few, if any, so embeddings are seldom shuffled.
    stopped = (state.rejects.read().where(F.col("stage") == table.name)
               .select("run_id", F.col("user_id").alias("namespace")).distinct())
    return written if stopped.isEmpty() else written.join(stopped, ["run_id", "namespace"], "left_anti")
