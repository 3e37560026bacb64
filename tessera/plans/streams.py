"""Streaming jobs over a folder of tables, run until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import queries as qx
from tessera.plans.items import DEFAULT_RUN_TS
from tessera.plans.publish import fresh_state
from tessera.plans.sync import SyncInputs
from tessera.session import new_work_folder
from tessera.sources import load, table_path
from tessera.streaming import pending as streaming


def stream_pending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pending items kept current from the click and save logs read as streams."""
    root = new_work_folder(spark, "stream-items")
    query, table = streaming.keep_pending_items(spark, SyncInputs.in_folder(folder),
                                                load(spark, folder, "ledger"), root)
    query.awaitTermination()
    return table.read()


def stream_pending_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Pending image searches kept current from the search log read as a stream."""
    root = new_work_folder(spark, "stream-queries")
    query, table = streaming.keep_pending_queries(spark, table_path(folder, qx.SEARCH_LOG),
                                                  load(spark, folder, "ledger"), root)
    query.awaitTermination()
    return table.read()


def stream_sync_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sync run on each micro-batch of the streaming logs; the rows published and recorded in the ledger."""
    state = fresh_state(spark, folder, "stream-sync")
    query = streaming.sync_stream(spark, SyncInputs.in_folder(folder), state,
                                  run_ts=DEFAULT_RUN_TS)
    query.awaitTermination()
    return streaming.published_by_stream(state).select(
        "namespace", "id", "metadata.item_id", "metadata.listing_id", "values", "metadata.created_at",
        "metadata.updated_at")
