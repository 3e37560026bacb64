"""Publish staged rows through the sinks in order, stopping a user at the first failure.

Used for text and image vectors; the item sync has its own run handle with
the same rules.  Every sink step commits under the run id, so calling again
with the same run id finishes a stopped run without writing anything twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sinks import merge
from tessera.sinks.store import StateTable


@dataclass(frozen=True)
class Sinks:
    user_vectors: StateTable
    ledger: StateTable
    serving: StateTable | None = None


def _without(rows: DataFrame, failed: DataFrame, user_col: str) -> DataFrame:
    stopped = failed.select(F.col(user_col).alias("_stopped")).distinct()
    return rows.join(stopped, rows["user_id"].eqNullSafe(stopped["_stopped"]), "left_anti")


def publish_gated(sinks: Sinks, run_id: str, staged: DataFrame,
                  vector_rows: Callable[[DataFrame], DataFrame],
                  ledger_rows: Callable[[DataFrame], DataFrame],
                  serving_rows: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write ``staged`` (one row per vector, with ``user_id``) to the sinks.

    Returns every rejected row across the sinks with ``sink`` and ``reason``.
    """
    uv = merge.check_user_vectors(vector_rows(staged))
    sinks.user_vectors.upsert(uv.accepted, merge.VECTOR_KEYS, run_id, "publish")
    to_ledger = _without(staged, uv.rejected, "namespace")
    led = merge.check_ledger(ledger_rows(to_ledger))
    sinks.ledger.append(led.accepted, run_id, "publish")
    rejects = (uv.rejected.select(F.lit("user_vectors").alias("sink"),
                                  F.col("namespace").alias("user_id"),
                                  F.col("id").alias("point_id"), "reason")
               .unionByName(led.rejected.select(F.lit("ledger").alias("sink"), "user_id",
                                                F.col("id").alias("point_id"), "reason")))
    if sinks.serving is not None and serving_rows is not None:
        to_serving = _without(to_ledger, led.rejected, "user_id")
        srv = merge.check_serving(serving_rows(to_serving))
        sinks.serving.upsert(srv.accepted, merge.SERVING_KEYS, run_id, "publish")
        rejects = rejects.unionByName(srv.rejected.select(
            F.lit("serving").alias("sink"), "user_id", "point_id", "reason"))
    return rejects
