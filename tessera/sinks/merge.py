"""Which rows each state table takes, as pure DataFrame functions.

Each function returns the accepted rows and the rejected ones with a reason;
``StateTable`` writes the accepted ones.  They look at keys only, so a caller
can leave embeddings out and write them for the accepted keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_KEYS = ["namespace", "id"]
SERVING_KEYS = ["user_id", "item_id"]


@dataclass(frozen=True)
class Outcome:
    """New rows that a table takes and those that it doesn't, with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def _mark_failures(rows: DataFrame, failed_users: DataFrame | None, user_col: str) -> DataFrame:
    """Add ``_write_failed``: the write of this row's user failed."""
    if failed_users is None:
        return rows.withColumn("_write_failed", F.lit(False))
    failed = (failed_users.select(F.col("user_id").alias("_failed_user")).distinct()
              .withColumn("_failed", F.lit(True)).hint("shuffle_hash"))
    return (rows.join(failed, rows[user_col].eqNullSafe(failed["_failed_user"]), "left")
            .withColumn("_write_failed", F.coalesce("_failed", F.lit(False))).drop("_failed_user", "_failed"))


def _split(rows: DataFrame, reason: Column, columns: list[str]) -> Outcome:
    tagged = rows.select(*columns, reason.alias("reason"))
    return Outcome(tagged.where(F.col("reason").isNull()).drop("reason"),
                   tagged.where(F.col("reason").isNotNull()))


def check_user_vectors(records: DataFrame, failed_users: DataFrame | None = None, within: Sequence[str] = ()) -> Outcome:
    """Records for an upsert by (namespace, id).

    A key repeated among the records is an input error: every copy is
    rejected and the key keeps its old row.  ``failed_users`` lists users
    whose write failed, rejecting all their rows.  Keys may repeat in
    different groups of the columns ``within``.
    """
    keys = [*VECTOR_KEYS, *within]
    repeated = (records.groupBy(*keys).count().where(F.col("count") > 1)
                .select(*keys, F.lit(True).alias("_repeated")).hint("shuffle_hash"))
    marked = _mark_failures(records.join(repeated, keys, "left"), failed_users, "namespace")
    reason = (F.when(F.col("namespace").isNull() | F.col("id").isNull(), "null_key")
              .when(F.col("_repeated"), "duplicate_key").when(F.col("_write_failed"), "write_failed"))
    return _split(marked, reason, records.columns)


def check_ledger(rows: DataFrame, failed_users: DataFrame | None = None) -> Outcome:
    """Rows to append as they are: no dedup against old rows or among new ones."""
    return _split(_mark_failures(rows, failed_users, "user_id"), F.when(F.col("_write_failed"), "write_failed"),
                  rows.columns)


def check_serving(rows: DataFrame, failed_users: DataFrame | None = None, within: Sequence[str] = ()) -> Outcome:
    """Rows for an upsert by (user_id, item_id).

    Rows with a null user, a null or empty item or a null point are
    rejected.  When valid rows repeat a key, the smallest point id is written
    and the rest are rejected as duplicates.  Keys may repeat in different
    groups of the columns ``within``.
    """
    item = F.col("item_id")
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(item.isNull() | (item == ""), "empty_item_id")
              .when(F.col("point_id").isNull(), "null_point_id").when(F.col("_write_failed"), "write_failed"))
    checked = _mark_failures(rows, failed_users, "user_id").withColumn("_reason", reason)
    # Invalid rows don't compete for a key.
    per_key = Window.partitionBy(*SERVING_KEYS, *within, F.when(F.col("_reason").isNotNull(), F.xxhash64("point_id"))).orderBy("point_id")
    ranked = checked.withColumn("_rank", F.row_number().over(per_key))
    return _split(ranked, F.coalesce("_reason", F.when(F.col("_rank") > 1, "duplicate_key")), rows.columns)
