"""Consistency report over the three state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_reconciliation(ledger: DataFrame, serving: DataFrame,
                         user_vectors: DataFrame) -> DataFrame:
    """Per (user, item) pair found in any state table: where it is and how often.

    The three tables are tagged and unioned, so the pairs are grouped in one
    shuffle; rows with a null user or item are left out.
    """
    tagged = (
        ledger.select("user_id", "item_id", F.col("id").alias("point"), F.lit("l").alias("src"))
        .unionByName(serving.select("user_id", "item_id", F.col("point_id").alias("point"),
                                    F.lit("s").alias("src")))
        .unionByName(user_vectors.select(F.col("metadata.user_id").alias("user_id"),
                                         F.col("metadata.item_id").alias("item_id"),
                                         F.col("id").alias("point"), F.lit("v").alias("src"))))
    present = tagged.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return (present.groupBy("user_id", "item_id")
            .agg(F.max(F.col("src") == "l").alias("in_ledger"),
                 F.max(F.col("src") == "s").alias("in_serving"),
                 F.max(F.col("src") == "v").alias("in_user_vectors"),
                 F.count_if(F.col("src") == "l").cast("bigint").alias("n_ledger_rows"),
                 F.countDistinct("point").alias("n_points")))


STATE_RECONCILIATION_SQL = """
WITH tagged AS (
  SELECT user_id, item_id, id AS point, 'l' AS src FROM ledger
  UNION ALL SELECT user_id, item_id, point_id, 's' FROM serving
  UNION ALL SELECT metadata.user_id, metadata.item_id, id, 'v' FROM user_vectors)
SELECT user_id, item_id, bool_or(src = 'l') AS in_ledger, bool_or(src = 's') AS in_serving,
       bool_or(src = 'v') AS in_user_vectors,
       count(*) FILTER (WHERE src = 'l')::BIGINT AS n_ledger_rows,
       count(DISTINCT point)::BIGINT AS n_points
FROM tagged WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""
