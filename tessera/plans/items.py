"""Read-only item-pipeline jobs over a folder of tables.

Each job takes the session and the folder holding ``<table>.parquet`` files,
reads what it needs with declared schemas and returns a lazy DataFrame.  Only
``pending_items_page`` writes: it keeps its rows in ranges under the work
folder.  The composed DuckDB statements below state the same results
and are what the tests compare the jobs with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import interactions as ix
from tessera.operators import paging
from tessera.operators import vectors as vx
from tessera.sources import load

# One fixed run time for the jobs that only show what a run would write.
DEFAULT_RUN_TS = dt.datetime(2025, 9, 1, 12, 0, 0)


@dataclass(frozen=True)
class ItemInputs:
    """The tables of the item pipeline, read lazily with declared schemas."""

    click_out: DataFrame
    saved: DataFrame
    item_metadata: DataFrame
    ledger: DataFrame
    serving: DataFrame
    item_vectors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ItemInputs":
        return cls(*(load(spark, folder, name) for name in
                     ("click_out", "saved", "item_metadata", "ledger", "serving",
                      "item_vectors")))

    def interactions(self) -> DataFrame:
        return ix.interactions(self.click_out, self.saved)

    def categorized(self) -> DataFrame:
        return ix.categorize(self.interactions(), self.item_metadata)

    def pending(self) -> DataFrame:
        return ix.pending_items(self.click_out, self.saved, self.item_metadata, self.ledger)

    def unseen(self) -> DataFrame:
        return vx.drop_seen(self.pending(), self.serving)

    def listed(self) -> DataFrame:
        """Unseen items that have a vector, with its metadata but without the embedding."""
        return vx.attach_listings(self.unseen(), self.item_vectors)

    def deduped(self) -> DataFrame:
        return vx.dedup_listings(self.listed())


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged union of the click and save logs, distinct within each log."""
    return ItemInputs.read(spark, folder).interactions()


def categorized_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions with their catalog category; uncatalogued items drop."""
    return ItemInputs.read(spark, folder).categorized()


def unprocessed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Categorized interactions whose (user, item) the ledger has not recorded."""
    inputs = ItemInputs.read(spark, folder)
    return ix.drop_processed(inputs.categorized(), inputs.ledger)


def pending_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unprocessed (user, item): what still needs a vector."""
    return ItemInputs.read(spark, folder).pending()


def pending_items_page(spark: SparkSession, folder: str, n: int | None = 500,
                       index: int = 1) -> DataFrame:
    """Page ``index`` (from 0) of ``n`` pending items in (user, item) order."""
    return paging.page(pending_items(spark, folder), ["user_id", "item_id"], n, index)


def user_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's pending point ids gathered into one row."""
    return ix.user_batches(pending_items(spark, folder))


def namespace_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, category) the unseen point ids to look up in that namespace."""
    return ix.namespace_batches(ItemInputs.read(spark, folder).unseen())


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: pending items by interaction type and category count."""
    return ix.pending_backlog(pending_items(spark, folder))


def concat_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a concatenated-key ledger match would wrongly treat as processed."""
    inputs = ItemInputs.read(spark, folder)
    return ix.concat_key_collisions(inputs.categorized(), inputs.ledger)


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Interacted items missing from the catalog, with counts."""
    inputs = ItemInputs.read(spark, folder)
    return ix.catalog_orphans(inputs.interactions(), inputs.item_metadata)


def duplicate_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids listed more than once and their categories."""
    return ix.duplicate_catalog_ids(load(spark, folder, "item_metadata"))


def seen_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, item) pairs already published for serving."""
    return vx.seen_pairs(load(spark, folder, "serving"))


def unseen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pending items whose pair is not in serving yet."""
    return ItemInputs.read(spark, folder).unseen()


def attach_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen pending items with the vector of their point in their category."""
    inputs = ItemInputs.read(spark, folder)
    return vx.attach_vectors(inputs.unseen(), inputs.item_vectors)


def dedup_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One attached vector per (user, listing id)."""
    inputs = ItemInputs.read(spark, folder)
    return vx.attach_values(inputs.deduped(), inputs.item_vectors).select(*vx.ATTACHED_COLUMNS)


def dedup_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Attached rows the per-listing dedup holds back for a later run."""
    return vx.dedup_leftovers(ItemInputs.read(spark, folder).listed())


def vector_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated vectors shaped as user-vector records."""
    return vx.vector_records(dedup_listings(spark, folder))


def _publishable(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the vector records: namespace, id and item_id."""
    winners = ItemInputs.read(spark, folder).deduped().where(vx.reject_reason().isNull())
    return winners.select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"), "item_id")


def ledger_rows(spark: SparkSession, folder: str,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The ledger rows a run at ``run_ts`` appends for its records."""
    return vx.ledger_rows(_publishable(spark, folder), run_ts)


def serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The serving rows a run publishes for its records."""
    return vx.serving_rows(_publishable(spark, folder))


def sync_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Attached rows a sync cannot publish, each with the reason."""
    attached = ItemInputs.read(spark, folder).listed()
    return (attached.withColumn("reason", vx.reject_reason())
            .where(F.col("reason").isNotNull())
            .select("user_id", "item_id", "point_id", "listing_id", "reason"))


def missing_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen pending items without a vector in their category's namespace."""
    inputs = ItemInputs.read(spark, folder)
    return vx.missing_item_vectors(inputs.unseen(), inputs.item_vectors)


def iso_metadata_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every item vector's metadata times as ISO 8601 UTC text."""
    return vx.iso_metadata_times(load(spark, folder, "item_vectors"))


def fetch_vectors(spark: SparkSession, folder: str, namespace: str = "women_dresses",
                  ids: DataFrame | None = None) -> DataFrame:
    """Vectors of point ids in one namespace.

    Without an explicit id list, the ids are every point the click log
    references, so the lookup grows with the logs.
    """
    item_vectors = load(spark, folder, "item_vectors")
    if ids is None:
        ids = (load(spark, folder, "click_out").where(F.col("point_id").isNotNull())
               .select(F.col("point_id").alias("id")))
    return vx.fetch_vectors(item_vectors, namespace, ids)


def user_vector_lookup(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """One user's stored vectors.

    Without a user id, the user with the most stored vectors (smallest id on
    ties) is looked up.
    """
    user_vectors = load(spark, folder, "user_vectors")
    if user_id is None:
        top = (user_vectors.groupBy("namespace").count()
               .orderBy(F.desc("count"), F.asc("namespace")).limit(1).collect())
        user_id = top[0]["namespace"] if top else ""
    return vx.user_vector_lookup(user_vectors, user_id)


# Composed DuckDB statements, one per job above.
PENDING_ITEMS_SQL = ix.PENDING_ITEMS_SQL
UNSEEN_ITEMS_SQL = vx.UNSEEN_ITEMS_TEMPLATE.format(pending=PENDING_ITEMS_SQL)
ATTACH_VECTORS_SQL = vx.ATTACH_VECTORS_TEMPLATE.format(unseen=UNSEEN_ITEMS_SQL)
DEDUP_LISTINGS_SQL = vx.FIRST_PER_LISTING_TEMPLATE.format(rows=ATTACH_VECTORS_SQL)
VECTOR_RECORDS_SQL = vx.RECORDS_TEMPLATE.format(rows=DEDUP_LISTINGS_SQL)
LEDGER_ROWS_SQL = f"""
SELECT id, '{DEFAULT_RUN_TS.isoformat()}' AS created_at, namespace AS user_id, item_id,
       NULL::VARCHAR AS query_id
FROM ({VECTOR_RECORDS_SQL})
"""
SERVING_ROWS_SQL = f"""
SELECT namespace AS user_id, item_id, id AS point_id FROM ({VECTOR_RECORDS_SQL})
"""
SYNC_REJECTS_SQL = vx.SYNC_REJECTS_TEMPLATE.format(attached=ATTACH_VECTORS_SQL)
DEDUP_LEFTOVERS_SQL = vx.DEDUP_LEFTOVERS_TEMPLATE.format(attached=ATTACH_VECTORS_SQL)
MISSING_ITEM_VECTORS_SQL = vx.MISSING_ITEM_VECTORS_TEMPLATE.format(unseen=UNSEEN_ITEMS_SQL)
NAMESPACE_BATCHES_SQL = f"""
SELECT user_id, category_type, count(*)::BIGINT AS n_points,
       list_sort(list(point_id)) AS point_ids
FROM ({UNSEEN_ITEMS_SQL}) GROUP BY user_id, category_type
"""
PENDING_ITEMS_PAGE_SQL = f"""
SELECT * FROM ({PENDING_ITEMS_SQL})
ORDER BY user_id NULLS LAST, item_id NULLS LAST LIMIT 500 OFFSET 500
"""
FETCH_VECTORS_SQL = """
SELECT namespace, id, "values", metadata.listing_id AS listing_id,
       metadata.created_at AS created_at, metadata.updated_at AS updated_at
FROM item_vectors
WHERE namespace = 'women_dresses'
  AND id IN (SELECT point_id FROM click_out WHERE point_id IS NOT NULL)
"""
USER_VECTOR_LOOKUP_SQL = """
WITH top AS (SELECT namespace FROM user_vectors GROUP BY namespace
             ORDER BY count(*) DESC, namespace LIMIT 1)
SELECT id, metadata.item_id AS item_id, metadata.listing_id AS listing_id, "values"
FROM user_vectors WHERE namespace = (SELECT namespace FROM top)
"""
