"""Attach item vectors to pending pairs and shape them into user vectors.

pending -> ``drop_seen`` -> ``attach_vectors`` -> reject / ``dedup_listings``
-> ``vector_records`` -> ``ledger_rows`` and ``serving_rows``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.functions.times import iso_text, iso_text_of

ATTACHED_COLUMNS = ["user_id", "item_id", "point_id", "interaction_type", "category_type",
                    "values", "listing_id", "created_at", "updated_at"]


def seen_pairs(serving: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of the serving table, null as a value."""
    return serving.select("user_id", "item_id").distinct()


def drop_seen(rows: DataFrame, serving: DataFrame) -> DataFrame:
    """Remove rows whose (user_id, item_id) is in serving, null equal to null.

    The null-safe comparison is still an equi-join, so Spark hashes or sorts
    both sides instead of comparing every pair.
    """
    seen = serving.select(F.col("user_id").alias("_seen_user"),
                          F.col("item_id").alias("_seen_item"))
    cond = (rows["user_id"].eqNullSafe(seen["_seen_user"])
            & rows["item_id"].eqNullSafe(seen["_seen_item"]))
    return rows.join(seen, cond, "left_anti")


def attach_listings(unseen: DataFrame, item_vectors: DataFrame,
                    extra_metadata: bool = False) -> DataFrame:
    """Join each row to the metadata of the vector at (namespace = category_type, id = point_id).

    Rows without a vector there drop, even if the point has one in another
    namespace.  Matching is by key, so each row keeps its own user and item.
    The embeddings stay behind; ``attach_values`` adds them to the rows that
    are left in the end.  ``extra_metadata`` also carries the vector's
    title, brand and price.
    """
    extra = ["title", "brand", "price"] if extra_metadata else []
    vectors = item_vectors.select(
        F.col("namespace").alias("_ns"), F.col("id").alias("_vid"),
        *[F.col(f"metadata.{name}").alias(name) for name in ("listing_id", "created_at", "updated_at", *extra)])
    cond = (unseen["category_type"] == vectors["_ns"]) & (unseen["point_id"] == vectors["_vid"])
    return unseen.join(vectors, cond, "inner").drop("_ns", "_vid")


def attach_values(rows: DataFrame, item_vectors: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add ``values`` of the vector at (category_type, point_id); null where a row isn't ``wanted``.

    The rows' keys are hashed and the embeddings stream past them, so the
    wide side is never sorted.
    """
    wanted = F.lit(True) if wanted is None else wanted
    keyed = rows.withColumn("_ns", F.when(wanted, F.col("category_type"))).hint("shuffle_hash")
    vectors = item_vectors.select(F.col("namespace").alias("_namespace"), F.col("id").alias("_vid"), "values")
    cond = (keyed["_ns"] == vectors["_namespace"]) & (keyed["point_id"] == vectors["_vid"])
    return keyed.join(vectors, cond, "left").select(*rows.columns, "values")


def attach_vectors(unseen: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Each row with its vector and metadata; see ``attach_listings`` and ``attach_values``."""
    return attach_values(attach_listings(unseen, item_vectors), item_vectors).select(*ATTACHED_COLUMNS)


def has_listing(listing: Column | str = "listing_id") -> Column:
    listing = F.col(listing) if isinstance(listing, str) else listing
    return listing.isNotNull() & (listing != F.lit(""))


def reject_reason() -> Column:
    """Why an attached row cannot be published; null when it can.

    First match wins: missing listing id, null user, null or empty item id.
    """
    item = F.col("item_id")
    return (F.when(~has_listing(), F.lit("missing_listing_id"))
            .when(F.col("user_id").isNull(), F.lit("null_user"))
            .when(item.isNull() | (item == F.lit("")), F.lit("empty_item_id")))


def _listing_order() -> WindowSpec:
    """A (user, listing) group in keep order: point id, then item id, nulls last."""
    return (Window.partitionBy("user_id", "listing_id")
            .orderBy(F.col("point_id").asc_nulls_last(), F.col("item_id").asc_nulls_last()))


def keep_first_per_listing(rows: DataFrame) -> DataFrame:
    """Per (user_id, listing_id) keep the row with the smallest point, then item.

    Implemented as an aggregate of the minimum key, so Spark combines
    map-side before the shuffle; a user never competes with another user.
    """
    key = F.struct(F.col("point_id").isNull().alias("_pn"), F.col("point_id").alias("_p"),
                   F.col("item_id").isNull().alias("_in"), F.col("item_id").alias("_i"))
    others = [c for c in rows.columns if c not in ("user_id", "listing_id", "point_id", "item_id")]
    best = (rows.groupBy("user_id", "listing_id")
            .agg(F.min(F.struct(key.alias("_k"), *[F.col(c) for c in others])).alias("_w")))
    return best.select("user_id", F.col("_w._k._i").alias("item_id"),
                       F.col("_w._k._p").alias("point_id"),
                       *[F.col(f"_w.{c}").alias(c) for c in others],
                       "listing_id").select(*rows.columns)


def rank_within_listing(group_by: Column | None = None, copies_together: bool = False) -> Column:
    """Position of a row in its (user, listing) group in keep order.

    ``group_by`` splits groups further, e.g. so that rejected rows do not
    compete with publishable ones.  With ``copies_together`` rows of the same
    point and item have the same position.
    """
    keys = [F.col("user_id"), F.col("listing_id")] + ([group_by] if group_by is not None else [])
    return (F.dense_rank() if copies_together else F.row_number()).over(
        Window.partitionBy(*keys)
        .orderBy(F.col("point_id").asc_nulls_last(), F.col("item_id").asc_nulls_last()))


def dedup_listings(attached: DataFrame) -> DataFrame:
    """Rows with a listing id, one per (user_id, listing_id); null user groups."""
    return keep_first_per_listing(attached.where(has_listing()))


def dedup_leftovers(attached: DataFrame) -> DataFrame:
    """Rows the per-listing dedup holds back, each with its group's winner."""
    ordered = _listing_order()
    ranked = (attached.where(has_listing())
              .withColumn("listing_rank", F.row_number().over(ordered))
              .withColumn("winner_point_id", F.first("point_id").over(ordered)))
    return (ranked.where(F.col("listing_rank") > 1)
            .select("user_id", "item_id", "point_id", "listing_id", "winner_point_id"))


def to_records(rows: DataFrame) -> DataFrame:
    """Shape publishable rows as user-vector records with ISO text times."""
    return rows.select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                       "item_id", "listing_id", "values",
                       iso_text("created_at").alias("created_at"),
                       iso_text("updated_at").alias("updated_at"))


def vector_records(deduped: DataFrame) -> DataFrame:
    """Records of dedup winners with a user and a non-empty item id."""
    item = F.col("item_id")
    keep = F.col("user_id").isNotNull() & item.isNotNull() & (item != F.lit(""))
    return to_records(deduped.where(keep))


def ledger_rows(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One ledger row per record, all stamped with the run's one timestamp."""
    return records.select(F.col("id"), F.lit(iso_text_of(run_ts)).alias("created_at"),
                          F.col("namespace").alias("user_id"), "item_id",
                          F.lit(None).cast("string").alias("query_id"))


def serving_rows(records: DataFrame) -> DataFrame:
    """One (user_id, item_id, point_id) serving row per record."""
    return records.select(F.col("namespace").alias("user_id"), "item_id",
                          F.col("id").alias("point_id"))


def missing_item_vectors(unseen: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Unseen rows with no vector in their category, and where the point has one."""
    keys = item_vectors.select(F.col("namespace").alias("_ns"), F.col("id").alias("_vid"))
    cond = (unseen["category_type"] == keys["_ns"]) & (unseen["point_id"] == keys["_vid"])
    missing = unseen.join(keys, cond, "left_anti")
    elsewhere = (keys.join(missing.select(F.col("point_id").alias("_vid")), "_vid", "left_semi")
                 .groupBy("_vid")
                 .agg(F.sort_array(F.collect_set("_ns")).alias("other_namespaces"))
                 # Dealt out anew, so that the join has shuffles of its own and popular points can be split.
                 .repartition("_vid", "other_namespaces"))
    return (missing.join(elsewhere, missing["point_id"] == elsewhere["_vid"], "left")
            .select("user_id", "item_id", "point_id", "category_type",
                    F.coalesce("other_namespaces", F.array().cast("array<string>"))
                    .alias("other_namespaces")))


def fetch_vectors(item_vectors: DataFrame, namespace: str, ids: DataFrame) -> DataFrame:
    """Vectors of the given point ids (a one-column ``id`` frame) in one namespace.

    The namespace filter reaches the Parquet scan; the id list is a
    semi-join, so listing an id twice gives one row.
    """
    return (item_vectors.where(F.col("namespace") == F.lit(namespace))
            .join(ids.select("id"), "id", "left_semi")
            .select("namespace", "id", "values",
                    F.col("metadata.listing_id").alias("listing_id"),
                    F.col("metadata.created_at").alias("created_at"),
                    F.col("metadata.updated_at").alias("updated_at")))


def iso_metadata_times(item_vectors: DataFrame) -> DataFrame:
    """Every item vector's metadata times as ISO 8601 UTC text."""
    return item_vectors.select("namespace", "id",
                               iso_text("metadata.created_at").alias("created_at"),
                               iso_text("metadata.updated_at").alias("updated_at"))


def user_vector_lookup(user_vectors: DataFrame, user_id: str) -> DataFrame:
    """One user's stored vectors with the item and listing each came from."""
    return (user_vectors.where(F.col("namespace") == F.lit(user_id))
            .select("id", F.col("metadata.item_id").alias("item_id"),
                    F.col("metadata.listing_id").alias("listing_id"), "values"))


def duck_iso_text(expr: str) -> str:
    """DuckDB expression rendering a timestamp as ``iso_text`` does."""
    micros = f"epoch_us({expr})"
    return (f"CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN {micros} % 1000000 = 0 "
            f"THEN strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S') "
            f"ELSE strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S.%f') END")


# DuckDB statements for the same results; ``{pending}`` is the statement of
# the pending items.
SEEN_PAIRS_SQL = "SELECT DISTINCT user_id, item_id FROM serving"

UNSEEN_ITEMS_TEMPLATE = """
SELECT p.* FROM ({pending}) p
WHERE NOT EXISTS (SELECT 1 FROM serving s
                  WHERE s.user_id IS NOT DISTINCT FROM p.user_id
                    AND s.item_id IS NOT DISTINCT FROM p.item_id)
"""

ATTACH_VECTORS_TEMPLATE = """
SELECT u.user_id, u.item_id, u.point_id, u.interaction_type, u.category_type,
       v."values", v.metadata.listing_id AS listing_id,
       v.metadata.created_at AS created_at, v.metadata.updated_at AS updated_at
FROM ({unseen}) u JOIN item_vectors v ON v.namespace = u.category_type AND v.id = u.point_id
"""

FIRST_PER_LISTING_TEMPLATE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, listing_id
                               ORDER BY point_id NULLS LAST, item_id NULLS LAST) AS rn
  FROM ({rows}) WHERE listing_id IS NOT NULL AND listing_id <> '')
WHERE rn = 1
"""

RECORDS_TEMPLATE = f"""
SELECT user_id AS namespace, point_id AS id, item_id, listing_id, "values",
       {duck_iso_text('created_at')} AS created_at,
       {duck_iso_text('updated_at')} AS updated_at
FROM ({{rows}})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_id <> ''
"""

SYNC_REJECTS_TEMPLATE = """
SELECT user_id, item_id, point_id, listing_id,
       CASE WHEN listing_id IS NULL OR listing_id = '' THEN 'missing_listing_id'
            WHEN user_id IS NULL THEN 'null_user'
            ELSE 'empty_item_id' END AS reason
FROM ({attached})
WHERE listing_id IS NULL OR listing_id = '' OR user_id IS NULL
   OR item_id IS NULL OR item_id = ''
"""

DEDUP_LEFTOVERS_TEMPLATE = """
SELECT user_id, item_id, point_id, listing_id, winner_point_id FROM (
  SELECT *, row_number() OVER w AS rn, first_value(point_id) OVER w AS winner_point_id
  FROM ({attached}) WHERE listing_id IS NOT NULL AND listing_id <> ''
  WINDOW w AS (PARTITION BY user_id, listing_id
               ORDER BY point_id NULLS LAST, item_id NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1
"""

MISSING_ITEM_VECTORS_TEMPLATE = """
WITH missing AS (
  SELECT u.* FROM ({unseen}) u
  WHERE NOT EXISTS (SELECT 1 FROM item_vectors v
                    WHERE v.namespace = u.category_type AND v.id = u.point_id))
SELECT m.user_id, m.item_id, m.point_id, m.category_type,
       coalesce((SELECT list_sort(list(DISTINCT v.namespace)) FROM item_vectors v
                 WHERE v.id = m.point_id), []::VARCHAR[]) AS other_namespaces
FROM missing m
"""

ISO_METADATA_TIMES_SQL = f"""
SELECT namespace, id, {duck_iso_text('metadata.created_at')} AS created_at,
       {duck_iso_text('metadata.updated_at')} AS updated_at
FROM item_vectors
"""
