"""Compare the state tables with each other and with the item vectors, and find what to mend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import interactions as ix
from tessera.operators import vectors as vx

VECTORS, LEDGER, SERVING = "user_vectors", "ledger", "serving"


def smallest_source(rows: DataFrame, item_metadata: DataFrame, vector_keys: DataFrame) -> DataFrame:
    """Where the photo of each (item_id, point_id) row is filed, among the item's own categories.

    ``vector_keys``: namespace and id of the usable vectors.  Adds
    ``category_type``, the smallest namespace; rows without one drop.
    """
    categories = item_metadata.select(F.col("id").alias("_item"), F.col("category_type").alias("_ns")).distinct()
    keys = vector_keys.select(F.col("namespace").alias("_namespace"), F.col("id").alias("_vid"))
    found = rows.join(categories, rows["item_id"] == categories["_item"])
    found = found.join(keys, (found["_ns"] == keys["_namespace"]) & (found["point_id"] == keys["_vid"]))
    return found.groupBy(*rows.columns).agg(F.min("_ns").alias("category_type"))


def compare_with_sources(user_vectors: DataFrame, item_metadata: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Each user vector's status: namespace, id, status, and new values and metadata if refreshed.

    'no_source' without an item vector to copy; 'current' if all elements
    equal the source's, null to null and NaN to NaN; else 'refreshed'.
    """
    owned = user_vectors.select("namespace", F.col("id").alias("point_id"), F.col("metadata.item_id").alias("item_id"))
    usable = item_vectors.where(F.col("values").isNotNull())
    sources = vx.attach_values(smallest_source(owned, item_metadata, usable), item_vectors)
    sources = sources.select(F.col("namespace").alias("_user"), F.col("point_id").alias("_point"),
                             F.col("values").alias("_source"))
    joined = user_vectors.join(sources, (F.col("namespace") == F.col("_user")) & (F.col("id") == F.col("_point")), "left")
    status = (F.when(F.col("_source").isNull(), "no_source")
              .when(F.col("values").eqNullSafe(F.col("_source")), "current").otherwise("refreshed"))
    changed = F.col("status") == "refreshed"
    return joined.withColumn("status", status).select(
        "namespace", "id", "status", F.when(changed, F.col("_source")).alias("values"),
        F.when(changed, F.col("metadata")).alias("metadata"))


def state_entries(ledger: DataFrame, serving: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """All (user_id, item_id, point_id) that the state tables hold, with the table; ids that can't pair drop."""
    parts = [ledger.select("user_id", "item_id", F.col("id").alias("point_id"), F.lit(LEDGER).alias("source")),
             serving.select("user_id", "item_id", "point_id", F.lit(SERVING).alias("source")),
             user_vectors.select("metadata.user_id", "metadata.item_id", F.col("id").alias("point_id"),
                                 F.lit(VECTORS).alias("source"))]
    return reduce(DataFrame.union, parts).where("user_id is not null and item_id is not null and item_id != ''")


def find_repairs(ledger: DataFrame, serving: DataFrame, user_vectors: DataFrame, item_metadata: DataFrame,
                 item_vectors: DataFrame) -> DataFrame:
    """Pairs that some state table lacks, the point to complete them with, and what to add.

    The point is the smallest of the pair's user vectors; without any, the
    smallest that the ledger or serving names for this item alone and that
    has an item vector with a listing in one of the item's categories
    (``category_type``).  It is null if there is none, and nothing is added.
    """
    entries = state_entries(ledger, serving, user_vectors)
    holds = {name: F.max(F.col("source") == name).alias(f"in_{name}") for name in (VECTORS, LEDGER, SERVING)}
    lacking = (entries.groupBy("user_id", "item_id")
               .agg(*holds.values(), F.min(F.when(F.col("source") == VECTORS, F.col("point_id"))).alias("stored_point"))
               .where(f"not (in_{VECTORS} and in_{LEDGER} and in_{SERVING})"))
    named = (entries.where("point_id is not null").groupBy("user_id", "point_id")
             .agg(F.min("item_id").alias("item_id"), F.max("item_id").alias("_last"))
             .where("item_id = _last").drop("_last"))
    wanted = named.join(lacking.where(f"not in_{VECTORS}"), ["user_id", "item_id"], "left_semi")
    listed = item_vectors.where(vx.has_listing(F.col("metadata.listing_id")))
    found = (smallest_source(wanted, item_metadata, listed).groupBy("user_id", "item_id")
             .agg(F.min(F.struct("point_id", "category_type")).alias("_new")))
    point = F.coalesce("stored_point", "_new.point_id")
    return lacking.join(found, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", point.alias("point_id"), F.col("_new.category_type").alias("category_type"),
        *[(~F.col(f"in_{name}") & point.isNotNull()).alias(added)
          for name, added in ((VECTORS, "added_vector"), (LEDGER, "added_ledger"), (SERVING, "added_serving"))])


def listing_history(categorized: DataFrame, item_vectors: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Per listing and user who holds a vector of it: the items behind it.

    ``held_items`` are those of the user's vectors; ``held_back_items`` those
    that the user clicked or saved besides; ``listing_items`` those of all
    users, of which a reposted listing has several.  The last are gathered
    from distinct (listing, item) pairs, so a popular listing is no large
    group.
    """
    held = user_vectors.select("metadata.listing_id", F.col("namespace").alias("user_id"), "metadata.item_id",
                               F.lit(True).alias("held"))
    seen = (vx.attach_listings(categorized.select("user_id", "item_id", "point_id", "category_type").distinct(), item_vectors)
            .select("listing_id", "user_id", "item_id", F.lit(False).alias("held")))
    known = held.union(seen).where(vx.has_listing())
    item = F.when(F.col("item_id") != "", F.col("item_id"))

    def gathered(column):
        return F.sort_array(F.collect_set(column))

    items = (known.select("listing_id", item.alias("item_id")).distinct().groupBy("listing_id")
             .agg(gathered("item_id").alias("listing_items"))
             # Dealt out anew, so that the join has shuffles of its own and a popular listing's users can be split.
             .repartition("listing_id", "listing_items"))
    users = (known.where("user_id is not null").groupBy("listing_id", "user_id")
             .agg(F.max("held").alias("holds"), gathered(F.when(F.col("held"), item)).alias("held_items"),
                  gathered(F.when(~F.col("held"), item)).alias("seen_items")).where("holds"))
    return users.join(items, "listing_id").select(
        "listing_id", "user_id", "held_items", F.array_except("seen_items", "held_items").alias("held_back_items"),
        "listing_items")


def find_rehomed(categorized: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Vectors that a photo's category lacks while another has one: namespace, id, source_namespace.

    Of several sources one with values comes first, then the latest
    updated_at, then the smallest namespace.
    """
    wanted = (categorized.where("category_type is not null")
              .select(F.col("category_type").alias("namespace"), F.col("point_id").alias("id")).distinct())
    stored = item_vectors.select("namespace", "id", F.col("values").isNull().alias("_empty"),
                                 F.col("metadata.updated_at").alias("_updated"))
    age = F.coalesce(-F.unix_micros("_updated"), F.lit(2 ** 63 - 1))
    sources = (stored.groupBy("id")
               .agg(F.min(F.struct("_empty", age.alias("_age"), "namespace"))["namespace"].alias("source_namespace")))
    return (wanted.join(stored, ["namespace", "id"], "left_anti").join(sources, "id")
            .select("namespace", "id", "source_namespace"))


def copy_vectors(rehomed: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Item-vector rows for what ``find_rehomed`` found, with values and metadata of their source."""
    keys = rehomed.select(F.col("namespace").alias("_new"), F.col("id").alias("_id"), "source_namespace")
    keys = keys.hint("shuffle_hash")
    return (item_vectors.join(keys, (F.col("id") == F.col("_id")) & (F.col("namespace") == F.col("source_namespace")))
            .select(F.col("_new").alias("namespace"), "id", "values", "metadata"))


def owners(name: str, rows: DataFrame) -> DataFrame:
    """The user of each row of table ``name``; a user vector can belong to two."""
    if name != VECTORS:
        return rows.select("user_id")
    return rows.select(F.explode(F.array_distinct(F.array("namespace", "metadata.user_id"))).alias("user_id"))


def count_owned(tables: dict[str, DataFrame], user_ids: DataFrame | None, suffix: str) -> DataFrame:
    """Rows of each user in each table: user_id, table_name, n_removed.

    Users are those in ``user_ids`` (column user_id), else all whose id ends
    in ``suffix``; those without a row in any table are left out.
    """
    owned = reduce(DataFrame.union, (owners(name, rows).withColumn("_table", F.lit(name))
                                     for name, rows in tables.items()))
    if user_ids is None:
        owned = owned.where(F.col("user_id").endswith(suffix))
    else:
        owned = owned.join(user_ids.select("user_id"), "user_id", "left_semi")
    counts = owned.groupBy("user_id").agg(*[F.count_if(F.col("_table") == name).alias(name) for name in tables])
    per_table = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).alias("n_removed")) for name in tables])
    return counts.select("user_id", F.inline(per_table))


def without_users(name: str, rows: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Rows of table ``name`` that belong to none of the users; null users stay."""
    gone = user_ids.select(F.col("user_id").alias("_gone")).distinct()
    for column in ("namespace", "metadata.user_id") if name == VECTORS else ("user_id",):
        rows = rows.join(gone, F.col(column) == F.col("_gone"), "left_anti")
    return rows


REFRESH_USER_VECTORS_SQL = """
WITH sources AS (
  SELECT u.namespace, u.id, arg_min(v."values", v.namespace) AS source
  FROM user_vectors u JOIN item_metadata m ON m.id = u.metadata.item_id
  JOIN item_vectors v ON v.namespace = m.category_type AND v.id = u.id
  WHERE v."values" IS NOT NULL GROUP BY u.namespace, u.id)
SELECT u.namespace, u.id,
       CASE WHEN s.source IS NULL THEN 'no_source'
            WHEN u."values" IS NOT DISTINCT FROM s.source THEN 'current' ELSE 'refreshed' END AS status,
       coalesce(s.source, u."values") AS "values"
FROM user_vectors u LEFT JOIN sources s USING (namespace, id)
"""

REPAIR_USER_STATE_SQL = """
WITH entries AS (
  SELECT * FROM (
    SELECT user_id, item_id, id AS point_id, 'l' AS t FROM ledger UNION ALL
    SELECT user_id, item_id, point_id, 's' FROM serving UNION ALL
    SELECT metadata.user_id, metadata.item_id, id, 'v' FROM user_vectors)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_id <> ''),
pairs AS (
  SELECT user_id, item_id, bool_or(t = 'v') AS v, bool_or(t = 'l') AS l, bool_or(t = 's') AS s,
         min(point_id) FILTER (WHERE t = 'v') AS stored
  FROM entries GROUP BY ALL HAVING NOT (v AND l AND s)),
usable AS (
  SELECT e.user_id, e.item_id, min(e.point_id) AS point_id
  FROM entries e JOIN item_metadata m ON m.id = e.item_id
  JOIN item_vectors i ON i.namespace = m.category_type AND i.id = e.point_id
  WHERE i.metadata.listing_id <> ''
    AND NOT EXISTS (SELECT 1 FROM entries o WHERE o.user_id = e.user_id AND o.point_id = e.point_id
                    AND o.item_id <> e.item_id)
  GROUP BY ALL),
chosen AS (SELECT p.*, CASE WHEN v THEN stored ELSE u.point_id END AS point_id
           FROM pairs p LEFT JOIN usable u USING (user_id, item_id))
SELECT user_id, item_id, point_id, NOT v AND point_id IS NOT NULL AS added_vector,
       NOT l AND point_id IS NOT NULL AS added_ledger, NOT s AND point_id IS NOT NULL AS added_serving
FROM chosen
"""

LISTING_HISTORY_SQL = f"""
WITH seen AS (
  SELECT v.metadata.listing_id AS listing_id, c.user_id, c.item_id, false AS held
  FROM ({ix.CATEGORIZED_INTERACTIONS_SQL}) c
  JOIN item_vectors v ON v.namespace = c.category_type AND v.id = c.point_id),
held AS (SELECT metadata.listing_id AS listing_id, namespace AS user_id, metadata.item_id AS item_id, true AS held
         FROM user_vectors),
known AS (SELECT * FROM (SELECT * FROM seen UNION ALL SELECT * FROM held) WHERE listing_id <> ''),
every AS (SELECT listing_id, coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE item_id <> '')), []) AS listing_items
          FROM known GROUP BY listing_id),
users AS (
  SELECT listing_id, user_id,
         coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE held AND item_id <> '')), []) AS held_items,
         coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE NOT held AND item_id <> '')), []) AS seen_items
  FROM known WHERE user_id IS NOT NULL GROUP BY listing_id, user_id HAVING bool_or(held))
SELECT listing_id, user_id, held_items,
       list_filter(seen_items, lambda x: NOT list_contains(held_items, x)) AS held_back_items, listing_items
FROM users JOIN every USING (listing_id)
"""

REHOME_ITEM_VECTORS_SQL = f"""
WITH wanted AS (SELECT DISTINCT category_type, point_id FROM ({ix.CATEGORIZED_INTERACTIONS_SQL})
                WHERE category_type IS NOT NULL)
SELECT w.category_type AS namespace, v.id, v.namespace AS source_namespace, v."values"
FROM wanted w JOIN item_vectors v ON v.id = w.point_id
WHERE NOT EXISTS (SELECT 1 FROM item_vectors o WHERE o.id = w.point_id AND o.namespace = w.category_type)
QUALIFY row_number() OVER (PARTITION BY w.category_type, v.id ORDER BY v."values" IS NULL,
                           v.metadata.updated_at DESC NULLS LAST, v.namespace) = 1
"""

FORGET_USERS_SQL = """
WITH owned AS (
  SELECT 'click_out' AS table_name, user_id FROM click_out UNION ALL
  SELECT 'saved', user_id FROM saved UNION ALL
  SELECT 'search_queries', user_id FROM search_queries UNION ALL
  SELECT 'pin_queries', user_id FROM pin_queries UNION ALL
  SELECT 'image_rows', user_id FROM image_rows UNION ALL
  SELECT 'ledger', user_id FROM ledger UNION ALL
  SELECT 'serving', user_id FROM serving UNION ALL
  SELECT 'user_vectors', namespace FROM user_vectors UNION ALL
  SELECT 'user_vectors', metadata.user_id FROM user_vectors WHERE metadata.user_id IS DISTINCT FROM namespace),
tables AS (SELECT DISTINCT table_name FROM owned),
users AS (SELECT DISTINCT user_id FROM owned WHERE user_id LIKE '%00')
SELECT user_id, table_name, count(o.user_id) AS n_removed
FROM users CROSS JOIN tables LEFT JOIN owned o USING (user_id, table_name) GROUP BY ALL
"""
