"""From raw click and save logs to the pending (user, item) pairs.

``interactions`` -> ``categorize`` -> ``drop_processed`` describe the
pipeline step by step as bags.  ``pending_items`` computes the same final
result with fewer shuffles: the winner of a (user, item) pair is a minimum,
so duplicates need no ``DISTINCT`` and the per-pair minimum can be taken
(with map-side partial aggregation) before the catalog join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK = "click_out"
SAVE = "saved"

PENDING_COLUMNS = ["user_id", "item_id", "point_id", "interaction_type", "category_type"]


def _with_point(log: DataFrame, tag: str) -> DataFrame:
    return (log.where(F.col("point_id").isNotNull())
            .select("user_id", "item_id", "point_id")
            .withColumn("interaction_type", F.lit(tag)))


def interactions(click_out: DataFrame, saved: DataFrame) -> DataFrame:
    """Rows with a point, distinct within each log, tagged by their log.

    A triple present in both logs appears twice, once per tag; null user or
    item ids stay as values.
    """
    return (_with_point(click_out, CLICK).distinct()
            .unionByName(_with_point(saved, SAVE).distinct()))


def categorize(rows: DataFrame, item_metadata: DataFrame) -> DataFrame:
    """Inner-join the catalog on ``item_id = id`` to add ``category_type``.

    A catalog id listed twice gives two rows; null item ids match nothing.
    The catalog grows with the data, so the join strategy is left to adaptive
    execution, which broadcasts it only when its measured size allows and
    splits skewed (popular) items otherwise.
    """
    catalog = item_metadata.select(F.col("id").alias("_cat_id"), "category_type")
    return (rows.join(catalog, rows["item_id"] == catalog["_cat_id"], "inner")
            .select(*[c for c in rows.columns], "category_type"))


def ledger_item_pairs(ledger: DataFrame) -> DataFrame:
    """The (user, item) pairs of the ledger that can match an interaction.

    Query rows (null item id) and null users never match, so they are removed
    at the scan.
    """
    return (ledger.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .select("user_id", "item_id"))


def drop_processed(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Remove rows whose (user_id, item_id) the ledger recorded.

    The two columns are compared separately, never as one concatenated
    string; nulls match nothing.  Repeats of the input are kept.
    """
    return rows.join(ledger_item_pairs(ledger), ["user_id", "item_id"], "left_anti")


def _smallest_category(item_metadata: DataFrame) -> DataFrame:
    """One row per catalog id with its smallest category, nulls last."""
    return (item_metadata.groupBy(F.col("id").alias("_cat_id"))
            .agg(F.min(F.struct(F.col("category_type").isNull().alias("_null"),
                                F.col("category_type").alias("category_type")))
                 .alias("_cat")))


def unprocessed_pairs(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """The best interaction (type, then point) of each pair that the ledger lacks."""
    best = (rows.groupBy("user_id", "item_id")
            .agg(F.min(F.struct("interaction_type", "point_id")).alias("_best")))
    return (drop_processed(best, ledger)
            .select("user_id", "item_id", "_best.point_id", "_best.interaction_type"))


def with_smallest_category(pairs: DataFrame, item_metadata: DataFrame) -> DataFrame:
    """Inner-join each pair to the smallest category of its item.

    Adaptive execution splits popular items only if the join has shuffles of
    its own.  It would reuse that of the categories' aggregation, so these
    narrow rows are dealt out by another key in between.
    """
    categories = _smallest_category(item_metadata).repartition("_cat_id", "_cat")
    return (pairs.join(categories, pairs["item_id"] == categories["_cat_id"], "inner")
            .select(*pairs.columns, F.col("_cat.category_type").alias("category_type")))


def pending_items(click_out: DataFrame, saved: DataFrame, item_metadata: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    """One row per unprocessed (user, item) pair with its winning interaction.

    The winner has the smallest interaction type (a click beats a save), then
    the smallest point id, then the smallest category (nulls last).  Because
    every candidate of a pair shares the pair's catalog rows, the winner is
    (min over the pair's (type, point)) joined to (min category of the item),
    so the plan aggregates each log once, removes ledger pairs while still
    partitioned by (user, item), and joins the catalog last.
    """
    candidates = _with_point(click_out, CLICK).unionByName(_with_point(saved, SAVE))
    return with_smallest_category(unprocessed_pairs(candidates, ledger), item_metadata)


def concat_key_collisions(categorized: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows a ledger match on ``user_id || item_id`` would wrongly drop.

    Kept: rows with both ids set whose concatenation equals some ledger
    pair's concatenation while no ledger row has the same two ids.
    """
    pairs = ledger_item_pairs(ledger)
    concatenated = pairs.select(F.concat("user_id", "item_id").alias("_concat_key"))
    keyed = (categorized.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
             .withColumn("_concat_key", F.concat("user_id", "item_id")))
    return (keyed.join(concatenated, "_concat_key", "left_semi")
            .join(pairs, ["user_id", "item_id"], "left_anti")
            .select(*categorized.columns))


def catalog_orphans(rows: DataFrame, item_metadata: DataFrame) -> DataFrame:
    """Interacted item ids the catalog does not list, with counts."""
    catalog_ids = item_metadata.select(F.col("id").alias("item_id"))
    orphans = (rows.where(F.col("item_id").isNotNull())
               .join(catalog_ids, "item_id", "left_anti"))
    return (orphans.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("interaction_type") == CLICK).cast("bigint").alias("n_clicks"),
                 F.countDistinct("user_id").alias("n_users")))


def duplicate_catalog_ids(item_metadata: DataFrame) -> DataFrame:
    """Catalog ids listed more than once and the categories their copies carry."""
    return (item_metadata.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("category_type")).alias("categories"))
            .where(F.col("n_rows") >= 2)
            .select("id", "n_rows", "categories",
                    F.size("categories").cast("bigint").alias("n_categories")))


def _sorted_points(points: Column | str = "point_id") -> Column:
    return F.sort_array(F.collect_list(points))


def user_batches(pending: DataFrame) -> DataFrame:
    """Each user's pending point ids in one row, sorted, repeats kept."""
    return (pending.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), _sorted_points().alias("point_ids")))


def namespace_batches(unseen: DataFrame) -> DataFrame:
    """Per (user, category) the point ids to look up in that namespace."""
    return (unseen.groupBy("user_id", "category_type")
            .agg(F.count(F.lit(1)).alias("n_points"), _sorted_points().alias("point_ids")))


def pending_backlog(pending: DataFrame) -> DataFrame:
    """Per user: pending rows, split by interaction type, and categories."""
    return (pending.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_pending"),
                 F.count_if(F.col("interaction_type") == CLICK).cast("bigint").alias("n_clicks"),
                 F.count_if(F.col("interaction_type") == SAVE).cast("bigint").alias("n_saves"),
                 F.countDistinct("category_type").alias("n_categories")))


# DuckDB statements stating the same results over tables registered as views
# under their own names; the tests compare the operators with them.
INTERACTIONS_SQL = """
SELECT DISTINCT user_id, item_id, point_id, 'click_out' AS interaction_type
FROM click_out WHERE point_id IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, item_id, point_id, 'saved' AS interaction_type
FROM saved WHERE point_id IS NOT NULL
"""

CATEGORIZED_INTERACTIONS_SQL = f"""
WITH interactions AS ({INTERACTIONS_SQL})
SELECT i.user_id, i.item_id, i.point_id, i.interaction_type, m.category_type
FROM interactions i JOIN item_metadata m ON i.item_id = m.id
"""

UNPROCESSED_INTERACTIONS_SQL = f"""
WITH categorized AS ({CATEGORIZED_INTERACTIONS_SQL})
SELECT * FROM categorized c
WHERE NOT EXISTS (SELECT 1 FROM ledger l
                  WHERE l.user_id = c.user_id AND l.item_id = c.item_id)
"""

PENDING_ITEMS_SQL = f"""
WITH unprocessed AS ({UNPROCESSED_INTERACTIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY interaction_type, point_id, category_type NULLS LAST) AS rn
  FROM unprocessed)
SELECT user_id, item_id, point_id, interaction_type, category_type FROM ranked WHERE rn = 1
"""

USER_BATCHES_SQL = f"""
WITH pending AS ({PENDING_ITEMS_SQL})
SELECT user_id, count(*)::BIGINT AS n_rows, list_sort(list(point_id)) AS point_ids
FROM pending GROUP BY user_id
"""

PENDING_BACKLOG_SQL = f"""
WITH pending AS ({PENDING_ITEMS_SQL})
SELECT user_id, count(*)::BIGINT AS n_pending,
       count(*) FILTER (WHERE interaction_type = 'click_out')::BIGINT AS n_clicks,
       count(*) FILTER (WHERE interaction_type = 'saved')::BIGINT AS n_saves,
       count(DISTINCT category_type)::BIGINT AS n_categories
FROM pending GROUP BY user_id
"""

CONCAT_KEY_COLLISIONS_SQL = f"""
WITH categorized AS ({CATEGORIZED_INTERACTIONS_SQL}),
pairs AS (SELECT user_id, item_id FROM ledger
          WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT c.* FROM categorized c
WHERE c.user_id IS NOT NULL AND c.item_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM pairs p WHERE p.user_id || p.item_id = c.user_id || c.item_id)
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = c.user_id AND p.item_id = c.item_id)
"""

CATALOG_ORPHANS_SQL = f"""
WITH interactions AS ({INTERACTIONS_SQL})
SELECT item_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE interaction_type = 'click_out')::BIGINT AS n_clicks,
       count(DISTINCT user_id)::BIGINT AS n_users
FROM interactions i
WHERE item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM item_metadata m WHERE m.id = i.item_id)
GROUP BY item_id
"""

DUPLICATE_CATALOG_IDS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows,
       coalesce(list_sort(list(DISTINCT category_type)
                           FILTER (WHERE category_type IS NOT NULL)), []::VARCHAR[])
         AS categories,
       count(DISTINCT category_type)::BIGINT AS n_categories
FROM item_metadata GROUP BY id HAVING count(*) >= 2
"""
