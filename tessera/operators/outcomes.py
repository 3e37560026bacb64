"""Credit clicks and saves to the searches that led to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEARCH = "struct<query_id:string,log:string>"


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where("user_id is not null and created_at is not null")


def search_outcomes(logs: dict[str, DataFrame], click_out: DataFrame, saved: DataFrame) -> DataFrame:
    """Per search of ``logs`` (by log name) the events credited to it: n_clicks, n_saves, first_event_at.

    Repeated events count once per log.  An event belongs to the latest
    search of its user that isn't later; ties go to the smallest id, then
    the smallest log name.  Searches without events, user or time stay.

    The latest search is looked up within an hour of one user, and carried
    over from earlier hours by one row per user and hour, so a very active
    user is no single group of events.
    """
    asked = reduce(DataFrame.union, (rows.select(F.lit(log).alias("log"), F.col("id").alias("query_id"),
                                                 "user_id", "created_at") for log, rows in logs.items()))
    searches = (_dated(asked).groupBy("user_id", "created_at")
                .agg(F.min(F.struct("query_id", "log")).alias("search")))
    events = [_dated(log).distinct().select("user_id", "created_at", F.lit(None).cast(SEARCH).alias("search"),
                                            F.lit(clicks).alias("clicks"), F.lit(1 - clicks).alias("saves"))
              for log, clicks in ((click_out, 1), (saved, 0))]
    hour = F.date_trunc("hour", "created_at").alias("hour")
    moments = (reduce(DataFrame.union, events, searches.select("*", F.lit(0).alias("clicks"), F.lit(0).alias("saves")))
               .groupBy("user_id", "created_at", hour)
               .agg(F.min("search").alias("search"), F.sum("clicks").alias("clicks"), F.sum("saves").alias("saves")))
    so_far = Window.partitionBy("user_id", "hour").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("search", F.last("search", ignorenulls=True).over(so_far)).where("clicks + saves > 0")

    no_search = F.lit(None).cast(f"struct<created_at:timestamp,search:{SEARCH}>")
    hours = (searches.select("user_id", hour, F.struct("created_at", "search").alias("latest"))
             .union(_dated(click_out).union(_dated(saved)).select("user_id", hour, no_search))
             .groupBy("user_id", "hour").agg(F.max("latest").alias("latest")))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # Dealt out anew, so that the join has shuffles of its own and a busy hour can be split.
    hours = (hours.select("user_id", "hour", F.last("latest", ignorenulls=True).over(before)["search"].alias("earlier"))
             .repartition("user_id", "hour", "earlier"))
    credited = (moments.join(hours, ["user_id", "hour"])
                .select(F.coalesce("search", "earlier").alias("search"), "clicks", "saves", "created_at")
                .where("search is not null").groupBy("search.log", "search.query_id")
                .agg(F.sum("clicks").alias("n_clicks"), F.sum("saves").alias("n_saves"),
                     F.min("created_at").alias("first_event_at")))
    return (asked.select("log", "query_id").join(credited, ["log", "query_id"], "left")
            .select("log", "query_id", F.coalesce("n_clicks", F.lit(0)).alias("n_clicks"),
                    F.coalesce("n_saves", F.lit(0)).alias("n_saves"), "first_event_at"))


SEARCH_OUTCOMES_SQL = """
WITH asked AS (
  SELECT 'search_queries' AS log, id AS query_id, user_id, created_at FROM search_queries UNION ALL
  SELECT 'pin_queries', id, user_id, created_at FROM pin_queries),
latest AS (
  SELECT * FROM asked WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, created_at ORDER BY query_id, log) = 1),
events AS (
  SELECT *, true AS click FROM (SELECT DISTINCT * FROM click_out) UNION ALL
  SELECT *, false FROM (SELECT DISTINCT * FROM saved)),
credited AS (
  SELECT s.log, s.query_id, count(*) FILTER (WHERE click) AS n_clicks, count(*) FILTER (WHERE NOT click) AS n_saves,
         min(e.created_at) AS first_event_at
  FROM events e ASOF JOIN latest s ON e.user_id = s.user_id AND e.created_at >= s.created_at
  GROUP BY ALL)
SELECT log, query_id, coalesce(n_clicks, 0) AS n_clicks, coalesce(n_saves, 0) AS n_saves, first_event_at
FROM asked LEFT JOIN credited USING (log, query_id)
"""
