"""Search logs: what is still unprocessed, the newest copy of each search, texts to embed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import point_id, row_key
from tessera.functions.text import has_more_words_than, word_count
from tessera.functions.times import iso_text_of

SEARCH_LOG = "search_queries"
PIN_LOG = "pin_queries"
IMAGE_ROWS = "image_rows"

# The column that holds the image link of each log kind.
LINK_COLUMN = {SEARCH_LOG: "image_url", PIN_LOG: "pin_id"}


def ledger_query_pairs(ledger: DataFrame) -> DataFrame:
    """(user_id, query_id) pairs of the ledger that can match a log row."""
    return (ledger.where(F.col("user_id").isNotNull() & F.col("query_id").isNotNull())
            .select("user_id", F.col("query_id").alias("id")))


def drop_processed_queries(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Log rows whose (user_id, id) no ledger row records as (user_id, query_id)."""
    return log.join(ledger_query_pairs(ledger), ["user_id", "id"], "left_anti")


def unprocessed_queries(log: DataFrame, ledger: DataFrame, kind: str = SEARCH_LOG) -> DataFrame:
    """Unprocessed rows of one log in the common layout of both logs."""
    null = F.lit(None).cast("string")
    rows = drop_processed_queries(log, ledger)
    return rows.select(
        F.col("id").alias("query_id"), "user_id",
        (F.col("image_url") if kind == SEARCH_LOG else null).alias("image_url"),
        (F.col("pin_id") if kind == PIN_LOG else null).alias("pin_id"),
        "text", "created_at")


def newest_per_search(rows: DataFrame, link_col: str) -> DataFrame:
    """One row per (user_id, link, text): latest created_at, null oldest, then smallest id.

    Written as a minimum aggregate rather than a window so Spark combines
    repeats map-side before the shuffle.
    """
    others = [c for c in rows.columns if c not in ("user_id", link_col, "text")]
    order = F.struct(F.col("created_at").isNull().alias("_no_time"),
                     (-F.unix_micros("created_at")).alias("_age"),
                     F.col("id").alias("_id"))
    best = (rows.groupBy("user_id", link_col, "text")
            .agg(F.min(F.struct(order.alias("_o"), *[F.col(c) for c in others])).alias("_w")))
    return best.select("user_id", link_col, "text", *[F.col(f"_w.{c}").alias(c) for c in others])


def pending_queries(log: DataFrame, ledger: DataFrame, kind: str = SEARCH_LOG) -> DataFrame:
    """Unprocessed searches, newest per (user, link, text); ranked after the ledger filter."""
    link_col = LINK_COLUMN[kind]
    newest = newest_per_search(drop_processed_queries(log, ledger), link_col)
    extra = [c for c in log.columns if c not in ("id", "user_id", link_col, "text", "created_at")]
    return newest.select("user_id", link_col, "text", "created_at", *extra,
                         F.col("id").alias("query_id"),
                         F.lit(None).cast("string").alias("item_id"))


def word_counts(search_queries: DataFrame, pin_queries: DataFrame) -> DataFrame:
    """Word count of every search and pin text, per log and query id."""
    def counted(log: DataFrame, kind: str) -> DataFrame:
        return log.select(F.lit(kind).alias("log"), F.col("id").alias("query_id"),
                          word_count("text").alias("n_words"))
    return counted(search_queries, SEARCH_LOG).unionByName(counted(pin_queries, PIN_LOG))


def text_dataset(pending: DataFrame, min_text_size: int, kind: str = SEARCH_LOG) -> DataFrame:
    """Pending texts with strictly more than ``min_text_size`` words, with point ids.

    The point id derives from the log and query id, so reruns and task
    retries mint the same id.  The rest of the pending row is kept as
    ``metadata``.
    """
    kept = pending.where(has_more_words_than("text", min_text_size))
    rest = [c for c in pending.columns if c not in ("query_id", "user_id", "text")]
    return kept.select("query_id", "user_id", "text", word_count("text").alias("n_words"),
                       point_id(F.lit(kind), F.col("query_id")).alias("point_id"),
                       F.struct(*rest).alias("metadata"))


def image_row_key() -> F.Column:
    return row_key("user_id", "item_id", "image_location")


def mint_point_ids(search_queries: DataFrame, pin_queries: DataFrame,
                   image_rows: DataFrame) -> DataFrame:
    """One stable point id per distinct source row of the three inputs."""
    keys = (search_queries.select(F.lit(SEARCH_LOG).alias("source"), F.col("id").alias("row_key"))
            .unionByName(pin_queries.select(F.lit(PIN_LOG).alias("source"),
                                            F.col("id").alias("row_key")))
            .unionByName(image_rows.select(F.lit(IMAGE_ROWS).alias("source"),
                                           image_row_key().alias("row_key")))
            .distinct())
    return keys.select("source", "row_key", point_id(F.col("source"), F.col("row_key"))
                       .alias("point_id"))


def query_ledger_rows(text_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows for published text vectors: query id set, item id null."""
    return (text_rows.where(F.col("user_id").isNotNull())
            .select(F.col("point_id").alias("id"), F.lit(iso_text_of(run_ts)).alias("created_at"),
                    "user_id", F.lit(None).cast("string").alias("item_id"), "query_id"))


def processed_pairs(ledger: DataFrame) -> DataFrame:
    """Distinct (user, item) and (user, query) pairs earlier runs recorded."""
    return (ledger.where(F.col("item_id").isNotNull() | F.col("query_id").isNotNull())
            .select("user_id", "item_id", "query_id").distinct()
            .withColumn("kind", F.when(F.col("item_id").isNotNull(), F.lit("item"))
                        .otherwise(F.lit("query"))))


# DuckDB statements for the same results.
UNPROCESSED_QUERIES_SQL = """
SELECT id AS query_id, user_id, image_url, NULL::VARCHAR AS pin_id, text, created_at
FROM search_queries q
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = q.user_id AND l.query_id = q.id)
"""


def pending_queries_sql(kind: str) -> str:
    link, extra = ("image_url", "device") if kind == SEARCH_LOG else ("pin_id", "locale")
    return f"""
SELECT user_id, {link}, text, created_at, {extra}, id AS query_id, NULL::VARCHAR AS item_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, {link}, text
                               ORDER BY created_at DESC NULLS LAST, id) AS rn
  FROM {kind} q
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = q.user_id AND l.query_id = q.id))
WHERE rn = 1
"""


PENDING_QUERIES_SQL = pending_queries_sql(SEARCH_LOG)
PENDING_PIN_QUERIES_SQL = pending_queries_sql(PIN_LOG)

# Python's white space for str.split(), as a DuckDB (RE2) character class.
_DUCK_WORD = (r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def duck_word_count(expr: str) -> str:
    return f"len(regexp_extract_all({expr}, '{_DUCK_WORD}'))::BIGINT"


WORD_COUNTS_SQL = f"""
SELECT 'search_queries' AS log, id AS query_id,
       CASE WHEN text IS NULL THEN NULL ELSE {duck_word_count('text')} END AS n_words
FROM search_queries
UNION ALL
SELECT 'pin_queries' AS log, id AS query_id,
       CASE WHEN text IS NULL THEN NULL ELSE {duck_word_count('text')} END AS n_words
FROM pin_queries
"""


def duck_point_id(source: str, key: str) -> str:
    digest = f"sha256({source} || chr(31) || {key})"
    return (f"concat_ws('-', substr({digest}, 1, 8), substr({digest}, 9, 4), "
            f"substr({digest}, 13, 4), substr({digest}, 17, 4), substr({digest}, 21, 12))")


def text_dataset_sql(kind: str, min_text_size: int) -> str:
    return f"""
SELECT query_id, user_id, text, {duck_word_count('text')} AS n_words,
       {duck_point_id(f"'{kind}'", 'query_id')} AS point_id
FROM ({pending_queries_sql(kind)})
WHERE text IS NOT NULL AND text <> '' AND {duck_word_count('text')} > {min_text_size}
"""


def query_ledger_rows_sql(min_text_size: int, run_ts: dt.datetime) -> str:
    rows = " UNION ALL ".join(
        f"SELECT point_id AS id, '{iso_text_of(run_ts)}' AS created_at, user_id, "
        f"NULL::VARCHAR AS item_id, query_id FROM ({text_dataset_sql(kind, min_text_size)}) "
        f"WHERE user_id IS NOT NULL"
        for kind in (SEARCH_LOG, PIN_LOG))
    return rows


PROCESSED_PAIRS_SQL = """
SELECT DISTINCT user_id, item_id, query_id,
       CASE WHEN item_id IS NOT NULL THEN 'item' ELSE 'query' END AS kind
FROM ledger WHERE item_id IS NOT NULL OR query_id IS NOT NULL
"""
