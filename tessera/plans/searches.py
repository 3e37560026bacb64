"""Read-only jobs over the search logs and the ledger, plus the state report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import outcomes, paging
from tessera.operators import queries as qx
from tessera.operators import reports
from tessera.plans.items import DEFAULT_RUN_TS
from tessera.sources import load

# Texts need strictly more than this many words to be embedded.
DEFAULT_MIN_TEXT_SIZE = 2
TEXT_COLUMNS = ["query_id", "user_id", "text", "n_words", "point_id"]


def unprocessed_queries(spark: SparkSession, folder: str, kind: str = qx.SEARCH_LOG) -> DataFrame:
    """Rows of one search log whose (user, query) the ledger has not recorded."""
    return qx.unprocessed_queries(load(spark, folder, kind), load(spark, folder, "ledger"), kind)


def pending_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Pending image searches: newest unprocessed row per (user, image link, text)."""
    return qx.pending_queries(load(spark, folder, qx.SEARCH_LOG), load(spark, folder, "ledger"),
                              qx.SEARCH_LOG)


def pending_pin_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Pending pin searches: newest unprocessed row per (user, pin, text)."""
    return qx.pending_queries(load(spark, folder, qx.PIN_LOG), load(spark, folder, "ledger"),
                              qx.PIN_LOG)


def pending_queries_page(spark: SparkSession, folder: str, n: int | None = 200,
                         index: int = 1) -> DataFrame:
    """Page ``index`` of ``n`` pending image searches in (user, query id) order."""
    return paging.page(pending_queries(spark, folder), ["user_id", "query_id"], n, index)


def pending_pin_queries_page(spark: SparkSession, folder: str, n: int | None = 200,
                             index: int = 1) -> DataFrame:
    """Page ``index`` of ``n`` pending pin searches in (user, query id) order."""
    return paging.page(pending_pin_queries(spark, folder), ["user_id", "query_id"], n, index)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of every search and pin text."""
    return qx.word_counts(load(spark, folder, qx.SEARCH_LOG), load(spark, folder, qx.PIN_LOG))


def text_rows(spark: SparkSession, folder: str, kind: str = qx.SEARCH_LOG,
              min_text_size: int = DEFAULT_MIN_TEXT_SIZE,
              ledger: DataFrame | None = None) -> DataFrame:
    """Pending texts of one log worth embedding, with point ids and metadata.

    ``ledger`` replaces the folder's ledger, e.g. with a state root's.
    """
    ledger = ledger if ledger is not None else load(spark, folder, "ledger")
    pending = qx.pending_queries(load(spark, folder, kind), ledger, kind)
    return qx.text_dataset(pending, min_text_size, kind)


def text_dataset(spark: SparkSession, folder: str,
                 min_text_size: int = DEFAULT_MIN_TEXT_SIZE) -> DataFrame:
    """Pending search texts with more than ``min_text_size`` words, with point ids."""
    return text_rows(spark, folder, qx.SEARCH_LOG, min_text_size).select(*TEXT_COLUMNS)


def mint_point_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable point ids for every search, pin and image row."""
    return qx.mint_point_ids(load(spark, folder, qx.SEARCH_LOG), load(spark, folder, qx.PIN_LOG),
                             load(spark, folder, "image_rows"))


def query_ledger_rows(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      min_text_size: int = DEFAULT_MIN_TEXT_SIZE) -> DataFrame:
    """Ledger rows that publishing this run's search and pin texts appends."""
    keys = ["point_id", "user_id", "query_id"]
    texts = (text_rows(spark, folder, qx.SEARCH_LOG, min_text_size).select(*keys)
             .unionByName(text_rows(spark, folder, qx.PIN_LOG, min_text_size).select(*keys)))
    return qx.query_ledger_rows(texts, run_ts)


def processed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, item) and (user, query) pairs of the ledger."""
    return qx.processed_pairs(load(spark, folder, "ledger"))


def state_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which (user, item) pairs the ledger, serving and user vectors each hold."""
    return reports.state_reconciliation(load(spark, folder, "ledger"),
                                        load(spark, folder, "serving"),
                                        load(spark, folder, "user_vectors"))


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How many clicks and saves each search of both logs led to, and when the first came."""
    return outcomes.search_outcomes({log: load(spark, folder, log) for log in (qx.SEARCH_LOG, qx.PIN_LOG)},
                                    load(spark, folder, "click_out"), load(spark, folder, "saved"))


PENDING_QUERIES_PAGE_SQL = f"""
SELECT * FROM ({qx.PENDING_QUERIES_SQL})
ORDER BY user_id NULLS LAST, query_id NULLS LAST LIMIT 200 OFFSET 200
"""
PENDING_PIN_QUERIES_PAGE_SQL = f"""
SELECT * FROM ({qx.PENDING_PIN_QUERIES_SQL})
ORDER BY user_id NULLS LAST, query_id NULLS LAST LIMIT 200 OFFSET 200
"""
TEXT_DATASET_SQL = qx.text_dataset_sql(qx.SEARCH_LOG, DEFAULT_MIN_TEXT_SIZE)
QUERY_LEDGER_ROWS_SQL = qx.query_ledger_rows_sql(DEFAULT_MIN_TEXT_SIZE, DEFAULT_RUN_TS)
MINT_POINT_IDS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT * FROM (
    SELECT 'search_queries' AS source, id AS row_key FROM search_queries
    UNION ALL SELECT 'pin_queries', id FROM pin_queries
    UNION ALL SELECT 'image_rows',
      coalesce(user_id, chr(0)) || chr(31) || coalesce(item_id, chr(0)) || chr(31)
        || coalesce(image_location, chr(0)) FROM image_rows))
SELECT source, row_key, {qx.duck_point_id('source', 'row_key')} AS point_id FROM keys
"""
