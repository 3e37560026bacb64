"""Every read-only job equals its DuckDB statement on the small and odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tessera.operators import interactions as ix
from tessera.operators import queries as qx
from tessera.operators import reports
from tessera.operators import vectors as vx
from tessera.plans import items, media, searches, streams
from tessera.operators import media as mx

CASES = [
    ("interactions", items.interactions, ix.INTERACTIONS_SQL),
    ("categorized_interactions", items.categorized_interactions,
     ix.CATEGORIZED_INTERACTIONS_SQL),
    ("unprocessed_interactions", items.unprocessed_interactions,
     ix.UNPROCESSED_INTERACTIONS_SQL),
    ("pending_items", items.pending_items, ix.PENDING_ITEMS_SQL),
    ("pending_items_page", items.pending_items_page, items.PENDING_ITEMS_PAGE_SQL),
    ("user_batches", items.user_batches, ix.USER_BATCHES_SQL),
    ("namespace_batches", items.namespace_batches, items.NAMESPACE_BATCHES_SQL),
    ("pending_backlog", items.pending_backlog, ix.PENDING_BACKLOG_SQL),
    ("concat_key_collisions", items.concat_key_collisions, ix.CONCAT_KEY_COLLISIONS_SQL),
    ("catalog_orphans", items.catalog_orphans, ix.CATALOG_ORPHANS_SQL),
    ("duplicate_catalog_ids", items.duplicate_catalog_ids, ix.DUPLICATE_CATALOG_IDS_SQL),
    ("seen_pairs", items.seen_pairs, vx.SEEN_PAIRS_SQL),
    ("unseen_items", items.unseen_items, items.UNSEEN_ITEMS_SQL),
    ("attach_vectors", items.attach_vectors, items.ATTACH_VECTORS_SQL),
    ("dedup_listings", items.dedup_listings, items.DEDUP_LISTINGS_SQL),
    ("dedup_leftovers", items.dedup_leftovers, items.DEDUP_LEFTOVERS_SQL),
    ("vector_records", items.vector_records, items.VECTOR_RECORDS_SQL),
    ("ledger_rows", items.ledger_rows, items.LEDGER_ROWS_SQL),
    ("serving_rows", items.serving_rows, items.SERVING_ROWS_SQL),
    ("sync_rejects", items.sync_rejects, items.SYNC_REJECTS_SQL),
    ("missing_item_vectors", items.missing_item_vectors, items.MISSING_ITEM_VECTORS_SQL),
    ("iso_metadata_times", items.iso_metadata_times, vx.ISO_METADATA_TIMES_SQL),
    ("fetch_vectors", items.fetch_vectors, items.FETCH_VECTORS_SQL),
    ("user_vector_lookup", items.user_vector_lookup, items.USER_VECTOR_LOOKUP_SQL),
    ("unprocessed_queries", searches.unprocessed_queries, qx.UNPROCESSED_QUERIES_SQL),
    ("pending_queries", searches.pending_queries, qx.PENDING_QUERIES_SQL),
    ("pending_pin_queries", searches.pending_pin_queries, qx.PENDING_PIN_QUERIES_SQL),
    ("pending_queries_page", searches.pending_queries_page, searches.PENDING_QUERIES_PAGE_SQL),
    ("pending_pin_queries_page", searches.pending_pin_queries_page,
     searches.PENDING_PIN_QUERIES_PAGE_SQL),
    ("word_counts", searches.word_counts, qx.WORD_COUNTS_SQL),
    ("text_dataset", searches.text_dataset, searches.TEXT_DATASET_SQL),
    ("mint_point_ids", searches.mint_point_ids, searches.MINT_POINT_IDS_SQL),
    ("query_ledger_rows", searches.query_ledger_rows, searches.QUERY_LEDGER_ROWS_SQL),
    ("processed_pairs", searches.processed_pairs, qx.PROCESSED_PAIRS_SQL),
    ("state_reconciliation", searches.state_reconciliation, reports.STATE_RECONCILIATION_SQL),
    ("unseen_image_rows", media.unseen_image_rows, mx.UNSEEN_IMAGE_ROWS_SQL),
    ("stream_pending_items", streams.stream_pending_items, ix.PENDING_ITEMS_SQL),
    ("stream_pending_queries", streams.stream_pending_queries, qx.PENDING_QUERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_statement(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
