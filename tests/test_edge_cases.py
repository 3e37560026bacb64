"""Small hand-built inputs for each rule of the item pipeline and its functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions import iso_text, point_id, row_key, word_count
from tessera.operators import interactions as ix
from tessera.operators import paging
from tessera.operators import vectors as vx
from tessera.sinks import merge
from tessera.sinks.store import StateTable

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def logs(spark, rows):
    return spark.createDataFrame([(T0, *r) for r in rows], schemas.INTERACTION_LOG)


def catalog(spark, rows):
    return spark.createDataFrame([(i, c) + (None,) * 10 for i, c in rows], schemas.ITEM_METADATA)


def ledger(spark, rows=()):
    return spark.createDataFrame([("p", "2025-01-01T00:00:00", u, i, q) for u, i, q in rows],
                                 schemas.LEDGER)


def pending(spark, clicks, saves, cat, led=()):
    return ix.pending_items(logs(spark, clicks), logs(spark, saves), catalog(spark, cat),
                            ledger(spark, led))


def test_rows_without_point_drop(spark):
    assert pending(spark, [("u1", "i1", None)], [], [("i1", "c")]).count() == 0


def test_click_beats_save(spark):
    row = pending(spark, [("u1", "i1", "p2")], [("u1", "i1", "p1")], [("i1", "c")]).first()
    assert (row["point_id"], row["interaction_type"]) == ("p2", "click_out")


def test_smallest_point_wins_a_tie(spark):
    row = pending(spark, [("u1", "i1", "p2"), ("u1", "i1", "p1")], [], [("i1", "c")]).first()
    assert row["point_id"] == "p1"


def test_item_listed_twice_gives_smallest_category(spark):
    rows = pending(spark, [("u1", "i1", "p1")], [], [("i1", "b"), ("i1", "a"), ("i1", None)])
    assert [r["category_type"] for r in rows.collect()] == ["a"]


def test_uncatalogued_item_drops(spark):
    assert pending(spark, [("u1", "i9", "p1")], [], [("i1", "c")]).count() == 0


def test_ledger_pairs_are_compared_column_by_column(spark):
    rows = pending(spark, [("12", "3", "p1"), ("1", "23", "p2")], [],
                   [("3", "c"), ("23", "c")], led=[("1", "23", None)])
    assert [(r["user_id"], r["item_id"]) for r in rows.collect()] == [("12", "3")]


def test_null_users_keep_their_own_rows(spark):
    rows = pending(spark, [(None, "i1", "p1"), (None, "i2", "p2")], [],
                   [("i1", "c"), ("i2", "c")])
    assert rows.count() == 2


def test_white_space_makes_another_item(spark):
    rows = pending(spark, [("u1", " 1", "p1")], [], [("1", "c")])
    assert rows.count() == 0


def attached_rows(spark, rows):
    schema = ("user_id string, item_id string, point_id string, interaction_type string, "
              "category_type string, values array<float>, listing_id string, "
              "created_at timestamp, updated_at timestamp")
    return spark.createDataFrame([(u, i, p, "click_out", "c", [1.0], lst, T0, None)
                                  for u, i, p, lst in rows], schema)


def test_dedup_keeps_smallest_point_per_user_and_listing(spark):
    rows = attached_rows(spark, [("u1", "i1", "p2", "L"), ("u1", "i2", "p1", "L"),
                                 ("u2", "i3", "p3", "L"), ("u1", "i4", "p4", None),
                                 ("u1", "i5", "p5", "")])
    kept = {(r["user_id"], r["point_id"]) for r in vx.dedup_listings(rows).collect()}
    assert kept == {("u1", "p1"), ("u2", "p3")}
    left = vx.dedup_leftovers(rows).collect()
    assert [(r["point_id"], r["winner_point_id"]) for r in left] == [("p2", "p1")]


def test_empty_item_rejects_only_that_row(spark):
    rows = attached_rows(spark, [("u1", "", "p1", "L1"), ("u1", "i2", "p2", "L2")])
    records = vx.vector_records(vx.dedup_listings(rows)).collect()
    assert [r["id"] for r in records] == ["p2"]
    reasons = rows.withColumn("reason", vx.reject_reason()).where("reason is not null")
    assert [r["reason"] for r in reasons.collect()] == ["empty_item_id"]


def test_vectors_are_matched_by_key_in_their_own_namespace(spark):
    unseen = spark.createDataFrame(
        [("u1", "i1", "p1", "click_out", "dresses"), ("u1", "i2", "p2", "click_out", "dresses")],
        "user_id string, item_id string, point_id string, interaction_type string, "
        "category_type string")
    vectors = spark.createDataFrame(
        [("shoes", "p1", [9.0], ("L1", T0, None, None, None, None)),
         ("dresses", "p2", [2.0], ("L2", T0, None, None, None, None))], schemas.ITEM_VECTORS)
    rows = vx.attach_vectors(unseen, vectors).collect()
    assert [(r["point_id"], r["values"]) for r in rows] == [("p2", [2.0])]


def test_seen_pairs_match_null_to_null(spark):
    rows = spark.createDataFrame([("u1", None), ("u1", "i1"), ("u2", "i2")],
                                 "user_id string, item_id string")
    serving = spark.createDataFrame([("u1", None, "p"), ("u2", "i2", "p")], schemas.SERVING)
    assert [tuple(r) for r in vx.drop_seen(rows, serving).collect()] == [("u1", "i1")]


def test_iso_text_drops_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),),
                                (dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (None,)],
                               "ts timestamp")
    assert [r[0] for r in df.select(iso_text("ts")).collect()] == [
        "2024-01-02T03:04:05", "2024-01-02T03:04:05.120000", None]


@pytest.mark.parametrize("text,words", [
    ("a b", 2), (" a  b\tc ", 3), ("", 0), (None, None), ("a b", 2),
    ("　x y z", 3), ("   ", 0), ("emoji \U0001F600 ok", 3)])
def test_word_count_splits_on_unicode_white_space(spark, text, words):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(word_count("text")).first()[0] == words
    if text is not None:
        assert len(text.split()) == words


def test_point_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("u", "i", None), ("u", "i", ""), ("u", None, "x")],
                               "a string, b string, c string")
    ids = [r[0] for r in df.select(point_id(F.lit("image_rows"), row_key("a", "b", "c")))
           .collect()]
    again = [r[0] for r in df.select(point_id(F.lit("image_rows"), row_key("a", "b", "c")))
             .collect()]
    assert ids == again and len(set(ids)) == 3


def test_pages_are_disjoint_and_cover_the_rows(spark):
    df = spark.range(0, 237).select(F.format_string("%05d", "id").alias("k"),
                                    (F.col("id") % 7).cast("string").alias("g"))
    pages = [paging.page(df, ["g", "k"], 50, i).collect() for i in range(6)]
    keys = [r["k"] for page in pages for r in page]
    assert len(keys) == len(set(keys)) == 237
    expected = sorted(df.collect(), key=lambda r: (r["g"], r["k"]))
    assert [r["k"] for r in expected] == keys


def test_numbered_rows_match_a_sort(spark):
    df = spark.range(0, 500).select(F.format_string("%05d", (F.col("id") * 37) % 500).alias("k"))
    numbered = paging.number_rows(df, ["k"], partitions=7).collect()
    assert sorted((r["seq"], r["k"]) for r in numbered) == [
        (i + 1, f"{i:05d}") for i in range(500)]


def state_table(spark, scratch, rows, schema, user_column):
    table = StateTable(spark, scratch, "table", schema, user_column=user_column)
    table.replace(rows, "old", "write")
    return table


def test_serving_upsert_rules(spark, scratch):
    table = spark.createDataFrame([("u1", "i1", "old"), ("u1", None, "x"), ("u2", "i2", "y"),
                                   ("u2", "i2", "y")], schemas.SERVING)
    new = spark.createDataFrame([("u1", "i1", "p9"), ("u1", "i1", "p8"), (None, "i3", "p"),
                                 ("u3", "", "p"), ("u3", "i3", None)], schemas.SERVING)
    result = merge.check_serving(new)
    stored = state_table(spark, scratch, table, schemas.SERVING, "user_id")
    stored.upsert(result.accepted, merge.SERVING_KEYS, "new", "write")
    assert sorted(tuple(r) for r in result.accepted.collect()) == [("u1", "i1", "p8")]
    assert sorted(r["reason"] for r in result.rejected.collect()) == [
        "duplicate_key", "empty_item_id", "null_point_id", "null_user"]
    assert sorted((tuple(r) for r in stored.read().collect()), key=str) == sorted(
        [("u1", "i1", "p8"), ("u1", None, "x"), ("u2", "i2", "y"), ("u2", "i2", "y")], key=str)


def test_user_vector_upsert_rejects_repeated_keys(spark, scratch):
    meta = (None,) * 14
    table = spark.createDataFrame([("u1", "p1", [1.0], meta), ("u1", "p2", [2.0], meta)],
                                  schemas.USER_VECTORS)
    new = spark.createDataFrame([("u1", "p1", [5.0], meta), ("u1", "p2", [6.0], meta),
                                 ("u1", "p2", [7.0], meta)], schemas.USER_VECTORS)
    result = merge.check_user_vectors(new)
    stored = state_table(spark, scratch, table, schemas.USER_VECTORS, "namespace")
    stored.upsert(result.accepted, merge.VECTOR_KEYS, "new", "write")
    merged = {r["id"]: r["values"] for r in stored.read().collect()}
    assert merged == {"p1": [5.0], "p2": [2.0]}
    assert result.rejected.count() == 2
