"""Refreshing, repairing and reporting on the stored state."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tessera import schemas
from tessera.operators import outcomes
from tessera.operators import upkeep as ux
from tessera.plans import items, searches, upkeep

CASES = [("refresh_user_vectors", upkeep.refresh_user_vectors, ux.REFRESH_USER_VECTORS_SQL),
         ("repair_user_state", upkeep.repair_user_state, ux.REPAIR_USER_STATE_SQL),
         ("listing_history", upkeep.listing_history, ux.LISTING_HISTORY_SQL),
         ("rehome_item_vectors", upkeep.rehome_item_vectors, ux.REHOME_ITEM_VECTORS_SQL),
         ("forget_users", upkeep.forget_users, ux.FORGET_USERS_SQL),
         ("search_outcomes", searches.search_outcomes, outcomes.SEARCH_OUTCOMES_SQL)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_statement(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) > 0


def commits(state) -> int:
    return sum(row["table_name"] in ("user_vectors", "ledger", "serving") for row in state.log.rows())


def save_tables(state, target) -> None:
    """All tables as a job left them, written to a folder of their own."""
    for name, schema in schemas.TABLES.items():
        state.table(name, schema, upkeep.USER_TABLES.get(name)).read().write.parquet(f"{target}/{name}.parquet")


def test_rehomed_vectors_are_found_in_their_category(spark, small_folder, scratch):
    state = upkeep.stored_tables(spark, small_folder, "rehome-twice")
    assert upkeep.rehome_item_vectors(spark, small_folder, state).count() > 0
    written = len([r for r in state.log.rows() if r["table_name"] == "item_vectors"])
    assert upkeep.rehome_item_vectors(spark, small_folder, state).count() == 0
    assert written == len([r for r in state.log.rows() if r["table_name"] == "item_vectors"]) == 1
    save_tables(state, scratch)
    missing = items.missing_item_vectors(spark, scratch).where("category_type is not null")
    assert missing.where("size(other_namespaces) > 0").isEmpty()


def test_a_stopped_erasure_can_be_repeated(spark, small_folder, monkeypatch):
    state = upkeep.stored_tables(spark, small_folder, "forget-stopped")
    real, calls = ux.without_users, []

    def failing(name, rows, users):
        calls.append(name)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(name, rows, users)

    monkeypatch.setattr(ux, "without_users", failing)
    with pytest.raises(RuntimeError):
        upkeep.forget_users(spark, small_folder, suffix="0", state=state, run_id="erase")
    found = upkeep.forget_users(spark, small_folder, suffix="0", state=state, run_id="erase")
    assert found.where("n_removed > 0").count() > 0
    assert upkeep.forget_users(spark, small_folder, suffix="0", state=state).isEmpty()


def test_events_go_to_the_latest_search_before_them(spark):
    def at(*rows):
        return [(*row[:-1], None if row[-1] is None else f"2025-05-{row[-1]}") for row in rows]

    def log(rows):
        return (spark.createDataFrame(rows, "user_id string, item_id string, created_at string")
                .selectExpr("cast(created_at as timestamp) created_at", "user_id", "item_id", "item_id as point_id"))

    def asked(rows):
        return (spark.createDataFrame(rows, "id string, user_id string, created_at string")
                .selectExpr("id", "user_id", "cast(created_at as timestamp) created_at"))

    first = asked(at(("b", "u", "02 10:00:00"), ("c", "u", "20 10:30:00"), ("n", None, "02 10:00:00"), ("t", "u", None)))
    second = asked(at(("a", "u", "02 10:00:00"), ("b", "u", "02 10:00:00")))
    clicks = log(at(("u", "i", "01 00:00:00"), ("u", "i", "02 10:00:00"), ("u", "i", "02 10:00:00"),
                    ("u", None, "19 23:00:00"), ("u", "i", "20 10:29:59"), ("v", "i", "21 00:00:00")))
    saves = log(at(("u", "i", "20 10:30:00"), ("u", "j", "30 00:00:00"), (None, "i", "30 00:00:00")))
    found = outcomes.search_outcomes({"search_queries": first, "pin_queries": second}, clicks, saves)
    assert sorted((r.log[0] + r.query_id, r.n_clicks, r.n_saves, r.first_event_at and r.first_event_at.day)
                  for r in found.collect()) == [
        ("pa", 3, 0, 2), ("pb", 0, 0, None), ("sb", 0, 0, None), ("sc", 0, 2, 20), ("sn", 0, 0, None), ("st", 0, 0, None)]


def test_elements_decide_whether_a_vector_is_current(spark):
    nan, null = float("nan"), None
    stored = [[1.0, nan, null], [1.0, null], null, [1.0], [0.0]]
    source = [[1.0, nan, null], [null, 1.0], [2.0], [1.0, 1.0], null]
    meta = "struct<listing_id:string,created_at:timestamp,updated_at:timestamp,title:string,brand:string,price:double>"
    user = "namespace string, id string, values array<float>, metadata struct<item_id:string>"
    users = spark.createDataFrame([("u", f"p{i}", x, ("i",)) for i, x in enumerate(stored)], user)
    items = spark.createDataFrame([("c", f"p{i}", x, None) for i, x in enumerate(source)],
                                  f"namespace string, id string, values array<float>, metadata {meta}")
    catalog = spark.createDataFrame([("i", "c"), ("i", "b")], "id string, category_type string")
    found = {r.id: r.status for r in ux.compare_with_sources(users, catalog, items).collect()}
    assert [found[f"p{i}"] for i in range(5)] == ["current", "refreshed", "refreshed", "refreshed", "no_source"]
