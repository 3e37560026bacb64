"""Jobs that keep the stored state right after runs that failed or photos that changed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.times import iso_text, iso_text_of
from tessera.operators import upkeep as ux
from tessera.operators import vectors as vx
from tessera.plans.items import DEFAULT_RUN_TS, ItemInputs
from tessera.plans.publish import fresh_state
from tessera.plans.sync import SyncState, user_vector_rows
from tessera.session import new_work_folder
from tessera.sinks import merge
from tessera.sources import load
from tessera.sources.tables import table_path

COMPARED = T.StructType([*(T.StructField(name, T.StringType()) for name in ("namespace", "id", "status")),
                         *(schemas.USER_VECTORS[name] for name in ("values", "metadata"))])
REPAIRS = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("user_id", "item_id", "point_id", "category_type")),
    *(T.StructField(name, T.BooleanType()) for name in ("added_vector", "added_ledger", "added_serving"))])

REHOMED = T.StructType([T.StructField(name, T.StringType()) for name in ("namespace", "id", "source_namespace")])
FORGOTTEN = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("table_name", T.StringType()),
                          T.StructField("n_removed", T.LongType())])
# Tables that name users, and the column by which those that are upserted are dealt out.
USER_TABLES = {"click_out": None, "saved": None, "search_queries": None, "pin_queries": None, "image_rows": None,
               "ledger": None, "serving": "user_id", "user_vectors": "namespace"}


def stored_tables(spark: SparkSession, folder: str, purpose: str) -> SyncState:
    """A new state root that starts from every table of ``folder``, inputs included."""
    return SyncState(spark, new_work_folder(spark, purpose), {name: table_path(folder, name) for name in schemas.TABLES})


def refresh_user_vectors(spark: SparkSession, folder: str, state: SyncState | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Copy item vectors that changed into every user's collection; report the status of each vector.

    The comparison is stored first, so a run that stopped can be repeated
    with its ``run_id``.  Only users with changed vectors are written, and
    without any nothing is.
    """
    state, run_id = state or fresh_state(spark, folder, "refresh"), run_id or uuid.uuid4().hex
    compared = state.table("refresh", COMPARED)
    compared.append(ux.compare_with_sources(state.user_vectors.read(), load(spark, folder, "item_metadata"),
                                            load(spark, folder, "item_vectors")), run_id, "compare")
    found = compared.written(run_id, "compare")
    state.user_vectors.upsert(found.where("status = 'refreshed'"), merge.VECTOR_KEYS, run_id, "refresh")
    statuses = found.select("namespace", "id", "status").hint("shuffle_hash")
    return (state.user_vectors.read().join(statuses, merge.VECTOR_KEYS)
            .select("namespace", "id", "status", "values"))


def repair_user_state(spark: SparkSession, folder: str, state: SyncState | None = None,
                      run_ts: dt.datetime = DEFAULT_RUN_TS, run_id: str | None = None) -> DataFrame:
    """Complete every (user, item) pair that user_vectors, ledger or serving lack; report each.

    Writes user_vectors, then the ledger, then serving.  Pairs without a
    usable point are reported with a null point and left alone.  A run that
    stopped can be repeated with its ``run_id``; another run finds nothing
    left to write.
    """
    state, run_id = state or fresh_state(spark, folder, "repair"), run_id or uuid.uuid4().hex
    item_vectors = load(spark, folder, "item_vectors")
    repairs = state.table("repairs", REPAIRS)
    repairs.append(ux.find_repairs(state.ledger.read(), state.serving.read(), state.user_vectors.read(),
                                   load(spark, folder, "item_metadata"), item_vectors), run_id, "find")
    found = repairs.written(run_id, "find")
    new = vx.attach_listings(found.where("added_vector"), item_vectors, extra_metadata=True)
    new = vx.attach_values(new.withColumns({c: iso_text(c) for c in ("created_at", "updated_at")}), item_vectors)
    state.user_vectors.upsert(user_vector_rows(new), merge.VECTOR_KEYS, run_id, "repair")
    recorded = found.where("added_ledger")
    if not recorded.isEmpty():
        state.ledger.append(recorded.select(
            F.col("point_id").alias("id"), F.lit(iso_text_of(run_ts)).alias("created_at"), "user_id", "item_id",
            F.lit(None).cast("string").alias("query_id")), run_id, "repair")
    state.serving.upsert(found.where("added_serving"), merge.SERVING_KEYS, run_id, "repair")
    return found.drop("category_type")


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which users hold a vector of each listing, through which items, and which items share it."""
    inputs = ItemInputs.read(spark, folder)
    return ux.listing_history(inputs.categorized(), inputs.item_vectors, load(spark, folder, "user_vectors"))


def rehome_item_vectors(spark: SparkSession, folder: str, state: SyncState | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Copy photo vectors into the category that the sync looks in; report the rows added.

    The new version of item_vectors is the old one plus a folder with the
    added rows, so no embedding is written twice.  Without any nothing is
    written.  A run that stopped can be repeated with its ``run_id``.
    """
    state, run_id = state or stored_tables(spark, folder, "rehome"), run_id or uuid.uuid4().hex
    vectors, rehomed = state.table("item_vectors", schemas.ITEM_VECTORS), state.table("rehomed", REHOMED)
    rehomed.append(ux.find_rehomed(ItemInputs.read(spark, folder).categorized(), vectors.read()), run_id, "find")
    found = rehomed.written(run_id, "find")
    if not found.isEmpty():
        vectors.append(ux.copy_vectors(found, vectors.read()), run_id, "rehome")
    return (vectors.written(run_id, "rehome").join(found.hint("shuffle_hash"), ["namespace", "id"])
            .select("namespace", "id", "source_namespace", "values"))


def forget_users(spark: SparkSession, folder: str, user_ids: DataFrame | None = None, suffix: str = "00",
                 state: SyncState | None = None, run_id: str | None = None) -> DataFrame:
    """Remove users from every log and state table; report their rows in each.

    ``user_ids`` has a column user_id; without it, users whose id ends in
    ``suffix`` go.  Only tables with rows of theirs are written.  The report
    is stored first, so a run that stopped between tables can be repeated
    with its ``run_id``; another run finds nothing left.
    """
    state, run_id = state or stored_tables(spark, folder, "forget"), run_id or uuid.uuid4().hex
    tables = {name: state.table(name, schemas.TABLES[name], user) for name, user in USER_TABLES.items()}
    forgotten = state.table("forgotten", FORGOTTEN)
    forgotten.append(ux.count_owned({name: table.read() for name, table in tables.items()}, user_ids, suffix),
                     run_id, "find")
    found = forgotten.written(run_id, "find")
    for (name,) in found.where("n_removed > 0").select("table_name").distinct().collect():  # a row per table
        tables[name].replace(ux.without_users(name, tables[name].read(), found), run_id, "forget")
    return found
