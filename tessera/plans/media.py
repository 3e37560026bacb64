"""Text and image vectors: fetch, embed and publish with a supplied fetcher and model.

Fetching and model inference run in Python workers on the executors; the
rest of each job is Spark SQL.  Fetched bytes and embedded vectors are
written once to the run's folder and read back, so later steps (and
retried actions) never fetch or embed again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.times import iso_text, iso_text_of
from tessera.operators import embed as ex
from tessera.operators import media as mx
from tessera.operators import queries as qx
from tessera.plans.items import DEFAULT_RUN_TS
from tessera.plans.searches import DEFAULT_MIN_TEXT_SIZE, text_rows
from tessera.plans.sync import SyncState
from tessera.session import new_work_folder
from tessera.sinks.gate import Sinks, publish_gated
from tessera.sources import load

DEFAULT_BATCH_SIZE = 64


def _written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return the table read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def unseen_image_rows(spark: SparkSession, folder: str,
                      serving: DataFrame | None = None) -> DataFrame:
    """Image rows whose (user, item) is not yet in serving (the folder's, by default)."""
    serving = serving if serving is not None else load(spark, folder, "serving")
    return mx.unseen_image_rows(load(spark, folder, "image_rows"), serving)


def fetch_images(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                 work: str | None = None) -> DataFrame:
    """Fetch each distinct image link once; the results are kept as a table."""
    work = work or new_work_folder(spark, "fetch")
    fetched = mx.fetch_images(load(spark, folder, "image_rows"), fetcher)
    return _written(fetched, f"{work}/fetched")


def image_dataset(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                  work: str | None = None,
                  serving: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Unseen image rows whose photo was fetched, with point ids; and the rejects.

    Only links of unseen rows are fetched.  The rejects are written with
    their reason next to the rows.
    """
    work = work or new_work_folder(spark, "images")
    unseen = unseen_image_rows(spark, folder, serving)
    fetched = _written(mx.fetch_images(unseen, fetcher), f"{work}/fetched")
    rows, rejects = mx.image_dataset(unseen, fetched)
    _written(rejects, f"{work}/rejects")
    return rows, fetched


def embed_text(spark: SparkSession, folder: str, model: ex.ModelFactory,
               batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One vector per search text that is not null, keyed by query id."""
    searches = load(spark, folder, qx.SEARCH_LOG).where(F.col("text").isNotNull())
    return ex.embed(searches.select(F.col("id").alias("query_id"), "text"), "text", model,
                    batch_size=batch_size).select("query_id", "values")


def embed_images(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                 model: ex.ModelFactory, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One vector per fetched image, keyed by its link."""
    fetched = fetch_images(spark, folder, fetcher).where(F.col("format").isNotNull())
    return ex.embed(fetched, "content", model, batch_size=batch_size) \
        .select("image_location", "values")


def text_vectors(spark: SparkSession, folder: str, model: ex.ModelFactory,
                 kind: str = qx.SEARCH_LOG, min_text_size: int = DEFAULT_MIN_TEXT_SIZE,
                 batch_size: int = DEFAULT_BATCH_SIZE, work: str | None = None) -> DataFrame:
    """Embed the pending texts of one log; the vectors are written as a table."""
    work = work or new_work_folder(spark, f"text-{kind}")
    texts = text_rows(spark, folder, kind, min_text_size)
    embedded = ex.embed(texts, "text", model, batch_size=batch_size)
    return _written(embedded, f"{work}/vectors")


def search_text_vectors(spark: SparkSession, folder: str, model: ex.ModelFactory,
                        min_text_size: int = DEFAULT_MIN_TEXT_SIZE) -> DataFrame:
    """Pending image-search texts embedded with ``model``."""
    return text_vectors(spark, folder, model, qx.SEARCH_LOG, min_text_size) \
        .select("query_id", "user_id", "text", "point_id", "values")


def pin_text_vectors(spark: SparkSession, folder: str, model: ex.ModelFactory,
                     min_text_size: int = DEFAULT_MIN_TEXT_SIZE) -> DataFrame:
    """Pending pin-search texts embedded with ``model``."""
    return text_vectors(spark, folder, model, qx.PIN_LOG, min_text_size) \
        .select("query_id", "user_id", "text", "point_id", "values")


def image_vectors(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                  model: ex.ModelFactory, batch_size: int = DEFAULT_BATCH_SIZE,
                  work: str | None = None, serving: DataFrame | None = None) -> DataFrame:
    """Unseen, fetched image rows embedded with ``model``, written as a table.

    The model sees each image once, however many rows share its link.
    """
    work = work or new_work_folder(spark, "image-vectors")
    rows, fetched = image_dataset(spark, folder, fetcher, work, serving)
    content = fetched.where(F.col("format").isNotNull()).select("image_location", "content")
    embedded = ex.embed(content, "content", model, batch_size=batch_size).drop("content")
    return _written(rows.join(embedded, "image_location"), f"{work}/vectors")


def user_image_vectors(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                       model: ex.ModelFactory) -> DataFrame:
    """Listing photos of not-yet-served image rows, embedded with ``model``."""
    return image_vectors(spark, folder, fetcher, model) \
        .select("user_id", "item_id", "image_location", "point_id", "values")


def _metadata(**fields) -> F.Column:
    """A user-vector metadata struct with the given fields, others null."""
    null = F.lit(None)
    return F.struct(*[
        (fields[f.name] if f.name in fields else null).cast(f.dataType).alias(f.name)
        for f in schemas.USER_VECTOR_METADATA.fields])


def _state(spark: SparkSession, folder: str, purpose: str) -> SyncState:
    return SyncState.seeded_from(spark, new_work_folder(spark, purpose), folder)


def _staged(state: SyncState, run_id: str, name: str, rows) -> DataFrame:
    """The run's staged rows: computed and written once, then always read back."""
    path = f"{state.root}/staged/{run_id}-{name}"
    step = f"{name}:stage"
    if not state.log.completed(run_id, step):
        rows().write.mode("overwrite").parquet(path)
        state.log.add(f"staged_{name}", "append", path, run_id, step)
    return state.spark.read.parquet(path)


def query_vector_rows(spark: SparkSession, folder: str, model: ex.ModelFactory,
                      ledger: DataFrame | None = None,
                      min_text_size: int = DEFAULT_MIN_TEXT_SIZE) -> DataFrame:
    """Pending search and pin texts embedded with ``model``, in one layout."""
    parts = []
    for kind in (qx.SEARCH_LOG, qx.PIN_LOG):
        texts = ex.embed(text_rows(spark, folder, kind, min_text_size, ledger=ledger), "text",
                         model)
        link = qx.LINK_COLUMN[kind]
        parts.append(texts.select(
            "query_id", "user_id", "point_id", "values", "text",
            F.col(f"metadata.{link}").alias(link),
            iso_text("metadata.created_at").alias("created_at"),
            F.lit(kind).alias("log")))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def publish_query_vectors(spark: SparkSession, folder: str, model: ex.ModelFactory,
                          run_ts: dt.datetime = DEFAULT_RUN_TS,
                          state: SyncState | None = None, run_id: str | None = None,
                          min_text_size: int = DEFAULT_MIN_TEXT_SIZE,
                          vectors: DataFrame | None = None) -> DataFrame:
    """Publish this run's search and pin text vectors to user_vectors and the ledger.

    ``vectors`` are the run's embedded texts (``query_vector_rows``); by
    default they are computed from the folder against the state's ledger.
    Rows with a null user are rejected, and rows whose (user, query) the
    ledger already holds are skipped, so publishing the same rows again
    writes nothing.  The ledger rows carry the query id and a null item id,
    so later runs skip those queries.
    """
    state = state or _state(spark, folder, "publish-queries")
    run_id = run_id or uuid.uuid4().hex

    def embedded() -> DataFrame:
        rows = vectors if vectors is not None else query_vector_rows(
            spark, folder, model, state.ledger.read(), min_text_size)
        return qx.drop_processed_queries(rows.withColumnRenamed("query_id", "id"),
                                         state.ledger.read()).withColumnRenamed("id", "query_id")

    staged = _staged(state, run_id, "queries", embedded)
    valid = staged.where(F.col("user_id").isNotNull())
    rejects = staged.where(F.col("user_id").isNull()).select(
        "query_id", "user_id", "point_id", F.lit("null_user").alias("reason"))
    run_ts_text = iso_text_of(run_ts)

    def vector_rows(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                           "values", _metadata(user_id=F.col("user_id"),
                                               query_id=F.col("query_id"),
                                               text=F.col("text"),
                                               image_url=F.col("image_url"),
                                               pin_id=F.col("pin_id"),
                                               created_at=F.col("created_at"))
                           .alias("metadata"))

    def ledger_rows(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("point_id").alias("id"), F.lit(run_ts_text).alias("created_at"),
                           "user_id", F.lit(None).cast("string").alias("item_id"), "query_id")

    sink_rejects = publish_gated(Sinks(state.user_vectors, state.ledger), run_id, valid,
                                 vector_rows, ledger_rows)
    _written(rejects.unionByName(sink_rejects, allowMissingColumns=True),
             f"{state.root}/rejects/{run_id}-queries")
    published = state.ledger.written(run_id, "publish").select("user_id", "query_id", "id")
    return (valid.join(published, (valid["user_id"] == published["user_id"])
                       & (valid["point_id"] == published["id"]), "left_semi")
            .select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                    "query_id", "values"))


def publish_image_vectors(spark: SparkSession, folder: str, fetcher: mx.Fetcher,
                          model: ex.ModelFactory, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          state: SyncState | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Publish this run's image vectors to user_vectors, the ledger and serving.

    Rows with a null user or a null or empty item are rejected; when kept
    rows repeat a (user, item), the smallest point id is published and the
    rest held back.  Rejected rows are written with their reason.
    """
    state = state or _state(spark, folder, "publish-images")
    run_id = run_id or uuid.uuid4().hex
    staged = _staged(state, run_id, "images", lambda: image_vectors(
        spark, folder, fetcher, model, work=f"{state.root}/images/{run_id}",
        serving=state.serving.read()))
    item = F.col("item_id")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(item.isNull() | (item == ""), F.lit("empty_item_id")))
    valid = staged.where(reason.isNull())
    rejects = staged.select("user_id", "item_id", "point_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    first = (valid.groupBy("user_id", "item_id")
             .agg(F.min("point_id").alias("_first")))
    kept = valid.join(first, ["user_id", "item_id"]).where(F.col("point_id") == F.col("_first")) \
        .drop("_first")
    run_ts_text = iso_text_of(run_ts)

    def vector_rows(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                           "values", _metadata(user_id=F.col("user_id"), item_id=F.col("item_id"),
                                               title=F.col("title"),
                                               image_location=F.col("image_location"),
                                               category_type=F.col("category_type"))
                           .alias("metadata"))

    def ledger_rows(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("point_id").alias("id"), F.lit(run_ts_text).alias("created_at"),
                           "user_id", "item_id", F.lit(None).cast("string").alias("query_id"))

    def serving_rows(rows: DataFrame) -> DataFrame:
        return rows.select("user_id", "item_id", "point_id")

    sink_rejects = publish_gated(Sinks(state.user_vectors, state.ledger, state.serving), run_id,
                                 kept, vector_rows, ledger_rows, serving_rows)
    _written(rejects.unionByName(sink_rejects, allowMissingColumns=True),
             f"{state.root}/rejects/{run_id}-images")
    published = state.ledger.written(run_id, "publish").select("user_id", "id")
    return (kept.join(published, (kept["user_id"] == published["user_id"])
                      & (kept["point_id"] == published["id"]), "left_semi")
            .select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                    "item_id", "image_location", "values"))
