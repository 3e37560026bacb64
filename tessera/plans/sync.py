"""The incremental user-vector sync: stage once, then publish through gated sinks.

One run:

1. **Stage.**  Pending items -> drop pairs already in serving -> attach
   the listing of each point's vector in its category's namespace -> flag
   rows that cannot be published (missing listing id, null user, empty item)
   -> keep the smallest point per (user, listing) -> fetch the embeddings of
   the rows kept.  All rows are written once, with their reject reason and
   keep flag, to the run's staging table.
   Every later step reads that copy, so re-evaluating the plan after the
   ledger append (which would change the pending set) cannot alter the run.
2. **Publish**, per user and in this order: upsert ``user_vectors``; only
   users whose every row was accepted go on to append the ledger; only
   users the ledger accepted go on to upsert ``serving``, or a remote store in
   its place.  Each sink is one Spark write for all users; per-user gating comes from rejected rows and
   from the write failures a remote sink reports for a user.
3. **Record** the rejected rows with their reasons and the run metrics;
   per-user outcomes are derived from the staged rows on request.

Every step commits in the state root's log under the run id, so a run that
stopped is finished by calling it again with the same run id: completed
steps are skipped and the rest publish the staged rows, not a fresh
selection.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.times import iso_text, iso_text_of, utc_now
from tessera.operators import interactions as ix
from tessera.operators import vectors as vx
from tessera.sinks import merge
from tessera.sinks.remote import REJECTED, WRITTEN, RowWriter, write_rows
from tessera.sinks.store import CommitLog, StateTable, same_keys
from tessera.sources.tables import read_table, table_path

SINKS = ("user_vectors", "ledger", "serving")
STEPS = ("stage", *SINKS, "report")

STAGED = T.StructType([
    T.StructField("run_ts", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("point_id", T.StringType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("category_type", T.StringType()),
    T.StructField("listing_id", T.StringType()),
    T.StructField("values", schemas.FLOATS),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("keep", T.BooleanType()),
])

# Staged rows of all pages of a paged sync; embeddings are added when user_vectors is written.
STAGED_PAGES = T.StructType([*(f for f in STAGED if f.name != "values"), T.StructField("page", T.LongType())])

REJECTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("point_id", T.StringType()),
    T.StructField("listing_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# What a remote serving store answered to each row of a run.
ANSWERS = T.StructType([T.StructField(name, T.StringType())
                        for name in ("user_id", "item_id", "point_id", "status", "reason")])

REFUSED = T.StructType([T.StructField("user_id", T.StringType())])

METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.StringType()),
    T.StructField("users_attempted", T.LongType()),
    T.StructField("users_succeeded", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
])


@dataclass(frozen=True)
class SyncInputs:
    """Locations of the tables a sync reads but never writes."""

    click_out: str
    saved: str
    item_metadata: str
    item_vectors: str

    @classmethod
    def in_folder(cls, folder: str) -> "SyncInputs":
        return cls(*(table_path(folder, n) for n in
                     ("click_out", "saved", "item_metadata", "item_vectors")))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, getattr(self, name), schemas.TABLES[name])


@dataclass(frozen=True)
class SyncState:
    """The state root a sync writes: the three state tables and run records.

    ``seeds`` maps a state table name to an existing table that is its
    starting version (read, never written).
    """

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)
    log: CommitLog = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "log", CommitLog(self.spark, self.root))

    @classmethod
    def seeded_from(cls, spark: SparkSession, root: str, folder: str | None) -> "SyncState":
        seeds = ({n: table_path(folder, n) for n in ("ledger", "serving", "user_vectors")}
                 if folder else {})
        return cls(spark, root.rstrip("/"), seeds)

    def table(self, name: str, schema: T.StructType, user_column: str | None = None) -> StateTable:
        return StateTable(self.spark, self.root, name, schema, self.seeds.get(name), self.log, user_column)

    @property
    def user_vectors(self) -> StateTable:
        return self.table("user_vectors", schemas.USER_VECTORS, "namespace")

    @property
    def ledger(self) -> StateTable:
        return self.table("ledger", schemas.LEDGER)

    @property
    def serving(self) -> StateTable:
        return self.table("serving", schemas.SERVING, "user_id")

    @property
    def answers(self) -> StateTable:
        """Per run, what the remote serving store answered to each row."""
        return self.table("answers", ANSWERS)

    @property
    def staged(self) -> StateTable:
        return self.table("staged", STAGED)

    @property
    def staged_pages(self) -> StateTable:
        return self.table("staged_pages", STAGED_PAGES)

    @property
    def rejects(self) -> StateTable:
        return self.table("rejects", REJECTS)

    @property
    def refused(self) -> StateTable:
        """Users whose write failed, per run and sink."""
        return self.table("refused", REFUSED)

    @property
    def metrics(self) -> StateTable:
        return self.table("metrics", METRICS)


@dataclass(frozen=True)
class SinkFaults:
    """Users whose write fails at a sink (one ``user_id`` column each).

    A remote store reports failures per user; a failure rejects all of that
    user's rows at that sink and stops the user before the next sink.
    """

    user_vectors: DataFrame | None = None
    ledger: DataFrame | None = None
    serving: DataFrame | None = None


def stage_keys(pending: DataFrame, serving: DataFrame, item_vectors: DataFrame,
               run_ts: dt.datetime, within: tuple[str, ...] = (), repeated: bool = False) -> DataFrame:
    """The attached rows of a run with their reject reason and keep flag, without embeddings.

    Rows compete for a listing in their group of the columns ``within`` only.
    With ``repeated`` all publishable rows are kept, each with the ``page``
    that says how many runs on the same rows come before the one that keeps it.
    """
    listed = vx.attach_listings(vx.drop_seen(pending, serving), item_vectors, extra_metadata=True)
    flagged = listed.withColumn("reason", vx.reject_reason())
    # Rejected rows do not compete in the per-listing dedup, nor gather in one group.
    rejected = F.struct(F.when(F.col("reason").isNotNull(), F.xxhash64("item_id", "point_id")), *within)
    valid = F.col("reason").isNull()
    if repeated:
        # Copies of a vector stay in one page, where their key is refused as repeated.
        place = vx.rank_within_listing(group_by=rejected, copies_together=True)
        ranked = flagged.withColumn("page", F.when(valid, place - 1).otherwise(0).cast("long")).withColumn("keep", valid)
        within = (*within, "page")
    else:
        ranked = flagged.withColumn("keep", valid & (vx.rank_within_listing(group_by=rejected) == 1))
    return ranked.select(
        F.lit(iso_text_of(run_ts)).alias("run_ts"),
        "user_id", "item_id", "point_id", "interaction_type", "category_type", "listing_id",
        iso_text("created_at").alias("created_at"), iso_text("updated_at").alias("updated_at"),
        "title", "brand", "price", "reason", "keep", *within)


def stage_rows(pending: DataFrame, serving: DataFrame, item_vectors: DataFrame,
               run_ts: dt.datetime) -> DataFrame:
    """The attached rows of a run with their reject reason and keep flag."""
    staged = stage_keys(pending, serving, item_vectors, run_ts)
    return vx.attach_values(staged, item_vectors, F.col("keep")).select(*STAGED.fieldNames())


def user_vector_rows(records: DataFrame) -> DataFrame:
    """Staged rows in the user_vectors layout: metadata plus user and item."""
    null = F.lit(None).cast("string")
    metadata = F.struct(
        F.col("listing_id"), F.col("created_at"), F.col("updated_at"), F.col("title"),
        F.col("brand"), F.col("price"), F.col("user_id"), F.col("item_id"),
        null.alias("query_id"), null.alias("text"), null.alias("image_url"),
        null.alias("pin_id"), null.alias("image_location"), null.alias("category_type"))
    return records.select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                          "values", metadata.alias("metadata"), *(["page"] if "page" in records.columns else []))


def _without_users(rows: DataFrame, users: DataFrame, within: tuple[str, ...] = (), later_too: bool = False) -> DataFrame:
    """``rows`` without those of ``users``, in the same page and, with ``later_too``, in the pages after it."""
    if later_too:
        stopped = users.groupBy("user_id").agg(F.min("page").alias("_first"))
        return rows.join(stopped, same_keys(rows, stopped, ["user_id"]) & (rows["page"] >= stopped["_first"]), "left_anti")
    stopped = users.select("user_id", *within).distinct()
    return rows.join(stopped, same_keys(rows, stopped, ["user_id", *within]), "left_anti")


def _per_user_count(rows: DataFrame, user_col: str, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    return rows.groupBy(F.col(user_col).alias("user_id"), *within).agg(F.count(F.lit(1)).alias(name))


@dataclass
class SyncRun:
    """Handle on one run: its staged rows and what each sink accepted.

    With ``open_writer`` serving rows go to a remote store instead of the
    serving table, which then only says which pairs are served already.
    With ``within`` the run holds many pages, told apart by that column, and
    a user whom a sink refuses is stopped in that page only.  If the pages are
    ``repeated`` runs on the same rows, the user is stopped in later ones too,
    because each of them would meet the refused rows again.
    """

    state: SyncState
    run_id: str
    faults: SinkFaults = field(default_factory=SinkFaults)
    open_writer: Callable[[], RowWriter] | None = None
    within: tuple[str, ...] = ()
    repeated: bool = False
    _outcomes: dict = field(default_factory=dict, init=False, repr=False)
    _released: bool = field(default=False, init=False, repr=False)

    def failed_users(self, sink: str) -> DataFrame | None:
        """Users that the sink refused: as an earlier attempt recorded, else as reported now."""
        if self.state.refused.completed(self.run_id, sink):
            return self.state.refused.written(self.run_id, sink)
        return getattr(self.faults, sink)

    def remember_failed_users(self, sink: str) -> None:
        failed = self.failed_users(sink)
        if failed is not None:
            self.state.refused.append(failed.select("user_id").distinct(), self.run_id, sink)

    def staged(self) -> DataFrame:
        table = self.state.staged_pages if self.within else self.state.staged
        return table.written(self.run_id, "stage")

    def records(self) -> DataFrame:
        """The publishable rows of the run, one per (user, listing)."""
        return self.staged().where(F.col("keep"))

    # Each sink's outcome is a deterministic function of the staged rows and
    # the recorded failures, so a resumed run gates users exactly as the
    # first attempt did.
    def _remember(self, name: str, build: Callable[[], merge.Outcome]) -> merge.Outcome:
        # A sink's accepted and rejected keys feed the next sink and all the
        # reports, so each is computed once per handle and kept in memory
        # (spilling to disk).
        if self._released:
            return build()
        if name not in self._outcomes:
            found = build()
            self._outcomes[name] = merge.Outcome(found.accepted.persist(), found.rejected.persist())
        return self._outcomes[name]

    def release(self) -> None:
        """Drop the kept sink outcomes; they are recomputed if asked for again."""
        for found in self._outcomes.values():
            found.accepted.unpersist()
            found.rejected.unpersist()
        self._outcomes.clear()
        self._released = True

    def user_vectors_outcome(self) -> merge.Outcome:
        """Keys (namespace, id, item_id, listing_id) that user_vectors takes or refuses."""
        keys = self.records().select(F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
                                     "item_id", "listing_id", *self.within)
        return self._remember("user_vectors", lambda: merge.check_user_vectors(
            keys, self.failed_users("user_vectors"), self.within))

    def ledger_input(self) -> DataFrame:
        stopped = self.user_vectors_outcome().rejected.select(F.col("namespace").alias("user_id"), *self.within)
        return _without_users(self.records(), stopped, self.within, self.repeated)

    def ledger_outcome(self) -> merge.Outcome:
        rows = self.ledger_input().select(
            F.col("point_id").alias("id"), F.col("run_ts").alias("created_at"), "user_id",
            "item_id", F.lit(None).cast("string").alias("query_id"), *self.within)
        return self._remember("ledger", lambda: merge.check_ledger(rows, self.failed_users("ledger")))

    def serving_input(self) -> DataFrame:
        return _without_users(self.ledger_input(), self.ledger_outcome().rejected, self.within, self.repeated)

    def serving_outcome(self) -> merge.Outcome:
        rows = self.serving_input().select("user_id", "item_id", "point_id", *self.within)
        return self._remember("serving", lambda: self._answered(
            merge.check_serving(rows, self.failed_users("serving"), self.within)))

    def _answered(self, checked: merge.Outcome) -> merge.Outcome:
        """What the remote store, if there is one, took of the valid serving rows."""
        if not self.state.answers.completed(self.run_id, "publish"):
            return checked
        answers = self.state.answers.written(self.run_id, "publish")
        refused = answers.where(F.col("status") == REJECTED).drop("status")
        return merge.Outcome(answers.where(F.col("status") == WRITTEN).drop("status", "reason"),
                             checked.rejected.unionByName(refused))

    def write(self, sink: str) -> None:
        """Write what the sink accepts, once; a sink without rows keeps its version."""
        table = getattr(self.state, sink)
        if table.completed(self.run_id, "publish") or self.state.answers.completed(self.run_id, "publish"):
            return
        self.remember_failed_users(sink)
        if sink == "user_vectors":
            table.upsert(user_vector_rows(self.published_records()), merge.VECTOR_KEYS, self.run_id, "publish")
        elif sink == "ledger":
            accepted = self.ledger_outcome().accepted
            if not accepted.isEmpty():
                table.append(accepted, self.run_id, "publish")
        elif self.open_writer is None:
            table.upsert(self.serving_outcome().accepted, merge.SERVING_KEYS, self.run_id, "publish")
        else:
            rows = self.serving_input().select("user_id", "item_id", "point_id")
            valid = merge.check_serving(rows, self.failed_users("serving")).accepted
            self.state.answers.append(write_rows(valid, self.open_writer), self.run_id, "publish")

    def write_pages(self, item_vectors: DataFrame, pages: int) -> None:
        """Write what each sink accepts of all pages, once; readers see a page when the sink's table shows it."""
        state = self.state
        if not state.user_vectors.completed(self.run_id, "publish"):
            records = vx.attach_values(self.published_records(), item_vectors)
            state.user_vectors.upsert(user_vector_rows(records), merge.VECTOR_KEYS, self.run_id, "publish", pages)
        if not state.ledger.completed(self.run_id, "publish"):
            state.ledger.append(self.ledger_outcome().accepted, self.run_id, "publish", pages)
        if not state.serving.completed(self.run_id, "publish"):
            state.serving.upsert(self.serving_outcome().accepted, merge.SERVING_KEYS, self.run_id, "publish", pages)

    def report_pages(self, prefix: str = "page-") -> None:
        """Write the rejects and the metrics of all pages, each under a run id of ``prefix`` and its number."""
        def named(rows: DataFrame) -> DataFrame:
            return rows.withColumn("run_id", F.concat(F.lit(prefix), "page"))

        if not self.state.metrics.completed(self.run_id, "report"):
            self.state.rejects.append(named(self.rejects()), self.run_id, "report")
            times = self.staged().select("run_ts").limit(1)
            self.state.metrics.append(named(self.metrics()).crossJoin(times), self.run_id, "report")

    def published_records(self) -> DataFrame:
        """The staged rows that user_vectors takes.

        The few refused keys are taken out, so that the embeddings are only
        shuffled if there are very many.
        """
        records, refused = self.records(), self.user_vectors_outcome().rejected
        if refused.isEmpty():
            return records
        refused = refused.select(F.col("namespace").alias("user_id"), F.col("id").alias("point_id"), *self.within).distinct()
        if self.repeated:
            records = _without_users(records, refused.withColumn("page", F.col("page") + 1), later_too=True)
        return records.join(refused, same_keys(records, refused, ["user_id", "point_id", *self.within]), "left_anti")

    def published(self) -> DataFrame:
        """The user-vector rows this run wrote, in record layout."""
        return self.published_records().select(
            F.col("user_id").alias("namespace"), F.col("point_id").alias("id"),
            "item_id", "listing_id", "values", "created_at", "updated_at")

    def outcomes(self) -> DataFrame:
        """Per user with records: rows accepted by each sink."""
        users = self.records().select("user_id").distinct()
        counts = [
            _per_user_count(self.user_vectors_outcome().accepted, "namespace", "vectors_written"),
            _per_user_count(self.ledger_outcome().accepted, "user_id", "ledger_written"),
            _per_user_count(self.serving_outcome().accepted, "user_id", "serving_written"),
        ]
        out = users
        for count in counts:
            out = out.join(count, out["user_id"].eqNullSafe(count["user_id"]), "left") \
                .drop(count["user_id"])
        filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("vectors_written", "ledger_written", "serving_written")]
        return out.select("user_id", *filled).withColumn("inserted", F.col("serving_written"))

    def attempted_users(self) -> DataFrame:
        """Users with at least one attached row, with their serving rows written."""
        users = self.staged().select("user_id", *self.within).distinct()
        served = _per_user_count(self.serving_outcome().accepted, "user_id", "inserted", self.within)
        return (users.join(served, same_keys(users, served, ["user_id", *self.within]), "left")
                .select(*(users[name] for name in users.columns),
                        F.coalesce(served["inserted"], F.lit(0)).cast("bigint")
                        .alias("inserted")))

    def rejects(self, last: str = "serving") -> DataFrame:
        """Rows dropped at staging or refused by a sink up to ``last``, with the reason."""
        found = (self.staged().where(F.col("reason").isNotNull())
                 .select(F.lit("stage").alias("stage"), "user_id", "item_id", "point_id",
                         "listing_id", "reason", *self.within))
        found = found.unionByName(self.user_vectors_outcome().rejected.select(
            F.lit("user_vectors").alias("stage"), F.col("namespace").alias("user_id"),
            "item_id", F.col("id").alias("point_id"), "listing_id", "reason", *self.within))
        if last == "user_vectors":
            return found
        found = found.unionByName(self.ledger_outcome().rejected.select(
            F.lit("ledger").alias("stage"), "user_id", "item_id", F.col("id").alias("point_id"),
            F.lit(None).cast("string").alias("listing_id"), "reason", *self.within))
        if last == "ledger":
            return found
        return found.unionByName(self.serving_outcome().rejected.select(
            F.lit("serving").alias("stage"), "user_id", "item_id", "point_id",
            F.lit(None).cast("string").alias("listing_id"), "reason", *self.within))

    def record_rejects(self, last: str) -> None:
        """Write the rejects of a run that ends after the sink ``last``."""
        self.state.rejects.append(_with_run(self.rejects(last), self.run_id), self.run_id, last)

    def metrics(self) -> DataFrame:
        """One row, or one for each page: users attempted and succeeded, rows inserted, success rate."""
        attempted = self.attempted_users()
        summary = attempted.groupBy(*self.within).agg(
            F.count(F.lit(1)).alias("users_attempted"),
            F.count_if(F.col("inserted") > 0).cast("bigint").alias("users_succeeded"),
            F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"))
        rate = F.coalesce(F.try_divide(F.col("users_succeeded").cast("double"),
                                       F.col("users_attempted").cast("double")), F.lit(0.0))
        return summary.select("users_attempted", "users_succeeded", "rows_inserted",
                              rate.alias("success_rate"), *self.within)


def _with_run(rows: DataFrame, run_id: str) -> DataFrame:
    return rows.select(F.lit(run_id).alias("run_id"), "*")


def sync_user_vectors_run(spark: SparkSession, inputs: SyncInputs, state: SyncState, *,
                          run_ts: dt.datetime | None = None, run_id: str | None = None,
                          faults: SinkFaults | None = None, stop_after: str | None = None,
                          pending: DataFrame | None = None,
                          open_writer: Callable[[], RowWriter] | None = None) -> SyncRun:
    """Run (or finish) one sync and return its handle.

    ``run_id`` names the run; calling again with the id of a run that
    stopped finishes it.  ``stop_after`` ends the run after one of
    ``STEPS`` (for example to stage now and publish later).  ``pending``
    replaces the pending-items selection, e.g. with one page of it or the
    rows of one streaming micro-batch.  ``open_writer`` connects to a remote
    serving store, which then takes the serving rows.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    run_id = run_id or uuid.uuid4().hex
    run = SyncRun(state, run_id, faults or SinkFaults(), open_writer)

    if not state.staged.completed(run_id, "stage"):
        if pending is None:
            pending = ix.pending_items(inputs.read(spark, "click_out"),
                                       inputs.read(spark, "saved"),
                                       inputs.read(spark, "item_metadata"),
                                       state.ledger.read())
        rows = stage_rows(pending, state.serving.read(), inputs.read(spark, "item_vectors"),
                          run_ts or utc_now())
        state.staged.append(rows, run_id, "stage")
    if stop_after == "stage":
        return run

    for sink in SINKS:
        run.write(sink)
        if stop_after == sink:
            return run

    if not state.metrics.completed(run_id, "report"):
        state.rejects.append(_with_run(run.rejects(), run_id), run_id, "report")
        first = run.staged().select("run_ts").first()
        run_ts_text = first["run_ts"] if first else iso_text_of(run_ts or utc_now())
        state.metrics.append(_with_run(run.metrics(), run_id)
                             .withColumn("run_ts", F.lit(run_ts_text))
                             .select(*METRICS.fieldNames()), run_id, "report")
    run.release()
    return run


def sync_repeatedly(spark: SparkSession, inputs: SyncInputs, state: SyncState, pending: DataFrame,
                    run_id: str, run_ts: dt.datetime | None = None) -> SyncRun:
    """Sync ``pending`` as runs repeated until one records nothing would, and return the handle.

    What each run would keep is known from the start: the next row of every
    (user, listing) group.  So all rows are staged and written once, unseen,
    each with its run as ``page``, and the pages are then published to the
    sinks one after another.  Calling again with the same ``run_id`` finishes
    a call that stopped.
    """
    run, vectors = SyncRun(state, run_id, within=("page",), repeated=True), inputs.read(spark, "item_vectors")
    if not state.staged_pages.completed(run_id, "stage"):
        rows = stage_keys(pending, state.serving.read(), vectors, run_ts or utc_now(), repeated=True)
        state.staged_pages.append(rows, run_id, "stage")
    last = run.staged().agg(F.max("page")).first()[0]
    if last is None:
        return run
    run.write_pages(vectors, last + 1)
    for page in range(last + 1):
        for sink in SINKS:
            getattr(state, sink).show(run_id, "publish", page)
    run.report_pages(f"{run_id}-page-")
    run.release()
    return run
