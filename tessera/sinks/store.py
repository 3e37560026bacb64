"""Versioned Parquet state tables: atomic switches, upserts by bucket and idempotent appends.

Plain Parquet has no transactions, so each table under a state root is a
list of immutable data folders named in a small commit log:

* ``replace`` writes a full new snapshot to a fresh folder and commits it;
  readers switch to it only after the commit row exists, so they never see
  a mix of old and new files, and the folder being read is never
  overwritten.
* ``upsert`` writes the new rows only, in buckets by a hash of their user, and
  commits them with their keys' names.  Readers take the newest row of each
  key, so many small upserts don't copy the table again and again.
* ``rewrite`` replaces all rows of some buckets.  One commit row switches all
  of them.  The number of buckets is the session's number of shuffle
  partitions at the first upsert or rewrite and stays.
* ``append`` writes the new rows to a folder named after the run and step,
  then commits it.  A retried write overwrites the same uncommitted folder,
  and a step whose commit exists is skipped, so no row is added twice.
* ``upsert`` and ``append`` also take many pages at once.  Readers see no
  row of them until ``show`` publishes its page, which writes an empty file
  and runs no Spark job.  So many rows are not dealt into buckets, which would
  shuffle them once more.

A table may start from a seed: an existing Parquet table (for example the
state written by another system) that counts as version 0 without being
copied.  A table with neither commits nor a seed reads as empty.  One writer
per state root is assumed; Delta Lake or Iceberg tables would replace this
with ``MERGE`` where they are available.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import empty_frame, is_missing_path_error, read_table

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("step", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("bucket_count", T.IntegerType(), True),
    T.StructField("rewritten", T.ArrayType(T.IntegerType()), True),
    T.StructField("emptied", T.ArrayType(T.IntegerType()), True),
    T.StructField("merge_keys", T.ArrayType(T.StringType()), True),
    T.StructField("pages", T.LongType(), True),
])

SNAPSHOT = "snapshot"
APPEND = "append"
BUCKETS = "buckets"
MERGE = "merge"


class CommitLog:
    """The commit log of one state root (one row per committed folder).

    The rows are cached after the first read and refreshed on every commit
    made through this object; one writer per state root is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: list[Row] | None = None
        self.seed_found: dict[str, bool] = {}
        self._shown: dict[str, int] = {}

    @property
    def path(self) -> str:
        return f"{self.root}/_commits"

    def rows(self) -> list[Row]:
        # The log holds one short row per commit, so collecting it is bounded
        # by the number of runs, not by the data.
        if self._rows is None:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
                self._rows = sorted(log.collect(), key=lambda r: r["seq"])
            except AnalysisException as error:
                if not is_missing_path_error(error):
                    raise
                self._rows = []
        return self._rows

    def next_seq(self) -> int:
        return max((r["seq"] for r in self.rows()), default=-1) + 1

    def add(self, table_name: str, kind: str, path: str, run_id: str | None,
            step: str | None, buckets: tuple = (None, None, None, None), pages: int | None = None) -> None:
        # Each page has a number of its own; the row holds the last one.
        seq = self.next_seq() + (pages or 1) - 1
        row = (seq, table_name, kind, path, run_id, step,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), *buckets, pages)
        values = [F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, COMMIT_SCHEMA)]
        self.spark.range(1, numPartitions=1).select(*values).write.mode("append").parquet(self.path)
        # This object is the root's only writer, so its cached view stays
        # current by adding the row it just committed.
        self._rows = [*self.rows(), Row(**dict(zip(COMMIT_SCHEMA.fieldNames(), row)))]

    def completed(self, run_id: str, step: str) -> bool:
        return any(r["run_id"] == run_id and r["step"] == step for r in self.rows())

    def _marks(self, folder: str, name: str = ""):
        """Hadoop's file system and path of the marks of published pages, or of one of them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_shown/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def shown(self, folder: str) -> int:
        """How many pages of ``folder`` are published; they are the first ones."""
        if folder not in self._shown:
            files, marks = self._marks(folder)
            self._shown[folder] = len(files.listStatus(marks)) if files.exists(marks) else 0
        return self._shown[folder]

    def show(self, folder: str) -> None:
        """Publish the next page of ``folder``."""
        files, mark = self._marks(folder, str(self.shown(folder)))
        files.createNewFile(mark)
        self._shown[folder] += 1


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal keys, null equal to null."""
    return reduce(Column.__and__, (left[key].eqNullSafe(right[key]) for key in keys))


class StateTable:
    """One table of a state root; see the module docstring.

    ``user_column`` names the user in tables that are upserted.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType,
                 seed: str | None = None, log: CommitLog | None = None,
                 user_column: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.schema = schema
        self.seed = seed
        self.log = log or CommitLog(spark, self.root)
        self.user_column = user_column

    def _commits(self) -> list[Row]:
        return [r for r in self.log.rows() if r["table_name"] == self.name]

    def _seed_exists(self) -> bool:
        if not self.seed:
            return False
        if self.seed not in self.log.seed_found:
            try:
                self.spark.read.schema(self.schema).parquet(self.seed)
                self.log.seed_found[self.seed] = True
            except AnalysisException as error:
                if not is_missing_path_error(error):
                    raise
                self.log.seed_found[self.seed] = False
        return self.log.seed_found[self.seed]

    def _layers(self) -> tuple[list[str], dict[int, str | None], int | None]:
        """Whole folders of the current version, the newest folder of each bucket, and their number."""
        commits = self._commits()
        snapshots = [i for i, r in enumerate(commits) if r["kind"] == SNAPSHOT]
        current = commits[snapshots[-1]:] if snapshots else commits
        whole = [r["path"] for r in current if r["kind"] in (SNAPSHOT, APPEND)]
        if not snapshots and self._seed_exists():
            whole.insert(0, self.seed)
        buckets: dict[int, str | None] = {}
        for r in current:
            if r["kind"] == BUCKETS:
                buckets |= {b: f"{r['path']}/_bucket={b}" for b in r["rewritten"]} | dict.fromkeys(r["emptied"])
        counts = {r["bucket_count"] for r in current if r["kind"] in (BUCKETS, MERGE)}
        return whole, buckets, counts.pop() if counts else None

    def _merges(self) -> tuple[dict[int, list[str]], dict[str, set[int]], list[str]]:
        """Where upserted rows lie, and their keys.

        First each bucket's folders since it was last written whole, then the
        folders without buckets, with the buckets written whole since.
        """
        folders: dict[int, list[str]] = {}
        mixed: dict[str, set[int]] = {}
        keys: list[str] = []
        for r in self._commits():
            if r["kind"] == SNAPSHOT:
                folders.clear()
                mixed.clear()
            elif r["kind"] == BUCKETS:
                for b in (*r["rewritten"], *r["emptied"]):
                    folders.pop(b, None)
                    for replaced in mixed.values():
                        replaced.add(b)
            elif r["kind"] == MERGE:
                keys = list(r["merge_keys"])
                if r["pages"]:
                    mixed[r["path"]] = set()
                for b in r["rewritten"]:
                    folders.setdefault(b, []).append(f"{r['path']}/_bucket={b}")
        return folders, mixed, keys

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.user_column), F.lit(count)).cast("int")

    def _hidden(self) -> dict[str, tuple[int, int]]:
        """Folders with unpublished pages, and the first and last number of those."""
        paged = [(r, self.log.shown(r["path"])) for r in self._commits() if r["pages"]]
        return {r["path"]: (r["seq"] - r["pages"] + 1 + shown, r["seq"]) for r, shown in paged if shown < r["pages"]}

    def _load_numbered(self, paths: list[str]) -> DataFrame:
        """Published rows of ``paths`` with the number of their commit or page."""
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("_seq", T.LongType())])).parquet(*paths)
        for first, last in self._hidden().values():
            rows = rows.where(~F.col("_seq").between(first, last))
        return rows

    def _load(self, paths: list[str]) -> DataFrame:
        partly = [path for path in paths if path in self._hidden()]
        whole = [path for path in paths if path not in partly]
        rows = self.spark.read.schema(self.schema).parquet(*whole) if whole else empty_frame(self.spark, self.schema)
        return rows.unionByName(self._load_numbered(partly).drop("_seq")) if partly else rows

    def read(self, only: Sequence[int] | None = None) -> DataFrame:
        """The current version, or its rows in the buckets ``only``."""
        folders, mixed, keys = self._merges()
        paths = [path for b, found in folders.items() if only is None or b in only for path in found]
        rows = self._read_whole(only)
        if not paths and not mixed:
            return rows
        parts = [self._load_numbered(paths)] if paths else []
        for path, replaced in mixed.items():
            part, bucket = self._load_numbered([path]), self._bucket(self.bucket_count())
            part = part.where(~bucket.isin(sorted(replaced))) if replaced else part
            parts.append(part if only is None else part.where(bucket.isin(list(only))))
        merged = reduce(DataFrame.unionByName, parts)
        newest = merged.groupBy(*keys).agg(F.max("_seq").alias("_newest")).hint("shuffle_hash")
        if len({path.rpartition("/")[0] for path in paths}) > 1 or mixed:
            latest = same_keys(merged, newest, keys) & (merged["_seq"] == newest["_newest"])
            merged = merged.join(newest, latest, "left_semi")
        return (rows.join(newest, same_keys(rows, newest, keys), "left_anti")
                .unionByName(merged.drop("_seq")))

    def _read_whole(self, only: Sequence[int] | None) -> DataFrame:
        """What ``read`` returns, without the rows upserted since."""
        whole, buckets, count = self._layers()
        if count is None and only is None:
            return self._load(whole)
        count = count or self.bucket_count()
        wanted = set(range(count) if only is None else only)
        rows = self._load([path for b, path in buckets.items() if path and b in wanted])
        older = sorted(wanted - set(buckets))
        if not whole or not older:
            return rows
        return self._load(whole).where(self._bucket(count).isin(older)).unionByName(rows)

    def bucket_count(self) -> int:
        return self._layers()[2] or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def completed(self, run_id: str, step: str) -> bool:
        return self.log.completed(run_id, f"{self.name}:{step}")

    def _folder(self, run_id: str, step: str) -> str:
        return f"{self.root}/{self.name}/{run_id}-{step}"

    def _numbered(self, rows: DataFrame, pages: int | None) -> DataFrame:
        """The table's columns of ``rows`` with the number of the next commit, or of each row's ``page`` in it."""
        number = F.lit(self.log.next_seq()).cast("long")
        return rows.select(*self.schema.fieldNames(), (number + F.col("page") if pages else number).alias("_seq"))

    def append(self, rows: DataFrame, run_id: str, step: str, pages: int | None = None) -> bool:
        """Add ``rows`` once per (run_id, step); False when already committed.

        With a number of ``pages``, rows have a ``page`` from 0 on and stay
        unseen until ``show`` publishes it.
        """
        if self.completed(run_id, step):
            return False
        folder = self._folder(run_id, step)
        rows = self._numbered(rows, pages) if pages else rows.select(*self.schema.fieldNames())
        rows.write.mode("overwrite").parquet(folder)
        self.log.add(self.name, APPEND, folder, run_id, f"{self.name}:{step}", pages=pages)
        return True

    def replace(self, rows: DataFrame, run_id: str, step: str) -> bool:
        """Make ``rows`` the new version once per (run_id, step).

        ``rows`` may be computed from the current version: the new snapshot
        goes to a new folder, so nothing being read is overwritten.
        """
        if self.completed(run_id, step):
            return False
        folder = self._folder(run_id, step)
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(folder)
        self.log.add(self.name, SNAPSHOT, folder, run_id, f"{self.name}:{step}")
        return True

    def upsert(self, rows: DataFrame, keys: Sequence[str], run_id: str, step: str, pages: int | None = None) -> bool:
        """Put ``rows`` in place of those with the same keys once per (run_id, step).

        Keys compare exactly, null equal to null, and hold the table's user
        column; they are the same in every upsert of a table.  Only ``rows``
        are written; without rows nothing is.  ``pages`` is as in ``append``.
        """
        if self.completed(run_id, step):
            return False
        count, folder = self.bucket_count(), self._folder(run_id, step)
        if pages:
            self._numbered(rows, pages).write.mode("overwrite").parquet(folder)
            self.log.add(self.name, MERGE, folder, run_id, f"{self.name}:{step}", (count, [], [], list(keys)), pages)
            return True
        filled = self._write_buckets(self._numbered(rows, None), count, folder)
        if not filled:
            return False
        self.log.add(self.name, MERGE, folder, run_id, f"{self.name}:{step}", (count, filled, [], list(keys)))
        return True

    def _paged(self, run_id: str, step: str) -> Row | None:
        return next((r for r in self._commits() if r["run_id"] == run_id and r["step"] == f"{self.name}:{step}"), None)

    def pages_shown(self, run_id: str, step: str) -> int:
        """How many pages of one (run_id, step) are published."""
        found = self._paged(run_id, step)
        return self.log.shown(found["path"]) if found else 0

    def show(self, run_id: str, step: str, page: int) -> None:
        """Publish ``page`` of one (run_id, step), after the pages before it; once."""
        found = self._paged(run_id, step)
        if found and page == self.log.shown(found["path"]):
            self.log.show(found["path"])

    def pages_written(self, run_id: str, step: str) -> DataFrame:
        """The rows in the published pages of one (run_id, step), with their ``page``."""
        found = self._paged(run_id, step)
        if not found:
            return empty_frame(self.spark, T.StructType([*self.schema, T.StructField("page", T.LongType())]))
        first = found["seq"] - found["pages"] + 1
        return self._load_numbered([found["path"]]).select(*self.schema.fieldNames(), (F.col("_seq") - first).alias("page"))

    def _write_buckets(self, rows: DataFrame, count: int, folder: str) -> list[int]:
        """Write ``rows`` to ``folder`` by bucket; return the buckets that have rows."""
        dealt = rows.withColumn("_bucket", self._bucket(count))
        # Rebalancing splits the bucket of a user with very many rows into several files.
        dealt.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        return sorted(r[0] for r in self.spark.read.schema("_bucket int").parquet(folder).distinct().collect())

    def rewrite(self, rows: DataFrame, buckets: Sequence[int], run_id: str, step: str) -> bool:
        """Make ``rows`` all there is in ``buckets`` once per (run_id, step); others stay as they are."""
        if self.completed(run_id, step):
            return False
        count, folder = self.bucket_count(), self._folder(run_id, step)
        filled = self._write_buckets(rows.select(*self.schema.fieldNames()), count, folder)
        self.log.add(self.name, BUCKETS, folder, run_id, f"{self.name}:{step}",
                     (count, filled, sorted(set(buckets) - set(filled)), None))
        return True

    def written(self, run_id: str, step: str) -> DataFrame:
        """The rows committed by one (run_id, step), or an empty frame."""
        for r in self._commits():
            if r["run_id"] == run_id and r["step"] == f"{self.name}:{step}":
                return read_table(self.spark, r["path"], self.schema)
        return empty_frame(self.spark, self.schema)
