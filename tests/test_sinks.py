"""State tables by bucket, and the writer for remote stores."""

from __future__ import annotations

import json
import os
import re
import subprocess
import sys
import uuid
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.sinks.remote import rows_written, write_rows
from tessera.sinks.store import StateTable


def picky_writer(folder: str, bad: str = "bad"):
    """Opens a store made up for the tests: it refuses items that end with ``bad``, and calls that hold one."""
    class Writer:
        def __init__(self):
            self.path = os.path.join(folder, uuid.uuid4().hex)

        def write(self, kind: str, rows: list[dict]) -> None:
            if any(row["item_id"].endswith(bad) for row in rows):
                raise ValueError("no such item")
            with open(self.path, "a", encoding="utf-8") as out:
                out.writelines(json.dumps([kind, *row.values()]) + "\n" for row in rows)

        def upsert_all(self, rows: list[dict]) -> None:
            self.write("all", rows)

        def upsert_one(self, row: dict) -> None:
            self.write("one", [row])

    return lambda: Writer()


def calls(folder: str) -> list[list[str]]:
    return [json.loads(line) for name in os.listdir(folder) for line in open(os.path.join(folder, name), encoding="utf-8")]


def test_a_bad_row_holds_back_no_other(spark, scratch):
    rows = [(f"u{i % 7}", "bad" if i == 35 else f"i{i}", None if i == 3 else f"p{i}") for i in range(100)]
    answers = write_rows(spark.createDataFrame(rows, schemas.SERVING).coalesce(1), picky_writer(scratch), bulk_size=10)
    answers = spark.createDataFrame(answers.collect(), answers.schema)
    assert sorted(map(tuple, answers.drop("status", "reason").collect()), key=str) == sorted(rows, key=str)
    refused = answers.where("status = 'rejected'").collect()
    assert [(r.item_id, r.reason) for r in refused] == [("bad", "ValueError: no such item")]
    assert answers.where("status = 'written' and reason is not null").isEmpty()
    kinds = [kind for kind, *_ in calls(scratch)]
    assert kinds.count("all") == 90 and kinds.count("one") == 9
    assert {r.user_id: r.rows_written for r in rows_written(answers).collect()}["u0"] == 14


def test_an_upsert_for_one_user_writes_one_bucket(spark, small_folder, scratch):
    seed = f"{small_folder}/serving.parquet"
    table = StateTable(spark, scratch, "serving", schemas.SERVING, seed, user_column="user_id")
    before = {tuple(r) for r in table.read().collect()}
    user = table.read().first()["user_id"]
    for run in ("a", "b"):
        rows = spark.createDataFrame([(user, f"new {run}", "p")], schemas.SERVING)
        assert table.upsert(rows, ["user_id", "item_id"], run, "write")
        assert not table.upsert(rows, ["user_id", "item_id"], run, "write")
        folders = [x for x in os.listdir(f"{scratch}/serving/{run}-write") if x.startswith("_bucket=")]
        assert len(folders) == 1
        before.add((user, f"new {run}", "p"))
    everyone = table.read().select("user_id").distinct().withColumns({"item_id": F.lit("x"), "point_id": F.lit("q")})
    table.upsert(everyone, ["user_id", "item_id"], "c", "write")
    before |= {(r.user_id, "x", "q") for r in everyone.collect()}
    reopened = StateTable(spark, scratch, "serving", schemas.SERVING, seed, user_column="user_id")
    assert {tuple(r) for r in reopened.read().collect()} == before
    assert not table.upsert(everyone.limit(0), ["user_id", "item_id"], "d", "write")


def test_an_upsert_writes_the_new_rows_only(spark, scratch):
    table = StateTable(spark, scratch, "serving", schemas.SERVING, user_column="user_id")

    def upsert(run: str, rows: list[tuple]) -> int:
        table.upsert(spark.createDataFrame(rows, schemas.SERVING), ["user_id", "item_id"], run, "write")
        return spark.read.parquet(f"{scratch}/serving/{run}-write").count()

    assert upsert("a", [("u", f"i{n}", "old") for n in range(50)] + [("u", None, "old")]) == 51
    assert upsert("b", [("u", "i1", "new"), ("u", None, "new")]) == 2
    assert upsert("c", [("u", "i1", "newest")]) == 1
    held = {("u", f"i{n}", "old") for n in range(50) if n != 1} | {("u", "i1", "newest"), ("u", None, "new")}
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(held, key=str)
    table.rewrite(table.read(), range(table.bucket_count()), "d", "fold")
    upsert("e", [("u", "i2", "new")])
    held = held - {("u", "i2", "old")} | {("u", "i2", "new")}
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(held, key=str)


def test_upserted_pages_are_seen_when_shown_and_need_no_shuffle(spark, scratch):
    keys = ["user_id", "item_id"]
    table = StateTable(spark, scratch, "serving", schemas.SERVING, user_column="user_id")
    table.upsert(spark.createDataFrame([("u", "a", "old"), ("v", "a", "old")], schemas.SERVING), keys, "a", "write")
    rows = spark.createDataFrame([("u", "a", "p0", 0), ("u", "a", "p1", 1), ("w", "b", "p2", 2)],
                                 "user_id string, item_id string, point_id string, page long").coalesce(1)
    table.upsert(rows, keys, "b", "write", pages=3)
    assert not [name for name in os.listdir(f"{scratch}/serving/b-write") if name.startswith("_bucket=")]
    for page, expected in enumerate([["old", "old"], ["old", "p0"], ["old", "p1"], ["old", "p1", "p2"]]):
        assert sorted(r.point_id for r in table.read().collect()) == expected
        table.show("b", "write", page)
    bucket = table.read().where("user_id = 'w'").select(table._bucket(table.bucket_count())).first()[0]
    assert {r.user_id for r in table.read([bucket]).collect()} >= {"w"}
    table.rewrite(table.read([bucket]).where("user_id <> 'w'"), [bucket], "c", "fold")
    assert {(r.user_id, r.point_id) for r in table.read().collect()} == {("u", "p1"), ("v", "old")}


def plan_steps(rows) -> list[str]:
    """The steps of the plan with their inputs."""
    with redirect_stdout(StringIO()) as text:
        rows.explain("formatted")
    return re.split(r"\n\s*\n", text.getvalue())


def test_embeddings_are_never_sorted_or_aggregated(spark, small_folder):
    from tessera.plans import items
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (items.attach_vectors, items.dedup_listings, items.vector_records):
            rows = job(spark, small_folder)
            rows.collect()
            steps = plan_steps(rows)
            carrying = " ".join(step.split("\n")[0] for step in steps if "values#" in step)
            assert "Exchange" in carrying and any("ShuffledHashJoin" in step for step in steps)
            assert not any(kind in carrying for kind in ("Sort", "Window", "Aggregate"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_page_reads_only_its_ranges(spark, scratch):
    from tessera.operators import paging
    rows = spark.range(8000).select(F.format_string("%05d", "id").alias("k"))
    stored = paging.store_ranges(rows, ["k"], f"{scratch}/ranges", partitions=20)
    found = stored.page(300, 10)
    assert [r.k for r in found.orderBy("k").collect()] == [f"{i:05d}" for i in range(3000, 3300)]
    scans = [step for step in plan_steps(found) if "PartitionFilters" in step]
    assert 1 <= len(scans) <= 3 and all("_range" in step.split("PartitionFilters")[1] for step in scans)
    with pytest.raises(ValueError):
        paging.page(rows, ["k"], -1)


def test_workers_can_import_the_sinks_from_the_shipped_archive(scratch):
    from tessera.session import ship_code_of
    archives = []
    ship_code_of(SimpleNamespace(sparkContext=SimpleNamespace(addPyFile=archives.append)), write_rows)
    run = subprocess.run([sys.executable, "-c", "import tessera.sinks.remote as r; print(r.__file__)"], cwd=scratch,
                         env=os.environ | {"PYTHONPATH": archives[0]}, capture_output=True, text=True)
    assert archives[0] in run.stdout, run.stderr
