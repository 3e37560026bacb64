"""The sync jobs: results, reruns, resumes and per-user gating."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def _pairs(df):
    return [tuple(r) for r in df.select("user_id", "item_id").collect()]


def test_every_position_is_given_once_with_other_columns_kept(spark):
    from tessera.operators import paging
    rows = spark.range(300_000).withColumn("other", F.xxhash64("id"))
    numbered = paging.number_rows(rows, ["other", "id"])
    found = numbered.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.count_distinct("id")).first()
    assert tuple(found) == (300_000, 1, 300_000, 300_000)
    pages = [paging.page(rows, ["id"], 100_000, i) for i in range(3)]
    assert [p.agg(F.min("id"), F.max("id"), F.count("*")).first()[:] for p in pages] == [
        (i * 100_000, i * 100_000 + 99_999, 100_000) for i in range(3)]
