"""Fetching and embedding with fetchers and models made up for the test."""

from __future__ import annotations

import os
import sys
import uuid

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import embed as ex
from tessera.operators import media as mx
from tessera.plans import media
from tessera.plans.sync import SyncState


# The fetcher and model below live in this test file, which Python workers
# cannot import, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up image host for the test: fixed bodies by link.
BODIES = {
    "a.png": (200, b"\x89PNG\r\n\x1a\nrest"),
    "b.jpg": (200, b"\xff\xd8\xff\xe0rest"),
    "c.gif": (200, b"GIF87a..."),
    "d.webp": (200, b"RIFF\x00\x00\x00\x00WEBPVP8"),
    "e.bmp": (200, b"BMxxxx"),
    "f.tif": (200, b"MM\x00*rest"),
    "g.txt": (200, b"hello"),
    "h.png": (404, b""),
}


def fake_fetch(link: str):
    if link not in BODIES:
        raise OSError("unreachable")
    return BODIES[link]


class LengthModel:
    """Made-up model: the input's length and first character code."""

    cache_key = "test-length-model"

    def encode(self, inputs):
        return [[float(len(x)), float(x[0] if isinstance(x, bytes) else ord(x[0] or " "))]
                if len(x) else [0.0, 0.0] for x in inputs]


def length_model():
    return LengthModel()


def test_fetch_images_recognises_formats_and_failures(spark):
    links = list(BODIES) + ["zz", None, "zz"]
    rows = spark.createDataFrame([("u", "i", link, "t", "c") for link in links],
                                 schemas.IMAGE_ROWS)
    fetched = {r["image_location"]: r for r in mx.fetch_images(rows, fake_fetch).collect()}
    assert set(fetched) == set(BODIES) | {"zz"}
    assert {k: fetched[k]["format"] for k in fetched} == {
        "a.png": "png", "b.jpg": "jpeg", "c.gif": "gif", "d.webp": "webp", "e.bmp": "bmp",
        "f.tif": "tiff", "g.txt": None, "h.png": None, "zz": None}
    assert fetched["g.txt"]["error"] == "not_an_image"
    assert fetched["h.png"]["error"] == "http_404"
    assert fetched["zz"]["error"] == "fetch_error" and fetched["zz"]["status"] is None
    assert fetched["a.png"]["content"] == BODIES["a.png"][1]


def test_large_bodies_are_handed_on_in_chunks():
    sizes = {f"{i}.png": 1000 * (i % 7) for i in range(200)}
    fetch = mx._fetch_partition(lambda link: (200, b"x" * sizes[link]), 4, 10_000)
    links = pd.DataFrame({"image_location": list(sizes)})
    chunks = list(fetch(iter([links[:150], links[:0], links[150:]])))
    held = [sum(map(len, chunk["body"])) for chunk in chunks]
    assert max(held) < 10_000 + max(sizes.values()) and min(held[:-1]) >= 10_000
    assert [link for chunk in chunks for link in chunk["image_location"]] == list(sizes)


def test_image_dataset_rejects_with_reason(spark):
    rows = spark.createDataFrame(
        [("u", "i", "a.png", "b", "c"), ("u", "i", "a.png", "a", None), ("u", "i", None, "t", "c"),
         ("u", "j", "g.txt", "t", "c")], schemas.IMAGE_ROWS)
    fetched = mx.fetch_images(rows, fake_fetch)
    kept, rejects = mx.image_dataset(rows, fetched)
    kept_rows = kept.collect()
    assert [(r["title"], r["format"]) for r in kept_rows] == [("a", "png")]
    assert sorted(r["reason"] for r in rejects.collect()) == ["no_link", "not_an_image"]


@pytest.mark.parametrize("batch_size", [1, 3, 64])
def test_embedding_does_not_depend_on_batching(spark, batch_size):
    texts = spark.createDataFrame([(str(i), "x" * (i % 7)) for i in range(40)] + [("n", None)],
                                  "id string, text string").repartition(3)
    out = {r["id"]: r["values"] for r in
           ex.embed(texts, "text", length_model, batch_size=batch_size).collect()}
    assert out["n"] is None
    for i in range(40):
        length = i % 7
        assert out[str(i)] == ([float(length), float(ord("x"))] if length else [0.0, 0.0])


def test_embedding_bytes(spark):
    df = spark.createDataFrame([(b"\x05abc",)], "content binary")
    assert ex.embed(df, F.col("content"), length_model).first()["values"] == [4.0, 5.0]


def test_http_fetcher_refuses_other_schemes():
    from tessera.operators.media import HttpFetcher
    with pytest.raises(ValueError):
        HttpFetcher()("file:///etc/hostname")


class CountingModel(LengthModel):
    """Made-up model that notes each input in a file of its folder."""

    def __init__(self, folder):
        self.folder = folder

    def encode(self, inputs):
        for _ in inputs:
            open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
        return super().encode(inputs)


def test_images_are_embedded_once_per_link_and_rejects_are_written(spark, scratch):
    rows = [(f"u{i}", "i1", "a.png", "t", "c") for i in range(9)]
    rows += [("u1", "i2", "b.jpg", "t", "c"), ("u1", "i2", "c.gif", "t", "c"), ("u2", "", "a.png", "t", "c"),
             (None, "i3", "a.png", "t", "c"), ("u3", "i4", "h.png", "t", "c")]
    spark.createDataFrame(rows, schemas.IMAGE_ROWS).write.parquet(f"{scratch}/image_rows.parquet")
    os.mkdir(f"{scratch}/calls")
    state = SyncState(spark, f"{scratch}/state")
    calls = f"{scratch}/calls"
    published = media.publish_image_vectors(spark, scratch, fake_fetch, lambda: CountingModel(calls),
                                            state=state, run_id="r1").collect()
    assert len(os.listdir(calls)) == 3
    assert {(r.namespace, r.item_id) for r in published} == {(f"u{i}", "i1") for i in range(9)} | {("u1", "i2")}
    assert len(published) == 10
    assert all(list(r["values"])[0] == len(BODIES[r.image_location][1]) for r in published)
    rejects = spark.read.parquet(f"{scratch}/state/rejects/r1-images").collect()
    assert {(r.user_id, r.reason) for r in rejects} == {("u2", "empty_item_id"), (None, "null_user")}
    assert media.unseen_image_rows(spark, scratch, state.serving.read()).count() == 3
