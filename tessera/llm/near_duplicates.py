"""Near-duplicate documents: minhash bands, exact comparison, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.textblocks import (mix, plain_names, shingle_sets, text_blocks, word_hashes,
                                    write_table)
from tessera.session import ship_code_of

# A pair at similarity 0.8 shares no band with a probability of (1 - 0.8^4)^20,
# about 3 in 100,000.
BANDS, ROWS = 20, 4
# Pairs whose share of equal minima is lower are not compared exactly: four
# standard deviations below 0.8.
LEAST_ESTIMATE = 0.62
# Half of what one comparison holds at once: members, and words of theirs.
CHUNK, CHUNK_WORDS = 1024, 1 << 21

_DRAWN = np.random.default_rng(11).integers(0, 1 << 31, (2, BANDS * ROWS, 1), dtype=np.uint32)
_FACTORS, _SHIFTS = _DRAWN[0] * np.uint32(2) + np.uint32(1), _DRAWN[1]

_SKETCH = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, minima binary"


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over the set."""
    keys, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(keys), 2048):
        values = keys[None, i:i + 2048] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_blocks(batches):
        words, bounds = word_hashes(data, offsets)
        rows = len(bounds) - 1
        counts = np.zeros(rows, np.int64)
        keys = np.zeros((2, rows), np.uint64)
        minima = np.zeros((rows, BANDS * ROWS), np.uint32)
        for i, found in enumerate(shingle_sets(words, bounds, size)):
            if len(found):
                counts[i] = len(found)
                keys[:, i] = found.sum(), mix(found).sum()
                minima[i] = _minima(found)
        banded = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS)).copy()
        for j in range(ROWS):
            banded = mix(banded * np.uint64(31) + minima[:, j::ROWS])
        bands = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS,
                                         pa.array(banded.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), *map(pa.array, keys.view(np.int64)), bands,
             pa.array([x.tobytes() for x in (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)], pa.binary())],
            names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "minima"])


def _lowest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over a symmetric matrix of links."""
    lowest = ids.copy()
    while True:
        following = np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        following = np.minimum(lowest, following)
        if (following == lowest).all():
            return lowest
        lowest = following


def _likely(ids: np.ndarray, minima: list[bytes]) -> np.ndarray:
    """Links between members whose minima agree often enough."""
    sketch = np.frombuffer(b"".join(minima), np.uint8).reshape(len(ids), -1)
    equal = np.zeros((len(ids), len(ids)), np.int16)
    for column in np.ascontiguousarray(sketch.T):
        equal += column[:, None] == column[None, :]
    return equal >= LEAST_ESTIMATE * sketch.shape[1]


def _similar(ids: np.ndarray, sets: list[bytes], percent: int) -> np.ndarray:
    """Links between members whose full sets have the wanted similarity."""
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[places] > 1
    owner = np.repeat(np.arange(len(ids)), sizes)[shared]
    places = np.unique(places[shared], return_inverse=True)[1]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    both = np.zeros((len(ids), len(ids)), np.int64)
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, 8192):
        a, b = np.searchsorted(places, [low, low + 8192])
        holds = np.zeros((len(ids), min(8192, int(places[b - 1]) - low + 1)), np.float32)
        holds[owner[a:b], places[a:b] - low] = 1
        both += (holds @ holds.T).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _likely_with_first(values: list[bytes], firsts: list[bytes]) -> np.ndarray:
    """``_likely``, of each member with its group's first alone."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (values, firsts))
    return (a == b).mean(axis=1) >= LEAST_ESTIMATE


def _similar_to_first(values: list[bytes], firsts: list[bytes], percent: int) -> np.ndarray:
    """``_similar``, of each member with its group's first alone."""
    found = np.zeros(len(values), bool)
    for i, (a, b) in enumerate(zip(values, firsts)):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        found[i] = 100 * both >= percent * (len(a) + len(b) - both)
    return found


def _meet_first(batches: Iterator[pa.RecordBatch], link_first) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            linked = link_first(batch.column("value").to_pylist(), batch.column("first_value").to_pylist())
            yield batch.drop_columns(["first_value"]).append_column("linked", pa.array(linked))


def _stars(batches: Iterator[pa.RecordBatch], link) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``block``: link the members of each block, return one edge per member."""
    def edges(block: pa.Table) -> np.ndarray:
        ids = block.column("doc_id").to_numpy()
        lowest = _lowest_linked(link(ids, block.column("value").to_pylist()), ids)
        return np.stack([ids, lowest])[:, lowest != ids]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("block").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if held and held[0].column("block")[0] != part.column("block")[0]:
                found.append(edges(pa.Table.from_batches(held)))
                held = []
            held.append(part)
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    if held:
        a, b = edges(pa.Table.from_batches(held))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _chunks(members: Column, words: Column | int = 0) -> Column:
    return F.greatest(F.ceil(members / CHUNK), F.ceil(F.lit(words) / CHUNK_WORDS)).cast("int").alias("chunks")


def _compare(dealt: DataFrame, link) -> DataFrame:
    """Links inside blocks of two chunks: group_key, own and other chunk, doc_id, value."""
    return (dealt.select(F.xxhash64("group_key", F.least("own", "with"), F.greatest("own", "with")).alias("block"),
                         "doc_id", "value")
            .repartition("block").sortWithinPartitions("block", "doc_id")
            .mapInArrow(partial(_stars, link=link), "a long, b long"))


def _link_groups(members: DataFrame, link, link_first) -> DataFrame:
    """Links that connect each group as all links inside it would.

    ``members``: group_key, chunks, doc_id, value.  A group of one chunk is
    compared in one block.  In a larger one every member first meets the
    group's first.  Those linked with it are connected already, so only the
    others, dealt into chunks, meet each other and the rest: a large group of
    near copies takes time in proportion to its size.
    """
    members = write_table(members, "members")
    found = _compare(members.where("chunks = 1").withColumns({"own": F.lit(0), "with": F.lit(0)}), link)
    large = members.where("chunks > 1")
    if large.isEmpty():
        return found
    # Dealt out anew, so that the join has shuffles of its own and a large group can be split.
    first = (large.groupBy("group_key").agg(F.min("doc_id").alias("first_id"), F.min_by("value", "doc_id").alias("first_value"))
             .repartition("group_key", "first_id"))
    met = write_table(large.join(first, "group_key").select("group_key", "chunks", "doc_id", "value", "first_id", "first_value")
                      .mapInArrow(partial(_meet_first, link_first=link_first),
                                  "group_key long, chunks int, doc_id long, value binary, first_id long, linked boolean"), "met")
    share = lambda n: F.ceil(F.max("chunks") * n / F.count("*")).cast("int")
    sizes = (met.groupBy("group_key").agg(share(F.count_if(~F.col("linked"))).alias("apart"),
                                          share(F.count_if("linked")).alias("joined")).where("apart > 0"))
    place = lambda chunks: F.pmod(F.xxhash64("doc_id"), chunks).cast("int")
    dealt = (met.join(sizes.repartition("group_key", "apart"), "group_key")
             .withColumn("own", F.when(F.col("linked"), F.col("apart") + place("joined")).otherwise(place("apart")))
             .withColumn("with", F.explode(F.expr("sequence(0, if(linked, apart, apart + joined) - 1)"))).where("own != with"))
    return (found.union(met.where("linked and doc_id != first_id").select("doc_id", "first_id"))
            .union(_compare(dealt, link)))


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_blocks(batches):
        words, bounds = word_hashes(data, offsets)
        sets = [found.tobytes() for found in shingle_sets(words, bounds, size)]
        yield pa.RecordBatch.from_arrays(
            [part.column(c) for c in ("group_key", "chunks", "doc_id")]
            + [pa.array(sets, pa.binary())], names=["group_key", "chunks", "doc_id", "value"])


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that links reach) and kept (it is that document).

    Words are split at ASCII white space, with A-Z in lower case.  A text
    shorter than a shingle is one shingle.  Two documents are linked when
    100 * intersection >= percent * union of their sets.

    Texts with equal sets are first reduced to one of them.  Bands of
    minhash values put similar texts into common buckets, agreement of all
    minima there finds likely links, and every likely group is then compared
    on full sets, so a link is never accepted on an estimate.  In large
    buckets and groups only members that differ from the first one are
    compared with all others, in blocks of bounded size.

    Empty and null texts are linked with nothing.  A row without a doc_id
    has no component and is kept.  Rows that share a doc_id are one document,
    linked through any of their texts.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ship_code_of(docs.sparkSession, near_duplicates)
    sketches = write_table(docs.mapInArrow(partial(_sketches, size=words_per_shingle), _SKETCH),
                           "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    key = ["key_a", "key_b", "n_shingles"]
    first = linkable.groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    copies = (linkable.select("doc_id", *key).join(first, key).where("doc_id != first_id")
              .select("doc_id", "first_id"))
    distinct = linkable.join(first.withColumnRenamed("first_id", "doc_id"), [*key, "doc_id"],
                             "left_semi")

    members = distinct.select(F.explode("bands").alias("group_key"), "doc_id")
    shared = members.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1")
    members = (members.join(shared.select("group_key", _chunks(F.col("n"))), "group_key")
               .join(distinct.select("doc_id", F.col("minima").alias("value")), "doc_id"))
    likely = connected_components(_link_groups(members, _likely, _likely_with_first))

    groups = (likely.select("component", F.explode(F.array("node", "component")).alias("doc_id"))
              .distinct().join(distinct.select("doc_id", "n_shingles"), "doc_id"))
    sizes = groups.groupBy("component").agg(_chunks(F.count("*"), F.sum("n_shingles")))
    texts = (docs.join(groups.select("component", "doc_id").distinct().join(sizes, "component"), "doc_id")
             .select(F.col("component").alias("group_key"), "chunks", "doc_id", "text"))
    exact = _link_groups(
        texts.mapInArrow(partial(_full_sets, size=words_per_shingle),
                         "group_key long, chunks int, doc_id long, value binary"),
        partial(_similar, percent=percent), partial(_similar_to_first, percent=percent))
    found = connected_components(exact.union(copies))

    return (sketches.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept")))


def two_word_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of all documents by two-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words_per_shingle=2)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates by five-word shingles.

    Documents without words or text stay, and so do rows that repeat the id
    of one that stays.  Columns of any name stay as they are.
    """
    plain = plain_names(docs, "doc_id", "text")
    surplus = near_duplicates(plain).where("not kept").select("doc_id").distinct()
    return plain.join(surplus, "doc_id", "left_anti").select(plain.columns).toDF(*docs.columns)
