"""Exact top-k search by inner product: queries and data in one cover tree, descended in pairs of nodes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textblocks import write_table
from tessera.session import ship_code_of

NEIGHBOURS = 20
# The tree is shaped by this many vectors at most; all others are put into it.
SAMPLE, NODES = 4096, 256
# Rows of one packed block of queries and of data.
QUERY_ROWS, DATA_ROWS = 2048, 4096

_BLOCK = "block int, node array<int>, ids binary, vectors binary"
_RESULT = "query_id long, rank int, vec_id long, score long"


class CoverTree:
    """Centres in levels: each covers its children within half the radius of the level above."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        waiting = [(0, np.arange(len(sample)))]
        while waiting and len(self.centres) < NODES:
            node, members = waiting.pop(0)
            points = sample[members]
            far = np.linalg.norm(points - self.centres[node], axis=1)
            radius = far.max(initial=0) / 2
            if len(members) < 8 or not radius:
                continue
            nearest, owner = np.full(len(points), np.inf), np.zeros(len(points), int)
            while nearest.max() > radius and len(self.centres) < NODES:
                centre = points[int(nearest.argmax())] if self.children[node] else points[int(far.argmin())]
                distance = np.linalg.norm(points - centre, axis=1)
                owner[distance < nearest] = len(self.centres)
                nearest = np.minimum(nearest, distance)
                self.children[node].append(len(self.centres))
                self.centres.append(centre)
                self.children.append([])
            waiting += [(child, members[owner == child]) for child in self.children[node]]
        self.centres = np.array(self.centres)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached from the root by way of the nearest child."""
        node = np.zeros(len(vectors), np.int64)
        active = np.flatnonzero([bool(self.children[0])] * len(vectors))
        while len(active):
            for parent in np.unique(node[active]):
                own = active[node[active] == parent]
                options = np.array(self.children[parent])
                distance = ((self.centres[options] ** 2).sum(axis=1) - 2 * vectors[own] @ self.centres[options].T)
                node[own] = options[distance.argmin(axis=1)]
            active = active[[bool(self.children[x]) for x in node[active]]]
        return node

    def radii(self, leaf_radii: dict[int, float]) -> np.ndarray:
        """How far the rows below each node lie from its centre at most; -1 where there are none."""
        out = np.full(len(self.centres), -1.0)
        for node in reversed(range(len(out))):  # children come after their parent
            below = [out[x] + np.linalg.norm(self.centres[x] - self.centres[node]) for x in self.children[node] if out[x] >= 0]
            out[node] = max(below, default=leaf_radii.get(node, -1.0))
        return out


def _may_reach(bound, score):
    """Whether a product of at most ``bound``, which is rounded, can be ``score`` or more."""
    return bound + 1e-3 * (1 + np.abs(bound)) >= score


def surviving_pairs(tree: CoverTree, queries: dict[int, float], data: dict[int, float],
                    worst: dict[int, float]) -> list[tuple[int, int]]:
    """Leaves whose rows must be compared: (query leaf, data leaf).

    ``queries`` and ``data`` hold the covering radius of each leaf, ``worst``
    the least kth score that the queries of a leaf have so far.  Descends
    from the root paired with itself and leaves out a pair of nodes, with all
    below it, if no product within their radii reaches the worst kth score.
    """
    q_radii, d_radii = tree.radii(queries), tree.radii(data)
    norms = np.linalg.norm(tree.centres, axis=1)
    least = np.full(len(norms), np.inf)
    for node in reversed(range(len(least))):
        least[node] = min([least[x] for x in tree.children[node]], default=worst.get(node, -np.inf) if node in queries else np.inf)
    found, waiting = [], [(0, 0)]
    while waiting:
        q, d = waiting.pop()
        if q_radii[q] < 0 or d_radii[d] < 0:
            continue
        bound = tree.centres[q] @ tree.centres[d] + q_radii[q] * norms[d] + norms[q] * d_radii[d] + q_radii[q] * d_radii[d]
        if not _may_reach(bound, least[q]):
            continue
        if tree.children[q] and (q_radii[q] >= d_radii[d] or not tree.children[d]):
            waiting += [(x, d) for x in tree.children[q]]
        elif tree.children[d]:
            waiting += [(q, x) for x in tree.children[d]]
        else:
            found.append((q, d))
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _place(batches: Iterator[pa.RecordBatch], tree: CoverTree, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column("vector"), width)
        leaf = tree.leaves(vectors)
        reach = np.linalg.norm(vectors - tree.centres[leaf], axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"),
                                          pa.array(leaf.astype(np.int32)), pa.array(reach)],
                                         names=["vec_id", "vector", "leaf", "reach"])


def _pack(table: pa.Table, width: int) -> pa.Table:
    table = table.combine_chunks().sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors = np.concatenate([_matrix(x, width) for x in table.column("vector").chunks])
    return pa.table({"block": table.column("block")[:1].cast(pa.int32()), "node": [table.column("leaf").to_pylist()],
                     "ids": [table.column("vec_id").to_numpy().tobytes()], "vectors": [vectors.tobytes()]},
                    schema=pa.schema([("block", pa.int32()), ("node", pa.list_(pa.int32())), ("ids", pa.binary()), ("vectors", pa.binary())]))


def _deal(spark: SparkSession, sizes: dict[int, int], rows: int) -> DataFrame:
    """The blocks of each leaf: leaf, first, parts.

    Leaves that lie near each other in the tree share a block of about
    ``rows`` vectors; one with more is dealt over several.
    """
    first, filled, dealt = 0, 0, []
    for leaf in sorted(sizes):
        if filled and filled + sizes[leaf] > rows:
            first, filled = first + 1, 0
        parts = -(-sizes[leaf] // rows)
        dealt.append((leaf, first, parts))
        first, filled = (first + parts, 0) if parts > 1 else (first, filled + sizes[leaf])
    return spark.createDataFrame(dealt, "leaf int, first int, parts int")


def _blocks(placed: DataFrame, dealt: DataFrame, width: int) -> DataFrame:
    """Packed blocks of vectors, as ``_deal`` planned them."""
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int")
    return (placed.join(F.broadcast(dealt), "leaf").select(block.alias("block"), "leaf", "vec_id", "vector")
            .groupBy("block").applyInArrow(lambda table: _pack(table, width), _BLOCK))


def _numbers(dealt: DataFrame, leaf: str, block: str) -> DataFrame:
    return dealt.select(F.col("leaf").alias(leaf), F.explode(F.expr("sequence(first, first + parts - 1)")).alias(block))


class _Nodes:
    """Rows of a block by tree node, with each node's centre and covering radius."""

    def __init__(self, leaves: list[int], ids: bytes, vectors: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        leaves = np.array(leaves)
        self.cuts = [0, *(np.flatnonzero(leaves[1:] != leaves[:-1]) + 1), len(leaves)]
        self.leaves = leaves[self.cuts[:-1]]
        parts = [self.vectors[a:b] for a, b in zip(self.cuts, self.cuts[1:])]
        self.centres = np.array([x.mean(axis=0) for x in parts])
        self.radii = np.array([np.linalg.norm(x - c, axis=1).max() for x, c in zip(parts, self.centres)])
        self.norms = np.linalg.norm(self.centres, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _search(batches: Iterator[pa.RecordBatch], count: int, worst: dict[int, float]) -> Iterator[pa.RecordBatch]:
    """Best rows of a data block for each query of a query block, with the query's leaf.

    A pair of nodes is skipped if no inner product within their radii can
    reach the worst kth score found so far in the query node, here or, as
    ``worst`` of its leaf, in another block.
    """
    for batch in batches:
        for row in batch.to_pylist():
            queries = _Nodes(row["q_node"], row["q_ids"], row["q_vectors"])
            data = _Nodes(row["node"], row["ids"], row["vectors"])
            bounds = (queries.centres @ data.centres.T + queries.radii[:, None] * data.norms
                      + queries.norms[:, None] * data.radii + queries.radii[:, None] * data.radii)
            found = []
            for i, (a, b) in enumerate(zip(queries.cuts, queries.cuts[1:])):
                ids, scores = np.zeros((b - a, 0), np.int64), np.zeros((b - a, 0), np.int64)
                least = worst.get(int(queries.leaves[i]), -np.inf)
                for j in np.argsort(-bounds[i]):
                    if scores.shape[1] >= count:
                        least = max(least, scores[:, -1].min())
                    if not _may_reach(bounds[i, j], least):
                        break
                    own = slice(data.cuts[j], data.cuts[j + 1])
                    more = _products(queries.vectors[a:b], data.vectors[own])
                    more[queries.ids[a:b, None] == data.ids[None, own]] = np.iinfo(np.int64).min
                    scores = np.concatenate([scores, more], axis=1)
                    ids = np.concatenate([ids, np.broadcast_to(data.ids[own], more.shape)], axis=1)
                    best = np.lexsort((ids, -np.maximum(scores, -np.iinfo(np.int64).max)), axis=1)[:, :count]
                    scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
                real = scores != np.iinfo(np.int64).min
                found.append((np.broadcast_to(queries.ids[a:b, None], ids.shape)[real], ids[real], scores[real],
                              np.full(real.sum(), queries.leaves[i], np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             names=["query_id", "vec_id", "score", "leaf"])


def nearest_vectors(vectors: DataFrame, is_query: str, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` other rows with the highest inner product for each row that ``is_query`` selects.

    ``vectors``: vec_id, vector (whole numbers as DOUBLE).  Returns query_id,
    rank, vec_id, score; ties go to the smaller vec_id.  Shorter vectors are
    filled up with zeros.  Rows without id take no part.

    Queries and data are put into the same cover tree and packed into blocks
    of neighbouring nodes.  Every block of queries first meets one promising
    block of data.  With the scores found there, a descent over pairs of
    nodes leaves out those that cannot do better, and only blocks with a pair
    that is left meet.  On the driver there is a row per leaf or pair of
    leaves, never one per vector or block.
    """
    spark = vectors.sparkSession
    ship_code_of(spark, nearest_vectors)
    vectors = write_table(vectors.where("vec_id is not null and vector is not null").distinct(), "vectors")
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    sample = [x[0] for x in vectors.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], _RESULT)
    tree = CoverTree(_matrix(pa.array(sample, pa.list_(pa.float64())), width))
    placed = write_table(vectors.mapInArrow(partial(_place, tree=tree, width=width),
                                            "vec_id long, vector array<double>, leaf int, reach double"), "placed")
    asked = F.coalesce(F.expr(is_query), F.lit(False))
    leaves = placed.groupBy("leaf").agg(F.count("*").alias("rows"), F.max("reach").alias("radius"), F.count_if(asked).alias("asked"),
                                        F.max(F.when(asked, F.col("reach"))).alias("asked_radius")).collect()  # a row per leaf
    asking = [x for x in leaves if x.asked]
    if not asking:
        return spark.createDataFrame([], _RESULT)
    d_dealt = _deal(spark, {x.leaf: x.rows for x in leaves}, DATA_ROWS)
    q_dealt = _deal(spark, {x.leaf: x.asked for x in asking}, QUERY_ROWS)
    data = write_table(_blocks(placed, d_dealt, width), "blocks")
    queries = (write_table(_blocks(placed.where(is_query), q_dealt, width), "blocks")
               .select(F.col("block").alias("q_block"), F.col("node").alias("q_node"),
                       F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))

    def search(pairs: DataFrame, worst: dict[int, float]) -> DataFrame:
        # Small keys are paired first, then the blocks are fetched by them.
        return (pairs.repartition("q_block", "block").join(data, "block").join(queries, "q_block")
                .mapInArrow(partial(_search, count=count, worst=worst), "query_id long, vec_id long, score long, leaf int"))

    own = np.array([x.leaf for x in leaves])
    promising = [(x.leaf, int(own[(tree.centres[own] @ tree.centres[x.leaf]).argmax()])) for x in asking]
    first_pairs = (spark.createDataFrame(promising, "q_leaf int, leaf int").join(d_dealt, "leaf")
                   .join(_numbers(q_dealt, "q_leaf", "q_block"), "q_leaf").groupBy("q_block").agg(F.min("first").alias("block")))
    first = write_table(search(first_pairs, {}), "first")
    kth = first.groupBy("leaf", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= count)
    known = {x.leaf: x for x in kth.groupBy("leaf").agg(F.count("*").alias("full"), F.min("score").alias("score")).collect()}
    worst = {x.leaf: float(known[x.leaf].score) for x in asking if x.leaf in known and known[x.leaf].full == x.asked}
    left = surviving_pairs(tree, {x.leaf: x.asked_radius for x in asking}, {x.leaf: x.radius for x in leaves}, worst)
    pairs = (spark.createDataFrame(left, "q_leaf int, leaf int").join(_numbers(q_dealt, "q_leaf", "q_block"), "q_leaf")
             .join(_numbers(d_dealt, "leaf", "block"), "leaf").select("q_block", "block").distinct()
             .join(first_pairs, ["q_block", "block"], "left_anti"))
    best = first.union(search(pairs, worst))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all, on components scaled to whole numbers."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    return nearest_vectors(vectors, "vec_id % 20 = 0")
