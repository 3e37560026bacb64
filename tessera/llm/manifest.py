"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of a group (say, a language) are leaves in key order.  Every eight
neighbours are digested together until one node is left, and the groups' last
nodes are digested in the same way into the root.  A row's proof holds what
stood left and right of its digest on each level, so whoever has a row and its
proof can recompute the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textblocks import write_table
from tessera.operators.paging import number_rows

RUN = 8
_TOP = -1  # the tree over the groups' last nodes


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*columns: str) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, null as ``-``."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in values]))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf has according to its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def _sides(run: str, place: str) -> Column:
    """What stands left and right of a node in its run."""
    digests = F.col(f"{run}.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), F.col(place)), "").alias("left"),
                    F.array_join(F.slice(digests, F.col(place) + 2, F.lit(RUN)), "").alias("right"))


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """Digest every run of nodes (tree, size, place, id, digest) into the node above it."""
    runs = (nodes.groupBy("tree", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("place") / RUN).alias("place"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "id"))).alias("run")))
    return runs.select("tree", "size", "place", F.struct("tree", F.lit(level).alias("level"), "place").alias("id"),
                       digest(F.array_join("run.digest", "")).alias("digest"), "run")


def _levels(nodes: DataFrame, level: int) -> list[DataFrame]:
    """All levels above ``nodes``, until one node is left of every tree; each is written."""
    found = []
    while not (nodes := nodes.where("size > 1")).isEmpty():
        nodes = write_table(_parents(nodes, level), "manifest-level")
        found.append(nodes)
        level += 1
    return found


def _steps(levels: list[DataFrame]) -> DataFrame:
    """The way from every node to the one above it: id, above, proof (of one step)."""
    found = None
    for level in levels:
        one = (level.select(F.col("id").alias("above"), "run", F.posexplode("run").alias("at", "node"))
               .select("node.id", "above", F.array(_sides("run", "at")).alias("proof")))
        found = one if found is None else found.union(one)
    return found


def _reach_root(nodes: DataFrame, depth: int) -> DataFrame:
    """Give every node its whole way up by pointer jumping.

    Each node knows a node ``above`` it and the ``proof`` up to there.  It
    takes over what that node knows, so the distance doubles with each
    round.  While a node above stands for many, there are few such nodes.
    """
    for _ in range(depth.bit_length()):
        upper = nodes.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("proof").alias("rest"),
                             F.col("subroot").alias("upper_subroot"), F.col("root").alias("upper_root"))
        jumped = nodes.where("above is not null").join(upper, "above").select(
            "id", F.col("next").alias("above"), F.concat("proof", "rest").alias("proof"),
            F.coalesce("subroot", "upper_subroot").alias("subroot"), F.coalesce("root", "upper_root").alias("root"))
        nodes = write_table(jumped.union(nodes.where("above is null")), "manifest-jump")
    return nodes


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    ``leaves``: ``group`` and ``key`` (any types that can be ordered), ``leaf``
    (see ``leaf_digest``) and other columns, which are kept.  Rows ascend by
    key within their group, equal keys by leaf; groups ascend with null
    first, texts by their bytes.  Null keys come last.  Repeated rows are
    leaves of their own.  A lone leaf is the subroot of its group, and a lone
    subroot the root.  ``proof`` is an array of (left, right), from the leaf
    up; see ``folded_root``.  No rows give none.
    """
    rows = leaves.select("group", "key", "leaf", F.struct("*").alias("row")).withColumn("known", F.col("group").isNotNull())
    rows = write_table(number_rows(write_table(rows, "manifest-leaves"), ["known", "group", "key", "leaf"], "seq"),
                       "manifest-numbered")
    groups = rows.groupBy("group").agg(F.min("seq").alias("tree"), F.count("*").alias("size"))
    # Groups are few, and a group with most rows is split by adaptive execution where it doesn't broadcast them.
    placed = rows.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    runs = (placed.withColumn("at", F.col("seq") - F.col("tree"))
            .groupBy("tree", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("at") / RUN).alias("place"),
                     (F.col("size") == 1).alias("alone"))
            .agg(F.array_sort(F.collect_list(F.struct("at", F.col("leaf").alias("digest"), "row"))).alias("run")))
    joined = F.array_join("run.digest", "")
    runs = write_table(runs.select("tree", "size", "place", "alone", F.struct("tree", F.lit(1).alias("level"), "place").alias("id"),
                                   F.when(F.col("alone"), joined).otherwise(digest(joined)).alias("digest"), "run"), "manifest-runs")
    nodes = runs.drop("run", "alone")
    levels = _levels(nodes, 2)

    tops = nodes.where("size = 1")
    for level in levels:
        tops = tops.union(level.drop("run").where("size = 1"))
    tops = write_table(number_rows(tops, ["tree"], "at"), "manifest-subroots")
    n_groups = tops.count()
    upper = _levels(tops.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"),
                                (F.col("at") - 1).alias("place"), "id", "digest"), 1)
    root = (upper[-1] if upper else tops).select("id", F.col("digest").alias("root"))
    subroots = tops.select("id", F.col("digest").alias("subroot"))

    no_proof = F.array().cast("array<struct<left:string,right:string>>")
    ends = root.select("id", F.lit(None).cast(root.schema["id"].dataType).alias("above"), no_proof.alias("proof"))
    ways = _steps([*levels, *upper]).union(ends) if levels or upper else ends
    ways = write_table(ways.join(subroots, "id", "left").join(root, "id", "left"), "manifest-steps")
    ways = _reach_root(ways, len(levels) + len(upper))
    return (runs.join(ways.select("id", "proof", "subroot", "root"), "id")
            .select("alone", "run", "proof", "subroot", "root", F.posexplode("run").alias("at", "node"))
            .select("node.row.*", "subroot", "root",
                    F.when(F.col("alone"), F.col("proof")).otherwise(F.concat(F.array(_sides("run", "at")), "proof")).alias("proof")))
