"""Global order without a single-task bottleneck: pages, row numbers, running totals.

A global ``row_number()`` or running ``sum`` over an unpartitioned window
moves every row into one task.  Here rows are range-partitioned on the order
keys instead; each partition numbers (or sums) its own rows, and the small
table of per-partition totals - one row per range partition, so its size is
bounded by the partition count - supplies each partition's offset.  Pages are
read from ranges that are stored once with their sizes, so a page reads only
the ranges it lies in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_work_folder


def ascending(keys: Sequence[str]) -> list[Column]:
    """Ascending order on ``keys`` with nulls last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = SparkSession.getActiveSession() or df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    # An explicit partition count keeps adaptive execution from merging
    # ranges, so the partition id is a stable rank of the range.  Every
    # evaluation would sample its own ranges, so the rows are written once
    # and both the numbering and the offsets read that copy.
    count = _range_partitions(df, partitions)
    path = new_work_folder(df.sparkSession, "ranges")
    ranged = (df.repartitionByRange(count, *ascending(keys))
              .withColumn("_range", F.spark_partition_id()))
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def running_totals(df: DataFrame, keys: Sequence[str], sums: dict[str, Column],
                   position: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add running sums of ``sums`` (and a 1-based ``position``) in key order.

    ``keys`` must order the rows totally; ties would be summed in an
    arbitrary order.
    """
    ranged = _ranged(df, keys, partitions)
    values = dict(sums)
    if position:
        values[position] = F.lit(1).cast("bigint")
    staged = ranged.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    within = (Window.partitionBy("_range").orderBy(*ascending(keys))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.select(*df.columns, "_range",
                          *[F.sum(f"_v_{name}").over(within).alias(f"_l_{name}")
                            for name in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = staged.groupBy("_range").agg(
        *[F.coalesce(F.sum(f"_v_{name}"), F.lit(0)).alias(f"_t_{name}") for name in values])
    offsets = per_range.select(
        "_range", *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
                    for name in values])
    joined = local.join(F.broadcast(offsets), "_range", "inner")
    return joined.select(*df.columns,
                         *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name)
                           for name in values])


def number_rows(df: DataFrame, keys: Sequence[str], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``keys`` order (nulls last)."""
    return running_totals(df, keys, {}, position=name, partitions=partitions)


@dataclass(frozen=True)
class StoredRanges:
    """Rows stored in folders by their range of ``keys``, and how many rows precede each range."""

    rows: DataFrame
    keys: Sequence[str]
    sizes: list[tuple[int, int]]

    @property
    def total(self) -> int:
        return sum(size for _, size in self.sizes)

    def in_pages(self, n: int) -> DataFrame:
        """All rows with their ``page`` of ``n`` rows in key order, from 0 on."""
        before = dict(zip((r for r, _ in self.sizes), accumulate((size for _, size in self.sizes), initial=0)))
        starts = F.lit([before.get(r, 0) for r in range(max(before, default=0) + 1)])
        place = F.row_number().over(Window.partitionBy("_range").orderBy(*ascending(self.keys))) - 1
        return self.rows.withColumn("page", F.floor((place + starts[F.col("_range")]) / n).cast("long")).drop("_range")

    def page(self, n: int, index: int = 0) -> DataFrame:
        """Rows ``index*n + 1`` to ``index*n + n`` in key order.

        Ranges inside the page are taken as they are; only the two at its
        ends are numbered.
        """
        first, last = index * n, index * n + n
        starts = [0, *accumulate(size for _, size in self.sizes)]
        within = [r for (r, size), start in zip(self.sizes, starts) if first <= start and start + size <= last]
        ends = [(r, start) for (r, size), start in zip(self.sizes, starts)
                if r not in within and start < last and start + size > first]
        found = self.rows.where(F.col("_range").isin(within))
        for number, start in ends:
            place = F.row_number().over(Window.partitionBy("_range").orderBy(*ascending(self.keys)))
            numbered = self.rows.where(F.col("_range") == number).withColumn("_place", place + F.lit(start))
            found = found.unionByName(numbered.where(f"_place > {first} and _place <= {last}").drop("_place"))
        return found.drop("_range").orderBy(*ascending(self.keys))


def store_ranges(df: DataFrame, keys: Sequence[str], path: str, partitions: int | None = None) -> StoredRanges:
    """Write ``df`` to ``path`` in ranges of ``keys`` (ascending, nulls last)."""
    ranged = (df.repartitionByRange(_range_partitions(df, partitions), *ascending(keys))
              .withColumn("_range", F.spark_partition_id()))
    ranged.write.mode("overwrite").partitionBy("_range").parquet(path)
    return open_ranges(df.sparkSession, path, df.schema, keys)


def open_ranges(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> StoredRanges:
    """Ranges that ``store_ranges`` wrote."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("_range", T.IntegerType())])).parquet(path)
    # One number for each range; Parquet footers hold them.
    sizes = sorted(tuple(r) for r in rows.groupBy("_range").count().collect())
    return StoredRanges(rows, keys, sizes)


def page(df: DataFrame, keys: Sequence[str], n: int | None, index: int = 0) -> DataFrame:
    """Rows ``index*n + 1`` to ``index*n + n`` in ``keys`` order (nulls last).

    ``n`` null or 0 returns every row.  ``keys`` must order the rows totally
    so that pages are disjoint and cover the input.  To read several pages,
    call ``store_ranges`` once.
    """
    if not n:
        return df
    if n < 0 or index < 0:
        raise ValueError("page size and index must not be negative")
    return store_ranges(df, keys, new_work_folder(df.sparkSession, "pages")).page(n, index)
