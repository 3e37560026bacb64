"""Write rows to a store outside Spark: in bulk first, row by row where that fails.

The store is reached through a writer that the caller supplies.  Its calls
must be upserts, because Spark may run a task again: a row that was written
before is then written over, not added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_code_of

WRITTEN, REJECTED = "written", "rejected"
BULK_SIZE = 500


class RowWriter(Protocol):
    """A connection to a keyed store; rows are dictionaries by column name."""

    def upsert_all(self, rows: list[dict]) -> None:
        """Upsert all rows, or raise and write none."""

    def upsert_one(self, row: dict) -> None:
        """Upsert one row, or raise."""


def _statuses(writer: RowWriter, rows: tuple[dict, ...]) -> list[str | None]:
    """Why each row was refused; None for written ones."""
    try:
        writer.upsert_all(list(rows))
        return [None] * len(rows)
    except Exception:
        reasons = []
        for row in rows:
            try:
                writer.upsert_one(row)
                reasons.append(None)
            except Exception as error:
                reasons.append(f"{type(error).__name__}: {error}")
        return reasons


def write_rows(rows: DataFrame, open_writer: Callable[[], RowWriter], bulk_size: int = BULK_SIZE,
               writers: int | None = None) -> DataFrame:
    """Write ``rows`` (text columns) and return them with ``status`` and ``reason``.

    ``open_writer`` is called once per task.  A row's status depends on the
    store's answer to that row alone, whatever shared its bulk call.
    ``writers`` sets the number of partitions, and with it how many
    connections are open at most.  Reading the result writes again, so keep
    it as a table; ``SyncRun`` does.
    """
    ship_code_of(rows.sparkSession, write_rows)
    ship_code_of(rows.sparkSession, open_writer)
    names = rows.columns

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            writer = writer or open_writer()
            records = batch.astype(object).where(batch.notna(), None).to_dict("records")
            reasons = [reason for part in batched(records, bulk_size) for reason in _statuses(writer, part)]
            yield batch.assign(status=[REJECTED if x else WRITTEN for x in reasons], reason=reasons)

    dealt = rows.repartition(writers) if writers else rows
    schema = ", ".join([f"`{name}` string" for name in names] + ["status string", "reason string"])
    return dealt.mapInPandas(write, schema)


def rows_written(statuses: DataFrame, user_column: str = "user_id") -> DataFrame:
    """How many rows the store took of each user, 0 for users with rejected rows only."""
    return statuses.groupBy(user_column).agg(
        F.count_if(F.col("status") == WRITTEN).cast("bigint").alias("rows_written"))
