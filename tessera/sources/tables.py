"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_missing_path_error(error: AnalysisException) -> bool:
    """True when Spark failed because the location does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, location: str, schema: T.StructType, *,
               missing_ok: bool = False) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``missing_ok`` a location that does not exist yet reads as an empty
    table; every other failure (permissions, corrupt footers, wrong types)
    still raises.
    """
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if missing_ok and is_missing_path_error(error):
            return empty_frame(spark, schema)
        raise


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables with its declared schema.

    State tables (ledger, serving, user_vectors) that do not exist yet are
    empty; input logs and the catalog must exist.
    """
    return read_table(spark, table_path(folder, name), schemas.TABLES[name],
                      missing_ok=name in schemas.STATE_TABLES)
