"""Declared schemas of every table the jobs read or write.

Inputs are read with these schemas instead of inferring them, so a file with
an unexpected layout fails at the scan and column pruning reaches Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
FLOATS = T.ArrayType(T.FloatType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INTERACTION_LOG = _struct(("created_at", TS), ("user_id", S), ("item_id", S), ("point_id", S))

ITEM_METADATA = _struct(
    ("id", S), ("category_type", S), ("title", S), ("description", S), ("brand", S),
    ("price", T.DoubleType()), ("currency", S), ("size_label", S), ("condition", S),
    ("image_url", S), ("created_at", TS), ("updated_at", TS))

ITEM_VECTOR_METADATA = _struct(
    ("listing_id", S), ("created_at", TS), ("updated_at", TS), ("title", S), ("brand", S),
    ("price", T.DoubleType()))

ITEM_VECTORS = _struct(("namespace", S), ("id", S), ("values", FLOATS),
                       ("metadata", ITEM_VECTOR_METADATA))

SEARCH_QUERIES = _struct(("id", S), ("user_id", S), ("image_url", S), ("text", S),
                         ("created_at", TS), ("device", S))

PIN_QUERIES = _struct(("id", S), ("user_id", S), ("pin_id", S), ("text", S),
                      ("created_at", TS), ("locale", S))

LEDGER = _struct(("id", S), ("created_at", S), ("user_id", S), ("item_id", S), ("query_id", S))

SERVING = _struct(("user_id", S), ("item_id", S), ("point_id", S))

IMAGE_ROWS = _struct(("user_id", S), ("item_id", S), ("image_location", S), ("title", S),
                     ("category_type", S))

# Item-vector records fill the first eight fields.  Text and image records
# leave the listing fields null and fill the source-row fields after them, so
# one table holds every kind of user vector.
USER_VECTOR_METADATA = _struct(
    ("listing_id", S), ("created_at", S), ("updated_at", S), ("title", S), ("brand", S),
    ("price", T.DoubleType()), ("user_id", S), ("item_id", S),
    ("query_id", S), ("text", S), ("image_url", S), ("pin_id", S),
    ("image_location", S), ("category_type", S))

USER_VECTORS = _struct(("namespace", S), ("id", S), ("values", FLOATS),
                       ("metadata", USER_VECTOR_METADATA))

TABLES: dict[str, T.StructType] = {
    "click_out": INTERACTION_LOG,
    "saved": INTERACTION_LOG,
    "item_metadata": ITEM_METADATA,
    "item_vectors": ITEM_VECTORS,
    "search_queries": SEARCH_QUERIES,
    "pin_queries": PIN_QUERIES,
    "ledger": LEDGER,
    "serving": SERVING,
    "image_rows": IMAGE_ROWS,
    "user_vectors": USER_VECTORS,
}

# Tables that earlier runs wrote: a missing one means "no state yet".
STATE_TABLES = frozenset({"ledger", "serving", "user_vectors"})
