"""Point ids derived from row keys, so reruns and task retries agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"
NULL_PART = "\u0000"


def row_key(*parts: Column | str) -> Column:
    """Join key parts with U+001F; a null part is written as U+0000.

    An empty string and a null therefore give different keys.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(UNIT_SEPARATOR, *[F.coalesce(c, F.lit(NULL_PART)) for c in cols])


def point_id(source: Column | str, key: Column | str) -> Column:
    """A UUID-shaped id from the SHA-256 of ``source`` U+001F ``key``.

    The same (source, key) always gives the same id; distinct pairs give
    distinct ids up to a 128-bit hash collision.
    """
    source = F.lit(source) if isinstance(source, str) else source
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(source, F.lit(UNIT_SEPARATOR), key), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))
