"""ISO 8601 text for timestamps, the form the state tables store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _session_time_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def iso_text(ts: Column | str) -> Column:
    """Render a TIMESTAMP column as UTC text ``YYYY-MM-DDTHH:MM:SS[.ffffff]``.

    The six fraction digits appear only when the microseconds are nonzero and
    no offset is written, matching Python's ``datetime.isoformat`` of a naive
    UTC time.  Null stays null.  The result does not depend on the session
    time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = _session_time_zone()
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        wall = ts
    else:
        wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    seconds = F.date_format(wall, _SECONDS_FORMAT)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return (F.when(micros == 0, seconds)
            .otherwise(F.concat(seconds, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))


def iso_text_of(moment: dt.datetime) -> str:
    """The same rendering for one driver-side time, e.g. a run timestamp.

    A zone-aware time is converted to UTC; a naive one is taken as UTC.
    """
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment.isoformat()


def utc_now() -> dt.datetime:
    """One run timestamp, read once on the driver so task retries agree."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
