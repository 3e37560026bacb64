"""Listing photos: skip served pairs, fetch each link once, recognise image bytes.

Only the fetch itself runs in Python: ``mapInPandas`` calls the supplied
fetcher for the distinct links of each partition with a bounded thread pool,
so concurrency scales with the partition count, and hands results on in chunks
of bounded size.  Recognising the format from
the signature bytes and everything after it are Spark expressions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import point_id
from tessera.operators.queries import IMAGE_ROWS, image_row_key
from tessera.operators.vectors import drop_seen
from tessera.session import ship_code_of

# A fetcher maps a link to (HTTP status, body bytes) and raises on failure.
Fetcher = Callable[[str], tuple[int, bytes]]

FETCHED_SCHEMA = "image_location string, status int, body binary, raised boolean"

# Bodies that a task holds before it hands them on, besides those being fetched.
CHUNK_BYTES, CHUNK_ROWS = 32 << 20, 1000

# Leading bytes of each recognised image format, as hex: JPEG FF D8 FF,
# PNG 89 50 4E 47 0D 0A 1A 0A, GIF "GIF87a" / "GIF89a", WebP "RIFF" then
# "WEBP" at byte 8, BMP "BM", TIFF "II*\0" / "MM\0*".
JPEG = ("FFD8FF",)
PNG = ("89504E470D0A1A0A",)
GIF = ("474946383761", "474946383961")
WEBP_RIFF, WEBP_TAG = "52494646", "57454250"
BMP = ("424D",)
TIFF = ("49492A00", "4D4D002A")


def _starts(head: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | head.startswith(prefix)
    return cond


def image_format(body: Column | str) -> Column:
    """'jpeg', 'png', 'gif', 'webp', 'bmp' or 'tiff' from the leading bytes, else null."""
    body = F.col(body) if isinstance(body, str) else body
    head = F.hex(F.substring(body, 1, 12))
    return (F.when(_starts(head, JPEG), F.lit("jpeg"))
            .when(_starts(head, PNG), F.lit("png"))
            .when(_starts(head, GIF), F.lit("gif"))
            .when(head.startswith(WEBP_RIFF) & (F.substring(head, 17, 8) == WEBP_TAG),
                  F.lit("webp"))
            .when(_starts(head, BMP), F.lit("bmp"))
            .when(_starts(head, TIFF), F.lit("tiff")))


def _fetch_partition(fetcher: Fetcher, concurrency: int, chunk_bytes: int):
    def call(link: str) -> tuple[str, int | None, bytes | None, bool]:
        try:
            status, body = fetcher(link)
            return link, int(status), (bytes(body) if body is not None else None), False
        except Exception:
            return link, None, None, True

    def frame(rows: list[tuple]) -> pd.DataFrame:
        links, statuses, bodies, raised = zip(*rows)
        return pd.DataFrame({"image_location": links, "status": pd.array(statuses, dtype="Int32"),
                             "body": bodies, "raised": raised})

    def answers(links: Iterator[str]) -> Iterator[tuple]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            waiting = deque()
            for link in links:
                waiting.append(pool.submit(call, link))
                if len(waiting) >= concurrency:
                    yield waiting.popleft().result()
            while waiting:
                yield waiting.popleft().result()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, size = [], 0
        for answer in answers(link for batch in batches for link in batch["image_location"]):
            done.append(answer)
            size += len(answer[2] or b"")
            if size >= chunk_bytes or len(done) >= CHUNK_ROWS:
                yield frame(done)
                done, size = [], 0
        if done:
            yield frame(done)
    return run


def fetch_links(links: DataFrame, fetcher: Fetcher, concurrency: int = 8, partitions: int | None = None,
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Call ``fetcher`` once per different link of a one-column ``image_location`` frame.

    Links are short and their bodies long, so the number of tasks does not
    follow the size of the input: it is ``partitions``, by default the
    session's number of shuffle partitions.
    """
    spark = links.sparkSession
    ship_code_of(spark, fetch_links)
    ship_code_of(spark, fetcher)
    dealt = links.select("image_location").repartition(
        partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), "image_location")
    return dealt.distinct().mapInPandas(_fetch_partition(fetcher, concurrency, chunk_bytes), FETCHED_SCHEMA)


def fetch_images(image_rows: DataFrame, fetcher: Fetcher, concurrency: int = 8,
                 partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null link: status, format, content and error.

    The link is passed exactly as stored.  ``content`` is kept only for
    recognised images; ``error`` is 'http_<status>', 'fetch_error' when the
    fetcher raised, or 'not_an_image'.
    """
    fetched = fetch_links(image_rows.where(F.col("image_location").isNotNull()), fetcher, concurrency, partitions)
    fmt = F.when(F.col("status") == 200, image_format("body"))
    return fetched.select(
        "image_location", "status", fmt.alias("format"),
        F.when(fmt.isNotNull(), F.col("body")).alias("content"),
        F.when(fmt.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("raised"), F.lit("fetch_error"))
        .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .otherwise(F.lit("not_an_image")).alias("error"))


def unseen_image_rows(image_rows: DataFrame, serving: DataFrame) -> DataFrame:
    """Image rows whose (user, item) is not in serving, null equal to null."""
    return drop_seen(image_rows, serving)


def image_dataset(unseen: DataFrame, fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unseen rows whose image was fetched, one per (user, item, link), with point ids.

    Returns (rows, rejects).  Repeats of (user, item, link) keep the smallest
    title, then category (nulls last).  Rejects carry fetch_images' error, or
    'no_link' for a null link.
    """
    joined = unseen.join(fetched.select("image_location", "format", "error"),
                         "image_location", "left")
    order = F.struct(F.col("title").isNull().alias("_tn"), F.col("title").alias("_t"),
                     F.col("category_type").isNull().alias("_cn"),
                     F.col("category_type").alias("_c"))
    kept = (joined.where(F.col("format").isNotNull())
            .groupBy("user_id", "item_id", "image_location", "format")
            .agg(F.min(order).alias("_o"))
            .select("user_id", "item_id", "image_location",
                    F.col("_o._t").alias("title"), F.col("_o._c").alias("category_type"),
                    "format", point_id(F.lit(IMAGE_ROWS), image_row_key()).alias("point_id")))
    rejects = (joined.where(F.col("format").isNull())
               .select("user_id", "item_id", "image_location",
                       F.when(F.col("image_location").isNull(), F.lit("no_link"))
                       .otherwise(F.col("error")).alias("reason"))
               .distinct())
    return kept, rejects


# DuckDB statement for unseen_image_rows.
UNSEEN_IMAGE_ROWS_SQL = """
SELECT * FROM image_rows r
WHERE NOT EXISTS (SELECT 1 FROM serving s
                  WHERE s.user_id IS NOT DISTINCT FROM r.user_id
                    AND s.item_id IS NOT DISTINCT FROM r.item_id)
"""


class HttpFetcher:
    """Fetch a link over HTTP(S) with a timeout; picklable, for ``fetch_images``.

    Returns (status, body) for any HTTP answer, including error statuses,
    and raises for links it cannot reach or parse, for other schemes and for
    bodies of more than ``max_bytes``.
    """

    def __init__(self, timeout: float = 10.0, user_agent: str = "Mozilla/5.0", max_bytes: int = 32 << 20):
        self.timeout, self.max_bytes = timeout, max_bytes
        self.user_agent = user_agent

    def __call__(self, link: str) -> tuple[int, bytes]:
        import urllib.error
        import urllib.request

        if not link.lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP link: {link[:100]}")
        request = urllib.request.Request(link, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                body = response.read(self.max_bytes + 1)
                if len(body) > self.max_bytes:
                    raise ValueError(f"more than {self.max_bytes} bytes: {link[:100]}")
                return response.status, body
        except urllib.error.HTTPError as error:
            return error.code, error.read(self.max_bytes) or b""
