"""Personal data in texts: fixed patterns, then contexts learnt from what they found."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import text_blocks, write_table
from tessera.session import ship_code_of

KINDS = ("email", "ip", "card", "phone", "other")
ROUNDS = 3
# A context counts when it held this many different known values, and this
# share of all its values is known.
LEAST_KNOWN, LEAST_CONFIDENCE = 3, 0.7

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s\"'()\[\]{}<>,;:!?]+")
_DIGIT = re.compile("[0-9]")

_FOUND = "array<struct<start: int, rank: int, end: int, context: string, value: string>>"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every email, IP, card and phone number.

    Matches of one kind are the leftmost ones and do not overlap; one that
    fails its check is dropped.  Each search takes time in proportion to the
    text.
    """
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        # A part can have more zeros than a number may have digits.
        if all(len(x) < 4 and int(x or "0") < 256 for x in (part.lstrip("0") for part in match[0].split("."))):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _context(text: str, start: int) -> str:
    return " ".join(text[max(0, start - 60):start].lower().split()[-2:])


def _mentions(text: str) -> list[tuple]:
    """Known spans, and other tokens with four digits or an @, each with the words before it."""
    known = known_spans(text)
    covered = iter(sorted((a, b) for a, _, b in known))
    others, (low, high) = [], next(covered, (len(text), len(text)))
    for match in _TOKEN.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip("."))
        while high <= start < len(text) and low < len(text):
            low, high = next(covered, (len(text), len(text)))
        if end <= low and end - start >= 5 and ("@" in match[0] or len(_DIGIT.findall(match[0])) >= 4):
            others.append((start, 4, end))
    return [(a, kind, b, _context(text, a), text[a:b].lower()) for a, kind, b in sorted(known + others)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ("start", "rank", "end", "context", "value")
    for part, _, _ in text_blocks(batches):
        found = [[dict(zip(fields, x)) for x in _mentions(text)] if text and ("@" in text or _DIGIT.search(text)) else []
                 for text in part.column("text").to_pylist()]
        kind = pa.list_(pa.struct([(x, pa.int32() if x in ("start", "rank", "end") else pa.string()) for x in fields]))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "found"])


def confident_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts (``context``) that nearly always precede personal data.

    ``mentions``: context, value, known (1 if a fixed pattern found it).
    Contexts are scored by their values and values by their best context, in
    turns, over the distinct pairs of both.  The values in contexts found so
    are known from then on, and the search repeats until they are no more.
    """
    pairs = write_table(mentions.where("context != ''").groupBy("context", "value")
                        .agg(F.max("known").cast("double").alias("known")), "pairs")
    while True:
        scored = pairs.withColumn("score", F.col("known"))
        for _ in range(ROUNDS - 1):
            scores = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("context_score"))
            values = scored.join(scores, "context").groupBy("value").agg(F.max("context_score").alias("value_score"))
            scored = write_table(scored.join(values, "value")
                                 .select("context", "value", "known", F.greatest("known", "value_score").alias("score")), "pairs")
        contexts = write_table(
            scored.groupBy("context").agg(F.sum("known").alias("n_known"), (F.sum("score") / F.count("*")).alias("confidence"))
            .where((F.col("n_known") >= LEAST_KNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE)).select("context"), "contexts")
        learnt = write_table(pairs.where("known = 0").join(contexts, "context")
                             .select("value", F.lit(1.0).alias("learnt")).distinct(), "learnt")
        if learnt.isEmpty():
            return contexts
        pairs = write_table(pairs.join(learnt, "value", "left")
                            .select("context", "value", F.greatest("known", "learnt").alias("known")), "pairs")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end, kind) of every row of ``docs`` (doc_id, text).

    Positions count code points, ``end`` is exclusive.  Emails, IP
    addresses, card and phone numbers come from fixed patterns.  The words
    before them are then scored as contexts, and tokens with digits or an @
    in confident contexts are added with the kind ``other``.  Null and empty
    texts have no spans.
    """
    ship_code_of(docs.sparkSession, personal_data)
    texts = write_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_search, f"doc_id long, found {_FOUND}")
        .withColumn("row", F.monotonically_increasing_id()), "mentions")
    mentions = texts.select("row", F.explode("found").alias("m")).select("row", "m.*")
    contexts = confident_contexts(mentions.select("context", "value", (F.col("rank") < 4).cast("int").alias("known")))
    added = (mentions.where("rank = 4").join(contexts, "context")
             .groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("added")))
    base = F.transform(F.filter("found", lambda x: x["rank"] < 4), lambda x: F.struct(x["start"], x["rank"], x["end"]))
    spans = F.array_sort(F.concat(base, F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    names = F.array(*map(F.lit, KINDS))
    return texts.join(added, "row", "left").select("doc_id", F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"),
                                  names[x["rank"]].alias("kind"))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda rank: F.size(F.filter("spans", lambda x: x["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", *map(count, range(4)),
                        F.sha2(_listed(F.filter("spans", lambda x: x["rank"] < 4)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
