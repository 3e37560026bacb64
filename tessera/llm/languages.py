"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality import held_out
from tessera.llm.textblocks import text_blocks, write_table
from tessera.session import ship_code_of

# A sequence of four bytes enters the model from this share of its language's
# text on, so there are at most 500,000 per language.
LEAST_SHARE = 2e-6
# Size of one table of code lengths.  Languages share a table while all their
# contexts fit; more languages get more tables, and texts are read once for each.
MODEL_BYTES = 96 << 20

# ASCII letters are coded in lower case and all digits alike.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[48:58] = 48


def _with_contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each folded byte and the one, two and three bytes before it; a text starts after blanks."""
    symbols = _FOLDED[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = [symbols]
    for back in (1, 2, 3):
        before = np.full(len(data), 32, np.uint8)
        before[back:] = symbols[:-back] if len(data) > back else 32
        before[place < back] = 32
        out.append(before)
    return out


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-byte sequences per language in one partition."""
    names: dict[str, int] = {}
    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part, data, offsets in text_blocks(batches):
        codes = [names.setdefault(x, len(names)) for x in part.column("lang").to_pylist()]
        key = np.repeat(np.array(codes, np.uint64), np.diff(offsets))
        for symbols in reversed(_with_contexts(data, offsets)):
            key = key << np.uint64(8) | symbols
        key.sort()
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        held.append((key[first], np.diff(np.append(first, len(key)))))
        if len(held) > 16:
            held = [_merged(*map(np.concatenate, zip(*held)))]
    keys, counts = _merged(*map(np.concatenate, zip(*held)))
    for i in range(0, len(keys), 100_000):
        own = keys[i:i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array([*names, ""], object)[(own >> np.uint64(32)).astype(int)], pa.string()),
             pa.array((own & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts[i:i + 100_000])],
            names=["lang", "sequence", "n"])


def _code_lengths(counts: np.ndarray, lower: np.ndarray, unseen: int) -> np.ndarray:
    """Probabilities after each context (a row), given those of the context one byte shorter.

    The chance of an escape is distinct / (count + distinct); after it the
    shorter context decides among the symbols not seen here.  The last
    symbol stands for each of the ``unseen`` byte values.
    """
    total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    size = np.append(np.ones(counts.shape[1] - 1), unseen)
    left = ((counts == 0) * lower * size).sum(axis=1, keepdims=True)
    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
    return np.where(counts > 0, counts / np.maximum(total + distinct, 1), escape * lower / np.maximum(left, 1e-12))


class LanguageModel:
    """Code lengths of every byte after its longest known context, for each language."""

    def __init__(self, rows: list[tuple[str, int, int]]) -> None:
        self.names = sorted({x[0] for x in rows})
        if not rows:
            return
        lang = np.searchsorted(self.names, [x[0] for x in rows])
        sequence = np.array([x[1] for x in rows], np.int64)
        n = np.array([x[2] for x in rows], np.float64)
        parts = np.stack([sequence >> 24, sequence >> 16 & 255, sequence >> 8 & 255, sequence & 255])
        known = np.unique(parts)
        self.symbols = np.full(256, len(known), np.int64)
        self.symbols[known] = np.arange(len(known))
        width = self.width = len(known) + 1
        third, second, first, last = self.symbols[parts]
        unseen = max(256 - len(known), 1)

        # Rows of the table: no context, every single byte, then the longer contexts.
        double, triple = second * width + first, (third * width + second) * width + first
        doubles, triples = np.unique(double), np.unique(triple)
        self.row_of = np.tile(1 + np.arange(width, dtype=np.int32), width * width)
        row_of = self.row_of.reshape(width, -1)
        row_of[:, doubles] = 1 + width + np.arange(len(doubles), dtype=np.int32)
        shorter = self.row_of[triples].copy()
        self.row_of[triples] = 1 + width + len(doubles) + np.arange(len(triples), dtype=np.int32)

        levels = [(np.zeros(len(n), np.int64), 1, None), (first, width, np.zeros(width, np.int64))]
        for contexts, chosen, above in ((double, doubles, 1 + doubles % width), (triple, triples, shorter)):
            levels.append((np.searchsorted(chosen, contexts), len(chosen), above))
        self.table = np.zeros((1 + width + len(doubles) + len(triples), width, len(self.names)), np.float32)
        for k in range(len(self.names)):
            done = np.zeros((len(self.table), width))
            start = 0
            for place, count, above in levels:
                own = lang == k
                counts = np.bincount(place[own] * width + last[own], n[own], count * width).reshape(count, width)
                lower = np.full((1, width), 1 / 256) if above is None else done[above]
                done[start:start + count] = _code_lengths(counts, lower, unseen)
                start += count
            self.table[:, :, k] = -np.log2(np.maximum(done, 1e-12))
        self.table = self.table.reshape(-1, len(self.names))

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each whole text in each language."""
        last, first, second, third = (self.symbols[x] for x in _with_contexts(data, offsets))
        rows = self.row_of[(third * self.width + second) * self.width + first].astype(np.int64)
        lengths = self.table[rows * self.width + last]
        out = np.zeros((len(offsets) - 1, len(self.names)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            out[filled] = np.add.reduceat(lengths, offsets[filled], axis=0, dtype=np.float64)
        return out


@dataclass(frozen=True)
class Languages:
    """Names of all languages, and their models as broadcast tables."""

    names: list[str]
    parts: list[Broadcast]


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """The best language of one table for each text, its code length, and how likely all are against it."""
    names = np.array(model.value.names, object)
    for part, data, offsets in text_blocks(batches):
        bits = model.value.bits(data, offsets)
        shortest = bits.min(axis=1, keepdims=True)
        weight = np.exp2(np.maximum(shortest - bits, -1000)).sum(axis=1)
        found = [pa.array(names[bits.argmin(axis=1)], pa.string()), pa.array(shortest[:, 0]), pa.array(weight)]
        kept = [name for name in part.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *found], names=[*kept, "lang", "bits", "weight"])


def _shared_tables(counts: DataFrame) -> list[list[str]]:
    """Languages that share a table, by the number of their contexts."""
    sizes = (counts.groupBy("lang").agg(F.count_distinct(F.shiftright("sequence", 8)).alias("contexts"),
                                        F.count_distinct(F.col("sequence") % 256).alias("width")).orderBy("contexts", "lang"))
    tables: list[list[str]] = []
    contexts, width = 0, 0
    for lang, more, wide in sizes.collect():  # one row a language
        contexts, width = contexts + 2 * more, max(width, wide)
        if not tables or 4 * contexts * width * (len(tables[-1]) + 1) > MODEL_BYTES:
            tables.append([])
            contexts, width = 2 * more, wide
        tables[-1].append(lang)
    return tables


def fit_languages(docs: DataFrame) -> Languages:
    """Learn byte contexts of every language in ``docs`` (text, lang) from all of its texts.

    A sequence counts by its share of its own language, so small languages
    keep their contexts beside large ones.
    """
    spark = docs.sparkSession
    ship_code_of(spark, fit_languages)
    counts = write_table(
        docs.where("lang is not null and text is not null").select("text", "lang")
        .mapInArrow(_sequence_counts, "lang string, sequence long, n long")
        .groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "sequences")
    totals = counts.groupBy("lang").agg((F.sum("n") * LEAST_SHARE).alias("least"))
    frequent = write_table(counts.join(totals, "lang").where("n >= least").select("lang", "sequence", "n"), "frequent")
    tables = _shared_tables(frequent)
    parts = [spark.sparkContext.broadcast(LanguageModel(frequent.where(F.col("lang").isin(langs)).collect())) for langs in tables]
    return Languages(sorted(sum(tables, [])), parts)


def identify_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text).

    The language with the shortest code for the whole text wins, ties go to
    the first name; the score is its probability when all languages are
    equally likely beforehand.  A null text, one without a letter, and any
    text if nothing was learnt are ``und`` with a score of 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    known = F.col("has_letter")
    if not model.parts:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if len(model.parts) > 1:
        rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), "texts")
    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    found = [rows.mapInArrow(partial(_score, model=part), f"{kept}, lang string, bits double, weight double") for part in model.parts]
    best = reduce(DataFrame.union, found)
    if len(found) > 1:
        # Each table's weight is relative to its own best language; they are added relative to the best of all.
        best = best.groupBy("row", "doc_id", "has_letter").agg(
            F.min(F.struct("bits", "lang")).alias("first"), F.collect_list(F.struct("bits", "weight")).alias("all"))
        weights = F.transform("all", lambda x: x["weight"] * F.pow(F.lit(2.0), F.greatest(F.col("first.bits") - x["bits"], F.lit(-1000.0))))
        best = best.select("doc_id", "has_letter", "first.lang",
                           F.aggregate(weights, F.lit(0.0), lambda total, x: total + x).alias("weight"))
    return best.select("doc_id", F.when(known, F.col("lang")).otherwise("und").alias("lang_pred"),
                       F.when(known, 1 / F.col("weight")).otherwise(0.0).alias("score"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(~held_out(5, 0)))
    return (identify_languages(docs, model)
            .select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score"))
