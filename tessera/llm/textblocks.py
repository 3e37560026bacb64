"""Whole texts as flat byte arrays, so that numpy works on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.session import new_work_folder

# Text handled at once by one task; a longer document is a block of its own.
BLOCK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# All of ASCII but letters and digits.
MARKS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def plain_names(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs`` with numbers for names, but for the columns ``kept``; ``toDF(*docs.columns)`` names them back.

    Between the two, columns of any name, also with dots, clash with nothing.
    """
    return docs.toDF(*[c if c in kept else f"_{i}" for i, c in enumerate(docs.columns)])


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (null reads as empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Slices of the batches with about ``block_bytes`` of text: (slice, bytes, offsets)."""
    for batch in batches:
        _, offsets = flat_text(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            part = batch.slice(start, end - start)
            yield part, *flat_text(part.column(column))
            start = end


def _powers(base: int, count: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(known.get(base, ())) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known[base] = np.multiply.accumulate(factors)
    return known[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """Start and end byte of every word, and the number of words before each text.

    Words are runs of anything but the bytes ``between`` them, ASCII white
    space by default.
    """
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A-Z in lower case, and the words before each text."""
    starts, ends, bounds = word_spans(data, offsets, between)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]), bounds


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    out = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += words[i:i + len(out)]
    return mix(out)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of ``size`` words in a row, sorted.

    A shorter text is one shingle, an empty one has none.
    """
    rolled = _rolled(words, size)
    for a, b in zip(bounds, bounds[1:]):
        found = np.sort(rolled[a:b - size + 1] if b - a >= size else _rolled(words[a:b], b - a)[:b - a])
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
