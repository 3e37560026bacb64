"""Token sequences of neighbouring documents along a space-filling curve."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import mix, text_blocks, write_table
from tessera.llm.tokens import WordTokenizer, tokenizer_definition
from tessera.session import ship_code_of

SEQUENCE_TOKENS = 2048
END_ID = 1  # follows every document
BUCKETS, DIMENSIONS, BITS = 4096, 4, 12

# Where each bucket of hashed token ids lies among the few dimensions.
_PROJECTION = np.random.default_rng(3).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)
# Longer documents are dealt out in parts of so many tokens, so that equal
# numbers of rows are about equal numbers of tokens.
PART_TOKENS = 512
_TOKENS = "doc_id long, start long, doc_tokens long, ids binary, " + ", ".join(f"x{i} float" for i in range(DIMENSIONS))
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, np.uint32).tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition, _packed_ids, {})


def _token_ids(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Ids of each document with the end id in parts, and the direction of its hashed vector's projection."""
    encoder, end = _encoder(definition), _packed_ids([END_ID])
    place = _PROJECTION[(mix(np.arange(1 << 18, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)]
    for part, _, _ in text_blocks(batches):
        ids = [b"".join([*found, end]) for found in encoder([x or "" for x in part.column("text").to_pylist()])]
        flat = np.frombuffer(b"".join(ids), np.uint32)
        sizes = np.array([len(x) // 4 for x in ids])
        starts = np.cumsum(sizes) - sizes
        points = np.add.reduceat(place[flat & 0x3FFFF], starts, axis=0)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        parts = -(-sizes // PART_TOKENS)
        doc = np.repeat(np.arange(len(ids)), parts)
        first = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_TOKENS
        cut = [ids[i][4 * a:4 * (a + PART_TOKENS)] for i, a in zip(doc, first)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(doc)), pa.array(first), pa.array(sizes[doc]), pa.array(cut, pa.binary()),
             *map(pa.array, points[doc].astype(np.float32).T)],
            names=["doc_id", "start", "doc_tokens", "ids", *[f"x{i}" for i in range(DIMENSIONS)]])


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of whole-number points, a row each, of ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        top, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & top) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


def _sequence_sizes(tokens: int, capacity: int) -> Iterator[int]:
    """Full sequences, then powers of two, so that nothing needs padding."""
    while tokens:
        size = min(capacity, 1 << (tokens.bit_length() - 1))
        yield size
        tokens -= size


def _cut(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Lay the documents of a partition end to end and cut them into sequences."""
    sequence = TaskContext.get().partitionId() << 33
    held: list[tuple[int | None, int, bytes, int]] = []  # doc_id, start, ids, doc_tokens
    waiting = 0

    def fill(sizes: Iterator[int]) -> Iterator[tuple]:
        nonlocal sequence, held, waiting
        parts = iter(held)
        doc, start, ids, total = next(parts, (None, 0, b"", 0))
        for size in sizes:
            offset, pieces = 0, []
            while offset < size:
                if not ids:
                    doc, start, ids, total = next(parts)
                taken = min(size - offset, len(ids) // 4)
                if pieces and (doc, start) == (pieces[-1][0], pieces[-1][1] + pieces[-1][2]) and start:
                    _, begun, length, before, *rest = pieces.pop()
                    pieces.append((doc, begun, length + taken, before + ids[:4 * taken], *rest))
                else:
                    pieces.append((doc, start, taken, ids[:4 * taken], total, sequence, offset))
                start, ids, offset = start + taken, ids[4 * taken:], offset + taken
            yield from pieces
            sequence += 1
            waiting -= size
        held = [x for x in [(doc, start, ids, total), *parts] if x[2]]

    def table(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        rows = list(rows)
        names = [x.split()[0] for x in _PIECES.split(", ")]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in zip(names, zip(*rows))],
                names=names)

    for batch in batches:
        for doc, start, ids, total in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "start", "ids", "doc_tokens"))):
            held.append((doc, start, ids, total))
            waiting += len(ids) // 4
            if waiting >= 512 * capacity:
                yield from table(fill([capacity] * (waiting // capacity)))
    yield from table(fill(_sequence_sizes(waiting, capacity)))


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece of a document: doc_id, start (its tokens before
    the piece), length, ids (little-endian 32-bit), doc_tokens, sequence_id
    and offset in the sequence.  ``capacity`` is a power of two.

    Documents are ordered along a Hilbert curve through projections of their
    hashed token counts, so that a sequence holds similar ones.  Each range
    of the curve is laid end to end and cut; its rest is cut into sequences
    of powers of two, so no sequence needs padding.  Equal documents are
    spread over ranges by a hash, and a range can start inside a long one.  A null or empty text is its end id alone.
    """
    ship_code_of(docs.sparkSession, pack_documents)
    tokens = write_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(partial(_token_ids, definition=definition), _TOKENS), "tokens")
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    moments = tokens.agg(*[f(x) for x in axes for f in (F.avg, F.stddev_pop)]).first()
    low = np.array([m or 0 for m in moments[::2]]) - 3 * np.array([d or 0 for d in moments[1::2]])
    step = np.maximum([6 * (d or 0) / ((1 << BITS) - 1) for d in moments[1::2]], 1e-9)

    @F.pandas_udf("long")
    def place(x: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_keys(np.clip((x.to_numpy() - low) / step, 0, (1 << BITS) - 1)))

    order = ["place", "spread", "doc_id", "start"]
    return (tokens.withColumn("place", place(F.struct(*axes)))
            .withColumn("spread", F.xxhash64("doc_id", "doc_tokens"))
            .select(*order, "doc_tokens", "ids").repartitionByRange(*order).sortWithinPartitions(*order, "ids")
            .mapInArrow(partial(_cut, capacity=capacity), _PIECES))


def pack_all_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents, with a checksum in place of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            tokenizer_definition(tokenizers, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with their token ids, in sequences for training."""
    return pack_documents(docs, tokenizer_definition(tokenizers, "word_bpe_49k.json"))
