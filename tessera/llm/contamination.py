"""Documents that contain test items: ranked search with score bounds, then exact overlap."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import MARKS, flat_text, shingle_sets, text_blocks, word_hashes
from tessera.session import ship_code_of

# Items of one index, which every task holds; more items take further passes.
INDEX_ITEMS, BLOCK_ITEMS = 4096, 16
SHINGLE_WORDS, LEAST_OVERLAP = 5, 0.8
# Scores are in units of the least one that a passage with LEAST_OVERLAP of an
# item's shingles can have; the rest is for rounding.
LEAST_SCORE = 1 - 1e-4
K1, B = 1.2, 0.75

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def _lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flat_text(pc.utf8_lower(texts))


def _hashed(text: str) -> np.ndarray:
    return word_hashes(*_lowered(pa.array([text])), MARKS)[0]


def _shingles(words: np.ndarray) -> np.ndarray:
    return next(shingle_sets(words, np.array([0, len(words)]), SHINGLE_WORDS))


def _greatest_loss(words: np.ndarray, weights: np.ndarray) -> float:
    """Most weight of words that a passage with LEAST_OVERLAP of their shingles can lack.

    A word is lacking only if all shingles around it are.  ``most`` has the
    greatest loss by the number of lacking shingles in a row up to here
    (five or more count as five) and of all so far.
    """
    places = len(words) - SHINGLE_WORDS + 1
    if places < 2:
        return 0.0
    around = np.lib.stride_tricks.sliding_window_view(words, SHINGLE_WORDS)
    copies = np.sort(np.unique(around, axis=0, return_counts=True)[1])[::-1]
    lacking = int(copies[:int(len(copies) * (1 - LEAST_OVERLAP) + 1e-9)].sum())
    most = np.full((SHINGLE_WORDS + 1, lacking + 1), -np.inf)
    most[-1, 0] = 0  # nothing before the first word holds it
    for weight in weights[:places]:
        after = np.full_like(most, -np.inf)
        after[0] = most.max(axis=0)
        after[1:, 1:] = most[:-1, :-1]
        after[-1, 1:] = np.maximum(after[-1, 1:], most[-1, :-1]) + weight
        most = after
    ends = np.concatenate([[0], np.cumsum(weights[:places - 1:-1])])
    return float((most.max(axis=1) + np.append(ends, ends[-1])).max())


class ItemIndex:
    """BM25 weights of the words of test items, in units of the score from which each is compared.

    The last sentence of an item is taken for its answer and the rest for
    its question; both are extended to five words.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = [_hashed(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.parts, cuts = [], []
        for (_, text), own in zip(items, words):
            answer = min(max(len(_hashed(_SENTENCE_END.split(text.strip())[-1])), SHINGLE_WORDS), len(own))
            question = own[:max(len(own) - answer, SHINGLE_WORDS)] if answer < len(own) else own
            cuts.append((len(question), len(own) - answer))
            self.parts.append((_shingles(question), _shingles(own[len(own) - answer:]), len(own)))
        sizes = np.array([len(x) for x in words])
        self.longest = int(sizes.max())
        item = np.repeat(np.arange(len(items)), sizes)
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        pairs, pair, count = np.unique(term * len(items) + item, return_inverse=True, return_counts=True)
        term, self.item = np.divmod(pairs, len(items))
        spread = np.bincount(term)
        rarity = np.log(1 + (len(items) - spread + 0.5) / (spread + 0.5))
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[self.item] / sizes.mean()))
        weight /= np.bincount(self.item, weight, len(items))[self.item]
        # A passage that matches has one word of the item at least.
        least = np.full(len(items), np.inf)
        np.minimum.at(least, self.item, weight)
        shares = np.split((weight / count)[pair], np.cumsum(sizes)[:-1])
        for i, (own, share, (question, answer)) in enumerate(zip(words, shares, cuts)):
            loss = _greatest_loss(own[:question], share[:question])
            if answer:
                loss += _greatest_loss(own[answer:], share[answer:])
            least[i] = max(least[i], 1 - loss)
        self.weight = weight / least[self.item]
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # Greatest weight of each word within each block of items, and at all.
        self.most = np.zeros((len(self.terms) + 1, -(-len(items) // BLOCK_ITEMS)), np.float32)
        np.maximum.at(self.most, (term, self.item // BLOCK_ITEMS), self.weight)
        self.bound = self.most.max(axis=1)
        # The most common words together give no item more than ``common``, so a passage needs the rest from the bounds of the others.
        given = np.zeros(len(items))
        self.common = 0.0
        for t in np.argsort(-spread, kind="stable"):
            own = slice(self.start[t], self.start[t + 1])
            given[self.item[own]] += self.weight[own]
            if given.max() > 0.6 * LEAST_SCORE:
                break
            self.common, self.bound[t] = given.max(), 0
        self.first_bits = np.zeros(1 << 16, bool)
        self.first_bits[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def places(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's term, or that of the empty last row."""
        out = np.full(len(words), len(self.terms))
        likely = np.flatnonzero(self.first_bits[(words >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.terms, words[likely]), len(self.terms) - 1)
        hit = self.terms[place] == words[likely]
        out[likely[hit]] = place[hit]
        return out

    def candidates(self, terms: np.ndarray) -> np.ndarray:
        """Items whose share of the score reaches the threshold for a passage's distinct terms.

        Blocks whose greatest weights cannot reach it are not scored.
        """
        blocks = self.most[terms].sum(axis=0) >= LEAST_SCORE
        if not blocks.any():
            return terms[:0]
        sizes = self.start[terms + 1] - self.start[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.start[terms] - np.cumsum(sizes) + sizes, sizes)
        at = at[blocks[self.item[at] // BLOCK_ITEMS]]
        return np.flatnonzero(np.bincount(self.item[at], self.weight[at]) >= LEAST_SCORE)

    def overlaps(self, item: int, words: np.ndarray, shingles: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's shingles that the passage holds."""
        question, answer, size = self.parts[item]
        if size < SHINGLE_WORDS:
            shingles = np.concatenate([next(shingle_sets(words[i:i + size], np.array([0, size]), SHINGLE_WORDS))
                                       for i in range(len(words) - size + 1)] or [words[:0]])
        return np.isin(question, shingles).mean(), np.isin(answer, shingles).mean()

    def search(self, texts: pa.Array) -> Iterator[dict[int, tuple[float, float]]]:
        """For each text the items that it contains, with the best overlaps.

        A text is read in passages of twice the longest item's words that
        overlap by half, so every item lies within one of them.
        """
        words, bounds = word_hashes(*_lowered(texts), MARKS)
        terms = self.places(words)
        least = LEAST_SCORE - self.common - 1e-6
        sums = np.concatenate([[0], np.cumsum(self.bound[terms], dtype=np.float64)])
        for a, b in zip(bounds, bounds[1:]):
            found: dict[int, tuple[float, float]] = {}
            if sums[b] - sums[a] >= least:
                starts = np.arange(a, max(b - self.longest, a + 1), self.longest)
                ends = np.minimum(starts + 2 * self.longest, b)
                for i in np.flatnonzero(sums[ends] - sums[starts] >= least):
                    own = np.unique(terms[starts[i]:ends[i]])
                    items = self.candidates(own[own < len(self.terms)])
                    if len(items):
                        passage = words[starts[i]:ends[i]]
                        shingles = _shingles(passage)
                        for item in items:
                            both = self.overlaps(item, passage, shingles)
                            if min(both) >= LEAST_OVERLAP:
                                found[self.ids[item]] = max(both, found.get(self.ids[item], both))
            yield found


def build_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all ``items`` (item_id, text) with words, each of a bounded number of them."""
    items = items.where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).select("item_id", "text").distinct()
    passes = -(-items.count() // (INDEX_ITEMS // 2))
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        if own:
            yield ItemIndex([tuple(x) for x in own])


def _matches(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for part, _, _ in text_blocks(batches):
        rows = [(doc, item, *both) for doc, found in zip(part.column("doc_id").to_pylist(), index.value.search(part.column("text")))
                for item, both in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                names=["doc_id", "item_id", "question_overlap", "answer_overlap"])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, text) contain which of ``items`` (item_id, text).

    Returns doc_id, item_id and the shares of five-word shingles of the
    item's question and answer found together in one passage, both at least
    0.8.  Case and ASCII punctuation do not matter.  Null and empty texts
    contain nothing, and items without words are contained nowhere.
    """
    spark = docs.sparkSession
    ship_code_of(spark, find_contamination)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for index in build_indexes(items):
        found = found.union(docs.mapInArrow(partial(_matches, index=spark.sparkContext.broadcast(index)), schema))
    return found


def _without_items(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for part, _, _ in text_blocks(batches):
        yield part.filter(pa.array([not found for found in index.value.search(part.column("text"))], pa.bool_()))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    ship_code_of(spark, drop_contaminated)
    for index in build_indexes(spark.read.parquet(f"{folder}/benchmark.parquet")):
        docs = docs.mapInArrow(partial(_without_items, index=spark.sparkContext.broadcast(index)), docs.schema)
    return docs
