"""Quality scores: kernel ridge regression on document statistics, then calibration."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import text_blocks, word_hashes, word_spans, write_table
from tessera.session import ship_code_of

FEATURES = 192  # random frequencies, each with a cosine and a sine
FOLDS = 4
RIDGE = 1.0
BINS = 2000  # distinct scores that calibration tells apart

_CLASSES = [
    (np.arange(97, 123), "lower-case letters"), (np.arange(65, 91), "upper-case letters"),
    (np.arange(128, 256), "bytes of other letters"), (np.arange(48, 58), "digits"),
    (np.frombuffer(b".,;:?'\"()-", np.uint8), "punctuation of prose"), ([33], "exclamation marks"),
    (np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8), "symbols"), ([10, 13], "line ends"), ([9, 32], "blanks"),
]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _number, (_members, _) in enumerate(_CLASSES):
    _CLASS_OF[_members] = _number
STATISTICS = len(_CLASSES) + 8


def _text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of byte classes, word lengths and repetition of whole texts, a row per text."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(rows), sizes)
    shares = np.bincount(owner * 16 + _CLASS_OF[data], minlength=rows * 16).reshape(rows, 16)
    shares = shares[:, :len(_CLASSES)] / np.maximum(sizes, 1)[:, None]
    starts, ends, _ = word_spans(data, offsets)
    words, bounds = word_hashes(data, offsets)
    count, of = np.diff(bounds), np.repeat(np.arange(rows), np.diff(bounds))
    lengths = np.minimum(ends - starts, 100).astype(float)
    per_word = lambda x: np.bincount(of, x, rows) / np.maximum(count, 1)
    mean = per_word(lengths)
    first = np.zeros(len(words), bool)
    most = np.zeros(rows)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            ordered = np.sort(words[a:b])
            runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
            first[a:a + len(runs)] = True
            most[i] = runs.max() / (b - a)
    ends_in = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    return np.column_stack([
        shares, np.log1p(sizes), np.log1p(count), mean, np.sqrt(np.maximum(per_word(lengths ** 2) - mean ** 2, 0)),
        per_word(first), most, per_word(_CLASS_OF[ends_in] == 6), per_word(ends_in == 46)])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_blocks(batches):
        found = _text_statistics(data, offsets).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(
                np.arange(len(found) + 1, dtype=np.int32) * STATISTICS, found.ravel())],
            names=["doc_id", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text, as a table in the shared folder."""
    ship_code_of(docs.sparkSession, document_statistics)
    return write_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .mapInArrow(_statistics, "doc_id long, statistics array<float>"), "statistics")


class _Kernel:
    """Random Fourier features: their products approximate a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray) -> None:
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.frequencies = np.random.default_rng(5).normal(0, 0.5 / np.sqrt(STATISTICS / 4), (STATISTICS, FEATURES))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        angles = np.clip((values - self.mean) / self.deviation, -5, 5) @ self.frequencies
        return np.column_stack([np.ones(len(angles)), np.cos(angles), np.sin(angles)])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, STATISTICS)


def _fold_of(values: np.ndarray) -> np.ndarray:
    """Rows with the same statistics fall into the same fold."""
    return (np.abs(values.sum(axis=1)).view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(20)) % FOLDS


def _normal_equations(batches: Iterator[pa.RecordBatch], kernel: _Kernel) -> Iterator[pa.RecordBatch]:
    """Sums of one partition: a matrix of products, with the labels as last column, per fold."""
    sums = np.zeros((FOLDS, 2 * FEATURES + 1, 2 * FEATURES + 2))
    for batch in batches:
        x, fold = kernel(_values(batch)), _fold_of(_values(batch))
        y = batch.column("quality").to_numpy(zero_copy_only=False)
        for k in range(FOLDS):
            own = x[fold == k]
            sums[k] += own.T @ np.column_stack([own, y[fold == k]])
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])


def _solve(sums: np.ndarray) -> np.ndarray:
    penalty = np.full(len(sums), RIDGE)
    penalty[0] = 1e-9
    return np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1])


def _fold_scores(batches, kernel: _Kernel, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scores of labelled rows by the weights that did not see their fold."""
    for batch in batches:
        raw = np.einsum("ij,ij->i", kernel(_values(batch)), weights[_fold_of(_values(batch))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.round(np.clip(raw, -1, 2) * BINS / 3) * 3 / BINS), batch.column("quality")],
            names=["raw", "quality"])


class QualityModel:
    """Kernel ridge weights and a monotone map from their scores to probabilities."""

    def __init__(self, kernel, weights, boundaries, values) -> None:
        self.kernel, self.weights, self.boundaries, self.values = kernel, weights, boundaries, values

    def scores(self, values: np.ndarray) -> np.ndarray:
        if self.kernel is None:
            return np.full(len(values), 0.5)
        return np.interp(self.kernel(values) @ self.weights, self.boundaries, self.values)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(self.scores(_values(batch)))],
                                             names=["doc_id", "score"])


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all rows of ``statistics`` that ``labels`` (doc_id, quality 0 or 1) marks.

    Every partition sums its own normal equations; only the sums, of a fixed
    size, leave it.  Repeated labels count once, contradicting ones not at
    all.  Without any label every score is 0.5.
    """
    labels = (labels.where("quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
              .where("quality = most").select("doc_id", F.col("quality").cast("double").alias("quality")))
    known = write_table(statistics.join(labels, "doc_id").select("statistics", "quality"), "labelled")
    column = lambda i: F.col("statistics")[i].cast("double")
    moments = known.agg(F.count("*"), *[f(column(i)) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        return QualityModel(None, None, None, None)
    kernel = _Kernel(np.array(moments[1::2]), np.array(moments[2::2]))
    sums = (known.mapInArrow(partial(_normal_equations, kernel=kernel), "sums binary").rdd
            .map(lambda row: np.frombuffer(row[0])).treeReduce(np.add).reshape(FOLDS, 2 * FEATURES + 1, -1))
    weights = np.array([_solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])
    binned = (known.mapInArrow(partial(_fold_scores, kernel=kernel, weights=weights), "raw double, quality double")
              .groupBy("raw", "quality").agg(F.count("*").cast("double").alias("weight")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="quality", weightCol="weight").fit(binned)
    return QualityModel(kernel, _solve(sums.sum(axis=0)), calibration.boundaries.toArray(),
                        calibration.predictions.toArray())


def quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if the score is at least 0.5) per row."""
    return (statistics.mapInArrow(model, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out(parts: int, part: int):
    """Whether a document belongs to the part that models never learn from; without an id it does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of them.

    Null and empty texts have statistics of zero and are scored like others.
    """
    statistics = document_statistics(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(statistics, labels.where(~held_out(3, 1)))
    return quality_scores(statistics, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def _accepted(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_blocks(batches):
        scores = model.scores(_text_statistics(data, offsets).astype(np.float32))
        yield part.filter(pa.array(scores >= 0.5))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the classifier rejects; columns stay as they are."""
    model = fit_quality(document_statistics(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.mapInArrow(partial(_accepted, model=model), docs.schema)
