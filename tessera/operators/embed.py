"""Distributed batch embedding with a caller-supplied model.

The model comes from a zero-argument factory (a picklable callable) that
returns an object with ``encode(inputs: list) -> sequence of float
vectors``.  An iterator pandas UDF loads it once per Python worker (cached
across tasks), feeds it slices of at most ``batch_size`` inputs and returns
``ARRAY<FLOAT>``.  Each input is encoded on its own terms by the model, so a
vector does not depend on which other inputs share its batch.  Null inputs
give null vectors without reaching the model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_code_of


class EmbeddingModel(Protocol):
    def encode(self, inputs: list) -> Any:
        """Return one float vector per input, in input order."""


ModelFactory = Callable[[], EmbeddingModel]

_LOADED: dict[str, EmbeddingModel] = {}


def model_key(factory: ModelFactory) -> str:
    """A key that is equal for equal factories across processes."""
    explicit = getattr(factory, "cache_key", None)
    if explicit:
        return str(explicit)
    return hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()


def load_model(factory: ModelFactory, key: str) -> EmbeddingModel:
    """The worker's model for ``key``, created on first use."""
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


def embedding_udf(factory: ModelFactory, batch_size: int = 64):
    """Pandas UDF mapping an input column to ``ARRAY<FLOAT>`` with the model."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    key = model_key(factory)

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(factory, key)
        for series in batches:
            out: list = [None] * len(series)
            present = [i for i, v in enumerate(series.tolist()) if v is not None]
            values = series.tolist()
            for start in range(0, len(present), batch_size):
                chunk = present[start:start + batch_size]
                vectors = model.encode([values[i] for i in chunk])
                for i, vector in zip(chunk, vectors):
                    out[i] = np.asarray(vector, dtype=np.float32)
            yield pd.Series(out, dtype=object)

    return encode


def embed(rows: DataFrame, input_col: str | Column, factory: ModelFactory,
          output_col: str = "values", batch_size: int = 64) -> DataFrame:
    """Add ``output_col`` = the model's vector of ``input_col`` for each row."""
    source = F.col(input_col) if isinstance(input_col, str) else input_col
    ship_code_of(rows.sparkSession, embedding_udf)
    ship_code_of(rows.sparkSession, factory)
    return rows.withColumn(output_col, embedding_udf(factory, batch_size)(source))
