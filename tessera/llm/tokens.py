"""Exact token counts and ids: every different word is tokenized once per task."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.textblocks import text_blocks
from tessera.session import ship_code_of

TOKEN_LIMIT = 512
# Words remembered at once by one task.
KNOWN_WORDS = 600_000

# How byte-level tokenizers with their own pattern split a text.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that the tokenizer library and Python may class or lower-case
# differently; a text with one of them is left to the library as a whole.
_UNSURE = regex.compile(r"[^\u0000-\u03A2\u03A4-\u0557\u0900-\u0C5B\u1E00-\u207F\u20A0-\uA7CA\uAC00-\uD7A3]")
# Up to here the classes can be spelt out, for a faster search.
_NEAR = 0x557
_FAR_TEXT = re.compile(r"[^\u0000-\u0557]")

# Bytes as the characters that byte-level vocabularies write for them:
# printable ones stand for themselves, the others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [x for x in range(256) if x not in _PRINTABLE]
_BYTE_NAMES = {x: chr(x if x in _PRINTABLE else 256 + _OTHERS.index(x)) for x in range(256)}


def _spelt_out(pattern: str) -> re.Pattern:
    """The pattern with letters, numbers and spaces spelt out, for near characters only."""
    pattern = re.sub(r"(?<!\[)(?<!\[\^)(\\p\{.\}|\\s)(?!\S*\])", r"[\1]", pattern).replace(r"\S", r"[^\s]")
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(f"\\u{x:04x}" for x in range(_NEAR + 1) if regex.match(name, chr(x)))
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


def tokenizer_definition(folder: str | None, name: str) -> str:
    """The JSON of a tokenizer, which tasks get with their code; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Pieces(dict):
    """What is kept of the ids of each piece; a new piece is merged when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list], object], whole: dict) -> None:
        super().__init__(whole)
        self.merge, self.value = tokenizer.model.tokenize, value

    def __missing__(self, piece: str) -> object:
        tokens = self.merge(piece.encode().decode("latin-1").translate(_BYTE_NAMES))
        self[piece] = found = self.value([x.id for x in tokens])
        return found


class WordTokenizer:
    """Splits texts as a tokenizer does and looks each piece up in what it has seen so far.

    ``value`` turns the ids of a piece into what is kept of them; ``whole``
    holds pieces known beforehand.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], object], whole: dict) -> None:
        parts = json.loads(definition)
        self.tokenizer, self.value, self.whole = Tokenizer.from_str(definition), value, whole
        self.known = _Pieces(self.tokenizer, value, whole)
        self.special = [x["content"] for x in parts["added_tokens"]]
        self.normalized = parts["normalizer"] is not None
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        pattern = steps[0]["pattern"]["Regex"] if steps[0]["type"] == "Split" else _BYTE_LEVEL
        self.near, self.far = _spelt_out(pattern), regex.compile(pattern)

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of a text, or None if only the library can tell them."""
        far = not text.isascii() and _FAR_TEXT.search(text)
        if (far or "\u03A3" in text) and _UNSURE.search(text) or any(x in text for x in self.special):
            return None
        if self.normalized:
            text = unicodedata.normalize("NFC", text).lower()
            far = far or not text.isascii() and _FAR_TEXT.search(text)
        return (self.far if far else self.near).findall(text)

    def __call__(self, texts: list[str]) -> Iterator[Iterable]:
        """For each text the kept values of its pieces, in order."""
        for text in texts:
            pieces = self.pieces(text)
            if pieces is None:
                yield [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
            else:
                if len(self.known) > KNOWN_WORDS:
                    self.known = _Pieces(self.tokenizer, self.value, self.whole)
                yield map(self.known.__getitem__, pieces)


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that the tokenizer, given them alone, returns as one token.

    A merge may never build a string of the vocabulary, so each one is tried.
    """
    tokenizer = Tokenizer.from_str(definition)
    strings = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    strings = [x for x in strings if x and "\ufffd" not in x]
    return [x for x, found in zip(strings, tokenizer.encode_batch_fast(strings, add_special_tokens=False))
            if len(found.ids) == 1]


@lru_cache(maxsize=2)
def _counter(definition: str, whole: tuple[str, ...]) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition, len, dict.fromkeys(whole, 1))


def _counts(batches: Iterator[pa.RecordBatch], definition: str, whole: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition, whole)
    for part, _, offsets in text_blocks(batches):
        texts = [x or "" for x in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(offsets[1:] - offsets[:-1]), pa.array(map(sum, counter(texts)), pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row of ``docs`` (doc_id, text).

    The count is what the tokenizer gives for the whole text without tokens
    of its own at the ends.  Pieces that are one token by themselves are
    counted from a list made beforehand; the others are merged once per
    task.  Null reads as an empty text, with no token.
    """
    ship_code_of(docs.sparkSession, count_tokens)
    whole = tuple(whole_tokens(definition))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(partial(_counts, definition=definition, whole=whole),
                        "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        tokenizer_definition(tokenizers, "byte_bpe_50k.json"))
