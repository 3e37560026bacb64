"""Passages that repeat across documents: removed by runs of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import plain_names, write_table

# So many words in a row, with the rest of their lines, are a passage wherever
# they start.  Lines also form chunks of MEAN_LINES lines on average, which
# count as passages from FEWEST_WORDS on.
PASSAGE_WORDS, MEAN_LINES, FEWEST_WORDS = 50, 4, 25


def _words(text: Column) -> Column:
    """Runs of anything but white space, of which no-break spaces are part."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often later columns use it."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _span(first: Column, last: Column) -> Column:
    """Both line numbers in one, which sorts by the first and is quick to compare."""
    return F.shiftleft(first.cast("long"), 32) + last


def _with_passages(docs: DataFrame) -> DataFrame:
    """Adds ``lines`` and ``passages`` (start, size, hash), sorted by their start.

    Passages overlap.  Every line of a run of lines with PASSAGE_WORDS words
    lies in a passage that starts and ends within the run and depends on
    nothing outside it: the fewest lines from this one on, or up to this
    one, or from the start of the run, that have so many words.

    A chunk ends after a line when a hash rolled over its own and the
    previous line's hash is a multiple of MEAN_LINES, and around every line
    of PASSAGE_WORDS.  So an inserted or changed line moves only the cuts
    next to it.
    """
    docs = _with(docs, "lines", F.split("text", "\n"))
    docs = _with(docs, "hashes", F.transform("lines", lambda x: F.xxhash64(x)))
    docs = _with(docs, "words", F.transform("lines", lambda x: F.least(_words(x), F.lit(PASSAGE_WORDS))))

    # The line of every word; further words of a long line change nothing.
    docs = _with(docs, "line_of", F.flatten(F.transform("words", lambda n, i: F.array_repeat(i, n))))
    last = lambda p: F.get("line_of", p + PASSAGE_WORDS - 1)
    whole = lambda line, p: (~F.get("line_of", p - 1).eqNullSafe(line)
                             | ~F.get("line_of", p + PASSAGE_WORDS).eqNullSafe(last(p)))
    runs = F.transform("line_of", lambda line, p: F.when(whole(line, p), _span(line, last(p))))

    cut = lambda x, i: ((x == PASSAGE_WORDS) | F.coalesce(F.get("words", i + 1) == PASSAGE_WORDS, F.lit(True))
                        | (F.pmod(F.xxhash64(F.get("hashes", i), F.coalesce(F.get("hashes", i - 1), F.lit(0))),
                                  F.lit(MEAN_LINES)) == 0))
    docs = _with(docs, "ends", F.filter(F.transform("words", lambda x, i: F.when(cut(x, i), i + 1)), lambda i: i.isNotNull()))
    enough = lambda start, end: (end - start > 1) & (
        F.aggregate(F.slice("words", start + 1, end - start), F.lit(0), lambda a, b: a + b) >= FEWEST_WORDS)
    chunk = lambda start, end: F.when(enough(start, end), _span(start, end - 1))
    chunks = F.transform("ends", lambda end, i: chunk(F.coalesce(F.get("ends", i - 1), F.lit(0)), end))

    docs = _with(docs, "spans", F.array_sort(F.array_distinct(F.array_compact(F.concat(runs, chunks)))))
    passage = lambda start, size: F.struct(start.alias("start"), size.alias("size"),
                                           F.xxhash64(F.slice("hashes", start + 1, size)).alias("hash"))
    return _with(docs, "passages", F.transform("spans", lambda x: passage(
        F.shiftright(x, 32).cast("int"), (x.bitwiseAND(0xFFFFFFFF) - F.shiftright(x, 32) + 1).cast("int")))).drop(
            "hashes", "words", "line_of", "ends", "spans")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that an earlier document has.

    Adds ``removed_lines``.  Whole lines that repeat in a row are removed
    from PASSAGE_WORDS words on, and some shorter runs.  The document with
    the smallest doc_id keeps the first copy of a passage, all others lose
    theirs.  Passages count as the same only if their bytes agree.  A text
    without repeated passages stays as it is, one made of them alone becomes
    empty.  Rows without a doc_id or text stay as they are.  Rows that share
    a doc_id are one document.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    docs = docs.withColumn("__version", F.xxhash64("text"))
    own = write_table(
        _with_passages(docs.where("doc_id is not null and text is not null").select("doc_id", "__version", "text"))
        .select("doc_id", "__version", F.explode("passages").alias("x")).select("doc_id", "__version", "x.*"), "passages")
    repeated = (own.groupBy("hash", "doc_id").agg(F.count("*").alias("n"), F.min("start").alias("first"))
                .groupBy("hash").agg(F.sum("n").alias("copies"), F.min("doc_id").alias("keeper"),
                                     F.min_by("first", "doc_id").alias("first"))
                .where("copies > 1").select("hash", "keeper", "first"))
    # A copy that overlaps the one that stays is part of it.
    stays = (F.col("doc_id") == F.col("keeper")) & (F.col("start") < F.col("first") + F.col("size"))
    by_text = lambda found: found.groupBy("doc_id", "__version").agg(
        F.collect_set(F.struct("start", "size", "hash", "stays")).alias("__held"))
    held = by_text(own.join(repeated, "hash").withColumn("stays", stays))
    marked = write_table(docs.join(held, ["doc_id", "__version"], "left").select(*columns, "__version", "__held"), "marked")

    # Byte comparison: a hash that stands for two texts is no repetition.
    texts = _with(marked.where("__held is not null").select("text", "__held"), "lines", F.split("text", "\n")).select(
        F.explode(F.transform("__held", lambda x: F.struct(x["hash"].alias("hash"), F.array_join(
            F.slice("lines", x["start"] + 1, x["size"]), "\n").alias("passage")))).alias("c")).select("c.*")
    differing = write_table(texts.groupBy("hash").agg(F.min("passage").alias("a"), F.max("passage").alias("b"))
                            .where("a != b").select("hash"), "differing")
    if not differing.isEmpty():
        still = by_text(marked.select("doc_id", "__version", F.explode("__held").alias("x"))
                        .select("doc_id", "__version", "x.*").join(differing, "hash", "left_anti"))
        marked = marked.drop("__held").join(still, ["doc_id", "__version"], "left").select(*columns, "__held")

    clean = marked.where("__held is null").select(*columns, F.lit(0).alias("removed_lines"))
    cut = _with(marked.where("__held is not null"), "__lines", F.split("text", "\n"))
    cut = _with(cut, "__repeats", F.array_sort(F.filter("__held", lambda x: ~x["stays"])))
    # Lines of each repeat that the one before it does not have.
    end = lambda x: x["start"] + x["size"]
    after = lambda x, i: F.greatest(x["start"], F.coalesce(end(F.get("__repeats", i - 1)), F.lit(0)))
    fresh = lambda x, first: F.when(first < end(x), F.sequence(first, end(x) - 1)).otherwise(F.array().cast("array<int>"))
    cut = _with(cut, "__left", F.array_except(
        F.sequence(F.lit(0), F.size("__lines") - 1),
        F.flatten(F.transform("__repeats", lambda x, i: fresh(x, after(x, i))))))
    text = F.when(F.size("__repeats") == 0, F.col("text")).otherwise(
        F.array_join(F.transform("__left", lambda i: F.get("__lines", i)), "\n"))
    return clean.union(cut.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "__version"],
                                  (F.size("__lines") - F.size("__left")).alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents after the removal of repeated passages."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with their remaining text and its length; documents that lost all of it go.

    Null and empty texts stay, and repeated rows lose the passages that the
    first of them keeps.  Other columns of any name stay as they are.
    """
    plain = plain_names(docs, "doc_id", "text", "n_chars")
    found = remove_repeated_passages(plain).where("removed_lines = 0 or text != ''")
    return (found.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(plain.columns).toDF(*docs.columns))
