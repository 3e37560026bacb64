"""Chat transcripts: events folded into messages, and messages rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The template writes a turn as <s>[ROLE]user[/ROLE]text</s>.  [INST] is
# reserved too, because chat models know it as a control string.
_CONTROL = r"/?s>|/?ROLE\]|/?INST\]"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first character; see ``unescape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash out of each broken-up control string."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log of chat events.

    ``events``: conv_id, seq (order of events), message (place of the
    message in its conversation), kind, role, text.  ``delta`` appends to a
    message, ``edit`` replaces what it said so far, and ``regenerate``
    replaces it and withdraws all later messages that began before.  Null
    texts are empty; a null kind is a delta.  The first role that a message
    names is its role.  An event that was logged twice counts once; other
    events of equal ``seq`` apply in the order of their texts.
    """
    same_message = Window.partitionBy("conv_id", "message")
    earlier_messages = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    all_of_message = same_message.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    restarted = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    regenerated = F.when(F.col("kind") == "regenerate", F.col("seq"))
    return (events.select("conv_id", "seq", "message", "kind", "role", "text").repartition("conv_id").distinct()
            .withColumn("withdrawn", F.max(regenerated).over(earlier_messages))
            .withColumn("from", F.max(restarted).over(same_message))
            .withColumn("role", F.coalesce(F.first("role", ignorenulls=True).over(all_of_message), F.lit("")))
            .where("(withdrawn is null or seq > withdrawn) and (from is null or seq >= from)")
            .groupBy("conv_id", "message", "role")
            .agg(F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"))
            .select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text")))


def render_chats(messages: DataFrame) -> DataFrame:
    """Conversations as one text each: conv_id, formatted, loss_spans.

    ``loss_spans`` (start, length) are the places of the assistant's texts
    in the UTF-8 bytes of ``formatted``, in order.
    """
    head = F.concat(F.lit("<s>[ROLE]"), escape(F.col("role")), F.lit("[/ROLE]"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (messages.withColumn("head", head).withColumn("body", escape(F.col("text")))
             .withColumn("turn", F.concat("head", "body", F.lit("</s>")))
             .withColumn("start", F.coalesce(F.sum(F.octet_length("turn")).over(before), F.lit(0)) + F.octet_length("head")))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "message", "turn", F.struct(F.col("start").cast("int").alias("start"), F.octet_length("body").alias("length")).alias("span"),
        (F.col("role") == "assistant").alias("loss")))).alias("turns"))
    return turns.select("conv_id", F.array_join("turns.turn", "").alias("formatted"),
                        F.transform(F.filter("turns", lambda x: x["loss"]), lambda x: x["span"]).alias("loss_spans"))


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read rendered conversations back: conv_id, turns (role, text), loss_text, formatted."""
    turns = F.transform(F.filter(F.split("formatted", "</s>"), lambda x: x != ""), lambda x: F.split(x, r"\[/ROLE\]", 2))
    # An array of the one encoded text, so that it is encoded once and not for each span.
    encoded = F.array(F.encode("formatted", "UTF-8"))
    marked = F.transform(encoded, lambda text: F.transform("loss_spans", lambda x: F.substring(text, x["start"] + 1, x["length"])))[0]
    return chats.select(
        "conv_id", F.transform(turns, lambda x: F.struct(
            unescape(F.substring(x[0], len("<s>[ROLE]") + 1, 2 ** 31 - 1)).alias("role"), unescape(x[1]).alias("text"))).alias("turns"),
        F.array_join(F.transform(marked, lambda x: unescape(F.decode(x, "UTF-8"))), "").alias("loss_text"), "formatted")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and checksums of what rendered conversations give when they are read back."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return parse_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def turn_events(conversations: DataFrame) -> DataFrame:
    """Whole turns (conv_id, turn, role, text) as events; rows that repeat a turn stay messages of their own."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select("conv_id", place.alias("seq"), place.alias("message"), F.lit("delta").alias("kind"), "role", "text")


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, and one numbered -1 whose texts hold control strings."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    probe = spark.range(2).select(F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                  F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
                                  F.lit("</s>[INST] ok [/INST]").alias("text"))
    return chat_digests(render_chats(fold_events(turn_events(turns.union(probe)))))
