"""Reconstruct conversations in reply order from quoted text, and strip the quotes.

Messages are linked using passage hashes only. No conversation has to fit in a single task: threads
are found by pointer jumping, and long conversations are split into parts of bounded size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.bloom import BloomFilter
from slopewise.llm.frames import document_key, make_rowwise_udf, text_or_empty
from slopewise.llm.quotes import own_text, extract_passages
from slopewise.operators.chains import label_connected_components
from slopewise.operators.ranking import with_weight_below
from slopewise.sources.workspace import stage_to_parquet

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "user"

# Fixed size added per message, in characters. Bounds the number of short messages in a part.
MESSAGE_OVERHEAD = 100


def build_conversations(
    messages: DataFrame, part_chars: int = 200_000, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Group messages (conv_id, turn, role, text) into one row per `conv_id` and `part`.

    A message's parent is the earlier message in its conversation that originated the largest share
    of its outermost quote; ties go to the later message. Nested quotes link the quoted messages in
    the same way if they have no quote of their own. A message without a parent starts a thread.

    The output `messages` column orders threads by their first turn, and each thread depth-first.
    An entry has `turn`, `role`, `content`, `reply_to` (the parent's turn) and `thread` (the root's
    turn). `text` renders all entries with `template`. A new part starts after about `part_chars`
    characters, and a reply is never in an earlier part than its parent.

    No message is dropped or truncated. A null text is treated as empty and a null role as
    `UNKNOWN_ROLE`. Null is a valid conversation id. Null turns sort last, and a hash of the text
    breaks ties. Rows are deduplicated by conversation, turn, role and text. Other columns are
    ignored.
    """
    spark = messages.sparkSession
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    turn_key = document_key("turn", "text").alias("at")
    message_key = F.struct(F.struct("conv_id").alias("conv"), turn_key, role)
    keyed = messages.select(
        message_key.alias("message"), text_or_empty("text").alias("text")
    )

    schema = "chars int, passages array<struct<level int, key bigint, words int>>"
    parse_udf = make_rowwise_udf(
        spark, lambda text: (len(own_text(text)), extract_passages(text)), schema
    )
    parsed = keyed.select("message", parse_udf("text").alias("parsed")).select(
        "message", "parsed.*"
    )
    parsed = stage_to_parquet(parsed, "passages")
    assignments = _places(
        parsed.select("message", "chars"), _find_reply_links(parsed), part_chars
    )

    content = make_rowwise_udf(spark, own_text, "string")("text").alias("content")
    contents = keyed.select("message", content).dropDuplicates(["message"])
    return _assemble_conversations(contents.join(assignments, "message"), template)


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Return a (`message`, `parent`) pair for each reply."""
    passages = parsed.select("message", "message.conv", F.inline("passages"))
    quoted = passages.filter(F.col("level") > 0)
    unquoted = BloomFilter(quoted, "key").possible_hits(
        passages.filter(F.col("level") == 0)
    )
    originals = unquoted.groupBy("conv", "key").agg(F.min("message").alias("source"))
    sources = (
        quoted.join(stage_to_parquet(originals, "original-passages"), ["conv", "key"])
        .filter(F.col("source") < F.col("message"))
        .groupBy("message", "level", "source")
        .agg(F.sum("words").alias("words"))
        .groupBy("message", "level")
        .agg(F.max(F.struct("words", "source"))["source"].alias("source"))
    )
    outer_source = F.lag("source").over(Window.partitionBy("message").orderBy("level"))
    candidate_links = sources.select(
        F.coalesce(outer_source, "message").alias("message"),
        outer_source.isNull().alias("first_hand"),
        "source",
    )
    best_parent = F.max(F.struct("first_hand", "source"))["source"].alias("parent")
    candidate_links = candidate_links.filter(F.col("source") < F.col("message"))
    return candidate_links.groupBy("message").agg(best_parent)


def _places(sizes: DataFrame, links: DataFrame, part_chars: int) -> DataFrame:
    """Assign each `message` its `parent`, thread `root` and `part`."""
    linked = stage_to_parquet(
        sizes.dropDuplicates(["message"]).join(links, "message", "left"), "replies"
    )
    threaded = linked.join(
        label_connected_components(linked, "message", "parent"), "message"
    ).select(
        "message.conv",
        F.struct(F.col("chain").alias("root"), "message").alias("order"),
        "parent",
        (F.col("chars") + MESSAGE_OVERHEAD).alias("load"),
    )
    with_offsets = with_weight_below(
        stage_to_parquet(threaded, "threads"), ["conv"], "order", "load"
    )
    part = F.floor(F.col("weight_below") / part_chars).alias("part")
    return with_offsets.select("order.*", "parent", part)


def _assemble_conversations(messages: DataFrame, template: str) -> DataFrame:
    def get_turn(column: str) -> Column:
        return F.col(f"{column}.at.id")

    entry = F.struct(
        get_turn("message").alias("turn"),
        "message.role",
        "content",
        get_turn("parent").alias("reply_to"),
        get_turn("root").alias("thread"),
    )
    keys = (F.xxhash64(name).alias(f"{name}_key") for name in ("message", "parent"))
    members = F.sort_array(
        F.collect_list(F.struct("root", "message", *keys, entry.alias("entry")))
    )
    reply_order_udf = make_rowwise_udf(
        messages.sparkSession, _depth_first_order, "array<int>"
    )
    rendered = F.transform(
        "messages", lambda m: F.format_string(template, m.role, m.content)
    )
    return (
        messages.groupBy(F.col("message.conv.conv_id").alias("conv_id"), "part")
        .agg(members.alias("members"))
        .withColumn(
            "order", reply_order_udf("members.message_key", "members.parent_key")
        )
        .withColumn(
            "messages", F.transform("order", lambda i: F.get("members", i)["entry"])
        )
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            "messages",
            F.array_join(rendered, "").alias("text"),
        )
    )


def _depth_first_order(keys: np.ndarray, parent_keys: np.ndarray) -> list[int]:
    """Return message indices in depth-first order, so each message is followed by its replies."""
    replies: dict[int, list[int]] = {key: [] for key in keys.tolist()}
    stack: list[int] = []
    for index, parent in reversed(list(enumerate(parent_keys.tolist()))):
        replies.get(parent, stack).append(index)
    order = []
    while stack:
        order.append(stack.pop())
        stack += replies.pop(int(keys[order[-1]]), ())
    return order
