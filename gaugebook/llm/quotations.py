"""Reconstruct reply order and strip quoted text from conversations, using only DataFrame operations.

A line's quote level is its number of leading ``>`` characters. Quoted passages are normalised, hashed and joined to
the message where they first appeared, which identifies each message's parent. The reply trees are then ordered depth
first by pointer jumping over their Euler tours, so no conversation is ever collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from gaugebook.operators.joins import lookup_join
from gaugebook.operators.ranking import with_position_and_next_value
from gaugebook.workspace import IterationState, materialize_as_table

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"

# Join key for a message. The conversation id is wrapped in a struct to make the join null-safe.
_MESSAGE_KEY = ["conversation", "message"]


def link_replies(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Link each message to the one it replies to and strip its quoted lines.

    Returns ``conv_id``, ``position``, ``turn``, ``role``, ``reply_to``, ``depth``, ``quote_level`` and ``text``.

    A message's parent is the earlier turn in its conversation that it quotes at the lowest quote level. Ties go to
    the most quoted text, then to the latest turn. A quote must match a whole line or paragraph, ignoring case,
    whitespace and line wrapping. Without a match, ``reply_to`` is null and the message starts a thread at depth 0.
    Positions are zero-based, with threads ordered by turn and each message before its replies.

    Rows are deduplicated, and messages with the same turn are ordered by hash. Null conversation ids form one
    conversation, null turns sort last, null roles stay null and null text is treated as empty. Quote-only messages
    are kept with empty text. Extra columns are ignored, and empty input returns no rows.
    """
    conversation = struct(col(conversation_col).alias("conv_id"))
    columns = (
        conversation,
        col(turn_col).cast("long"),
        col(role_col),
        coalesce(text_col, lit("")),
    )
    parsed = _parse_messages(
        messages.select(*columns).toDF("conversation", "turn", "role", "text")
    )
    parsed = materialize_as_table(parsed.dropDuplicates(_MESSAGE_KEY))
    tree = materialize_as_table(
        parsed.select(*_MESSAGE_KEY, "time").join(
            _find_parents(parsed), _MESSAGE_KEY, "left"
        )
    )
    return (
        parsed.join(tree.select(*_MESSAGE_KEY, "reply_to"), _MESSAGE_KEY)
        .join(_depth_first_order(tree), _MESSAGE_KEY)
        .select(
            "conversation.conv_id",
            "position",
            "turn",
            "role",
            "reply_to",
            "depth",
            "quote_level",
            "text",
        )
    )


def format_chats(linked_messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Format ``link_replies`` output as chat transcripts: ``<|role|>``, a newline and the text for each message.

    Returns ``conv_id``, ``part``, the ``turns`` in reading order, their ``reply_to`` and the ``text``. Conversations
    are split into parts of at most ``part_messages`` messages. A null role is rendered as ``unknown``.
    """
    rendered = concat(
        lit("<|"), coalesce("role", lit("unknown")), lit("|>\n"), "text"
    ).alias("text")
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", rendered))
    ).alias("messages")
    parts = linked_messages.groupBy(
        "conv_id", expr(f"position DIV {part_messages} AS part")
    ).agg(sorted_messages)
    text = array_join("messages.text", "\n").alias("text")
    return parts.select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        "messages.reply_to",
        text,
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``text`` and its hashed ``passages`` (lines and paragraphs) at every level."""
    lines = col("lines")

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        words = trim(
            regexp_replace(
                lower(regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")),
                r"\s{2,}|[^\S ]",
                " ",
            )
        )
        return struct(level.alias("level"), words.alias("words"), line.alias("raw"))

    def prepend_separator(line: Column, index: Column) -> Column:
        """Prefix a line with a tab if it continues a paragraph, otherwise with a newline and its quote level."""
        previous = get(lines, index - 1)
        is_continuation = (
            (previous.level == line.level) & (previous.words != "") & (line.words != "")
        )
        return concat(
            when(is_continuation, "\t").otherwise(
                concat(lit("\n"), line.level, lit(" "))
            ),
            line.words,
        )

    def parse_paragraph(joined: Column) -> Column:
        level = substring_index(joined, " ", 1)
        words = substr(joined, instr(joined, " ") + 1)
        return when(
            joined.contains("\t"),
            build_passage(level.cast("int"), replace(words, lit("\t"), lit(" "))),
        )

    def build_passage(level: Column, words: Column) -> Column:
        return struct(
            level.alias("level"),
            xxhash64(words).alias("passage"),
            length(words).alias("length"),
        )

    non_empty_lines = F.filter(lines, lambda line: line.words != "")
    line_passages = transform(
        non_empty_lines, lambda line: build_passage(line.level, line.words)
    )
    joined_lines = array_join(transform(lines, prepend_separator), "")
    paragraph_passages = array_compact(
        transform(split(joined_lines, "\n"), parse_paragraph)
    )
    unquoted_text = array_join(F.filter(lines, lambda line: line.level == 0).raw, "\n")
    return messages.withColumn(
        "lines", transform(split("text", r"\r\n|\r|\n"), parse_line)
    ).select(
        "conversation",
        xxhash64(to_json(struct("turn", "role")), "text").alias("message"),
        coalesce("turn", lit(2**63 - 1)).alias("time"),
        "turn",
        "role",
        btrim(unquoted_text, lit("\n")).alias("text"),
        array_max(lines.level).alias("quote_level"),
        concat(line_passages, paragraph_passages).alias("passages"),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message with a matched quote, attributing each passage to its earliest author."""
    passages = parsed.select(*_MESSAGE_KEY, "time", inline("passages"))
    earliest_author = F.min(struct("time", "message")).alias("author")
    authors = (
        passages.filter("level = 0")
        .groupBy("conversation", "passage")
        .agg(earliest_author)
    )
    return (
        lookup_join(
            passages.filter("level > 0"), authors, ["conversation", "passage"], "inner"
        )
        .filter("author.time < time")
        .groupBy(*_MESSAGE_KEY, "level", "author")
        .agg(F.sum("length").alias("length"))
        .groupBy(_MESSAGE_KEY)
        .agg(F.max(struct(-col("level"), "length", "author")).alias("best"))
        .selectExpr(
            *_MESSAGE_KEY,
            "best.author.message AS parent",
            "best.author.time AS reply_to",
        )
    )


def _depth_first_order(tree: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` in a depth-first traversal of its conversation.

    The Euler tour has one entry and one exit event per message, each pointing to its predecessor. Pointer jumping
    doubles the distance covered in each iteration while summing the entries and exits it skips.
    """
    state = IterationState()
    events, num_unresolved = state.save(_build_euler_tour(tree), count("before"))
    while num_unresolved:
        predecessors = events.selectExpr(
            "conversation",
            "stop AS before",
            "struct(before, entries, exits) AS earlier",
        )
        jumped = events.filter("before IS NOT NULL").join(
            predecessors, ["conversation", "before"]
        )
        jumped = jumped.selectExpr(
            "conversation",
            "stop",
            "earlier.before",
            "entries + earlier.entries",
            "exits + earlier.exits",
        )
        events, num_unresolved = state.save(
            events.filter("before IS NULL").union(jumped), count("before")
        )
    entries = events.filter("stop.enters")
    return entries.selectExpr(
        "conversation",
        "stop.message",
        "entries - 1 AS position",
        "entries - exits - 1 AS depth",
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each message's entry and exit events (``stop``), each linked to its predecessor (``before``)."""

    def build_event_key(message_col: str, is_entry: bool) -> Column:
        return expr(
            f"IF({message_col} IS NULL, NULL, struct({message_col} AS message, {is_entry} AS enters))"
        )

    def build_event(is_entry: bool, predecessor: Column) -> Column:
        counts = lit(is_entry).cast("long").alias("entries"), lit(not is_entry).cast(
            "long"
        ).alias("exits")
        return struct(
            build_event_key("message", is_entry).alias("stop"),
            predecessor.alias("before"),
            *counts,
        )

    latest_first = struct(bitwise_not("time"), bitwise_not("message")).alias(
        "latest_first"
    )
    siblings = tree.select(
        *_MESSAGE_KEY,
        "parent",
        struct("conversation", "parent").alias("family"),
        latest_first,
    )
    siblings = with_position_and_next_value(
        siblings, ["family"], ["latest_first"], "message"
    )
    latest_siblings = siblings.filter("position = 1")
    last_replies = latest_siblings.selectExpr(
        "conversation", "parent AS message", "message AS last_reply"
    )
    entry_event = build_event(
        True,
        coalesce(build_event_key("next_value", False), build_event_key("parent", True)),
    )
    exit_event = build_event(
        False,
        coalesce(
            build_event_key("last_reply", False), build_event_key("message", True)
        ),
    )
    return siblings.join(last_replies, _MESSAGE_KEY, "left").select(
        "conversation", inline(array(entry_event, exit_event))
    )
