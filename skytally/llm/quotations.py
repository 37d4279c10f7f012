"""Thread email and forum messages into chats by matching quoted text, using only built-in Spark functions.

The input table has ``message_id`` (an integer), ``sent`` (any orderable type), ``author`` and ``text``.
Reply headers are not required: a reply is detected from the passages it quotes with ``>`` markers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.columns import union_by_name, with_columns_no_inline
from skytally.operators.ranking import rank_within_group
from skytally.operators.skew import salted_join, skew_join
from skytally.session import get_skew_threshold
from skytally.workspace import Materializer, materialize_to_parquet, working_tables

_SPACED_QUOTE_PATTERN = r"(?md)(?:^|\G)[ \t]*+>"

# Matches a line that ends in "wrote:" and is followed by a deeper quote level.
_ATTRIBUTION_PATTERN = r"(?md)^(>*+).*wrote:[ \t]*\n(?=(?:>*[ \t]*\n)?\1>)"


def link_replies(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Find each message's parent and its position in its conversation.

    Returns ``message_id``, ``author``, ``parent_id``, ``conversation_id`` (the root message), ``depth``, ``turn``
    and ``content``, the text without quotes and attribution lines. Turns are numbered from 0 by depth and then
    by time, so every reply follows its parent.

    Quotes are matched against whole messages, and against their paragraphs and lines of at least ``min_chars``
    characters, ignoring case, whitespace and line wraps. A passage is attributed to the first message that contains
    it unquoted. The parent is the earlier message quoted at the shallowest level; if it is missing, a deeper level
    links to the next ancestor. Within a level, the rarest passage is preferred, then the longest, then the latest.

    Messages are ordered by ``sent``, nulls last, and then by id. A message with no matching quote starts a new
    conversation. Null text is treated as empty, and there is no limit on text length. Rows without an id are dropped,
    and duplicate ids keep the first row by time, text and author. Other columns are ignored, and an empty
    table produces no rows.
    """
    spark = messages.sparkSession
    with working_tables(spark, "quotations") as materialize:
        parsed = materialize(
            _parse_messages(_deduplicate_messages(messages), min_chars)
        )
        parent_links = parsed.select("message_id").join(
            _find_parents(parsed, materialize), "message_id", "left"
        )
        resolved = materialize(
            _resolve_conversations(materialize(parent_links), materialize).join(
                parsed.select("message_id", "order"), "message_id"
            )
        )
        ranked = rank_within_group(
            resolved,
            ["conversation_id"],
            [F.col("depth"), F.col("order")],
            get_skew_threshold(spark, resolved.count()),
        )
        turn = (F.col("position") - 1).alias("turn")
        threads = ranked.join(
            parsed.select("message_id", "author", "content"), "message_id"
        )
        return materialize_to_parquet(
            threads.select(
                "message_id",
                "author",
                "parent_id",
                "conversation_id",
                "depth",
                turn,
                "content",
            ),
            "threads",
        )


def format_chats(threads: DataFrame, max_turns: int = 64) -> DataFrame:
    """Group the output of :func:`link_replies` into rows of ``conversation_id``, ``part`` and ordered ``messages``.

    A conversation with more than ``max_turns`` messages is split into several parts, numbered from 0.
    """
    message = F.struct(
        "turn", "message_id", "parent_id", F.col("author").alias("role"), "content"
    )
    parts = threads.groupBy(
        "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
    )
    return parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    message_id = F.col("message_id").cast("long").alias("message_id")
    sort_key = F.struct(F.isnull("sent").alias("undated"), "sent", message_id).alias(
        "order"
    )
    first_row = F.min(
        F.struct(sort_key, F.coalesce("text", F.lit("")).alias("text"), "author")
    ).alias("first")
    valid_messages = messages.filter(F.col("message_id").isNotNull())
    return (
        valid_messages.groupBy(message_id)
        .agg(first_row)
        .select("message_id", "first.*")
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Extract each message's unquoted ``content`` and the hashed ``passages`` of each quote level (0 is unquoted)."""
    text = F.regexp_replace(
        F.replace("text", F.lit("\r\n"), F.lit("\n")), _SPACED_QUOTE_PATTERN, ">"
    )
    lines = F.split(F.regexp_replace(text, _ATTRIBUTION_PATTERN, ""), "\n")
    messages = with_columns_no_inline(
        messages, {"lines": F.transform(lines, _parse_quoted_line)}
    )
    messages = with_columns_no_inline(
        messages, {"levels": F.sort_array(F.array_distinct("lines.level"))}
    )
    normalized_texts = F.transform(
        "levels", lambda level: _normalize_text(_text_at_quote_level(level))
    )
    messages = with_columns_no_inline(messages, {"squeezed": normalized_texts})

    def extract_level_passages(level: Column, index: Column) -> Column:
        return _extract_passages(
            level, F.get("squeezed", index), F.get("squeezed", index + 1), min_chars
        )

    content = F.trim(
        F.regexp_replace(_text_at_quote_level(F.lit(0)), r"\n{3,}", "\n\n"),
        F.lit(" \t\n"),
    )
    passages = F.flatten(F.transform("levels", extract_level_passages))
    return messages.select(
        "message_id",
        "order",
        "author",
        content.alias("content"),
        passages.alias("passages"),
    )


def _parse_quoted_line(line: Column) -> Column:
    body = F.ltrim(line, F.lit(">"))
    return F.struct(
        (F.octet_length(line) - F.octet_length(body)).alias("level"), body.alias("body")
    )


def _text_at_quote_level(level: Column) -> Column:
    """Return the text at one quote level. Lines at other levels are blanked so that they act as paragraph breaks."""
    return F.array_join(
        F.transform(
            "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
        ),
        "\n",
    )


def _normalize_text(text: Column) -> Column:
    for space in " \t\N{NO-BREAK SPACE}":
        text = F.replace(text, F.lit(space))
    return F.lower(text)


def _extract_passages(
    level: Column, text: Column, quoted_text: Column, min_chars: int
) -> Column:
    """Hash a level's full text, each of its paragraphs and lines, and its full text combined with the text it quotes.

    The combined hash distinguishes identical replies, such as "Thanks", to different messages.
    """

    def remove_newlines(passage: Column) -> Column:
        return F.replace(passage, F.lit("\n"))

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            level.alias("level"),
            F.xxhash64(passage).alias("hash"),
            F.octet_length(passage).alias("size"),
        )

    full_text = F.nullif(remove_newlines(text), F.lit(""))
    fragments = F.concat(
        F.transform(F.split(text, "\n\n"), remove_newlines), F.split(text, "\n")
    )
    full_passages = F.array_compact(
        F.array(
            full_text, F.concat(full_text, F.lit("\n"), remove_newlines(quoted_text))
        )
    )
    long_fragments = F.filter(
        fragments, lambda fragment: F.length(fragment) >= min_chars
    )
    return F.transform(F.array_union(full_passages, long_fragments), hash_passage)


def _find_parents(parsed: DataFrame, materialize: Materializer) -> DataFrame:
    passages = parsed.select("message_id", "order", F.inline("passages"))
    is_unquoted = F.col("level") == 0
    originals = passages.groupBy("hash").agg(
        F.min(F.when(is_unquoted, F.col("order"))).alias("original"),
        F.count_if(is_unquoted).alias("owners"),
        F.count_if(~is_unquoted).alias("quotes"),
    )
    originals = materialize(
        originals.filter((F.col("owners") > 0) & (F.col("quotes") > 0))
    )
    matches = salted_join(
        passages.filter(~is_unquoted),
        originals,
        ["hash"],
        "quotes",
        F.col("message_id"),
    )
    match_priority = F.struct(-F.col("level"), -F.col("owners"), "size", "original")
    earlier_matches = matches.filter(F.col("original") < F.col("order"))
    return earlier_matches.groupBy("message_id").agg(
        F.max(match_priority)["original"]["message_id"].alias("parent_id")
    )


def _resolve_conversations(
    parent_links: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``conversation_id`` and ``depth`` by pointer jumping, doubling the distance covered in each iteration.

    All messages in a conversation end up pointing to its root, so a skew join spreads large conversations over tasks.
    """
    is_root = F.isnull("parent_id")
    current = parent_links.withColumns(
        {
            "ancestor": F.coalesce("parent_id", "message_id"),
            "depth": (~is_root).cast("long"),
            "finished": is_root,
        }
    )
    resolved_dfs = []
    while not (unresolved := current.filter(~F.col("finished"))).isEmpty():
        ancestors = union_by_name([*resolved_dfs, current]).select(
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "depth", "finished").alias("above"),
        )
        resolved_dfs.append(current.filter("finished"))
        depth = (F.col("depth") + F.col("above.depth")).alias("depth")
        joined = skew_join(
            unresolved, ancestors, ["ancestor"], spread_by=F.col("message_id")
        )
        current = materialize(
            joined.select(
                "message_id", "parent_id", "above.ancestor", depth, "above.finished"
            )
        )
    return (
        union_by_name([*resolved_dfs, current])
        .drop("finished")
        .withColumnRenamed("ancestor", "conversation_id")
    )
