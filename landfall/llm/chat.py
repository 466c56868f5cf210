"""Reconstruct conversations from event logs and render them, using only built-in functions.

An event is a row (conv_id, seq, message_id, turn, kind, role, text). `seq` orders the events of a
message, and `turn` is the message's position in its conversation. The event kinds are:

    message      starts the message with this text
    delta        appends this streamed text to the message
    edit         replaces the message's text with this text
    regenerate   discards the message's text and restarts with this text

Other kinds are ignored, and duplicate events count once. Null texts and roles default to empty
strings; a message takes the last non-null role of its events. A null `seq` sorts first, a null
`turn` sorts last, and null ids are treated as regular keys. Among events with the same `seq`,
deltas sort last, ordered by text. Messages that share a turn are ordered by role, then text.
Other columns are ignored, and an empty log produces no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    floor,
    length,
    lit,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from landfall.llm.chat_template import BEGIN, TURN_END, escape, format_turn_header
from landfall.operators.hot_keys import HotKeys

DELTA = "delta"
REPLACING_KINDS = ("message", "edit", "regenerate")

# Maximum sequence numbers folded at once, and maximum turns per rendered row.
EVENTS_PER_FOLD = 4096
TURNS_PER_PART = 256

_MESSAGE_KEY = ("conv_id", "turn", "message_id")


def format_conversations(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve and render the final messages as (conv_id, part, formatted, loss_spans).

    A regular conversation is shuffled once, and all steps run in the same task. A hot key, with
    too many events for one task, is instead shuffled by each step's finer-grained key.
    """
    events = events.select(*_MESSAGE_KEY, "seq", "kind", "role", "text")

    def format_events(df: DataFrame) -> DataFrame:
        return render_messages(resolve_final_messages(df), trained_role, turns_per_part)

    hot_keys = HotKeys.of(events, ["conv_id"])
    if not hot_keys.tasks:
        return format_events(events.repartition("conv_id"))
    regular, skewed = hot_keys.split(events)
    return format_events(regular.repartition("conv_id")).unionByName(
        format_events(skewed)
    )


def resolve_final_messages(
    events: DataFrame, events_per_fold: int = EVENTS_PER_FOLD
) -> DataFrame:
    """Apply each message's events and return (conv_id, turn, message_id, role, text).

    Consecutive changes fold into a single change, so long streams are aggregated in two stages:
    first within buckets of sequence numbers, then across the buckets.
    """
    change = struct(
        "seq",
        (col("kind") == DELTA).alias("appends"),
        coalesce("text", lit("")).alias("text"),
        "role",
    )
    seq_bucket = floor(col("seq") / events_per_fold).alias("stretch")
    changes = events.where(col("kind").isin(DELTA, *REPLACING_KINDS)).select(
        *_MESSAGE_KEY, seq_bucket, change.alias("change")
    )
    folded = _fold_changes(
        _fold_changes(changes, *_MESSAGE_KEY, "stretch"), *_MESSAGE_KEY
    )
    role = coalesce("change.role", lit("")).alias("role")
    return folded.select(*_MESSAGE_KEY, role, "change.text")


def render_messages(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages (conv_id, turn, role, text) as (conv_id, part, formatted, loss_spans).

    A conversation is one `<s>` followed by its parts in order; `merge_conversation_parts`
    concatenates them. Loss spans (start, end) are zero-based code point offsets into `formatted`
    and cover the trained role's texts.
    """
    last_part = lit(2**63 - 1)
    turn_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turns = (
        messages.select("conv_id", "turn", "role", "text")
        .fillna({"role": "", "text": ""})
        .withColumn("part", coalesce(floor(col("turn") / turns_per_part), last_part))
        .withColumn("place", row_number().over(turn_window))
        .withColumn("body", escape(col("text")))
        .withColumn("header", format_turn_header(col("role")))
    )
    body_span = _make_span(length("header"), length("header") + length("body"))
    rendered = turns.select(
        "conv_id",
        "part",
        "place",
        concat("header", "body", lit(TURN_END)).alias("formatted"),
        array_compact(array(when(col("role") == trained_role, body_span))).alias(
            "loss_spans"
        ),
    )
    return _concat_formatted_pieces(rendered, ["conv_id", "part"], "place")


def merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Merge each conversation's parts into a single row (conv_id, formatted, loss_spans)."""
    return _concat_formatted_pieces(parts, ["conv_id"], "part", BEGIN)


def _fold_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Reduce each group's changes, in sequence order, to a single equivalent change."""
    log = col("log")
    replace_pos_from_end = array_position(reverse(log["appends"]), False).cast("int")
    append_only = replace_pos_from_end == 0
    effective_changes = when(append_only, log).otherwise(
        F.slice(log, -replace_pos_from_end, size(log))
    )
    change = struct(
        element_at(log, -1)["seq"].alias("seq"),
        append_only.alias("appends"),
        array_join(effective_changes["text"], "").alias("text"),
        try_element_at(array_compact(log["role"]), lit(-1)).alias("role"),
    )
    logs = changes.groupBy(*keys).agg(sort_array(collect_set("change")).alias("log"))
    return logs.select(*keys, change.alias("change"))


def _concat_formatted_pieces(
    pieces: DataFrame, keys: list[str], order_col: str, prefix: str = ""
) -> DataFrame:
    """Concatenate each group's formatted pieces in order, shifting their loss spans to match."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_length = coalesce(F.sum(length("formatted")).over(window), lit(0))
    offset = col("preceding") + len(prefix)
    shifted_spans = transform(
        "loss_spans", lambda span: _make_span(span.start + offset, span.end + offset)
    )
    piece = struct(order_col, "formatted", shifted_spans.alias("loss_spans"))
    return (
        pieces.withColumn("preceding", preceding_length)
        .groupBy(*keys)
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            *keys,
            concat(lit(prefix), array_join("pieces.formatted", "")).alias("formatted"),
            flatten("pieces.loss_spans").alias("loss_spans"),
        )
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
