"""Render multi-speaker conversations as chat training text, once from each participant's perspective.

Each participant in turn takes the assistant role, and all others are rendered as named users:

    <|im_start|>user name=Ana
    Shall we bat first?<|im_end|>
    <|im_start|>assistant
    Yes, the pitch is dry.<|im_end|>

The loss mask covers the assistant's text and its end token, so each participant message is trained on exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.llm.words import null_to_empty
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_running_aggregates,
    split_large_groups,
    running_sum,
)

START, END = "<|im_start|>", "<|im_end|>"


def render_chats_per_participant(
    messages: DataFrame,
    speaker_column: str = "role",
    system_speaker: str = "system",
    segment_turns: int = 512,
) -> DataFrame:
    """Render rows of (conv_id, turn, speaker, text) once for every participant.

    Returns rows of (conv_id, perspective, segment, n_turns, text, mask), where `mask` lists the (start, end) spans
    of `text` to train on, as zero-based code point offsets. A conversation longer than `segment_turns` is split into
    numbered segments that concatenate to the full text, so that no task holds all of it. Text is never truncated.

    Messages are ordered by turn (nulls last), with ties broken by speaker and text. Duplicate rows are dropped, null
    text is treated as empty, and rows with a null `conv_id` form one conversation. System messages keep their role in
    every perspective, and a message with a null speaker is rendered as an unnamed user; neither is included in the
    loss mask. A conversation with only such messages is rendered once, with a null perspective. Special tokens in a
    text or name are escaped with a backslash to prevent turn injection.
    """
    normalized_messages = messages.select(
        struct("conv_id").alias("conversation"),
        "turn",
        col(speaker_column).cast("string").alias("speaker"),
        null_to_empty("text").alias("text"),
    )
    order_by = [asc_nulls_last("turn"), "speaker", "text"]
    blocks = split_large_groups(
        normalized_messages.distinct(), ["conversation"], order_by, normalized_messages
    )
    segments = (
        with_running_aggregates(
            blocks, ["conversation"], order_by, place=running_sum(lit(1))
        )
        .groupBy(
            "conversation", expr(f"int(place DIV {segment_turns})").alias("segment")
        )
        .agg(
            sort_array(
                collect_list(
                    struct(
                        "place", "speaker", _escape_special_tokens("text").alias("text")
                    )
                )
            ).alias("turns")
        )
    )
    speakers = normalized_messages.filter(col("speaker") != system_speaker).selectExpr(
        "conversation", "speaker AS perspective"
    )
    perspective_segments = skew_safe_join(
        segments, speakers.distinct(), ["conversation"]
    )
    rendered = perspective_segments.withColumn(
        "turns", transform("turns", lambda turn: _render_turn(turn, system_speaker))
    )
    return rendered.select(
        "conversation.conv_id",
        "perspective",
        "segment",
        size("turns").alias("n_turns"),
        expr(
            r"array_join(transform(turns, turn -> turn.header || turn.body || '\n'), '') AS text"
        ),
        _build_loss_mask(col("turns")).alias("mask"),
    )


def _escape_special_tokens(text: Column | str) -> Column:
    return replace(text, lit("<|im_"), lit(r"<\|im_"))


def _render_turn(turn: Column, system_speaker: str) -> Column:
    speaker = turn["speaker"]
    is_assistant = coalesce(speaker == col("perspective"), lit(False))
    name = concat(
        lit("name="), _escape_special_tokens(regexp_replace(speaker, r"\R", " "))
    )
    role = when(is_assistant, "assistant").when(speaker == system_speaker, "system")
    header = concat(
        lit(START), role.otherwise(concat_ws(" ", lit("user"), name)), lit("\n")
    )
    return struct(
        header.alias("header"),
        concat(turn["text"], lit(END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _build_loss_mask(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_own"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_value = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
