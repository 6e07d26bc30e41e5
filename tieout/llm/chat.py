"""Format chat data by perspective rotation: a conversation with n participants yields n training examples.

In each example, one participant takes the assistant role and the others become named users. The loss mask covers
only that participant's messages.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_union,
    coalesce,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lag,
    last,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tieout.functions.columns import ascending, col, make_struct
from tieout.llm.arrays import let, prefix_scan
from tieout.llm.text import null_to_empty
from tieout.plans.hot_groups import find_hot_groups
from tieout.plans.lookup import join_on_keys
from tieout.plans.running import sliced_running_totals, running_total

UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 250_000
TURN_OVERHEAD_CHARS = 32
TURN_SORT_COLUMNS = ["turn", "speaker", "text"]
ZERO_WIDTH_SPACE = "\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering chat turns. Defaults to ChatML.

    A turn is rendered as `start`, the role, the name (users only), a newline, the text, `end` and `between`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    between: str = "\n"
    before_name: str = " name="

    def defuse(self, text: Column) -> Column:
        """Escape turn markers with a zero-width space so message content cannot open or close a turn."""
        for marker in filter(None, (self.start, self.end)):
            first_char_pattern = f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            text = regexp_replace(text, first_char_pattern, "$0" + ZERO_WIDTH_SPACE)
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_speakers: Sequence[str] = ("system",),
    part_chars: int = PART_CHARS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one example per part and participant, with the id, `part`, `speaker`, `n_turns`, `text` and `loss_spans`.

    Loss spans are end-exclusive code point ranges covering each of the speaker's messages and its end marker.
    `system_speakers` keep the `system` role and never become the assistant, so system-only conversations yield no rows.

    Conversations longer than roughly `part_chars` are split into parts at turn boundaries, so a very large one is never
    collected into a single row. Every part is rendered for every participant in the conversation, with no spans for a
    participant who has no turns in it. Later parts are prefixed with the opening system turns, the latest system turn
    and the preceding turn. These context turns count towards `n_turns` but get no span, so each turn contributes to the
    loss only once.

    Turns are ordered by turn number (nulls last), then by speaker and text. Duplicate rows are dropped. A null speaker
    becomes `unknown`, null text becomes an empty string, and rows with a null id form a single conversation.
    """
    if part_chars < 1:
        raise ValueError(f"A part needs at least one character, not {part_chars}")
    normalized_df = turns.select(
        col(id_col).alias("id"),
        col(turn_col).alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        null_to_empty(col(text_col)).alias("text"),
    )
    system_speakers_array = lit(list(system_speakers)).cast("array<string>")
    perspectives_df = _split_conversations(
        normalized_df, part_chars, system_speakers_array
    ).withColumn("speaker", explode("participants"))
    turns = concat("context", "turns")
    messages = transform(
        turns,
        lambda turn, index: _render_message(
            turn,
            index >= size("context"),
            F.col("speaker"),
            system_speakers_array,
            template,
        ),
    )
    return perspectives_df.select(
        F.col("id").alias(id_col),
        "part",
        "speaker",
        size(turns).alias("n_turns"),
        inline(
            array(
                let(
                    messages,
                    lambda bound_messages: _build_training_example(
                        bound_messages, template
                    ),
                )
            )
        ),
    )


def _split_conversations(
    turns_df: DataFrame, part_chars: int, system_speakers: Column
) -> DataFrame:
    """Return the ordered `turns` of each `part`, with the columns added by `_with_context`.

    Regular conversations need a single shuffle; very large ones (hot keys) need more.
    """
    turn_chars = (length("text") + length("speaker") + TURN_OVERHEAD_CHARS).cast(
        "bigint"
    )

    def group_into_parts(running_totals_df: DataFrame) -> DataFrame:
        offsets_df = running_totals_df.withColumn(
            "offset", running_total("chars") - F.col("chars")
        )
        grouped_turns = offsets_df.groupBy(
            "id", floor(F.col("offset") / part_chars).alias("part")
        )
        return grouped_turns.agg(
            sort_array(collect_list(struct("offset", "speaker", "text"))).alias("turns")
        )

    def with_running_length(conversations_df: DataFrame) -> DataFrame:
        deduplicated_df = (
            conversations_df.repartition("id")
            .distinct()
            .withColumn("chars", turn_chars)
        )
        turn_window = Window.partitionBy("id").orderBy(*ascending(TURN_SORT_COLUMNS))
        return deduplicated_df.withColumn(
            "chars_so_far", F.sum("chars").over(turn_window)
        )

    hot_groups = find_hot_groups(turns_df, ["id"], TURN_SORT_COLUMNS)
    if not hot_groups:
        return _with_context(
            group_into_parts(with_running_length(turns_df)), system_speakers
        )
    hot_totals_df = sliced_running_totals(
        turns_df.filter(hot_groups.is_hot),
        ["id"],
        TURN_SORT_COLUMNS,
        {"chars": F.max(turn_chars)},
        hot_groups,
    )
    regular_parts_df = group_into_parts(
        with_running_length(turns_df.filter(~hot_groups.is_hot))
    )
    hot_parts_df = group_into_parts(hot_totals_df)
    # For a hot conversation, only the speakers and potential context turns are shuffled to a single task.
    hot_context_df = (
        _with_context(hot_parts_df, system_speakers).drop("turns").hint("merge")
    )
    return _with_context(regular_parts_df, system_speakers).unionByName(
        join_on_keys(hot_parts_df, hot_context_df, ["id", "part"], "inner")
    )


def _with_context(parts_df: DataFrame, system_speakers: Column) -> DataFrame:
    """Add the whole conversation's `participants` and the earlier turns that each part repeats as `context`."""
    is_system = transform(
        "turns", lambda turn: array_contains(system_speakers, turn["speaker"])
    )
    system_turns = F.filter(
        "turns", lambda turn: array_contains(system_speakers, turn["speaker"])
    )
    summary_cols = {
        "speakers": array_except("turns.speaker", system_speakers),
        "leading": F.slice(
            "turns", 1, array_position(array_append(is_system, False), False) - 1
        ),
        "instruction": try_element_at(system_turns, lit(-1)),
        "closing": element_at("turns", -1),
    }
    part_window = Window.partitionBy("id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    conversation_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_opening_part = (
        coalesce(F.max(size("speakers")).over(preceding_window), lit(0)) == 0
    )
    annotated_df = parts_df.withColumns(summary_cols).withColumn(
        "opening", when(is_opening_part, F.col("leading"))
    )

    latest_turns = array(
        last("instruction", ignorenulls=True).over(preceding_window),
        lag("closing").over(part_window),
    )
    context = array_union(
        flatten(collect_list("opening").over(preceding_window)),
        array_compact(latest_turns),
    )
    participants = array_distinct(
        flatten(collect_set("speakers").over(conversation_window))
    )
    return annotated_df.select(
        "id",
        "part",
        "turns",
        context.alias("context"),
        participants.alias("participants"),
    )


def _render_message(
    turn: Column,
    is_new_turn: Column,
    assistant: Column,
    system_speakers: Column,
    template: ChatTemplate,
) -> Column:
    is_assistant = turn["speaker"] == assistant
    speaker_name = template.defuse(regexp_replace(turn["speaker"], r"\s", "_"))
    role = (
        when(is_assistant, "assistant")
        .when(array_contains(system_speakers, turn["speaker"]), "system")
        .otherwise(concat(lit("user" + template.before_name), speaker_name))
    )
    return make_struct(
        head=concat(lit(template.start), role, lit("\n")),
        body=concat(template.defuse(turn["text"]), lit(template.end)),
        is_learned=is_assistant & is_new_turn,
    )


def _build_training_example(messages: Column, template: ChatTemplate) -> Column:
    def get_loss_span(message: Column, end_offset: Column) -> Column:
        span_end = end_offset - len(template.between)
        return when(
            message["is_learned"],
            make_struct(start=span_end - length(message["body"]), end=span_end),
        )

    rendered_turns = transform(
        messages,
        lambda message: concat(message["head"], message["body"], lit(template.between)),
    )
    spans = zip_with(
        messages,
        prefix_scan(transform(rendered_turns, lambda turn: length(turn))),
        get_loss_span,
    )
    return make_struct(
        text=array_join(rendered_turns, ""),
        loss_spans=F.filter(spans, lambda span: span.isNotNull()),
    )
