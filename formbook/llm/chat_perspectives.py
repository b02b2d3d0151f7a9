"""Chat formatting with perspective rotation: one training text per participant in a conversation.

In each participant's text, their own messages get the assistant role and are included in the loss, while other
participants appear as named users. Only built-in Spark expressions are used. A conversation too long for one row
is split at message boundaries into parts that concatenate to the full text, so it is never collected in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import text_or_empty
from formbook.operators.relational import alias_columns, with_join_hint
from formbook.operators.running import with_running_sums
from formbook.workspace import materialize, materialize_with_count

UNKNOWN_SPEAKER = "unknown"
# Fixed size added to each message's text length, which bounds the number of messages per part.
MESSAGE_OVERHEAD = 64
_MESSAGE_SORT_KEYS = ["unnumbered", "turn", "speaker", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, `` name=`` and the speaker (users only), a newline, the text, ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        """Render a message's header. Names are URL-encoded so that they cannot break out of the header line."""
        name = F.concat(F.lit("name="), F.url_encode(message["name"]))
        return F.concat(
            F.lit(self.start), F.concat_ws(" ", message["role"], name), F.lit("\n")
        )

    def body(self, message: Column) -> Column:
        """Render a message's text and end marker. Markers inside the text are escaped with a zero-width space."""
        content = message["content"]
        for marker in (self.start, self.end):
            content = F.replace(
                content,
                F.lit(marker),
                F.lit(marker[:1] + "\N{ZERO WIDTH SPACE}" + marker[1:]),
            )
        return F.concat(content, F.lit(self.end))


def _chunk_conversations_per_speaker(
    messages_df: DataFrame, part_chars: int
) -> DataFrame:
    """Return one row per ``conv_id``, ``part`` and conversation ``speaker``, with the part's sorted ``messages``."""
    message_size = F.length("content") + MESSAGE_OVERHEAD
    sorted_messages = F.sort_array(F.collect_set(F.struct(*_MESSAGE_SORT_KEYS))).alias(
        "messages"
    )
    sizes_df = messages_df.groupBy("conv_id").agg(F.sum(message_size).alias("total"))
    long_ids_df, n_long = materialize_with_count(
        sizes_df.where(F.col("total") > part_chars).select("conv_id")
    )

    short_df = (
        messages_df.join(with_join_hint(long_ids_df, n_long), "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_messages)
    )
    speaker = F.explode(F.array_distinct("messages.speaker")).alias("speaker")
    short_parts_df = short_df.select(
        "conv_id", F.lit(0).cast("long").alias("part"), "messages", speaker
    )
    if not n_long:
        return short_parts_df

    long_df = messages_df.join(
        with_join_hint(long_ids_df, n_long), "conv_id", "left_semi"
    ).distinct()
    long_df = materialize(
        long_df.repartitionByRange("conv_id", *_MESSAGE_SORT_KEYS).withColumn(
            "stretch", F.spark_partition_id()
        )
    )
    cumulative_df = with_running_sums(
        long_df, ["conv_id"], F.col("stretch"), _MESSAGE_SORT_KEYS, reached=message_size
    )
    long_parts_df = cumulative_df.groupBy(
        "conv_id", F.floor((F.col("reached") - message_size) / part_chars).alias("part")
    ).agg(sorted_messages)
    return short_parts_df.unionByName(
        long_parts_df.join(
            materialize(long_df.select("conv_id", "speaker").distinct()), "conv_id"
        )
    )


def _to_speaker_perspective(
    speaker: Column, system_speakers: Sequence[str], message: Column
) -> Column:
    is_own_message = message["speaker"] == speaker
    role = (
        F.when(is_own_message, "assistant")
        .when(message["speaker"].isin(*system_speakers), "system")
        .otherwise("user")
    )
    name = F.when(role == "user", message["speaker"])
    return F.struct(
        *alias_columns(
            turn=message["turn"],
            role=role,
            name=name,
            content=message["content"],
            trained=is_own_message,
        )
    )


def _render_message(template: ChatTemplate, message: Column) -> Column:
    return F.struct(
        *alias_columns(
            header=template.header(message),
            body=template.body(message),
            trained=message["trained"],
        )
    )


def _compute_loss_mask_spans(rendered_messages: Column, separator: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["header"])
        end = start + F.length(message["body"])
        spans = F.when(
            message["trained"],
            F.array_append(
                acc["spans"], F.struct(*alias_columns(start=start, end=end))
            ),
        )
        return F.struct(
            *alias_columns(
                offset=end + len(separator), spans=spans.otherwise(acc["spans"])
            )
        )

    initial_state = F.struct(
        *alias_columns(
            offset=F.lit(0), spans=F.array().cast("array<struct<start: int, end: int>>")
        )
    )
    return F.aggregate(rendered_messages, initial_state, accumulate_spans)["spans"]


def render_speaker_perspectives(
    turns_df: DataFrame,
    *,
    speaker_column: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render each conversation in ``turns_df`` (``conv_id``, ``turn``, a speaker, ``text``) once per participant.

    Messages are sorted by ``turn`` (nulls last), speaker and text, and deduplicated on those columns. Null text
    is treated as empty, a null speaker becomes ``UNKNOWN_SPEAKER``, and rows with a null ``conv_id`` are dropped.
    ``system_speakers`` keep the system role and get no perspective, so a system-only conversation produces no
    rows, as does an empty input. Individual messages are never split. Other columns are ignored.

    Returns:
        One row per ``conv_id``, ``speaker`` and ``part``. Parts hold about ``part_chars`` characters and are numbered
        from 0, with gaps after oversized messages. Each row has the ``messages`` with rotated roles, the rendered
        ``text``, and ``mask_spans``: the half-open code point ranges of ``text`` to train on, which cover the
        speaker's own messages and their end markers.
    """
    speaker = F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER))
    message_columns = alias_columns(
        unnumbered="turn IS NULL", turn="turn", speaker=speaker, content=text_or_empty()
    )
    parts_df = _chunk_conversations_per_speaker(
        turns_df.where("conv_id IS NOT NULL").select("conv_id", *message_columns),
        part_chars,
    )

    rotated_messages = F.transform(
        "messages",
        lambda message: _to_speaker_perspective(
            F.col("speaker"), system_speakers, message
        ),
    )
    perspectives_df = parts_df.where(
        ~F.col("speaker").isin(*system_speakers)
    ).withColumn("messages", rotated_messages)
    rendered_messages = F.transform(
        "messages", lambda message: _render_message(template, message)
    )
    message_texts = F.transform(
        "pieces",
        lambda message: F.concat(
            message["header"], message["body"], F.lit(template.separator)
        ),
    )
    output_columns = alias_columns(
        text=F.array_join(message_texts, ""),
        mask_spans=_compute_loss_mask_spans(F.col("pieces"), template.separator),
    )
    return perspectives_df.withColumn("pieces", rendered_messages).select(
        "conv_id", "speaker", "part", "messages", *output_columns
    )
