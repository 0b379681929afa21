"""Build training examples from conversations, one from each participant's perspective.

Each example is the dialogue in ChatML with one speaker as the assistant and the others as named users. The loss mask
covers only that speaker's turns, so each participant turn contributes to the loss exactly once across all examples.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    list_array,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    broadcast_model,
)
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.llm.viterbi import PieceCodec
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.storage.parquet import write_table

SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>"
_START_PIECE, _END_PIECE = "<s>", "</s>"
_TURN_OVERHEAD = 64
_BYTES_PER_BATCH = 4 << 20
_RENDERED_SCHEMA = "text string, mask_spans array<struct<start:long,end:long>>, token_ids array<int>, loss_mask array<boolean>"


def rotate_perspectives(turns: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Return one row per conversation, ``part`` and ``assistant``, with ``messages`` from that perspective.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and ``role`` (the speaker's name). Every speaker except ``system`` is
    a participant. Each message has a ``role`` (system, assistant or user), a ``name`` (users only) and ``content``.

    Conversations larger than ``part_bytes`` are split at turn boundaries into parts of about that size to bound task
    memory. Each participant gets every part, including those in which they have no turns, so concatenating their parts
    in order reproduces the full dialogue.

    Turns are ordered by number (nulls last), then by speaker and text. Null text is treated as empty. A turn with a
    null speaker becomes an unnamed user message and is excluded from the loss. Exact duplicates are removed, turns with
    a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turns = filter_not_null(turns, "conv_id").select(
        "conv_id", "turn", "role", null_to_empty("text").alias("text")
    )

    def to_message(turn: Column) -> Column:
        speaker = turn["role"]
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == col("assistant"), "assistant")
            .otherwise("user")
        )
        name = when(role == "user", speaker)
        return struct(
            role.alias("role"), name.alias("name"), turn["text"].alias("content")
        )

    return _build_perspectives(turns, part_bytes).select(
        "conv_id", "part", "assistant", transform("turns", to_message).alias("messages")
    )


def render_chats(perspectives: DataFrame, codec: PieceCodec) -> DataFrame:
    """Render :func:`rotate_perspectives` rows as ``text`` with ``mask_spans`` and ``token_ids`` with ``loss_mask``.

    Spans are zero-based, end-exclusive code point ranges. The spans and the mask cover assistant content and its end
    markers. Token IDs use the model's ``<s>`` and ``</s>`` control tokens as markers, which content can never encode to.
    Markers inside content or names are escaped with a space after ``<``, and whitespace in names becomes ``_``.
    """
    codec_broadcast = broadcast_model(perspectives.sparkSession, codec)

    def escape_markers(text: Column) -> Column:
        return regexp_replace(text, r"<(?=\|im_(start|end)\|>)", "< ")

    def prepare_message(message: Column) -> Column:
        name = regexp_replace(escape_markers(message["name"]), r"\s", "_")
        return struct(
            concat(concat_ws(" name=", message["role"], name), lit("\n")).alias(
                "header"
            ),
            escape_markers(message["content"]).alias("content"),
            (message["role"] == "assistant").alias("is_own"),
        )

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.binary_length(
                    batch["messages"].flatten().field("content")
                ).to_numpy()
                + _TURN_OVERHEAD
            )
            for start, stop in split_by_weight(
                np.diff(lengths_to_offsets(sizes)[_message_offsets(batch["messages"])]),
                _BYTES_PER_BATCH,
            ):
                chunk = batch.slice(start, stop - start)
                rendered = [
                    *_render_text(chunk["messages"]),
                    *_render_tokens(chunk["messages"], codec_broadcast.value),
                ]
                yield pa.record_batch(
                    [*chunk.drop_columns("messages").columns, *rendered], schema.names
                )

    key_cols = ["conv_id", "part", "assistant"]
    schema = StructType(
        [*perspectives.select(key_cols).schema, *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    return perspectives.select(
        *key_cols, transform("messages", prepare_message).alias("messages")
    ).mapInArrow(render, schema)


def _build_perspectives(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each ``part`` with its ``turns``, once per ``assistant``. Only long conversations need a sort and join."""
    turn_bytes = octet_length("text") + _TURN_OVERHEAD
    long_conversations = write_table(
        turns.groupBy("conv_id")
        .agg(F.sum(turn_bytes).alias("bytes"))
        .filter(col("bytes") > part_bytes)
    )
    if long_conversations.isEmpty():
        return _build_unsplit_perspectives(turns)
    long_conv_turns, short_conv_turns = (
        balanced_join(turns, long_conversations, "conv_id", how)
        for how in ("semi", "anti")
    )
    turns_with_offsets = with_running_totals(
        long_conv_turns.distinct(),
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        {"end": turn_bytes},
    )
    parts = _collect_turns(
        turns_with_offsets, floor((col("end") - turn_bytes) / part_bytes)
    )
    speakers = long_conv_turns.filter(col("role") != SYSTEM).select(
        "conv_id", col("role").alias("assistant")
    )
    return _build_unsplit_perspectives(short_conv_turns).unionByName(
        balanced_join(parts, write_table(speakers.distinct()), "conv_id")
    )


def _build_unsplit_perspectives(turns: DataFrame) -> DataFrame:
    participants = array_distinct(
        F.filter("turns.role", lambda speaker: speaker != SYSTEM)
    )
    return _collect_turns(turns, lit(0).cast("long")).withColumn(
        "assistant", explode(participants)
    )


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Collect distinct ``turns`` into a sorted array for each conversation and ``part``."""
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    sorted_turns = sort_array(collect_set(turn)).alias("turns")
    return turns.withColumn("part", part).groupBy("conv_id", "part").agg(sorted_turns)


def _message_offsets(chats: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(chats.value_lengths().to_numpy())


def _render_text(chats: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    message_offsets, (headers, contents, is_assistant) = (
        _message_offsets(chats),
        chats.flatten().flatten(),
    )
    rendered = pc.binary_join_element_wise(START, headers, contents, END + "\n", "")
    char_offsets = lengths_to_offsets(pc.utf8_length(rendered).to_numpy())
    chat_starts = np.repeat(
        char_offsets[message_offsets[:-1]], np.diff(message_offsets)
    )
    content_starts = (
        char_offsets[:-1]
        - chat_starts
        + len(START)
        + pc.utf8_length(headers).to_numpy()
    )
    spans = pa.StructArray.from_arrays(
        [content_starts, char_offsets[1:] - chat_starts - 1], ["start", "end"]
    ).filter(is_assistant)
    span_offsets = lengths_to_offsets(is_assistant.to_numpy(zero_copy_only=False))[
        message_offsets
    ]
    return pc.binary_join(list_array(message_offsets, rendered), ""), list_array(
        span_offsets, spans
    )


def _render_tokens(
    chats: pa.ListArray, codec: PieceCodec
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return token IDs and loss masks, encoding headers and content separately so no token crosses a mask boundary."""
    message_offsets, (headers, contents, is_assistant) = (
        _message_offsets(chats),
        chats.flatten().flatten(),
    )
    headers = codec.encode(headers)
    contents = codec.encode(contents, continuing=True)
    header_sizes = headers.value_lengths().to_numpy()
    content_sizes = contents.value_lengths().to_numpy()
    token_offsets = lengths_to_offsets(header_sizes + content_sizes + 2)
    content_starts = token_offsets[:-1] + 1 + header_sizes

    token_ids = np.full(token_offsets[-1], codec.controls[_END_PIECE], np.int32)
    token_ids[token_offsets[:-1]] = codec.controls[_START_PIECE]
    token_ids[concat_ranges(token_offsets[:-1] + 1, header_sizes)] = headers.flatten()
    token_ids[concat_ranges(content_starts, content_sizes)] = contents.flatten()
    loss_mask = np.zeros(len(token_ids), bool)
    loss_mask[
        concat_ranges(
            content_starts,
            (content_sizes + 1) * is_assistant.to_numpy(zero_copy_only=False),
        )
    ] = True
    return list_array(token_offsets[message_offsets], token_ids), list_array(
        token_offsets[message_offsets], loss_mask
    )
