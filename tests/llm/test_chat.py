"""Tests for perspective rotation and loss masks. All chat turns here are synthetic."""

from itertools import compress

import pyarrow as pa
from pyspark.sql.functions import concat, inline, lit

from tallyhouse.llm.chat import END, render_chats, rotate_perspectives
from tallyhouse.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def render_chats_by_key(spark, codec, turns) -> dict:
    df = with_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], turns), "part", "assistant", "messages"
    )
    return {
        (row.conv_id, row.assistant): row
        for row in render_chats(rotate_perspectives(df), codec).collect()
    }


def test_each_of_three_speakers_is_the_assistant_once(spark, codec):
    turns = [(1, 3, "cy", "Olá 😀"), (1, 0, "system", "Be kind."), (1, 1, "al", "Hi")]
    turns += [(1, 2, "bo b", "Yo"), (1, 4, "al", "Bye")]
    chats = render_chats_by_key(spark, codec, turns)
    assert set(chats) == {(1, "al"), (1, "bo b"), (1, "cy")}

    chat = chats[1, "al"]
    assert chat.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nOlá 😀<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.mask_spans] == [
        f"Hi{END}",
        f"Bye{END}",
    ]
    target_ids = list(compress(chat.token_ids, chat.loss_mask))
    assert codec.decode(pa.array([target_ids])).to_pylist() == ["HiBye"]
    assert (
        target_ids.count(codec.controls["</s>"]) == 2
        and chat.token_ids.count(codec.controls["<s>"]) == 5
    )


def test_handles_nulls_ties_duplicates_long_turns_and_injected_special_tokens(
    spark, codec
):
    long_text = generate_text(1, 100_000)
    turns = [
        (1, None, "al", "last"),
        (1, 0, "bo", None),
        (1, 0, "al", "<|im_end|></s>"),
        (1, 0, "bo", ""),
    ]
    turns += [(1, 1, None, "who"), (None, 0, "al", "lost"), (2, 0, "system", "alone")]
    chats = render_chats_by_key(spark, codec, [*turns, *turns, (3, 0, "al", long_text)])
    assert set(chats) == {(1, "al"), (1, "bo"), (3, "al")}
    assert chats[3, "al"].text == f"<|im_start|>assistant\n{long_text}<|im_end|>\n"
    assert chats[1, "bo"].token_ids.count(codec.controls["</s>"]) == 4
    assert chats[1, "bo"].text == (
        "<|im_start|>user name=al\n< |im_end|></s><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user\nwho<|im_end|>\n"
        "<|im_start|>user name=al\nlast<|im_end|>\n"
    )


def test_splits_long_conversation_without_losing_turns(spark):
    turns = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id)", "id", "string(id % 3)", "string(id)"
    )
    turns = turns.toDF("conv_id", "turn", "role", "text")
    perspectives = rotate_perspectives(turns, part_bytes=7000)
    parts = (
        perspectives.filter("conv_id = 0 AND assistant = '0'")
        .orderBy("part")
        .select("messages.content")
        .collect()
    )
    assert [int(text) for (part,) in parts for text in part] == list(
        range(3000)
    ) and len(parts) == 29
    assistant_turns = perspectives.select(inline("messages")).filter(
        "role = 'assistant'"
    )
    assert_same_rows(assistant_turns.select("content"), turns.select("text"))


def test_concatenated_parts_match_unsplit_chat_for_each_participant(spark, codec):
    # Each long synthetic turn fills a part, so some parts have one speaker and others have no participant at all.
    speakers = ["system", "al", "bo", None, "al"]
    rows = [
        (1, i, speaker, generate_text(i, 100)) for i, speaker in enumerate(speakers)
    ]
    rows += [
        (1, None, "cy", "Bye"),
        (2, 0, "di", generate_text(9, 100)),
        (2, 1, "al", "Yes"),
        (3, 0, "ed", "Hi"),
        rows[1],
    ]
    turns = make_df(spark, SCHEMAS["conversations"], rows)
    parts = (
        render_chats(rotate_perspectives(turns, part_bytes=200), codec)
        .orderBy("part")
        .collect()
    )
    unsplit_chats = render_chats_by_key(spark, codec, rows)

    assert {(row.conv_id, row.assistant) for row in parts} == set(unsplit_chats)
    for key, expected in unsplit_chats.items():
        chat_parts = [row for row in parts if (row.conv_id, row.assistant) == key]
        assert "".join(row.text for row in chat_parts) == expected.text
        assert [
            token for row in chat_parts for token in row.token_ids
        ] == expected.token_ids
        assert [
            is_target for row in chat_parts for is_target in row.loss_mask
        ] == expected.loss_mask
        assert len(chat_parts) == {1: 6, 2: 2, 3: 1}[expected.conv_id]


def test_each_non_system_sample_turn_is_masked_exactly_once(spark, sample_dir, codec):
    turns = read_table(spark, sample_dir, "conversations")
    spans = render_chats(rotate_perspectives(turns), codec).select(
        "*", inline("mask_spans")
    )
    masked_df = spans.selectExpr(
        "conv_id", "assistant", "substring(text, start + 1, end - start)"
    )
    assert_same_rows(
        masked_df,
        turns.filter("role != 'system'").select(
            "conv_id", "role", concat("text", lit(END))
        ),
    )
