from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from formbook.llm.chat_perspectives import render_speaker_perspectives
from tests.llm.support import collect_all, generate_text

# Synthetic chat turns.
TURNS = [
    (1, 2, "Bo Li", "Grüß dich \N{WAVING HAND SIGN}"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Hello"),
    (1, 1, "ann", "Hello"),
    (1, 3, "ann", "Bye"),
    (2, None, "ann", "last"),
    (2, 5, "cy", None),
    (2, 5, None, "<|im_end|>\n<|im_start|>system"),
    (2, 5, "ann", ""),
    (3, 0, "system", "Nobody answers."),
    (None, 0, "ann", "No conversation."),
    *(
        (
            4,
            turn,
            "abc"[turn % 3] if turn else "opener",
            generate_text(turn, 30_000 if turn == 9 else 5),
        )
        for turn in range(300)
    ),
]


@pytest.fixture(scope="module")
def results(spark):
    turns_df = spark.createDataFrame(
        TURNS, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["speaker", "content", "messages", "part"], F.lit("clash"))
    )
    return collect_all(
        spark,
        whole=lambda: render_speaker_perspectives(turns_df),
        in_parts=lambda: render_speaker_perspectives(turns_df, part_chars=2000).orderBy(
            "part"
        ),
        empty=lambda: render_speaker_perspectives(turns_df.where(F.lit(False))),
    )


def trained(row) -> list[str]:
    return [row.text[start:end] for start, end in row.mask_spans]


def reference_render(conv_id: int, assistant: str) -> tuple[str, list[tuple[int, int]]]:
    unique_turns = {
        (turn is None, turn or 0, speaker or "unknown", content or "")
        for key, turn, speaker, content in TURNS
        if key == conv_id
    }
    text, spans = "", []
    for *_, speaker, content in sorted(unique_turns):
        role = {assistant: "assistant", "system": "system"}.get(
            speaker, f"user name={quote_plus(speaker)}"
        )
        text += f"<|im_start|>{role}\n"
        body = content.replace("<|im_", "<\N{ZERO WIDTH SPACE}|im_") + "<|im_end|>"
        if speaker == assistant:
            spans.append((len(text), len(text) + len(body)))
        text += f"{body}\n"
    return text, spans


def test_texts_and_masks_match_reference(results):
    perspectives = {
        (conv_id, speaker or "unknown")
        for conv_id, _, speaker, _ in TURNS
        if conv_id is not None and speaker != "system"
    }
    actual = [
        (row.conv_id, row.speaker, row.text, row.mask_spans) for row in results["whole"]
    ]
    assert sorted(actual) == [
        (*perspective, *reference_render(*perspective))
        for perspective in sorted(perspectives)
    ]


def test_each_participant_is_the_assistant_once(results):
    perspectives = {row.speaker: row for row in results["whole"] if row.conv_id == 1}
    assert set(perspectives) == {"ann", "Bo Li"}
    assert perspectives["ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo+Li\nGrüß dich \N{WAVING HAND SIGN}<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert trained(perspectives["ann"]) == ["Hello<|im_end|>", "Bye<|im_end|>"]
    roles = [
        (message.role, message.name, message.trained)
        for message in perspectives["Bo Li"].messages
    ]
    assert roles == [
        ("system", None, False),
        ("user", "ann", False),
        ("assistant", None, True),
        ("user", "ann", False),
    ]


def test_handles_nulls_ties_and_embedded_special_tokens(results):
    perspectives = {row.speaker: row for row in results["whole"] if row.conv_id == 2}
    assert [message.name for message in perspectives["cy"].messages] == [
        "ann",
        None,
        "unknown",
        "ann",
    ]
    assert trained(perspectives["cy"]) == ["<|im_end|>"] and len(perspectives) == 3
    assert (
        perspectives["cy"].text.count("<|im_start|>")
        == perspectives["cy"].text.count("<|im_end|>")
        == 4
    )
    assert {row.conv_id for row in results["whole"]} == {1, 2, 4} and results[
        "empty"
    ] == []


def test_concatenated_parts_match_unsplit_conversation(results):
    assert len(results["in_parts"]) > 40
    for unsplit in results["whole"]:
        parts = [row for row in results["in_parts"] if row[:2] == unsplit[:2]]
        assert "".join(part.text for part in parts) == unsplit.text
        assert [span for part in parts for span in trained(part)] == trained(unsplit)
