"""Round-trip tests for conversation formatting. All turns and files are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatpulse.llm.chat_format import (
    PARTS_SCHEMA,
    digest_conversations,
    format_conversations,
    text_parts,
)
from chatpulse.llm.chat_template import TurnFormatter, TokenCosts, parse_turns
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids, with_clashing_columns

ADVERSARIAL_FRAGMENTS = "<s> </s> [INST] [/INST] [ROLE] [SAYS] <|image_0|> </ s> [ & &lt; amp; lsqb; 😀".split()
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=4).map(
    "".join
)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def part(kind, **fields):
    return {"kind": kind, **fields}


def make_text_turns(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(turns).withColumn("parts", text_parts("text"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(roles, st.lists(adversarial_texts, max_size=3)), max_size=4))
def test_text_cannot_inject_turns_or_placeholders(turns):
    formatter = TurnFormatter(TokenCosts())
    for role, texts in turns:
        formatter.visit_turn(role, [part("text", text=text) for text in texts])
    assert list(parse_turns(formatter.text())) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert "<|" not in formatter.text()


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        part("text", text="See"),
        part("image", uri="a.png", width=57, height=28),
        None,
    ]
    user_parts += [
        part("audio", uri="b.wav", seconds=2.5),
        part("document", uri="c.pdf", pages=3),
    ]
    assistant_parts = [
        part("text", text="A"),
        part("image"),
        part("text", text="B"),
        part(None, uri="d"),
    ]
    assistant_parts += [part("audio", seconds=float("nan"))]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    )
    (example,) = format_conversations(turns).collect()

    assert example.text == (
        "[INST]See<|image_0|><|audio_1|><|document_2|>[/INST]"
        "<s>A<|image_3|>B<|file_4|><|audio_5|></s>[ROLE]tool[SAYS][/ROLE]"
    )
    token_counts = [
        (attachment.uri, attachment.tokens) for attachment in example.attachments
    ]
    assert token_counts[:3] == [("a.png", 3), ("b.wav", 63), ("c.pdf", 768)]
    assert token_counts[3:] == [(None, 256), ("d", 256), (None, 256)]
    for index, attachment in enumerate(example.attachments):
        assert (
            example.text[attachment.start : attachment.end]
            == f"<|{attachment.kind}_{index}|>"
        )
    assert [example.text[start:end] for start, end in example.loss_spans] == ["A", "B"]
    text_segments = ["[INST]See", "[/INST]<s>A", "B", "</s>[ROLE]tool[SAYS][/ROLE]"]
    assert (
        example.n_tokens == sum(len(token_ids(text)) for text in text_segments) + 1602
    )


@pytest.mark.parametrize("limits", [{}, {"section_turns": 3, "example_characters": 30}])
def test_digests_match_source_regardless_of_split_limits(spark, limits):
    speakers = ["user", "assistant", None, "assistant"]
    long_conversation = [
        (1, turn, speakers[turn % 4], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS * 2, -4)
    ]
    tied_turns = [(None, 0, "assistant", "a"), (None, 0, "assistant", "b</s>")] * 2
    conversations = [
        long_conversation,
        sorted(tied_turns) + [(None, None, "user", "last")],
        [(2, 5, "user", "hi")],
    ]
    expected = []
    for rows in conversations:
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        assistant_text = "".join(
            text or "" for _, _, role, text in rows if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (rows[0][0], len(rows), digests[0], len(assistant_text), digests[1])
        )

    examples = format_conversations(
        make_text_turns(spark, sum(conversations, [])[::-1]), **limits
    )
    assert_rows_equal(
        [row[:5] for row in collect_rows(digest_conversations(examples))], expected
    )
    assert max(collect_rows(examples, "n_turns")) <= (limits.get("section_turns", 128),)


def test_empty_input_produces_no_examples(spark):
    assert (
        digest_conversations(format_conversations(make_text_turns(spark, []))).count()
        == 0
    )
