"""Tests for chat formatting and turn spans. All chat turns are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgersieve.llm.chat import format_conversations, locate_turns, audit_conversations
from ledgersieve.llm.chat_templates import (
    Turn,
    instruct_template,
    parse_turns,
    unescape,
)
from tests.llm.samples import collect_by_key

FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]",
    "[REPLY] ",
    "[ROLE]",
    "[/ROLE]",
    "[\\INST]",
    "/s>",
    *"<[\\ \n{}é",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)
CHAT = [
    Turn("user", "a"),
    Turn("assistant", "hm|a"),
    Turn("user", " b "),
    Turn("assistant", "so|bye"),
]


def get_span_texts(rendering):
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    rendering = locate_turns(instruct_template, turns)
    assert list(parse_turns(rendering.text)) == turns and not rendering.rewrites_history
    assert [unescape(text) for text in get_span_texts(rendering)] == [
        turn.text for turn in turns
    ]
    assert [
        list(parse_turns(rendering.text[span.start : span.end]))
        for span in rendering.spans
    ] == [[t] for t in turns]


def test_locates_turns_when_template_transforms_text():
    rendering = locate_turns(
        lambda turns: "".join(f"<{t.role}>{t.text.strip().upper()}\n" for t in turns),
        CHAT,
    )
    assert (
        get_span_texts(rendering) == ["A", "HM|A", "B", "SO|BYE"]
        and not rendering.rewrites_history
    )


def test_detects_history_rewrites_and_locates_turns():
    def render_without_prior_reasoning(turns):
        stripped_turns = [Turn(role, text.split("|")[-1]) for role, text in turns[:-1]]
        return "".join(f"<{role}>{text}" for role, text in [*stripped_turns, turns[-1]])

    def render_last_exchange(turns):
        return instruct_template(turns[-2:])

    def render_with_end_marker(turns):
        return instruct_template(turns) + "<end>"

    expected = {
        render_without_prior_reasoning: ["a", "a", " b ", "so|bye"],
        render_last_exchange: ["", "", " b ", "so|bye"],
        render_with_end_marker: [turn.text for turn in CHAT],
    }
    for template, texts in expected.items():
        rendering = locate_turns(template, CHAT)
        assert rendering.rewrites_history and get_span_texts(rendering) == texts


def test_edge_case_rows_and_long_conversations_round_trip(table):
    long_conversation = [
        (7, n // 3, ["assistant", "tool", "user"][n % 3], f"</s>{n}") for n in range(41)
    ]
    conversations = {
        1: [
            (1, 0, "system", None),
            (1, 1, None, "x"),
            (1, 2, "assistant", "😀" * 50_000),
            (1, None, "user", "last"),
        ],
        2: [(2, 0, "assistant", "same")] * 24,
        3: [(3, 5, "user", "")],
        7: long_conversation,
        None: [(None, *row[1:]) for row in long_conversation[:9]],
    }
    turns_df = table(sum(conversations.values(), [])[::-1], "conversations").withColumn(
        "part", lit("old")
    )
    parts_df = format_conversations(turns_df, turns_per_part=8)
    rows = sorted(parts_df.collect(), key=lambda row: row.part)
    audit_rows = collect_by_key(audit_conversations(parts_df), "conv_id")
    assert (
        max(len(row.spans) for row in rows) == 8
        and audit_rows.keys() == conversations.keys()
    )
    for conv_id, input_rows in conversations.items():
        expected_turns = [
            Turn(role or "", text or "") for _, _, role, text in input_rows
        ]
        full_text = instruct_template(expected_turns)
        assistant_text = "".join(
            t.text for t in expected_turns if t.role == "assistant"
        )
        assert "".join(row.text for row in rows if row.conv_id == conv_id) == full_text
        assert audit_rows[conv_id][1:] == (
            len(expected_turns),
            sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected_turns).encode()
            ).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            len(full_text),
            False,
        )
