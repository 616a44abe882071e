from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hexmeter.llm.chat import (
    ChatCodec,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from hexmeter.llm.queries import get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.samples import generate_prose

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<",
    "/s>",
    "\\",
    " ",
    "\n",
    "ok",
    "語😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(tokenizer: str) -> ChatCodec:
    return ChatCodec(ChatTemplate(), Path(tokenizer).read_text("utf-8"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | TEXT_STRATEGY, TEXT_STRATEGY
        ),
        min_size=1,
        max_size=5,
    )
)
def test_special_tokens_are_escaped_and_loss_mask_matches_assistant_text(codec, turns):
    encoded = codec.encode(turns)
    ids = encoded["input_ids"].tolist()
    mask = encoded["loss_mask"].tolist()
    assert codec.parse(codec.decode(ids)) == turns
    special_tokens = codec.tokenizer.get_added_tokens_decoder()
    assert [
        special_tokens[token].content for token in ids if token in special_tokens
    ] == ["<s>", "<|says|>", "</s>"] * len(turns)
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert codec.learnt_text(ids, mask) == "".join(assistant_texts)
    assistant_ids = [
        token
        for text in assistant_texts
        for token in codec.tokenizer.encode(codec.escape(text)).ids
    ]
    assert [token for token, in_loss in zip(ids, mask) if in_loss] == assistant_ids


def test_handles_nulls_ties_duplicate_rows_and_long_texts(table, tokenizer):
    conversations = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", "</s>[INST] ok [/INST]"),
            (2, "assistant", " <\\/s> ok "),
        ],
        2: [
            (0, None, "who"),
            (0, "user", None),
            *[(1, "assistant", "a")] * 2,
            (None, "assistant", "z"),
        ],
        3: [
            (-1, "user", ""),
            (5000, "assistant", generate_prose(1, 30_000)),
            (9000, "assistant", None),
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = table(TURN_SCHEMA, *reversed(rows)).withColumns(
        dict.fromkeys(["section", "part", "formatted"], F.lit("clash"))
    )
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assistant_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    audit_df = audit_conversations(format_conversations(turns_df, tokenizer), tokenizer)
    assert_rows_equal(audit_df.select(*audit_df.columns[:5]), expected)


def test_concatenated_conversation_parts_match_unsplit_encoding(table, tokenizer):
    turns_df = table(
        TURN_SCHEMA,
        *(
            (1, turn, ["user", "assistant"][turn % 2], generate_prose(turn, 10))
            for turn in range(300)
        ),
    )
    (unsplit_row,) = format_conversations(turns_df, tokenizer).collect()
    parts = sorted(
        format_conversations(
            turns_df, tokenizer, section_turns=50, part_chars=900
        ).collect()
    )
    assert len({row.section for row in parts}) == 6 < len(parts)
    for column in ("formatted", "input_ids", "loss_mask"):
        assert [item for row in parts for item in row[column]] == list(
            unsplit_row[column]
        )


def test_empty_table(table, tokenizer):
    assert (
        audit_conversations(
            format_conversations(table(TURN_SCHEMA), tokenizer), tokenizer
        ).collect()
        == []
    )
