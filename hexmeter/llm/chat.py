"""Tokenize conversations and build a loss mask over the assistant messages.

Each conversation is rendered in full and encoded once, with character offsets. Assistant message spans are then
mapped to token spans by binary search, so the token ids exactly match those of the rendered text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from hexmeter.llm.batches import concat_ranges
from hexmeter.llm.corpus import cache_per_worker, text
from hexmeter.task_rows import Batches, rows_to_batches, rows_of

SEQUENCE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
    }
)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which each turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These markers, the ``reserved`` strings and the tokenizer's special tokens are *control strings*. A control string
    inside a role or text is escaped by inserting a backslash after its first character. If it already has backslashes
    there, one more is added, so escaping is reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learnt_role: str = "assistant"


class ChatCodec:
    """Encoder and decoder for a chat template. Markers are registered as special tokens, so no token spans one."""

    def __init__(self, template: ChatTemplate, tokenizer_json: str) -> None:
        self.template = template
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        markers = [template.turn_start, template.text_start, template.turn_end]
        self.tokenizer.add_special_tokens(markers)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the post-processor, which may trim whitespace from the offsets.
        self.tokenizer.post_processor = None
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        controls = sorted(
            {
                *template.reserved,
                *(token.content for token in added_tokens if token.special),
            }
        )
        first_chars = {control[0] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "control strings must be longer than a character and hold no other's first character"
            )
        lookarounds = "|".join(
            rf"(?<={re.escape(control[0])})(?=\\*{re.escape(control[1:])})"
            for control in controls
        )
        self.to_escape = re.compile(
            f"[{re.escape(''.join(sorted(first_chars)))}](?:{lookarounds})"
        )
        self.escaped = re.compile(rf"({self.to_escape.pattern})\\")
        self.turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, value: str) -> str:
        return self.to_escape.sub(r"\g<0>\\", value)

    def unescape(self, value: str) -> str:
        return self.escaped.sub(r"\1", value)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the character spans to include in the loss, in ascending order."""
        rendered_turns, spans, offset = [], [], 0
        for role, content in turns:
            header = (
                self.template.turn_start + self.escape(role) + self.template.text_start
            )
            body = self.escape(content)
            if role == self.template.learnt_role and body:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.template.turn_end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, turns: Iterable[Turn]) -> dict:
        formatted, spans = self.render(turns)
        encoding = self.tokenizer.encode(formatted, add_special_tokens=False)
        token_starts, token_ends = np.array(encoding.offsets).T
        starts = np.searchsorted(token_ends, spans[:, 0], "right")
        ends = np.searchsorted(token_starts, spans[:, 1])
        mask = np.zeros(len(encoding), bool)
        mask[concat_ranges(starts, ends - starts)] = True
        return {
            "formatted": formatted,
            "input_ids": np.array(encoding.ids, np.int32),
            "loss_mask": mask,
        }

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def parse(self, formatted: str) -> list[Turn]:
        return [
            (self.unescape(role), self.unescape(content))
            for role, content in self.turn.findall(formatted)
        ]

    def learnt_text(self, ids: list[int], mask: list[bool]) -> str:
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            self.unescape(self.decode(ids[start:end])) for start, end in loss_spans
        )


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str, template: ChatTemplate
) -> Callable[[], ChatCodec]:
    return cache_per_worker(
        spark, partial(ChatCodec, template), Path(tokenizer_path).read_text("utf-8")
    )


def _chunk_turns(rows: Iterable[dict], part_chars: int) -> Iterator[list[Turn]]:
    turns, length = [], 0
    for row in rows:
        if length >= part_chars:
            yield turns
            turns, length = [], 0
        turns.append((row["role"], row["text"]))
        length += len(row["role"]) + len(row["text"]) + 1
    yield turns


def _format_batches(
    batches: Batches, codec: Callable[[], ChatCodec], part_chars: int
) -> Batches:
    sequences = (
        {"conv_id": conv_id, "section": section, "part": part} | codec().encode(turns)
        for (conv_id, section), rows in groupby(
            rows_of(batches), itemgetter("conv_id", "section")
        )
        for part, turns in enumerate(_chunk_turns(rows, part_chars))
    )
    return rows_to_batches(sequences, SEQUENCE_SCHEMA)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into ``formatted`` text, ``input_ids`` and a ``loss_mask``.

    Each conversation produces one row unless it is too long for any context window. Each range of ``section_turns``
    turn numbers forms a ``section`` that can run in a separate task, and a new ``part`` starts at the first turn after
    ``part_chars`` characters. Markers are already token boundaries, so concatenating these rows in order gives exactly
    the encoding of the full conversation. Text is never truncated.

    Null texts and roles are treated as empty, null turns sort last, and null ids form one conversation. Rows with the
    same turn number, including duplicates, are all kept and ordered by role and text. Other columns are ignored, and
    empty input returns no rows.
    """
    normalized_turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.col("turn") / section_turns).cast("long").alias("section"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text()).alias("text"),
    )
    encode = partial(
        _format_batches,
        codec=_broadcast_codec(turns.sparkSession, tokenizer_path, template),
        part_chars=part_chars,
    )
    return (
        normalized_turns.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(encode, from_arrow_schema(SEQUENCE_SCHEMA))
    )


def _audit_conversation(sequences: Iterable[dict], codec: ChatCodec) -> dict:
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_loss_tokens"), 0
    )
    for ids, mask in map(itemgetter("input_ids", "loss_mask"), sequences):
        formatted = codec.decode(ids)
        loss_text = codec.learnt_text(ids, mask)
        turns = codec.parse(formatted)
        digests["turns_sha256"].update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        digests["loss_sha256"].update(loss_text.encode())
        for name, count in zip(
            counts, (len(turns), len(loss_text), len(formatted), len(ids), sum(mask))
        ):
            counts[name] += count
    return counts | {name: digest.hexdigest() for name, digest in digests.items()}


def _audit_batches(batches: Batches, codec: Callable[[], ChatCodec]) -> Batches:
    conversations = groupby(rows_of(batches), itemgetter("conv_id"))
    return rows_to_batches(
        (
            {"conv_id": conv_id} | _audit_conversation(rows, codec())
            for conv_id, rows in conversations
        ),
        AUDIT_SCHEMA,
    )


def audit_conversations(
    sequences: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums using only the token ids and loss masks a trainer receives.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. ``loss_sha256`` hashes the unescaped text
    selected by the loss mask. Hashing is sequential, so each conversation is streamed row by row through one task.
    """
    audit = partial(
        _audit_batches,
        codec=_broadcast_codec(sequences.sparkSession, tokenizer_path, template),
    )
    return (
        sequences.select("conv_id", "section", "part", "input_ids", "loss_mask")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .mapInArrow(audit, from_arrow_schema(AUDIT_SCHEMA))
    )
