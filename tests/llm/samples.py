"""Synthetic test data and plain Python helpers that share no code with the library."""

from __future__ import annotations

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "row",
    "words",
    "start",
    "end",
    "bucket",
    "seed",
    "fingerprint",
    "root",
    "first",
    "count",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "one"),
    (904, "naïve 語 \U0001f600 nbsp \x00nul ▁mark É́ <|endoftext|> </s>"),
    (None, "a row without an id but with a few more words in it"),
    (None, None),
    (905, "this very row occurs twice in the table of documents here"),
    (905, "this very row occurs twice in the table of documents here"),
    (906, "two different texts share this one id with each other"),
    (906, "and here is the other text under the very same id"),
    (-3, "a negative id is an id like any other one is"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / rank for rank in range(1, vocab_size + 1)], k=num_words
    )
    return " ".join(
        f"w{word_id}" + "é" * (word_id % 3 == 1) + "longsuffix" * (word_id % 7 == 2)
        for word_id in word_ids
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def generate_overlapping_rows(
    seed: int, num_rows: int, passage_length: int
) -> list[tuple[int, str]]:
    """Generate overlapping documents from random slices of a few shared passages, joined by varied whitespace."""
    rng = random.Random(seed)
    passages = [words(generate_prose(seed + i, passage_length)) for i in range(4)]
    rows = []
    for doc_id in rng.sample(range(num_rows), num_rows):
        parts = [
            generate_prose(rng.randrange(10**6), rng.randrange(passage_length // 2))
        ]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(passage_length // 2)
            parts.append(
                " ".join(
                    rng.choice(passages)[start : start + rng.randrange(passage_length)]
                )
            )
        rng.shuffle(parts)
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(parts)))
    return rows
