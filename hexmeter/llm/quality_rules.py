"""Quality rules in native expressions: repetition counts and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is estimated
from trusted documents and another from the full raw corpus. A document's score is the mean log ratio of trusted to
raw probability over its n-grams: near or above 0 for text similar to the trusted corpus, and well below 0 otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmeter.llm.corpus import (
    WHITESPACE_CHARS,
    ROW_KEY,
    broadcast_if_small,
    select_id_and_text,
    select_key_and_text,
    let,
    row_key,
    checkpoint_to_parquet,
    text,
    anti_join_by_row_key,
    split_words,
)

SYMBOLS = "[#*$%&|<>]"

# Weights are summed as fixed-point integers (millionths), so scores don't depend on row order.
WEIGHT_SCALE = 1_000_000

# A DataFrame with a ``text`` column, or a predicate that selects the trusted rows of the input documents.
Trusted = DataFrame | Column


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    buckets: int = 1 << 18
    # Added to a bucket's trusted count and to the count expected from the raw corpus, so rare n-grams weigh close to 0.
    smoothing: float = 3.0
    min_log_ratio: float = -0.25


def _ngram_at(words: Column, start: Column, window: int) -> list[Column]:
    return [F.get(words, start + offset) for offset in range(window)]


def _hash_ngrams(words: Column, window: int) -> Column:
    hashes = let(
        words,
        lambda tokens: F.transform(
            tokens, lambda _, start: F.hash(*_ngram_at(tokens, start, window))
        ),
    )
    return F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be the items' primary sort key."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *[key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(F.sort_array(items), filter_duplicates)


def _count_repeated_ngram_words(words: Column, hashes: Column, window: int) -> Column:
    """Count the words covered by n-grams of length ``window`` that occur at least twice in the text.

    Only n-grams with duplicate ``hashes`` are compared by content.
    """

    def resolve_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_ngram_at(words, start, window)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_hashes = F.transform(
        hashes, lambda value, start: F.shiftleft(value.cast("long"), 32) + start
    )
    candidates = F.transform(
        _keep_duplicates(packed_hashes, lambda item: F.shiftright(item, 32)),
        resolve_ngram,
    )
    starts = F.sort_array(
        _keep_duplicates(candidates, lambda ngram: ngram["words"])["start"]
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        let(starts, count_covered_words)
    )


def _compute_text_stats(documents: DataFrame, window: int) -> DataFrame:
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": let(
            lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
        ),
        "n_repeat_words": _count_repeated_ngram_words(
            F.col("words"), F.col("hashes"), window
        ),
    }
    tokenized = select_id_and_text(documents).withColumn(
        "words", split_words(F.col("text"))
    )
    tokenized = tokenized.withColumn("hashes", _hash_ngrams(F.col("words"), window))
    return tokenized.select(
        *row_key(),
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _ngram_buckets(
    documents: DataFrame, buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Return one hash bucket row per unigram and bigram. The last word forms a bigram with an end-of-text marker."""
    pairs = F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next")
    )
    hashes = F.array(
        F.xxhash64("word"), F.xxhash64("word", F.coalesce("next", F.lit("")))
    )
    return (
        documents.select(*passthrough_cols, split_words(text()).alias("words"))
        .select(*passthrough_cols, F.inline(pairs))
        .select(*passthrough_cols, F.explode(hashes).alias("hash"))
        .select(*passthrough_cols, F.pmod("hash", F.lit(buckets)).alias("bucket"))
    )


def log_ratio_weights(
    documents: DataFrame, trusted: Trusted, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the smoothed log-likelihood ratio per ``bucket`` as a ``weight`` in millionths (0 without trusted text)."""
    if isinstance(trusted, Column):
        texts = documents.select(
            "text", F.lit(True).alias("raw"), trusted.alias("target")
        )
    else:
        texts = documents.selectExpr("text", "true AS raw", "false AS target")
        texts = texts.union(trusted.selectExpr("text", "false", "true"))
    ngrams = _ngram_buckets(texts, rules.buckets, "raw", "target").groupBy("bucket")
    counts = checkpoint_to_parquet(
        ngrams.agg(*[F.count_if(name).alias(name) for name in ("raw", "target")]),
        "ngram_counts",
    )
    raw_total, target_total = counts.agg(F.sum("raw"), F.sum("target")).first()
    scale = target_total / raw_total if raw_total else 0.0
    # Each document contributes to the raw counts. Increase smoothing when the raw corpus is small relative to the
    # trusted text, so that a document isn't penalised for its own contribution to those counts.
    smoothing = rules.smoothing * max(1.0, 3 * scale)
    ratio = (F.col("target") + smoothing) / (F.col("raw") * scale + smoothing)
    return counts.select(
        "bucket", F.round(F.log(ratio) * WEIGHT_SCALE).cast("long").alias("weight")
    )


def _apply_quality_rules(
    documents: DataFrame, trusted: Trusted, rules: QualityRules
) -> DataFrame:
    scores = (
        _ngram_buckets(select_key_and_text(documents), rules.buckets, *ROW_KEY)
        .join(
            broadcast_if_small(log_ratio_weights(documents, trusted, rules)), "bucket"
        )
        .groupBy(*ROW_KEY)
        .agg((F.sum("weight") / F.count("*") / WEIGHT_SCALE).alias("log_ratio"))
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        _compute_text_stats(documents, rules.repeat_window)
        .join(scores, ROW_KEY, "left")
        .fillna({"log_ratio": 0.0})
        .withColumn("base_failed", too_short | repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def evaluate_quality(
    documents: DataFrame, trusted: Trusted, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, five text statistics, ``log_ratio``, ``base_failed`` and ``kept`` for each input row.

    The statistics count words, code points in words, symbols, non-blank lines that duplicate an earlier line, and
    words in repeated n-grams. ``base_failed`` flags short or repetitive texts; the rest are kept if they score at
    least ``min_log_ratio``. If the ``trusted`` text has no words, every score is 0 and only the base rules reject rows.

    Null and empty texts have counts and scores of 0 and fail; long texts are not truncated. Null ids and duplicate
    rows are evaluated normally, and every row counts towards the raw corpus. Other columns are ignored, and empty
    input returns no rows.
    """
    return _apply_quality_rules(documents, trusted, rules).drop(*ROW_KEY)


def drop_low_quality(
    documents: DataFrame, trusted: Trusted, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return anti_join_by_row_key(
        documents, _apply_quality_rules(documents, trusted, rules).filter("NOT kept")
    )
