"""Predefined queries that apply the text operators to a source's tables, with reference SQL for some results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.llm.corpus import broadcast_if_small, text, split_words
from hexmeter.llm.decontamination import find_contamination
from hexmeter.llm.quality_classifier import score_documents, train_classifier
from hexmeter.llm.quality_rules import evaluate_quality
from hexmeter.llm.sentence_pieces import encode_pieces
from hexmeter.llm.simhash import near_duplicate_groups
from hexmeter.llm.substring_dedup import remove_seen_windows
from hexmeter.llm.suffix_dedup import remove_repeated_bytes
from hexmeter.llm.token_files import read_token_files, write_token_files
from hexmeter.session import scratch_folder
from hexmeter.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_WORDS_SQL = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)"""


def _windows_sql(length: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onwards AS content FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    QUALIFY count(*) OVER onwards = {length})"""


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _read_texts_with_trust_flag(spark: SparkSession, source: str) -> DataFrame:
    trusted_ids = (
        read_table(spark, source, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS trusted")
        .distinct()
    )
    return _read_texts(spark, source).join(
        broadcast_if_small(trusted_ids), "doc_id", "left"
    )


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the source's documents that are labelled as high quality."""
    return _read_texts_with_trust_flag(spark, source).filter("trusted")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return per-document word counts and a hash of the remaining words."""
    documents = _read_texts(spark, source).withColumn(
        "n_words", F.size(split_words(text())).cast("long")
    )
    deduplicated = remove_seen_windows(documents).withColumn(
        "kept", split_words(text())
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_words - size(kept) AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_SQL}, {_windows_sql(13)},
seen AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM seen),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)"""


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its component (Hamming radius 4)."""
    groups = near_duplicate_groups(_read_texts(spark, source))
    return groups.selectExpr(
        "doc_id", "printf('%016x', fingerprint) AS fingerprint", "component_id"
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition counts, likelihood ratio against trusted documents, and pass/fail flags."""
    evaluated = evaluate_quality(
        _read_texts_with_trust_flag(spark, source), F.col("trusted")
    )
    return evaluated.select(*evaluated.drop("log_ratio").columns, "log_ratio")


QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_SQL}, {_windows_sql(5)},
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated),
repeats AS (SELECT doc_id, count(DISTINCT place) AS repeats FROM covered GROUP BY doc_id),
split AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies FROM split
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM words LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a quality classifier, holding out a third of the labels from training."""
    held_out = F.expr("crc32(cast(doc_id AS string)) % 3 <=> 1")
    documents = _read_texts(spark, source)
    labels = (
        read_table(spark, source, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_documents(documents, train_classifier(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def sentence_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether its text round-trips."""
    return encode_pieces(_read_texts(spark, source), get_tokenizer_path(PIECE_MODEL))


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document removal counts and a hash of the remaining bytes."""
    documents = _read_texts(spark, source).withColumn(
        "n_bytes", F.octet_length(text()).cast("long")
    )
    return remove_repeated_bytes(documents).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum."""
    folder = scratch_folder(spark, "token_files")
    write_token_files(
        _read_texts(spark, source),
        folder,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
