"""Filter, deduplicate and decontaminate raw documents, then encode them as SentencePiece ids.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Each stage's operator documents how it handles nulls, empty and long texts, duplicate
rows and empty tables. Extra columns pass through regardless of their names.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.llm.corpus import checkpoint_to_parquet
from hexmeter.llm.decontamination import drop_contaminated
from hexmeter.llm.quality_rules import drop_low_quality
from hexmeter.llm.queries import PIECE_MODEL, get_tokenizer_path, trusted_documents
from hexmeter.llm.sentence_pieces import encode_pieces
from hexmeter.llm.simhash import drop_near_duplicates
from hexmeter.llm.substring_dedup import remove_seen_windows
from hexmeter.llm.suffix_dedup import remove_repeated_bytes
from hexmeter.session import build_session
from hexmeter.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents in ``sf_dir``."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, Hamming distance of at most 4)."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def _remove_text_spans(
    docs: DataFrame, remove_spans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    cleaned = remove_spans(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(F.size("removed") > 0, length).otherwise(document["n_chars"]),
        )
    return cleaned.select(document.alias("document")).select("document.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 400-byte substring, then passages of over 50 words seen in an earlier document.

    The second pass is needed because such passages are often shorter than 400 bytes. No documents are dropped, and
    ``n_chars`` is updated when the text changes.
    """
    deduplicated = checkpoint_to_parquet(
        _remove_text_spans(docs, remove_repeated_bytes), "without_repeated_bytes"
    )
    return _remove_text_spans(deduplicated, partial(remove_seen_windows, window=51))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's n-best segmentations, verifying the first by decoding it."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="a folder or namespace with the tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
