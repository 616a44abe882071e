from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexmeter.llm import queries
from hexmeter.llm.quality_classifier import (
    FtrlConfig,
    score_documents,
    train_classifier,
)
from hexmeter.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from tests.compare import assert_rows_equal, assert_tables_equal, to_tuples
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_prose, words
from tests.llm.sql import run_sql


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted test text by inserting symbols between words."""
    return generate_prose(seed, 120).replace(" ", "$$$ ")


def reference_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_base_counts_match_python_reference(documents):
    rows = [
        (1, "a b c d e\n \n \na b c d e\r\nx\nx\n#<|>"),
        (2, "a " * 6),
        (3, "a " * 5),
        (4, generate_prose(1, 100_000, 30)),
    ]
    rows += [*((i, generate_prose(i, 60, 4)) for i in range(10, 40)), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(documents(rows), documents([]))
    assert_rows_equal(
        quality_df.drop("log_ratio", "kept"),
        [(doc_id, *reference_base_counts(text)) for doc_id, text in rows],
    )
    assert quality_df.where("log_ratio != 0 OR kept = base_failed").count() == 0


def test_score_is_mean_smoothed_ngram_log_ratio(documents):
    def extract_ngrams(text: str) -> list[tuple]:
        return [*zip(words(text)), *zip(words(text), [*words(text)[1:], ""])]

    rows = [(i, generate_prose(i, 30, 6)) for i in range(6)] + [(6, "x y x y z")]
    raw, target = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows, rows[:2])
    )
    weights = {
        ngram: math.log(
            (target[ngram] + 3) / (raw[ngram] * target.total() / raw.total() + 3)
        )
        for ngram in raw
    }
    quality_df = evaluate_quality(
        documents(rows), documents(rows[:2]), QualityRules(buckets=1 << 30)
    )
    expected = {
        doc_id: np.mean([weights[ngram] for ngram in extract_ngrams(text)])
        for doc_id, text in rows
    }
    assert dict(to_tuples(quality_df.select("doc_id", "log_ratio"))) == pytest.approx(
        expected, abs=1e-6
    )


def test_drops_out_of_distribution_text_and_keeps_unseen_clean_text(
    documents, any_limits
):
    clean = [(i, generate_prose(i, 120)) for i in range(100)]
    rows = [
        *clean,
        *((i, generate_corrupted_text(i)) for i in range(100, 115)),
        *EDGE_CASE_ROWS[:4],
        clean[-1],
    ]
    filtered_df = drop_low_quality(documents(rows), documents(clean[:50]))
    assert_rows_equal(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in [*clean, clean[-1]]]
    )


def test_keeps_clean_documents_when_trusted_corpus_is_much_larger(documents):
    rows = [(i, generate_prose(i, 200, 50_000)) for i in range(105)]
    assert (
        evaluate_quality(documents(rows[:5]), documents(rows[5:])).where("kept").count()
        == 5
    )


def test_empty_tables(documents, table):
    assert evaluate_quality(documents([]), documents(EDGE_CASE_ROWS)).collect() == []
    weights = train_classifier(
        documents([]), table("doc_id long, label int"), FtrlConfig(epochs=1)
    )
    assert_rows_equal(
        score_documents(documents(EDGE_CASE_ROWS), weights),
        [(doc_id, 0.5) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert score_documents(documents([]), weights).collect() == []


def test_rules_query_uses_native_operators_and_matches_sql_and_labels(spark, source):
    quality_df = queries.quality_rules(spark, source)
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
    quality_df = spark.createDataFrame(quality_df.toArrow())
    assert_tables_equal(
        quality_df.drop("kept", "log_ratio"),
        run_sql(queries.QUALITY_COUNTS_SQL, source),
    )
    predictions = dict(to_tuples(quality_df.select("doc_id", "kept")))
    labels = to_tuples(run_sql("SELECT doc_id, quality FROM labels", source))
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in labels]) > 0.95
    )


def test_rules_match_labels_outside_trusted_set(spark, source):
    trusted_df = queries.trusted_documents(spark, source).where("doc_id % 4 > 0")
    quality_df = evaluate_quality(
        spark.read.parquet(f"{source}/documents.parquet"), trusted_df
    )
    predictions = dict(to_tuples(quality_df.select("doc_id", "kept")))
    held_out_labels = to_tuples(
        run_sql(
            "SELECT doc_id, quality FROM labels WHERE doc_id % 4 = 0 OR quality = 0",
            source,
        )
    )
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in held_out_labels])
        > 0.95
    )


def test_single_example_weights_match_ftrl_update_rule(documents, table):
    config = FtrlConfig(epochs=1, shards=1, alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    weights = train_classifier(
        documents([(1, "word")]), table("doc_id long, label int", (1, 1)), config
    )
    # The word and word-shape features each account for half the hashes; the intercept feature is 1 and the error is 0.5.
    gradients = np.array([0.5**0.5, 0.5**0.5, 1]) / 2
    assert weights[weights != 0] == pytest.approx(
        (gradients - 0.1) / ((1 + gradients) / 0.5 + 0.2)
    )


def test_classifier_separates_unseen_texts_regardless_of_partitioning(documents, table):
    rows = [
        (i, generate_corrupted_text(i) if i % 4 == 0 else generate_prose(i, 120))
        for i in range(240)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(160)]
    labels = table(
        "doc_id long, label int",
        *labels,
        labels[0],
        (None, 1),
        (200, None),
        (900, 0),
        (905, 1),
        (5000, 0),
    )
    docs_df = documents([*rows, *EDGE_CASE_ROWS, (241, generate_prose(0, 100_000))])
    weights = train_classifier(docs_df, labels)
    assert weights == pytest.approx(train_classifier(docs_df.repartition(3), labels))
    scores = to_tuples(score_documents(docs_df, weights))
    assert len(scores) == len(rows) + len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if doc_id in range(160, 242)
    )


def test_classifier_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, source, tmp_path
):
    predictions = {
        row.doc_id: row for row in queries.quality_classifier(spark, source).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in to_tuples(run_sql("SELECT doc_id, quality FROM labels", source))
        if predictions[row[0]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == label
                    for doc_id, quality in labels
                    if quality == label
                ]
            )
            > 0.85
        )

    spark.read.parquet(f"{source}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    flipped_labels_df = spark.read.parquet(f"{source}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rescored_df = queries.quality_classifier(spark, str(tmp_path)).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        rescored_df, [(doc_id, row.score) for doc_id, row in predictions.items()]
    )
