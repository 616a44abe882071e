from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from hexmeter.llm.corpus import checkpoint_to_parquet
from hexmeter.llm.queries import PIECE_MODEL, get_tokenizer_path
from hexmeter.llm.sentence_pieces import decode_pieces
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    replace_words,
    generate_prose,
)


def test_each_stage_processes_previous_stage_output(spark, documents, table, tmp_path):
    clean = [
        *((i, generate_prose(i, 300)) for i in range(60)),
        (None, generate_prose(60, 300)),
    ]
    passage = generate_prose(200, 100)
    benchmark_item = generate_prose(201, 30)
    # Deliberately corrupted text.
    low_quality = [
        (i, generate_prose(i, 300).replace(" ", "### ")) for i in range(100, 110)
    ] + EDGE_CASE_ROWS[:4]
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (301, clean[2][1].replace("w", "W", 3).replace(" ", "  ")),
    ]
    overlapping = [
        (400, f"{generate_prose(400, 300)}a{passage}"),
        (401, f"{passage}b{generate_prose(401, 300)}"),
    ]
    deduped = [(doc_id, text.replace(passage, "")) for doc_id, text in overlapping]
    contaminated = [
        (500, f"{generate_prose(500, 300)} {replace_words(benchmark_item, 10, 20)}")
    ]

    docs_df = documents(
        [*clean, *low_quality, *duplicates, *overlapping, *contaminated]
    )
    docs_df = docs_df.withColumns(
        {
            "removed": F.lit(1),
            "document": F.lit(None).cast("int"),
            "n_chars": F.length("text"),
        }
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id long, text string", (1, benchmark_item)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels_df = table(
        "doc_id long, quality int, toxic int",
        *((i, 1, None) for i in range(30)),
        (100, 0, 0),
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    expected = [
        [*clean, *duplicates, *overlapping, *contaminated],
        [*clean, *overlapping, *contaminated],
        [*clean, *deduped, *contaminated],
        [*clean, *deduped],
    ]
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path)), name)
        assert_rows_equal(
            docs_df,
            [
                (doc_id, text, *CONFLICTING_COLUMNS, 1, None, len(text))
                for doc_id, text in rows
            ],
        )
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), get_tokenizer_path(PIECE_MODEL)
    )
    assert_rows_equal(decoded_df.select("doc_id", "text"), expected[-1])


def test_deduplicates_passages_over_fifty_short_words(spark, table):
    # Synthetic words; both passages are under 400 bytes.
    passage, short_passage = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"start{n} {shared} end{n}"
        for n, shared in enumerate([passage] * 3 + [short_passage] * 2)
    ]
    expected_texts = [texts[0], *(text.replace(passage, "") for text in texts[1:])]
    docs_df = table(
        "doc_id long, text string, n_chars int",
        *((n, text, len(text)) for n, text in enumerate(texts)),
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert_rows_equal(
        deduped_df, [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    )


def test_every_stage_handles_empty_input(spark, small_source):
    docs_df = spark.read.parquet(f"{small_source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, small_source)
        assert result_df.dtypes == docs_df.dtypes and to_tuples(result_df) == []
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, small_source).collect() == []
