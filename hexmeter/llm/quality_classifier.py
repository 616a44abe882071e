"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Training is distributed using iterative parameter mixing. In each epoch, every shard runs one online pass starting
from the broadcast state, and the per-shard updates are averaged through a shuffle. Only the fixed-size model is
collected to the driver or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.llm.batches import (
    WordBatch,
    combine_hashes,
    group_bounds,
    mix64,
    split_batches,
)
from hexmeter.llm.corpus import select_id_and_text, checkpoint_to_parquet
from hexmeter.task_rows import Batches

NGRAM_LENGTHS = (1, 2)

# Byte classes for word shape features: uppercase letters, digits and other letters. Punctuation maps to itself.
BYTE_CLASSES = np.arange(256, dtype=np.uint64)
BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
BYTE_CLASSES[ord("a") : ord("z") + 1] = BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class FtrlConfig:
    # Maximum number of labels to train on, sampled by a hash of doc_id.
    max_examples: int = 30_000
    feature_bits: int = 18
    epochs: int = 3
    shards: int = 8
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, gradient_sums: np.ndarray, square_sums: np.ndarray) -> np.ndarray:
        """Compute the per-coordinate FTRL-Proximal weights from the accumulators."""
        thresholded = np.sign(gradient_sums) * np.maximum(
            np.abs(gradient_sums) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(square_sums)) / self.alpha + self.l2
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _hash_word_shapes(words: WordBatch) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last bytes, and whether it repeats the previous word."""
    is_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_repeat[words.offsets] = False
    first_class, last_class = (
        BYTE_CLASSES[words.data[positions]]
        for positions in (words.starts, words.ends - 1)
    )
    return mix64(first_class << 9 | last_class << 1 | is_repeat[:-1])


def extract_sparse_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one sparse vector per text in CSR format: offsets, feature indices and values.

    Each n-gram is hashed twice: by its words and by their shapes, which generalize to words not seen in training.
    Each value is the square root of the feature's relative frequency among those hashes, so long and short texts have
    the same norm. Feature ``2**feature_bits`` is the intercept and is present for every text.
    """
    words = WordBatch(texts)
    intercept = 1 << feature_bits
    keys = [np.arange(len(texts)) << 32 | intercept]
    for length, hashes in product(
        NGRAM_LENGTHS, (words.hashes, _hash_word_shapes(words))
    ):
        row_indices, starts = words.windows(length)
        keys.append(
            row_indices << 32
            | (combine_hashes(hashes, range(length))[starts] >> 64 - feature_bits).view(
                np.int64
            )
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices = keys >> 32
    features = keys & 0xFFFFFFFF
    totals = np.where(
        features == intercept, 1, np.bincount(row_indices, counts)[row_indices] - 1
    )
    return group_bounds(row_indices), features, np.sqrt(counts / totals)


def _iter_examples(
    batches: Batches, feature_bits: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in split_batches(batches):
        offsets, features, values = extract_sparse_features(batch["text"], feature_bits)
        for shard, label, (start, end) in zip(
            batch["shard"].tolist(), batch["label"].tolist(), pairwise(offsets)
        ):
            yield shard, label, features[start:end], values[start:end]


def _run_ftrl_pass(batches: Batches, state: Broadcast, training: FtrlConfig) -> Batches:
    """Run one FTRL pass over each shard and yield the per-feature deltas of both accumulators."""
    for _, examples in groupby(
        _iter_examples(batches, training.feature_bits), itemgetter(0)
    ):
        gradient_sums, square_sums = sums = state.value.copy()
        for _, label, features, values in examples:
            old_squares = square_sums[features]
            weights = training.weights(gradient_sums[features], old_squares)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            square_sums[features] = new_squares = old_squares + gradient**2
            gradient_sums[features] += (
                gradient
                - (np.sqrt(new_squares) - np.sqrt(old_squares))
                / training.alpha
                * weights
            )
        sums -= state.value
        updated_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [updated_features, *sums[:, updated_features]],
            names=["feature", "gradient", "square"],
        )


def train_classifier(
    documents: DataFrame, labels: DataFrame, training: FtrlConfig = FtrlConfig()
) -> np.ndarray:
    """Train on documents with a ``label`` of 0 or 1, joined on ``doc_id``, and return the model weights.

    Labels with a null id or any other value are dropped. Labels and documents are deduplicated, and a document with
    both labels contributes one example for each. With no examples, all weights are 0 and every text scores 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    sampled_labels = valid_labels.orderBy(id_hash, "label").limit(training.max_examples)
    examples = (
        checkpoint_to_parquet(
            select_id_and_text(documents)
            .join(F.broadcast(sampled_labels), "doc_id")
            .distinct(),
            "examples",
        )
        .withColumn("shard", F.pmod(id_hash, F.lit(training.shards)))
        .repartitionByRange(training.shards, "shard")
        .sortWithinPartitions("shard", id_hash, "label", "text")
    )
    state = np.zeros((2, (1 << training.feature_bits) + 1))
    for _ in range(training.epochs):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
        run_pass = partial(_run_ftrl_pass, state=broadcast_state, training=training)
        deltas = examples.mapInArrow(
            run_pass, "feature long, gradient double, square double"
        )
        features, *sums = (
            deltas.groupBy("feature").sum("gradient", "square").toArrow().columns
        )
        state[:, features.to_numpy()] += (
            np.array([column.to_numpy() for column in sums]) / training.shards
        )
        broadcast_state.destroy()
    return training.weights(*state)


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    feature_bits = (len(model.value) - 1).bit_length() - 1
    for batch in split_batches(batches):
        offsets, features, values = extract_sparse_features(batch["text"], feature_bits)
        margins = np.add.reduceat(model.value[features] * values, offsets[:-1])
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(margins)})


def score_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for each input row, based only on its full text.

    Null and empty texts are scored using only the intercept. Null ids and duplicate rows are scored like any other
    row, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)
    return select_id_and_text(documents).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )
