"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a Hamming radius only if some value lies within half the radius of both. Each distinct
fingerprint emits all such variants (2,081 for radius 4), the variants are shuffled by hash, and fingerprint pairs
that collide on a variant are deduplicated, verified and linked. Identical fingerprints are deduplicated first, so
the number of collisions per variant is bounded by the size of the ball, regardless of group size.

Variants are packed into ten bytes each and shuffled in four passes. Equal variants are assigned to the same pass,
so only a quarter of the variants are on disk at a time.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.llm.batches import (
    GOLDEN_GAMMA,
    WordBatch,
    group_bounds,
    lengths_to_offsets,
    positions_by_key,
    concat_ranges,
    split_batches,
    unpack_strings,
)
from hexmeter.llm.components import connected_components, contract_edges
from hexmeter.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    select_id_and_text,
    row_key,
    checkpoint_to_parquet,
    anti_join_by_row_key,
    nest_with_row_key,
)
from hexmeter.operators.joins import lookup_join
from hexmeter.session import get_task_slots
from hexmeter.task_rows import Batches

SHINGLE_SEED = 42
VARIANTS_PER_BUCKET = 1 << 20
VARIANTS_PER_SLICE = 1 << 21

# A value's pass is its parity under each of these masks, so pass(a ^ b) == pass(a) ^ pass(b).
PASS_MASKS = (0x5555555555555555, 0x3333333333333333)
NUM_PASSES = 1 << len(PASS_MASKS)


def _bitwise_majority(hashes: np.ndarray) -> int:
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64)[0]


def _compute_fingerprints(batches: Batches, shingle: int) -> Batches:
    for batch in split_batches(batches, size=256 << 10):
        words = WordBatch(pc.ascii_lower(batch["text"]))
        counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = words.phrases(
            starts, np.minimum(starts + shingle, np.repeat(words.offsets[1:], counts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(shingles),
        )
        fingerprints = [
            _bitwise_majority(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _build_hamming_ball(radius: int) -> np.ndarray:
    """Return all masks with at most ``ceil(radius / 2)`` bits set, in ascending order of popcount."""
    flips = (
        bits
        for count in range(math.ceil(radius / 2) + 1)
        for bits in combinations(range(64), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)


def _assign_pass(values: np.ndarray) -> np.ndarray:
    return sum(
        (np.bitwise_count(values & mask) & 1) << bit
        for bit, mask in enumerate(PASS_MASKS)
    )


def _generate_variants(
    batches: Batches, ball: np.ndarray, wave: int, buckets: int
) -> Batches:
    """Yield the variants for pass ``wave`` by bucket, each with the index of the mask that recovers its fingerprint."""
    mask_ids_by_pass = [
        np.flatnonzero(_assign_pass(ball) == wave ^ pass_id).astype(np.uint16)
        for pass_id in range(NUM_PASSES)
    ]
    slice_size = VARIANTS_PER_SLICE * NUM_PASSES // len(ball)
    for batch in batches:
        for start in range(0, len(batch), slice_size):
            fingerprints = (
                batch["fingerprint"][start : start + slice_size]
                .to_numpy()
                .view(np.uint64)
            )
            groups = [
                (fingerprints[_assign_pass(fingerprints) == pass_id], mask_ids)
                for pass_id, mask_ids in enumerate(mask_ids_by_pass)
            ]
            variants = np.concatenate(
                [
                    (group[:, None] ^ ball[mask_ids]).ravel()
                    for group, mask_ids in groups
                ]
            )
            variant_mask_ids = np.concatenate(
                [np.tile(mask_ids, len(group)) for group, mask_ids in groups]
            )
            hashes = ((variants ^ variants >> 32) * GOLDEN_GAMMA >> 32).astype(
                np.uint32
            )
            rows = [
                {
                    "bucket": bucket,
                    "variants": variants[indices].tobytes(),
                    "masks": variant_mask_ids[indices].tobytes(),
                }
                for bucket, indices in positions_by_key(hashes % buckets).items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _link_colliding_fingerprints(
    bucket: pa.Table, ball: np.ndarray, radius: int
) -> pa.Table:
    """Link all fingerprints that share a variant to the fingerprint nearest to that variant.

    If two fingerprints' distances to the variant sum to at most the radius, both are also within the radius of the
    nearest one, so these edges produce the same connected components as an all-pairs comparison.
    """
    variants = unpack_strings(bucket["variants"].combine_chunks())[0].view(np.uint64)
    mask_ids = unpack_strings(bucket["masks"].combine_chunks())[0].view(np.uint16)
    order = np.argsort(variants)
    sizes = np.diff(group_bounds(variants[order]))
    collisions = order[np.repeat(sizes > 1, sizes)]
    collisions = collisions[np.lexsort((mask_ids[collisions], variants[collisions]))]
    fingerprints = (variants[collisions] ^ ball[mask_ids[collisions]]).view(np.int64)
    bounds = group_bounds(variants[collisions])
    pairs = pa.table(
        {
            "own": fingerprints,
            "nearest": np.repeat(fingerprints[bounds[:-1]], np.diff(bounds)),
        }
    )
    distinct_pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    src = distinct_pairs["own"].to_numpy()
    dst = distinct_pairs["nearest"].to_numpy()
    within_radius = np.bitwise_count((src ^ dst).view(np.uint64)) <= radius
    return pa.table(
        list(contract_edges(src[within_radius], dst[within_radius])),
        names=["node", "root"],
    )


def fingerprint_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest in its connected component."""
    if not 0 <= radius <= 6:
        raise ValueError("the radius must be between 0 and 6 bits")
    ball = _build_hamming_ball(radius)
    task_slots = get_task_slots(fingerprints.sparkSession)
    variants_per_pass = fingerprints.count() * len(ball) / NUM_PASSES
    buckets = max(task_slots, math.ceil(variants_per_pass / VARIANTS_PER_BUCKET))
    num_partitions = max(task_slots, buckets // 4)

    def find_edges(wave: int) -> DataFrame:
        generate_variants = partial(
            _generate_variants, ball=ball, wave=wave, buckets=buckets
        )
        edges = (
            fingerprints.select("fingerprint")
            .repartition(num_partitions)
            .mapInArrow(generate_variants, "bucket long, variants binary, masks binary")
            .repartition(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _link_colliding_fingerprints(bucket, ball, radius),
                "node long, root long",
            )
        )
        return checkpoint_to_parquet(edges, "wave_links")

    components = connected_components(
        reduce(DataFrame.union, map(find_edges, range(NUM_PASSES)))
    )
    return components.withColumnRenamed("node", "fingerprint")


def _assign_duplicate_groups(
    documents: DataFrame, shingle: int, radius: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``fingerprint``, with the key and id of its group's ``first`` row."""
    texts = select_id_and_text(documents).select(*row_key(), "doc_id", "text")
    schema = "id long, tag long, doc_id long, fingerprint long"
    fingerprints = checkpoint_to_parquet(
        texts.mapInArrow(partial(_compute_fingerprints, shingle=shingle), schema),
        "fingerprints",
    )
    first_row = F.min(F.struct(*ROW_KEY, "doc_id")).alias("first")
    distinct_fingerprints = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(first_row), "distinct_fingerprints"
    )
    components = distinct_fingerprints.join(
        fingerprint_components(distinct_fingerprints, radius), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = lookup_join(
        components.drop("first"),
        components.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return lookup_join(fingerprints, groups.drop("root"), ["fingerprint"])


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles of ``shingle`` words,
    after ASCII lowercasing. Shorter texts form a single shingle, and long texts are not truncated. Null and empty
    texts have fingerprint zero. Fingerprints are linked if their Hamming distance is at most ``radius``. Duplicate
    rows and rows with null ids are returned normally; a group with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, shingle, radius).selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns cast to strings.
    """
    key_counts = (
        _assign_duplicate_groups(documents, shingle, radius)
        .groupBy(*ROW_KEY, "first")
        .count()
    )
    key_counts = key_counts.withColumn(
        "stays", F.expr("id = first.id AND tag = first.tag")
    )
    duplicate_keys = checkpoint_to_parquet(
        key_counts.filter("NOT stays OR count > 1").select(*ROW_KEY, "stays"), "surplus"
    )
    unique_rows = anti_join_by_row_key(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.count():
        return unique_rows
    tied_rows = nest_with_row_key(documents).join(
        broadcast_if_small(tied_keys), ROW_KEY, "left_semi"
    )
    deduplicated = tied_rows.groupBy(*ROW_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))
