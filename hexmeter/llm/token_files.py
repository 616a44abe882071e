"""Store token ids in entropy-coded files, in ascending ``doc_id`` order, for parallel decoding by any number of tasks.

An output folder contains:

- ``frequencies.json``: the global rANS frequency table, computed over all tokens;
- ``tokens-<number>.rans``: blocks of whole documents. Each block has a header (:data:`HEADER_FORMAT`), then the
  document ids (int64), lengths (uint32) and null flags (byte), then the rANS lane states (uint64) and encoded words
  (uint32), all little-endian;
- ``checkpoints``: an index table with each block's file, byte range and starting token offset. It is written last,
  and only the blocks it lists are read.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from hexmeter import folders
from hexmeter.llm.batches import (
    WordCache,
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    pack_strings,
    split_batches,
)
from hexmeter.llm.corpus import (
    select_id_and_text,
    cache_per_worker,
    checkpoint_to_parquet,
)
from hexmeter.llm.rans import RansCoder, normalise_frequencies
from hexmeter.operators.ordered import with_running_totals
from hexmeter.session import get_task_slots
from hexmeter.task_files import create_file, open_file
from hexmeter.task_rows import Batches, rows_to_batches, rows_of

# Magic bytes; document, lane and word counts; CRC-32 checksums of the block body and of its token ids.
HEADER_FORMAT = "<4s5I"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAGIC = b"RANS"
BLOCKS_PER_READ_TASK = 16

RAW_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "tokens": pa.binary(),
    }
)
WRITTEN_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size_bytes": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

ID_LIST_TYPE = pa.list_(pa.int32())
SEPARATOR = " ^ "
PUNCTUATION = '!"#$%&()*,-./:;?'
IS_PUNCTUATION = bytes(chr(byte) in PUNCTUATION for byte in range(256))

# Tokenizer steps that never operate across whitespace. Pattern-based steps are assumed to qualify if they pass the
# equivalence check on sample texts in ``_TextEncoder``.
WORD_LOCAL_STEPS = {
    *(
        "Sequence",
        "NFC",
        "NFD",
        "NFKC",
        "NFKD",
        "Lowercase",
        "StripAccents",
        "BertNormalizer",
        "Replace",
    ),
    *(
        "Whitespace",
        "WhitespaceSplit",
        "BertPreTokenizer",
        "Punctuation",
        "Digits",
        "Split",
        "ByteLevel",
    ),
}


def _collect_step_types(step: dict | None) -> set[str]:
    nested_steps = (
        step.get("normalizers", []) + step.get("pretokenizers", []) if step else []
    )
    return (
        {step["type"]}.union(*map(_collect_step_types, nested_steps)) if step else set()
    )


class _TextEncoder:
    """Encodes texts with the tokenizers library, using a per-word cache if the tokenizer discards all whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache(self._joined)
        self.separator_ids = self.tokenizer.encode(
            SEPARATOR, add_special_tokens=False
        ).ids
        fragments = [
            "a",
            "Bc",
            "é",
            "1",
            "23",
            "'s",
            "'",
            ".",
            "-!",
            "\N{COMBINING ACUTE ACCENT}",
            "語",
        ]
        pairs = map(
            "".join, product(fragments, [*" \t\n\v\f\r", "  ", *PUNCTUATION], fragments)
        )
        sample_texts = pa.array(
            [*pairs, *(token["content"] for token in config["added_tokens"])]
        )
        self.wordwise = _collect_step_types(config["normalizer"]) | _collect_step_types(
            config["pre_tokenizer"]
        ) <= WORD_LOCAL_STEPS and self._by_word(sample_texts).equals(
            self._whole(sample_texts)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], ID_LIST_TYPE)]
        for batch in split_batches(
            [pa.record_batch({"text": texts.cast(pa.string())})], size=32 << 10
        ):
            encodings = self.tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded)

    def _joined(self, words: pa.Array) -> pa.Array:
        """Encode words in joined groups and split on the separator id, or individually if a word produces that id."""
        encoded = [pa.array([], ID_LIST_TYPE)]
        for batch in split_batches([pa.record_batch({"text": words})], size=8 << 10):
            groups = [
                SEPARATOR.encode().join([*group, b""])
                for group in batched(batch["text"].to_pylist(), 50)
            ]
            ids = self._whole(pa.array(groups)).flatten().to_numpy()
            ends = np.flatnonzero(np.isin(ids, self.separator_ids))
            ids_per_word = to_list_array(
                np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
            )
            encoded.append(
                ids_per_word
                if len(ids_per_word) == len(batch)
                else self._whole(batch["text"])
            )
        return pa.concat_arrays(encoded)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode via the word cache. Splitting off punctuation after an ASCII letter cuts distinct words by a third."""
        words = WordBatch(texts)
        data = words.data[words.inside]
        word_starts = lengths_to_offsets(words.ends - words.starts)
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(IS_PUNCTUATION), bool)
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[word_starts] = is_start[
            punct_indices[(data[punct_indices - 1] | 0x20) - ord("a") < 26]
        ] = True
        bounds = np.flatnonzero(is_start)
        ids_per_word = self.cache.lookup(pack_strings(data, bounds))
        return to_list_array(
            ids_per_word.flatten(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(bounds, word_starts[words.offsets])
            ],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._by_word(texts) if self.wordwise else self._whole(texts)


def _tokenize(
    batches: Batches,
    encoder: Callable[[], _TextEncoder],
    end_id: int,
    dtype: np.dtype,
    size: int,
) -> Batches:
    """Yield blocks of uncompressed token ids, numbered by partition and position to preserve document order."""
    for block_id, batch in enumerate(
        split_batches(batches, size=size), TaskContext.get().partitionId() << 32
    ):
        ids = encoder().encode(batch["text"])
        lengths = ids.value_lengths().to_numpy()
        tokens = np.insert(
            ids.flatten().to_numpy().astype(dtype), np.cumsum(lengths), end_id
        )
        document_columns = [
            to_list_array(values, np.array([0, len(batch)]))
            for values in (batch["doc_id"], lengths + 1)
        ]
        yield pa.record_batch(
            [[block_id], *document_columns, [tokens.tobytes()]], schema=RAW_BLOCK_SCHEMA
        )


def _count(batches: Batches, dtype: np.dtype, n_ids: int) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for row in rows_of(batches):
        counts += np.bincount(np.frombuffer(row["tokens"], dtype), minlength=n_ids)
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compute_token_frequencies(
    blocks: DataFrame, dtype: np.dtype, n_ids: int
) -> np.ndarray:
    count_tokens = partial(_count, dtype=dtype, n_ids=n_ids)
    partial_counts = blocks.select("tokens").mapInArrow(
        count_tokens, "token long, count long"
    )
    tokens, totals = partial_counts.groupBy("token").sum("count").toArrow().columns
    counts = np.zeros(n_ids, np.int64)
    counts[tokens.to_numpy()] = totals.to_numpy()
    return normalise_frequencies(counts)


def encode_block(
    coder: RansCoder, doc_ids: list[int | None], lengths: list[int], tokens: np.ndarray
) -> bytes:
    states, words = coder.encode(tokens)
    ids = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    null_mask = np.array([doc_id is None for doc_id in doc_ids])
    body = b"".join(
        section.tobytes()
        for section in (ids, np.array(lengths, "<u4"), null_mask, states, words)
    )
    checksums = zlib.crc32(body), zlib.crc32(tokens.astype("<u4"))
    return (
        struct.pack(
            HEADER_FORMAT, MAGIC, len(doc_ids), len(states), len(words), *checksums
        )
        + body
    )


def decode_block(
    coder: RansCoder, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, document lengths and tokens, verifying both checksums."""
    magic, n_documents, n_lanes, n_words, body_checksum, tokens_checksum = (
        struct.unpack_from(HEADER_FORMAT, block)
    )
    layout = [
        ("<i8", n_documents),
        ("<u4", n_documents),
        ("?", n_documents),
        ("<u8", n_lanes),
        ("<u4", n_words),
    ]
    offsets = HEADER_BYTES + lengths_to_offsets(
        np.array([np.dtype(dtype).itemsize * count for dtype, count in layout])
    )
    if (
        magic != MAGIC
        or offsets[-1] != len(block)
        or zlib.crc32(block[HEADER_BYTES:]) != body_checksum
    ):
        raise ValueError("a block of tokens is damaged")
    ids, lengths, null_mask, states, words = (
        np.frombuffer(block, *section, offset)
        for section, offset in zip(layout, offsets)
    )
    tokens = coder.decode(states, words.copy(), int(lengths.sum()))
    if zlib.crc32(tokens) != tokens_checksum:
        raise ValueError("a block of tokens decodes to other ids than were written")
    return pa.array(ids.copy(), mask=null_mask), lengths.astype(np.int64), tokens


def _write_file(
    blocks: Iterable[dict], folder: str, coder: RansCoder, dtype: np.dtype
) -> Iterator[dict]:
    first = next(blocks := iter(blocks))
    name = f"tokens-{first['block']:016x}.rans"
    offset = 0
    with create_file(f"{folder}/{name}") as stream:
        for row in chain([first], blocks):
            tokens = np.frombuffer(row["tokens"], dtype)
            size = stream.write(
                encode_block(coder, row["doc_ids"], row["lengths"], tokens)
            )
            yield {
                "block": row["block"],
                "file": name,
                "offset": offset,
                "size_bytes": size,
                "n_tokens": len(tokens),
            }
            offset += size


def _write(
    batches: Batches, folder: str, coder: Callable[[], RansCoder], dtype: np.dtype
) -> Batches:
    """Write one file per run of consecutive blocks. The blocks are checkpointed, so task retries are idempotent."""
    runs = groupby(enumerate(rows_of(batches)), lambda item: item[1]["block"] - item[0])
    files = (
        _write_file((row for _, row in run), folder, coder(), dtype) for _, run in runs
    )
    return rows_to_batches(chain.from_iterable(files), WRITTEN_BLOCK_SCHEMA)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text without special tokens, append ``end_id``, and write the token ids to a new ``folder``.

    Null and empty texts produce only ``end_id``, and a text is never truncated or split across blocks. Rows with
    equal ids, including duplicate rows, are all written, ordered by text hash; null ids sort last. Other columns are
    ignored, and an empty table produces a folder with no blocks.
    """
    spark = documents.sparkSession
    folder = folders.qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if folders.exists(spark, f"{folder}/frequencies.json"):
        raise FileExistsError(f"{folder} already holds token files")
    n_ids = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    dtype = np.min_scalar_type(n_ids)
    encoder = cache_per_worker(spark, _TextEncoder, tokenizer_json)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(
        _tokenize, encoder=encoder, end_id=end_id, dtype=dtype, size=block_text_bytes
    )
    valid_texts = sorted_texts.withColumn("text", F.make_valid_utf8("text"))
    blocks = checkpoint_to_parquet(
        valid_texts.mapInArrow(tokenize, from_arrow_schema(RAW_BLOCK_SCHEMA)),
        "token_blocks",
    )

    frequencies = _compute_token_frequencies(blocks, dtype, n_ids)
    folders.write_json(spark, f"{folder}/frequencies.json", frequencies.tolist())
    write_blocks = partial(
        _write,
        folder=folder,
        coder=cache_per_worker(spark, RansCoder, frequencies),
        dtype=dtype,
    )
    written_blocks = checkpoint_to_parquet(
        blocks.mapInArrow(write_blocks, from_arrow_schema(WRITTEN_BLOCK_SCHEMA)),
        "written_blocks",
    )
    block_index = with_running_totals(
        written_blocks, [], ["block"], {"through": "n_tokens"}
    )
    block_index.selectExpr(
        *WRITTEN_BLOCK_SCHEMA.names, "through - n_tokens AS start"
    ).write.parquet(f"{folder}/checkpoints")


def _read(batches: Batches, folder: str, coder: Callable[[], RansCoder]) -> Batches:
    for checkpoint in rows_of(batches):
        with open_file(f"{folder}/{checkpoint['file']}") as file:
            block = file.read_at(checkpoint["size_bytes"], checkpoint["offset"])
        doc_ids, lengths, tokens = decode_block(coder(), block)
        offsets = lengths_to_offsets(lengths)
        columns = [
            doc_ids,
            checkpoint["start"] + offsets[:-1],
            lengths,
            pack_strings(tokens, offsets * tokens.itemsize),
        ]
        yield pa.record_batch(columns, schema=DOCUMENT_SCHEMA)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    folder = folders.qualify_path(spark, folder)
    coder = cache_per_worker(
        spark,
        RansCoder,
        np.array(folders.read_json(spark, f"{folder}/frequencies.json"), np.uint32),
    )
    checkpoints = spark.read.parquet(f"{folder}/checkpoints")
    n_partitions = max(
        get_task_slots(spark), checkpoints.count() // BLOCKS_PER_READ_TASK
    )
    read_blocks = partial(_read, folder=folder, coder=coder)
    return checkpoints.repartition(n_partitions).mapInArrow(
        read_blocks, from_arrow_schema(DOCUMENT_SCHEMA)
    )
