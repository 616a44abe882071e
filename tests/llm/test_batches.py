from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hexmeter.llm.batches import WordCache, WordBatch
from tests.llm.samples import words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n\x1c", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(["cut off", *texts])[1:])
    expected = [word.encode() for text in texts for word in words(text)]
    assert batch.strings().to_pylist() == expected
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, batch.hashes)))
        == len(set(expected))
        == len(set(batch.hashes))
    )


def test_full_cache_respects_capacity_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or pc.binary_length(uncached),
        capacity=4,
    )
    for batch in (
        [b"a", b"bb", b"a"],
        [b"ccc", b"a", b"dddd", b"eeeee", b"bb"],
        [b"eeeee", b"a"],
    ):
        assert cache.lookup(pa.array(batch)).to_pylist() == list(map(len, batch))
        assert len(cache.words) <= 4
    assert cache_misses == [b"a", b"bb", b"ccc", b"dddd", b"eeeee", b"eeeee"]
