"""Static range asymmetric numeral system (rANS) block coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i belongs to lane i modulo the number of lanes. Each lane has a 64-bit state and all share one stream of
32-bit words, so each step codes one symbol per lane in a vectorised operation. The encoder runs backwards; its final
states form a checkpoint from which the block can be decoded independently of other blocks.
"""

from __future__ import annotations

import numpy as np

STATE_LOWER_BOUND = (
    20  # Frequency precision in bits; the minimum coder state is LOWEST_STATE.
)
WORD_BITS = 32
LOWEST_STATE = 1 << 31

# Each lane's state takes eight bytes in the checkpoint, so amortise it over many symbols.
SYMBOLS_PER_LANE = 512
MAX_LANES = 8192


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2**STATE_LOWER_BOUND``, with at least 1 per observed symbol."""
    observed = counts > 0
    remaining_slots = (1 << STATE_LOWER_BOUND) - observed.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << STATE_LOWER_BOUND} different symbols")
    frequencies = (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    ) + observed
    frequencies[counts.argmax()] += (1 << STATE_LOWER_BOUND) - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        symbol_ids = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self.symbol_at = np.repeat(symbol_ids, frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the final lane states and the stream of 32-bit words."""
        num_lanes = min(MAX_LANES, len(symbols) // SYMBOLS_PER_LANE + 1)
        states = np.full(num_lanes, LOWEST_STATE, "<u8")
        words = [np.zeros(0, "<u4")]
        for start in reversed(range(0, len(symbols), num_lanes)):
            chunk = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(chunk)]
            frequency = self.frequencies[chunk]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(
                state >= frequency * (LOWEST_STATE >> STATE_LOWER_BOUND << WORD_BITS)
            )
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= WORD_BITS
            quotient = state // frequency
            state += (
                (quotient << STATE_LOWER_BOUND)
                - quotient * frequency
                + self.starts[chunk]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        states = states.copy()
        symbols = np.empty(num_symbols, "<u4")
        offset = 0
        for start in range(0, num_symbols, len(states)):
            state = states[: num_symbols - start]
            slots = state & (1 << STATE_LOWER_BOUND) - 1
            symbols[start : start + len(state)] = chunk = self.symbol_at[
                slots.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self.frequencies[chunk] * (state >> STATE_LOWER_BOUND)
                + slots
                - self.starts[chunk]
            )
            renorm_lanes = np.flatnonzero(state < LOWEST_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(words) or (states != LOWEST_STATE).any():
            raise ValueError("the block doesn't decode under this frequency table")
        return symbols
