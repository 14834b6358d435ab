"""Parity sketches of token sets.

Each token flips one bit of a sketch, so tokens shared by two sets cancel in the XOR of their sketches, whose Hamming
weight is at most the size d of their symmetric difference. Sketches are split into 64-bit blocks. At most d blocks
differ, so by the pigeonhole principle any d + 1 blocks of one sketch include a block that matches the other.
"""

from __future__ import annotations

import math

import numpy as np

from auditcast.llm.texts import GOLDEN, mix_hash64, run_starts
from auditcast.llm.token_sets import JaccardThreshold, get_set_sizes

# Number of low bits in a join key that encode its size band.
BAND_BITS = 6
# Non-empty blocks per token of allowed difference. The margin above 1 lets a set skip its most frequent blocks.
HEADROOM = 1.15
EXTRA_BLOCKS = 16


class ParitySketcher:
    """Builds parity sketches just wide enough for each size band at a given similarity threshold."""

    def __init__(self, threshold: JaccardThreshold):
        self.threshold = threshold
        self._n_blocks = [self._blocks_needed(1 << band) for band in range(33)]

    def sketch(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Return the sketch of a token set as an array of 64-bit blocks."""
        _, block_ids, bits = self._filled_blocks(tokens, band)
        blocks = np.zeros(self._n_blocks[band], np.uint64)
        blocks[block_ids] = bits
        return blocks

    def keys(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each non-empty block. Similar sets compared in ``band`` share at least one key.

        A key hashes the block's index, its bits and the XOR of its tokens, so unrelated sets don't match just
        because a few bits collide. The rare sets with too few blocks to guarantee a match also share a fallback key.
        """
        starts, block_ids, bits = self._filled_blocks(tokens, band)
        keys = mix_hash64(
            mix_hash64(bits + block_ids * GOLDEN)
            ^ np.bitwise_xor.reduceat(tokens, starts)
        )
        if len(keys) <= self.threshold.max_difference_in(band, len(tokens)):
            keys = np.append(keys, np.uint64(0))
        return (keys << BAND_BITS) | band

    def plausible_pairs(
        self, left: list[np.ndarray], right: list[np.ndarray], pair_mask: np.ndarray
    ) -> np.ndarray:
        """Filter the candidate pairs in ``pair_mask`` by set size and Hamming distance."""
        left_sizes = get_set_sizes(left)
        right_sizes = get_set_sizes(right)
        pair_mask = pair_mask & self.threshold.sizes_agree(left_sizes, right_sizes)
        band = self.threshold.bands(int(right_sizes.max())).start
        sketches = np.zeros((len(right), self._n_blocks[band]), np.uint64)
        for column in np.flatnonzero(pair_mask.any(axis=0)):
            sketches[column] = self.sketch(right[column], band)
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = np.flatnonzero(pair_mask[row])
            distances = np.bitwise_count(
                sketches[candidates] ^ self.sketch(left[row], band)
            ).sum(axis=1, dtype=np.int64)
            pair_mask[row, candidates] = distances <= self.threshold.max_difference(
                left_sizes[row] + right_sizes[candidates]
            )
        return pair_mask

    def _filled_blocks(
        self, tokens: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each non-empty block's token offset, index and parity bits. Tokens are sorted, so blocks are too."""
        block_ids = ((tokens >> 32) * self._n_blocks[band]) >> 32
        starts = run_starts(block_ids)
        return (
            starts,
            block_ids[starts],
            np.bitwise_xor.reduceat(1 << (tokens & 63), starts),
        )

    def _blocks_needed(self, size: int) -> int:
        """Return the block count at which ``size`` tokens are expected to fill ``HEADROOM`` times the max difference."""
        target_filled = min(
            HEADROOM * self.threshold.max_difference(2 * size), 0.9 * size
        )
        n_blocks = target_filled + 1
        while -n_blocks * math.expm1(-size / n_blocks) < target_filled:
            n_blocks *= 1.02
        return math.ceil(n_blocks) + EXTRA_BLOCKS
