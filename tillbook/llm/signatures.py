"""b-bit MinHash signatures (Li and König, 2010) with multi-index hashing (Norouzi et al., 2012)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

from tillbook.llm.hashing import deterministic_randoms, mix64

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index in which signatures within Hamming distance ``max_distance`` share a key.

    A symbol is ``bits`` bits of one MinHash. The signature has enough chunks of ``chunk_size``
    symbols that, by the pigeonhole principle, one chunk has at most ``chunk_errors`` mismatches.
    Each way of omitting that many positions from a chunk produces one key from the remaining ones.

    With the defaults, sets with a Jaccard similarity of 0.75 share no key with probability 2e-9.
    Lower similarities need a smaller ``chunk_size``.
    """

    max_distance: int = 39
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if not (0 <= self.chunk_errors < self.chunk_size and 1 <= self.bits <= 16):
            raise ValueError(
                "chunk_errors must be below chunk_size, and bits from 1 to 16"
            )

    @property
    def length(self) -> int:
        """Number of symbols in a signature."""
        return (self.max_distance // (self.chunk_errors + 1) + 1) * self.chunk_size

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return deterministic_randoms(self.length) | 1

    @cached_property
    def _key_places(self) -> np.ndarray:
        chunks = np.arange(self.length).reshape(-1, self.chunk_size)
        key_size = self.chunk_size - self.chunk_errors
        return np.array(
            [indices for chunk in chunks for indices in combinations(chunk, key_size)]
        )

    def sign(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of 64-bit shingle digests."""
        values = (shingles >> 32).astype(np.uint32) | 1
        permutations = self._multipliers.astype(np.uint32)[:, None]
        min_hashes = np.full(self.length, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return ((min_hashes >> 1) & ((1 << self.bits) - 1)).astype("<u2").tobytes()

    def symbols(self, *signatures: bytes) -> np.ndarray:
        """Unpack signatures into a symbol matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.length)

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of signed 64-bit index keys for each row of symbols."""
        position_hashes = mix64(symbols + self._multipliers)
        return position_hashes[:, self._key_places].sum(axis=2).view(np.int64)

    def plausible_distance(self, similarity: float, max_miss_rate: float = 1e-9) -> int:
        """Return a Hamming distance cutoff of at least ``max_distance``.

        Sets with the given ``similarity`` exceed it with probability at most ``max_miss_rate``.
        """
        tail_prob = 0.0
        for distance in range(self.length, self.max_distance, -1):
            prob = (1 - similarity) ** distance * similarity ** (self.length - distance)
            tail_prob += comb(self.length, distance) * prob
            if tail_prob > max_miss_rate:
                return distance
        return self.max_distance
