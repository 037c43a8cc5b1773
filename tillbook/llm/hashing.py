"""Vectorised hashes of byte windows, words and word shingles."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# Long texts are hashed in blocks of this many bytes to bound the size of intermediate arrays.
_BLOCK = 1 << 17
_WHITESPACE_PATTERN = re.compile(rb"\s")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def deterministic_randoms(count: int) -> np.ndarray:
    """Generate pseudorandom unsigned 64-bit values that are reproducible across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


_GEAR_TABLE = deterministic_randoms(256).astype(np.uint32)


def digests(strings: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit digest of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def gear_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the 32-bit gear hash of every ``window`` consecutive bytes (a power of two up to 32).

    The rolling form is ``hash = (hash << 32 // window) + GEAR[byte]``, which shifts a byte out
    after ``window`` steps. Here all positions are computed at once, by doubling the window.
    """
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < window:
        hashes = (hashes[:-width] << (width * 32 // window)) + hashes[width:]
        width *= 2
    return hashes


def gear_minima(
    data: bytes, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the leftmost window with the minimum gear hash in every ``choices`` consecutive windows.

    Each such minimizer depends only on the bytes in those windows, so identical passages yield the
    same minimizers at any offset. Returns the start of each minimizer and the start of the first
    range of windows that selects it; it stays selected until the next minimizer's range starts.
    """
    values = np.frombuffer(data, np.uint8)
    overlap = window + choices - 2
    minimizers = [np.empty(0, np.int64)]
    range_starts = [np.empty(0, np.int64)]
    for block_start in range(0, len(values) - overlap, _BLOCK):
        hashes = gear_hashes(
            values[block_start : block_start + _BLOCK + overlap], window
        )
        packed_minima = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
        width = 1
        while width < choices:
            step = min(width, choices - width)
            packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
            width += step
        change_indices = run_starts(packed_minima)
        minimizers.append(block_start + (packed_minima[change_indices] & 0x7FFFFFFF))
        range_starts.append(block_start + change_indices)
    minimizers = np.concatenate(minimizers)
    range_starts = np.concatenate(range_starts)
    change_indices = run_starts(minimizers)
    return minimizers[change_indices], range_starts[change_indices]


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words in batches of bounded size."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(data, start + _BLOCK):
        yield data[start : separator.start()].split()
        start = separator.end()
    yield data[start:].split()


def word_hashes(data: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a digest of each word."""
    return np.concatenate([digests(words) for words in word_blocks(data)])


def shingle_hashes(word_digests: np.ndarray, width: int) -> np.ndarray:
    """Combine word digests into a hash for each shingle of ``width`` consecutive words."""
    num_shingles = max(0, len(word_digests) - width + 1)
    hashes = word_digests[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _GOLDEN_GAMMA + word_digests[offset : offset + num_shingles]
    return hashes
