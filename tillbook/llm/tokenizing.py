"""Split text into pre-tokens, the units a BPE tokenizer encodes independently, and cache them.

Words repeat heavily in a corpus, so a cache lookup is far cheaper than rerunning the BPE merges.
The caches are stored in broadcast variables, which a Python worker reuses across tasks.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.documents import decode_utf8

# Pre-tokenization batch size. Larger batches have a lower proportion of distinct pre-tokens.
SPLIT_BYTES = 2 << 20

_SCANNED_BYTES = 1 << 17
_MAX_CACHED_LENGTH = 64
_CACHE_MISS_BATCH_SIZE = 256


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


class PreTokenizedBatch(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``i`` consists of ``distinct[k]`` for each ``k`` in ``picks[bounds[i]:bounds[i+1]]``.
    """

    distinct: list[bytes]
    picks: np.ndarray
    bounds: np.ndarray


def pre_tokenize(
    texts: pa.BinaryArray, is_boundary: Callable[..., np.ndarray]
) -> PreTokenizedBatch:
    """Split texts before each byte for which ``is_boundary(second_last, last, byte)`` is true."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_start = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 2, _SCANNED_BYTES):
        block = data[start : start + _SCANNED_BYTES + 2]
        is_start[start + 2 : start + len(block)] = is_boundary(
            block[:-2], block[1:-1], block[2:]
        )
    is_start[offsets] = True
    pre_token_offsets = is_start.nonzero()[0]
    encoded = _to_binary_array(
        pa.py_buffer(data), pre_token_offsets
    ).dictionary_encode()
    return PreTokenizedBatch(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        pre_token_offsets.searchsorted(offsets),
    )


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


class PreTokenCache:
    """Cache of ``compute`` results for up to roughly ``capacity`` pre-tokens.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[list[str]], list], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def look_up(self, pre_tokens: list[bytes]) -> list:
        """Return the result for each pre-token, computing cache misses in batches."""
        results = list(map(self._known.get, pre_tokens))
        misses = [i for i, result in enumerate(results) if result is None]
        if len(self._known) + len(misses) > self._capacity:
            for _ in range(len(self._known) - self._capacity // 2):
                self._known.popitem()
        for start in range(0, len(misses), _CACHE_MISS_BATCH_SIZE):
            indices = misses[start : start + _CACHE_MISS_BATCH_SIZE]
            computed = self._compute([decode_utf8(pre_tokens[i]) for i in indices])
            for i, result in zip(indices, computed, strict=True):
                results[i] = result
                if len(pre_tokens[i]) <= _MAX_CACHED_LENGTH:
                    self._known[pre_tokens[i]] = result
        return results


class ByteLevelEncoder:
    """Caching encoder for a byte-level BPE tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str, cache_entries: int = 340_000):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        is_context_sensitive = any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or is_context_sensitive
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves texts as they are"
            )
        self._definition = tokenizer_json
        self._cache_entries = cache_entries
        self._added = {token["id"]: token["content"].encode() for token in added_tokens}

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as little-endian 32-bit token ids, without adding special tokens."""
        pre_tokens, indices, text_offsets = pre_tokenize(texts, self._may_split)
        ids = pa.array(self._cache.look_up(pre_tokens), pa.binary()).take(indices)
        _, offsets, data = ids.buffers()
        return _to_binary_array(
            data, np.frombuffer(offsets, np.int32, len(ids) + 1)[text_offsets]
        )

    def _may_split(
        self, second_last: np.ndarray, last: np.ndarray, byte: np.ndarray
    ) -> np.ndarray:
        split_pairs, may_be_space = self._split_tables
        after_multibyte_space = may_be_space.take(second_last) & (last > 0x7F)
        return (
            split_pairs.take((last.astype(np.uint16) << 8) | byte)
            & ~after_multibyte_space
        )

    @cached_property
    def _split_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for finding safe split points.

        The tokenizer always splits where whitespace begins and where punctuation follows a word.
        """
        values = np.arange(256)
        is_alnum = np.array([bytes([value]).isalnum() for value in range(256)])
        split_pairs = np.outer(values > 0x20, np.isin(values, list(b" \t\n\r")))
        split_pairs |= np.outer(is_alnum, ~is_alnum & (values < 0x80))
        for content in self._added.values():
            split_pairs[list(content[:-1]), list(content[1:])] = False
        # Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
        return split_pairs.ravel(), np.isin(values, [0x80, 0x81, 0x9A, 0xA0, 0xC2])

    @cached_property
    def _cache(self) -> PreTokenCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | self._added
        token_lengths = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

        def encode_words(words: list[str]) -> list[bytes]:
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
            offsets = 4 * token_lengths[ids].cumsum().searchsorted(word_ends, "right")
            data = ids.tobytes()
            return [data[start:end] for start, end in pairwise(offsets.tolist())]

        return PreTokenCache(encode_words, self._cache_entries)
