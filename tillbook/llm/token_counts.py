"""Exact token counts, computed map-side with a two-tier lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to the tokenizer through a per-worker cache. Pre-tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, when
from sentencepiece import SentencePieceProcessor

from tillbook.llm.documents import utf8
from tillbook.llm.hashing import digests
from tillbook.llm.tasks import map_rows, with_computed_arrays
from tillbook.llm.tokenizing import SPLIT_BYTES, PreTokenCache, pre_tokenize

# SentencePiece encodes spaces as this character and treats it as a space in its input.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_SAMPLED_BYTES = 1 << 14


def count_tokens(
    docs: DataFrame,
    model_file: str | Path,
    limit: int = 4096,
    table_slots: int = 1 << 20,
    cache_entries: int = 1_000_000,
    sample_size: int = 5000,
) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` and ``over_limit`` (true above ``limit`` tokens).

    Counts match encoding the full text with the SentencePiece BPE model in ``model_file``,
    excluding BOS and EOS tokens. The lookup table has ``table_slots`` slots of 12 bytes and is
    built from about ``sample_size`` documents. These two settings and ``cache_entries`` affect
    only performance, never the counts.

    Null and empty texts have zero tokens. Each row is counted independently of its id.
    """
    counter = _TokenCounter(Path(model_file).read_bytes(), table_slots, cache_entries)
    # Prepend a space, as the model does, so that every pre-token starts with one.
    n_bytes = length(utf8()).cast("long")
    prefixed_text = concat(when(n_bytes > 0, lit(b" ")).otherwise(lit(b"")), utf8())

    texts = docs.select(prefixed_text.alias("data"))
    sample = texts.sample(min(1.0, sample_size / max(1, texts.count())), seed=0)
    sample = sample.filter(length("data") <= _MAX_SAMPLED_BYTES).repartition(1)
    entries = map_rows(
        sample, counter.choose_entries, "digest long, length int"
    ).toArrow()
    counter.fill(
        entries["digest"].to_numpy().view(np.uint64), entries["length"].to_numpy()
    )
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.BinaryArray) -> list[pa.Array]:
        return [pa.array(broadcast_counter.value.count(texts))]

    with_counts = with_computed_arrays(
        docs, count_batch, [prefixed_text], "n_tokens long", slice_bytes=SPLIT_BYTES
    )
    return with_counts.withColumns(
        {"n_bytes": n_bytes, "over_limit": col("n_tokens") > limit}
    )


class _TokenCounter:
    """Token counter backed by a lookup table and a per-worker cache.

    Each table slot holds the digest and token count of one pre-token.
    """

    def __init__(self, model: bytes, slots: int, cache_entries: int):
        _require_independent_words(SentencePieceProcessor(model_proto=model))
        self._model = model
        self._slots = slots
        self._cache_entries = cache_entries
        self._digests = self._lengths = None

    @cached_property
    def _cache(self) -> PreTokenCache:
        model = SentencePieceProcessor(model_proto=self._model)

        def count_word_tokens(words: list[str]) -> list[int]:
            # The model adds the leading space back, unless the rest of the word is empty.
            encoded = model.encode([word[1:] for word in words], num_threads=1)
            return [len(ids) or 1 for ids in encoded]

        return PreTokenCache(count_word_tokens, self._cache_entries)

    def choose_entries(self, sample: Iterable[tuple]) -> Iterator[tuple]:
        """Return the digest and token count of the most frequent pre-token for each slot."""
        texts = pa.array([data for (data,) in sample], pa.binary())
        pre_tokens, indices, _ = pre_tokenize(texts, _is_space_run_start)
        frequencies = np.bincount(indices)
        hashes = digests(pre_tokens)
        by_frequency = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies > 1)
        ]
        selected = by_frequency[
            np.unique(hashes[by_frequency] % self._slots, return_index=True)[1]
        ]
        token_counts = self._cache.look_up([pre_tokens[i] for i in selected.tolist()])
        return zip(hashes[selected].view(np.int64).tolist(), token_counts, strict=True)

    def fill(self, hashes: np.ndarray, token_counts: np.ndarray) -> None:
        """Build the lookup table from pre-token digests and their token counts."""
        self._digests = np.zeros(self._slots, np.uint64)
        self._lengths = np.zeros(self._slots, np.int32)
        self._digests[hashes % self._slots] = hashes
        self._lengths[hashes % self._slots] = token_counts

    def count(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, indices, text_offsets = pre_tokenize(texts, _is_space_run_start)
        hashes = digests(pre_tokens)
        slots = hashes % self._slots
        token_counts = self._lengths[slots]
        is_miss = self._digests[slots] != hashes
        token_counts[is_miss] = self._cache.look_up(
            list(compress(pre_tokens, is_miss.tolist()))
        )
        return np.diff(
            np.append(0, token_counts[indices].cumsum(dtype=np.int64))[text_offsets]
        )


def _is_space_run_start(
    second_last: np.ndarray, last: np.ndarray, byte: np.ndarray
) -> np.ndarray:
    marker = _SPACE_MARKER.encode()
    return (
        (byte == 0x20)
        & (last != 0x20)
        & ((second_last != marker[-2]) | (last != marker[-1]))
    )


def _require_independent_words(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    has_multiword_piece = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )
    preserves_whitespace = model.normalize("a  b\n ") == " a  b\n ".replace(
        " ", _SPACE_MARKER
    )
    if has_multiword_piece or not preserves_whitespace or _SPACE_MARKER not in pieces:
        raise ValueError(
            "the model must keep all spaces and have no piece that spans two words"
        )
