"""Substring deduplication using content-defined chunking.

Text is split at the sliding-window minima of its gear rolling hash. Boundaries depend on content,
so an insertion changes only nearby chunks, and a repeated passage produces the same chunks in
every document. The first occurrence of each distinct chunk is treated as the original.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, collect_list, inline

from tillbook.llm.documents import DOC_KEY, attach, min_by_doc_id, keyed_texts, utf8
from tillbook.llm.hashing import digests, gear_minima
from tillbook.llm.spans import SPANS_SCHEMA, with_span_totals
from tillbook.llm.tasks import temp_column_name, with_computed_columns
from tillbook.scratch import scratch_tables
from tillbook.session import materialize

GEAR_WINDOW = 16


def mark_repeated_chunks(
    docs: DataFrame, max_chunk: int = 64, min_run: int = 96
) -> DataFrame:
    """Mark passages that occur earlier in the corpus, for removal by ``remove_spans``.

    Adds ``n_chunks``, the byte ranges ``spans``, and the totals ``n_bytes``, ``n_removed`` and
    ``n_spans``. Chunks have up to ``max_chunk`` bytes, half as many on average. A chunk is a
    duplicate if it occurs in a document with a smaller ID or earlier in the same text. Only
    duplicate runs of at least ``min_run`` bytes are marked, so common phrases are kept. Every
    repeated passage of at least ``min_run + 2 * max_chunk + GEAR_WINDOW`` bytes is guaranteed to
    be marked, except at its ends.

    Null and empty texts have no chunks. Null IDs sort last, and ties on ID are broken by text
    hash. Rows with the same ID and text count as one document and get the same result.
    """
    if max_chunk < 1:
        raise ValueError("max_chunk must be positive")

    def list_distinct_chunks(data: bytes) -> tuple:
        unique_digests, first_indices = np.unique(
            chunk_digests(data, max_chunk), return_index=True
        )
        return unique_digests.view(np.int64), first_indices

    def find_duplicate_spans(data: bytes, original_indices: list[int] | None) -> tuple:
        bounds = chunk_bounds(data, max_chunk)
        return len(bounds) - 1, _repeated_runs(
            data, bounds, original_indices or [], min_run
        )

    chunk_arrays = with_computed_columns(
        keyed_texts(docs),
        list_distinct_chunks,
        ["data"],
        "digest array<long>, place array<long>",
        DOC_KEY,
    )
    chunks = chunk_arrays.select(*DOC_KEY, inline(arrays_zip("digest", "place")))
    # Only the first occurrence is joined back, so a frequent chunk aggregates to one row per task.
    first_occurrences = chunks.groupBy("digest").agg(
        min_by_doc_id("place").alias("first")
    )
    first_occurrences = first_occurrences.select(
        "first.doc_id", "first.text_hash", "first.place"
    )
    original_indices_col = temp_column_name()
    originals_by_doc = first_occurrences.repartition(*DOC_KEY).groupBy(*DOC_KEY)
    with scratch_tables(docs.sparkSession):
        originals_by_doc = materialize(
            originals_by_doc.agg(collect_list("place").alias(original_indices_col))
        )
    marked = with_computed_columns(
        attach(docs, originals_by_doc),
        find_duplicate_spans,
        [utf8(), original_indices_col],
        f"n_chunks long, spans {SPANS_SCHEMA}",
    )
    return with_span_totals(marked.drop(original_indices_col))


def chunk_bounds(data: bytes, max_chunk: int) -> np.ndarray:
    """Return the chunk boundary offsets, from 0 to the length of the text.

    A boundary follows each selected window, so the first chunk may be longer by ``GEAR_WINDOW``.
    """
    if not data:
        return np.zeros(1, np.int64)
    cut_points = gear_minima(data, GEAR_WINDOW, max_chunk)[0] + GEAR_WINDOW
    return np.concatenate([[0], cut_points[cut_points < len(data)], [len(data)]])


def chunk_digests(data: bytes, max_chunk: int) -> np.ndarray:
    """Hash each chunk with its preceding window, so tiny chunks do not match by chance."""
    bounds = pairwise(memoryview(chunk_bounds(data, max_chunk)))
    return digests(data[start and start - GEAR_WINDOW : end] for start, end in bounds)


def _repeated_runs(
    data: bytes, bounds: np.ndarray, original_indices: list[int], min_run: int
) -> list[tuple[int, int]]:
    is_duplicate = np.zeros(len(bounds) + 1, bool)
    is_duplicate[1:-1] = True
    is_duplicate[1:][original_indices] = False
    runs = bounds[is_duplicate[1:] != is_duplicate[:-1]].reshape(-1, 2)
    char_aligned_spans = (
        (_character_start(data, start, 1), _character_start(data, end, -1))
        for start, end in runs[runs[:, 1] - runs[:, 0] >= min_run].tolist()
    )
    return [(start, end) for start, end in char_aligned_spans if start < end]


def _character_start(data: bytes, offset: int, step: int) -> int:
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += step
    return offset
