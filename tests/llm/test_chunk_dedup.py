"""Test that chunk deduplication keeps first occurrences and removes later ones at any offset."""

import numpy as np

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm.chunk_dedup import (
    GEAR_WINDOW,
    chunk_bounds,
    chunk_digests,
    mark_repeated_chunks,
)
from tillbook.llm.spans import remove_spans


def generate_ascii_text(seed: int, count: int) -> str:
    return generate_text(seed, count).encode("ascii", "ignore").decode()


def reference_chunk_dedup(rows: list[tuple[int, str]]):
    """Yield each ASCII document with long runs of previously seen chunks removed."""
    seen = set()
    for doc_id, text in sorted(rows):
        bounds = chunk_bounds(text.encode(), 64)
        output = ""
        dup_run = ""
        for start, end, digest in zip(
            bounds, bounds[1:], chunk_digests(text.encode(), 64)
        ):
            if digest in seen:
                dup_run += text[start:end]
            else:
                output = output + dup_run * (len(dup_run) < 96) + text[start:end]
                dup_run = ""
            seen.add(digest)
        yield doc_id, output + dup_run * (len(dup_run) < 96)


def test_insertion_changes_only_nearby_chunks():
    data = generate_text(0, 2000).encode()
    shifted = b"!" + data[:5000] + b"a few more bytes" + data[5000:]
    sizes = np.diff(chunk_bounds(data, 64))
    assert sizes.min() > 0 and sizes[1:].max() <= 64 and sizes[0] < 64 + GEAR_WINDOW
    changed = set(chunk_digests(shifted, 64)) - set(chunk_digests(data, 64))
    assert len(changed) <= 8 < len(sizes) / 20


def test_matches_sequential_reference(spark):
    parts = [generate_ascii_text(seed, 5 + 7 * seed) for seed in range(12)]
    rows = [
        (n, " ".join(parts[n * k % 12] for k in range(1, n % 5 + 2)))
        for n in range(40, 0, -1)
    ]
    rows += [(50, "ab" * 4000), (51, generate_ascii_text(99, 40_000) * 2)]
    deduped_df = remove_spans(mark_repeated_chunks(create_df(spark, rows)))
    assert row_multiset(deduped_df.select("doc_id", "text").collect()) == row_multiset(
        reference_chunk_dedup(rows)
    )


def test_removes_long_duplicates_and_keeps_short_boilerplate(spark):
    phrase = "All rights are reserved by their respective owners and their heirs."
    rows = []
    for n in range(100):
        passage = generate_text(1000 + n, 60).encode()[:241].decode(errors="ignore")
        for k in (n, n + 100):
            rows.append(
                (
                    k,
                    f"{generate_text(k, k % 37)}{passage}{generate_text(5000 + k, 20)} {phrase}",
                )
            )
    texts = dict(rows)
    for row in remove_spans(mark_repeated_chunks(create_df(spark, rows))).collect():
        assert row.n_spans == (row.doc_id >= 100) and row.text.endswith(phrase)
        assert len(row.text.encode()) + row.n_removed == len(texts[row.doc_id].encode())


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (9, first),
        (5, second),
        (5, second),
        (7, third),
        (7, third + " x"),
    ]
    marked_df = mark_repeated_chunks(
        create_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100)])
    )
    duplicates_df = marked_df.filter("n_removed > 0").select("doc_id")
    assert row_multiset(duplicates_df.collect()) == row_multiset([(None,), (7,)])
