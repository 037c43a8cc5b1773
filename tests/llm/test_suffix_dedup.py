"""Test that suffix array deduplication marks the same bytes as a brute-force window comparison."""

import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm import queries
from tillbook.llm.suffix_dedup import drop_repeated_strings, mark_repeated_strings


def brute_force_dedup(rows: list[tuple], length: int):
    """Yield the document ID, duplicate spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[n : n + length] for _, data in texts for n in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if counts[data[n : n + length]] > 1:
                mask[n : n + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, bucket_suffixes: int
) -> None:
    marked_df = mark_repeated_strings(create_df(spark, rows), length, bucket_suffixes)
    expected = [(doc_id, spans) for doc_id, spans, _ in brute_force_dedup(rows, length)]
    assert row_multiset(marked_df.select("doc_id", "spans").collect()) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("length", "letters"), [(3, "abcdefghijklmnop\0é"), (13, "a\0")]
)
def test_finds_random_repeats_across_bucket_boundaries(spark, length, letters):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    rows = [(rng.choice([None, *range(20)]), text) for text in texts]
    assert_matches_brute_force(spark, rows + rows[:3], length, bucket_suffixes=120)


def test_finds_exact_byte_spans_of_frequent_passage(spark):
    rng = random.Random(0)
    passage = generate_text(0, 90)
    rows = [
        (
            n,
            generate_text(n, 9)
            + passage[rng.randrange(150) : rng.randrange(200, 420)]
            + generate_text(n + 500, 9),
        )
        for n in range(1, 120)
    ]
    ascii_text = generate_text(-1000, 90).encode("ascii", "ignore").decode()
    rows += enumerate(
        [
            f"a{ascii_text[:200]}b",
            f"c{ascii_text[:200]}d",
            ascii_text[250:449],
            ascii_text[250:449],
        ],
        200,
    )
    rows += [(300, "x" * 200), (301, "y" * 201), (302, f"start {'abc' * 60_000} end")]
    assert_matches_brute_force(spark, rows, 200, bucket_suffixes=3000)


def test_sample_corpus_report_matches_brute_force(spark, sample_shops):
    corpus_dir = sample_shops / "sf0.001"
    table = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force_dedup(
            list(zip(table["doc_id"], table["text"])), 200
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert row_multiset(
        queries.suffix_array_dedup(spark, str(corpus_dir)).collect()
    ) == row_multiset(expected)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    rows = [
        (1, "a 0123456789é b"),
        (2, "c-0123456789è d"),
        (3, "0123456789"),
        (4, ""),
        (5, None),
    ]
    deduped_df = drop_repeated_strings(create_df(spark, rows), min_length=10)
    assert row_multiset(deduped_df.collect()) == row_multiset(
        [(1, "a  b"), (2, "c- d"), (4, ""), (5, None)]
    )
