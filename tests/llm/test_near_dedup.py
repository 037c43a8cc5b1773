"""Test that near-duplicate groups match an all-pairs comparison of shingle sets."""

import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    row_multiset,
    create_df,
    generate_text,
    words,
    write_corpus,
)
from tillbook.llm import near_dedup, queries
from tillbook.llm.hashing import deterministic_randoms
from tillbook.llm.signatures import SignatureIndex
from tillbook.registry import get_query_sql


def generate_near_duplicates(
    seed: int, count: int, length: int, max_edits: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        edited = words(seed, length)
        for position in rng.sample(range(0, length, 7), rng.randint(1, max_edits)):
            edited[position] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(edited))
    return texts


@pytest.fixture(scope="module")
def tangled_corpus(tmp_path_factory) -> str:
    """Write a corpus of near-duplicate edge cases.

    It includes large clusters near the similarity threshold, a transitive chain whose endpoints
    do not overlap, and a pair with a similarity of exactly 0.75.
    """
    chain, tie = words(7, 200), words(8, 44)
    texts = (
        generate_near_duplicates(1, 150, 80, 5)
        + generate_near_duplicates(2, 40, 300, 2)
        + generate_near_duplicates(3, 30, 20, 2)
    )
    texts += [" ".join(chain[start : start + 84]) for start in range(0, 120, 10)]
    texts += [
        f"{generate_text(9, 30)} {generate_text(100 + n, n % 12)}" for n in range(40)
    ]
    texts += [
        " ".join(tie),
        " ".join(tie[:34]),
        " ".join(tie[11:]),
        "Two Words",
        "two\twords ",
    ]
    texts += ["É", "é", "", "", None, " "]
    random.Random(0).shuffle(texts)
    return write_corpus(tmp_path_factory.mktemp("tangled"), list(enumerate(texts)))


@pytest.mark.parametrize("corpus", ["tangled_corpus", "sample_shop"])
def test_groups_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, get_query_sql(queries.near_duplicates))


def test_small_block_size_produces_same_groups(spark, tangled_corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", 8)
    monkeypatch.setattr(near_dedup, "_CROWDED", 3)
    result_df = queries.near_duplicates(spark, tangled_corpus)
    assert_matches_sql(
        result_df, tangled_corpus, get_query_sql(queries.near_duplicates)
    )


@pytest.mark.parametrize("index", [SignatureIndex(), SignatureIndex(10, 6, 2, bits=4)])
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    chunks = np.arange(index.length).reshape(-1, index.chunk_size)
    for _ in range(200):
        symbols = np.tile(
            rng.integers(1 << index.bits, size=index.length, dtype=np.uint16), (2, 1)
        )
        # Worst case: every chunk but one has just enough mismatches to exceed its error tolerance.
        mismatches = rng.permuted(rng.permutation(chunks), axis=1)[
            :, : index.chunk_errors + 1
        ]
        symbols[1, mismatches.ravel()[: index.max_distance]] ^= 1
        first, second = index.keys(symbols)
        assert (first == second).any()


def test_signature_distance_follows_binomial_distribution():
    index = SignatureIndex()
    sets = deterministic_randoms(400_000).reshape(-1, 400)
    pairs = [
        index.symbols(index.sign(members), index.sign(members[:300]))
        for members in sets
    ]
    distances = np.array([np.count_nonzero(first != second) for first, second in pairs])
    assert distances.mean() == pytest.approx(index.length * 0.25, rel=0.03)
    assert distances.var() == pytest.approx(index.length * 0.25 * 0.75, rel=0.15)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (4, first),
        (4, first),
        (6, f"{first} more"),
        (4, second),
        (None, third),
    ]
    rows += [(8, None), (9, "")]
    deduped_df = near_dedup.drop_near_duplicates(create_df(spark, rows))
    assert row_multiset(deduped_df.collect()) == row_multiset(
        [(4, first), (4, second), (None, third), (8, None), (9, "")]
    )
