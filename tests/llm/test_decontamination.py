"""Test that the prefix-filtered join finds the same benchmark n-grams as an exhaustive search."""

import random

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_df,
    generate_text,
    words,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated, mark_contamination
from tillbook.registry import get_query_sql

BENCHMARK_SCHEMA = "item_id string, text string"


@pytest.fixture(scope="module")
def two_word_corpus(tmp_path_factory) -> str:
    """Write a corpus with a two-word vocabulary.

    Every shingle is frequent, so most candidates are only rejected by word-level verification.
    """
    rng = random.Random(0)

    def random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "é-", "é\n"], k=rng.randrange(6, word_limit))
        )

    documents = [random_text(40) for _ in range(80)] + EDGE_CASE_TEXTS
    items = [random_text(14) for _ in range(14)] + [None, "?!", "X", "two three four"]
    corpus_dir = tmp_path_factory.mktemp("two_words")
    return write_corpus(
        corpus_dir, list(enumerate(documents)), benchmark=list(enumerate(items))
    )


@pytest.mark.parametrize("corpus", ["two_word_corpus", "sample_shop"])
def test_hits_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert 0 < result_df.filter("contaminated").count() < result_df.count()
    assert_matches_sql(
        result_df, corpus_dir, get_query_sql(queries.benchmark_contamination)
    )


def test_locates_hits_at_end_of_long_text_and_with_null_or_duplicate_ids(spark):
    item = words(0, 12)
    benchmark = create_df(
        spark, [(key, " ".join(item)) for key in ("b", "b", None)], BENCHMARK_SCHEMA
    )
    leak = " ".join(item[2:]).replace("a", "A")
    near_miss = " ".join(item[:9])
    rows = [
        (1, f"{generate_text(1, 60_000)} {leak}"),
        (1, near_miss),
        (None, leak),
        (None, leak),
    ]
    marked_df = mark_contamination(create_df(spark, rows), benchmark)
    assert row_multiset(
        marked_df.select("doc_id", "hit_words", "item_ids").collect()
    ) == row_multiset(
        [
            (1, list(range(60_000, 60_010)), ["", "b"]),
            (1, [], []),
            *[(None, list(range(10)), ["", "b"])] * 2,
        ]
    )
    assert row_multiset(
        drop_contaminated(create_df(spark, rows), benchmark).collect()
    ) == row_multiset([(1, near_miss)])
