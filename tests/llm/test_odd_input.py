"""Test that every operator preserves edge-case rows and extra columns, and accepts empty input."""

import pytest
from pyspark.sql.functions import concat, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm.chunk_dedup import mark_repeated_chunks
from tillbook.llm.decontamination import mark_contamination
from tillbook.llm.fingerprints import fingerprint_documents
from tillbook.llm.html_text import extract_text
from tillbook.llm.near_dedup import group_near_duplicates
from tillbook.llm.packing import pack
from tillbook.llm.queries import COUNTING_TOKENIZER
from tillbook.llm.suffix_dedup import mark_repeated_strings
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.llm.url_filter import classify_urls


def toxicity(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return score_toxicity(docs, train_toxicity(docs, labels))


def contamination(docs):
    return mark_contamination(
        docs, docs.filter("doc_id < 20").withColumn("item_id", docs.doc_id)
    )


def urls(docs):
    pages = docs.withColumn("url", concat(lit("http://"), "text"))
    return classify_urls(pages, pages.filter("doc_id > 4"))


# Operators, each keyed by one of its output columns.
OPERATORS = {
    "n_chunks": mark_repeated_chunks,
    "sequence_id": lambda docs: pack(docs.withColumn("length", lit(700))),
    "n_removed": mark_repeated_strings,
    "n_tokens": lambda docs: count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER)),
    "listed": urls,
    "kept": group_near_duplicates,
    "n_chars": lambda docs: extract_text(docs.withColumn("html", docs.text)),
    "score": toxicity,
    "n_words": contamination,
    "tree": fingerprint_documents,
}
INTERNAL_COLUMN_NAMES = [
    "data",
    "text_hash",
    "digest",
    "node",
    "count",
    "toxic",
    "start",
    "_0",
    "a.b c",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (4, "x"),
        (4, generate_text(1, 80)),
    ]
    docs = create_df(spark, [*rows, (20, long_text), (21, f"{long_text}!")])
    # Deliberately include invalid UTF-8 bytes.
    docs = docs.union(spark.sql("SELECT 22L, string(x'61ff20c3')"))
    return docs.withColumns({name: lit("foreign") for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_edge_case_rows_and_preserves_extra_columns(odd_docs, result):
    result_df = OPERATORS[result](odd_docs.withColumn(result.upper(), lit("foreign")))
    assert [name.lower() for name in result_df.columns].count(result) == 1
    rows = result_df.collect()
    assert row_multiset([row.doc_id] for row in rows) == row_multiset(
        odd_docs.select("doc_id").collect()
    )
    assert all(row[result] not in (None, "foreign") for row in rows)
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"foreign"}


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert OPERATORS[result](create_df(spark, [])).select(result).collect() == []
