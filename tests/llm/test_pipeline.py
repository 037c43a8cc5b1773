"""Test that each pipeline stage removes exactly the test data it targets."""

from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_text, write_corpus
from tillbook.llm.documents import read_table
from tillbook.llm.queries import PACKING_TOKENIZER
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.session import materialize

PASSAGE = generate_text(900, 60)
QUESTION = generate_text(901, 15)
CLEAN_DOCS = [
    *((n, generate_text(n, 60)) for n in range(80)),
    (80, None),
    (81, ""),
    (None, generate_text(82, 30_000)),
]
# "grox" is a synthetic toxic term used only for testing.
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grox {generate_text(n + 500, 30)}")
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, f"{CLEAN_DOCS[2][1]} more"),
]
REPEATED_PASSAGE_DOCS = [
    (300, f"<{PASSAGE}>"),
    (301, f"{generate_text(301, 60)}[{PASSAGE}]"),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 40)} {QUESTION}")]


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS]
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    )
    corpus_dir = write_corpus(tmp_path, rows, labels, [(1, QUESTION)])
    extra_cols = {
        name: lit("foreign") for name in ("score", "kept", "spans", "n_hit", "length")
    }
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "n_chars", length("text")
    )
    docs = docs.withColumns(extra_cols)

    shortened = [(300, "<>"), (301, f"{generate_text(301, 60)}[]")]
    expected_by_stage = [
        DUPLICATE_DOCS + REPEATED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        REPEATED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        shortened + CONTAMINATED_DOCS,
        shortened,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes, name
        assert sorted((tuple(row) for row in docs.collect()), key=repr) == sorted(
            (
                (
                    n,
                    text,
                    None if text is None else len(text),
                    *["foreign"] * len(extra_cols),
                )
                for n, text in CLEAN_DOCS + expected
            ),
            key=repr,
        ), name

    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    ids_by_doc = {}
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("piece")
        .collect()
    ):
        ids_by_doc.setdefault(row.doc_id, []).extend(memoryview(row.ids).cast("I"))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in CLEAN_DOCS + shortened}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
