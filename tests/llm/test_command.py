"""Test that the CLI writes a report."""

import pyarrow.parquet as pq

from tests.llm.corpora import write_corpus
from tillbook.llm.__main__ import main


def test_writes_report_as_parquet(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[(1, None, "<p>Hello</p>"), (None, None, None)]
    )
    main(["page_texts", corpus_dir, str(tmp_path / "out")])
    assert sorted(pq.read_table(tmp_path / "out")["text"].to_pylist()) == ["", "Hello"]
