"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi re su ta ven dor é ñu pi zo ba ch ul st".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n ",
    "x",
    "One  two\n\nTHREE, four's ",
    "\x00nul\x00\x00 \x1c sep",
    "no\xa0break\u3000wide \u2003 \u2028 end\x85 ",
    "😀 多言語のテキスト İß ﬁ é",
    "<s> a<|endoftext|>  <|endoftext|> b</s> ▁ ▁▁x▁ y",
]


def words(seed: int, count: int) -> list[str]:
    """Generate words from a vocabulary large enough that two seeds share no word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` words."""
    return " ".join(words(seed, count))


def create_df(
    spark: SparkSession, rows: Iterable, schema="doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with two partitions from ``rows``."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def row_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(repr(_to_nested_lists(row)) for row in rows)


def _to_nested_lists(value):
    return (
        [_to_nested_lists(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def write_corpus(
    corpus_dir: Path, documents=(), labels=(), benchmark=(), pages=()
) -> str:
    """Write the corpus tables as Parquet and return the directory path."""
    int_type, str_type = pa.int64(), pa.string()
    for name, rows, columns in [
        ("documents", documents, {"doc_id": int_type, "text": str_type}),
        ("labels", labels, {"doc_id": int_type, "toxic": pa.int32()}),
        ("benchmark", benchmark, {"item_id": int_type, "text": str_type}),
        ("pages", pages, {"page_id": int_type, "url": str_type, "html": str_type}),
    ]:
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
