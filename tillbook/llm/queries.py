"""Predefined queries over a folder containing the documents, labels, benchmark and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tillbook.llm.chunk_dedup import mark_repeated_chunks
from tillbook.llm.decontamination import mark_contamination
from tillbook.llm.documents import read_table
from tillbook.llm.html_text import extract_text
from tillbook.llm.near_dedup import group_near_duplicates
from tillbook.llm.packing import tokenize_and_split, pack
from tillbook.llm.spans import remove_spans, with_kept_bytes
from tillbook.llm.suffix_dedup import mark_repeated_strings
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks that appear in an earlier document, returning the text and removal counts."""
    deduplicated = remove_spans(mark_repeated_chunks(_read_texts(spark, folder)))
    return deduplicated.select(
        "doc_id", "n_bytes", "n_chunks", "n_removed", "n_spans", "text"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        _read_texts(spark, folder), tokenizer_file(PACKING_TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remainder."""
    deduplicated = with_kept_bytes(mark_repeated_strings(_read_texts(spark, folder)))
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 4096-token context window."""
    counts = count_tokens(
        _read_texts(spark, folder), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the canonical document."""
    return group_near_duplicates(_read_texts(spark, folder)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    texts = _read_texts(spark, folder)
    scored = score_toxicity(texts, toxicity_model(texts, folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a model on two thirds of the folder's labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    marked = mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
