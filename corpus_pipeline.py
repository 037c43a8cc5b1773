"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input schema.

Null text is treated as empty, stays null, and passes every filter that empty text passes.
Rows with null or duplicate IDs are evaluated by their text, duplicate rows are deduplicated, and
other columns pass through unchanged. Empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, crc32

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.documents import read_table
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import tokenize_and_split, pack
from tillbook.llm.queries import PACKING_TOKENIZER, toxicity_model
from tillbook.llm.suffix_dedup import drop_repeated_strings
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.llm.toxicity import drop_toxic
from tillbook.scratch import scratch_tables
from tillbook.session import build_session, local_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``; keep all if it is empty."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents that become empty as a result.

    If the ``n_chars`` column is present, it is recomputed for each non-null text.
    """
    deduped_df = drop_repeated_strings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    char_count = char_length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(char_count, "n_chars"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, checksum and sequence position."""
    pieces = tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Clean a corpus folder and write its packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder to write the pieces to")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    spark = local_session(args.local) if args.local else build_session()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
