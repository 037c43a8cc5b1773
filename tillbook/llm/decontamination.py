"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

A *window* of a benchmark item is a set of word shingles with their offsets. A document contains
the window only if it contains all of them, so with shingles ordered by ascending corpus frequency,
the join prefix is just the rarest shingle. Documents emit only the occurrences of these prefix
shingles. Length and position filters then prune the candidate windows, and the remaining
candidates are verified by exact word comparison.

Size-bounded Bloom filters drop the other shingles before the shuffles. The benchmark itself is
only ever joined, so its size is not limited.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.llm.bloom import BlockedBloom, broadcast_bloom
from tillbook.llm.documents import DOC_KEY, attach, keyed_texts, utf8
from tillbook.llm.hashing import digests, shingle_hashes, word_hashes
from tillbook.llm.tasks import map_rows, with_computed_columns
from tillbook.operators.joins import lookup_join
from tillbook.scratch import scratch_tables
from tillbook.session import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# Nearly all corpus shingles are misses, so the filters are sized for a low false positive rate.
_BITS_PER_SHINGLE = 128
_COUNTS_PER_TASK = 200_000


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Mark the words in each document that match a passage of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if shorter. Adds
    ``n_words``, the zero-based indices ``hit_words`` of the words within any matched window,
    their count ``n_hit``, the sorted ``item_ids`` as strings, and ``contaminated``.
    ``shingle_words`` affects only performance, not the result.

    Null and empty texts have no words and match nothing. Items that share an ID count as one, and
    a null item ID becomes the empty string. Each document row is evaluated on its own text.
    """
    marked = attach(docs, _find_hits(docs, benchmark, window_words, shingle_words))
    n_hit = size("hit_words").cast("long")
    return marked.withColumns({"n_hit": n_hit, "contaminated": n_hit > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving the rest unchanged."""
    hits = _find_hits(docs, benchmark, window_words, shingle_words)
    return attach(
        docs, hits.filter(size("hit_words") > 0).select(*DOC_KEY), "left_anti"
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` and ``item_ids`` per ``DOC_KEY``."""
    if min(window_words, shingle_words) < 1:
        raise ValueError("window_words and shingle_words must be positive")
    texts = keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        windows = store(
            _build_benchmark_windows(benchmark, window_words, shingle_words)
        )
        distinct_widths = windows.select(
            least(size("words"), lit(shingle_words))
        ).distinct()
        widths = sorted(width for (width,) in distinct_widths.collect())
        prefixes = store(
            _select_prefix_shingles(
                windows, _count_corpus_shingles(texts, windows, widths)
            )
        )
        doc_probes = store(
            _probe_prefix_shingles(
                texts, prefixes, widths, window_words
            ).dropDuplicates(list(DOC_KEY))
        )

        def union_arrays(column: str):
            return sort_array(array_distinct(flatten(collect_set(column)))).alias(
                column
            )

        counts_and_matches = doc_probes.select(*DOC_KEY, "n_words").unionByName(
            _find_window_matches(doc_probes, prefixes), allowMissingColumns=True
        )
        return materialize(
            counts_and_matches.groupBy(*DOC_KEY).agg(
                F.max("n_words").alias("n_words"),
                union_arrays("hit_words"),
                union_arrays("item_ids"),
            )
        )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the distinct windows with their ``words``, ordered ``shingles`` and ``item_ids``."""

    def generate_windows(items: Iterable[tuple]) -> Iterator[tuple]:
        for item_id, data in items:
            if words := data.translate(_WORD_NORMALIZATION_TABLE).split():
                window_size = min(window_words, len(words))
                width = min(shingle_words, window_size)
                shingles = shingle_hashes(digests(words), width).view(np.int64)
                for start in range(len(words) - window_size + 1):
                    end = start + window_size
                    yield item_id, words[start:end], shingles[start : end - width + 1]

    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), utf8().alias("data"))
    windows = map_rows(
        items,
        generate_windows,
        "item_id string, words array<binary>, shingles array<long>",
    )
    return windows.groupBy("words", "shingles").agg(
        collect_set("item_id").alias("item_ids")
    )


def _bloom_filter_shingles(
    word_digests: np.ndarray, widths: list[int], bloom: BlockedBloom
) -> Iterator[tuple]:
    """Yield the position and digest of each shingle that passes the Bloom filter."""
    for width in widths:
        shingles = shingle_hashes(word_digests, width).view(np.int64)
        positions = bloom.may_contain(shingles).nonzero()[0]
        yield from zip(positions.tolist(), shingles[positions].tolist(), strict=True)


def _count_corpus_shingles(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the corpus frequency (``uses``) of each benchmark ``shingle``."""
    bloom = broadcast_bloom(
        windows.select(explode("shingles")).distinct(), _BITS_PER_SHINGLE
    )

    def count_shingles(rows: Iterable[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (data,) in rows:
            word_digests = word_hashes(data.translate(_WORD_NORMALIZATION_TABLE))
            counts.update(
                shingle
                for _, shingle in _bloom_filter_shingles(
                    word_digests, widths, bloom.value
                )
            )
            if len(counts) > _COUNTS_PER_TASK:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    partial_counts = map_rows(
        texts.select("data"), count_shingles, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``, if it occurs in the corpus."""
    window_shingles = windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    sort_key = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    rarest = lookup_join(window_shingles, counts, "shingle", how="left").groupBy(
        "words"
    )
    rarest = rarest.agg(F.min(sort_key).alias("rarest")).filter("rarest.uses > 0")
    return rarest.join(windows, "words").select(
        "rarest.shingle", "rarest.offset", "words", "item_ids"
    )


def _probe_prefix_shingles(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return each text's ``n_words`` and ``probes``: candidate prefix shingles with context."""
    bloom = broadcast_bloom(prefixes.select("shingle"), _BITS_PER_SHINGLE)
    lookback = window_words - max(widths, default=0)

    def build_probes(data: bytes) -> tuple:
        data = data.translate(_WORD_NORMALIZATION_TABLE)
        word_digests = word_hashes(data)
        candidates = list(_bloom_filter_shingles(word_digests, widths, bloom.value))
        words = data.split() if candidates else []
        probes = []
        for position, shingle in candidates:
            context_start = max(0, position - lookback)
            probes.append(
                (
                    shingle,
                    position,
                    context_start,
                    words[context_start : position + window_words],
                )
            )
        return len(word_digests), probes

    probes_schema = (
        "array<struct<shingle: long, position: int, first: int, around: array<binary>>>"
    )
    return with_computed_columns(
        texts, build_probes, ["data"], f"n_words long, probes {probes_schema}", DOC_KEY
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each occurrence of a benchmark window."""
    candidates = lookup_join(
        doc_probes.select(*DOC_KEY, "n_words", inline("probes")), prefixes, "shingle"
    )
    start = col("position") - col("offset")
    window_size = size("words")
    is_in_bounds = (window_size <= col("n_words")) & start.between(
        0, col("n_words") - window_size
    )
    is_match = F.slice("around", start - col("first") + 1, window_size) == col("words")
    return candidates.filter(when(is_in_bounds, is_match)).select(
        *DOC_KEY,
        sequence(start, start + window_size - 1).alias("hit_words"),
        "item_ids",
    )
