"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is a byte substring of the minimum match length. Each window selects one *anchor*
(minimizer) based only on its content, so identical windows have anchors at the same offset, and
adjacent windows usually share one. Sorting only the suffixes that start at anchors, about one in
75, is therefore enough to find every duplicate:

1. Filter out suffixes with a unique prefix (*lead*), since they cannot be part of a duplicate.
2. Range-partition the rest into equal-sized buckets using sampled boundaries, so frequent
   passages do not cause skew.
3. Sort each bucket with multikey quicksort. A window is a duplicate if two suffixes match up to
   its end and their left contexts match back to its start.
4. Compare windows across buckets when their run of matching suffixes reaches a bucket boundary,
   since the run may continue in the adjacent bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.documents import DOC_KEY, attach, keyed_texts, utf8
from tillbook.llm.hashing import digests, gear_minima
from tillbook.llm.spans import SPANS_SCHEMA, remove_spans, merge_spans, with_span_totals
from tillbook.llm.string_sort import sort_strings
from tillbook.llm.tasks import (
    map_rows,
    other_columns,
    temp_column_name,
    with_computed_columns,
)
from tillbook.scratch import Materializer, scratch_tables
from tillbook.session import materialize, shuffle_partitions

_SUFFIXES_SCHEMA = "doc_id long, text_hash long, anchor long, in_a_row long, before binary, suffix binary"
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, boundary_digest binary"
)


def mark_repeated_strings(
    docs: DataFrame, min_length: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Mark every byte covered by a duplicate substring of at least ``min_length`` bytes.

    Adds the merged byte ranges ``spans`` and the totals ``n_bytes``, ``n_removed`` and
    ``n_spans``; use ``remove_spans`` to remove the ranges. All occurrences are marked, including
    overlapping ones within a text, and matches never cross document boundaries. Each task sorts
    up to roughly ``bucket_suffixes`` suffixes and needs 2 kB of memory per suffix.

    Texts that are null, empty or shorter than ``min_length`` get no spans. Every row counts as an
    occurrence, even if its id is null or duplicated, so duplicate rows are marked in full.
    """
    return with_span_totals(_with_spans(docs, "spans", min_length, bucket_suffixes))


def drop_repeated_strings(
    docs: DataFrame, min_length: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove the spans found by :func:`mark_repeated_strings` from ``text``.

    Rows whose text is removed entirely are dropped. The schema is unchanged, and rows whose text
    was already null or empty are preserved.
    """
    spans_col = temp_column_name()
    deduplicated = remove_spans(
        _with_spans(docs, spans_col, min_length, bucket_suffixes), spans_col
    )
    return deduplicated.filter((size(spans_col) == 0) | (col("text") != "")).select(
        other_columns(docs)
    )


def _with_spans(
    docs: DataFrame, output_col: str, min_length: int, bucket_suffixes: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    meets_min_length = F.length(utf8()) >= min_length
    with scratch_tables(docs.sparkSession) as materializer:
        eligible_docs = docs.select("doc_id", "text").filter(meets_min_length)
        texts = materializer(_distinct_texts(eligible_docs))
        matches = materializer(
            _find_matches(
                eligible_docs,
                texts,
                _WindowMatcher(min_length),
                bucket_suffixes,
                materializer,
            )
        )
        spans = materialize(
            _merge_unique_text_spans(texts, _resolve_boundary_matches(matches))
        )
    # Rows with no match in the join are either too short or exact duplicates of another text.
    default_spans = when(
        meets_min_length, array(struct(lit(0), F.length(utf8())))
    ).otherwise(array())
    joined = attach(docs, spans.withColumnRenamed("spans", output_col))
    return joined.withColumn(
        output_col, coalesce(output_col, default_spans.cast(SPANS_SCHEMA))
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for finding duplicate windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Length in bytes of an anchor's prefix, which fits in every window using that anchor."""
        return max(1, self.length // 4)

    def anchors(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Return each anchor's first window start, offset, last window end and prefix hash."""
        prefix_length = self.lead
        hash_width = min(32, 1 << (prefix_length.bit_length() - 1))
        anchors, starts = gear_minima(
            data[: len(data) - prefix_length + hash_width],
            hash_width,
            self.length - prefix_length + 1,
        )
        ends = np.append(starts[1:] - 1 + self.length, len(data))
        prefix_hashes = digests(
            data[anchor : anchor + prefix_length] for anchor in memoryview(anchors)
        )
        return starts, anchors, ends, prefix_hashes.view(np.int64)

    def count_leads(self, data: bytes) -> tuple:
        """Return the distinct anchor prefix hashes in a text and their counts."""
        return np.unique(self.anchors(data)[-1], return_counts=True)

    def cut_suffixes(self, texts: Iterable[tuple]) -> Iterator[tuple]:
        """Yield candidate suffixes and their left contexts, truncated to what their windows cover.

        Consecutive identical suffixes from periodic text are run-length encoded. Duplicate input
        rows within a task are processed only once.
        """
        seen = set()
        for doc_id, text_hash, data, unique_prefixes in texts:
            if (doc_id, text_hash) in seen:
                continue
            seen.add((doc_id, text_hash))
            *offsets, prefix_hashes = self.anchors(data)
            is_candidate = ~np.isin(
                prefix_hashes, np.array(unique_prefixes or [], np.int64), kind="sort"
            )
            candidates = zip(
                *(memoryview(values[is_candidate]) for values in offsets), strict=True
            )
            for context_and_suffix, run in groupby(
                candidates, lambda p: (data[p[0] : p[1]], data[p[1] : p[2]])
            ):
                _, anchor, _ = next(run)
                yield doc_id, text_hash, anchor, 1 + sum(
                    1 for _ in run
                ), *context_and_suffix

    def compare_bucket(self, bucket: Iterable[tuple]) -> Iterator[tuple]:
        """Yield duplicate spans within a bucket and each distinct window at its boundaries."""
        rows = list(bucket)
        if not rows:
            return
        order, suffix_lcp = sort_strings([row[-1] for row in rows], self.length)
        ids, hashes, anchors, run_lengths, contexts, suffixes = zip(
            *(rows[i] for i in order)
        )
        context_order, context_lcp = sort_strings(
            [text[::-1] for text in contexts], self.length
        )
        context_rank = context_order.argsort()
        # A suffix's windows start between ``min_left`` and ``max_left`` bytes before its anchor.
        min_left = self.length - np.array([len(suffix) for suffix in suffixes])
        max_left = np.array([len(context) for context in contexts])

        left_extent, right_extent = np.zeros((2, len(rows)), np.int64)
        for left_len in range(min_left.min(), max_left.max() + 1):
            right_len = self.length - left_len
            suffix_group = np.cumsum(suffix_lcp < right_len)
            context_group = np.cumsum(context_lcp < left_len)
            candidates = np.flatnonzero((min_left <= left_len) & (left_len <= max_left))
            window_keys = (
                suffix_group[candidates] * (len(rows) + 1)
                + context_group[context_rank[candidates]]
            )
            _, first_indices, inverse_indices, counts = np.unique_all(window_keys)
            duplicates = candidates[counts[inverse_indices] > 1]
            left_extent[duplicates] = left_len
            right_extent[duplicates] = np.maximum(right_extent[duplicates], right_len)

            distinct = candidates[first_indices]
            for i in distinct[
                (suffix_group[distinct] == suffix_group[0])
                | (suffix_group[distinct] == suffix_group[-1])
            ].tolist():
                window = (
                    contexts[i][len(contexts[i]) - left_len :] + suffixes[i][:right_len]
                )
                digest = blake2b(window, digest_size=16).digest()
                yield ids[i], hashes[i], anchors[i] - left_len, anchors[
                    i
                ] + right_len, digest

        n_repeats = np.array(run_lengths) - 1
        periodic_extent = self.length - min_left + n_repeats * (max_left - min_left + 1)
        starts = (anchors - np.where(n_repeats, max_left, left_extent)).tolist()
        ends = (anchors + np.where(n_repeats, periodic_extent, right_extent)).tolist()
        for doc_id, text_hash, start, end in zip(
            ids, hashes, starts, ends, strict=True
        ):
            if start < end:
                yield doc_id, text_hash, start, end, None


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one ``DOC_KEY`` per distinct text, with its row count in ``copies``."""
    by_text = keyed_texts(docs).groupBy("text_hash", unhex(sha2("data", 256)))
    text_counts = by_text.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return text_counts.select(*DOC_KEY, "copies")


def _find_unique_prefixes(docs: DataFrame, matcher: _WindowMatcher) -> DataFrame:
    """Return each text's anchor prefix hashes that occur only once, ignoring copies of the text.

    Collecting unique rather than shared prefixes avoids a join, so a frequent prefix shuffles
    only one row per task.
    """
    schema = "lead array<long>, uses array<long>"
    prefix_arrays = with_computed_columns(
        keyed_texts(docs), matcher.count_leads, ["data"], schema, ["text_hash"]
    )
    prefix_counts = prefix_arrays.select(
        "text_hash", inline(arrays_zip("lead", "uses"))
    )
    is_unique = (F.min("text_hash") == F.max("text_hash")) & (F.max("uses") == 1)
    prefixes = prefix_counts.groupBy("lead").agg(
        when(is_unique, F.min("text_hash")).alias("text_hash")
    )
    by_text = prefixes.dropna().repartition("text_hash").groupBy("text_hash")
    return by_text.agg(collect_list("lead").alias("lone_leads"))


def _find_matches(
    docs: DataFrame,
    texts: DataFrame,
    matcher: _WindowMatcher,
    bucket_suffixes: int,
    materializer: Materializer,
) -> DataFrame:
    unique_prefixes = materializer(_find_unique_prefixes(docs, matcher))
    prefixes_by_doc = texts.join(unique_prefixes, "text_hash", "left").select(
        *DOC_KEY, "lone_leads"
    )
    canonical_docs = attach(docs, prefixes_by_doc, "inner").select(
        col("doc_id").cast("long"), xxhash64(utf8()), utf8(), "lone_leads"
    )
    suffixes = map_rows(
        canonical_docs.toDF(*DOC_KEY, "data", "leads"),
        matcher.cut_suffixes,
        _SUFFIXES_SCHEMA,
    )
    # Materialize the suffixes so that counting and range sampling do not recompute them.
    suffixes = materializer(suffixes)
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), -(-suffixes.count() // bucket_suffixes)
    )
    partitioned = suffixes.repartitionByRange(
        n_buckets, "suffix", "text_hash", "anchor"
    )
    return map_rows(partitioned, matcher.compare_bucket, _MATCHES_SCHEMA)


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Return within-bucket matches plus the boundary windows found in more than one bucket.

    Relies on each bucket emitting a given boundary window at most once.
    """
    bucket_count = count("*").over(Window.partitionBy("boundary_digest"))
    boundary_windows = matches.filter("boundary_digest is not null").withColumn(
        "reports", bucket_count
    )
    confirmed = matches.filter("boundary_digest is null")
    return confirmed.unionByName(boundary_windows.filter("reports > 1").drop("reports"))


def _merge_unique_text_spans(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the merged ``spans`` (possibly empty) of each text that occurs in exactly one row."""

    def sort_and_merge(starts: list[int], ends: list[int]) -> tuple:
        return (merge_spans(sorted(zip(starts, ends, strict=True))),)

    spans = matches.select(*DOC_KEY, struct("start", "end").alias("span"))
    by_text = texts.unionByName(spans, allowMissingColumns=True).groupBy(*DOC_KEY)
    text_spans = by_text.agg(
        F.max("copies").alias("copies"), collect_set("span").alias("found")
    )
    return with_computed_columns(
        text_spans.filter("copies = 1"),
        sort_and_merge,
        ["found.start", "found.end"],
        f"spans {SPANS_SCHEMA}",
        DOC_KEY,
    )
