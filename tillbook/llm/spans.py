"""Merge, measure and remove byte ranges (spans) of document text."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, length, lit, size

from tillbook.llm.documents import utf8
from tillbook.llm.tasks import other_columns, with_computed_columns

# Spans are sorted, non-overlapping and non-adjacent; ``end`` is exclusive.
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def with_span_totals(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes`` (text size), ``n_removed`` (bytes covered by ``spans``) and ``n_spans``."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return docs.withColumns(
        {
            "n_bytes": length(utf8()).cast("long"),
            "n_removed": n_removed,
            "n_spans": size("spans").cast("long"),
        }
    )


def with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``kept_bytes``, the raw bytes outside ``spans``.

    Partial UTF-8 characters at span boundaries are preserved.
    """

    def extract_kept_bytes(data: bytes, starts: list[int], ends: list[int]) -> tuple:
        return (b"".join(_bytes_outside_spans(data, starts, ends)),)

    inputs = [utf8(), "spans.start", "spans.end"]
    return with_computed_columns(
        docs,
        extract_kept_bytes,
        inputs,
        "kept_bytes binary",
        other_columns(docs, "text"),
    )


def remove_spans(docs: DataFrame, spans_col: str = "spans") -> DataFrame:
    """Remove the byte ranges in ``spans_col`` from ``text``.

    Partially covered characters are dropped entirely. Null text stays null.
    """

    def remove_from_text(
        data: bytes | None, starts: list[int], ends: list[int]
    ) -> tuple:
        if data is None:
            return (None,)
        return (
            "".join(
                part.decode(errors="ignore")
                for part in _bytes_outside_spans(data, starts, ends)
            ),
        )

    inputs = [col("text").cast("binary"), f"{spans_col}.start", f"{spans_col}.end"]
    return with_computed_columns(docs, remove_from_text, inputs, "text string")


def _bytes_outside_spans(
    data: bytes, starts: list[int], ends: list[int]
) -> Iterator[bytes]:
    return (data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
