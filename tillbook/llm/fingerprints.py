"""Merkle trees over the paragraphs and sections of documents.

A *paragraph* is a line with its trailing line breaks. A *section* ends at a blank line or at a
content-defined boundary based on the paragraph digest, which keeps sections short and stable under
insertions. Equal roots mean equal texts. When roots differ, only the differing branches are
traversed, down to the edited paragraphs. Each paragraph stores the digests of its *clauses*, which
measure how much of it is unchanged by an edit. Comparison needs only the trees, not the texts.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from tillbook.llm.documents import utf8
from tillbook.llm.spans import SPANS_SCHEMA, merge_spans
from tillbook.llm.tasks import with_computed_columns

_CLAUSES_SCHEMA = "struct<digests: array<binary>, sizes: array<int>>"
_PARAGRAPHS_SCHEMA = (
    f"array<struct<digest: binary, start: long, end: long, clauses: {_CLAUSES_SCHEMA}>>"
)
TREE_SCHEMA = f"struct<root: string, sections: array<struct<digest: binary, paragraphs: {_PARAGRAPHS_SCHEMA}>>>"

_PARAGRAPH_PATTERN = re.compile(rb"[^\r\n]+[\r\n]*|[\r\n]+")
_PARAGRAPHS_PER_SECTION = 8

# Clause-ending punctuation in Latin and East Asian scripts.
_CLAUSE_DELIMITERS = [
    delimiter.encode()
    for delimiter in (". ", ", ", "; ", ": ", "! ", "? ", "。", "，", "、")
]


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the Merkle ``tree`` of the ``text`` column and its hex-encoded root as ``fingerprint``.

    Null text is treated as empty. IDs are ignored, so duplicate texts get identical trees.
    """

    def compute_fingerprint(data: bytes) -> tuple:
        tree = merkle_tree(data)
        return tree["root"], tree

    return with_computed_columns(
        docs,
        compute_fingerprint,
        [utf8(text)],
        f"fingerprint string, tree {TREE_SCHEMA}",
    )


def compare_fingerprints(
    pairs: DataFrame, tree_col: str, other_tree_col: str
) -> DataFrame:
    """Compare two tree columns, adding their similarity (``likeness``) and diff (``edits``).

    ``likeness`` is the fraction of both texts' bytes that are in shared clauses, from 0 to 1.
    ``edits`` holds the byte ranges of paragraphs in the second text that are missing from the
    first, so a moved paragraph is not an edit. A null tree is treated as the tree of the empty
    text, and two null trees compare as identical.
    """

    def compare(left: dict | None, right: dict | None) -> tuple:
        return compare_trees(left or merkle_tree(b""), right or merkle_tree(b""))

    return with_computed_columns(
        pairs,
        compare,
        [tree_col, other_tree_col],
        f"likeness double, edits {SPANS_SCHEMA}",
    )


def compare_versions(docs: DataFrame, *version_columns: str) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns, without storing the trees.

    Adds ``fingerprint``, and for each version ``<version>_fingerprint``, ``<version>_likeness``
    and ``<version>_edits`` as in :func:`compare_fingerprints`. Null text is treated as empty.
    """

    def compare(data: bytes, *other_texts: bytes) -> tuple:
        tree = merkle_tree(data)
        comparisons = (
            (other["root"], *compare_trees(tree, other))
            for other in map(merkle_tree, other_texts)
        )
        return sum(comparisons, (tree["root"],))

    version_fields = [
        f"{v}_fingerprint string, {v}_likeness double, {v}_edits {SPANS_SCHEMA}"
        for v in version_columns
    ]
    schema = ", ".join(["fingerprint string", *version_fields])
    return with_computed_columns(
        docs, compare, [utf8(), *map(utf8, version_columns)], schema
    )


def merkle_tree(data: bytes) -> dict:
    """Build the Merkle tree of a text as a dict matching ``TREE_SCHEMA``."""
    sections, paragraphs = [], []
    for match in _PARAGRAPH_PATTERN.finditer(data):
        text, (start, end) = match[0], match.span()
        digest = _digest(b"paragraph", text)
        paragraphs.append(
            {
                "digest": digest,
                "start": start,
                "end": end,
                "clauses": _hash_clauses(text),
            }
        )
        ends_section = end == len(data) or text.count(b"\n") > 1
        if ends_section or digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(
                {
                    "digest": _parent_digest(b"section", paragraphs),
                    "paragraphs": paragraphs,
                }
            )
            paragraphs = []
    return {"root": _parent_digest(b"document", sections).hex(), "sections": sections}


def compare_trees(tree: dict, other: dict) -> tuple[float, list[tuple[int, int]]]:
    """Return the similarity of two trees and the byte ranges that are new in ``other``."""
    if tree["root"] == other["root"]:
        return 1.0, []
    old_leaves = _unmatched_section_leaves(tree, other)
    new_leaves = _unmatched_section_leaves(other, tree)
    removed = list(_unmatched_nodes(old_leaves, new_leaves))
    added = list(_unmatched_nodes(new_leaves, old_leaves))
    edited_bytes = sum(leaf["end"] - leaf["start"] for leaf in removed + added)
    differing_bytes = edited_bytes - 2 * _shared_clause_bytes(removed, added)
    edits = merge_spans((leaf["start"], leaf["end"]) for leaf in added)
    return (
        1 - differing_bytes / (_text_byte_length(tree) + _text_byte_length(other)),
        edits,
    )


def _hash_clauses(paragraph: bytes) -> dict:
    """Return the digests and sizes of a paragraph's clauses, excluding line breaks."""
    line = paragraph.rstrip(b"\r\n")
    for delimiter in _CLAUSE_DELIMITERS:
        line = line.replace(delimiter, delimiter + b"\n")
    clauses = line.splitlines()
    return {
        "digests": list(map(xxh3_64_digest, clauses)),
        "sizes": list(map(len, clauses)),
    }


def _shared_clause_bytes(leaves: list[dict], other_leaves: list[dict]) -> int:
    """Return the total bytes in the multiset intersection of two paragraph lists' clauses."""

    def flatten_clause_field(paragraphs: list[dict], field: str) -> list:
        return list(chain.from_iterable(leaf["clauses"][field] for leaf in paragraphs))

    digests = flatten_clause_field(leaves, "digests")
    counts = Counter(digests)
    other_counts = Counter(flatten_clause_field(other_leaves, "digests"))
    sizes = dict(zip(digests, flatten_clause_field(leaves, "sizes"), strict=True))
    return sum(
        sizes[d] * min(counts[d], other_counts[d])
        for d in counts.keys() & other_counts.keys()
    )


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=16, person=level).digest()


def _parent_digest(level: bytes, children: list[dict]) -> bytes:
    return _digest(level, b"".join(child["digest"] for child in children))


def _unmatched_nodes(nodes: list[dict], other_nodes: list[dict]) -> Iterator[dict]:
    """Yield the multiset difference of ``nodes`` minus ``other_nodes``, matching on digest."""
    remaining_counts = Counter(other["digest"] for other in other_nodes)
    for node in nodes:
        remaining_counts[node["digest"]] -= 1
        if remaining_counts[node["digest"]] < 0:
            yield node


def _unmatched_section_leaves(tree: dict, other: dict) -> list[dict]:
    sections = _unmatched_nodes(tree["sections"], other["sections"])
    return [leaf for section in sections for leaf in section["paragraphs"]]


def _text_byte_length(tree: dict) -> int:
    return tree["sections"][-1]["paragraphs"][-1]["end"] if tree["sections"] else 0
