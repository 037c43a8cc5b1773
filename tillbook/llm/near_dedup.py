"""Group near-duplicate documents using a multi-index Hamming join of MinHash signatures.

Documents with the same shingle set form one *node*. Nodes that share an index key form a *bucket*.
A pair in a bucket is a candidate if its signatures are close, and becomes an edge once verified
against the full sets. Only connected components are needed, so already connected pairs are skipped:

1. Each node is compared with its bucket's leader (the smallest node id). This connects a cluster of
   near duplicates of any size with a few comparisons per node.
2. In buckets that still span multiple components, cross-component pairs are compared in tiles of
   bounded size. Nodes sharing too few shingles with other components to form an edge are pruned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.documents import DOC_KEY, attach, min_by_doc_id, keyed_texts, utf8
from tillbook.llm.hashing import shingle_hashes, sorted_unique, word_hashes
from tillbook.llm.signatures import SignatureIndex
from tillbook.llm.tasks import map_rows, temp_column_name, with_computed_columns
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.scratch import Materializer, scratch_tables
from tillbook.session import materialize, shuffle_partitions

# Approximate maximum number of nodes and shingles per block (one side of a tile).
_BLOCK_NODES = 256
_BLOCK_SHINGLES = 2_000_000
# A leader's text is shuffled once per case (comparison batch) of this many followers.
_FOLLOWERS_PER_CASE = 32
# At or above this bucket size, counting shared shingles is cheaper than pairwise comparison.
_CROWDED = 16


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    index: SignatureIndex = SignatureIndex(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id) and a ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two sets share an edge
    if their Jaccard similarity is at least ``similarity``, and groups are the connected components.

    Null texts and texts without words match nothing. Rows that share an id are evaluated on their
    own text. ``component_id`` is null only if the component has no non-null id. ``kept`` is true
    when ``doc_id`` equals ``component_id``, including for all duplicates of such a row.
    """
    groups = _find_groups(docs, _SimilarityMatcher(similarity, shingle_words, index))
    grouped_docs = attach(docs, groups.select(*DOC_KEY, "n_shingles", "component_id"))
    return grouped_docs.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    index: SignatureIndex = SignatureIndex(),
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, choosing the smallest id.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    canonical = _find_groups(
        docs, _SimilarityMatcher(similarity, shingle_words, index)
    ).filter("is_first")
    unique_docs = attach(
        docs, canonical.filter("n_rows = 1").select(*DOC_KEY), "left_semi"
    )
    duplicate_keys = canonical.filter("n_rows > 1")
    hash_col = temp_column_name()
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = attach(
        docs, duplicate_keys.select(*DOC_KEY, col("text_hash").alias(hash_col)), "inner"
    )
    return unique_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Near-duplicate matching parameters and the executor-side steps that apply them."""

    similarity: float
    shingle_words: int
    index: SignatureIndex

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and self.shingle_words > 0):
            raise ValueError(
                "similarity must be above 0 and at most 1, and shingle_words positive"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def _max_distance(self) -> int:
        return self.index.plausible_distance(self.similarity)

    def suffices(self, overlap, size, other_size):
        """Check an overlap and set sizes (numbers or Columns) against the Jaccard threshold."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def shingles(self, data: bytes) -> np.ndarray:
        """Return a text's shingle set as sorted 64-bit hashes."""
        words = word_hashes(data.lower())
        return sorted_unique(
            shingle_hashes(words, max(1, min(self.shingle_words, len(words))))
        )

    def describe(self, data: bytes) -> tuple:
        """Return the size, digest and MinHash signature of a text's shingle set."""
        shingles = self.shingles(data)
        return (
            len(shingles),
            blake2b(shingles, digest_size=16).digest(),
            self.index.sign(shingles),
        )

    def list_keys(self, signature: bytes) -> tuple:
        """Return the bucket keys for a signature."""
        return (self.index.keys(self.index.symbols(signature))[0],)

    def are_close(self, signature: bytes, other: bytes) -> tuple:
        """Check whether two signatures are within the Hamming distance limit for candidates."""
        symbols = self.index.symbols(signature, other)
        return (bool(np.count_nonzero(symbols[0] != symbols[1]) <= self._max_distance),)

    def propose(self, tiles: Iterable[tuple]) -> Iterator[tuple]:
        """Yield the nodes in each tile's candidate pairs, each with its lower-id partners.

        A pair can collide on multiple keys, so it is emitted only for the first shared key.
        """
        for (key, low, high), members in groupby(tiles, lambda row: row[:3]):
            *columns, signatures = zip(*(row[3:] for row in members), strict=True)
            case_id, node, block, component, size, max_overlap = map(np.array, columns)
            left_idx, right_idx = np.nonzero(
                (node[:, None] > node)
                & (component[:, None] != component)
                & ((block[:, None] != block) | (low == high))
                & self.suffices(
                    np.minimum(max_overlap[:, None], max_overlap), size[:, None], size
                )
            )
            if not len(left_idx):
                continue
            symbols = self.index.symbols(*signatures)
            keys = self.index.keys(symbols)
            partners = {}
            for i in sorted_unique(left_idx).tolist():
                other_idx = right_idx[
                    left_idx.searchsorted(i) : left_idx.searchsorted(i, "right")
                ]
                is_close = (symbols[other_idx] != symbols[i]).sum(
                    axis=1
                ) <= self._max_distance
                is_first_shared_key = (
                    keys[i, (keys[other_idx] == keys[i]).argmax(axis=1)] == key
                )
                if candidates := node[
                    other_idx[is_close & is_first_shared_key]
                ].tolist():
                    partners[int(node[i])] = candidates
            partner_nodes = set().union(*partners.values())
            for member in partner_nodes | partners.keys():
                yield int(case_id[0]), member, member in partner_nodes, partners.get(
                    member, []
                )

    def confirm(self, cases: Iterable[tuple]) -> Iterator[tuple]:
        """Verify candidates on full shingle sets and yield spanning forest edges for each case."""
        for _, members in groupby(cases, lambda row: row[0]):
            shingle_cache, parents = {}, {}
            for _, node, is_partner, partners, data in members:
                shingles = self.shingles(data)
                if is_partner:
                    shingle_cache[node] = shingles
                for partner in partners:
                    roots = _find_root(parents, node), _find_root(parents, partner)
                    if roots[0] == roots[1]:
                        continue
                    overlap = len(
                        np.intersect1d(
                            shingles, shingle_cache[partner], assume_unique=True
                        )
                    )
                    if self.suffices(
                        overlap, len(shingles), len(shingle_cache[partner])
                    ):
                        parents[max(roots)] = min(roots)
                        yield roots


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _find_groups(docs: DataFrame, matcher: _SimilarityMatcher) -> DataFrame:
    """Compute ``n_rows``, ``n_shingles``, ``component_id`` and ``is_first`` per ``DOC_KEY``."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        schema = "n_shingles long, digest binary, signature binary"
        signatures = checkpoint(
            with_computed_columns(
                keyed_texts(docs), matcher.describe, ["data"], schema, DOC_KEY
            )
        )
        by_shingle_set = signatures.filter("n_shingles > 0").groupBy("digest")
        nodes = by_shingle_set.agg(
            min_by_doc_id("n_shingles", "signature").alias("first")
        )
        nodes = checkpoint(
            nodes.select(
                "digest", "first.*", monotonically_increasing_id().alias("node")
            )
        )

        components = nodes.join(
            _find_components(docs, nodes, matcher, checkpoint), "node"
        )
        canonical_docs = components.groupBy("component").agg(
            min_by_doc_id().alias("first")
        )
        component_mapping = lookup_join(components, canonical_docs, "component").select(
            "digest", "first"
        )
        self_mapping = nodes.select(
            "digest", struct("lacks_id", *DOC_KEY).alias("first")
        )
        by_digest = component_mapping.union(self_mapping).groupBy(
            F.hex("digest").alias("digest")
        )

        by_doc_key = signatures.groupBy(
            *DOC_KEY, "n_shingles", F.hex("digest").alias("digest")
        )
        groups = lookup_join(
            by_doc_key.agg(count("*").alias("n_rows")),
            by_digest.agg(F.min("first").alias("first")),
            "digest",
            how="left",
        )
        row_key = struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY)
        canonical_key = coalesce("first", row_key)
        return materialize(
            groups.select(
                *DOC_KEY,
                "n_rows",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == row_key).alias("is_first"),
            )
        )


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    matcher: _SimilarityMatcher,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    followers = checkpoint(_assign_bucket_leaders(nodes, matcher))
    candidate_nodes = followers.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select(*DOC_KEY, "node")
    texts = attach(docs.select("doc_id", "text"), candidate_keys, "inner")
    texts = checkpoint(texts.groupBy("node").agg(first(utf8()).alias("data")))

    edges = checkpoint(
        _verify_candidates(
            _build_leader_cases(followers, nodes, matcher), texts, matcher
        )
    )
    components = checkpoint(connected_components(edges, "node", "other"))

    members = followers.filter("size > 2").join(
        nodes.select("node", "n_shingles"), "node"
    )
    members = members.join(components, "node", "left").select(
        "key", "node", "n_shingles", coalesce("component", "node").alias("component")
    )
    members = checkpoint(_filter_multi_component_buckets(members))
    members = checkpoint(_filter_linkable_members(members, texts, matcher, checkpoint))
    cases = _build_tile_cases(_filter_multi_component_buckets(members), nodes, matcher)
    edges = checkpoint(_verify_candidates(cases, texts, matcher))
    if edges.isEmpty():
        return components
    return checkpoint(connected_components(edges.union(components), "node", "other"))


def _assign_bucket_leaders(nodes: DataFrame, matcher: _SimilarityMatcher) -> DataFrame:
    """Return each non-leader ``node`` per ``key``, with its bucket's ``leader`` and ``size``."""
    node_keys = with_computed_columns(
        nodes, matcher.list_keys, ["signature"], "keys array<long>", ["node"]
    )
    entries = node_keys.select("node", explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return lookup_join(entries, buckets.filter("size > 1"), "key").filter(
        "node != leader"
    )


def _build_leader_cases(
    followers: DataFrame, nodes: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Build comparison cases, each with a leader and a block of nodes with close signatures."""
    pairs = followers.groupBy("node", "leader").agg(F.max("size").alias("size"))
    signatures = nodes.select("node", "signature")
    pairs = lookup_join(
        pairs.join(signatures, "node"), signatures.toDF("leader", "other"), "leader"
    )
    candidates = with_computed_columns(
        pairs,
        matcher.are_close,
        ["signature", "other"],
        "ok boolean",
        ["node", "leader", "size"],
    ).filter("ok")
    case_id = xxhash64("leader", _block_id(ceil(col("size") / _FOLLOWERS_PER_CASE)))
    pair_members = array(
        struct(
            "node", lit(False).alias("is_partner"), array("leader").alias("partners")
        ),
        struct(
            col("leader").alias("node"),
            lit(True).alias("is_partner"),
            array().alias("partners"),
        ),
    )
    return candidates.select(case_id.alias("case"), inline(pair_members)).distinct()


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _verify_candidates(
    cases: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return the verified edges. Each text is shuffled once per case, not once per pair."""
    with_texts = lookup_join(cases, texts, "node").select(
        "case", "node", "is_partner", "partners", "data"
    )
    by_case = with_texts.repartition(shuffle_partitions(cases.sparkSession), "case")
    sorted_cases = by_case.sortWithinPartitions("case", "node")
    return map_rows(sorted_cases, matcher.confirm, "node long, other long")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, and add bucket statistics.

    ``major`` is the component with the highest weight, i.e. the most block capacity used.
    """
    weight = greatest("n_shingles", lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    component_stats = members.groupBy("key", "component").agg(
        count("*").alias("size"),
        F.sum(weight).alias("weight"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    bucket_stats = component_stats.groupBy("key").agg(
        count("*").alias("components"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("fewest_shingles").alias("fewest_shingles"),
        F.max(struct("weight", "component")).alias("major"),
    )
    return lookup_join(members, bucket_stats.filter("components > 1"), "key")


def _filter_linkable_members(
    members: DataFrame,
    texts: DataFrame,
    matcher: _SimilarityMatcher,
    checkpoint: Materializer,
) -> DataFrame:
    """Keep members that could form a new edge, and add ``shareable``, an upper bound on overlap.

    In large buckets, the bound is the number of a node's shingles that occur in any other component.
    This prunes pages that share only a template in linear time.
    """

    def compute_shingles(data: bytes) -> tuple:
        return (matcher.shingles(data).view(np.int64),)

    is_large_bucket = col("size") >= _CROWDED
    large_bucket_nodes = (
        members.filter(is_large_bucket)
        .select("node", "component")
        .distinct()
        .join(texts, "node")
    )
    shingle_sets = with_computed_columns(
        large_bucket_nodes,
        compute_shingles,
        ["data"],
        "set array<long>",
        ["node", "component"],
    )
    shingles = checkpoint(shingle_sets).select(
        "node", "component", explode("set").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("far")
    )
    shared_counts = (
        lookup_join(shingles, shingle_stats.filter("far"), "shingle")
        .groupBy("node")
        .count()
    )

    max_overlap = when(is_large_bucket, coalesce("count", lit(0))).otherwise(
        col("n_shingles")
    )
    with_bounds = members.join(shared_counts, "node", "left").withColumn(
        "shareable", max_overlap
    )
    best_case_size = greatest("shareable", "fewest_shingles")
    linkable = with_bounds.filter(
        matcher.suffices(col("shareable"), col("n_shingles"), best_case_size)
    )
    return linkable.select("key", "node", "n_shingles", "component", "shareable")


def _build_tile_cases(
    members: DataFrame, nodes: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Build comparison cases for the cross-component candidate pairs in each bucket.

    A tile is a pair of blocks. The major component gets dedicated blocks, which are never paired
    with each other.
    """
    n_minor_blocks = ceil((col("weight") - col("major.weight")) / _BLOCK_SHINGLES)
    n_major_blocks = ceil(col("major.weight") / _BLOCK_SHINGLES)
    is_major = col("component") == col("major.component")
    block = when(is_major, n_minor_blocks + _block_id(n_major_blocks)).otherwise(
        _block_id(n_minor_blocks)
    )
    n_paired_blocks = n_minor_blocks + when(is_major, 0).otherwise(n_major_blocks)
    replicated = members.join(nodes.select("node", "signature"), "node").select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("other"),
    )
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = replicated.withColumns(tile_cols).select(
        *("key", "low", "high", xxhash64("key", "low", "high").alias("case")),
        *("node", "block", "component", "n_shingles", "shareable", "signature"),
    )
    by_tile = tiles.repartition(shuffle_partitions(members.sparkSession), "case")
    return map_rows(
        by_tile.sortWithinPartitions("key", "low", "high"),
        matcher.propose,
        "case long, node long, is_partner boolean, partners array<long>",
    )
