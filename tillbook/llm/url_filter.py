"""Classify pages by URL using site-level rules, then a blocklist of any size."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from tillbook.llm.bloom import MAX_FILTER_BYTES, broadcast_bloom
from tillbook.llm.tasks import temp_column_name
from tillbook.session import materialize

# Captures the host, path and query string of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Credentials, a leading www, a trailing dot and default ports do not affect site identity.
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to rows with a ``url``.

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches,
    a page is blocked when its canonical URL matches that of a ``url`` in ``blocklist``.

    A blocked Bloom filter of at most ``max_filter_bytes`` rules out most pages map-side. Only
    candidate matches are shuffled and hash joined with the blocklist to remove false positives.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; such URLs are
    ignored in the blocklist. Duplicate pages are preserved, and the blocklist is deduplicated.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("the verdict of a rule is allow or block")
    flagged = _with_blocklist_flag(pages, blocklist, max_filter_bytes)
    flagged = flagged.withColumns(
        {"host": _extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    rule_names = [
        when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    verdicts = [when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    return flagged.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(col("listed"), "block").otherwise("allow")
            ),
        }
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, fragment, trailing slashes and tracking parameters; sorts other parameters.
    """
    host = regexp_replace(_extract_host(url), _HOST_STRIP_PATTERN, "")
    path = rtrim(_extract_url_part(url, 2), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
    return host_matches & col("path").startswith(rule.path)


def _with_blocklist_flag(
    pages: DataFrame, blocklist: DataFrame, max_filter_bytes: int
) -> DataFrame:
    page_key = temp_column_name()
    blocklist_key = temp_column_name()
    blocked_urls = blocklist.select(canonicalize_url(col("url")).alias(blocklist_key))
    blocked_urls = materialize(blocked_urls.distinct()).dropna()
    bloom = broadcast_bloom(
        blocked_urls.select(xxhash64(blocklist_key)), max_bytes=max_filter_bytes
    )

    @arrow_udf("boolean")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.value.may_contain(hashes.to_numpy()))

    pages = pages.withColumn(page_key, canonicalize_url(col("url")))
    is_candidate = may_be_listed(xxhash64(page_key))
    unlisted = pages.filter(~is_candidate).withColumn("listed", lit(False))
    candidates = pages.filter(is_candidate).join(
        blocked_urls.hint("shuffle_hash"), col(page_key) == col(blocklist_key), "left"
    )
    candidates = candidates.withColumn("listed", isnotnull(blocklist_key)).drop(
        blocklist_key
    )
    return unlisted.union(candidates).drop(page_key)
