"""Test that URL rules override the blocklist and that the Bloom filter never changes a verdict."""

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import row_multiset, create_df
from tillbook.llm.bloom import broadcast_bloom
from tillbook.llm.url_filter import UrlRule, canonicalize_url, classify_urls

# All URLs in this module are synthetic.
URL_NORMALIZATION_CASES = {
    "HTTP://guest@WWW.Shop.Example.:80/A/?b=2&utm_source=x&a=1#top": "shop.example/A?a=1&b=2",
    "https://shop.example:8080?gclid=1": "shop.example:8080",
    "https://shop.example/go?to=http://other.example/": "shop.example/go?to=http://other.example/",
    "shop.example/a": None,
    "file:///a": None,
    "": None,
    None: None,
}


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_canonicalizes_url_variants(spark):
    result_df = create_urls_df(spark, URL_NORMALIZATION_CASES).select(
        "url", canonicalize_url(col("url"))
    )
    assert dict(result_df.collect()) == URL_NORMALIZATION_CASES


def test_applies_longest_matching_rule_before_blocklist(spark):
    rules = [
        UrlRule("allow", "example", "/"),
        UrlRule("allow", "a.example", "/x"),
        UrlRule("block", "a.example", "/x"),
    ]
    expected = [
        ("http://B.A.example/xy?q#f", "b.a.example", "/xy", "a.example/x", "block"),
        ("http://ba.example/x", "ba.example", "/x", "example/", "allow"),
        ("http://a.example/X", "a.example", "/X", "example/", "allow"),
        ("http://a.example?/x", "a.example", "", None, "allow"),
        *[("https://www.bad.test/p/#f", "www.bad.test", "/p/", None, "block")] * 2,
        (
            "http://bad.test/" + "p" * 100_000,
            "bad.test",
            "/" + "p" * 100_000,
            None,
            "allow",
        ),
        ("bad.test/p", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist_df = create_urls_df(
        spark, ["http://bad.test/p"] * 2 + ["http://ba.example/x", None, "junk"]
    )
    result_df = classify_urls(
        create_urls_df(spark, [row[0] for row in expected]), blocklist_df, rules
    )
    assert row_multiset(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == row_multiset(expected)


@pytest.mark.parametrize("max_filter_bytes", [8, 512, 1 << 20])
def test_saturated_bloom_filter_does_not_block_unlisted_urls(spark, max_filter_bytes):
    pages_df = spark.range(6000).selectExpr(
        "id", "concat('http://shop.example/', id) AS url"
    )
    result_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert dict(result_df.select("id", "listed").collect()) == {
        n: n % 3 == 0 for n in range(6000)
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).select("id", xxhash64("id").alias("hash"))
    bloom = broadcast_bloom(hashes_df.filter("id < 10000").select("hash")).value
    matches = bloom.may_contain(
        np.array([row.hash for row in hashes_df.orderBy("id").collect()])
    )
    assert bloom.blocks.nbytes == 20_000
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.01
