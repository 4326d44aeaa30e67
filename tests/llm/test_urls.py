"""All URLs in these tests are synthetic."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from slopewise.llm import jobs, jobs_sql
from slopewise.llm.bloom import BloomFilter
from slopewise.llm.urls import canonical_url, filter_urls
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    count_row_values,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "listed")

HOSTS = [
    "com",
    "Example.COM",
    "a.example.com",
    "www.example.com",
    "x.www.example.com",
    ".net",
]
HOSTS += ["badexample.com", "example.com:8080", "example.com.", "ÉX.net", "net.org", ""]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/en/x?q=/es/",
    "/EN/",
    "/es/\n",
    "/fr/#",
    "?/en/",
    "#://net/es/",
]
URLS = [None, "", "example.com/en/", "a://b://net/es/"]
URLS += [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]


def test_job_matches_sql(spark, sample_dir, write_tables):
    edge_case_dir = write_tables(
        pages=[{"page_id": n, "url": url} for n, url in enumerate(URLS)]
    )
    for data_dir in (sample_dir, edge_case_dir, write_tables(pages=[])):
        verdicts_df = jobs.url_verdicts(spark, data_dir).drop("canonical_url", "listed")
        assert_matches_sql(verdicts_df, jobs_sql.URL_VERDICTS, data_dir)


def test_normalizes_urls_to_canonical_form(frame):
    expected = {
        "HTTP://user:pw@WWW.Site.test.:80//a//b/?utm_source=x&b=2&a=1#top": "site.test/a/b?a=1&b=2",
        "https://site.test/?fbclid=1&": "site.test",
        "https://site.test:8080/A?utm=1": "site.test:8080/A?utm=1",
        "file:///etc": None,
        "no address": None,
    }
    urls_df = frame("url string", zip(expected))
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


@pytest.mark.parametrize(
    "max_blocks", [1, 1_000], ids=["saturated filter", "roomy filter"]
)
def test_blocks_exactly_the_blocklisted_urls(spark, frame, max_blocks):
    pages_df = spark.range(4_000).withColumn(
        "url", F.format_string("http://s.test/%d", "id")
    )
    blocklist_df = spark.range(0, 4_000, 2).select(
        F.format_string("https://www.s.test/%d/", "id")
    )
    verdicts_df = filter_urls(
        pages_df,
        frame(RULE_SCHEMA, []),
        blocklist_df.toDF("url"),
        max_blocks=max_blocks,
    )
    counts = verdicts_df.groupBy(F.col("id") % 2, "verdict").count().collect()
    assert sorted(counts) == [(0, "block", 2_000), (1, "allow", 2_000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df = BloomFilter(spark.range(10_000), "id").possible_hits(spark.range(110_000))
    true_positives, false_positives = hits_df.select(
        F.count_if(F.col("id") < 10_000), F.count("*") - 10_000
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 300


def test_handles_conflicting_rules_nulls_and_duplicates(frame):
    rules = [
        ("allow", "a.test", "/x"),
        ("block", "A.test", "/x"),
        ("allow", "a.test", "/x"),
    ]
    rules += [("allow", "b.test", None), ("block", None, "/"), (None, "test", "/")]
    rules += [("maybe", "test", "")]
    long_url = "http://c.test/" + "y" * 200_000
    blocklist_df = frame(
        "url string", zip([None, "", "http://b.test/1", long_url, long_url])
    )
    urls = [
        "http://a.test/xy",
        "http://a.test/xy",
        "http://b.test/1",
        long_url,
        None,
        "",
    ]
    pages_df = add_conflicting_columns(frame("url string", zip(urls)), *RESULT_COLUMNS)

    verdicts_df = check_and_drop_conflicting_columns(
        filter_urls(pages_df, frame(RULE_SCHEMA, rules), blocklist_df), *RESULT_COLUMNS
    )
    assert count_row_values(
        verdicts_df, "host", "rule", "verdict", "listed"
    ) == Counter(
        {
            ("a.test", "a.test/x", "block", False): 2,
            ("b.test", "b.test", "allow", True): 1,
            ("c.test", None, "block", True): 1,
            ("", None, "allow", False): 2,
        }
    )
