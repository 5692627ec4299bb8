import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedledger.llm import queries
from feedledger.llm.urls import (
    TreeSettings,
    filter_urls,
    learn_templates,
    looks_like_junk,
)
from tests.llm.corpus import to_multiset, lower, read_table, write_table
from tests.support import override_conf, values

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/no-scheme",
    "://",
    "http://example.org",
    "http://EXAMPLE.Org/es/?q=/en/1",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://a.example.org/en/123#x",
    "http://org/",
    "http://É.com:80/de/",
    "http://x.com#/de/",
    "a://x.com/de/b://y.org/\nmore",
    "http://x.com/fr/" + "deep/" * 5000,
]


def reference_rule_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return host, path, rule and str(rule), rule and rule.verdict


@pytest.mark.parametrize(
    "urls", [None, EDGE_CASE_URLS * 2, []], ids=["ordinary", "odd", "empty"]
)
def test_rules_match_brute_force(spark, data_dir, tmp_path, urls):
    input_dir = str(data_dir / "sf0.01")
    if urls is not None:
        rows = [
            {"page_id": n % 7 or None, "url": url, "html": url}
            for n, url in enumerate(urls)
        ]
        input_dir = write_table(tmp_path, "pages", rows, PAGE_SCHEMA)
    result_df = queries.url_verdicts(spark, input_dir)
    rule_verdicts_df = result_df.withColumn(
        "decided", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    expected = [
        (row["page_id"], *reference_rule_match(row["url"]))
        for row in read_table(input_dir, "pages")
    ]
    assert to_multiset(
        rule_verdicts_df, "page_id", "host", "path", "rule", "decided"
    ) == Counter(expected)
    assert set(to_multiset(result_df, "verdict")) <= {("allow",), ("block",)}
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def make_crawl_df(spark):
    sections = {"news": False, "sport": False, "tag": True}
    rows = [
        (f"http://a.test/{name}/{n}", is_bad)
        for name, is_bad in sections.items()
        for n in range(20)
    ]
    rows += [(f"http://a.test/user{n}/feed", True) for n in range(15)]
    rows += [(f"http://b.test/tag/{n}", n == 0 if n < 10 else None) for n in range(20)]
    rows += [
        ("http://b.test/once", True),
        *[(f"http://c.test/p{n}", True) for n in range(20)],
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id long, url string, is_bad boolean"
    )


def test_merges_variable_segments_and_similar_branches_and_blocks_bad_templates(spark):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = to_multiset(
            filter_urls(make_crawl_df(spark), F.col("is_bad")),
            "host",
            "template",
            "verdict",
        )
    assert actual == {
        ("a.test", "/{news,...}/*", "allow"): 40,
        ("a.test", "/tag/*", "block"): 20,
        ("a.test", "/*/*", "block"): 15,
        ("b.test", "/*/*", "allow"): 20,
        ("b.test", "/*", "allow"): 1,
        ("c.test", "/*", "block"): 20,
    }


def test_template_tree_classifies_unseen_urls(spark):
    tree = learn_templates(make_crawl_df(spark), TreeSettings(max_depth=1))
    urls = [
        "http://a.test/tag/999",
        "http://a.test/sport/x",
        "http://c.test/x/y",
        "http://d.test/",
    ]
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert values(tree.judge(pages_df), "page_id", "template", "verdict") == [
        (0, "/tag/**", "block"),
        (1, "/{news,...}/**", "allow"),
        (2, "/*/**", "block"),
        (3, "", "allow"),
    ]


def test_junk_label_uses_only_visible_text(spark):
    # Synthetic test pages.
    expected_labels = {
        "<p>Plain words.</p><script>casino($$$)</script>": False,
        "<p>Cheap PILLS here</p>": True,
        "<p>a### b$$$</p>": True,
        "<br>": None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(html,) for html in expected_labels], "html string"
    )
    assert (
        dict(pages_df.select("html", looks_like_junk(F.col("html"))).collect())
        == expected_labels
    )
