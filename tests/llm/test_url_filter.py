import re

import pytest

from payerlake.llm import queries
from payerlake.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from payerlake.llm.url_labels import build_seed_labels
from tests.llm.support import make_df

# Synthetic URLs mapped to their expected host, path and matching rule.
CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "https://example.com": ("example.com", "", None),
    "https://example.com?x=/en/": ("example.com", "", None),
    "https://EXAMPLE.com/en/A?b#c": ("example.com", "/en/A", "example.com/en/"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/"),
    "https://a.www.example.com/en/#x?y": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "x://É.net/fr/http://b.com/\n": ("É.net", "/fr/http://b.com/\n", "net/fr/"),
    "http://cabinet/es/": ("cabinet", "/es/", None),
    "http://net/es/" + "é" * 100_000: ("net", "/es/" + "é" * 100_000, "net/es/"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(build_seed_labels(spark))


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark, model):
    urls_df = make_df(
        spark, [(url, 1, 2) for url in CASES] * 2, "url string, Host int, features int"
    )
    rows = classify_urls(urls_df, model, queries.URL_RULES).collect()
    assert len(rows) == 2 * len(CASES) == 2 * len(set(rows))
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == CASES
    assert all(row.features == 2 and row.verdict in (ALLOW, BLOCK) for row in rows)


def test_model_classifies_unseen_urls(spark, model):
    # These sites are fictional.
    blocked_urls = [
        "lucky-casino7.test/play",
        "pokerstar.test",
        "buy-viagra-pills.test/x",
        "shop.test/warez/keygen",
    ]
    allowed_urls = [
        "city-library.test/hours",
        "physics.uni.test/notes",
        "localnews.test",
        "zzqx.test/about",
    ]
    rows = classify_urls(
        make_df(
            spark,
            [(f"https://{url}",) for url in blocked_urls + allowed_urls],
            "url string",
        ),
        model,
    ).collect()
    assert [row.verdict for row in rows] == [BLOCK] * 4 + [ALLOW] * 4


def test_model_learns_custom_labels_and_ignores_nulls(spark):
    training_rows = [
        (f"http://{name}{n}.test/", name == "garden")
        for name in ("garden", "casino")
        for n in range(9)
    ]
    custom_model = fit_url_model(
        make_df(
            spark,
            [*training_rows, (None, True), ("http://a/", None)],
            "url string, blocked boolean",
        )
    )
    result_df = classify_urls(
        make_df(
            spark,
            [("http://my.garden.test",), ("http://my.casino.test",)],
            "url string",
        ),
        custom_model,
    )
    assert [row.verdict for row in result_df.collect()] == [BLOCK, ALLOW]


def test_blocks_on_tied_rules_and_handles_empty_inputs(spark):
    empty_model = fit_url_model(make_df(spark, [], "url string, blocked boolean"))
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "a.test", "/")]
    urls_df = make_df(spark, [("http://a.test/",), ("http://b.test/",)], "url string")
    assert [
        row.verdict for row in classify_urls(urls_df, empty_model, rules).collect()
    ] == [BLOCK, ALLOW]
    assert classify_urls(urls_df.limit(0), empty_model).isEmpty()
