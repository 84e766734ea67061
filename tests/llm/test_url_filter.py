"""Test URL parsing, rule matching, word segmentation and model predictions. All hosts and pages are synthetic."""

import math
import random
import re
from itertools import combinations, pairwise

import pytest

from fleetgauge.llm.queries import URL_RULES, url_verdicts
from fleetgauge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, segment
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import stored, table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_applies_rules_and_blocks_spam_hosts_in_sample(spark, sample_dir):
    expected = []
    for page_id, url in stored(sample_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        # In the sample, the spam hosts are the ones with a hyphen.
        decision = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, BLOCK if "-" in host else ALLOW)
        )
        expected.append((page_id, host, path, *decision))
    assert_same_rows(
        url_verdicts(spark, sample_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_parsing_and_rule_matching_on_edge_case_rows(spark):
    long_name = "x" * 20_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("a.net/en/", "", "", None, ALLOW),
        (
            "HTTP://WWW.É.Example.NET/en/A?x=/de/#y",
            "www.É.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://a.net?to=http://b.net/", "a.net", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("http://internet/\nx", "internet", "/\nx", None, ALLOW),
        ("://example.com/de", "example.com", "/de", None, ALLOW),
        (f"ftp://{long_name}.org/fr/", f"{long_name}.org", "/fr/", "org/fr/", ALLOW),
    ]
    rows = [(page_id or None, url, None) for page_id, (url, *_) in enumerate(cases)] * 2
    result_df = classify_urls(
        with_conflicting_columns(table(without_broadcasts(spark), PAGES_SCHEMA, rows)),
        URL_RULES,
    )
    expected = [
        (page_id or None, *parsed) for page_id, (_, *parsed) in enumerate(cases)
    ] * 2
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_model_segments_hostnames_and_generalizes_beyond_seed_words(spark):
    spam_words = ["lucky", "bonus", "mega", "spin"]
    neutral_words = ["garden", "river", "school", "music", "bread", "roads", "news"]
    html = f"<p class='riverschool'>{' '.join(spam_words + neutral_words)}&nbsp;alphabets</p>"
    spam_urls = [
        f"http://{a}casino{b}.example/claim-{a}" for a, b in combinations(spam_words, 2)
    ]
    clean_urls = [
        f"http://{a}{b}.example/about" for a, b in combinations(neutral_words, 2)
    ] + ["http://alphabets.example/"] * 300
    unseeded_urls = [
        "http://megaluckybonusspin.example/",
        "http://spin.example/claimluckybonus",
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, url, html)
            for page_id, url in enumerate(unseeded_urls + spam_urls + clean_urls)
        ],
    )
    actual = sorted(
        collect_rows(classify_urls(pages_df).select("page_id", "verdict", "host_words"))
    )
    assert actual[0][2] == ["mega", "lucky", "bonus", "spin", "example"]
    assert [verdict for _, verdict, _ in actual] == [BLOCK] * len(
        unseeded_urls + spam_urls
    ) + [ALLOW] * len(clean_urls)


def test_viterbi_finds_most_probable_segmentation():
    rng = random.Random(6)
    word_counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 200)
        for _ in range(25)
    }

    def negative_log_likelihood(words: list[str]) -> float:
        return -sum(
            math.log(word_counts.get(word, 10.0 ** -len(word)) / 5001) for word in words
        )

    for name in ("".join(rng.choices("abcx", k=9)) for _ in range(40)):
        candidate_splits = (
            boundaries
            for size in range(9)
            for boundaries in combinations(range(1, 9), size)
        )
        min_cost = min(
            negative_log_likelihood(
                [name[a:b] for a, b in pairwise([0, *boundaries, 9])]
            )
            for boundaries in candidate_splits
        )
        words = segment(name, word_counts, 5000)
        assert "".join(words) == name and negative_log_likelihood(
            words
        ) == pytest.approx(min_cost)


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/x/")]
    result_df = classify_urls(
        table(spark, PAGES_SCHEMA, [(1, "http://a.org/x/", "")]), rules, seed_words=()
    )
    assert_same_rows(result_df.select("rule", "verdict"), [("org/x/", BLOCK)])


def test_empty_input(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), URL_RULES).isEmpty()
