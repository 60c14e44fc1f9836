"""Tests for URL rules, character-level Markov models and the calibrated likelihood ratio. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from meterbook.llm import markov, queries, urls
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def pages(spark, page_urls):
    return create_literal_df(
        spark, list(enumerate(page_urls)), "page_id long, url string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.EXAMPLE.com/en/A?x=/fr/#y": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/\n://a": ("net", "/fr/\n://a", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.example.com:80/": ("É.example.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_url_rules(
        with_conflicting_columns(pages(spark, cases)), queries.URL_RULES
    )
    assert [
        row[1:] for row in rows(result_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(cases.values())


@pytest.mark.parametrize("min_share", [0, 0.1])
def test_likelihoods_match_witten_bell_smoothing(spark, min_share):
    training_texts = ["abab", "abc", "", "bca", "abab"]
    counts = Counter(
        f"^^{text}$"[end - size : end]
        for text in training_texts
        for end in range(3, len(text) + 4)
        for size in (1, 2, 3)
    )
    frequent_counts = {
        ngram: count for ngram, count in counts.items() if count >= min_share * 19
    }

    def reference_probability(ngram):
        if not ngram:
            return 1 / 257
        denominator = (
            sum(
                count + 1 for other, count in counts.items() if other[:-1] == ngram[:-1]
            )
            or 1
        )
        backoff = (
            1
            - sum(
                count
                for other, count in frequent_counts.items()
                if other[:-1] == ngram[:-1]
            )
            / denominator
        )
        return frequent_counts.get(
            ngram, 0
        ) / denominator + backoff * reference_probability(ngram[1:])

    model = markov.train_markov_models(
        create_literal_df(
            spark,
            [(True, text) for text in training_texts],
            "label boolean, text string",
        ),
        3,
        min_share,
    )[True]
    test_texts = ["abca", "", "zzab"]
    expected = [
        sum(
            math.log(reference_probability(f"^^{t}$"[i : i + 3]))
            for i in range(len(t) + 1)
        )
        / (len(t) + 1)
        for t in test_texts
    ]
    assert model.mean_log_likelihoods(
        [text.encode() for text in test_texts]
    ) == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    rng = random.Random(1)

    def make_url(is_spam, domain):
        words = (
            rng.choices(["casino", "win", "pills", "777", "free"], k=3)
            if is_spam
            else generate_text(rng.random(), 3).split()
        )
        return f"https://{words[0]}.{domain}/{words[1]}-{words[2]}"

    unmatched_urls = [make_url(i % 2, "new.example") for i in range(200)]
    hosts = [f"{name}.example" for name in set(generate_text(2, 60, "de").split())]
    rules = [
        urls.UrlRule(urls.BLOCK if i % 4 == 0 else urls.ALLOW, host)
        for i, host in enumerate(hosts)
    ]
    matched_urls = [
        make_url(rule.verdict == urls.BLOCK, rule.host) for rule in rules * 20
    ]
    allowlisted_spam_url = make_url(True, hosts[1])
    classified_rows = rows(
        urls.classify_urls(
            pages(
                spark,
                [
                    *unmatched_urls,
                    allowlisted_spam_url,
                    None,
                    "x" * 2**21,
                    *matched_urls,
                ],
            ),
            rules,
        ),
        "page_id",
        "verdict",
        "block_probability",
    )
    assert (
        sum(
            verdict == ("block" if i % 2 else "allow")
            for i, verdict, _ in classified_rows[:200]
        )
        >= 196
    )
    assert classified_rows[200][1] == "allow" and all(
        verdict and 0 <= probability <= 1 for _, verdict, probability in classified_rows
    )


@pytest.mark.parametrize(
    "addresses",
    [[], [None, "http://a.example.com/", "http://b.example/", "http://b.example/"]],
)
def test_allows_all_urls_without_blocked_training_examples(spark, addresses):
    classified_df = urls.classify_urls(pages(spark, addresses), queries.URL_RULES)
    assert rows(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ] * len(addresses)


def test_url_verdicts_query_classifies_every_page(spark, test_data):
    classified_df = queries.url_verdicts(spark, f"{test_data}/sf0.01")
    assert classified_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert {
        verdict
        for rule, verdict in rows(classified_df, "rule", "verdict")
        if rule is None
    } == {"allow", "block"}
