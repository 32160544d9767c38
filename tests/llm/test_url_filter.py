"""Test URL rules, and the URL models against reference Witten-Bell smoothing. All test URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hitlake.llm import jobs, url_filter
from hitlake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from tests.llm.support import make_df
from tests.support.frames import assert_rows_equal, read_rows


def make_pages_df(spark, urls):
    return make_df(spark, enumerate(urls), "page_id long, url string")


def markov_transitions(url: str, order: int):
    padded = "\x02" * order + url + "\x03"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def log_likelihood(examples, url: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    total = 0.0
    for context, char in (
        transition
        for example in examples
        for transition in markov_transitions(example, order)
    ):
        for depth in range(order + 1):
            counts_by_context[context[order - depth :]][char] += 1
    for context, char in markov_transitions(url, order):
        probability = 1 / 256
        for counts in filter(
            None,
            (counts_by_context[context[order - depth :]] for depth in range(order + 1)),
        ):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total


def test_scores_match_reference_witten_bell_smoothing(spark, large_scale_plans):
    allowed_urls = ["http://a.example/docs", "http://b.example/🌱"]
    blocked_urls = ["http://win.example/777", "x"]
    examples = [
        *((url, False) for url in allowed_urls * 2),
        *((url, True) for url in blocked_urls),
        (None, True),
        ("y", None),
    ]
    model = train_url_model(
        make_df(spark, examples, "url string, rejected boolean"), order=3
    )
    scores = model.score(
        make_pages_df(
            spark, [*allowed_urls, "http://win.example/docs/7", "🌱\n", "", None]
        )
    ).collect()
    assert len(scores) == 5
    for url, log_ratio, _ in scores:
        assert log_ratio == pytest.approx(
            (
                log_likelihood(blocked_urls, url, 3)
                - log_likelihood(allowed_urls, url, 3)
            )
            / (len(url) + 1),
            abs=1e-7,
        )


def test_model_trained_on_rule_labels_generalizes_to_unmatched_hosts(spark):
    rng = random.Random(1)
    topics = {
        BLOCK: ["casino", "jackpot", "pills"],
        ALLOW: ["library", "science", "recipes"],
    }

    def make_url(verdict, domain_suffix):
        site, page = rng.choices(topics[verdict], k=2)
        return f"https://{site}{rng.randrange(99)}.{domain_suffix}/{page}/{rng.randrange(9999)}"

    expected_verdicts = [rng.choice([ALLOW, BLOCK]) for _ in range(100)]
    urls = [make_url(verdict, "test") for verdict in expected_verdicts] + [
        make_url(*case) for case in [(BLOCK, "b.example"), (ALLOW, "a.example")] * 200
    ]
    classified_rows = sorted(
        classify_urls(
            make_pages_df(spark, urls),
            [UrlRule(BLOCK, "b.example"), UrlRule(ALLOW, "a.example")],
        ).collect()
    )
    assert [(row.rule, row.verdict) for row in classified_rows[:100]] == [
        (None, verdict) for verdict in expected_verdicts
    ]


def test_platt_scaling_recovers_known_sigmoid_parameters():
    scores = np.linspace(-2, 2, 41)
    rejected_counts = 10_000 / (1 + np.exp(1 - 3 * scores))
    histogram = np.r_[
        np.c_[scores, np.ones(41), rejected_counts],
        np.c_[scores, np.zeros(41), 10_000 - rejected_counts],
    ]
    assert url_filter._fit_platt_scaling(histogram) == pytest.approx((3, -1), abs=0.01)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "é" * 100_000
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/#/en/": ("net", "/", "net/", BLOCK),
        "://É.org/fr/\n://a": ("É.org", "/fr/\n://a", "org/fr/", ALLOW),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = sorted(
        classify_urls(make_pages_df(spark, [*cases, *cases]), jobs.URL_RULES).collect()
    )
    for row, expected in zip(classified_rows, [*cases.values()] * 2, strict=True):
        assert row[1 : 1 + len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK)


def test_handles_large_blocklist_and_key_colliding_with_output_column(spark):
    rules = [UrlRule(BLOCK, f"site{i}.example") for i in range(20_000)]
    pages_df = make_df(
        spark, [("mine", "http://www.site19999.example/a")], "host string, url string"
    )
    classified_df = classify_urls(pages_df, rules, keys=["host"]).select(
        "key_host", "host", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [("mine", "www.site19999.example", "site19999.example/", BLOCK)]
    )


def test_allows_all_urls_without_rules_and_handles_empty_input(spark):
    assert_rows_equal(
        classify_urls(make_pages_df(spark, ["http://a.example/"]), []).select(
            "verdict", "block_probability"
        ),
        [(ALLOW, 0.5)],
    )
    assert_rows_equal(classify_urls(make_pages_df(spark, []), jobs.URL_RULES), [])


def test_job_predictions_agree_with_rule_verdicts(spark, sample_dir):
    classified_rows = jobs.filter_urls(spark, sample_dir).collect()
    agrees_with_rule = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in classified_rows
        if row.rule
    ]
    assert len(classified_rows) == len(read_rows(sample_dir, "pages"))
    assert sum(agrees_with_rule) >= 0.9 * len(agrees_with_rule) > 50
