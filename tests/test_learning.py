"""Tests for the ML models, evaluated on held-out data. The attack URIs are synthetic."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest

from hitlake.learning import classifier, clusters, forecast, outliers, routes
from hitlake.plans import models
from hitlake.session import create_local_df
from tests.support.brute_force import group_rows, matching_uri_rules
from tests.support.frames import assert_rows_equal, make_log_df, make_request, read_rows

FORECAST_START = models.TRAINING_END


def test_saved_classifier_has_high_recall_per_label_on_holdout(
    spark, sample_dir, tmp_path
):
    result = models.learn_attack_classifier(spark, sample_dir, root=str(tmp_path))
    predictions = {row.tp_id: row for row in result.collect()}
    log = read_rows(sample_dir, "access_log")
    assert set(predictions) == {
        row["tp_id"] for row in log if row["tp_timestamp"] >= FORECAST_START
    }
    assert all(0 <= row.confidence <= 1 for row in predictions.values())

    holdout = [
        row
        for row in read_rows(sample_dir, "request_labels")
        if row["label"] and row["tp_id"] in predictions
    ]
    recall = {
        label: mean(predictions[row["tp_id"]].predicted_label == label for row in rows)
        for (label,), rows in group_rows(holdout, "label").items()
    }
    assert len(recall) == 5
    assert min(recall.values()) >= 0.8
    assert {
        row.label: row.recall for row in spark.read.json(f"{tmp_path}/recall").collect()
    } == pytest.approx(recall)


@pytest.mark.parametrize(("label", "confidence"), [(None, None), ("probe", 1.0)])
def test_classifier_handles_zero_or_one_label(spark, tmp_path, label, confidence):
    log = make_log_df(
        spark,
        [make_request(tp_id="a"), make_request(tp_id="b", request_uri="/%25%zz\x00")],
    )
    labels = spark.createDataFrame([("a", label)], "tp_id string, label string")
    model = classifier.train_classifier(
        classifier.join_labels(log, labels), f"{tmp_path}/model"
    )
    assert_rows_equal(
        classifier.classify(log, model),
        [("a", label, confidence), ("b", label, confidence)],
    )


def test_classifier_supports_more_than_100_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(classifier, "FEATURE_COUNT", 256)
    training_df = make_log_df(spark, [make_request()] * 101).selectExpr(
        "*", "tp_id AS label"
    )
    model = classifier.train_classifier(training_df, f"{tmp_path}/model", iterations=1)
    assert len(model.stages[-1].getLabels()) == 101


def test_clusters_explain_at_least_half_of_variance(spark, data_dir):
    expected = {}
    for (client,), rows in group_rows(
        read_rows(data_dir, "access_log"), "remote_addr"
    ).items():
        uri_count = len({row["request_uri"] for row in rows} - {None})
        error_count = sum((row["status"] or 0) >= 400 for row in rows)
        total_bytes = sum(max(row["body_bytes_sent"] or 0, 0) for row in rows)
        expected[client] = (
            client,
            len(rows),
            uri_count / len(rows),
            error_count / len(rows),
            total_bytes / len(rows),
        )
    expected.pop(None, None)
    result = models.cluster_client_behaviour(spark, data_dir)
    assert_rows_equal(result.drop("cluster"), expected.values())

    rows = result.collect()
    points = np.array(
        [(math.log(row[1]), row[2], row[3], math.log1p(row[4])) for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    inertia = sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in range(5)
    )
    assert inertia <= (points**2).sum() / 2


@pytest.mark.parametrize(
    ("statuses", "groups"), [([], 0), ([200] * 7, 1), ([200, 404] * 4, 2)]
)
def test_identical_clients_share_cluster_with_fewer_than_k_distinct_points(
    spark, statuses, groups
):
    log = [
        make_request(remote_addr=str(n), status=code, body_bytes_sent=3)
        for n, code in enumerate(statuses)
    ]
    rows = clusters.cluster_client_behaviour(make_log_df(spark, log)).collect()
    assert (
        len({(row.error_share, row.cluster) for row in rows})
        == len({row.cluster for row in rows})
        == groups
    )


def mean_absolute_error(rows, column):
    return mean(abs(row[column] - row.actual_requests) for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        row["tp_timestamp"].replace(minute=0, second=0)
        for row in read_rows(sample_dir, "access_log")
    )
    hours = [FORECAST_START + timedelta(hours=offset) for offset in range(168)]
    result = models.forecast_hourly_traffic(spark, sample_dir)
    assert_rows_equal(
        result.drop("forecast_requests"),
        [(hour, counts[hour], counts[hour - timedelta(7)]) for hour in hours],
    )
    rows = result.collect()
    assert mean_absolute_error(rows, "forecast_requests") < mean_absolute_error(
        rows, "previous_week"
    )


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    def run_forecast(future_requests):
        weekly_spike = "IF(pmod(id, 168) = 51, 900, 0)"
        outlier = "IF(id = -100, 5000, 0)"
        count_expr = f"IF(id >= 0, {future_requests}, 20 + 5 * pmod(id, 24) + {weekly_spike} + {outlier})"
        log = spark.range(-3 * 168, 168).selectExpr(
            f"TIMESTAMP_NTZ '{FORECAST_START}' + id * INTERVAL '1' HOUR AS tp_timestamp",
            f"explode(sequence(1, {count_expr}))",
        )
        return [
            row.forecast_requests
            for row in forecast.forecast_hourly_traffic(log, FORECAST_START)
            .orderBy("hour")
            .collect()
        ]

    predictions = run_forecast(future_requests=1)
    assert predictions == pytest.approx(run_forecast(future_requests=500))
    assert predictions == pytest.approx(
        [20 + 5 * (hour % 24) + 900 * (hour == 51) for hour in range(168)], rel=0.25
    )


def test_forecast_beats_baseline_on_high_traffic_with_weekend_seasonality(spark):
    rng, counts = np.random.default_rng(9), []
    for hour in range(-3 * 168, 168):
        peak_hour, level = (21, 3000) if hour % 168 >= 120 else (11, 1000)
        counts.append(
            (
                hour,
                int(
                    rng.poisson(
                        level * (1.2 + math.cos((hour - peak_hour) * math.pi / 12))
                    )
                ),
            )
        )
    log = create_local_df(spark, counts, "id bigint, n int").selectExpr(
        f"TIMESTAMP_NTZ '{FORECAST_START}' + id * INTERVAL '1' HOUR AS tp_timestamp",
        "explode(sequence(1, n))",
    )
    rows = forecast.forecast_hourly_traffic(log, FORECAST_START).collect()
    assert mean_absolute_error(rows, "forecast_requests") < mean_absolute_error(
        rows, "previous_week"
    )


def test_forecast_without_history_is_zero(spark):
    rows = forecast.forecast_hourly_traffic(
        make_log_df(spark, [make_request()]), datetime(2025, 3, 10)
    ).collect()
    assert [row.forecast_requests for row in rows] == [0.0] * 168
    assert sum(row.actual_requests for row in rows) == 1


def test_url_templates_are_recovered_from_generated_uris(spark):
    rng = random.Random(4)

    def random_word():
        return "".join(rng.choices("ghijklmnop", k=7))

    users = [random_word() for _ in range(150)]
    generators = {
        "/": lambda: rng.choice(["/", "", "/?a=1"]),
        "/account/enter": lambda: "/account/enter",
        "/v2/health": lambda: "//v2/health/",
        "/v2/orders/{id}/parcels": lambda: f"/v2/orders/{rng.randrange(99)}/parcels?page=2",
        "/img/{id}.png": lambda: f"/img/{rng.getrandbits(32):08x}-0000-4000-8000-{rng.getrandbits(48):012x}.png",
        "/blog/{slug}.html": lambda: f"/blog/{rng.choice(['a-popular-post', f'how-to-{random_word()}'])}.html",
        "/users/me": lambda: "/users/me",
        "/users/{slug}": lambda: f"/users/{rng.choice(users)}",
        "/users/{slug}/posts/{slug}": lambda: f"/users/{rng.choice(users)}/posts/{random_word()}",
        "/{slug}/.git/index": lambda: f"/{random_word()}{rng.randrange(99)}/.git/index",
    }
    log = [
        make_request(
            request_uri=generate(),
            status=404 if n < 50 else 200,
            request_time=0.5 * (n % 2),
        )
        for generate in generators.values()
        for n in range(200)
    ]
    templates_df = routes.learn_url_templates(
        make_log_df(spark, [*log, make_request()])
    )
    assert_rows_equal(
        templates_df,
        [(template, 200, 50, 25.0, None, 0.25, 0.5) for template in generators],
    )


def test_random_404s_do_not_affect_valid_url_templates(spark):
    rng = random.Random(5)
    successful = [
        make_request(request_uri=uri, status=200)
        for uri in ["/home"] * 500 + ["/fetch", "/share"]
    ]
    not_found = [
        make_request(
            request_uri="/" + "".join(rng.choices("ghijklmnop", k=7)), status=404
        )
        for _ in range(300)
    ]
    templates_df = routes.learn_url_templates(
        make_log_df(spark, successful + not_found)
    ).filter("error_count < request_count")
    assert_rows_equal(
        templates_df.select("template", "request_count"),
        [("/home", 500), ("/fetch", 1), ("/share", 1)],
    )


def test_url_templates_cover_all_requests_with_uri(spark, data_dir):
    templates = models.learn_url_templates(spark, data_dir).collect()
    uris = [
        row["request_uri"]
        for row in read_rows(data_dir, "access_log")
        if row["request_uri"] is not None
    ]
    assert sum(row.request_count for row in templates) == len(uris)
    assert len(templates) < len(set(uris)) / 5


def test_injected_outliers_rank_first_with_expected_reason(spark):
    rng = random.Random(6)
    defaults = {
        "request_method": "GET",
        "status": 200,
        "http_referer": "x",
        "body_bytes_sent": 500,
    }
    log = [
        make_request(
            remote_addr=f"reader{rng.randrange(400)}",
            request_uri=f"/{n % 7}",
            **defaults,
        )
        for n in range(2000)
    ]
    log += [
        make_request(
            remote_addr="guesser", request_uri="/0", **{**defaults, "status": 401}
        )
    ] * 9
    log += [
        make_request(
            remote_addr="copier",
            request_uri="/0",
            **{**defaults, "body_bytes_sent": 10**9},
        )
    ] * 9
    rows = outliers.score_unusual_clients(make_log_df(spark, log), k=3).collect()
    assert [row.rank for row in rows] == [1, 2, 3]
    assert {row.remote_addr: row.reasons[0] for row in rows[:2]} == {
        "guesser": "percent_denied",
        "copier": "megabytes",
    }


def test_attacker_rate_among_outliers_far_exceeds_base_rate(spark, sample_dir):
    log = [
        row
        for row in read_rows(sample_dir, "access_log")
        if row["remote_addr"] is not None
    ]
    all_clients = {(row["tp_timestamp"].date(), row["remote_addr"]) for row in log}
    attackers = {
        (row["tp_timestamp"].date(), row["remote_addr"])
        for row in log
        if matching_uri_rules(row["request_uri"])
    }
    ranked = models.score_unusual_clients(spark, sample_dir).collect()
    assert mean((row.day, row.remote_addr) in attackers for row in ranked) > 3 * len(
        attackers
    ) / len(all_clients)
