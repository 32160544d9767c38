"""URL filtering with explicit allow/block rules, falling back to a classifier trained on the rule-matched URLs.

One character-level Markov model is trained on allowed URLs and one on blocked URLs. Witten-Bell smoothing interpolates
all orders, weighting longer contexts by how well they have been observed. A URL's score is its per-character
log-likelihood ratio, which Platt scaling, fitted on held-out URLs, converts into a block probability.

The models are DataFrames that grow with the data, and scoring is a join. Nothing is pruned or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    when,
    xxhash64,
)

from hitlake.functions.text import ascii_lower
from hitlake.llm.frames import key_columns
from hitlake.operators.joins import join_lookup
from hitlake.session import create_local_df
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized, temporary_folder

ALLOW, BLOCK = "allow", "block"
# One in every CALIBRATION_FOLDS training URLs is held out for score calibration.
CALIBRATION_FOLDS = 5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Control characters used as start and end padding for a URL.
_START, _END = "\x02", "\x03"
# Log-ratios are summed as fixed-point integers in this unit, so the result is independent of summation order.
_NATS_PER_UNIT = 1e-9


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    keys: Sequence[str] = ("page_id",),
    order: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of each row in ``pages`` as allowed or blocked.

    Returns ``keys``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if there is no ``://``. The longest matching rule wins, with ties going to
    the first one listed. An unmatched URL is blocked if its block probability exceeds ``threshold``, according to
    models trained on all matched URLs.

    Null URLs are treated as empty, and there is no length limit. Duplicate rows get the same result and count once in
    training. Empty input gives empty output, and extra columns are ignored. A key whose name collides with a result
    column is prefixed with ``key_``.
    """
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.select(
        struct(*keys).alias("key"), expr("coalesce(string(url), '') AS url")
    )
    with temporary_folder(pages.sparkSession, "url-filter") as folder:
        distinct_urls = (
            urls.select("url")
            .distinct()
            .withColumns({"host": ascii_lower(host), "path": path})
        )
        with_rules = materialized(
            _join_longest_rule(materialized(distinct_urls, folder), rules), folder
        )
        examples = with_rules.select("url", (col("verdict") == BLOCK).alias("rejected"))
        scores = train_url_model(examples, order, folder).score(with_rules, folder)
        prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
        classified = materialized(
            with_rules.join(scores, "url").withColumn(
                "verdict", coalesce("verdict", prediction)
            )
        )
    result_columns = classified.drop("url").columns
    return urls.join(classified, "url").select(
        *key_columns("key", keys, result_columns), *result_columns
    )


def _join_longest_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict``. Joining on host suffixes scales to a full blocklist."""
    ranked_rules = enumerate(sorted(rules, key=lambda rule: -len(rule.name)))
    rule_rows = [
        (rule.host, rule.path, (rank, rule.name, rule.verdict))
        for rank, rule in ranked_rules
    ]
    schema = "domain string, prefix string, fit struct<place: int, rule: string, verdict: string>"
    depths = sorted({1, *(rule.host.count(".") + 1 for rule in rules)})
    domains = urls.withColumn(
        "domain", explode(array(*(substring_index("host", ".", -n) for n in depths)))
    )
    candidates = join_lookup(
        domains,
        create_local_df(urls.sparkSession, rule_rows, schema),
        ["domain"],
        ["url"],
        "left",
    )
    best_match = candidates.groupBy(*urls.columns).agg(
        expr("min(fit) FILTER (WHERE startswith(path, prefix)) AS fit")
    )
    return best_match.select(*urls.columns, "fit.rule", "fit.verdict")


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier made of per-class n-gram ``counts`` and the calibration ``slope`` and ``intercept``."""

    counts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, urls: DataFrame, folder: HadoopFolder | None = None) -> DataFrame:
        """Return each distinct ``url`` with its ``log_ratio`` (positive favors blocking) and ``block_probability``."""
        distinct_urls = urls.select(expr("coalesce(url, '') AS url")).distinct()
        distinct_urls = materialized(
            distinct_urls.withColumn("digest", xxhash64("url")), folder
        )
        ngrams = distinct_urls.select("digest", _explode_ngrams(self.order))
        ratios = materialized(
            self._log_ratios(ngrams.select("gram").distinct()), folder
        )
        mean = (F.sum("log_ratio") * _NATS_PER_UNIT / F.count("*")).alias("log_ratio")
        scores = (
            join_lookup(ngrams, ratios, ["gram"], spread_by=["digest"])
            .groupBy("digest")
            .agg(mean)
        )
        probability = 1 / (1 + exp(-self.slope * col("log_ratio") - self.intercept))
        return distinct_urls.join(scores, "digest").select(
            "url", "log_ratio", probability.alias("block_probability")
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character given its context."""
        suffixes = ngrams.selectExpr(
            "gram", f"explode(sequence(0, {self.order})) AS depth"
        ).selectExpr(
            "*",
            f"substring(gram, {self.order + 1} - depth, depth) AS context",
            "right(gram, 1) AS next",
        )
        contexts = self.counts.filter("is_first").select(
            "context", "totals", "varieties"
        )
        suffix_counts = suffixes.join(contexts, "context", "left").join(
            self.counts.select("context", "next", "counts"), ["context", "next"], "left"
        )
        levels = suffix_counts.groupBy("gram").agg(
            expr(
                "sort_array(collect_list(struct(depth, counts, totals, varieties))) AS levels"
            )
        )

        def likelihood(label: int) -> Column:
            def interpolate(lower_order: Column, level: Column) -> Column:
                count = coalesce(level.counts[label], lit(0))
                num_distinct = level.varieties[label]
                smoothed = (count + num_distinct * lower_order) / (
                    level.totals[label] + num_distinct
                )
                return when(num_distinct > 0, smoothed).otherwise(lower_order)

            return aggregate("levels", lit(1 / 256), interpolate)

        scaled_log_ratio = log(likelihood(1) / likelihood(0)) / _NATS_PER_UNIT
        return levels.select("gram", scaled_log_ratio.cast("long").alias("log_ratio"))


def train_url_model(
    examples: DataFrame, order: int = 5, folder: HadoopFolder | None = None
) -> UrlModel:
    """Train a model on the distinct non-null rows of ``examples(url, rejected)``, storing its tables in ``folder``.

    If the held-out URLs do not include both classes, the model predicts 0.5 for every URL.
    """
    examples = examples.select("url", "rejected").dropna().distinct()
    examples = materialized(
        examples.withColumn("held_out", xxhash64("url") % CALIBRATION_FOLDS == 0),
        folder,
    )
    ngrams = examples.select("rejected", "held_out", _explode_ngrams(order))
    ngram_counts = materialized(ngrams.groupBy(*ngrams.columns).count(), folder)
    held_out = examples.filter("held_out")
    scores = UrlModel(
        materialized(_count_ngrams(ngram_counts.filter("NOT held_out"), order), folder),
        order,
    ).score(held_out, folder)
    # Safe to collect: probability ratios derived from 64-bit counts are bounded, so the number of bins is too.
    histogram = (
        held_out.join(scores, "url")
        .groupBy(F.round("log_ratio", 2), "rejected")
        .count()
        .collect()
    )
    slope, intercept = _fit_platt_scaling(np.array(histogram, float).reshape(-1, 3))
    return UrlModel(
        materialized(_count_ngrams(ngram_counts, order), folder),
        order,
        slope,
        intercept,
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one n-gram per character and one for the end marker, with ``order`` context characters."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode_outer(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _count_ngrams(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate ``[allowed, blocked]`` statistics per ``context`` (of every length) and ``next`` character.

    ``counts`` is how often that character follows the context, ``totals`` how often any character does, and
    ``varieties`` how many distinct characters do. ``is_first`` flags exactly one row per context.
    """
    suffixes = ngram_counts.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).groupBy(
        expr(f"substring(gram, {order + 1} - depth, depth) AS context"),
        expr("right(gram, 1) AS next"),
    )
    suffix_counts = suffixes.agg(
        expr(
            "array(sum(IF(rejected, 0, count)), sum(IF(rejected, count, 0))) AS counts"
        )
    )
    context_window = Window.partitionBy("context")
    class_counts = [col("counts")[0], col("counts")[1]]
    return suffix_counts.withColumns(
        {
            "totals": array(
                *(F.sum(count).over(context_window) for count in class_counts)
            ),
            "varieties": array(
                *(count_if(count > 0).over(context_window) for count in class_counts)
            ),
            "is_first": col("next") == F.min("next").over(context_window),
        }
    )


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to ``(score, rejected, count)`` rows using Newton's method."""
    scores, labels, counts = histogram.T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    if not positives or not negatives:
        return 0.0, 0.0
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features, weights = np.stack([scores, np.ones_like(scores)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, candidate @ features) - targets * (candidate @ features)
        )

    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -weights @ features))
        hessian = (
            features * counts * predicted * (1 - predicted)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (predicted - targets)))
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
    return float(weights[0]), float(weights[1])
