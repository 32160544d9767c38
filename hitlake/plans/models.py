"""Machine learning jobs over a dataset's request log."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitlake.learning import classifier, clusters, forecast, outliers, routes
from hitlake.operators.selection import collect_time_range
from hitlake.sources.dataset import read_log, read_table
from hitlake.storage.scratch import materialized, new_work_folder

logger = logging.getLogger(__name__)

# Default training cutoff: models are trained on requests before this time and applied to those at or after it.
TRAINING_END = datetime(2025, 3, 24)


def learn_attack_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    root: str | None = None,
) -> DataFrame:
    """Train on labeled requests before ``training_end``, save the model, and use it to classify all later requests.

    The model is saved to ``root/model``. Per-label recall on the holdout set is logged and written to ``root/recall``.
    """
    log_df = read_log(spark, data_dir)
    labels_df = read_table(spark, data_dir, "request_labels")
    root = root or new_work_folder(spark, "attack-classifier")
    training_df = classifier.join_labels(
        collect_time_range(log_df, end=training_end), labels_df
    )
    model = classifier.train_classifier(training_df, f"{root}/model")
    predictions_df = materialized(
        classifier.classify(collect_time_range(log_df, start=training_end), model)
    )

    recall_df = classifier.recall_per_label(predictions_df, labels_df)
    recall_df.write.json(f"{root}/recall")
    for row in (
        spark.read.schema(recall_df.schema).json(f"{root}/recall").toLocalIterator()
    ):
        logger.info("recall of %s on %d later requests: %.3f", *row)
    return predictions_df


def cluster_client_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's behavioural features and its assignment to one of five clusters."""
    return clusters.cluster_client_behaviour(read_log(spark, data_dir))


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast hourly request counts for the week after the training period."""
    return forecast.forecast_hourly_traffic(read_log(spark, data_dir), training_end)


def learn_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer URL templates and aggregate traffic, errors and latency per route."""
    return routes.learn_url_templates(read_log(spark, data_dir))


def score_unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous clients per day."""
    return outliers.score_unusual_clients(read_log(spark, data_dir))
