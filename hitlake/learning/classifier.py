"""Classify attack families from analyst labels, to catch variants that static signatures miss.

Features come from the request and response but exclude client IP and time, so the model generalizes to new attackers.
"""

from __future__ import annotations

from statistics import mean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    upper,
)

from hitlake.functions.uris import decode_printable

MIN_EXAMPLES = 20
FEATURE_COUNT = 1 << 14

_INPUT_COLUMNS = (
    "request_method",
    "request_uri",
    "status",
    "http_user_agent",
    "http_referer",
)


def join_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join requests with their non-null ``label`` on ``tp_id``."""
    return log.join(labels.filter("label IS NOT NULL"), "tp_id")


def train_classifier(
    training_df: DataFrame,
    model_path: str,
    regularization: float = 0.01,
    iterations: int = 25,
) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the output of ``join_labels``, save it, and return the reloaded model.

    If the training set is empty, nothing is saved and None is returned.

    Class weights are balanced so that normal traffic does not dominate rare attack families. Labels with fewer than
    ``MIN_EXAMPLES`` examples may be typos, so they get a lower total weight.
    """
    tokens_df = (
        with_tokens(training_df.select("label", *_INPUT_COLUMNS))
        .select("label", "tokens")
        .persist()
    )
    try:
        label_counts = dict(sorted(tokens_df.groupBy("label").count().collect()))
        if not label_counts:
            return None
        label_index = (
            array_position(lit(list(label_counts)), col("label")).cast("int") - 1
        )
        class_weights = lit(
            [
                mean(label_counts.values()) / max(count, MIN_EXAMPLES)
                for count in label_counts.values()
            ]
        )
        stages = [
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=FEATURE_COUNT,
                binary=True,
            ),
            LogisticRegression(
                family="multinomial",
                labelCol="label_number",
                weightCol="weight",
                regParam=regularization,
                standardization=False,
                maxIter=iterations,
                tol=1e-4,
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_label",
                labels=list(label_counts),
            ),
        ]
        weighted_df = tokens_df.withColumns(
            {"label_number": label_index, "weight": class_weights[label_index]}
        )
        Pipeline(stages=stages).fit(weighted_df).save(model_path)
    finally:
        tokens_df.unpersist()
    return PipelineModel.load(model_path)


def classify(log: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``predicted_label`` and ``confidence`` for each request. Both are null if there is no model."""
    if model is None:
        return log.selectExpr(
            "tp_id",
            "CAST(NULL AS STRING) AS predicted_label",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    predictions = model.transform(with_tokens(log.select("tp_id", *_INPUT_COLUMNS)))
    confidence = F.round(array_max(vector_to_array("probability")), 4)
    return predictions.select(
        "tp_id", "predicted_label", confidence.alias("confidence")
    )


def recall_per_label(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute recall per label: the fraction of its classified requests that were predicted correctly."""
    return (
        join_labels(predictions, labels)
        .groupBy("label")
        .agg(
            F.count("*").alias("request_count"),
            expr("avg(CAST(predicted_label <=> label AS INT)) AS recall"),
        )
    )


def with_tokens(requests: DataFrame) -> DataFrame:
    """Add ``tokens``: words and punctuation from the full decoded URI, user agent words, and request metadata.

    Decoding, lowercasing and normalizing numbers map obfuscated variants of a payload to the same tokens.
    """
    metadata_tokens = expr("""array(concat('method=', coalesce(request_method, '')),
                 concat('status=', coalesce(CAST(status AS STRING), '')),
                 IF(http_referer IS NULL, 'referer=no', 'referer=yes'),
                 IF(contains(request_uri, '%'), 'encoded=yes', 'encoded=no'))""")
    decoded_df = requests.withColumn("decoded", coalesce("request_uri", lit("")))
    for _ in range(2):
        decoded_df = decoded_df.withColumn("decoded", decode_printable(col("decoded")))
    # Uppercase the user agent so that its tokens never collide with URI tokens.
    agent_tokens = regexp_extract_all(
        upper(coalesce("http_user_agent", lit(""))), lit("[A-Z]+"), 0
    )
    return decoded_df.withColumn(
        "tokens", concat(_pieces(lower("decoded")), agent_tokens, metadata_tokens)
    ).drop("decoded")


def _pieces(text: Column) -> Column:
    normalized = regexp_replace(text, "[0-9]+", "0")
    tokens = regexp_extract_all(normalized, lit(r"\p{L}+|[^\p{L}]+"), 0)
    punctuation_bigrams = regexp_extract_all(normalized, lit(r"(?=([^\p{L}]{1,2}))"), 1)
    return concat(tokens, punctuation_bigrams)
