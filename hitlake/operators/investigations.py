"""Security analyses that correlate requests: client threat profiles, compromised accounts and attack campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from hitlake.functions import signatures
from hitlake.functions.measures import request_count, time_bounds
from hitlake.functions.text import matched_rule_names
from hitlake.functions.times import HOUR, period_number, interval_seconds
from hitlake.operators.graphs import connected_components
from hitlake.operators.joins import join_lookup, null_safe_join
from hitlake.operators.responses import LARGE_BYTES
from hitlake.operators.timelines import running_totals
from hitlake.storage.scratch import materialized, temporary_folder

# Maps each rule to the threat profile column that counts its findings.
HIT_COLUMNS = {
    "security_threats": "probe_hits",
    "sql_injection": "injection_hits",
    "directory_traversal": "traversal_hits",
    "suspicious_methods": "method_hits",
    "suspicious_agents": "agent_hits",
    "failed_auth": "auth_hits",
}


def findings(log: DataFrame) -> DataFrame:
    """Return one row per request and matched rule in a single scan. ``finding_no`` is zero-based per request."""
    matched_rules = posexplode(matched_rule_names(signatures.request_rules())).alias(
        "finding_no", "rule"
    )
    return log.select("tp_id", "tp_timestamp", "remote_addr", matched_rules)


def client_threat_profile(log: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Aggregate a log's ``findings`` per client and add each client's total request count."""
    flagged_df = findings_df.groupBy("remote_addr").agg(
        expr("count_if(finding_no = 0) AS flagged_requests"),
        *(
            expr(f"count_if(rule = '{rule}') AS {column}")
            for rule, column in HIT_COLUMNS.items()
        ),
        *time_bounds("first_hit", "last_hit"),
    )
    rule_count_sql = " + ".join(
        f"CAST({column} > 0 AS INT)" for column in HIT_COLUMNS.values()
    )
    return null_safe_join(
        log.groupBy("remote_addr").agg(request_count()), flagged_df, ["remote_addr"]
    ).selectExpr(
        "* EXCEPT (first_hit, last_hit)",
        f"{rule_count_sql} AS rule_count",
        "first_hit",
        "last_hit",
    )


def _login_attempts(log: DataFrame) -> DataFrame:
    """Return requests with a client address that either ``failed`` authentication or succeeded as a named user."""
    is_failure = signatures.is_failed_auth()
    is_success = col("status").between(200, 299) & isnotnull("remote_user")
    attempts_df = log.filter(isnotnull("remote_addr") & (is_failure | is_success))
    return attempts_df.select(
        "remote_addr",
        "remote_user",
        "tp_timestamp",
        "tp_id",
        is_failure.alias("failed"),
    )


def auth_breakthroughs(log: DataFrame, min_failures: int = 10) -> DataFrame:
    """Return successful logins that follow more than ``min_failures`` consecutive failures by the same client.

    Each failure is matched to the client's next success. Attempts are range-partitioned into equal sizes, and the
    success is looked up first in the failure's own partition, then in a summary with one row per partition. This
    distributes a brute-forcing client's attempts across tasks, even if they all have the same timestamp.
    """
    attempts_df = _login_attempts(log)
    suspects_df = (
        attempts_df.filter("failed")
        .groupBy("remote_addr")
        .count()
        .filter(col("count") > min_failures)
    )
    with temporary_folder(log.sparkSession, "suspects") as temp_dir:
        attempts_df = join_lookup(
            attempts_df,
            materialized(suspects_df, temp_dir),
            ["remote_addr"],
            ["tp_id"],
            how="left_semi",
        )
        # Materialize because range boundaries are sampled and could differ between evaluations.
        partitioned_df = attempts_df.repartitionByRange(
            "remote_addr", "tp_timestamp", "tp_id"
        )
        attempts_df = materialized(
            partitioned_df.withColumn("range", spark_partition_id())
        )
    attempts_df = attempts_df.withColumn(
        "success", expr("IF(failed, NULL, struct(tp_timestamp, tp_id, remote_user))")
    )

    descending_window = Window.partitionBy("remote_addr", "range").orderBy(
        desc("tp_timestamp"), desc("tp_id")
    )
    failures_df = attempts_df.withColumn(
        "success", F.min("success").over(descending_window)
    ).filter("failed")

    later_ranges_window = (
        Window.partitionBy("remote_addr")
        .orderBy(desc("range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_success_df = (
        attempts_df.groupBy("remote_addr", "range")
        .agg(F.min("success").alias("first_success"))
        .withColumn("later_success", F.min("first_success").over(later_ranges_window))
    )
    return (
        failures_df.join(next_success_df, ["remote_addr", "range"])
        .withColumn("success", coalesce("success", "later_success"))
        .filter("success IS NOT NULL")
        .groupBy("remote_addr", "success")
        .agg(
            count("*").alias("failed_attempts"),
            F.min("tp_timestamp").alias("first_failure"),
            count_distinct("remote_user").alias("tried_users"),
        )
        .filter(col("failed_attempts") > min_failures)
        .select(
            "success.tp_id",
            "remote_addr",
            "success.remote_user",
            "success.tp_timestamp",
            "failed_attempts",
            "first_failure",
            "tried_users",
        )
    )


def targeted_accounts(log: DataFrame, min_clients: int = 3) -> DataFrame:
    """Return usernames with failed logins from at least ``min_clients`` distinct clients.

    This detects distributed attacks that stay below per-client thresholds. ``admitted_clients`` counts how many of
    those clients logged in as that user at or after their first failure.
    """
    attempts_df = (
        _login_attempts(log)
        .filter("remote_user IS NOT NULL")
        .groupBy("remote_user", "remote_addr")
        .agg(
            expr("count_if(failed) AS failures"),
            expr("min(tp_timestamp) FILTER (WHERE failed) AS first_failure"),
            expr("max(tp_timestamp) FILTER (WHERE failed) AS last_failure"),
            expr("max(tp_timestamp) FILTER (WHERE NOT failed) AS last_success"),
        )
    )
    return (
        attempts_df.filter("failures > 0")
        .groupBy("remote_user")
        .agg(
            count("*").alias("client_count"),
            F.sum("failures").alias("failed_attempts"),
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            expr("count_if(last_success >= first_failure) AS admitted_clients"),
        )
        .filter(col("client_count") >= min_clients)
        .orderBy(desc("client_count"), "remote_user")
    )


def downloads_after_probes(
    log: DataFrame, within_seconds: int = 600, min_bytes: int = LARGE_BYTES
) -> DataFrame:
    """Return each large download with a summary of its client's attack probes in the preceding ``within_seconds``.

    To avoid a range join, probes are counted per client and timestamp, and each download's metrics are derived from
    the client's running totals at both ends of its lookback window. A download never counts as its own probe.
    """
    is_download = (col("status") == 200) & (col("body_bytes_sent") > min_bytes)
    is_probe = coalesce(isnotnull("remote_addr") & signatures.is_attack(), lit(False))
    events_df = (
        log.filter(isnotnull("remote_addr") & (is_download | is_probe))
        .groupBy("remote_addr", col("tp_timestamp").alias("moment"))
        .agg(
            count_if(is_probe).alias("probes"),
            F.max(when(is_download, col("tp_timestamp"))).alias("tp_timestamp"),
        )
    )
    # Each download timestamp also emits a window-start marker, which sorts before any probes at the start time.
    markers_df = events_df.withColumn(
        "is_end",
        expr("explode(IF(tp_timestamp IS NULL, array(true), array(true, false)))"),
    )
    markers_df = markers_df.withColumns(
        {
            "probes": expr("IF(is_end, probes, 0)"),
            "probed": expr("IF(is_end AND probes > 0, moment, NULL)"),
            "moment": when(col("is_end"), col("moment")).otherwise(
                col("moment") - interval_seconds(within_seconds)
            ),
        }
    )
    totals_df = running_totals(
        markers_df,
        ["remote_addr"],
        period_number("moment", HOUR),
        ["moment", "is_end"],
        before={"so_far": (F.sum, "probes"), "previous": (F.max, "probed")},
        after={"next": (F.min, "probed")},
    )
    lookback_df = (
        totals_df.filter("tp_timestamp IS NOT NULL")
        .groupBy("remote_addr", "tp_timestamp")
        .agg(
            expr("sum(IF(is_end, so_far, -so_far)) AS earlier"),
            expr("sum(probes) AS simultaneous"),
            expr("min(next) FILTER (WHERE NOT is_end) AS first_probe"),
            expr("max(previous) FILTER (WHERE is_end) AS last_earlier"),
        )
    )
    downloads_df = log.filter(is_download).withColumn("itself", is_probe.cast("int"))
    return join_lookup(
        downloads_df,
        materialized(lookback_df),
        ["remote_addr", "tp_timestamp"],
        ["tp_id"],
        "left",
    ).selectExpr(
        "tp_id AS download_id",
        "remote_addr",
        "tp_timestamp AS download_time",
        "request_uri",
        "body_bytes_sent",
        "coalesce(earlier + simultaneous - itself, 0) AS probe_count",
        "IF(earlier + simultaneous > itself, first_probe, NULL) AS first_probe_time",
        "CASE WHEN simultaneous > itself THEN tp_timestamp WHEN earlier > 0 THEN last_earlier END AS last_probe_time",
    )


def attack_campaigns(log: DataFrame) -> DataFrame:
    """Group attacking clients into campaigns: connected components of clients that share attack URIs.

    Each client is linked only to the minimum client address for the URI. This yields the same components as linking
    every pair, but needs only one edge per client and URI, however common the URI is.
    """
    attacks_df = log.filter(isnotnull("remote_addr") & signatures.is_attack())
    client_uris_df = materialized(
        attacks_df.groupBy("remote_addr", "request_uri").agg(request_count())
    )
    min_clients_df = client_uris_df.groupBy("request_uri").agg(
        F.min("remote_addr").alias("least_sender")
    )
    edges_df = join_lookup(
        client_uris_df, min_clients_df, ["request_uri"], spread_by=["remote_addr"]
    )
    components_df = connected_components(edges_df.select("remote_addr", "least_sender"))

    clients_df = (
        client_uris_df.groupBy("remote_addr")
        .agg(F.sum("request_count").alias("attack_requests"))
        .join(
            components_df.withColumnRenamed("node", "remote_addr"),
            "remote_addr",
            "left",
        )
        .withColumn("campaign", coalesce("root", "remote_addr"))
    )
    sizes_df = components_df.groupBy(col("root").alias("campaign")).agg(
        count("*").alias("others")
    )
    return join_lookup(
        clients_df, sizes_df, ["campaign"], spread_by=["remote_addr"], how="left"
    ).selectExpr(
        "remote_addr",
        "campaign",
        "1 + coalesce(others, 0) AS campaign_size",
        "attack_requests",
    )
