"""Server efficiency metrics: latency, connection reuse, compression and error budget burn rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    substring_index,
    when,
)

from hitlake.functions import uris
from hitlake.functions.measures import percentage, request_count
from hitlake.functions.text import ascii_lower
from hitlake.functions.times import HOUR, day_of, hour_of, period_number
from hitlake.operators.joins import join_lookup
from hitlake.storage.scratch import materialized

# Extensions of image, font, media and archive formats that are already compressed.
COMPRESSED_EXTENSIONS = (
    *("avif", "gif", "jpeg", "jpg", "png", "webp", "woff", "woff2"),
    *("mkv", "mov", "mp3", "mp4", "ogg", "pdf", "webm"),
    *("7z", "br", "bz2", "gz", "jar", "rar", "tgz", "xz", "zip", "zst"),
)


def latency_breakdown(log: DataFrame) -> DataFrame:
    """Return the mean duration in seconds of each proxied request phase, and the longest phase, per backend and day.

    High connect time suggests network problems or a full queue, wait time a slow application, transfer time large
    responses, and time outside the backend slow clients. Only requests that log all four timings are included.
    """
    phase_exprs = {
        "connect": "upstream_connect_time",
        "wait": "upstream_header_time - upstream_connect_time",
        "transfer": "upstream_response_time - upstream_header_time",
        "client": "request_time - upstream_response_time",
    }
    timing_cols = [
        "upstream_connect_time",
        "upstream_header_time",
        "upstream_response_time",
        "request_time",
    ]
    # Round to whole microseconds so that floating-point summation order cannot break a tie.
    phase_structs = ", ".join(
        f"struct(floor({name}_time * 1e6 + 0.5) AS micros, '{name}' AS phase)"
        for name in phase_exprs
    )
    return (
        log.filter(
            " AND ".join(
                f"{column} IS NOT NULL" for column in ["upstream_addr", *timing_cols]
            )
        )
        .groupBy("upstream_addr", day_of().alias("day"))
        .agg(
            request_count(),
            *(
                expr(f"avg({duration}) AS {name}_time")
                for name, duration in phase_exprs.items()
            ),
        )
        .withColumn("longest_phase", expr(f"greatest({phase_structs}).phase"))
    )


def connection_reuse(log: DataFrame) -> DataFrame:
    """Return keep-alive metrics per server and day. Each request that reuses a connection saves a handshake.

    A request's sequence number shows whether it opened its connection, so there is no need to group by connection.
    """
    sequence_number = col("connection_requests")
    return (
        log.filter(sequence_number >= 1)
        .groupBy("tp_partition", "tp_index", day_of().alias("day"))
        .agg(
            request_count(),
            count_if(sequence_number == 1).alias("new_connections"),
            count_if((sequence_number == 1) & isnotnull("ssl_protocol")).alias(
                "tls_handshakes"
            ),
            count_if(col("pipe") == "p").alias("pipelined_requests"),
            F.max(sequence_number).alias("longest_connection"),
            percentage(count_if(sequence_number > 1), count("*"), decimals=2).alias(
                "reuse_rate"
            ),
        )
    )


def compression_savings(log: DataFrame) -> DataFrame:
    """Return actual and potential gzip savings in bytes for successful responses, per host and file extension.

    Potential savings for uncompressed responses are estimated from the most similar compressed ones. ``basis`` names
    the group used: the same ``host`` and extension, the ``extension`` on any host, or ``all_text``. It is
    ``incompressible``, with an estimate of 0, for already compressed formats, and null if no text was compressed.
    """
    file_name = substring_index(uris.extract_path(col("request_uri")), "/", -1)
    stats_df = materialized(
        log.filter("status = 200 AND body_bytes_sent > 0")
        .withColumn("extension", uris.extract_extension(file_name))
        .withColumn("is_compressed", expr("coalesce(gzip_ratio > 0, false)"))
        .groupBy("host", ascii_lower(col("extension")).alias("extension"))
        .agg(
            request_count(),
            count_if("is_compressed").alias("compressed_requests"),
            expr("sum(IF(is_compressed, body_bytes_sent, 0)) AS compressed_bytes"),
            expr("sum(IF(is_compressed, 0, body_bytes_sent)) AS uncompressed_bytes"),
            expr(
                "sum(IF(is_compressed, body_bytes_sent * (gzip_ratio - 1), 0)) AS saved_bytes"
            ),
        )
    )
    is_incompressible = col("extension").isin(*COMPRESSED_EXTENSIONS).eqNullSafe(True)
    pooled_ratio = expr(
        "try_divide(sum(saved_bytes), sum(saved_bytes + compressed_bytes)) AS pooled_share"
    )
    keyed_df = stats_df.withColumn("key", array("extension"))
    savings_ratios = {
        "incompressible": when(is_incompressible, 0.0),
        "host": expr("try_divide(saved_bytes, saved_bytes + compressed_bytes)"),
        "extension": col("pooled_share"),
        "all_text": lit(
            stats_df.filter(~is_incompressible).agg(pooled_ratio).first()[0]
        ).cast("double"),
    }
    return join_lookup(
        keyed_df, keyed_df.groupBy("key").agg(pooled_ratio), ["key"], spread_by=["host"]
    ).select(
        *stats_df.columns,
        (col("uncompressed_bytes") * coalesce(*savings_ratios.values())).alias(
            "savable_bytes"
        ),
        coalesce(
            *(when(ratio.isNotNull(), basis) for basis, ratio in savings_ratios.items())
        ).alias("basis"),
    )


def error_budget_burn(
    log: DataFrame,
    objective: float = 0.999,
    min_burn: float = 6,
    long_hours: int = 6,
    min_requests: int = 20,
) -> DataFrame:
    """Return the hours in which a host's error budget burn rate exceeds ``min_burn``.

    The error budget is the server error rate allowed by the availability ``objective``. Both the hour itself and the
    trailing ``long_hours`` window must exceed the threshold: the long window filters out brief spikes, and the short
    one clears the alert as soon as the host recovers. The long window must contain at least ``min_requests`` requests.
    """
    hourly_df = log.groupBy("host", hour_of().alias("hour")).agg(
        request_count(), count_if(col("status") >= 500).alias("server_errors")
    )
    long_window = (
        Window.partitionBy("host")
        .orderBy(period_number("hour", HOUR))
        .rangeBetween(1 - long_hours, 0)
    )
    allowed_per_million = 1e6 - objective * 1e6

    def burn_rate(errors: Column, requests: Column) -> Column:
        return errors * 1e6 / (requests * allowed_per_million)

    return (
        hourly_df.withColumn("long_requests", F.sum("request_count").over(long_window))
        .withColumn("hour_burn", burn_rate(col("server_errors"), col("request_count")))
        .withColumn(
            "long_burn",
            burn_rate(F.sum("server_errors").over(long_window), col("long_requests")),
        )
        .filter(
            (least("hour_burn", "long_burn") > min_burn)
            & (col("long_requests") >= min_requests)
        )
        .drop("long_requests")
    )
