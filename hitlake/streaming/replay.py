"""Backfill by replaying stored rows through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit
from pyspark.sql.streaming import StreamingQuery

from hitlake.functions.times import epoch_micros
from hitlake.operators.shaping import estimate_size_bytes
from hitlake.storage.scratch import temporary_folder

# Larger inputs are split into more batches, so a failure reprocesses at most about this much data.
REPLAY_BATCH_BYTES = 64 << 30


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], StreamingQuery],
    min_batches: int = 3,
) -> None:
    """Replay ``df`` through ``job`` in batches that cover equal time ranges of ``arrival_col``.

    The job restarts from its checkpoint for each batch and stops once the batch is processed, just as it would
    under a scheduler.
    """
    spark = df.sparkSession
    arrival_micros = epoch_micros(arrival_col)
    min_micros, max_micros = df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    with temporary_folder(spark, "replay") as temp_dir:
        temp_dir.make("inbox")
        stream_df = spark.readStream.schema(df.schema).parquet(
            f"{temp_dir.uri}/inbox", recursiveFileLookup=True
        )
        if min_micros is None:
            job(stream_df).awaitTermination()
            return
        batch_span = (max_micros - min_micros) // max(
            min_batches, estimate_size_bytes(df) // REPLAY_BATCH_BYTES
        ) + 1
        batch_index = call_function("div", arrival_micros - min_micros, lit(batch_span))
        df.withColumn("portion", batch_index).write.partitionBy("portion").parquet(
            f"{temp_dir.uri}/waiting"
        )
        for path in sorted(
            temp_dir.names("waiting/portion=*"),
            key=lambda path: int(path.partition("=")[2]),
        ):
            temp_dir.move(path, path.replace("waiting", "inbox"))
            job(stream_df).awaitTermination()
