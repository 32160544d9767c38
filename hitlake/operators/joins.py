"""Join helpers that handle data skew, where one client, server or page accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from hitlake.operators.shaping import estimate_size_bytes
from hitlake.operators.sketches import frequent_items
from hitlake.session import create_local_df

# Keys with fewer rows than this are not worth salting.
MIN_SHARD_ROWS = 100_000
# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, broadcasting the lookup if it is small enough and salting hot keys otherwise.

    The salt is derived from the ``spread_by`` columns, which should vary within a join key. ``how`` must not keep
    unmatched lookup rows.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    hot_keys = HotKeys(rows, keys)
    return hot_keys.join(hot_keys.scatter(rows, spread_by), lookup, how)


class HotKeys:
    """Skewed join keys that would overload a shuffle partition, with the number of shards each one needs.

    Keys are detected in one pass, without a shuffle, using a frequent-items sketch. Approximate counts affect only
    the balance of the shards, never the join result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        self._keys = list(keys)
        total_rows, key_counts = frequent_items(
            rows, [], xxhash64(*keys), MAX_HOT_KEYS, 10 * MAX_HOT_KEYS
        ).first() or (0, [])
        rows_per_shard = max(
            MIN_SHARD_ROWS,
            total_rows / (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        shard_counts = [
            (key_hash, math.ceil(count / rows_per_shard))
            for key_hash, count in key_counts
            if count > rows_per_shard
        ]
        self._shards = (
            create_local_df(spark, shard_counts, "_digest bigint, _shards int")
            if shard_counts
            else None
        )

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt each hot key's rows across its shards. The salt is deterministic, so task retries are safe."""
        if self._shards is None:
            return rows
        salt = pmod(xxhash64(*spread_by), "_shards").cast("int")
        return self._with_shard_count(rows).withColumn("_shard", salt).drop("_shards")

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a lookup, replicating the lookup rows of each hot key to all of its shards."""
        if self._shards is None:
            return salted_df.join(lookup, self._keys, how)
        replicated_df = self._with_shard_count(lookup).withColumn(
            "_shard", expr("explode(sequence(0, _shards - 1))")
        )
        return salted_df.join(
            replicated_df.drop("_shards"), [*self._keys, "_shard"], how
        ).drop("_shard")

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        joined_df = rows.withColumn("_digest", xxhash64(*self._keys)).join(
            broadcast(self._shards), "_digest", "left"
        )
        return joined_df.fillna(1, ["_shards"]).drop("_digest")
