"""Per-key running aggregates that scale to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_xor, desc, greatest, least, zeroifnull

# An aggregate function (``F.sum``, ``F.bit_xor``, ``F.min`` or ``F.max``) and its input column.
Measure = tuple[Callable[[str], Column], str]

_COMBINE = {
    F.sum: lambda left, right: zeroifnull(left) + zeroifnull(right),
    bit_xor: lambda left, right: zeroifnull(left).bitwiseXOR(zeroifnull(right)),
    F.min: least,
    F.max: greatest,
}


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    before: Mapping[str, Measure],
    after: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add a column per measure, aggregating the key's rows strictly ``before`` or ``after`` each row. Sums start at 0.

    ``bucket`` must be non-decreasing in ``order_by``, such as the date of a timestamp. Rows are sorted only within a
    bucket, and each of the key's other buckets contributes through a single pre-aggregated row.
    """
    df = df.withColumn("_stretch", bucket)
    measures = {**before, **(after or {})}

    def build_window(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        direction = asc if name in before else desc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_keys = [*keys, "_stretch"]
    local_aggs = {
        name: agg(column).over(build_window(name, bucket_keys, order_by))
        for name, (agg, column) in measures.items()
    }
    bucket_totals_df = df.groupBy(*bucket_keys).agg(
        *(agg(column).alias(name) for name, (agg, column) in measures.items())
    )
    cross_bucket_aggs = (
        agg(name).over(build_window(name, keys, ["_stretch"])).alias(f"_{name}")
        for name, (agg, _) in measures.items()
    )
    joined_df = df.withColumns(local_aggs).join(
        bucket_totals_df.select(*bucket_keys, *cross_bucket_aggs), bucket_keys
    )
    combined_aggs = {
        name: _COMBINE[agg](name, f"_{name}") for name, (agg, _) in measures.items()
    }
    return joined_df.withColumns(combined_aggs).drop(
        "_stretch", *(f"_{name}" for name in measures)
    )
