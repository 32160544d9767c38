"""Map clients to territories using a lookup table of IPv4 ranges, which may be nested or overlapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hitlake.functions.addresses import ipv4_to_number
from hitlake.functions.measures import (
    error_count,
    request_count,
    sums,
    total_bytes_sent,
)
from hitlake.functions.times import day_of
from hitlake.operators.joins import join_lookup
from hitlake.storage.scratch import materialized

# Address ranges are split into aligned blocks of 1, 16, 256, ... addresses; a block's ``shift`` is log2 of its size.
_BLOCK_BITS = 4
_SHIFTS = f"explode(sequence(0, {32 - _BLOCK_BITS}, {_BLOCK_BITS})) AS shift"


def territory_activity(log: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Compute daily traffic and errors per territory, matching each client's IPv4 address to its narrowest range.

    Requests are pre-aggregated by client and day. Each row is then equi-joined on the eight aligned blocks containing
    its address, with at most one match per block regardless of how the ranges nest or overlap.
    """
    metric_cols = ("request_count", "error_count", "total_bytes_sent")
    clients_df = log.groupBy(day_of().alias("day"), "remote_addr").agg(
        request_count(), error_count(), total_bytes_sent()
    )
    probes_df = (
        clients_df.withColumn("number", ipv4_to_number(col("remote_addr")))
        .selectExpr("*", _SHIFTS)
        .withColumn("block", expr("shiftright(number, shift)"))
    )
    # Materialize so that the broadcast decision uses the size of the blocks rather than that of the ranges.
    blocks_df = materialized(_split_ranges_into_blocks(ranges_df))
    located_df = (
        join_lookup(
            probes_df,
            blocks_df,
            ["shift", "block"],
            spread_by=["day", "remote_addr"],
            how="left",
        )
        .filter("narrowest IS NOT NULL OR shift = 0")
        .groupBy(*clients_df.columns)
        .agg(F.min("narrowest")["territory"].alias("territory"))
    )
    requests, errors, bytes_sent = sums(*metric_cols)
    return located_df.groupBy("day", "territory").agg(
        requests, count("remote_addr").alias("client_count"), errors, bytes_sent
    )


def _split_ranges_into_blocks(ranges_df: DataFrame) -> DataFrame:
    """Split ranges into aligned blocks, keeping the ``narrowest`` source range for each block.

    At each block size, a range produces the blocks that it fully contains but whose parent block it does not. These
    lie within 15 blocks of either bound, so a range produces at most 240 blocks regardless of its width.
    """
    fan_out = 1 << _BLOCK_BITS

    def contains_block(shift: str, block: str) -> str:
        return f"shiftleft({block}, {shift}) >= low AND shiftleft({block} + 1, {shift}) - 1 <= high"

    contains_parent = f"shift < {32 - _BLOCK_BITS} AND {contains_block(f'shift + {_BLOCK_BITS}', f'(block div {fan_out})')}"
    boundary_blocks = (
        f"array_union(sequence(shiftright(low, shift), shiftright(low, shift) + {fan_out - 1}), "
        f"sequence(shiftright(high, shift) - {fan_out - 1}, shiftright(high, shift)))"
    )
    return (
        ranges_df.selectExpr(
            "greatest(first_ip, 0) AS low",
            f"least(last_ip, {2**32 - 1}) AS high",
            "struct(try_subtract(last_ip, first_ip) AS width, range_id, territory) AS candidate",
        )
        .filter("low <= high")
        .selectExpr("*", _SHIFTS)
        .filter("shiftleft(1L, shift) <= high - low + 1")
        .selectExpr("*", f"explode({boundary_blocks}) AS block")
        .filter(f"{contains_block('shift', 'block')} AND NOT ({contains_parent})")
        .groupBy("shift", "block")
        .agg(F.min("candidate").alias("narrowest"))
    )
