import random
from itertools import pairwise

from pyspark.sql.functions import count

from hitlake.llm.frames import aggregate_for_skew_join
from hitlake.llm.linking import union_find
from hitlake.session import create_local_df, using_settings
from hitlake.storage.scratch import temporary_folder
from tests.support.frames import assert_rows_equal, get_executed_plan


def test_union_find_maps_chains_stars_and_cycles_to_min_node(spark):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *pairwise(chain),
        *((150, node) for node in range(100, 200)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
        (800, 800),
    ]
    expected = (
        [(node, -20) for node in range(-19, 40)]
        + [(node, 100) for node in range(101, 200)]
        + [(7001, 7000)]
    )
    with temporary_folder(spark, "test") as temp_dir:
        assert_rows_equal(
            union_find(create_local_df(spark, edges, "a long, b long"), temp_dir),
            expected,
        )


def test_aqe_splits_skewed_partition_when_joining_back_aggregate(
    spark, large_scale_plans
):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with using_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, ["key"], count("*").alias("total")),
            "key",
        )
        assert sum(row.total == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)
