"""Tests that bucketing ranked rows gives shuffle-free, balanced joins for any group size."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when, xxhash64

from holdshelf.operators import stretches
from holdshelf.operators.ranking import materialize_ranks
from tests.support.compare import values

LAYOUT = stretches.RankBucketLayout("key", "rank", buckets=8)


@pytest.fixture(autouse=True)
def short_stretches_without_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(stretches, "STRETCH_ROWS", 10)
    configure(
        {
            f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
            for prefix in ("", "adaptive.")
        }
    )


def with_group_sizes(df):
    ranked_df = materialize_ranks(df, ["key"], ["id"], "rank", df, LAYOUT.cut)
    sizes_df = LAYOUT.repeat(df.groupBy("key").count(), "count")
    return LAYOUT.join(ranked_df, LAYOUT.materialize(sizes_df, "sizes"))


def test_bucketed_join_distributes_skewed_group_without_shuffle(spark):
    joined_df = with_group_sizes(
        spark.range(3_001).withColumn("key", least("id", lit(1_000)))
    )
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert values(joined_df.sort("id"), "count") == [1] * 1_000 + [2_001] * 2_001
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 600
    assert spark.sql("SHOW TABLES IN default LIKE 'holdshelf_*'").isEmpty()


def test_bucket_key_collision_does_not_mix_groups(spark):
    colliding_key = spark.range(1, 2).select(xxhash64("id")).first()[0]
    df = spark.range(23).withColumn(
        "key", when(col("id") < 20, 0).otherwise(colliding_key)
    )
    assert values(with_group_sizes(df).sort("id"), "count") == [20] * 20 + [3] * 3
