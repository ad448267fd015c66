"""Test that salted joins match regular joins and distribute a hot key (a third of all rows) with AQE disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.llm.joins import join_stored_table
from shoptrail.operators import skew
from shoptrail.sources.staging import Workspace
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with key -1 in every third row and about 1% null keys, using 16 shuffle partitions."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    bucket_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id div 4 END AS bucket"
    )
    return session.range(0, 3000, 1, 2).selectExpr("id AS node", bucket_expr)


@pytest.mark.parametrize(
    "how, listed",
    [("inner", "bucket < 700"), ("semi", "bucket < 700"), ("left", "bucket > 50")],
)
def test_salted_join_distributes_hot_key_and_matches_regular_join(skewed, how, listed):
    with Workspace(skewed.sparkSession) as workspace:
        key_counts_df = skewed.groupBy("bucket").count()
        lookup_df = workspace.store(key_counts_df.filter(listed))
        hot_keys = (
            skew.find_hot_keys_from_sizes(key_counts_df, "bucket", "count")
            if how == "left"
            else None
        )
        joined_rows = collect_rows(
            join_stored_table(
                workspace, skewed, lookup_df, how=how, hot=hot_keys
            ).select("*", spark_partition_id())
        )
        assert_rows_equal(
            [row[:-1] for row in joined_rows],
            collect_rows(skewed.join(lookup_df, "bucket", how)),
        )
    partition_ids = [row[-1] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.15 * len(partition_ids)
