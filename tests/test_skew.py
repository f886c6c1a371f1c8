"""Tests that salted joins match plain joins while distributing hot keys across partitions."""

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import expr, spark_partition_id

from martkit.operators import skew
from martkit.operators.skew import (
    HotKeys,
    RangeCondition,
    fanout_join,
    interval_join,
    lookup_join,
    plain_join,
)
from martkit.runtime.sizing import is_broadcastable
from tests.support import collect_multiset, get_query_plan, settings


@pytest.fixture
def like_a_cluster(spark, without_broadcast):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def make_skewed_df(spark, num_rows: int, value_expr: str, hot_key: str = "0L"):
    """Build a DataFrame where a third of the rows share ``hot_key`` and the rest have unique keys."""
    return spark.range(0, num_rows, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", value_expr
    )


def get_max_partition_share(df) -> float:
    row_counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_only_frequent_keys_of_large_tables_are_hot(spark):
    assert is_broadcastable(make_skewed_df(spark, 9000, "id")) and not HotKeys.find(
        make_skewed_df(spark, 9000, "id"), ["key"]
    )
    assert (
        len(HotKeys.find(make_skewed_df(spark, 3_000_000, "id"), ["key"]).slices) == 1
    )
    assert not HotKeys.find(spark.range(3_000_000), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("hot", "nulls_equal"), [("0L", False), ("NULL", False), ("NULL", True)]
)
def test_lookup_join_matches_plain_join(
    spark, without_broadcast, how, hot, nulls_equal
):
    skewed_df = make_skewed_df(spark, 900, "id", hot)
    lookup_df = spark.range(400).selectExpr("nullif(int(id), 7) AS key", "-id AS found")
    expected = collect_multiset(
        plain_join(skewed_df, lookup_df, ["key"], how, nulls_equal=nulls_equal)
    )
    assert (
        collect_multiset(
            lookup_join(skewed_df, lookup_df, ["key"], how, nulls_equal=nulls_equal)
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("within", "condition"), [(None, "true"), (RangeCondition("a", "b", "b"), "a = b")]
)
@pytest.mark.parametrize("hot", ["0L", "NULL"])
def test_fanout_join_matches_plain_join(
    spark, without_broadcast, how, within, condition, hot
):
    left = make_skewed_df(spark, 300, "id % 50 AS a", hot)
    right = make_skewed_df(spark, 120, "id % 20 AS b", hot)
    joined_df = fanout_join(left, right, ["key"], how, within=within)
    assert collect_multiset(joined_df) == collect_multiset(
        plain_join(left, right, ["key"], how, where=expr(condition))
    )


@pytest.mark.parametrize("value", ["id", "'exact copy'"])
@pytest.mark.parametrize("hot", ["0L", "NULL"])
def test_lookup_join_mitigates_left_side_skew(spark, like_a_cluster, value, hot):
    skewed_df = make_skewed_df(spark, 60_000, f"{value} AS value", hot)
    lookup_df = spark.range(60_000).toDF("key")
    assert get_max_partition_share(plain_join(skewed_df, lookup_df, ["key"])) > 1 / 3
    assert get_max_partition_share(lookup_join(skewed_df, lookup_df, ["key"])) < 0.12


def test_fanout_join_mitigates_right_side_skew(spark, like_a_cluster):
    joined_df = fanout_join(
        spark.range(60_000).toDF("key"), make_skewed_df(spark, 60_000, "id"), ["key"]
    )
    assert get_max_partition_share(joined_df) < 0.12


def test_fanout_join_mitigates_skew_on_both_sides(spark, like_a_cluster):
    assert (
        get_max_partition_share(
            fanout_join(
                make_skewed_df(spark, 1500, "id AS a"),
                make_skewed_df(spark, 1500, "id AS b"),
                ["key"],
            )
        )
        < 0.12
    )


def test_broadcast_join_fanout_is_distributed_across_partitions(spark):
    left = make_skewed_df(spark, 900, "id AS a").coalesce(1)
    right = make_skewed_df(spark, 600, "id AS b")
    joined_df = fanout_join(left, right, ["key"])
    assert get_max_partition_share(joined_df) < 0.2
    assert collect_multiset(joined_df) == collect_multiset(
        plain_join(left, right, ["key"])
    )


def test_broadcast_table_keys_are_counted_across_multiple_tasks(spark, monkeypatch):
    left = spark.range(4).toDF("key")
    right = make_skewed_df(spark, 300_000, "id")
    groups_per_task = []
    original_count = GroupedData.count

    def count_spy(grouped_data):
        groups_per_task.extend(
            collect_multiset(
                original_count(grouped_data).select(spark_partition_id())
            ).values()
        )
        return original_count(grouped_data)

    monkeypatch.setattr(GroupedData, "count", count_spy)
    joined_df = fanout_join(left, right, ["key"])
    assert (
        is_broadcastable(right)
        and sum(groups_per_task) == 200_001
        and max(groups_per_task) < 60_000
    )
    assert collect_multiset(joined_df, "key") == {
        (0,): 100_000,
        (1,): 1,
        (2,): 1,
        (3,): 1,
    }


@pytest.mark.parametrize("points_on_the_left", [True, False])
def test_interval_join_generates_only_matching_pairs(
    spark, without_broadcast, monkeypatch, points_on_the_left
):
    points_df = make_skewed_df(
        spark, 900, "date_from_unix_date(nullif(int(id DIV 2), 3)) AS day"
    )
    intervals_df = make_skewed_df(
        spark, 900, "date_from_unix_date(int(id)) AS start"
    ).selectExpr(
        "*",
        "CASE unix_date(start) WHEN 300 THEN DATE '9999-12-31' WHEN 6 THEN NULL ELSE start + 1 END AS end",
    )
    left, right = (
        (points_df, intervals_df) if points_on_the_left else (intervals_df, points_df)
    )
    candidate_pair_counts = []

    def fanout_join_spy(left, right, keys):
        candidate_pair_counts.append(left.join(right, keys).count())
        return fanout_join(left, right, keys)

    monkeypatch.setattr(skew, "fanout_join", fanout_join_spy)
    joined_df = interval_join(
        left, right, ["key"], RangeCondition("day", "start", "end")
    )
    expected_df = plain_join(
        left, right, ["key"], where=expr("day BETWEEN start AND end")
    )
    assert collect_multiset(joined_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
    assert (
        candidate_pair_counts == [expected_df.dropna().count()]
        and candidate_pair_counts[0] < 500
    )


def test_small_left_side_is_broadcast_without_row_replication(spark):
    left = spark.range(-5, 5).toDF("key")
    right = make_skewed_df(spark, 60_000, "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = fanout_join(left, right, ["key"])
        assert "Generate" not in get_query_plan(joined_df)
        assert collect_multiset(joined_df) == collect_multiset(
            plain_join(left, right, ["key"])
        )
