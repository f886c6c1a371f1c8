from collections import Counter

import pytest
from pyspark.sql.functions import expr

from martkit.operators import dedup, merge
from tests.support import collect_multiset, day, make_df, settings

KEY = ["client", "start"]


@pytest.fixture
def versions(spark):
    rows = [
        (1, day(1, 1), day(6, 30), "a"),
        (1, day(1, 1), day(12, 31), "b"),
        (1, day(7, 1), day(12, 31), "c"),
        (2, day(1, 1), day(12, 31), "d"),
        (3, day(1, 1), None, "e"),
        (3, day(1, 1), day(12, 31), "f"),
        (None, day(1, 1), day(2, 1), "g"),
        (None, day(1, 1), day(3, 1), "h"),
        (4, day(1, 1), day(12, 31), "i"),
        (4, day(1, 1), day(12, 31), "i"),
    ]
    return make_df(spark, "client long, start date, end date, tag string", rows)


def collect_tags(df) -> str:
    return "".join(sorted(row.tag for row in df.collect()))


def test_null_keys_form_a_duplicate_group(versions):
    assert collect_multiset(dedup.find_duplicate_keys(versions, KEY)) == Counter(
        (client, day(1, 1), 2) for client in (1, 3, 4, None)
    )


def test_null_end_date_ranks_first(versions):
    assert (
        collect_tags(dedup.rank_versions(versions, KEY, "end").filter("row_num = 2"))
        == "afgi"
    )


def test_purge_deletes_all_rows_of_duplicated_non_null_clients(versions):
    duplicated_clients = dedup.duplicated_entities(
        dedup.find_duplicate_keys(versions, KEY), "client"
    )
    assert collect_tags(merge.delete_matching(versions, duplicated_clients)) == "dgh"


def test_keep_latest_returns_one_row_per_key(versions):
    latest = dedup.keep_latest(versions, KEY, "end")
    assert collect_tags(latest) == "bcdehi"
    assert dedup.find_duplicate_keys(latest, KEY).isEmpty()
    assert collect_multiset(dedup.keep_latest(latest, KEY, "end")) == collect_multiset(
        latest
    )


def test_tiebreaker_resolves_equal_end_dates(spark):
    df = make_df(
        spark,
        "key long, end date, tag string, source long",
        [(1, None, "z", 1), (1, None, "a", 2)],
    )
    assert collect_tags(dedup.keep_latest(df, ["key"], "end", ["source"])) == "a"
    assert (
        collect_tags(
            dedup.rank_versions(df, ["key"], "end", ["source"]).filter("row_num = 1")
        )
        == "a"
    )


def test_hot_keys_are_ranked_across_tasks(spark, without_broadcast):
    df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 9 END AS key",
        "date_from_unix_date(nullif(int(id % 5), 0)) AS end",
        "IF(id % 2 = 0, 'copy', string(id)) AS payload",
    )
    ranked = dedup.rank_versions(df, ["key"], "end")
    expected = df.withColumn(
        "row_num",
        expr("row_number() OVER (PARTITION BY key ORDER BY end DESC NULLS FIRST)"),
    )
    assert collect_multiset(ranked, "key", "end", "row_num") == collect_multiset(
        expected, "key", "end", "row_num"
    )
    assert collect_multiset(ranked.drop("row_num")) == collect_multiset(df)


def test_ranking_treats_keys_exceeding_partition_size_as_hot(
    spark, without_broadcast, monkeypatch
):
    df = spark.range(200_000).selectExpr(
        "IF(id % 5000 = 0, -1, id) AS key", "CAST(NULL AS DATE) AS end"
    )
    captured_dfs = []

    def capture_hot_rows(hot_df, *_):
        captured_dfs.append(hot_df)
        return hot_df.selectExpr("*", "1 AS row_num")

    monkeypatch.setattr(dedup, "_rank_across_tasks", capture_hot_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        dedup.rank_versions(df, ["key"], "end")
    assert collect_multiset(captured_dfs[0], "key") == {(-1,): 40}


def test_classifies_duplicate_conflicts(spark, versions):
    ambiguous = make_df(
        spark,
        "client long, start date, end date, tag string",
        [(5, None, None, "x"), (5,)],
    )
    conflicts = dedup.duplicate_conflicts(
        versions.union(ambiguous).filter("client > 2"), KEY, "end"
    )
    assert collect_multiset(conflicts.drop("start")) == Counter(
        [(3, 2, "settled", "end,tag"), (4, 1, "copies", ""), (5, 2, "ambiguous", "tag")]
    )
