from collections import Counter

from martkit.operators.components import (
    connected_components,
    resolve_linked_groups,
    shared_value_links,
)
from tests.support import collect_multiset, make_df


def test_finds_components_of_long_chains_and_star_graph(spark):
    chain_edges = (
        spark.range(4000)
        .filter("id % 2000 > 0")
        .selectExpr("id AS node", "id - 1 AS neighbour")
    )
    star_edges = spark.range(4001, 6000).selectExpr("id AS node", "4000L AS neighbour")
    labelled = connected_components(chain_edges.union(star_edges)).collect()
    assert sorted(row.node for row in labelled) == list(range(6000))
    assert len({row.component for row in labelled}) == 3
    assert all(row.node // 2000 == row.component // 2000 for row in labelled)


def test_links_records_only_on_values_in_same_column(spark):
    rows = [
        (1, 7, None),
        (2, 7, 8),
        (3, None, 8),
        (4, 8, 7),
        (5, None, None),
        (6, None, None),
        (None, 8, 8),
    ]
    df = make_df(spark, "id long, a long, b long", rows)
    member_ids = df.select("id").dropna()
    groups = resolve_linked_groups(
        member_ids, "id", shared_value_links(df, "id", ["a", "b"]), order=[]
    )
    assert collect_multiset(groups) == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )
