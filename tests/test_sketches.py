"""Tests for sketch accuracy guarantees on input whose cardinality far exceeds sketch capacity."""

import pytest
from pyspark.sql.functions import expr

from martkit.operators import sketches

NUM_ROWS = 400_000


@pytest.mark.parametrize(
    "position", ["id % 1000", "id DIV 400"], ids=["interleaved", "clustered"]
)
def test_frequent_values_meets_error_bounds_near_threshold(spark, position):
    # In every 1,000 rows, 10 have the value -1, 4 have the value -2 and 100 are null.
    value_col = expr(
        f"CASE WHEN {position} < 10 THEN -1 WHEN {position} < 14 THEN -2 WHEN {position} >= 114 THEN id END"
    )
    (heavy_hitter,) = sketches.frequent_values(
        spark.range(0, NUM_ROWS, numPartitions=7), value_col, share=0.01
    ).collect()
    assert (heavy_hitter.value, heavy_hitter.total_rows) == (-1, NUM_ROWS)
    assert heavy_hitter.row_estimate == pytest.approx(
        NUM_ROWS / 100, abs=NUM_ROWS / 300
    )


def test_column_profile_merges_sketches_across_many_partitions(spark):
    df = spark.range(0, NUM_ROWS, numPartitions=sketches.MERGE_TASKS + 9).selectExpr(
        "id",
        "IF(id % 4 = 0, NULL, repeat(' ', int(id % 3))) AS blanks",
        "CAST(NULL AS DATE) AS never",
    )
    assert {name: stats for name, *stats in sketches.column_profile(df).collect()} == {
        "id": [NUM_ROWS, 0, pytest.approx(NUM_ROWS, rel=0.03)],
        "blanks": [NUM_ROWS, NUM_ROWS // 4, 3],
        "never": [NUM_ROWS, NUM_ROWS, 0],
    }
