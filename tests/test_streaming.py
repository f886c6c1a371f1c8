"""Tests for streaming output between micro-batches and for idempotent batch replay."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from martkit.queries import exports, streams_sql
from martkit.sources.parquet import ParquetWarehouse
from martkit.streaming import balances, clients, loans
from martkit.streaming.runner import Feed
from martkit.tables import (
    ACCOUNT,
    BALANCE,
    BALANCE_MART,
    CLIENT,
    CURRENCY,
    DEAL,
    HOLIDAY,
    PRODUCT,
)
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    day,
    make_df,
    make_warehouse,
)


class CrashAfterCommitWarehouse(ParquetWarehouse):
    """Simulate a crash after the warehouse commits a batch but before Spark checkpoints the commit."""

    def _commit(self, step):
        super()._commit(step)
        raise OSError("the application is lost")


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark, tmp_path, {ACCOUNT: [(1, "101")], CURRENCY: [], PRODUCT: []}
    )


@pytest.fixture
def run(spark, tmp_path):
    config = Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), fold_every=2)

    def write_batch_and_run(job, warehouse, rows_by_table):
        for table, rows in rows_by_table.items():
            make_df(spark, table, rows).write.mode("append").parquet(
                config.folder(table)
            )
        job(warehouse, config).awaitTermination()

    return write_batch_and_run


def balance(day_of_month: int, opening: int, closing: int, load_day: int) -> tuple:
    return (
        1,
        day(1, day_of_month),
        opening,
        closing,
        datetime(2023, 1, load_day, 23, 59),
    )


def test_deduplicates_rows_across_batches(warehouse, run):
    run(balances.feed_balance_mart, warehouse, {BALANCE: [balance(1, 1, 2, 5)] * 2})
    run(
        balances.feed_balance_mart,
        warehouse,
        {BALANCE: [balance(1, 1, 2, 5), balance(1, 1, 2, 2)]},
    )
    assert warehouse.read(BALANCE_MART).count() == 2


def test_later_batches_apply_and_revert_balance_repair(warehouse, run):
    expected_by_row = {
        balance(2, 10, 11, 2): (10, False),
        balance(1, 0, 9, 3): (9, True),
        balance(1, 0, 10, 4): (10, False),
    }
    for row, expected in expected_by_row.items():
        run(balances.repair_arriving_balances, warehouse, {BALANCE: [row]})
        stored_df = balances.REPAIRED_BALANCES.read(warehouse, [day(1, 2)])
        assert collect_multiset(stored_df, "account_in_sum", "repaired") == Counter(
            [expected]
        )


def test_late_row_is_counted_once_on_batch_replay(spark, warehouse, run):
    run(balances.close_daily_positions, warehouse, {BALANCE: [balance(1, 0, 5, 1)]})
    crashing_warehouse = CrashAfterCommitWarehouse(
        spark, warehouse.root, warehouse.locations
    )
    with pytest.raises(StreamingQueryException):
        run(
            balances.close_daily_positions,
            crashing_warehouse,
            {BALANCE: [balance(1, 0, 6, 4), balance(1, 0, 7, 5)]},
        )
    run(balances.close_daily_positions, warehouse, {})
    assert collect_multiset(warehouse.read(balances.DAILY_POSITIONS)) == Counter(
        [(day(1, 1), "101", 1, 6, 1)]
    )
    assert collect_multiset(
        warehouse.read(balances.LATE_BALANCES), "account_out_sum"
    ) == Counter([(7,)])


def test_state_is_consistent_after_batch_replay(spark, warehouse, run):
    with pytest.raises(StreamingQueryException):
        run(
            clients.keep_latest_versions,
            CrashAfterCommitWarehouse(spark, warehouse.root),
            {CLIENT: [(1, None, None)]},
        )
    run(clients.keep_latest_versions, warehouse, {CLIENT: [(1, None, day(5, 5))]})
    assert collect_multiset(
        clients.LATEST_CLIENTS.read(warehouse), "effective_to_date", "rows_seen"
    ) == Counter([(None, 2)])


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, warehouse):
    for load_day in (1, 2):
        config = Feed(
            str(tmp_path / f"inbox {load_day}"),
            str(tmp_path / f"checkpoint {load_day}"),
        )
        make_df(spark, BALANCE, [balance(1, 0, 5, load_day)]).write.parquet(
            config.folder(BALANCE)
        )
        balances.feed_balance_mart(warehouse, config).awaitTermination()
    assert warehouse.read(BALANCE_MART).count() == 2


def test_deals_and_holidays_can_arrive_in_either_order(warehouse, run):
    batches = [
        ({DEAL: [(1,)], HOLIDAY: [(2, "early"), (3, "orphan")]}, [(1, None)]),
        ({DEAL: [(2,)], HOLIDAY: [(1, "first")]}, [(1, "first"), (2, "early")]),
        ({HOLIDAY: [(1, "second")]}, [(1, "first"), (1, "second"), (2, "early")]),
    ]
    for rows_by_table, expected in batches:
        run(loans.maintain_loan_mart, warehouse, rows_by_table)
        assert collect_multiset(
            loans.STREAMED_MART.read(warehouse), "deal_rk", "loan_holiday_type_cd"
        ) == Counter(expected)


@pytest.mark.parametrize(
    ("job", "sources", "table", "sql"),
    [
        (
            clients.keep_latest_versions,
            [CLIENT],
            clients.LATEST_CLIENTS,
            streams_sql.STREAM_CLIENT_VERSIONS,
        ),
        (
            loans.maintain_loan_mart,
            [DEAL, HOLIDAY],
            loans.STREAMED_MART,
            streams_sql.STREAM_LOAN_MART,
        ),
        (
            balances.repair_arriving_balances,
            [BALANCE],
            balances.REPAIRED_BALANCES,
            streams_sql.STREAM_BALANCE_REPAIR,
        ),
    ],
    ids=["clients", "loan mart", "balances"],
)
def test_small_batch_writes_only_changed_rows(
    spark, sample_dir, tmp_path, job, sources, table, sql
):
    warehouse = ParquetWarehouse(
        spark, tmp_path / "warehouse", exports.locations(sample_dir)
    )
    config = Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))

    def write_batch_and_run(incremental: bool) -> None:
        for source in sources:
            batch_df = warehouse.read(source).filter(
                (xxhash64(*source.columns) % 100 == 0) == incremental
            )
            batch_df.write.mode("append").parquet(config.folder(source))
        job(warehouse, config).awaitTermination()

    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "warehouse").rglob("*.parquet")
        )

    write_batch_and_run(incremental=False)
    table.fold(warehouse)
    before = collect_multiset(table.read(warehouse))
    written_before = count_written_rows()
    write_batch_and_run(incremental=True)
    after = collect_multiset(table.read(warehouse))
    changed_count = (after - before).total() + (before - after).total()
    # The loan stream persists the input batch in addition to the changed rows.
    assert (
        0
        < count_written_rows() - written_before
        <= 2 * changed_count
        < before.total() / 20
    )

    table.fold(warehouse)
    assert (
        collect_multiset(warehouse.read(table.folded)) == after
        and warehouse.read(table.log).isEmpty()
    )
    assert_matches_sql(
        table.read(warehouse).drop("loaded_at", "reported_in_sum"), sql, sample_dir
    )
