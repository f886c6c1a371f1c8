"""Tests for job side effects: skipped writes, failure handling and recovery."""

import os
from collections import Counter
from datetime import date, datetime

import pytest
from martkit.plans.balance_mart import missing_count
from martkit.plans.portfolio import monthly_movement
from martkit.queries import exports
from martkit.sources.table import Table, columns
from martkit.tables import (
    BALANCE,
    DEAL,
    DEAL_FILE,
    DELIVERED_FILES,
    LOAN_MART,
    PRODUCT,
    PRODUCT_FILE,
    SOURCE_TABLES,
    OPEN_END_DATE,
)
from tests.support import collect_multiset, day, make_df


def make_product_file(file_id: int, *records: str) -> tuple:
    text = "\n".join([",".join(PRODUCT.columns), *records])
    return file_id, PRODUCT_FILE, datetime(2024, 3, 1), text.encode()


def deal(deal_rk, start_date) -> dict:
    return {"deal_rk": deal_rk, "effective_from_date": start_date, "deal_sum": 10}


def balance(
    effective_date, opening, closing, load_day: int = 1, account_rk: int | None = 1
) -> tuple:
    return account_rk, effective_date, opening, closing, datetime(2024, 1, load_day)


def test_monthly_movement_covers_full_date_range(spark):
    versions = [
        (date(2020, 5, 9), date(2025, 7, 31)),
        (date(2022, 1, 1), OPEN_END_DATE),
        (date(2022, 1, 1), date.max),
    ]
    deals = [
        deal(deal_rk, start) | {"effective_to_date": end}
        for deal_rk, (start, end) in enumerate(versions)
    ]
    assert collect_multiset(
        monthly_movement(make_df(spark, DEAL, deals)),
        "month_end",
        "new_deals",
        "closed_deals",
    ) == Counter(
        [
            (date(2020, 5, 31), 1, 0),
            (date(2022, 1, 31), 2, 0),
            (date(2025, 8, 31), 0, 1),
        ]
    )
