"""Generate a small synthetic warehouse full of edge cases for the tests.

Values are drawn from small pools to produce duplicate keys and sort ties. Every nullable column has nulls,
one hot key holds about a third of each table, and amounts and dates reach the limits of their types.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from martkit import tables
from martkit.sources.table import columns
from tests.support import make_arrow_table

SCHEMAS = {
    table.name: table.schema
    for table in (*tables.SOURCE_TABLES, tables.DELIVERED_FILES)
} | {
    "old_loan_mart": columns(
        **tables.DEAL.types(*tables.DEAL.key, tables.VALID_TO, "deal_sum")
    ),
    "old_balance_mart": columns(**tables.BALANCE.types(*tables.BALANCE.columns[:4])),
}

MAX_AMOUNT = Decimal("9999999999999999.99")
AMOUNTS = [
    Decimal(text)
    for text in ("-7.25", "-1.00", "0.00", "0.01", "5.00", "5.50", "900.00")
]
TEXTS = [
    "Кредит",
    "кредит ",
    'a "b", c',
    "two\r\nlines",
    "back\\",
    "NA",
    "NULL",
    "007",
    " ",
    "\N{GRINNING FACE}",
    "ｚ",
]
CODES = ["101", "101 ", "017", "17", "305", "999"]
START_DATES = [
    date(1969, 12, 30),
    date(2021, 1, 31),
    date(2022, 6, 15),
    date(2022, 6, 16),
    date(2023, 12, 31),
] + [date(2024, 1, 20) + timedelta(days) for days in range(0, 90, 10)]
FILE_DEFECTS = ["column", "ragged", "value", "quote", "byte", "nothing"] * 5 + [
    None
] * 50
BAD_VALUES = [
    "1.5",
    " 7",
    "+7",
    "1e3",
    "2024-02-30",
    "2024-2-3",
    "0000-01-01",
    "9" * 19,
    "1.234",
    "7\n",
    "n/a",
]


class MessyDataGenerator(random.Random):
    def maybe(self, pool):
        return None if self.random() < 0.07 else self.choice(pool)

    def key(self, key_limit: int):
        return 1 if self.random() < 0.33 else self.maybe(range(-1, key_limit))

    def validity(self) -> dict:
        start = self.choice(START_DATES)
        end_dates = [start + timedelta(days) for days in (-1, 0, 8, 9, 10, 70, 400)] + [
            date(2099, 12, 31),
            date.max,
        ]
        return {
            "effective_from_date": self.maybe([start]),
            "effective_to_date": self.maybe(end_dates),
        }

    def rows(self, make_row, count: int) -> list[dict]:
        records = [make_row() for _ in range(count)]
        return records + self.choices(records, k=count // 8)

    def client(self) -> dict:
        key = self.key(60)
        link_id = (key or 0) + self.choice([0, 0, 0, 0, 1])
        base_row = {
            "client_rk": key,
            "client_name": "Имя",
            "segment_cd": "MASS",
            **self.validity(),
        }
        if self.random() < 0.5:
            return base_row
        return base_row | {
            "document_num": self.maybe(
                [
                    f"d{link_id}",
                    f" D{link_id} ",
                    f"Я{link_id // 4}",
                    f"я{link_id // 5}",
                    "",
                    " ",
                ]
            ),
            "email": self.maybe(
                [f"e{link_id}", f"d{link_id + 2}", f"\te{link_id + 3}", ""]
            ),
            "segment_cd": self.maybe(TEXTS),
            "client_note": self.maybe(["", "x"]),
        }

    def deal(self, key_limit: int = 50) -> dict:
        key = self.key(key_limit)
        return self.validity() | {
            "deal_rk": key,
            "deal_num": self.maybe(["007", "7"]),
            "deal_name": self.maybe(TEXTS),
            "deal_sum": self.maybe([*AMOUNTS, MAX_AMOUNT]),
            "client_rk": self.key(80),
            "agreement_rk": self.maybe(range(900)),
            "deal_start_date": self.maybe(START_DATES),
            "department_rk": self.maybe([1, 2, 3]),
            "product_rk": self.key(24),
            "deal_type_cd": self.maybe(["CASH", "cash", "HOME"]),
            "account_rk": self.key(self.choice([12, 400])),
        }

    def product(self, key_limit: int = 10) -> dict:
        return {
            "product_rk": self.key(key_limit),
            "product_name": self.maybe([*TEXTS, None]),
            **self.validity(),
        }

    def holiday(self) -> dict:
        start = self.choice(START_DATES)
        end_dates = [start + timedelta(days) for days in (-1, 0, 8, 9, 10, 130)]
        return {
            "deal_rk": self.key(60),
            "loan_holiday_type_cd": self.maybe(["BANK", "LAW"]),
            "loan_holiday_start_date": self.maybe([start]),
            "loan_holiday_finish_date": self.maybe(end_dates),
            "loan_holiday_fact_finish_date": self.maybe([*end_dates, None]),
            "loan_holiday_finish_flg": self.maybe([True, False]),
            "loan_holiday_last_possible_date": self.maybe(end_dates),
        }

    def account(self) -> dict:
        return {
            "account_rk": self.key(12),
            "currency_cd": self.maybe(CODES),
            "department_rk": self.maybe([1, 2]),
        }

    def currency(self) -> dict:
        return {
            "currency_cd": self.maybe(CODES[::2]),
            "currency_name": self.maybe([*TEXTS, None]),
            **self.validity(),
        }

    def balance(self) -> dict:
        effective_at = datetime(2024, 1, 25) + timedelta(self.randrange(45))
        amounts = (
            [MAX_AMOUNT, -MAX_AMOUNT]
            if self.random() < 0.01
            else AMOUNTS[: self.choice([2, 3, 6, 6, 7])]
        )
        return {
            "account_rk": self.key(14),
            "effective_date": self.maybe(
                [effective_at.date()] * 150 + [date(2023, 9, 30)]
            ),
            "account_in_sum": self.maybe(amounts),
            "account_out_sum": self.maybe(amounts),
            "loaded_at": effective_at
            + timedelta(
                self.choice([-2, 0, 0, 1, 4, 4, 9]), microseconds=self.choice([0, -1])
            ),
        }

    def file(self, file_id: int, defect: str | None) -> dict:
        name = self.choice(
            [tables.DEAL_FILE] * 6 + [tables.PRODUCT_FILE] * 3 + ["DEAL_INFO.csv"]
        )
        table = tables.TABLE_BY_FILE_NAME.get(name, tables.DEAL)
        extra_columns = self.choice([[], [], ["я", "b", ""], table.columns[:1]])
        header = self.sample(table.columns, len(table.columns)) + extra_columns
        make_row = (
            (lambda: self.product(24))
            if table is tables.PRODUCT
            else (lambda: self.deal(70))
        )
        lines = [header] + [
            [row.get(column) for column in header]
            for row in self.rows(make_row, self.randrange(10))
        ]
        if defect == "column":
            header[0] = header[0].upper()
        if defect == "ragged":
            lines += [[" "], [*lines[-1], None]]
        if defect in ("value", "ragged", "quote"):
            lines.append(self.choices(BAD_VALUES, k=len(header)))

        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.choice(["\n", "\r\n", "\r\n\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(lines)
        body = self.choice(["", "\n"]) + buffer.getvalue().removesuffix(
            self.choice(["", line_end])
        )
        content = body.encode(
            self.choice(["utf-8", "utf-8-sig", "windows-1251"]), "replace"
        )
        # Deliberately corrupt the file: append an unclosed quote or an undecodable byte, or empty it.
        content = {
            "quote": content + b'\n1,"open\n',
            "byte": content + b"\n\x98",
            "nothing": b"",
        }.get(defect, content)
        received_at = datetime(2024, 3, 1) + timedelta(self.randrange(9))
        return {
            "file_id": file_id,
            "file_name": name,
            "received_at": received_at,
            "file_bytes": content,
        }


def generate_exports(seed: int) -> dict[str, list[dict]]:
    generator = MessyDataGenerator(seed)
    deals = generator.rows(generator.deal, 150)
    balances = generator.rows(generator.balance, 1100)
    return {
        "dm_client": generator.rows(generator.client, 200),
        "rd_deal": deals,
        "rd_product": generator.rows(generator.product, 16),
        "rd_loan_holiday": generator.rows(generator.holiday, 60),
        "rd_account": generator.rows(generator.account, 24),
        "rd_account_balance": balances,
        "dm_dict_currency": generator.rows(generator.currency, 16),
        "csv_files": list(
            map(
                generator.file,
                generator.sample(range(-5, 500), len(FILE_DEFECTS)),
                FILE_DEFECTS,
            )
        ),
        "old_loan_mart": generator.choices(deals, k=260)
        + generator.rows(generator.deal, 20),
        "old_balance_mart": generator.choices(balances, k=900)
        + generator.rows(generator.balance, 60),
    }


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
