"""Source table and mart definitions. Auxiliary tables are declared alongside their jobs."""

from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from martkit.sources.table import Table, columns

ID = COUNT = LongType()
DAY = DateType()
FLAG = BooleanType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TOTAL = DecimalType(28, 2)

# Both bounds of a version's validity interval are inclusive. An interval with a null bound matches no date.
VALID_FROM = "effective_from_date"
VALID_TO = "effective_to_date"

# Sentinel end date for open-ended versions.
OPEN_END_DATE = date(2099, 12, 31)

CLIENT = Table(
    "dm_client",
    columns(
        client_rk=ID,
        effective_from_date=DAY,
        effective_to_date=DAY,
        client_name=TEXT,
        document_num=TEXT,
        email=TEXT,
        segment_cd=TEXT,
        client_note=TEXT,
    ),
    key=("client_rk", VALID_FROM),
)

DEAL = Table(
    "rd_deal",
    columns(
        deal_rk=ID,
        deal_num=TEXT,
        deal_name=TEXT,
        deal_sum=MONEY,
        client_rk=ID,
        agreement_rk=ID,
        deal_start_date=DAY,
        department_rk=ID,
        product_rk=ID,
        deal_type_cd=TEXT,
        effective_from_date=DAY,
        effective_to_date=DAY,
        account_rk=ID,
    ),
    key=("deal_rk", VALID_FROM),
)

PRODUCT = Table(
    "rd_product",
    columns(
        product_rk=ID, product_name=TEXT, effective_from_date=DAY, effective_to_date=DAY
    ),
    key=("product_rk", VALID_FROM),
)

HOLIDAY = Table(
    "rd_loan_holiday",
    columns(
        deal_rk=ID,
        loan_holiday_type_cd=TEXT,
        loan_holiday_start_date=DAY,
        loan_holiday_finish_date=DAY,
        loan_holiday_fact_finish_date=DAY,
        loan_holiday_finish_flg=FLAG,
        loan_holiday_last_possible_date=DAY,
    ),
)

ACCOUNT = Table(
    "rd_account",
    columns(account_rk=ID, currency_cd=TEXT, department_rk=ID),
    key=("account_rk",),
)

BALANCE = Table(
    "rd_account_balance",
    columns(
        account_rk=ID,
        effective_date=DAY,
        account_in_sum=MONEY,
        account_out_sum=MONEY,
        loaded_at=TIMESTAMP,
    ),
    key=("account_rk", "effective_date"),
)

CURRENCY = Table(
    "dm_dict_currency",
    columns(
        currency_cd=TEXT,
        currency_name=TEXT,
        effective_from_date=DAY,
        effective_to_date=DAY,
    ),
    key=("currency_cd", VALID_FROM),
)

DELIVERED_FILES = Table(
    "csv_files",
    columns(file_id=ID, file_name=TEXT, received_at=TIMESTAMP, file_bytes=BinaryType()),
    key=("file_id",),
)

# A delivered file's name determines which table's schema it must match.
DEAL_FILE = "deal_info.csv"
PRODUCT_FILE = "product_info.csv"
TABLE_BY_FILE_NAME = {DEAL_FILE: DEAL, PRODUCT_FILE: PRODUCT}

LOAN_MART = Table(
    "loan_mart",
    columns(
        **DEAL.types(
            "deal_rk",
            VALID_FROM,
            VALID_TO,
            "agreement_rk",
            "client_rk",
            "department_rk",
        ),
        **PRODUCT.types("product_rk", "product_name"),
        **DEAL.types("deal_type_cd", "deal_start_date", "deal_name"),
        deal_number=TEXT,
        deal_sum=MONEY,
        **HOLIDAY.types(*HOLIDAY.columns[1:]),
    ),
    key=DEAL.key,
    starts_empty=True,
)

BALANCE_MART = Table(
    "balance_mart",
    columns(
        account_rk=ID,
        currency_name=TEXT,
        department_rk=ID,
        effective_date=DAY,
        account_in_sum=MONEY,
        account_out_sum=MONEY,
    ),
    key=BALANCE.key,
    starts_empty=True,
)

SOURCE_TABLES = (CLIENT, DEAL, PRODUCT, HOLIDAY, ACCOUNT, BALANCE, CURRENCY)
MARTS = (LOAN_MART, BALANCE_MART)
