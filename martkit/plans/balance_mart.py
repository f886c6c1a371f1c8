"""The balance mart and the audits that reconcile it with its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    greatest,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    unix_date,
    when,
)

from martkit.functions.dates import month_start
from martkit.functions.values import zero_if_null, all_not_null
from martkit.operators import day_sets, intervals, reconcile
from martkit.operators.skew import KeyProfile, RangeCondition, fanout_join, lookup_join
from martkit.plans.balance_series import CLOSING, DATE, KEY, OPENING, account_profile
from martkit.runtime.sizing import is_broadcastable
from martkit.tables import ACCOUNT, BALANCE_MART, CURRENCY, VALID_FROM, VALID_TO

# Placeholder used when the currency dimension provides no name.
UNKNOWN_CURRENCY_NAME = "-1"


def balance_mart(
    balances: DataFrame,
    accounts: DataFrame,
    currencies: DataFrame,
    skewed_like: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Return balances with both amounts and a known account, enriched with the currency name as of their date.

    Duplicate accounts and overlapping currency versions both cause join fan-out. If ``balances`` is
    expensive to compute, pass a table or profile with the same hot accounts as ``skewed_like``.
    """
    rows = _drop_null_amounts(balances)
    skewed_like = account_profile(rows) if skewed_like is None else skewed_like
    with_accounts = fanout_join(
        rows,
        accounts.select(*ACCOUNT.columns),
        ["account_rk"],
        "inner",
        skewed_like=skewed_like,
    )
    validity_range = RangeCondition(DATE, VALID_FROM, VALID_TO)
    enriched = fanout_join(
        with_accounts,
        currencies.select(*CURRENCY.columns),
        ["currency_cd"],
        within=validity_range,
    )
    return enriched.fillna({"currency_name": UNKNOWN_CURRENCY_NAME}).select(
        *BALANCE_MART.columns
    )


def _drop_null_amounts(balances: DataFrame) -> DataFrame:
    return balances.filter(all_not_null(OPENING, CLOSING)).select(
        *KEY, OPENING, CLOSING
    )


def missing_keys(
    balances: DataFrame, accounts: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return the account-days of known accounts that are missing from the mart, with their source row counts.

    ``null_amount_count`` counts the rows with a null amount, which no rebuild will restore.
    """
    # Pre-aggregate by account-day to eliminate hot keys before the joins.
    day = unix_date(DATE)
    profile = account_profile(balances)
    counts = _count_rows_per_day(balances, profile).withColumn(
        "block", day_sets.block_of(day)
    )
    missing = (
        profile.spread(counts, ["account_rk", "block"])
        .join(
            day_sets.of_points(mart, ["account_rk"], day),
            ["account_rk", "block"],
            "left",
        )
        .filter(~day_sets.holds(day))
    )
    if profile.tasks:
        # Merge partial counts after filtering, so join tasks don't hold a group for every day in the mart.
        missing = _sum_counts(profile.spread(missing, ["account_rk"]), KEY)
    account_counts = accounts.groupBy("account_rk").agg(count("*").alias("copies"))
    if not is_broadcastable(account_counts):
        account_counts = profile.spread(account_counts, ["account_rk"])
    return missing.join(account_counts, "account_rk").selectExpr(
        *KEY,
        "copies * `rows` AS missing_count",
        "copies * `nulls` AS null_amount_count",
    )


def _count_rows_per_day(balances: DataFrame, profile: KeyProfile) -> DataFrame:
    """Count all ``rows`` and those with a null amount (``nulls``) per account-day.

    If ``profile.tasks`` is set, return partial counts per file split.
    """
    counts = balances.select(
        *KEY,
        lit(1).alias("rows"),
        (~all_not_null(OPENING, CLOSING)).cast("int").alias("nulls"),
    )
    if not profile.tasks:
        return _sum_counts(counts, KEY)
    # Map-side aggregation would hold a group for nearly every row in a file split, so repartition
    # first. Including the split in the key distributes a hot account-day across tasks.
    keys = [*KEY, "split"]
    return _sum_counts(
        profile.spread(counts.withColumn("split", spark_partition_id()), keys), keys
    )


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls")
    )


def missing_count(
    balances: DataFrame, accounts: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return a single row with the total missing count from ``missing_keys``."""
    return missing_keys(balances, accounts, mart).agg(
        zero_if_null(F.sum("missing_count")).alias("missing_count")
    )


def daily_completeness(
    balances: DataFrame, accounts: DataFrame, mart: DataFrame
) -> DataFrame:
    """Count the known accounts with a balance on each date, and how many are missing from the mart.

    Both tables are reduced to bitmasks before the shuffle. This is cheaper than distributing a
    Bloom filter of the mart, requires no broadcast, and gives exact results.
    """
    day = unix_date(DATE)
    mart_bitmasks = day_sets.of_points(mart, ["account_rk"], day).withColumnRenamed(
        "bits", "held"
    )
    joined_bitmasks = (
        day_sets.of_points(balances, ["account_rk"], day)
        .join(mart_bitmasks, ["account_rk", "block"], "left")
        .join(accounts.select("account_rk").distinct(), "account_rk", "left_semi")
    )
    is_missing = zero_if_null("held").bitwiseAND(day_sets.bit_of(col("slot"))) == 0
    return (
        day_sets.expand(joined_bitmasks)
        .groupBy(date_from_unix_date("slot").alias(DATE))
        .agg(
            count("*").alias("source_keys"),
            count_if(is_missing).alias("missing_estimate"),
        )
    )


def daily_reconciliation(
    balances: DataFrame, accounts: DataFrame, mart: DataFrame
) -> DataFrame:
    """Count the mart's missing, orphaned, changed and matching account-days per date."""
    account_keys = accounts.select("account_rk").distinct()
    source = lookup_join(
        _drop_null_amounts(balances), account_keys, ["account_rk"], "left_semi"
    )
    status = col("status")
    return (
        reconcile.compare_by_key(source, mart, KEY, [OPENING, CLOSING])
        .groupBy(DATE)
        .agg(
            *[
                count_if(status == s).alias(f"{s}_keys")
                for s in ("missing", "orphan", "changed")
            ],
            count_if(status.isin("equal", "row_count")).alias("equal_keys"),
        )
    )


def row_count_waterfall(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Reconcile monthly source and mart row counts, showing rows filtered out and rows added by join fan-out."""
    is_first_code = (
        row_number().over(Window.partitionBy("account_rk").orderBy("currency_cd")) == 1
    )
    codes = _account_codes(accounts).withColumn("first_code", is_first_code)
    rows = balances.select(*KEY, all_not_null(OPENING, CLOSING).alias("complete"))
    enriched = _with_version_counts(
        lookup_join(rows, codes, ["account_rk"]), currencies
    )

    # The join repeats a balance row for each of its account's currency codes; count it as one source row.
    is_source_row = coalesce("first_code", lit(True))
    is_complete = col("complete")
    account_matches = when(col("complete"), col("account_rows"))
    currency_fanout = greatest("versions", lit(1))
    return enriched.groupBy(month_start(DATE).alias("month_start")).agg(
        count_if(is_source_row).alias("source_rows"),
        count_if(is_source_row & ~is_complete).alias("null_amount_rows"),
        count_if(is_complete & isnull("account_rows")).alias("unknown_account_rows"),
        zero_if_null(F.sum(account_matches - is_source_row.cast("int"))).alias(
            "account_extra_rows"
        ),
        zero_if_null(F.sum(account_matches * (currency_fanout - 1))).alias(
            "currency_extra_rows"
        ),
        zero_if_null(F.sum(account_matches * currency_fanout)).alias("mart_rows"),
    )


def currency_lookup_outcomes(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Summarize currency name lookups by code and outcome: lookup count, distinct accounts and date range."""
    rows = _drop_null_amounts(balances).select(*KEY)
    lookups = lookup_join(rows, _account_codes(accounts), ["account_rk"], "inner")
    outcome = (
        when(zero_if_null("versions") == 0, "no_version")
        .when(col("versions") > 1, "several")
        .when(col("unnamed") > 0, "null_name")
        .otherwise("ok")
    )
    outcomes = (
        _with_version_counts(lookups, currencies)
        .groupBy("currency_cd", outcome.alias("outcome"))
        .agg(
            F.sum("account_rows").alias("lookups"),
            count_distinct("account_rk").alias("accounts"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )
    known_codes = currencies.select("currency_cd", lit(True).alias("listed")).distinct()
    final_outcome = when(col("listed"), col("outcome")).otherwise("unknown_code")
    return (
        outcomes.join(known_codes, "currency_cd", "left")
        .withColumn("outcome", final_outcome)
        .drop("listed")
    )


def _account_codes(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("account_rk", "currency_cd").agg(
        count("*").alias("account_rows")
    )


def _with_version_counts(rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add counts of the currency ``versions`` valid on each row's date and those with a null name (``unnamed``)."""
    coverage = intervals.compute_coverage(
        currencies,
        ["currency_cd"],
        VALID_FROM,
        VALID_TO,
        versions=lit(True),
        unnamed=isnull("currency_name"),
    )
    is_valid_on_date = intervals.period_contains(col(DATE), VALID_FROM, VALID_TO)
    return lookup_join(rows, coverage, ["currency_cd"], where=is_valid_on_date)
