"""Set-based inserts, updates and deletes. As with a SQL UNIQUE constraint, null keys never conflict."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    equal_null,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from martkit.functions.values import names_where, all_not_null
from martkit.operators.dedup import greatest_per_key, least_per_key
from martkit.operators.skew import KeyProfile, select_join_keys, lookup_join
from martkit.runtime.scratch import stage, stage_if_large


@dataclass(frozen=True)
class ChangeSet:
    """A mart change that deletes rows matching the distinct ``withdrawn_keys`` and inserts the ``added`` rows."""

    added: DataFrame
    withdrawn_keys: DataFrame

    def withdrawn(self, mart: DataFrame) -> DataFrame:
        return lookup_join(
            mart, self.withdrawn_keys, self.withdrawn_keys.columns, "left_semi"
        )

    def change_set(self, mart: DataFrame) -> DataFrame:
        """Return each distinct row whose count in ``mart`` changes, with the net difference as ``row_change``."""
        deltas = self.added.withColumn("sign", lit(1)).unionByName(
            self.withdrawn(mart).withColumn("sign", lit(-1))
        )
        net_changes = deltas.groupBy(*self.added.columns).agg(
            F.sum("sign").alias("row_change")
        )
        return net_changes.filter(col("row_change") != 0)


def delete_matching(target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``target_df`` that match none of the distinct keys in ``keys_df``."""
    return lookup_join(target_df, keys_df, keys_df.columns, "left_anti")


def update_matching(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    skewed_like: KeyProfile | None = None,
) -> DataFrame:
    """Update ``target_df`` with the non-null values from ``updates_df``, which must have one row per key."""
    update_aliases = {
        name: f"_new_{name}" for name in updates_df.columns if name not in keys
    }
    joined_df = lookup_join(
        target_df,
        updates_df.withColumnsRenamed(update_aliases),
        keys,
        skewed_like=skewed_like,
    )
    updated_df = joined_df.withColumns(
        {name: coalesce(alias, name) for name, alias in update_aliases.items()}
    )
    return updated_df.select(*target_df.columns)


def get_records_to_insert(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the records added by inserting ``batch_df`` in ``order`` and skipping key conflicts.

    Existing rows take precedence, then earlier records. If ``keys`` is empty, all records are returned.
    """
    if not keys:
        return batch_df
    keyed_df = batch_df.filter(all_not_null(*keys))
    unmatched_df = lookup_join(
        keyed_df, select_join_keys(target_df, keys), keys, "left_anti"
    )
    return batch_df.filter(~all_not_null(*keys)).unionByName(
        least_per_key(unmatched_df, keys, order)
    )


def get_latest_records(
    batch_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each fully non-null key, as retained by an upsert of ``batch_df``."""
    return greatest_per_key(batch_df.filter(all_not_null(*keys)), keys, order)


def find_discarded_changes(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Find records that ``get_records_to_insert`` skips although they contain a value in no retained row.

    A key retains its existing rows, or otherwise its first batch record; ``lost_to`` indicates which.
    ``differing_columns`` lists the affected columns. ``order`` must identify a record and contain no nulls.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    keyed_df = batch_df.filter(all_not_null(*keys))
    matched_target_df = stage_if_large(
        lookup_join(target_df, keyed_df.select(*keys).distinct(), keys, "left_semi")
    )
    string_values = array(*[col(name).cast("string") for name in value_cols])
    # Existing rows have nulls in the ordering columns, so they sort first.
    candidates = keyed_df.unionByName(
        matched_target_df, allowMissingColumns=True
    ).select(*keys, *order, string_values.alias("_won"))
    retained_source = (
        when(isnull(order[0]), "stored").otherwise("delivered").alias("lost_to")
    )
    baseline_df = stage(
        least_per_key(candidates, keys, order).select(*keys, retained_source, "_won")
    )

    def find_differing_cells(df: DataFrame) -> DataFrame:
        cells = lookup_join(df, baseline_df, keys, "inner").select(
            "*", posexplode(string_values).alias("_column", "_text")
        )
        return cells.filter(~equal_null("_text", get("_won", "_column")))

    # Compare cells with one retained row per key, then anti-join the differences against the other
    # retained rows' cells. This avoids a many-to-many join between batch records and existing rows.
    cell_keys = [*keys, "_column", "_text"]
    existing_cells = stage(
        find_differing_cells(matched_target_df).select(*cell_keys).distinct()
    )
    incoming_cells = find_differing_cells(keyed_df).select(
        *order, *cell_keys, "lost_to"
    )
    diff_flags = {
        name: bool_or(col("_column") == i) for i, name in enumerate(value_cols)
    }
    return (
        lookup_join(
            incoming_cells, existing_cells, cell_keys, "left_anti", nulls_equal=True
        )
        .groupBy(*order, *keys, "lost_to")
        .agg(array_join(names_where(diff_flags), ",").alias("differing_columns"))
    )
