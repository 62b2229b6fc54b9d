"""What changed between two versions of a keyed table, and how to apply it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(older: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose row was added, removed or changed.

    ``change`` says which; ``changed_columns`` names the columns that differ, in
    the order of ``newer``, and is empty unless both versions hold the key. The other
    columns have the newer values, null if the key was removed. Keys are unique in
    each version; nulls are equal, in keys too. Both versions meet in one shuffle.
    """
    values = [c for c in newer.columns if c not in keys]
    row = F.struct(*values)
    sides = newer.select(*keys, row.alias("new"), F.lit(None).alias("old")).unionAll(older.select(*keys, F.lit(None).alias("new"), row.alias("old")))
    met = sides.groupBy(*keys).agg(F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]
    in_both = F.col("new").isNotNull() & F.col("old").isNotNull()
    names = F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    listed = met.select(*keys, change.alias("change"), names.alias("changed_columns"), "new.*")
    return listed.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def apply_changes(older: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newer version, from the older one and :func:`table_changes`."""
    touched = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return older.join(touched, same, "left_anti").unionByName(changes.filter("change != 'removed'").select(*older.columns))
