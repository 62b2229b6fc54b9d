"""Keep one row per key: upsert where new rows win, and earliest-copy dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (null keys form one group).

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so every map task forwards at most one row per key and a key
    holding a third of the data still leaves only one row per task to merge.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_new_wins(
    new: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """Merge ``new`` into ``existing``: one row per key present in either.

    A key in ``new`` takes a ``new`` row (the first under ``order`` when it
    has several); a key only in ``existing`` keeps its existing row. Union
    and winner selection share one shuffle on the key.
    """
    cols = new.columns
    u = new.select(*cols, F.lit(0).alias("_side")).unionByName(
        existing.select(*cols, F.lit(1).alias("_side")), allowMissingColumns=True
    )
    return first_per_key(u, keys, [F.col("_side").asc(), *order]).drop("_side")
