"""Statistics of rows paired with those of the minutes before, without making the pairs.

When every left row of a place and minute meets every right row of the last
minutes there, the sums over the pairs are products of sums over each side. The
right side is summed per place and minute, and a sliding window adds up the last
minutes, so a right row is never copied to all the minutes that look back at it.

The sums of a day need the rows of that day and of the last minutes before it
only, and sums of different days add up. They can be kept per day and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.operators.stats import nan_to_null

DAY_MINUTES = 1440
Sets = Mapping[str, Sequence[str]]


Adding = Callable[[Column], Column]


def _right_fields(measures: Sequence[str]) -> dict[str, tuple[Adding, tuple[str, ...]]]:
    """What is kept of rows that hold all ``measures``: how each field adds up, and the measures whose product it is."""
    fields: dict[str, tuple[Adding, tuple[str, ...]]] = {"n": (F.sum, ())}
    for i, a in enumerate(measures):
        fields |= {a: (F.sum, (a,)), f"min_{a}": (F.min, (a,)), f"max_{a}": (F.max, (a,))} | {f"{a}_{b}": (F.sum, (a, b)) for b in measures[i:]}
    return fields


def _pair_fields(target: str, measures: Sequence[str]) -> dict[str, Adding]:
    """What is kept of pairs that hold ``target`` and all ``measures``, and how each field adds up."""
    fields = {field: add for field, (add, _) in _right_fields(measures).items()}
    fields |= {target: F.sum, f"min_{target}": F.min, f"max_{target}": F.max, f"{target}_{target}": F.sum}
    return fields | {f"{target}_{a}": F.sum for a in measures}


def _minute_sums(right: DataFrame, keys: Sequence[str], sets: Sets, centre: Mapping[str, float]) -> DataFrame:
    """Per place and minute: ``rows``, and for each set the sums of its measures about ``centre``, which keeps precision."""
    sums = [F.count("*").alias("rows")]
    for name, measures in sets.items():
        value = {m: nan_to_null(F.col(m).cast("double")) - F.lit(centre[m]) for m in measures}
        complete = F.lit(True)
        for m in measures:
            complete = complete & value[m].isNotNull()
        for field, (add, factors) in _right_fields(measures).items():
            product = reduce(Column.__mul__, (value[m] for m in factors)) if factors else F.lit(1)
            sums.append(add(F.when(complete, product)).alias(f"{name}.{field}"))
    return right.groupBy(*keys).agg(*sums)


def daily_pair_sums(
    left: DataFrame, right: DataFrame, place: str, minute: str, lookback: int, group: str, target: str, sets: Sets, centre: Mapping[str, float]
) -> DataFrame:
    """Sums over the pairs of left rows with right rows of their ``place`` in the last ``lookback`` minutes.

    One row per ``day`` (days since 1970 of the left row's ``minute``) and
    ``group`` that has a pair. For each entry of ``sets`` a struct holds the sums
    over the pairs where ``target`` (left) and all measures (right) of that set
    are present, taken about ``centre``, a value near each measure.
    """
    keys, y = [place, minute], F.col(target).cast("double")
    cells = left.groupBy(group, *keys).agg(F.count(y).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.min(y).alias("low"), F.max(y).alias("high"))
    # One row per minute with departures; its list has one entry per group.
    asking = cells.groupBy(*keys).agg(F.collect_list(F.struct(group, "n", "y", "yy", "low", "high")).alias("cells"))
    sums = _minute_sums(right, keys, sets, centre)
    day = lambda m: F.floor(m / DAY_MINUTES)
    # The last minutes of a day also serve the next one, so that each day is a window of its own.
    sums = sums.withColumn("day", F.explode(F.sequence(day(F.col(minute)), day(F.col(minute) + lookback))))
    rows = asking.withColumn("day", day(F.col(minute))).unionByName(sums, allowMissingColumns=True)
    last = Window.partitionBy(place, "day").orderBy(minute).rangeBetween(-lookback, 0)
    seen = [F.sum("rows").over(last).alias("rows")]
    seen += [add(F.col(f"`{name}.{field}`")).over(last).alias(f"{name}.{field}") for name, measures in sets.items() for field, (add, _) in _right_fields(measures).items()]
    met = rows.select("day", "cells", *seen).where(F.col("cells").isNotNull() & (F.col("rows") > 0))
    met = met.withColumn("cell", F.explode("cells"))

    def summed(name: str, measures: Sequence[str]) -> Column:
        own, side = lambda field: F.col(f"cell.{field}"), lambda field: F.coalesce(F.col(f"`{name}.{field}`"), F.lit(0))
        both = (own("n") > 0) & (side("n") > 0)
        pairs = {"n": own("n") * side("n"), target: own("y") * side("n"), f"{target}_{target}": own("yy") * side("n")}
        pairs |= {f"min_{target}": F.when(both, own("low")), f"max_{target}": F.when(both, own("high"))}
        pairs |= {f"{target}_{a}": own("y") * side(a) for a in measures}
        for field, (add, factors) in _right_fields(measures).items():
            if factors:
                pairs[field] = own("n") * side(field) if add is F.sum else F.when(both, F.col(f"`{name}.{field}`"))
        return F.struct(*[add(pairs[field]).alias(field) for field, add in _pair_fields(target, measures).items()]).alias(name)

    return met.groupBy("day", F.col(f"cell.{group}").alias(group)).agg(*[summed(name, m) for name, m in sets.items()])


def merged_moments(sums: DataFrame, group: str, target: str, sets: Sets, centre: Mapping[str, float]) -> DataFrame:
    """Per ``group``, the moments over the pairs of all days of ``sums``.

    For each entry of ``sets`` a struct holds ``n``, ``mean_<column>`` and
    ``S_<a>_<b>``, the sums of products of deviations.
    """
    added = sums.groupBy(group).agg(*[
        F.struct(*[add(F.col(f"{name}.{field}")).alias(field) for field, add in _pair_fields(target, m).items()]).alias(name) for name, m in sets.items()
    ])

    def moments(name: str, measures: Sequence[str]) -> Column:
        total, columns = lambda field: F.col(f"{name}.{field}"), [target, *measures]
        n = total("n").cast("double")
        out = [n.alias("n")] + [(F.try_divide(total(c), n) + F.lit(centre.get(c, 0.0))).alias(f"mean_{c}") for c in columns]
        for i, a in enumerate(columns):
            for b in columns[i:]:
                # A column with one value only has no spread, whatever the rounding says.
                spread = (total(f"max_{a}") > total(f"min_{a}")) & (total(f"max_{b}") > total(f"min_{b}"))
                out.append(F.when(spread, total(f"{a}_{b}") - F.try_divide(total(a) * total(b), n)).otherwise(F.lit(0.0)).alias(f"S_{a}_{b}"))
        return F.struct(*out).alias(name)

    return added.select(group, *[moments(name, m) for name, m in sets.items()])


def pair_correlation(moments: DataFrame, group: str, target: str, measures: Sequence[str]) -> DataFrame:
    """Pearson r of ``target`` with each measure, from moments whose sets are the single measures.

    Null with fewer than two pairs or when either side is constant.
    """
    def r(m: str) -> Column:
        s = lambda a, b: F.col(f"{m}.S_{a}_{b}")
        value = F.try_divide(s(target, m), F.sqrt(s(target, target) * s(m, m)))
        return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias(m)

    return moments.select(group, *[r(m) for m in measures])
