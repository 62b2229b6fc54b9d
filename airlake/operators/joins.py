"""Joins between flights, weather observations and dimensions.

The two fact-to-fact joins are equi-joins that Spark can hash-partition:

* the look-back join turns its time range into a bucket key, so Spark never
  compares every flight of a station with every observation of it;
* the scheduled-minute join compares computed keys (name, date, clock).

Spark broadcasts a side by its size in bytes, so no join asks for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.clocks import text_int


def station_lookup(
    flights: DataFrame, stations: DataFrame, airport_col: str = "AIRPORT", how: str = "left"
) -> DataFrame:
    """Add the weather station ``S`` of each flight's reporting airport."""
    dim = stations.select(F.col("AIRPORT_CODE").alias("_code"), F.col("S"))
    out = flights.join(dim, F.col(airport_col) == F.col("_code"), how)
    return out.drop("_code")


def weather_with_station(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations of stations in the dimension, with airport name and code."""
    return weather.join(stations, "S", "inner")


def lookback_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    lookback: int,
    bucket_width: int = 30,
) -> DataFrame:
    """Pair each left row with every right row of the same keys whose time lies
    in ``[left_time - lookback, left_time]``, both ends included.

    Times are integers (minutes since the epoch). Each left row gets the
    bucket ``floor(t / bucket_width)``. Each right row is copied to the
    buckets of the left times it can serve, ``[t, t + lookback]`` (two when
    the width equals the look-back), so the copies land on the smaller side
    (observations) and not on the fact table. The right rows of a bucket are
    gathered in one list. The join is then an equi-join on ``keys`` plus the
    bucket that finds one list for a left row, and the exact range is tested
    while the list is unfolded, which costs far less than a lookup per pair. A
    left row has a single bucket, so no pair is produced twice. Rows with a
    null time pair with nothing.

    Give the right side as a written table without rows that cannot match:
    Spark then knows its size and broadcasts it if it is small, so the left
    rows stay where they are, in their order. Otherwise both sides are shuffled
    on (keys, bucket) and adaptive execution splits skewed buckets.

    The result has two columns, ``l`` and ``r``, that hold the rows of each side.
    """
    keyed = right.select("*", *[F.col(k).alias(f"_{k}") for k in keys])
    served = with_served_slots(keyed, right_time, lookback, bucket_width)
    slots = served.groupBy(*[f"_{k}" for k in keys], F.col("_bucket").alias("_slot")).agg(
        F.collect_list(F.struct(*right.columns)).alias("_served")
    )
    rows = with_slot(left, left_time, bucket_width)
    cond = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.col("_bucket") == F.col("_slot")]
    pairs = rows.join(slots, cond, "inner").select(*left.columns, F.explode("_served").alias("_right"))
    in_range = F.col(f"_right.{right_time}").between(F.col(left_time) - lookback, F.col(left_time))
    return pairs.filter(in_range).select(F.struct(*left.columns).alias("l"), F.col("_right").alias("r"))


def with_slot(rows: DataFrame, time: str, width: int = 30) -> DataFrame:
    """Add ``_bucket``, the stretch of ``width`` minutes that a time lies in."""
    return rows.withColumn("_bucket", F.floor(F.col(time) / width).cast("long"))


def with_served_slots(rows: DataFrame, time: str, lookback: int, width: int = 30) -> DataFrame:
    """Each row once for every ``_bucket`` with times that can look back to it."""
    first, last = (F.floor(t / width).cast("long") for t in (F.col(time), F.col(time) + lookback))
    return rows.withColumn("_bucket", F.explode(F.sequence(first, last)))


def slot_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, lookback: int) -> DataFrame:
    """The pairs of :func:`lookback_interval_join` for sides that have their buckets already, as aliases ``l`` and ``r``."""
    cond: list[Column] = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*keys, "_bucket"]]
    cond.append(
        F.col(f"r.{right_time}").between(F.col(f"l.{left_time}") - lookback, F.col(f"l.{left_time}"))
    )
    return left.alias("l").join(right.alias("r"), cond, "inner")


def lookback_order(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, lookback: int, tasks: int, bucket_width: int = 30
) -> DataFrame:
    """Both sides of :func:`lookback_interval_join` in one table, where each left row follows the right rows it meets.

    For :func:`lookback_tables`, which makes the pairs of a partition. ``key`` is
    a number. The sides have no other column in common; ``_minute`` holds their times.
    """
    left = with_slot(left, left_time, bucket_width).withColumnRenamed(left_time, "_minute")
    right = with_served_slots(right, right_time, lookback, bucket_width).withColumnRenamed(right_time, "_minute")
    rows = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False)), allowMissingColumns=True)
    own = [c for c in left.columns if c not in (key, "_bucket", "_minute")]
    place = [key, "_bucket"]
    rows = rows.filter(F.col(key).isNotNull() & F.col("_minute").isNotNull()).repartition(tasks, *place)
    # Equal left rows side by side give equal pairs, which files pack well.
    return rows.sortWithinPartitions(*place, "_minute", "_left", *own)


def lookback_tables(
    columns: Sequence[tuple[str, str]], left: Sequence[str], key: str, lookback: int, bucket_width: int = 30,
    rows_at_once: int = 1 << 15, pairs_at_once: int = 1 << 20,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]]:
    """A function that makes the pairs of a partition of :func:`lookback_order`, as Arrow tables of bounded size.

    ``columns`` names the columns to keep and what they are called in the pairs;
    those in ``left`` come from the left rows. Values are dictionary encoded, so
    that a pair costs a few small numbers.
    """
    span = lookback + bucket_width

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        earlier = None
        for new in _gathered(batches, rows_at_once):
            rows = pa.concat_tables([earlier, new]) if earlier else new
            place, bucket, minute = (rows[c].to_numpy() for c in (key, "_bucket", "_minute"))
            is_left = rows["_left"].to_numpy()
            # One number that grows along the rows: the count of places so far, and the minute there.
            change = (np.diff(place) != 0) | (np.diff(bucket) != 0)
            at = np.concatenate([[0], np.cumsum(change)]) * span + minute - bucket * bucket_width + lookback
            asking, served = np.flatnonzero(is_left), np.flatnonzero(~is_left)
            first = np.searchsorted(at[served], at[asking] - lookback, "left")
            met = np.searchsorted(at[served], at[asking], "right") - first
            values = {name: rows[c].combine_chunks().dictionary_encode() for c, name in columns}
            ends = np.cumsum(met)
            cuts = np.searchsorted(ends, np.arange(pairs_at_once, met.sum(), pairs_at_once), "right")
            for part in np.split(np.arange(len(asking)), np.unique(cuts)):
                n = met[part]
                if n.sum() == 0:
                    continue
                l_rows = pa.array(np.repeat(asking[part], n))
                r_rows = pa.array(served[np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)])
                yield pa.table({name: values[name].take(l_rows if c in left else r_rows) for c, name in columns})
            # Right rows that the next rows can meet.
            earlier = rows.take(pa.array(served[at[served] >= at[-1] - lookback]))

    return pairs


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches as tables of ``rows`` rows or a little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def flight_minute_keys(flights: DataFrame) -> DataFrame:
    """Keys of a flight's departure city, scheduled day and packed clock."""
    d = F.col("FLIGHT_DATE")
    return flights.select(
        "*",
        F.right(F.col("BOARDING_KOR"), F.lit(2)).alias("_name_key"),
        F.year(d).cast("long").alias("_y"),
        F.month(d).cast("long").alias("_m"),
        F.dayofmonth(d).cast("long").alias("_d"),
        F.col("STD").alias("_hhmm"),
    )


def weather_minute_keys(weather: DataFrame) -> DataFrame:
    """The same keys for observations joined to their station's airport name."""
    return weather.select(
        "*",
        F.left(F.col("AIRPORT_NAME"), F.lit(2)).alias("_name_key"),
        text_int("TM", 1, 4).alias("_y"),
        text_int("TM", 5, 2).alias("_m"),
        text_int("TM", 7, 2).alias("_d"),
        text_int("TM", 9, 4).alias("_hhmm"),
    )


MINUTE_KEYS = ["_name_key", "_y", "_m", "_d", "_hhmm"]


def scheduled_minute_join(flights: DataFrame, weather_at_airports: DataFrame) -> DataFrame:
    """Inner join of flights to observations at the scheduled minute.

    Matches when the first two characters of the station's airport name equal
    the last two of the boarding city, the TM date parts equal the flight
    date's year, month and day, and TM characters 9-12 equal STD. Text is
    compared exactly. The result exposes the inputs as ``f`` and ``w``.
    """
    return minute_key_join(flight_minute_keys(flights), weather_minute_keys(weather_at_airports))


def minute_key_join(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """:func:`scheduled_minute_join` of sides that have their keys already."""
    cond = [F.col(f"f.{k}") == F.col(f"w.{k}") for k in MINUTE_KEYS]
    return flights.alias("f").join(weather.alias("w"), cond, "inner")
