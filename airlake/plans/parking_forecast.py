"""How full each parking lot will be an hour later.

A forecast lies between the lot's use now and its mean use in the coming clock
hour on earlier days. How far it moves towards that mean is learned per airport,
from forecasts whose outcome was known before the hour of the snapshot. So
every row is forecast as it would have been at its time. What has been learned at
the end is kept, for snapshots still to come.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.clocks import day_number
from airlake.functions.parking import snapshot_wall_clock
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

HOUR, DAY = 3600, 86400
# An outcome is the first snapshot from an hour later to this many seconds after.
GRACE = 600
# The move towards the mean before anything is known, and how firmly it is held.
FIRST_MOVE, CAUTION = 0.5, 0.1
# Hours of lessons that count: usual use gets more certain with every day, so older ones trust it too little.
RECENT = 24


def lot_use(lots: DataFrame) -> DataFrame:
    """Used share of each snapshot with a real time and known spaces, with ``second``, its time since 1970.

    ``lot`` holds both names. Structures that hold nulls equal each other, so a missing name is a name like any other.
    """
    rows = lots.withColumn("taken", snapshot_wall_clock("datetm")).filter(
        F.col("taken").isNotNull() & F.col("parkingOccupiedSpace").isNotNull() & (F.col("parkingTotalSpace") > 0)
    )
    second = day_number(F.to_date("taken")) * DAY + F.hour("taken") * HOUR + F.minute("taken") * 60 + F.second("taken")
    return rows.select(
        F.struct("airportKor", "parkingAirportCodeName").alias("lot"), F.struct("airportKor").alias("airport"), "datetm", "taken",
        second.cast("long").alias("second"), (F.col("parkingOccupiedSpace") / F.col("parkingTotalSpace")).alias("use_now"),
    )


def with_outcome(rows: DataFrame) -> DataFrame:
    """Add ``later``, second and use of the snapshot an hour later, if there is one.

    Each day of a lot is searched by itself, together with the first snapshots of the next day.
    """
    day = F.floor(F.col("second") / DAY)
    own = rows.withColumn("day", day).withColumn("own", F.lit(True))
    next_day = rows.filter(F.col("second") % DAY <= HOUR + GRACE).withColumn("day", day - 1).withColumn("own", F.lit(False))
    ahead = Window.partitionBy("lot", "day").orderBy("second").rangeBetween(HOUR, HOUR + GRACE)
    later = F.first(F.struct("second", F.col("use_now").alias("use"))).over(ahead)
    return own.unionByName(next_day).withColumn("later", later).filter("own").drop("own", "day")


def sums_before(sums: DataFrame, asked: DataFrame, keys: Sequence[str], time: str, reach: int = -Window.unboundedPreceding) -> DataFrame:
    """Per row of ``asked`` (``keys`` and the whole number ``time``), the other columns of ``sums`` added up over the ``reach`` times before."""
    values = [c for c in sums.columns if c not in (*keys, time)]
    each = sums.unionByName(asked, allowMissingColumns=True).groupBy(*keys, time).agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(*keys).orderBy(time).rangeBetween(-reach, -1)
    return each.select(*keys, time, *(F.sum(v).over(earlier).alias(v) for v in values))


def hour_of_day(second: Column) -> Column:
    return F.floor(second / HOUR) % 24


def use_by_hour(rows: DataFrame) -> DataFrame:
    """Snapshots and their summed use per lot, clock hour and day."""
    hours = rows.groupBy("lot", hour_of_day(F.col("second")).alias("clock_hour"), F.floor(F.col("second") / DAY).alias("day"))
    return hours.agg(F.count("*").alias("seen"), F.sum("use_now").alias("use"))


def with_usual_use(rows: DataFrame) -> DataFrame:
    """Add ``usual``, the lot's mean use in the coming clock hour on the days before; null if it has none."""
    hours = use_by_hour(rows)
    asked = hours.select("lot", ((F.col("clock_hour") + 1) % 24).alias("clock_hour"), "day")
    usual = sums_before(hours, asked, ["lot", "clock_hour"], "day").select("lot", "clock_hour", "day", (F.col("use") / F.col("seen")).alias("usual"))
    keyed = rows.withColumn("clock_hour", hour_of_day(F.col("second") + HOUR)).withColumn("day", F.floor(F.col("second") / DAY))
    return keyed.join(usual, ["lot", "clock_hour", "day"], "left").drop("clock_hour", "day")


def lessons(rows: DataFrame) -> DataFrame:
    """Per airport and hour in which outcomes became known, the sums that give the best move towards the usual use."""
    gap, change = F.col("usual") - F.col("use_now"), F.col("later.use") - F.col("use_now")
    known = rows.filter(F.col("later").isNotNull() & F.col("usual").isNotNull())
    hours = known.groupBy("airport", F.floor(F.col("later.second") / HOUR).alias("hour"))
    return hours.agg(F.sum(gap * gap).alias("gaps"), F.sum(gap * change).alias("changes"))


def forecast() -> Column:
    """The use now, moved towards the usual one as far as the lessons say."""
    nothing = F.lit(0.0)
    move = (F.coalesce("changes", nothing) + FIRST_MOVE * CAUTION) / (F.coalesce("gaps", nothing) + CAUTION)
    return F.greatest(nothing, F.col("use_now") + move * (F.coalesce("usual", "use_now") - F.col("use_now")))


def _result(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.select("lot.*", "datetm", F.timestamp_add("HOUR", F.lit(1), F.col("taken")).alias("forecast_for"), "use_now", forecast().alias("forecast"), *more)


def past_forecasts(rows: DataFrame) -> DataFrame:
    """Every snapshot of :func:`with_usual_use` with the forecast of its time and the outcome."""
    rows = rows.withColumn("hour", F.floor(F.col("second") / HOUR))
    learned = sums_before(lessons(rows), rows.select("airport", "hour").distinct(), ["airport"], "hour", RECENT)
    return _result(rows.join(learned, ["airport", "hour"], "left"), F.col("later.use").alias("actual"))


def keep_model(rows: DataFrame, folder: str) -> None:
    """Write what all snapshots teach: usual use per lot and clock hour, and the lessons per airport."""
    usual = use_by_hour(rows).groupBy("lot", "clock_hour").agg((F.sum("use") / F.sum("seen")).alias("usual"))
    usual.write.parquet(f"{folder}/usual")
    end = rows.groupBy("airport").agg((F.max(F.floor(F.col("second") / HOUR)) + 1).alias("hour"))
    sums_before(lessons(rows), end, ["airport"], "hour", RECENT).join(end, ["airport", "hour"], "left_semi").drop("hour").write.parquet(f"{folder}/lessons")


def forecast_new(lots: DataFrame, folder: str) -> DataFrame:
    """Forecasts for new snapshots from a kept model; a lot that it doesn't know stays as it is."""
    read = lots.sparkSession.read
    rows = lot_use(lots).withColumn("clock_hour", hour_of_day(F.col("second") + HOUR))
    known = rows.join(read.parquet(f"{folder}/usual"), ["lot", "clock_hour"], "left").join(read.parquet(f"{folder}/lessons"), "airport", "left")
    return _result(known)


def parking_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its forecast and what came of it; keeps a model of all of them."""
    folder = f"{warehouse_for(spark, data_dir).path('models', 'parking_forecast')}/{uuid.uuid4().hex}"
    lots = raw_parking(read_table(spark, data_dir, "parking_polls"))
    # Written first, so that polls are parsed once.
    lots.write.parquet(f"{folder}/snapshots")
    rows = with_usual_use(with_outcome(lot_use(spark.read.schema(lots.schema).parquet(f"{folder}/snapshots"))))
    keep_model(rows, folder)
    return past_forecasts(rows)
