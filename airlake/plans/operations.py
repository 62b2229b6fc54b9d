"""Reports for planning airport operations, over several feeds at once.

* ``parking_peak_hours``: per lot, the hours of the week ranked by how often
  the lot is full.
* ``airport_hourly_overview``: per hub and Korean hour, flights, late flights,
  weather and parking use.
* ``schedule_adherence``: per scheduled domestic departure, the flights that
  left and how late they were.
* ``weather_disruptions``: how many flights were late, cancelled or diverted in
  each tenth of wind, rain and visibility.
* ``parking_at_departure``: the parking spaces free when a flight's passengers arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import clocks as C
from airlake.functions.numbers import decimal_number
from airlake.functions.parking import FULL, snapshot_wall_clock
from airlake.operators.joins import weather_with_station
from airlake.plans.parking_ingest import earliest_snapshots, raw_parking
from airlake.plans.schedules import domestic_schedule
from airlake.sources.parking import parking_lots
from airlake.sources.tables import read_table

# Minutes from which a flight counts as late.
LATE_MINUTES = 30
# Code of missing weather values.
MISSING = -999
LOT = ["airportKor", "parkingAirportCodeName"]


def parking_peak_hours(lots: DataFrame) -> DataFrame:
    """Share of full snapshots per lot, weekday (1 is Monday) and hour, where any was full.

    ``rank`` orders a lot's hours by that share; equal shares have equal ranks.
    The ranking sees one row per hour of the week, at most 168 a lot.
    """
    taken = snapshot_wall_clock("datetm")
    rows = lots.filter(F.col("parkingCongestion").isNotNull() & taken.isNotNull())
    hours = rows.groupBy(*LOT, (F.weekday(taken) + 1).cast("long").alias("weekday"), F.hour(taken).cast("long").alias("hour")).agg(
        F.count("*").alias("snapshots"), F.count_if(F.col("parkingCongestion") == FULL).alias("full_snapshots")
    )
    shares = hours.filter("full_snapshots > 0").withColumn("full_share", F.col("full_snapshots") / F.col("snapshots"))
    return shares.withColumn("rank", F.rank().over(Window.partitionBy(*LOT).orderBy(F.desc("full_share"))).cast("long"))


def parking_peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parking_peak_hours(raw_parking(read_table(spark, data_dir, "parking_polls")))


def with_hour(rows: DataFrame, minute: Column) -> DataFrame:
    """Add ``hour``, the start of the hour of a wall-clock ``minute``.

    The minute gets a column of its own, so that it is worked out once a row.
    """
    timed = rows.withColumn("minute", minute)
    return timed.withColumn("hour", F.timestamp_add("MINUTE", -F.minute("minute"), F.col("minute"))).drop("minute")


def flights_by_hour(flights: DataFrame) -> DataFrame:
    """Different flights, and late ones among them, per airport and scheduled hour."""
    late = (F.col("ETD") != 0) & (C.delay_minutes("STD", "ETD") >= LATE_MINUTES)
    rows = with_hour(flights.filter(F.col("UFID").isNotNull() & (F.col("STD") != 0)), C.departure_datetime("FLIGHT_DATE", "STD"))
    rows = rows.select(F.col("AIRPORT").alias("AIRPORT_CODE"), "hour", "UFID", F.coalesce(late, F.lit(False)).alias("late"))
    each = rows.filter("hour is not null").groupBy("AIRPORT_CODE", "hour", "UFID").agg(F.max("late").alias("late"))
    return each.groupBy("AIRPORT_CODE", "hour").agg(F.count("*").alias("flights"), F.count_if("late").alias("late_flights"))


def weather_by_hour(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature, wind and rain per airport and hour, in whole units; repeated rows count once."""
    rows = weather.join(stations.select("S", "AIRPORT_CODE").distinct(), "S").distinct()
    mean = lambda c: (F.avg(F.when(F.col(c) != MISSING, F.col(c))) / 10).alias(c)
    return with_hour(rows, C.packed_minute_ntz("TM")).filter("hour is not null").groupBy("AIRPORT_CODE", "hour").agg(mean("TA"), mean("WS10"), mean("RN"))


def parking_by_hour(polls: DataFrame) -> DataFrame:
    """Occupied share of all spaces per airport and hour, from lots with known counts."""
    code = F.when(F.col("airport_code") == "INT", "ICN").otherwise(F.col("airport_code"))
    taken = F.when(snapshot_wall_clock("datetm").isNotNull(), C.packed_minute_ntz(F.col("datetm").cast("string")))
    lots = with_hour(earliest_snapshots(parking_lots(polls)), taken).withColumn("AIRPORT_CODE", code)
    known = lots.filter("hour is not null and parkingOccupiedSpace is not null and parkingTotalSpace != 0")
    use = F.try_divide(F.sum("parkingOccupiedSpace").cast("double"), F.sum("parkingTotalSpace").cast("double"))
    return known.groupBy("AIRPORT_CODE", "hour").agg(use.alias("parking_use"))


def airport_hourly_overview(flights: DataFrame, weather: DataFrame, stations: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per airport with a weather station and hour of which anything is known.

    Each feed is summed to hours by itself, so only hourly rows meet.
    """
    parts = [flights_by_hour(flights), weather_by_hour(weather, stations), parking_by_hour(polls)]
    hours = parts[0]
    for part in parts[1:]:
        hours = hours.unionByName(part, allowMissingColumns=True)
    values = ["TA", "WS10", "RN", "parking_use"]
    hours = hours.join(stations.select("AIRPORT_CODE").distinct(), "AIRPORT_CODE", "left_semi")
    merged = hours.groupBy("AIRPORT_CODE", "hour").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("flights", "late_flights")), *(F.max(c).alias(c) for c in values)
    )
    return merged.filter((F.col("flights") > 0) | F.coalesce(*values).isNotNull())


def airport_hourly_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_hourly_overview(*(read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "station_airports", "parking_polls")))


SCHEDULED = ["sch_date", "airlineKorean", "startcity", "arrivalcity", "domesticStartTime"]


def schedule_adherence(schedule: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights that left as scheduled and the longest delay among them, per different departure.

    Flights name some cities in two forms around a slash, as schedules never
    do. A flight is offered under each form, which makes the match an equality
    of all five keys.
    """
    forms = lambda c: F.explode(F.array_distinct(F.concat(F.array(c), F.split(c, "/"))))
    left = flights.filter((F.col("IO") == "O") & (F.col("STD") != 0)).select(
        F.col("FLIGHT_DATE").alias("day"), F.col("AIRLINE_KOREAN").alias("airline"), F.col("STD").cast("double").alias("clock"), "UFID",
        F.when(F.col("ETD") != 0, C.delay_minutes("STD", "ETD")).alias("delay"), forms("BOARDING_KOR").alias("from"), "ARRIVED_KOR",
    )
    left = left.select("*", forms("ARRIVED_KOR").alias("to")).drop("ARRIVED_KOR")
    plan = schedule.select(*SCHEDULED).distinct()
    same = [
        C.date_text("sch_date") == F.col("day"), F.col("airlineKorean") == F.col("airline"), F.col("startcity") == F.col("from"),
        F.col("arrivalcity") == F.col("to"), decimal_number(F.col("domesticStartTime")) == F.col("clock"),
    ]
    return plan.join(left, same, "left").groupBy(*SCHEDULED).agg(F.count_distinct("UFID").alias("flights"), F.max("delay").alias("delay_minutes"))


def schedule_adherence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_adherence(domestic_schedule(read_table(spark, data_dir, "xml_pages")), read_table(spark, data_dir, "flight_records"))


# Remarks of flights that did not go as planned.
CANCELLED, DIVERTED = "결항", "회항"
# The worst of each measure: strong gusts, heavy rain, poor sight.
WORST_WEATHER = {"WS10_MAX": F.max, "RN": F.max, "L_VIS": F.min}


def weather_disruptions(flights: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Late, cancelled and diverted flights per airport, measure and tenth of its values.

    A flight has the worst weather of its scheduled hour. Equal values share a
    tenth, so some tenths may be missing. Flights are summed per value before
    they are ordered, so no task sees all flights of an airport.
    """
    scheduled = C.departure_minute("FLIGHT_DATE", "STD")
    late = (F.col("ETD") != 0) & (C.delay_minutes("STD", "ETD") >= LATE_MINUTES)
    went = lambda condition, name: F.max(F.coalesce(condition, F.lit(False)).cast("long")).alias(name)
    each = flights.filter((F.col("STD") != 0) & scheduled.isNotNull()).groupBy("UFID", "AIRPORT", "FLIGHT_DATE", "STD").agg(
        went(late, "late"), went(F.col("RMK_KOR") == CANCELLED, "cancelled"), went(F.col("RMK_KOR") == DIVERTED, "diverted")
    )
    each = each.select(F.col("AIRPORT").alias("AIRPORT_CODE"), F.floor(scheduled / 60).alias("hour"), "late", "cancelled", "diverted")
    minute = C.packed_minute_number("TM")
    known = lambda m: F.when((F.col(m) != MISSING) & ~F.isnan(m), F.col(m))
    hours = weather_with_station(weather, stations).filter(minute.isNotNull()).groupBy("AIRPORT_CODE", F.floor(minute / 60).alias("hour")).agg(
        *[worst(known(m)).alias(m) for m, worst in WORST_WEATHER.items()]
    )
    met = each.join(hours, ["AIRPORT_CODE", "hour"]).unpivot(["AIRPORT_CODE", "late", "cancelled", "diverted"], list(WORST_WEATHER), "measure", "value")
    counts = ["flights", "late", "cancelled", "diverted"]
    keys = ["AIRPORT_CODE", "measure"]
    values = met.filter("value is not null").withColumn("flights", F.lit(1)).groupBy(*keys, "value").agg(*[F.sum(c).alias(c) for c in counts])
    every = Window.partitionBy(*keys)
    upto, n = F.sum("flights").over(every.orderBy("value")), F.sum("flights").over(every)
    tenths = values.withColumn("upto", 10 * upto).withColumn("n", n).withColumn("tenth", F.expr("(upto + n - 1) div n"))
    return tenths.groupBy(*keys, "tenth").agg(F.min("value").alias("lowest"), F.max("value").alias("highest"), *[F.sum(c).alias(c) for c in counts])


def weather_disruptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_disruptions(*(read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "station_airports")))


_SQL_VALID = "({x} BETWEEN 0 AND 2359 AND {x} % 100 <= 59)"
_SQL_MINUTES = "({x} // 100 * 60 + {x} % 100)"
WEATHER_DISRUPTIONS_SQL = f"""
WITH each AS (
  SELECT AIRPORT, CAST(FLIGHT_DATE AS TIMESTAMP) + to_hours(STD // 100) AS hour,
         max(CASE WHEN ETD <> 0 AND {_SQL_VALID.format(x='ETD')}
                       AND {_SQL_MINUTES.format(x='ETD')} - {_SQL_MINUTES.format(x='STD')} >= 30 THEN 1 ELSE 0 END) AS late,
         max(CASE WHEN RMK_KOR = '결항' THEN 1 ELSE 0 END) AS cancelled, max(CASE WHEN RMK_KOR = '회항' THEN 1 ELSE 0 END) AS diverted
  FROM flight_records WHERE STD <> 0 AND {_SQL_VALID.format(x='STD')} AND FLIGHT_DATE IS NOT NULL
  GROUP BY UFID, AIRPORT, FLIGHT_DATE, STD),
minutes AS (
  SELECT s.AIRPORT_CODE, w.*, CASE WHEN regexp_full_match(substr(TM, 1, 12), '[0-9]{{12}}')
                                   THEN date_trunc('hour', try_strptime(substr(TM, 1, 12), '%Y%m%d%H%M')) END AS hour
  FROM weather_obs w JOIN station_airports s ON w.S = s.S),
hours AS (
  SELECT AIRPORT_CODE, hour, max(nullif(WS10_MAX, -999)) AS WS10_MAX, max(nullif(RN, -999)) AS RN, min(nullif(L_VIS, -999)) AS L_VIS
  FROM minutes WHERE hour IS NOT NULL GROUP BY ALL),
met AS (
  UNPIVOT (SELECT AIRPORT_CODE, late, cancelled, diverted, WS10_MAX, RN, L_VIS
           FROM each e JOIN hours h ON e.AIRPORT = h.AIRPORT_CODE AND e.hour = h.hour)
  ON WS10_MAX, RN, L_VIS INTO NAME measure VALUE value),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY AIRPORT_CODE, measure ORDER BY value) AS k, count(*) OVER (PARTITION BY AIRPORT_CODE, measure) AS n FROM met)
SELECT AIRPORT_CODE, measure, (10 * k + n - 1) // n AS tenth, min(value) AS lowest, max(value) AS highest, count(*) AS flights,
       CAST(sum(late) AS BIGINT) AS late, CAST(sum(cancelled) AS BIGINT) AS cancelled, CAST(sum(diverted) AS BIGINT) AS diverted
FROM ranked GROUP BY ALL
"""


def lot_snapshots(polls: DataFrame) -> DataFrame:
    """Snapshots with known counts: airport code, lot, ``taken`` (wall clock) and free spaces."""
    code = F.when(F.col("airport_code") == "INT", "ICN").otherwise(F.col("airport_code"))
    left = F.col("parkingTotalSpace") - F.col("parkingOccupiedSpace")
    free = F.when(left.isNotNull(), F.greatest(left, F.lit(0)))
    rows = earliest_snapshots(parking_lots(polls)).select(code.alias("AIRPORT"), *LOT, snapshot_wall_clock("datetm").alias("taken"), free.alias("free"))
    return rows.filter(F.col("taken").isNotNull() & F.col("free").isNotNull())


def parking_at_departure(flights: DataFrame, stations: DataFrame, polls: DataFrame, lead: int = 120) -> DataFrame:
    """Spaces free in all lots of a flight's airport ``lead`` minutes before it leaves.

    Each lot counts with its latest snapshot by then, however old. The question is
    asked once per airport, lot and minute, and not per flight, and the answers
    come from one pass over each lot's snapshots in order.
    """
    departure = C.departure_datetime("FLIGHT_DATE", "STD")
    own = flights.filter((F.col("IO") == "O") & (F.col("STD") != 0)).join(stations.select(F.col("AIRPORT_CODE").alias("AIRPORT")).distinct(), "AIRPORT", "left_semi")
    own = own.select("UFID", "AIRPORT", departure.alias("departure")).filter("departure is not null").distinct()
    own = own.withColumn("asked", F.timestamp_add("MINUTE", F.lit(-lead), F.col("departure")))
    snapshots = lot_snapshots(polls)
    questions = own.select("AIRPORT", "asked").distinct().join(snapshots.select("AIRPORT", *LOT).distinct(), "AIRPORT")
    state = F.struct("taken", "free")
    # At the same time a snapshot comes before a question.
    rows = snapshots.select("AIRPORT", *LOT, F.col("taken").alias("at"), F.lit(0).alias("is_question"), state.alias("state")).unionAll(
        questions.select("AIRPORT", *LOT, F.col("asked"), F.lit(1), F.lit(None))
    )
    order = Window.partitionBy("AIRPORT", *LOT).orderBy("at", "is_question")
    seen = rows.withColumn("state", F.last("state", ignorenulls=True).over(order)).filter("is_question = 1 and state is not null")
    answers = seen.groupBy("AIRPORT", F.col("at").alias("asked")).agg(
        F.count("*").alias("lots"), F.sum("state.free").alias("free_spaces"), F.min("state.taken").alias("oldest_snapshot")
    )
    return own.join(answers, ["AIRPORT", "asked"], "left").select(
        "UFID", "AIRPORT", "departure", F.coalesce("lots", F.lit(0)).alias("lots"), "free_spaces", "oldest_snapshot"
    )


def parking_at_departure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parking_at_departure(*(read_table(spark, data_dir, t) for t in ("flight_records", "station_airports", "parking_polls")))
