"""Analytics over the raw flight, weather and station tables.

* ``flight_delays``: the raw flight table with its delay filled in.
* ``flight_clock_fields``: every clock-derived field side by side.
* ``hub_weather_minutes``: hub observations per minute in whole units.
* ``scheduled_minute_join`` / ``delayed_30m_weather``: flights matched to the
  weather at their scheduled minute, and the delayed-departure report.
* ``lookback_interval_join`` / ``flight_weather``: flights with every
  observation of the 30 minutes before departure.
* ``airline_weather_corr`` / ``airline_weather_regr``: per-airline statistics
  of delay against weather, over the published ``flight_weather`` in the
  daily refresh, or from the moments of each side when run alone.
* ``weather_daily_compaction``: the minute table rewritten one file per day.

Each ``*_job(spark, data_dir)`` reads the tables, runs the steps a scheduled
refresh runs (snapshots, table replacement) and returns the published table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.functions import clocks as C
from airlake.functions.weather import whole_unit_weather
from airlake.operators.filters import sentinel_to_null
from airlake.operators.joins import (
    lookback_interval_join as _interval_join,
    lookback_order,
    lookback_tables,
    scheduled_minute_join as _minute_join,
    station_lookup,
    weather_with_station,
)
from airlake.operators.pair_stats import daily_pair_sums, merged_moments, pair_correlation
from airlake.operators.stats import fit_ols, grouped_correlation, grouped_ols, nonfinite_to_text
from airlake.sinks.files import write_parquet_partitions, write_snapshot, write_snapshot_tables, writer_tasks
from airlake.sinks.versions import write_version
from airlake.sources.tables import read_table, spread
from airlake.warehouse import warehouse_for

WEATHER_MEASURES_FOR_DELAY = ["TA", "HM", "PA", "WS10"]


def _today() -> str:
    return _dt.date.today().isoformat()


# ---------------------------------------------------------------- flight_delays

def flight_delays(flights: DataFrame) -> DataFrame:
    """Raw flight rows with DELAY_TIME = scheduled minus estimated minutes, last."""
    cols = [c for c in schemas.FLIGHT_RECORDS.fieldNames() if c != "DELAY_TIME"]
    return flights.select(*cols, C.delay_sched_minus_est("STD", "ETD").alias("DELAY_TIME"))


FLIGHT_DELAYS_SQL = """
SELECT AIRLINE_KOREAN, AIRPORT, ARRIVED_KOR, BOARDING_KOR, FLIGHT_DATE, IO, LINE, RMK_KOR,
       STD, ETD, UFID, target_airport,
       CASE WHEN STD = 0 OR ETD = 0 THEN 0.0
            ELSE CAST(((STD - STD % 100) // 100 * 60 + STD % 100)
                    - ((ETD - ETD % 100) // 100 * 60 + ETD % 100) AS DOUBLE) END AS DELAY_TIME
FROM flight_records
"""


def flight_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the analytics flight table from the raw one, replacing it."""
    out = flight_delays(read_table(spark, data_dir, "flight_records"))
    return write_version(out, warehouse_for(spark, data_dir).analytics("flight_data"))


# ---------------------------------------------------------- flight_clock_fields

def flight_clock_fields(flights: DataFrame) -> DataFrame:
    """The three delay definitions, the delay band and both departure times."""
    dm = C.delay_minutes("STD", "ETD")
    return flights.select(
        "UFID", "target_airport", "STD", "ETD",
        C.delay_sched_minus_est("STD", "ETD").alias("delay_sched_minus_est"),
        dm.alias("delay_minutes"),
        C.delay_hhmm_diff("STD", "ETD").alias("delay_hhmm_diff"),
        C.delay_category(dm).alias("delay_category"),
        C.departure_datetime("FLIGHT_DATE", "ETD").alias("departure_datetime"),
        C.route_etd("UFID", "ETD").alias("route_etd"),
    )


_VALID = "({x} BETWEEN 0 AND 2359 AND {x} % 100 <= 59)"
_MINS = "(({x} - {x} % 100) // 100 * 60 + {x} % 100)"

FLIGHT_CLOCK_FIELDS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN {_VALID.format(x='STD')} AND {_VALID.format(x='ETD')}
                 THEN {_MINS.format(x='ETD')} - {_MINS.format(x='STD')} END AS dm
  FROM flight_records
)
SELECT UFID, target_airport, STD, ETD,
       CASE WHEN STD = 0 OR ETD = 0 THEN 0.0
            ELSE CAST({_MINS.format(x='STD')} - {_MINS.format(x='ETD')} AS DOUBLE) END
         AS delay_sched_minus_est,
       dm AS delay_minutes,
       ETD - STD AS delay_hhmm_diff,
       CASE WHEN dm IS NULL THEN 'Unknown' WHEN dm < 0 THEN '~0' WHEN dm <= 10 THEN '0~10'
            WHEN dm <= 20 THEN '10~20' WHEN dm <= 30 THEN '20~30' ELSE '30~' END AS delay_category,
       CASE WHEN {_VALID.format(x='ETD')}
            THEN CAST(FLIGHT_DATE AS TIMESTAMP) + to_minutes(CAST({_MINS.format(x='ETD')} AS BIGINT)) END
         AS departure_datetime,
       CASE WHEN {_VALID.format(x='ETD')} AND regexp_full_match(substr(UFID, 1, 8), '[0-9]{{8}}')
            THEN try_strptime(substr(UFID, 1, 8) || lpad(CAST(ETD AS VARCHAR), 4, '0'), '%Y%m%d%H%M')
                 AT TIME ZONE 'UTC' END AS route_etd
FROM f
"""


def flight_clock_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_clock_fields(read_table(spark, data_dir, "flight_records"))


# ---------------------------------------------------------- hub_weather_minutes

def hub_weather_minutes(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations of stations in the dimension, with airport, in whole units."""
    w = weather_with_station(weather, stations)
    return w.select(
        "S", "AIRPORT_NAME", "AIRPORT_CODE",
        C.packed_minute_ntz("TM").alias("weather_minute"),
        *whole_unit_weather(),
    )


_TM_MINUTE = (
    "CASE WHEN regexp_full_match(substr({t}, 1, 12), '[0-9]{{12}}') "
    "THEN try_strptime(substr({t}, 1, 12), '%Y%m%d%H%M') END"
)

HUB_WEATHER_MINUTES_SQL = f"""
SELECT w.S, s.AIRPORT_NAME, s.AIRPORT_CODE, {_TM_MINUTE.format(t='w.TM')} AS weather_minute,
       w.WS10 / 10 AS WS10, w.HM AS HM, w.PA / 10 AS PA, w.TA / 10 AS TA, w.RN / 10 AS RN
FROM weather_obs w JOIN station_airports s ON w.S = s.S
"""


def hub_weather_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_weather_minutes(
        read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "station_airports")
    )


# ------------------------------------------------- scheduled minute / 30m report

def scheduled_minute_pairs(flights: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (flight row, observation row) pair at the flight's scheduled minute."""
    w = weather_with_station(
        weather.select("S", "TM", "WS10", "HM", "PA", "TA", "RN"), stations
    )
    return _minute_join(flights, w)


def scheduled_minute_join(flights: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    j = scheduled_minute_pairs(
        flights.select("UFID", "target_airport", "BOARDING_KOR", "STD", "ETD", "FLIGHT_DATE"),
        weather, stations,
    )
    return j.select("f.UFID", "f.target_airport", "f.BOARDING_KOR", "f.STD", "f.ETD", "w.S", "w.TM")


_MINUTE_JOIN_SQL = """
FROM flight_records f
JOIN (SELECT w.*, s.AIRPORT_NAME, s.AIRPORT_CODE
      FROM weather_obs w JOIN station_airports s ON w.S = s.S) w
  ON left(w.AIRPORT_NAME, 2) = right(f.BOARDING_KOR, 2)
 AND TRY_CAST(substr(w.TM, 1, 4) AS BIGINT) = year(f.FLIGHT_DATE)
 AND TRY_CAST(substr(w.TM, 5, 2) AS BIGINT) = month(f.FLIGHT_DATE)
 AND TRY_CAST(substr(w.TM, 7, 2) AS BIGINT) = day(f.FLIGHT_DATE)
 AND TRY_CAST(substr(w.TM, 9, 4) AS BIGINT) = f.STD
"""

SCHEDULED_MINUTE_JOIN_SQL = (
    "SELECT f.UFID, f.target_airport, f.BOARDING_KOR, f.STD, f.ETD, w.S, w.TM " + _MINUTE_JOIN_SQL
)


def scheduled_minute_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled_minute_join(
        read_table(spark, data_dir, "flight_records"),
        read_table(spark, data_dir, "weather_obs"),
        read_table(spark, data_dir, "station_airports"),
    )


def delay_report_order() -> list:
    """Report order: airport, delay descending, scheduled minute; the weather
    values only break ties, so the order is the same on every run."""
    ties = [F.col(c).asc_nulls_first() for c in ("WS10", "HM", "PA", "TA", "RN")]
    return [
        F.col("DEPARTURE_AP").asc_nulls_first(), F.col("DELAY_TIME").desc_nulls_last(),
        F.col("STD").asc_nulls_first(), *ties,
    ]


def delayed_30m_weather(
    flights: DataFrame, weather: DataFrame, stations: DataFrame, threshold: int = 30
) -> DataFrame:
    """Departures whose packed clocks differ by ``threshold`` or more, with the
    weather at the scheduled minute; distinct rows, in report order."""
    late = flights.select("BOARDING_KOR", "FLIGHT_DATE", "STD", "ETD").filter(
        C.delay_hhmm_diff("STD", "ETD") >= threshold
    )
    j = scheduled_minute_pairs(late, weather, stations)
    out = j.select(
        C.packed_minute_ntz("w.TM").alias("STD"),
        F.col("f.BOARDING_KOR").alias("DEPARTURE_AP"),
        C.delay_hhmm_diff("f.STD", "f.ETD").alias("DELAY_TIME"),
        *whole_unit_weather("w."),
    ).distinct()
    return out.orderBy(*delay_report_order())


DELAYED_30M_WEATHER_SQL = f"""
SELECT DISTINCT {_TM_MINUTE.format(t='w.TM')} AS STD, f.BOARDING_KOR AS DEPARTURE_AP,
       f.ETD - f.STD AS DELAY_TIME, w.WS10 / 10 AS WS10, w.HM AS HM, w.PA / 10 AS PA,
       w.TA / 10 AS TA, w.RN / 10 AS RN
{_MINUTE_JOIN_SQL}
WHERE f.ETD - f.STD >= 30
ORDER BY DEPARTURE_AP ASC NULLS FIRST, DELAY_TIME DESC NULLS LAST, STD ASC NULLS FIRST,
         WS10 ASC NULLS FIRST, HM ASC NULLS FIRST, PA ASC NULLS FIRST, TA ASC NULLS FIRST, RN ASC NULLS FIRST
"""


def delayed_30m_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the delayed-departure report table, written in report order."""
    wh = warehouse_for(spark, data_dir)
    out = delayed_30m_weather(
        read_table(spark, data_dir, "flight_records"),
        read_table(spark, data_dir, "weather_obs"),
        read_table(spark, data_dir, "station_airports"),
    )
    return write_version(out, wh.analytics("up_30m_with_weather")).orderBy(*delay_report_order())


# ------------------------------------------------------- look-back interval join

LOOKBACK_MINUTES = 30


def lookback_pairs(
    flights: DataFrame, stations: DataFrame, weather: DataFrame, lookback: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Each flight row with every observation at its airport's station from
    ``lookback`` minutes before its estimated departure up to it."""
    f, w = with_departure_minute(flights, stations), with_observed_minute(weather)
    return _interval_join(f, w, ["S"], "_dep", "_obs", lookback)


def with_departure_minute(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Flights with their airport's station ``S`` and the minute ``_dep`` of their estimated departure."""
    return station_lookup(flights, stations, "AIRPORT", how="inner").withColumn("_dep", C.departure_minute("FLIGHT_DATE", "ETD"))


def with_observed_minute(weather: DataFrame) -> DataFrame:
    return weather.withColumn("_obs", C.packed_minute_number("TM"))


def lookback_interval_join(flights: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Pairs with departure and observation minute as timestamps.

    Per-row values are computed before the join, on each side, so the pair
    rows only carry columns.
    """
    f = flights.select("UFID", "target_airport", "AIRPORT", "FLIGHT_DATE", "ETD").withColumn(
        "departure", C.departure_datetime("FLIGHT_DATE", "ETD")
    )
    w = weather.select("S", "TM").withColumn("weather_minute", C.packed_minute_ntz("TM"))
    j = lookback_pairs(f, stations, w)
    return j.select(
        "l.UFID", "l.target_airport", "l.AIRPORT", "l.departure", "l.S", "r.TM", "r.weather_minute"
    )


_DEP = (
    "CASE WHEN {v} THEN CAST(f.FLIGHT_DATE AS TIMESTAMP) + to_minutes(CAST({m} AS BIGINT)) END"
).format(v=_VALID.format(x="f.ETD"), m=_MINS.format(x="f.ETD"))

_LOOKBACK_FROM_SQL = f"""
FROM (SELECT f.*, s.S, {_DEP} AS departure
      FROM flight_records f JOIN station_airports s ON s.AIRPORT_CODE = f.AIRPORT) f
JOIN (SELECT w.*, {_TM_MINUTE.format(t='w.TM')} AS weather_minute FROM weather_obs w) w
  ON f.S = w.S AND w.weather_minute BETWEEN f.departure - INTERVAL 30 MINUTE AND f.departure
"""

LOOKBACK_INTERVAL_JOIN_SQL = (
    "SELECT f.UFID, f.target_airport, f.AIRPORT, f.departure, f.S, w.TM, w.weather_minute "
    + _LOOKBACK_FROM_SQL
)


def lookback_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flights, stations and the observations that any flight can meet.

    The observations are written first, as Spark broadcasts a side whose size
    it knows to be small. Flights are spread, because each makes many rows.
    """
    stations = read_table(spark, data_dir, "station_airports")
    path = warehouse_for(spark, data_dir).stage("station_weather")
    station_weather(read_table(spark, data_dir, "weather_obs"), stations).write.mode("overwrite").parquet(path)
    weather = spark.read.schema(schemas.WEATHER_OBS).parquet(path)
    return spread(read_table(spark, data_dir, "flight_records")), stations, weather


def station_weather(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """The observations of stations that serve an airport."""
    return weather.join(stations.filter(F.col("AIRPORT_CODE").isNotNull()), "S", "left_semi")


def lookback_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookback_interval_join(*lookback_inputs(spark, data_dir))


# --------------------------------------------------------------- flight_weather

def named_airline_delays(flights: DataFrame) -> DataFrame:
    """Delay minutes of the flights whose airline is known."""
    return flights.filter(sentinel_to_null("AIRLINE_KOREAN").isNotNull()).select(
        "AIRLINE_KOREAN", "AIRPORT", "FLIGHT_DATE", "ETD", C.delay_minutes("STD", "ETD").alias("DELAY_TIME")
    )


def flight_weather(flights: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Flight and observation pairs with delay minutes and band, for statistics.

    Pairs whose airline is null or the text ``nan`` are dropped. The delay and
    its band depend only on the flight and the minute only on the
    observation, so both are computed before the join.
    """
    return flight_weather_columns(lookback_pairs(banded_delays(flights), stations, timed_weather(weather)))


def banded_delays(flights: DataFrame) -> DataFrame:
    return named_airline_delays(flights).withColumn("DELAY_CATEGORY", C.delay_category("DELAY_TIME"))


def timed_weather(weather: DataFrame) -> DataFrame:
    return weather.select("S", "TM", "WS10", "HM", "PA", "TA").withColumn("_tm", C.packed_minute_ntz("TM"))


def flight_weather_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "l.DELAY_CATEGORY", "l.DELAY_TIME", "r.WS10", "r.HM", "r.PA", "r.TA", "l.AIRLINE_KOREAN",
        F.col("r._tm").alias("TM"),
    )


# Columns of flight_weather that come from the flight.
FLIGHT_SIDE = ("AIRLINE_KOREAN", "DELAY_TIME", "DELAY_CATEGORY")

FLIGHT_WEATHER_SQL = f"""
SELECT CASE WHEN dm IS NULL THEN 'Unknown' WHEN dm < 0 THEN '~0' WHEN dm <= 10 THEN '0~10'
            WHEN dm <= 20 THEN '10~20' WHEN dm <= 30 THEN '20~30' ELSE '30~' END AS DELAY_CATEGORY,
       dm AS DELAY_TIME, WS10, HM, PA, TA, AIRLINE_KOREAN, TM
FROM (
  SELECT CASE WHEN {_VALID.format(x='f.STD')} AND {_VALID.format(x='f.ETD')}
              THEN {_MINS.format(x='f.ETD')} - {_MINS.format(x='f.STD')} END AS dm,
         w.WS10, w.HM, w.PA, w.TA, f.AIRLINE_KOREAN, w.weather_minute AS TM
  {_LOOKBACK_FROM_SQL}
  WHERE f.AIRLINE_KOREAN IS NOT NULL AND f.AIRLINE_KOREAN <> 'nan'
)
"""


def publish_flight_weather(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Write the dated flight_weather snapshot, replace the table from it and
    return the table, which both statistics jobs read.

    The rows are those of :func:`flight_weather`. A flight makes some thirty of
    them, so the tasks that write them also make them.
    """
    wh = warehouse_for(spark, data_dir)
    flights, stations, weather = _delay_tables(spark, data_dir)
    schema = flight_weather(flights, stations, weather).schema
    named = with_departure_minute(banded_delays(flights), stations).select("S", "_dep", *FLIGHT_SIDE)
    seen = with_observed_minute(timed_weather(station_weather(weather, stations))).drop("TM")
    rows = lookback_order(named, seen, "S", "_dep", "_obs", LOOKBACK_MINUTES, writer_tasks(spark))
    columns = [("_tm" if name == "TM" else name, name) for name in schema.fieldNames()]
    pairs = lookback_tables(columns, FLIGHT_SIDE, "S", LOOKBACK_MINUTES)
    snap = write_snapshot_tables(rows, pairs, schema, wh.snapshots("flight_weather"), run_date or _today())
    return write_version(spark.read.schema(schema).parquet(snap), wh.analytics("flight_weather"), snap)


def flight_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_flight_weather(spark, data_dir)


# ------------------------------------------------------------------- statistics

def airline_weather_corr(flight_weather_rows: DataFrame) -> DataFrame:
    """Per airline, Pearson r of DELAY_TIME with TA, HM, PA and WS10."""
    return grouped_correlation(
        flight_weather_rows, "AIRLINE_KOREAN", "DELAY_TIME", WEATHER_MEASURES_FOR_DELAY
    ).select("AIRLINE_KOREAN", *WEATHER_MEASURES_FOR_DELAY)


def _corr_sql(m: str) -> str:
    return (
        f"CASE WHEN regr_sxx(DELAY_TIME, {m}) > 0 AND regr_syy(DELAY_TIME, {m}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy(DELAY_TIME, {m}) / "
        f"sqrt(regr_sxx(DELAY_TIME, {m}) * regr_syy(DELAY_TIME, {m})))) END AS {m}"
    )


AIRLINE_WEATHER_CORR_SQL = (
    "SELECT AIRLINE_KOREAN, "
    + ", ".join(_corr_sql(m) for m in WEATHER_MEASURES_FOR_DELAY)
    + f" FROM ({FLIGHT_WEATHER_SQL}) GROUP BY AIRLINE_KOREAN"
)


def airline_weather_regr(flight_weather_rows: DataFrame) -> DataFrame:
    """Per airline OLS of DELAY_TIME on const, TA, HM, PA, WS10 with inference."""
    return grouped_ols(
        flight_weather_rows, "AIRLINE_KOREAN", "DELAY_TIME", WEATHER_MEASURES_FOR_DELAY
    )


# Usual values, near which sums keep their precision.
USUAL_WEATHER = {"TA": 200.0, "HM": 70.0, "PA": 10100.0, "WS10": 35.0}
# Correlations use the pairs that hold one measure, the regression those that hold all.
SINGLE_MEASURES = {m: [m] for m in WEATHER_MEASURES_FOR_DELAY}
ALL_MEASURES = {"all": WEATHER_MEASURES_FOR_DELAY}


def delay_weather_sums(
    flights: DataFrame, stations: DataFrame, weather: DataFrame, sets: dict[str, list[str]], lookback: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Per ``day`` of departure and airline, sums of delay and weather over the rows of :func:`flight_weather`.

    A day needs its own flights, and the weather of the day and the last minutes before it.
    """
    f = station_lookup(named_airline_delays(flights), stations, "AIRPORT", how="inner").withColumn(
        "_minute", C.departure_minute("FLIGHT_DATE", "ETD")
    )
    seen = station_weather(weather, stations).withColumn("_minute", C.packed_minute_number("TM"))
    return daily_pair_sums(
        f.filter(F.col("_minute").isNotNull()), seen.filter(F.col("_minute").isNotNull()),
        "S", "_minute", lookback, "AIRLINE_KOREAN", "DELAY_TIME", sets, USUAL_WEATHER,
    )


def corr_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`airline_weather_corr` from the sums of any days."""
    moments = merged_moments(sums, "AIRLINE_KOREAN", "DELAY_TIME", SINGLE_MEASURES, USUAL_WEATHER)
    return pair_correlation(moments, "AIRLINE_KOREAN", "DELAY_TIME", WEATHER_MEASURES_FOR_DELAY)


def regr_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`airline_weather_regr` from the sums of any days."""
    moments = merged_moments(sums, "AIRLINE_KOREAN", "DELAY_TIME", ALL_MEASURES, USUAL_WEATHER)
    complete = moments.select("AIRLINE_KOREAN", "all.*").filter(F.col("n") > 0)
    return fit_ols(complete, "AIRLINE_KOREAN", "DELAY_TIME", WEATHER_MEASURES_FOR_DELAY)


def delay_weather_corr(flights: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """:func:`airline_weather_corr` without the pairs."""
    return corr_of_sums(delay_weather_sums(flights, stations, weather, SINGLE_MEASURES))


def delay_weather_regr(flights: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """:func:`airline_weather_regr` without the pairs."""
    return regr_of_sums(delay_weather_sums(flights, stations, weather, ALL_MEASURES))


def rows_for_days(flights: DataFrame, weather: DataFrame, first: _dt.date, last: _dt.date) -> tuple[DataFrame, DataFrame]:
    """The flights of some days, and the weather that they can meet; both filters reach the scans."""
    before = _dt.datetime.combine(first, _dt.time()) - _dt.timedelta(minutes=LOOKBACK_MINUTES)
    after = last + _dt.timedelta(days=1)
    return (
        flights.filter(F.col("FLIGHT_DATE").between(F.lit(first), F.lit(last))),
        weather.filter((F.col("TM") >= f"{before:%Y%m%d%H%M}") & (F.col("TM") < f"{after:%Y%m%d}")),
    )


def add_days(spark: SparkSession, data_dir: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Put the sums of some days into the stored ones, in place of the same days, and return all that are stored."""
    flights, stations, weather = _delay_tables(spark, data_dir)
    flights, weather = rows_for_days(flights, weather, first, last)
    sums = delay_weather_sums(flights, stations, weather, SINGLE_MEASURES | ALL_MEASURES)
    path = warehouse_for(spark, data_dir).stage("delay_weather_sums")
    write_parquet_partitions(sums, path, ["day"])
    return spark.read.schema(T.StructType([*(f for f in sums.schema if f.name != "day"), sums.schema["day"]])).parquet(path)


def airline_weather_daily_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Daily run of the statistics: correlations per airline over all days, reading only the new day's rows.

    ``run_date`` is the day to add or replace. Without one, it is the latest day
    with flights, and the days before are stored first.
    """
    if run_date:
        day = _dt.date.fromisoformat(run_date)
    else:
        first, day = read_table(spark, data_dir, "flight_records").agg(F.min("FLIGHT_DATE"), F.max("FLIGHT_DATE")).first()
        day = day or _dt.date(1970, 1, 1)
        if first and first < day:
            add_days(spark, data_dir, first, day - _dt.timedelta(days=1))
    sums = add_days(spark, data_dir, day, day)
    _publish(spark, regr_of_sums(sums), data_dir, "airline_weather_regr", day.isoformat())
    return _publish(spark, corr_of_sums(sums), data_dir, "airline_weather_corr", day.isoformat())


def _publish(spark: SparkSession, df: DataFrame, data_dir: str, table: str, run_date: str | None) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    snap = write_snapshot(df, wh.snapshots(table), run_date or _today())
    return write_version(spark.read.schema(df.schema).parquet(snap), wh.analytics(table), snap)


def flight_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight_weather rows as a plan over the raw tables (not written)."""
    return flight_weather(*lookback_inputs(spark, data_dir))


def _delay_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ("flight_records", "station_airports", "weather_obs")]


def airline_weather_corr_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Correlation table: dated snapshot, then table replacement.

    ``pairs`` is the published flight_weather table when the daily refresh
    runs; alone, the job makes no pairs.
    """
    out = airline_weather_corr(pairs) if pairs is not None else delay_weather_corr(*_delay_tables(spark, data_dir))
    return _publish(spark, out, data_dir, "airline_weather_corr", run_date)


def airline_weather_regr_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Regression table: dated snapshot, then table replacement (see corr)."""
    out = airline_weather_regr(pairs) if pairs is not None else delay_weather_regr(*_delay_tables(spark, data_dir))
    return _publish(spark, out, data_dir, "airline_weather_regr", run_date)


def airline_weather_regr_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression table rendered as text: inf for infinities, null text for missing."""
    return nonfinite_to_text(airline_weather_regr_job(spark, data_dir))


# ---------------------------------------------------------- daily compaction

def with_weather_day(weather: DataFrame) -> DataFrame:
    """Every observation with dt, the Korean day spelled by TM characters 1-8."""
    return weather.withColumn("dt", C.packed_date("TM"))


def weather_daily_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the minute table as exactly one Parquet file per day.

    Dynamic partition overwrite: rewriting one day leaves the others as they are.
    """
    wh = warehouse_for(spark, data_dir)
    path = wh.stage("weather_infor_daily")
    out = with_weather_day(read_table(spark, data_dir, "weather_obs"))
    write_parquet_partitions(out, path, ["dt"], one_file_per_partition=True)
    return spark.read.schema(WEATHER_DAILY_SCHEMA).parquet(path)


WEATHER_DAILY_SCHEMA = T.StructType(
    [*schemas.WEATHER_OBS.fields, T.StructField("dt", T.DateType(), True)]
)


WEATHER_DAILY_COMPACTION_SQL = """
SELECT *, CASE WHEN regexp_full_match(substr(TM, 1, 8), '[0-9]{8}')
               THEN CAST(try_strptime(substr(TM, 1, 8), '%Y%m%d') AS DATE) END AS dt
FROM weather_obs
"""
