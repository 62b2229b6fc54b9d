"""How likely each flight is to be late, from what is known before it is due.

A logistic regression reads the airline, airport, direction, line, weekday and
scheduled hour, and the wind and rain of the hour before. Flights alike in all
of these are counted first, so training reads a table whose size depends on
how many such combinations there are, not on the number of flights. Each
flight is scored by a model of the other folds. One more model, of all
flights, is kept for flights still to come.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import clocks as C
from airlake.plans.operations import LATE_MINUTES, weather_by_hour, with_hour
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

FOLDS = 3
KNOWN = ["AIRLINE_KOREAN", "AIRPORT", "IO", "LINE"]
FEATURES = [*KNOWN, "weekday", "due_hour", "wind", "rain"]
# How firmly effects are held near zero, in flights' worth of evidence.
CAUTION = 20.0


def known_before(flights: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """``FEATURES`` as text for flight rows with a scheduled clock, beside their columns; what is missing is ''."""
    hourly = weather_by_hour(weather, stations).select(
        F.col("AIRPORT_CODE").alias("AIRPORT"), F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"),
        F.least(F.round("WS10"), F.lit(15)).cast("int").alias("wind"), (F.col("RN") > 0).alias("rain"),
    )
    rows = with_hour(flights, C.departure_datetime("FLIGHT_DATE", "STD")).join(hourly, ["AIRPORT", "hour"], "left")
    rows = rows.withColumns({"weekday": F.weekday("FLIGHT_DATE"), "due_hour": C.clock_hour("STD")})
    return rows.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FEATURES}).drop("hour")


def flights_with_outcome(flights: DataFrame) -> DataFrame:
    """One row per flight with both clocks: what was known of it, and whether any of its rows was late."""
    timed = flights.filter(C.valid_clock("STD") & C.valid_clock("ETD") & (F.col("STD") != 0) & (F.col("ETD") != 0))
    known = F.min(F.struct("STD", "FLIGHT_DATE", *KNOWN)).alias("known")
    late = F.max(C.delay_minutes("STD", "ETD") >= LATE_MINUTES).alias("late")
    return timed.groupBy("UFID").agg(known, late).select("UFID", "late", "known.*")


def fit_delay_model(counts: DataFrame) -> PipelineModel:
    """A model of ``FEATURES`` from rows of ``late`` and ``flights``, their number.

    Half a late and half a punctual flight of no known features are added, so
    that any table can be fitted.
    """
    spark = counts.sparkSession
    prior = spark.createDataFrame([(*[""] * len(FEATURES), late, 0.5) for late in (0.0, 1.0)], [*FEATURES, "label", "flights"])
    rows = counts.select(*FEATURES, F.col("late").cast("double").alias("label"), F.col("flights").cast("double")).unionByName(prior)
    total = rows.agg(F.sum("flights")).first()[0]
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 14)
    regression = LogisticRegression(weightCol="flights", regParam=CAUTION / total, standardization=False, maxIter=50, tol=1e-4)
    return PipelineModel([hasher, regression.fit(hasher.transform(rows))])


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``probability``, the chance of being late, to rows with ``FEATURES``."""
    scored = model.transform(flights).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "prediction")


def delay_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its outcome and the chance of it that other flights suggest; keeps a model of all flights."""
    folder = f"{warehouse_for(spark, data_dir).path('models', 'delay_risk')}/{uuid.uuid4().hex}"
    flights, weather, stations = (read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "station_airports"))
    rows = known_before(flights_with_outcome(flights), weather, stations)
    rows = rows.select("UFID", "late", *FEATURES, F.pmod(F.xxhash64("UFID"), F.lit(FOLDS)).cast("int").alias("fold"))
    rows.hint("rebalance", "fold").write.partitionBy("fold").parquet(f"{folder}/flights")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/flights")
    rows.groupBy("fold", "late", *FEATURES).agg(F.count("*").alias("flights")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    fit_delay_model(counts).write().save(f"{folder}/model")
    scored = [score_flights(fit_delay_model(counts.filter(F.col("fold") != k)), rows.filter(F.col("fold") == k)) for k in range(FOLDS)]
    return reduce(DataFrame.unionAll, scored).select("UFID", "late", "probability")
