"""Tables that take deliveries whose columns differ.

Every delivery is compared with the table before it is appended. A new column is
added, null in earlier rows; a column that a delivery lacks is null in its rows; of
two integer types the wider one is kept. Any other difference refuses the whole
delivery, which is set aside with the reason. No older file is rewritten: Spark
reads narrow integers and absent columns under the table's present schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlake.sinks.versions import read_current, write_version

INTEGERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
LOG = T.StructType([
    T.StructField("place", T.LongType()), T.StructField("delivery", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("refused", T.StringType()), T.StructField("table_schema", T.StringType()),
])


def widened(table: T.StructType, delivery: T.StructType) -> tuple[T.StructType, str | None]:
    """The table's schema after a delivery, or the unchanged one and why the delivery doesn't fit."""
    fields, names = {f.name: f.dataType for f in table}, {f.name.lower(): f.name for f in table}
    for field in delivery:
        name, kind = field.name, field.dataType
        if names.setdefault(name.lower(), name) != name:
            return table, f"column {name} differs from {names[name.lower()]} in case only"
        have = fields.setdefault(name, kind)
        if have in INTEGERS and kind in INTEGERS:
            fields[name] = max(have, kind, key=INTEGERS.index)
        elif have != kind:
            return table, f"column {name} is {kind.simpleString()}, not {have.simpleString()}"
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()]), None


def delivery_log(spark: SparkSession, table_path: str) -> DataFrame:
    """Every delivery in order, with its folder and, if it was refused, the reason."""
    return read_current(spark, f"{table_path}/log", LOG)


def append_delivery(df: DataFrame, table_path: str, delivery: str, declared: T.StructType) -> str | None:
    """Append a delivery, or set it aside and return the reason.

    ``declared`` is the schema of the table before its first delivery. A delivery
    whose name is known already is not appended again, so a run can be repeated.
    """
    log = [tuple(r) for r in delivery_log(df.sparkSession, table_path).orderBy("place").collect()]
    known = {row[1]: row[3] for row in log}
    if delivery in known:
        return known[delivery]
    schema, reason = widened(T.StructType.fromJson(json.loads(log[-1][4])) if log else declared, df.schema)
    folder = f"{table_path}/{'refused' if reason else 'data'}/{len(log):08d}"
    # A run that stopped before it logged the delivery may have left files here.
    df.write.mode("overwrite").parquet(folder)
    log.append((len(log), delivery, folder, reason, schema.json()))
    write_version(df.sparkSession.createDataFrame(log, LOG).coalesce(1), f"{table_path}/log")
    return reason


def read_deliveries(spark: SparkSession, table_path: str, declared: T.StructType) -> DataFrame:
    """All rows of the accepted deliveries under the table's present schema."""
    log = delivery_log(spark, table_path).orderBy("place").collect()
    schema = T.StructType.fromJson(json.loads(log[-1].table_schema)) if log else declared
    folders = [r.folder for r in log if not r.refused]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
