"""Declared schemas and readers for the input tables.

Readers never infer a schema: each table has a fixed one, so a scan is one
pass and a drifting file fails loudly instead of changing types.  Parquet
readers let Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("origin_call", T.LongType()),
        T.StructField("origin_stand", T.IntegerType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("missing_data", T.BooleanType()),
        T.StructField("polyline", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PINGS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("speed_kmh", T.FloatType()),
        T.StructField("accuracy_m", T.FloatType()),
    ]
)

CELL_SENTENCES_SCHEMA = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TAXIS_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("operator", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("seats", T.IntegerType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

STANDS_SCHEMA = T.StructType(
    [
        T.StructField("stand_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

INDEXED_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("cell_id", T.StringType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "pings": PINGS_SCHEMA,
    "cell_sentences": CELL_SENTENCES_SCHEMA,
    "taxis": TAXIS_SCHEMA,
    "stands": STANDS_SCHEMA,
    "indexed_points": INDEXED_POINTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


#: Tables whose rows carry per-row parsing or indexing work.
FACT_TABLES = {"trips", "pings", "cell_sentences", "indexed_points"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    Fact tables are spread over at least the cluster's default parallelism:
    a file written as one large row group scans as one task, which would
    then parse every polyline alone.  Large inputs already scan as many
    tasks, and are left as they are.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in FACT_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it has fewer partitions."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) leave partitioning to the server.
        return df
    return df.repartition(target) if current < target else df


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


def read_cell_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_sentences")


def read_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxis")


def read_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stands")


def read_trip_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV trip export with the declared trip schema.

    Polylines are quoted text that may hold commas and line breaks, so records
    may span lines; blank fields stay empty strings rather than becoming null.
    """
    return (
        spark.read.schema(TRIPS_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_polyline_csv(spark: SparkSession, path: str, column: str = "polyline") -> DataFrame:
    """The polyline column of a headered CSV export, found by its name in any case.

    Other columns may stand beside it in any order.  Text comes back as it was
    written, an empty field as null.
    """
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST").csv(path)
    named = [c for c in rows.columns if c.strip().lower() == column.lower()]
    if not named:
        raise ValueError(f"{path} has no column {column}, only {', '.join(rows.columns)}")
    text = F.col(f"`{named[0]}`")
    return rows.select(F.when(text != "", text).alias("polyline"))
