"""Intermediate tables in the cluster's shared folder.

A table that several later steps read is written once as Parquet under the
session's checkpoint folder, so that lost executors never force the step that
made it to run again, and all executors see the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridtrail.plans.workspace import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def bucket_count(df: DataFrame) -> int:
    """How many buckets to deal the contents of ``df`` into: it grows with the input and with the set parallelism."""
    scanned = df.rdd.getNumPartitions()
    return max(2 * scanned, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
