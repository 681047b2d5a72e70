"""File formats the pipeline exchanges: sentence CSV folders, the vocabulary
JSON object, held-out splits and saved models.

Writers use Spark's own ``overwrite`` so a rerun replaces earlier output of
the same job; readers declare their schemas.  Completion markers record that
a folder was fully written, so a restarted pipeline can tell finished steps
from interrupted ones.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTENCE_CSV_SCHEMA = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("sequence", T.StringType())])

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("l", T.IntegerType()),
        T.StructField("dl", T.IntegerType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("dr", T.IntegerType()),
        T.StructField("token_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)

DONE_MARKER = "_GRIDTRAIL_DONE"


# -- sentence folders ----------------------------------------------------------


def write_sentences_csv(sequences: DataFrame, path: str) -> None:
    """Write ``trip_id, sequence`` as a folder of headered CSV parts, replacing it."""
    sequences.select("trip_id", "sequence").write.mode("overwrite").option("header", True).csv(path)


def read_sentences_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``*.csv`` part of a sentence folder as one table (duplicates kept)."""
    return (
        spark.read.schema(SENTENCE_CSV_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# -- vocabulary JSON -------------------------------------------------------------


def write_vocab_json(vocab: DataFrame, path: str) -> None:
    """Write the vocabulary as one JSON object ``{token: id, ...}`` in one text file, by rising id.

    Each token is a line of its own, so the one task that writes the file
    streams it and never holds more than a token.  This is an export for other
    programs; jobs hand the vocabulary on as a table (:func:`write_vocab`).
    """
    quoted = F.to_json(F.array("token"))
    pair = F.concat(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit(":"), F.col("token_id"))
    lines = vocab.select(F.lit(1).alias("part"), "token_id", "token", F.concat(F.lit(","), pair).alias("value"))
    # Every entry but the first follows a comma.
    first = vocab.agg(F.min(F.struct("token_id", "token")).alias("first")).scalar()
    opened = lines.withColumn("value", F.when(F.struct("token_id", "token") == first, F.substring("value", F.lit(2), F.length("value"))).otherwise(F.col("value")))
    ends = vocab.sparkSession.createDataFrame([(0, "{"), (2, "}")], "part int, value string").withColumn("token_id", F.lit(0)).withColumn("token", F.lit(""))
    opened.unionByName(ends).sort("part", "token_id", "token").select("value").coalesce(1).write.mode("overwrite").text(path)


def read_vocab_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary JSON object back to ``token, token_id`` rows, line by line.

    Lines may hold one entry each, as :func:`write_vocab_json` writes them, or
    several, up to the whole object in one line.
    """
    entries = F.regexp_replace("value", r"^[\s{,]+|[\s},]+$", "")
    lines = spark.read.text(path).select(entries.alias("entries")).where("entries <> ''")
    parsed = lines.select(F.from_json(F.concat(F.lit("{"), "entries", F.lit("}")), "map<string,int>").alias("m"))
    return parsed.select(F.explode("m").alias("token", "token_id"))


def write_vocab(vocab: DataFrame, path: str) -> None:
    """Write the vocabulary as a Parquet table, the form in which jobs hand it on."""
    vocab.write.mode("overwrite").parquet(path)


# -- held-out splits ---------------------------------------------------------------


def write_splits(rows: DataFrame, path: str) -> None:
    """Write rows with a ``split`` column, partitioned by split, replacing the folder."""
    rows.write.mode("overwrite").partitionBy("split").parquet(path)


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split back; the filter prunes the other partitions at planning time."""
    return spark.read.parquet(path).where(F.col("split") == split).drop("split")


# -- saved models -------------------------------------------------------------------


def save_model(model: DataFrame, vocab: DataFrame, params: dict, path: str) -> None:
    """Save the count table, its vocabulary and its parameters under one folder."""
    spark = model.sparkSession
    model.write.mode("overwrite").parquet(os.path.join(path, "counts"))
    vocab.select("token", "token_id", "n").write.mode("overwrite").parquet(os.path.join(path, "vocab"))
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "params")
    )


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, dict]:
    """Reload ``(counts, vocab, params)`` saved by :func:`save_model`."""
    counts = spark.read.schema(MODEL_SCHEMA).parquet(os.path.join(path, "counts"))
    vocab = spark.read.parquet(os.path.join(path, "vocab"))
    row = spark.read.schema("params string").json(os.path.join(path, "params")).first()
    return counts, vocab, json.loads(row["params"]) if row else {}


# -- completion markers ------------------------------------------------------------------


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_started(spark: SparkSession, folder: str) -> None:
    """Record that ``folder`` is being written, so an earlier completion no longer counts."""
    p, fs = _hadoop_path(spark, os.path.join(folder, DONE_MARKER))
    fs.create(p, True).close()


def mark_done(spark: SparkSession, folder: str) -> None:
    """Record that everything under ``folder`` has been written."""
    p, fs = _hadoop_path(spark, os.path.join(folder, DONE_MARKER))
    out = fs.create(p, True)
    out.writeBytes("done")
    out.close()


def newest_version(spark: SparkSession, folder: str) -> int:
    """The highest N of the complete subfolders ``version=N``, or -1 if there is none."""
    p, fs = _hadoop_path(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    versions = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
    return next((v for v in versions if is_done(spark, os.path.join(folder, f"version={v}"))), -1)


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Time and size of every data file of a table, by its path."""
    p, fs = _hadoop_path(spark, path)
    found, listed = {}, fs.listFiles(p, True)
    while listed.hasNext():
        f = listed.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found[f.getPath().toString()] = f"{f.getModificationTime()} {f.getLen()}"
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None if it does not exist."""
    if not exists(spark, path):
        return None
    return spark.read.option("wholetext", True).text(path).first()[0]


def content_state(spark: SparkSession, folder: str) -> list[str]:
    """Name, time, size and number of files of each table in ``folder``."""
    p, fs = _hadoop_path(spark, folder)
    state = []
    for table in fs.listStatus(p):
        content = fs.getContentSummary(table.getPath())
        state.append(f"{table.getPath().getName()} {table.getModificationTime()} {content.getLength()} {content.getFileCount()}")
    return sorted(state)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_done(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` was written to the end; an empty marker stands for a run that has not finished."""
    p, fs = _hadoop_path(spark, os.path.join(folder, DONE_MARKER))
    return bool(fs.exists(p)) and fs.getFileStatus(p).getLen() > 0


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write a small report table as JSON lines, replacing the folder."""
    df.coalesce(1).write.mode("overwrite").json(path)
