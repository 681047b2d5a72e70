"""Where jobs write their outputs when the caller gives no explicit folder.

Outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local temporary path, so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import SparkSession

from ..sources.files import content_state, read_text, table_files, write_text


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir() or d
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # In local mode the driver's machine is the whole cluster, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridtrail-checkpoints-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the given input folders.

    The name is derived from the inputs' paths and from the sizes and times of
    their tables.  A restart in a new session finds the outputs of the earlier
    attempt, and changed tables get a folder of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    state = [line for folder in inputs for line in (folder, *content_state(spark, folder))]
    key = hashlib.sha1("\x1f".join(state).encode()).hexdigest()[:16]
    return os.path.join(root, "gridtrail", job, key)


def lasting_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder in which ``job`` keeps what it carries on from run to run, named by the input folder's path alone."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(root, "gridtrail", job, "lasting-" + hashlib.sha1(folder.encode()).hexdigest()[:16])


def feed_dir(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """As :func:`lasting_dir`, for a stream over the files of ``table``.

    A stream never reads a file twice.  Files that were read are recorded, and
    once one of them has changed or gone the stream starts again in a new
    folder.  New files alone are read on top of the old ones.
    """
    base = lasting_dir(spark, job, folder)
    record = os.path.join(base, "files-read.json")
    now = table_files(spark, table)
    run, read = json.loads(read_text(spark, record) or '[0, {}]')
    if not read.items() <= now.items():
        run += 1
    write_text(spark, record, json.dumps([run, now]))
    return os.path.join(base, f"run={run}")


def materialize(df):
    """Checkpoint ``df`` to the shared folder, so later branches reuse it instead of recomputing it.

    Used where one expensive table (such as parsed and indexed trips) feeds
    several independent branches of a plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
