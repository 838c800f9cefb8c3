"""Session helpers: settings the jobs rely on and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: zone-free timestamps are read as UTC wall-clock,
# adaptive execution re-plans joins and coalesces partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# About so many rows of a table are dealt to one task.
ROWS_OF_TASK = 500_000


def build_session(master: str = "local[*]", app: str = "fragility", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over tasks that follow ``rows``, those of the table that it comes from.

    By itself Spark plans tasks by the packed size of their input, and at most a fixed number. Rows that are
    then repeated or grouped by long keys would outgrow a task's memory.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_OF_TASK), *keys)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. On a
    cluster it must be set by whoever runs the job, to a folder every
    executor can reach. Only a local session without the setting gets a fresh
    scratch folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="fragility-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised once into the shared checkpoint folder, with its lineage cut.

    Used where a derived frame feeds several later stages, so it is computed
    once, and a lost executor does not force recomputing it from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
