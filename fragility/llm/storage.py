"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fragility.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read back.

    This cuts the lineage, survives the loss of executors, and gives Spark the
    table's true size, so it broadcasts the table only when it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Of a table's files, for each task that answers questions about it.
BYTES_PER_SHARD = 10 << 20


def scanned_alike(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` if it only reads, filters and projects files, so that every reading has the same splits; else stored."""
    node = docs._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.children().head()
    return docs if node.nodeName() == "LogicalRelation" else stored(docs, name)


def shards_for(docs: DataFrame) -> int:
    """How many tasks should share questions about a table that is read from files."""
    leaf = docs._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    return 1 + int(str(leaf.stats().sizeInBytes())) // BYTES_PER_SHARD
