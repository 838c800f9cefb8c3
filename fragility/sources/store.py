"""Indicator, score and impact stores: keyed merges written as new snapshots.

A store is a folder of numbered snapshot folders (``snapshot=000001``, ...).
A snapshot counts only once its write has finished (Spark's ``_SUCCESS``
marker), so a job stopped half-way leaves nothing a reader would pick up, and
a rerun simply writes the next snapshot. A merge reads the newest finished
snapshot and writes a new one: never over its own input. One writer per
store is assumed.

File listing goes through Hadoop's FileSystem API, so stores work on any
file system the cluster mounts (HDFS, object stores, local disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDICATOR_KEYS = ["region_id", "indicator_code", "time_start", "time_end"]
INDICATOR_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("time_start", T.DateType()),
    T.StructField("time_end", T.DateType()),
    T.StructField("value_raw", T.DoubleType()),
    T.StructField("value_norm", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

CATALOG_KEYS = ["indicator_code"]
CATALOG_SCHEMA = T.StructType([
    T.StructField("indicator_code", T.StringType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("description", T.StringType()),
])

SCORE_KEYS = ["region_id", "system_code", "time_start", "time_end"]
SCORE_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("time_start", T.DateType()),
    T.StructField("time_end", T.DateType()),
    T.StructField("index_value", T.DoubleType()),
    T.StructField("members", T.IntegerType()),
])

IMPACT_KEYS = ["event_code", "region_id"]
IMPACT_SCHEMA = T.StructType([
    T.StructField("event_code", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whichever file system it names."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def finished_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Names of the snapshots of ``root`` whose write finished, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def _all_snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return out


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest finished snapshot of a store, or an empty frame of ``schema``."""
    done = finished_snapshots(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{done[-1]}")


def next_snapshot(spark: SparkSession, *roots: str) -> str:
    """Name of the next snapshot folder of all ``roots``.

    The number is above every snapshot folder present, finished or not, so an
    unfinished folder left by a stopped job is never written into or read.
    """
    return f"{_PREFIX}{max((n for root in roots for n in _all_snapshot_numbers(spark, root)), default=0) + 1:06d}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{next_snapshot(df.sparkSession, root)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_metrics(existing: DataFrame, incoming: DataFrame, keys: list[str], owned: list[str]) -> DataFrame:
    """``incoming`` in place of the ``owned`` metrics of the ``keys`` it covers; all other rows stay."""
    covered = incoming.select(*keys).distinct().withColumn("_covered", F.lit(True))
    kept = existing.join(covered, keys, "left").filter(F.col("_covered").isNull() | ~F.col("metric").isin(owned))
    return kept.select(*existing.columns).unionByName(incoming.select(*existing.columns))


def upsert(existing: DataFrame, incoming: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Keyed merge: new keys are inserted; on a match only ``update_cols`` take the incoming values.

    An incoming NULL overwrites (a presence flag, not ``coalesce``, decides).
    Rows of ``existing`` with keys not in ``incoming`` are kept unchanged.
    Incoming rows must be unique on ``keys``.
    """
    e = existing.withColumn("_old", F.lit(True)).alias("e")
    i = incoming.withColumn("_new", F.lit(True)).alias("i")
    j = e.join(i, keys, "full")
    out = []
    for c in existing.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_new").isNotNull(), F.col(f"i.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        else:
            ins = F.col(f"i.{c}") if c in incoming.columns else F.lit(None)
            out.append(F.when(F.col("_old").isNotNull(), F.col(f"e.{c}")).otherwise(ins).alias(c))
    return j.select(*out)


def insert_missing(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose keys are absent from ``existing``, added to it (idempotent seeding)."""
    new = incoming.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def with_known_codes(rows: DataFrame, catalog: DataFrame, code: str) -> DataFrame:
    """``rows`` as they are; running them fails when the catalog has no row, or several, for a ``code``.

    The check is part of the plan, so it costs a join and no extra pass.
    """
    matches = catalog.groupBy(code).agg(F.count("*").alias("_matches"))
    found = F.coalesce("_matches", F.lit(0))
    problem = F.concat(F.lit(f"{code} "), F.coalesce(F.col(code), F.lit("NULL")), F.lit(" has "), found.cast("string"), F.lit(" rows in the catalog, not one"))
    checked = F.when(found == 1, F.col(code)).otherwise(F.raise_error(problem))
    return rows.join(matches, code, "left").withColumn(code, checked).select(*rows.columns)


def append_checked(existing: DataFrame, incoming: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``existing`` with the rows of ``incoming`` that have a ``value``; ``ValueError`` when a key would then occur twice."""
    new = incoming.filter(F.col(value).isNotNull()).select(*existing.columns)
    taken = new.select(*keys).join(existing.select(*keys), keys, "left_semi")
    repeated = new.groupBy(*keys).count().filter("count > 1").select(*keys)
    clashes = taken.unionByName(repeated).limit(5).collect()
    if clashes:
        raise ValueError(f"keys present already, nothing to append: {[tuple(r) for r in clashes]}")
    return existing.unionByName(new)


def upsert_snapshot(spark: SparkSession, root: str, incoming: DataFrame, schema: T.StructType, keys: list[str],
                    update_cols: list[str]) -> str:
    """Merge ``incoming`` into the newest snapshot of ``root`` and write the result as the next one."""
    current = read_current(spark, root, schema)
    rows = incoming.select(*[F.col(f.name).cast(f.dataType) if f.name in incoming.columns else
                             F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return write_snapshot(upsert(current, rows, keys, update_cols), root)


# Quotes are escaped by doubling, spaces kept, and an empty text is told from a missing one.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""', "lineSep": "\n",
}


def write_grouped_csv(df: DataFrame, root: str, by: list[str], order: list) -> str:
    """One ordered CSV file with a header for each group ``by``, as the next snapshot of ``root``.

    Groups are written side by side, each to a folder that carries its values.
    """
    path = f"{root.rstrip('/')}/{next_snapshot(df.sparkSession, root)}"
    df.repartition(*by).sortWithinPartitions(*by, *order).write.mode("errorifexists").partitionBy(*by).options(**CSV_OPTIONS).csv(path)
    return path


def read_grouped_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A listing of ``write_grouped_csv`` with the columns and types it was written from."""
    # What stands for a missing value while reading: a code point that Unicode keeps out of texts.
    options = CSV_OPTIONS | {"multiLine": True, "emptyValue": "", "nullValue": "\uffff"}
    options.pop("lineSep")
    return spark.read.schema(schema).options(**options).csv(path).select(*schema.names)


def write_ordered_csv(df: DataFrame, root: str, order: list) -> str:
    """One ordered CSV file with a header as the next snapshot of ``root``; returns the snapshot's path.

    Quotes are escaped by doubling and spaces kept.
    """
    path = f"{root.rstrip('/')}/{next_snapshot(df.sparkSession, root)}"
    (
        df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
