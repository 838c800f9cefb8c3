"""Mixing the sources of a corpus to target weights, over a fixed number of output shards.

Every source is cut into blocks of documents by hash. Its target says how
often the whole source is taken and which words of one more pass are. The
block quotas of all sources are then split among the output shards down a
binary tree: at each node, the left half's blocks are drawn without
replacement from the node's, which is a multivariate hypergeometric draw, so
every shard gets an exact number of blocks and a fair random mix. Each shard
takes its quotas from the sources' permuted blocks, no block twice.

All steps are DataFrame functions. Draws depend on hashes alone, so a rerun
gives the same mix. Only per-source and per-block counts (at most
``BLOCKS`` rows a source) meet in one task; documents never do.

Defined results for odd rows: a null text has size 0; a null source is a
source of its own, last in order; documents without words are taken as often
as the documents around them; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragility.llm.storage import stored

BLOCKS = 1024
SHARD_LEVELS = 6
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series at n + 8, where it is exact to ten digits."""
    x = n + F.lit(8.0)
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    product = n + F.lit(1.0)
    for i in range(2, 9):
        product = product * (n + F.lit(float(i)))
    return series - F.log(product)


def hypergeometric(total: Column, good: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items, taken from ``total`` without replacement, are among the ``good`` ones."""
    bad = total - good
    least, most = F.greatest(F.lit(0).cast("long"), drawn - bad), F.least(good, drawn)
    fixed = _log_factorial(good) + _log_factorial(bad) + _log_factorial(drawn) + _log_factorial(total - drawn) - _log_factorial(total)

    def step(acc: Column, k: Column, constant: Column) -> Column:
        p = F.exp(constant - _log_factorial(k) - _log_factorial(good - k) - _log_factorial(drawn - k) - _log_factorial(bad - drawn + k))
        return F.struct((acc["sum"] + p).alias("sum"), F.when(acc["sum"] < uniform, k).otherwise(acc["pick"]).alias("pick"))

    return _let(fixed, lambda c: F.aggregate(
        F.sequence(least, most), F.struct(F.lit(0.0).alias("sum"), least.alias("pick")), lambda acc, k: step(acc, k, c), lambda acc: acc["pick"]
    ))


def _left_half(quotas: Column, node: Column, seed: int) -> Column:
    """The blocks of each source that go to the left half of a node's shards."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(total.alias("total"), F.floor(total / 2).alias("drawn"), F.array().cast("array<long>").alias("taken"))

    def take(acc: Column, good: Column) -> Column:
        uniform = F.pmod(F.xxhash64(node, F.size(acc["taken"]), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        return _let(hypergeometric(acc["total"], good, acc["drawn"], uniform), lambda n: F.struct(
            (acc["total"] - good).alias("total"), (acc["drawn"] - n).alias("drawn"), F.concat(acc["taken"], F.array(n)).alias("taken")
        ))

    return F.aggregate(quotas, start, take, lambda acc: acc["taken"])


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """One row (source_no, quota) per source to rows (source_no, shard, quota) over 2**levels shards."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda x: x["quota"])
    nodes = quotas.agg(ordered.alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    for level in range(levels):
        halves = nodes.withColumn("left", _left_half(F.col("quotas"), F.col("node") + F.lit(1 << level), seed))
        nodes = halves.select(F.explode(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")),
        )).alias("half")).select("half.*")
    return nodes.select(F.col("node").alias("shard"), F.posexplode("quotas").alias("at", "quota")).select(
        (F.col("at") + 1).alias("source_no"), "shard", "quota"
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source (source, source_size), weighing 1, 2, 3, 1, ... in source order.

    Weights share the sum of all sizes. A source stops at ``MOST_REPEATS`` times
    its size and the others share the excess: in order of size per weight,
    sources are capped as long as the share of the rest exceeds their cap.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = MOST_REPEATS * F.col("source_size")
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    before = Window.orderBy(cap / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest_words = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rest_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = weighed.withColumn("share", rest_words / rest_weight).withColumn("capped", cap <= F.col("share") * F.col("weight"))
    open_share = F.min(F.when(~F.col("capped"), F.struct((cap / F.col("weight")).alias("order"), "source_no", "share"))).over(every)["share"]
    target = F.when(F.col("capped"), cap.cast("double")).otherwise(F.col("weight") * open_share)
    return shares.select("source", "source_no", "source_size", target.alias("target"))


def mix(rows: DataFrame, levels: int = SHARD_LEVELS, seed: int = 7) -> DataFrame:
    """Adds source_size, target and ``shards`` to ``rows`` (row struct, doc_id, source, size).

    ``shards`` lists the output shard of every copy that the mix takes of the
    document; it is empty when the mix takes none.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int"))
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "blocks")
    targets = stored(source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))), "targets")
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(seed)), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = (
        blocks.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
        .withColumn("uses", F.col("passes") + F.when(F.col("before") < F.col("rest"), 1).otherwise(0))
    )
    planned = stored(planned, "planned-blocks")
    uses = planned.where("uses > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1), F.col("uses"))).alias("use"))
    in_turn = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", "use", F.lit(seed)), "block", "use")
    quotas = split_quotas(planned.groupBy("source_no").agg(F.sum("uses").cast("long").alias("quota")), levels, seed)
    upto = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    drawn = quotas.withColumn("upto", upto).where("quota > 0").select(
        "source_no", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, F.col("upto"))).alias("turn")
    )
    dealt = (
        uses.withColumn("turn", F.row_number().over(in_turn).cast("long")).join(drawn, ["source_no", "turn"])
        .groupBy("source_no", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("use", "shard"))), lambda x: x["shard"]).alias("dealt"))
    )
    plan = stored(planned.join(dealt, ["source_no", "block"], "left").select(
        F.col("source").alias("name"), F.col("block").alias("part"), "source_size", "target", "passes", "rest", "before", "dealt"
    ), "mix-plan")
    in_block = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    middle = F.col("before") + F.sum("size").over(in_block) - F.col("size") / 2
    copies = F.col("passes") + F.when(middle < F.col("rest"), 1).otherwise(0)
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("part")))
    return placed.withColumn("copies", copies).select(
        "row", "doc_id", "size", "source_size", "target",
        F.slice(F.coalesce("dealt", F.array().cast("array<int>")), F.lit(1), F.col("copies")).alias("shards"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with one row for every copy taken, grouped by output shard and shuffled within it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mix(rows).select("row", "doc_id", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64("doc_id", "copy", "shard")
    return copies.repartition(F.col("shard"), F.pmod(place, F.lit(16))).sortWithinPartitions("shard", place).select("row.*")
