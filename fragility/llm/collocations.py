"""Phrases whose words occur together more often than apart, for each language.

Frequent phrases are found by partitioning. The texts are read in shards that
fit a task. A phrase that reaches the support over all texts reaches, in at
least one shard, that share of it which the shard has of the language's bytes;
so each shard names all phrases that reach its own lowered support, from half of
it on, which tells more about phrases that other shards leave out. Their union is
counted exactly over all texts. Single words and pairs come first; longer
phrases are then mined only where all their pairs are frequent.

Shards name phrases by 64-bit hashes with counts. Where these counts and all that
the other shards may have left out stay below the support, a phrase is dropped
at once. What remains is sent to the tasks as a bitmap of fixed size. A hash
that shares another's bit is only counted in vain: counting and all
later steps compare the words themselves.

Defined results for odd rows: a null text is empty; a null language is ``und``;
repeated rows count as often as they occur; without a phrase that reaches the
support, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragility.llm.bitmaps import bitmap_of, in_bitmap
from fragility.llm.storage import stored
from fragility.llm.text import gathered

BREAKS = r"[.,;:!?\n-\r]"
SHARD_BYTES = 96 << 20
# Texts for each task that unites the phrases of all shards.
BUCKET_BYTES = 32 << 20
LARGE = partial(pa.scalar, type=pa.large_string())
MIX = np.uint64(0x9E3779B97F4A7C15)
NAMED = {"bucket": pa.int32(), "lang": pa.string(), "hidden": pa.int64(), "keys": pa.binary(), "surplus": pa.binary()}
COUNTED = {"n_words": pa.int32(), "phrase": pa.string(), "key": pa.int64(), "n": pa.int64()}
DEALT = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("counts", pa.list_(pa.struct(COUNTED.items())))])


def words_and_breaks(texts: pa.Array) -> pa.Array:
    """The words of texts in lower case, with a dot wherever a piece or text ends."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.large_string())), LARGE("."), LARGE(""))
    found = pc.ascii_split_whitespace(pc.replace_substring_regex(ended, BREAKS, " . ")).flatten()
    return found.filter(pc.greater(pc.binary_length(found), 0))


def word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every word's place in the list of distinct words, 0 where a piece or text ends, and that list."""
    coded = words_and_breaks(texts).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64) + 1
    ids[ids == pc.index(coded.dictionary, ".").as_py() + 1] = 0
    return ids, pa.concat_arrays([pa.array([""], coded.dictionary.type), coded.dictionary])


def tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order and their numbers. Sorts in place."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(first, append=len(keys)).astype(np.uint32)


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in order, and the sums of their numbers."""
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n, first, dtype=np.int64) if len(keys) else n


def phrases(ids: np.ndarray, words: pa.Array, lang: str, lengths: tuple[int, ...], pairs: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``lengths``: where phrases of so many words start, and their hashes. ``pairs`` is a bitmap of the pairs that may occur in them."""
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()], np.uint64)[ids]
    inside, state, joined = ids > 0, hashed + np.uint64(xxhash.xxh3_64_intdigest(lang)), None
    for n in range(1, max(lengths) + 1):
        if n > 1:
            state = ((state[:-1] ^ (state[:-1] >> np.uint64(31))) * MIX) + hashed[n - 1 :]
            inside = inside[:-1] & (ids[n - 1 :] > 0)
        keys = (state ^ (state >> np.uint64(29))) * MIX
        if n == 2 and pairs is not None:
            joined = in_bitmap(pairs, keys)
        if joined is not None:
            inside = inside & joined[n - 2 :]
        if n in lengths:
            starts = np.flatnonzero(inside)
            yield n, starts, keys[starts]


def by_language(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[str, int, pa.ChunkedArray]]:
    """Shards of texts of one language, with their bytes."""
    for shard in gathered(batches, most_bytes=shard_bytes):
        for lang in pc.unique(shard.column("lang")).to_pylist():
            texts = shard.filter(pc.equal(shard.column("lang"), lang)).column("text")
            yield lang, pc.sum(pc.binary_length(texts)).as_py() or 0, texts


def _name(lengths: tuple[int, ...], support: int, sizes: dict[str, int], buckets: int, pairs, shard_bytes: int):
    """The phrases that reach half of a shard's part of the support, dealt to buckets by their leading bits."""
    bounds = np.array([-(-(i << 64) // buckets) for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, size, texts in by_language(batches, shard_bytes):
            if not size:
                continue
            least = -(-support * size // (2 * sizes[lang]))
            found = (phrases(*word_ids(chunk), lang, lengths, pairs and pairs.value) for chunk in texts.chunks)
            keys, n = added([tallied(np.concatenate([k for *_, k in chunk])) for chunk in found])
            keys, surplus = keys[n >= least], (n[n >= least] - least + 1).astype(np.uint32)
            cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
            rows = [
                (bucket, lang, least - 1, keys[a:b].tobytes(), surplus[a:b].tobytes())
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or least > 1
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(NAMED, row)) for row in rows], pa.schema(NAMED))

    return run


def _unite(support: int):
    """Hashes of phrases that may reach the support, given what shards that don't name them can hide."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named: dict[tuple, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                named.setdefault((row["bucket"], row["lang"]), []).append(row)
        for rows in named.values():
            keys, seen = added([(np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["surplus"], np.uint32)) for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array(keys[seen + sum(r["hidden"] for r in rows) >= support].view(np.int64))], names=["key"])

    return run


def chosen(texts: pa.Array, lang: str, lengths: tuple[int, ...], wanted: np.ndarray, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Exact counts of the wanted phrases of some texts; the empty phrase stands for all words."""
    ids, words = word_ids(texts)
    yield pa.RecordBatch.from_pylist([{"n_words": 0, "phrase": "", "key": 0, "n": int((ids > 0).sum())}], pa.schema(COUNTED))
    for length, starts, keys in phrases(ids, words, lang, lengths, pairs):
        held = in_bitmap(wanted, keys)
        starts, keys = starts[held], keys[held]
        names = ids[starts]
        for i in range(1, length):
            _, names = np.unique((names << 32) | ids[starts + i], return_inverse=True)
        _, first, n = np.unique(names, return_index=True, return_counts=True)
        text = pc.binary_join_element_wise(*(words.take(pa.array(ids[starts[first] + i])) for i in range(length)), LARGE(" "))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first), length, np.int32)), text.cast(pa.string()), pa.array(keys[first].view(np.int64)), pa.array(n)
        ], schema=pa.schema(COUNTED))


def added_counts(counts: pa.Table) -> pa.Table:
    return counts.group_by(["n_words", "phrase", "key"]).aggregate([("n", "sum")]).rename_columns(list(COUNTED))


def _count(lengths: tuple[int, ...], buckets: int, wanted, pairs, shard_bytes: int):
    """A shard's counts of wanted phrases, one row for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, texts in by_language(batches, shard_bytes):
            found = added_counts(pa.Table.from_batches([b for chunk in texts.chunks for b in chosen(chunk, lang, lengths, wanted.value, pairs and pairs.value)]))
            bucket = (found.column("key").to_numpy().view(np.uint64) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            counts = found.take(pa.array(order)).to_struct_array().combine_chunks()
            lists = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), counts)
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][first]), pa.array([lang] * len(first), pa.string()), lists], schema=DEALT)

    return run


def _add(support: int):
    """All shards' counts of the phrases of a bucket, where they reach the support."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                counts.setdefault(lang, []).append(pa.RecordBatch.from_struct_array(batch.column("counts")[i].values))
        for lang, parts in counts.items():
            found = added_counts(pa.Table.from_batches(parts))
            found = found.filter(pc.greater_equal(found.column("n"), support))
            yield from found.add_column(0, "lang", pa.array([lang] * len(found), pa.string())).to_batches()

    return run


def frequent_phrases(docs: DataFrame, support: int, longest: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """lang, n_words, phrase and n of every phrase of up to ``longest`` words that occurs ``support`` times or more.

    The empty phrase has the number of all words of a language.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = {r["lang"]: r["size"] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    buckets = 1 + sum(sizes.values()) // BUCKET_BYTES
    found, pairs = None, None
    for lengths in ((1, 2), tuple(range(3, longest + 1))):
        if not lengths:
            break
        named = rows.mapInArrow(_name(lengths, support, sizes, buckets, pairs, shard_bytes), "bucket int, lang string, hidden long, keys binary, surplus binary")
        wanted = context.broadcast(bitmap_of(named.repartition(buckets, "bucket").mapInArrow(_unite(support), "key long")))
        counts = rows.mapInArrow(_count(lengths, buckets, wanted, pairs, shard_bytes), "bucket int, lang string, counts array<struct<n_words: int, phrase: string, key: long, n: long>>")
        summed = counts.repartition(buckets, "bucket").mapInArrow(_add(support), "lang string, n_words int, phrase string, key long, n long")
        summed = stored(summed, "phrases")
        pairs = context.broadcast(bitmap_of(summed.where("n_words = 2").select("key")))
        found = summed if found is None else found.union(summed.where("n_words > 0"))
    return found.drop("key")


def strongest(every: DataFrame, most: int) -> DataFrame:
    """The ``most`` strongest phrases of each language, from all frequent ones.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its
    weakest cut do, ``n`` the number of all words. The score, 1000 a n / (l r), is
    rounded down and exact. Phrases that only occur inside a longer frequent one are left out.
    """
    parts = every.where("n_words > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    sizes = every.where("n_words = 0").select("lang", F.col("n").alias("all"))
    several = every.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    longer = several.where("n_words > 2").select(
        "lang", F.explode(F.array(F.concat_ws(" ", F.slice(words, 1, F.col("n_words") - 1)), F.concat_ws(" ", F.slice(words, 2, F.col("n_words") - 1)))).alias("phrase"), "a"
    )
    covered = longer.join(parts.withColumnRenamed("n", "own"), ["lang", "phrase"]).where("a >= own").select("lang", "phrase").distinct()
    cuts = several.join(covered, ["lang", "phrase"], "left_anti").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumn("head", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("cut")))).withColumn("tail", F.concat_ws(" ", F.slice(words, F.col("cut") + 1, F.col("n_words"))))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(sizes, "lang")
    exact = F.expr("(cast(a as decimal(18,0)) * 1000 * cast(all as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.withColumn("score", exact).groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    scored = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("all").alias("n"), "weakest.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's strongest phrases of 2 to ``longest`` words."""
    return strongest(frequent_phrases(docs, support, longest), most)
