"""Questions from the splits of a table to hash shards, and their answers.

Each split of the input asks about its distinct keys. Requests are dealt to
shards by the leading bits of the keys and answered there, where all requests
for a key meet. Answers hold values alone, in the order of the keys asked for.
They are written as a table partitioned by split; a task that reads the split
again works out the same keys and takes their values from there. So neither
texts nor whole tables of keys are shuffled or broadcast, and a common key costs
each slice of a split one request.

Of all requests for a key, the first by split and mark owns it, however often
and in whatever order they arrive. The keys of a slice are marked by their hash. Should a split ever be cut into
other slices when read again, the look-up stops with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.llm.storage import new_folder
from fragility.llm.text import slices

REQUEST = "shard int, split long, mark long, kind string, keys binary, values binary"
ANSWER = "shard int, split long, mark long, kind string, values binary, owned binary, tallies array<long>"
REQUEST_TYPES = {"shard": pa.int32(), "split": pa.int64(), "mark": pa.int64(), "kind": pa.string(), "keys": pa.binary(), "values": pa.binary()}
ANSWER_TYPES = {"shard": pa.int32(), "split": pa.int64(), "mark": pa.int64(), "kind": pa.string(), "values": pa.binary(), "owned": pa.binary(), "tallies": pa.list_(pa.int64())}


def split_id() -> Column:
    """Names the part of a file that a row was read from."""
    return F.xxhash64(F.input_file_name(), F.input_file_block_start())


def _mark(place: tuple[int, int], keys: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(keys.tobytes(), place[1]) - (1 << 63)


def deal(place: tuple[int, int], kind: str, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """Requests for the sorted distinct ``keys`` of a slice, cut by their leading bits into one for each shard."""
    bounds = [-(-(i << 64) // shards) for i in range(1, shards)]
    cuts, mark = [0, *np.searchsorted(keys, np.array(bounds, np.uint64)), len(keys)], _mark(place, keys)
    return record_batch([
        (shard, place[0], mark, kind, keys[a:b].tobytes(), values[a:b].tobytes()) for shard, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
    ], REQUEST_TYPES)


def record_batch(rows: list[tuple], schema: dict) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.values())], names=list(schema))


def by_split(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slices of the splits, each with its split and its number within it."""
    numbers: dict[int, int] = {}
    for batch in slices(batches, most_bytes=most_bytes):
        ids = batch.column("split").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            split = int(ids[a])
            numbers[split] = numbers.get(split, -1) + 1
            yield (split, numbers[split]), batch.slice(a, b - a)


@dataclass
class Question:
    """All requests of one kind that a shard got, one after the other."""

    kind: str
    rows: list[dict]

    def __post_init__(self):
        # In an order that requests have of themselves: they arrive in another one when answers are worked out again.
        self.rows.sort(key=lambda r: (r["split"], r["mark"]))
        self.keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in self.rows])
        _, first, self.at = np.unique(self.keys, return_index=True, return_inverse=True)
        self.owned = np.zeros(len(self.keys), bool)
        self.owned[first] = True

    def totals(self, value: type, columns: int = 1) -> np.ndarray:
        """Each distinct key's sum of the requests' values."""
        values = np.concatenate([np.frombuffer(r["values"], value) for r in self.rows]).reshape(-1, columns)
        return np.stack([np.bincount(self.at, column) for column in values.T], axis=1)

    def answer(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sends each request the ``values`` of its keys, and which keys it is the first to ask for."""
        start = 0
        for row in self.rows:
            end = start + len(row["keys"]) // 8
            yield record_batch([(row["shard"], row["split"], row["mark"], self.kind, values[self.at[start:end]].tobytes(), np.packbits(self.owned[start:end]).tobytes(), None)], ANSWER_TYPES)
            start = end


def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[Question]:
    kinds: dict[str, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            kinds.setdefault(row["kind"], []).append(row)
    while kinds:
        yield Question(*kinds.popitem())


def by_split_table(rows: DataFrame, name: str) -> str:
    """Writes ``rows`` partitioned by their column split, and returns the table's URI."""
    folder = new_folder(rows.sparkSession, name)
    rows.repartition(F.col("split")).write.partitionBy("split").parquet(folder)
    return folder if ":/" in folder else f"file://{folder}"


def split_rows(folder: str, split: int, columns: list[str]) -> pa.Table | None:
    """What the table at ``folder`` holds for one split, or None."""
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/split={split}").type == fs.FileType.NotFound:
        return None
    return ds.dataset(f"{path}/split={split}", filesystem=store, format="parquet").to_table(columns=columns)


class Answers:
    """What the slices of one split were told. Values are of type ``value``."""

    def __init__(self, folder: str, split: int, value: type = np.uint32):
        rows = split_rows(folder, split, ["shard", "mark", "kind", "values", "owned"])
        self.value, self.told = value, {}
        for row in rows.sort_by("shard").to_pylist() if rows else ():
            self.told.setdefault((row["kind"], row["mark"]), []).append((row["values"], row["owned"]))

    def find(self, place: tuple[int, int], kind: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the sorted distinct ``keys`` of a slice: their values, and which ones this slice accounts for."""
        told = [(np.frombuffer(values, self.value), owned) for values, owned in self.told.get((kind, _mark(place, keys)), ())]
        if sum(len(values) for values, _ in told) != len(keys):
            raise RuntimeError(f"split {place[0]} was cut into other slices when it was read again")
        if not told:
            return np.zeros(0, self.value), np.zeros(0, bool)
        owned = [np.unpackbits(np.frombuffer(bits, np.uint8))[: len(values)].astype(bool) for values, bits in told]
        return np.concatenate([values for values, _ in told]), np.concatenate(owned)


def answered(requests: DataFrame, shards: int, add) -> tuple[str, DataFrame]:
    """Answers to ``requests``, as a table partitioned by split; its folder and the shards' tallies."""
    folder = by_split_table(requests.repartitionById(shards, F.col("shard")).mapInArrow(add, ANSWER), "answers")
    return folder, requests.sparkSession.read.schema(ANSWER).parquet(folder).where("split is null")
