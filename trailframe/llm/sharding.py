"""Deal documents to storage shards with a weighted hash tree.

Shards stand in racks and racks in regions.  From the root down, the children of
a node draw for each document: the negated logarithm of a hash between 0 and 1,
over the child's weight.  The least draw wins, so a child gets documents in
proportion to its weight.  A draw depends only on the document's key and the
child, so a change of weights moves documents only into or within the subtrees
whose weights change; a shard added as a region of its own takes documents only
into itself, from everywhere alike.

A document's slot in its shard counts the earlier rows of the shard.  Each task
counts its own rows; only the totals of tasks are added up, so a shard with any
number of rows is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.llm.common import read_documents, whole_text
from trailframe.llm.workers import map_batches
from trailframe.runtime import stage


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_shards(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` x ``racks`` x ``shards`` shards of equal weight, numbered from 0."""
    places = [(r, k) for r in range(regions) for k in range(racks) for _ in range(shards)]
    return [Shard(i, f"region-{r}", f"rack-{k}") for i, (r, k) in enumerate(places)]


def with_own_region(shards: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The shards and one more, which takes documents only into itself."""
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"own-region-{number}", "rack-0", weight)]


def _tree(shards: list[Shard]) -> Column:
    """The regions with their weights and racks, and the racks with theirs and their shards, as one constant."""
    if not shards or any(s.weight <= 0 for s in shards) or len({s.number for s in shards}) < len(shards):
        raise ValueError("shards need positive weights and numbers of their own")
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in shards:
        regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def node(name: str, weight: float, **more: Column | int | str) -> Column:
        fields = {"name": name, "weight": float(weight), **more}
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in fields.items()])

    return F.array(*[
        node(region, sum(s.weight for rack in racks.values() for s in rack), region=region, racks=F.array(*[
            node(f"{region}/{rack}", sum(s.weight for s in held), rack=rack, shards=F.array(*[
                node(f"shard {s.number}", s.weight, number=s.number) for s in held
            ]))
            for rack, held in racks.items()
        ]))
        for region, racks in regions.items()
    ])


def _winner(children: Column, key: Column) -> Column:
    def draw(child: Column) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key, child.getField("name")), 11)
        return -F.ln((hashed + F.lit(0.5)) / F.lit(2.0**53)) / child.getField("weight")

    return F.array_min(F.transform(children, lambda c: F.struct(draw(c).alias("draw"), c.alias("child")))).getField("child")


def assign_shards(docs: DataFrame, shards: list[Shard], key: str = "doc_id") -> DataFrame:
    """Every row with its ``region``, ``rack`` and ``shard``, in place of any columns of these names.

    Rows with equal keys share a shard, and so do all rows without a key.
    """
    row_key = F.coalesce(F.col(key).cast("string"), F.lit(""))
    region = docs.withColumn("_region", _winner(_tree(shards), row_key))
    rack = region.withColumn("_rack", _winner(F.col("_region.racks"), row_key))
    placed = rack.withColumn("_shard", _winner(F.col("_rack.shards"), row_key))
    found = {"region": F.col("_region.region"), "rack": F.col("_rack.rack"), "shard": F.col("_shard.number")}
    return placed.withColumns(found).drop("_region", "_rack", "_shard")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and, for each row, how many earlier rows of the task have its shard."""
    task = TaskContext.get().partitionId()
    seen: dict[int, int] = {}
    for batch in batches:
        shards = batch["shard"].to_numpy(zero_copy_only=False)
        order = np.argsort(shards, kind="stable")
        found, starts, counts = np.unique(shards[order], return_index=True, return_counts=True)
        earlier = np.array([seen.get(s, 0) for s in found.tolist()], np.int64)
        places = np.empty(len(shards), np.int64)
        places[order] = np.arange(len(shards)) + np.repeat(earlier - starts, counts)
        seen.update(zip(found.tolist(), (earlier + counts).tolist()))
        numbered = batch.append_column("_task", pa.array(np.full(len(shards), task, np.int32)))
        yield numbered.append_column("_place", pa.array(places))


def with_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.  The rows are stored once."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema.fields if f.name != "slot")
    rows = stage(map_batches(placed.drop("slot"), _numbered, f"{fields}, _task int, _place long"), "numbered-shards")
    counts = rows.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = W.partitionBy("shard").orderBy("_task").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("shard", "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    slot = (F.col("_start") + F.col("_place")).cast("long")
    return rows.join(starts, ["shard", "_task"]).withColumn("slot", slot).drop("_task", "_place", "_start")


def write_shards(docs: DataFrame, shards: list[Shard], path: str, key: str = "doc_id") -> None:
    """Write whole rows as Parquet to one folder for each region, rack and shard."""
    assign_shards(docs, shards, key).write.partitionBy("region", "rack", "shard").parquet(path)


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document on 16 shards, and its shard once a 17th is added.

    ``size`` is the text's bytes plus 1; a null text counts as empty.
    """
    shards = even_shards(regions=2, racks=2, shards=4)
    text = whole_text().cast("binary")
    docs = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = assign_shards(docs, with_own_region(shards)).withColumnRenamed("shard", "grown_shard")
    placed = assign_shards(grown, shards).drop("region", "rack")
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
