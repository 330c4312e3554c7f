"""Balanced shards by histogram sort.

Documents are sorted by a key made of the hash of their text and, below it, the hash of their id, so that
copies of a text are neighbours.  Shards are ranges of that order.  Their boundaries are found by counting:
each round sums the exact bytes between candidate keys over all partitions, and only the interval that holds
a boundary is divided further, until the bytes below a candidate are within the tolerance.  Then the
documents are exchanged once, straight to their place.

All copies of a text are in one shard unless they outweigh a shard; then a boundary may fall between them.  Texts whose
copies outweigh the tolerance could lie across a boundary, so they are given to shards first, the heaviest first to the emptiest
shard, and the boundaries divide the rest into what is left to each.  Null texts count one byte, like empty ones.  Repeated rows are neighbours with
places of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.common import saved, table

#: Key bits that one round of counting resolves.
_ROUND_BITS = 12
#: Low bits of the key that tell copies of a text apart.
_COPY_BITS = 24
#: Documents that a task puts in order together, about.
_CELL = 2_000


def _key() -> Column:
    """62 bits: the text's hash above, the document's own hash below."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), _COPY_BITS + 2)
    own = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copy")), 64 - _COPY_BITS)
    return F.shiftleft(text, _COPY_BITS).bitwiseOR(own)


def heavy_texts(keys: DataFrame, total: int, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """(size, text) of the texts whose copies outweigh the tolerance but not a shard: ``shards / tolerance`` at most."""
    texts = keys.groupBy(F.shiftright("key", _COPY_BITS).alias("text")).agg(F.sum("size").alias("size"))
    return [(r["size"], r["text"]) for r in texts.where(F.col("size").between(tolerance * total / shards, total / shards)).collect()]


def spread_texts(texts: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """The shard of each text, and the bytes that each shard gets by them."""
    given, loads = {}, [0] * shards
    for size, text in sorted(texts, reverse=True):
        emptiest = loads.index(min(loads))
        given[text] = emptiest
        loads[emptiest] += size
    return given, loads


def room_left(loads: list[int], rest: int) -> list[float]:
    """What each shard takes of the remaining bytes so that all come as near to equal as their loads allow."""
    for full in range(len(loads)):
        open_loads = sorted(loads)[: len(loads) - full]
        level = (sum(open_loads) + rest) / len(open_loads)
        if level >= open_loads[-1]:
            break
    return [max(0.0, level - load) for load in loads]


def boundaries(keys: DataFrame, rooms: list[float], allowed: float) -> list[int]:
    """The first keys of shards 1 and on, from (key, size), so that each shard's bytes fill its room.

    Exact bytes decide every step; a boundary may miss its place by ``allowed`` bytes.
    """
    # Goal: bytes below the boundary.  Node: the interval that holds it, by its leading bits; below: bytes before it.
    open_goals = {i: (sum(rooms[:i]), 0, 0) for i in range(1, len(rooms))}
    found, bits = {}, 62
    while open_goals:
        above, bits = bits, max(0, bits - _ROUND_BITS)
        nodes = sorted({node for _, node, _ in open_goals.values()})
        counted = (
            keys.where(F.shiftright("key", above).isin(nodes))
            .groupBy(F.shiftright("key", bits).alias("node"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        children: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counted):
            children.setdefault(row["node"] >> (above - bits), []).append((row["node"], row["size"]))
        for i, (goal, node, below) in list(open_goals.items()):
            for child, size in children.get(node, []):
                if below + size < goal:
                    below += size
                    continue
                under, over = goal - below, below + size - goal
                if min(under, over) <= allowed or bits == 0:
                    found[i] = (child if under <= over else child + 1) << bits
                    del open_goals[i]
                else:
                    open_goals[i] = (goal, child, below)
                break
            else:
                found[i] = (node + 1) << above
                del open_goals[i]
    return [found[i] for i in sorted(found)]


def sharded(docs: DataFrame, shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """Every document (as struct ``doc``) with its size in bytes, its shard and its slot there, from 0 on."""
    rows = docs.select(
        F.struct("*").alias("doc"),
        _key().alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    keys = saved(rows.select("key", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    given, loads = spread_texts(heavy_texts(keys, total, shards, tolerance), shards)
    text = F.shiftright("key", _COPY_BITS)
    given = docs.sparkSession.createDataFrame(list(given.items()), "heavy BIGINT, given INT")
    others = keys.join(F.broadcast(given), text == F.col("heavy"), "left_anti")
    starts = boundaries(others, room_left(loads, total - sum(loads)), tolerance * total / shards)
    by_range = sum((F.when(F.col("key") >= start, 1).otherwise(0) for start in starts), F.lit(0)).cast("int")
    # Cells are short ranges of the order; a cell filled by copies of few texts is divided by the copies' own hash.
    wide = 62 - max(8, math.ceil(math.log2(max(1, keys.count() / _CELL))))
    crowded = keys.groupBy(F.shiftright("key", wide).alias("cell")).count().where(F.col("count") > 4 * _CELL)
    crowded = saved(crowded.select("cell", F.lit(True).alias("crowded")), "crowded-cells")

    def placed(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(given), text == F.col("heavy"), "left").withColumn("shard", F.coalesce("given", by_range))
        df = df.drop("heavy", "given").withColumn("cell", F.shiftright("key", wide))
        part = F.when(F.col("crowded"), F.pmod(F.shiftright("key", _COPY_BITS - 12), F.lit(1 << 12))).otherwise(0)
        return df.join(crowded, "cell", "left").withColumn("part", part)

    sizes = placed(keys).groupBy("shard", "cell", "part").count()
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "cell", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell", "part").orderBy("key", "doc.doc_id")
    return (
        placed(rows)
        .join(saved(offsets, "shard-offsets"), ["shard", "cell", "part"])
        .select("doc", "size", "text_crc32", "shard", (F.col("start") + F.row_number().over(within) - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes over all documents."""
    return sharded(table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
