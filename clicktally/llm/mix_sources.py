"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual finish time is the number
of words its source has sent by then, divided by the source's target, so a source with twice the target
moves twice as fast.  All queues are merged by finish time, and the mix ends where the budget of words is
used up: at that point every source has sent close to its target.  A source whose target exceeds its size
starts over, up to ``most`` times.

The queue position of a document is a running total over its source.  It is summed within slices of the
shuffled order, on top of the totals of the slices before, so a source with a third of all documents is
spread over many tasks.

The budget is the number of words of all documents.  Sources are ordered by name, null last, and take the
weights in turn.  Documents without a word are never taken.  Repeated rows queue one after another and may
be taken a different number of times.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.common import WORD, numbered, quoted, saved, table

#: Documents of one source that a task puts in order together, about.
_SLICE = 2_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Targets share the words of all sources by weight.  None exceeds ``most`` times the source's size; what is
    over goes to the others, again by weight.
    """
    place = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    known = saved(
        numbered(sizes, F.col("source").isNull(), F.col("source")).withColumn("weight", place.cast("double")),
        "source-weights",
    )
    cap = F.col("source_size") * F.lit(float(most))
    total = known.agg(F.sum("source_size")).first()[0] or 0
    left, level, full = float(total), 0.0, -1
    while True:
        free = known.where(cap >= F.col("weight") * level) if full >= 0 else known
        weight, held, count = free.agg(F.sum("weight"), F.sum("source_size"), F.count(F.lit(1))).first()
        if not weight or count == full:
            break
        left, full = total - most * (total - held), count
        level = left / weight
    return known.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every document (as struct ``doc``) with its source, words and place in the shuffle."""
    return docs.select(
        F.struct(*map(quoted, keep)).alias("doc"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("shuffle"), "doc_id", F.coalesce("text", F.lit(""))).alias("turn"),
    )


def _queued(rows: DataFrame, weights: tuple[float, ...], most: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with slice, source_size, target and queue position; and the sources' sizes."""
    # Slices are cut by the leading bits, so the order is that of turn itself, however many there are.
    bits = max(6, (rows.count() // _SLICE).bit_length())
    rows = rows.withColumn("slice", F.shiftright("turn", 64 - bits))
    sums = saved(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("sent"), F.max("size").alias("largest")),
        "source-slices",
    )
    sources = sums.groupBy("source").agg(F.sum("sent").alias("source_size"), F.max("largest").alias("largest"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "slice", F.coalesce(F.sum("sent").over(before), F.lit(0)).alias("start"))
    starts = saved(
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slice", "start", "source_size", "target"),
        "source-starts",
    )
    within = Window.partitionBy("r.source", "r.slice").orderBy("turn", "doc.doc_id")
    queue = (
        rows.alias("r")
        .join(starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slice") == F.col("s.slice")))
        .withColumn(
            "sent", F.col("start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .select("doc", "turn", "size", "source_size", "target", "sent")
    )
    return queue, sources


def mixed(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Measured documents with size, source_size, target and ``times``: how often the mix takes them."""
    queue, sources = _queued(rows, weights, most)
    budget, slack = sources.agg(F.sum("source_size"), F.sum("largest")).first()
    if not budget:
        return queue.select("doc", "size", "source_size", "target", F.lit(0).alias("times"))
    finishes = F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)), lambda lap: (lap * F.col("source_size") + F.col("sent")) / F.col("target")
    )
    queue = queue.withColumn("finishes", F.when((F.col("size") > 0) & (F.col("target") > 0), finishes))
    # By this time all sources together have sent the budget, as each is behind by one document at most.
    last = 1 + slack / budget
    sends = (
        queue.select("size", "turn", F.explode("finishes").alias("finish"))
        .where(F.col("finish") <= last)
        .repartitionByRange("finish", "turn")
        .select("size", "turn", "finish", F.spark_partition_id().alias("part"))
    )
    sends = saved(sends, "sends")
    end, used = None, 0
    for part, words in sends.groupBy("part").agg(F.sum("size")).orderBy("part").collect():
        if used + words > budget:
            total = F.sum("size").over(Window.partitionBy("part").orderBy("finish", "turn"))
            over = sends.where(F.col("part") == part).withColumn("total", total).where(F.col("total") > budget - used)
            end = over.agg(F.min("finish")).first()[0]
            break
        used += words
    taken = F.filter("finishes", lambda t: t < end if end is not None else t <= last)
    return queue.select(
        "doc", "size", "source_size", "target", F.coalesce(F.when(F.col("finishes").isNotNull(), F.size(taken)), F.lit(0)).alias("times")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as it is taken."""
    taken = mixed(measured(docs, *docs.columns), weights, most).where("times > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes at source weights 5, 2, 1."""
    rows = saved(measured(table(spark, data_dir, "documents"), "doc_id"), "measured")
    return mixed(rows).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
