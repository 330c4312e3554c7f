"""Helpers shared by the corpus operators: reading, saving, word hashes, labelled samples."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.session import run_folder

#: A word is a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Long texts are tokenized piece by piece, so that memory follows this size and not the text's.
PIECE = 1 << 20

_SPACE = re.compile(r"[\x20\x09-\x0D]")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps don't repeat its work."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, dots included."""
    return f"`{name.replace('`', '``')}`"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: crc32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE`` characters, cut at white space."""
    start = 0
    while len(text) - start > PIECE:
        gap = _SPACE.search(text, start + PIECE)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def token_hashes(text: str | None, token: re.Pattern[bytes], stems: tuple[int, ...] = ()) -> np.ndarray:
    """A 32-bit hash for each match of ``token`` in the UTF-8 bytes of the text.

    With ``stems``, further rows of the array hash only that many leading bytes of each token.
    """
    parts = []
    for piece in pieces(text or ""):
        found = token.findall(piece.encode("utf-8", "replace"))
        rows = [found, *([word[:size] for word in found] for size in stems)]
        parts.append([np.fromiter(map(zlib.crc32, row), dtype=np.uint32, count=len(found)) for row in rows])
    joined = np.array(parts[0]) if len(parts) == 1 else np.concatenate(parts, axis=1)
    return joined if stems else joined[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, chosen by the hash of their id.

    A document labelled twice takes the higher label; of several texts under one id the first in
    order counts.  Rows without id or label take no part.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, its place from 0 in the given order, without sorting in one task.

    Rows are dealt out by ranges of the order, numbered within their range, and moved up by the number of
    rows in the ranges before.
    """
    keys = [f"order_{i}" for i in range(len(order))]
    ranged = saved(
        df.select("*", *(c.alias(k) for c, k in zip(order, keys, strict=True)))
        .repartitionByRange(*keys)
        .withColumn("range", F.spark_partition_id()),
        "numbered",
    )
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*keys)) - 1
    return (
        ranged.join(F.broadcast(starts), "range")
        .withColumn("position", F.col("start") + place)
        .drop("range", "start", *keys)
    )
