"""Approximate answers that stay cheap at any scale.

* Distinct counts use a HyperLogLog sketch: a few KB per task, merged without
  shuffling keys.
* ``frequent_items`` reads its input once and estimates the counts of frequent
  keys within a stated error.
* ``heavy_hitters`` gives exact counts, in two passes.  A frequent-items sketch
  (``approx_top_k``) proposes at most ``candidates`` keys without shuffling
  keys; then the proposed keys -- a set of known, bounded size, safe to
  broadcast -- are counted exactly in a second scan.  Reported counts are
  therefore exact, and a key is reported exactly when its share reaches the
  threshold.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, alias: str, bits: int = 14) -> DataFrame:
    """One row: the estimated number of distinct values of ``column`` (DOUBLE), NULL left out.

    The standard error is about ``1 / sqrt(2 ** bits)``.  Values are hashed first, as the sketch itself
    would ignore the empty string.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(bits))).cast("double").alias(alias))


def frequent_items(
    df: DataFrame, key: str, share: float = 0.01, error: float = 0.02, alias: str = "count_estimate"
) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts: ``(key, <alias>)``.

    Every such key is reported.  Estimates are never too low, and at most ``error`` too high for a key at the
    threshold; a key just below it can therefore be reported too.
    """
    # The sketch is off by at most 3.5 rows in as many rows as it has counters.
    tracked = math.ceil(3.5 / (error * share))
    sketch = df.agg(
        F.expr(f"approx_top_k(`{key}`, {math.ceil(2 / share)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    found = sketch.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.col("n") * F.lit(Decimal(str(share))))
    return found.select(F.col("t.item").alias(key), F.col("t.count").cast("double").alias(alias))


def heavy_hitters(
    df: DataFrame,
    key: str,
    share: float = 0.01,
    candidates: int | None = None,
    tracked: int | None = None,
    alias: str = "count_estimate",
) -> DataFrame:
    """Keys holding at least ``share`` of all rows: ``(key, <alias>)``.

    The sketch keeps ``tracked`` counters, so its estimates are off by at most
    a few rows in every ``tracked`` rows -- well under half the threshold when
    ``tracked >= 40 / share``.  At most ``1 / share`` keys reach the threshold
    and fewer than ``2 / share`` keys can look as if they do, so with
    ``candidates >= 2 / share`` every key at the threshold is proposed, and the
    exact recount decides.  Both follow ``share`` unless given.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    candidates = math.ceil(2 / share) if candidates is None else candidates
    tracked = math.ceil(100 / share) if tracked is None else tracked
    if candidates < int(2 / share):
        raise ValueError("candidates must be at least 2 / share")
    if tracked < int(40 / share):
        raise ValueError("tracked must be at least 40 / share")
    keys = df.select(F.col(key).alias("k"))
    sketch = keys.agg(
        F.expr(f"approx_top_k(k, {int(candidates)}, {int(tracked)})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    proposed = sketch.select(F.explode("top").alias("t"), "n").select(F.col("t.item").alias("k"), "n")
    exact = keys.join(F.broadcast(proposed), "k", "inner").groupBy("k", "n").agg(F.count(F.lit(1)).alias("c"))
    # The threshold is compared in decimal arithmetic: n * 0.01 in floating
    # point can land just above an exact integer boundary.
    threshold = F.col("n") * F.lit(Decimal(str(share)))
    return exact.where(F.col("c") >= threshold).select(
        F.col("k").alias(key), F.col("c").cast("double").alias(alias)
    )
