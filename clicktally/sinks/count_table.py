"""Count tables that several writers load into, batch after batch.

A ``CountTable`` keeps counts per key as what each load brought, in plain Parquet folders:

    <root>/loads/day=<day>/load=<token>/   one load: keys, counts, its writer and batch id
    <root>/closed/until=<day>/...          the sums of all loads up to a day

A load appends its own keys and reads nothing, so loads may run at the same time and in any order.  Reading takes one row for
each writer, batch and key and applies them to the stored counts in one aggregation.  A load that is repeated after a
failure, under the same writer and batch id, therefore counts once, however far it had come the first time.  It must
hold the same counts again, as a stream's replayed micro-batch does.

``upsert_add`` adds to the count of a key, ``upsert_replace`` sets it; what is added later counts on top.  Later
means by the clock of the program that started the load.

``close_days`` sums what past days brought into one table, so that reading doesn't slow down with the number of loads.
Nothing is ever overwritten or deleted.

Tie the writer id to a stream's checkpoint: a new checkpoint restarts batch ids at 0.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LIST_COLUMNS = "writer STRING, batch_id BIGINT"
_LOAD_COLUMNS = f"{_LIST_COLUMNS}, kind STRING, at BIGINT"
#: Days before the last closed one in which loads may still have arrived late.
_LATE_DAYS = 1


@dataclass(frozen=True)
class Closed:
    """The newest sum of past loads: its last day, and its folder below the table's root."""

    until: date
    folder: str


class CountTable:
    """A table ``(keys, count)`` under the folder ``root``.

    ``key`` names the key column, or several with their types: ``{"hour": "BIGINT", "name": "STRING"}``.  ``base`` is a
    Parquet table with the counts before the first load; it is read in place.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str | dict[str, str], count: str = "count", base: str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        types = {key: "STRING"} if isinstance(key, str) else dict(key)
        self.keys = list(types)
        self.count = count
        self.base = base
        self.schema = ", ".join(f"`{name}` {kind}" for name, kind in types.items()) + f", `{count}` BIGINT"

    @property
    def key(self) -> str:
        """The only key column, or the last one."""
        return self.keys[-1]

    # -- loading -----------------------------------------------------------

    def _load(self, kind: str, counts: DataFrame, writer: str, batch_id: int) -> None:
        # Summed first: a frequent key leaves each task as one row.
        rows = counts.groupBy(*self.keys).agg(F.sum(F.col(self.count).cast("bigint")).alias(self.count))
        rows = rows.select(
            "*",
            F.lit(writer).alias("writer"),
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
            F.lit(kind).alias("kind"),
            F.lit(time.time_ns()).cast("bigint").alias("at"),
        )
        rows.write.mode("errorifexists").parquet(f"{self.root}/loads/day={datetime.now(UTC).date()}/load={uuid.uuid4().hex}")

    def upsert_add(self, counts: DataFrame, writer: str, batch_id: int) -> None:
        """Add one load's counts: known keys grow, new keys are inserted, others stay."""
        self._load("add", counts, writer, batch_id)

    def upsert_replace(self, totals: DataFrame, writer: str, batch_id: int) -> None:
        """Set known keys to the new totals, insert new keys, keep the others."""
        self._load("replace", totals, writer, batch_id)

    # -- reading -----------------------------------------------------------

    def _found(self, path: str, schema: str) -> DataFrame | None:
        """Parquet folders below the root; None if nothing was written there yet."""
        try:
            return self.spark.read.schema(schema).option("basePath", self.root).parquet(f"{self.root}/{path}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _last_closed(self) -> Closed | None:
        # The list of loads is written last: a day counts as closed once it has one.
        lists = self._found("closed/until=*/table=*/loads", f"{_LIST_COLUMNS}, until DATE, table STRING")
        newest = lists.agg(F.max(F.struct("until", "table"))).first()[0] if lists is not None else None
        return newest and Closed(newest["until"], f"closed/until={newest['until']}/table={newest['table']}")

    def _closed_loads(self, closed: Closed | None) -> DataFrame:
        if closed is None:
            return self.spark.createDataFrame([], _LIST_COLUMNS)
        return self._found(f"{closed.folder}/loads", _LIST_COLUMNS).select("writer", "batch_id")

    def _open_loads(self, closed: Closed | None, until: date | None = None) -> DataFrame:
        """Rows of the loads that the last closed table doesn't hold, up to a day."""
        days = "day=*"
        if closed is not None:
            first = closed.until - timedelta(days=_LATE_DAYS)
            open_days = (datetime.now(UTC).date() - first).days + 2
            days = "{" + ",".join(f"day={first + timedelta(days=i)}" for i in range(open_days)) + "}"
        schema = f"{self.schema}, {_LOAD_COLUMNS}, day DATE"
        rows = self._found(f"loads/{days}/load=*", schema)
        rows = self.spark.createDataFrame([], schema) if rows is None else rows
        if until is not None:
            rows = rows.where(F.col("day") <= F.lit(until))
        if closed is not None:
            rows = rows.join(self._closed_loads(closed), ["writer", "batch_id"], "left_anti")
        return rows.select(*self.keys, self.count, "writer", "batch_id", "kind", "at")

    def _start(self, closed: Closed | None) -> DataFrame:
        """The counts that open loads are applied to."""
        if closed is not None:
            return self._found(f"{closed.folder}/counts", self.schema)
        if self.base is not None:
            return self.spark.read.schema(self.schema).parquet(self.base)
        return self.spark.createDataFrame([], self.schema)

    def _current(self, closed: Closed | None, until: date | None = None) -> DataFrame:
        start = self._start(closed).select(
            *self.keys,
            self.count,
            F.lit("").alias("writer"),
            F.lit(-1).cast("bigint").alias("batch_id"),
            F.lit("replace").alias("kind"),
            F.lit(-1).cast("bigint").alias("at"),
        )
        # Partitioned by key once; all that follows stays within a partition.
        rows = start.unionByName(self._open_loads(closed, until)).repartition(*self.keys)
        once = rows.groupBy(*self.keys, "writer", "batch_id", "kind").agg(F.min(F.struct("at", self.count)).alias("first"))
        at = F.col("first.at")
        last_set = F.max(F.when(F.col("kind") == "replace", at)).over(Window.partitionBy(*self.keys))
        counted = once.withColumn("last_set", F.coalesce(last_set, F.lit(-1))).where(
            (at > F.col("last_set")) | ((F.col("kind") == "replace") & (at == F.col("last_set")))
        )
        return counted.groupBy(*self.keys).agg(F.sum(f"first.{self.count}").cast("bigint").alias(self.count))

    def read(self) -> DataFrame:
        """The current counts: the base table with all loads so far."""
        return self._current(self._last_closed())

    def batches(self, writer: str | None = None) -> DataFrame:
        """What each load brought, ``(writer, batch_id, keys, count)``, back to the last closed day."""
        rows = self._open_loads(self._last_closed())
        if writer is not None:
            rows = rows.where(F.col("writer") == writer)
        once = rows.groupBy("writer", "batch_id", *self.keys).agg(F.min(F.struct("at", self.count)).alias("first"))
        return once.select("writer", "batch_id", *self.keys, f"first.{self.count}")

    def loads(self) -> DataFrame:
        """``(writer, batch_id)`` of every load that the table holds."""
        closed = self._last_closed()
        return self._open_loads(closed).select("writer", "batch_id").distinct().unionByName(self._closed_loads(closed))

    # -- upkeep ------------------------------------------------------------

    def close_days(self, until: date) -> None:
        """Sum all loads up to ``until`` into one table, from which later reads start.

        Close a day when its loads have ended.  A load of such a day that is repeated later still changes nothing.
        """
        closed = self._last_closed()
        if closed is not None and until <= closed.until:
            return
        folder = f"{self.root}/closed/until={until}/table={uuid.uuid4().hex}"
        loads = self._open_loads(closed, until).select("writer", "batch_id").distinct().unionByName(self._closed_loads(closed))
        self._current(closed, until).write.mode("errorifexists").parquet(f"{folder}/counts")
        loads.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/loads")


def merged(stored: DataFrame, counts: DataFrame, keys: str | Sequence[str], count: str = "count") -> DataFrame:
    """``stored`` plus ``counts`` per key, both summed before the one shuffle."""
    names = [keys] if isinstance(keys, str) else list(keys)
    rows = stored.select(*names, count).unionAll(counts.select(*names, count))
    return rows.groupBy(*names).agg(F.sum(F.col(count).cast("bigint")).alias(count))
