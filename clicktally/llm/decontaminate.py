"""Benchmark decontamination: greedy string tiling of test items over documents.

Test items are cut into runs of ``least`` words; so is every document, and shared runs join a document
with the items it may hold.  For each such pair, greedy string tiling covers the item with passages of
the document: the longest common passage is marked first, then the longest among the words still
unmarked, down to ``least`` words.  Tiles may lie anywhere in the document, so an item whose sentences
were moved about or split up is still found.  A document is contaminated if tiles cover at least
``coverage`` of an item's words.

Words are compared in lower case and without punctuation; in scripts written without spaces each character is a word.
Items come to the tasks in blocks of bounded size, and each block meets all documents, so a benchmark of any size takes
the same way.  Null or empty texts match nothing.  An item shorter than ``least`` words says too little to be looked
for inside a text: only a document with the same words and no others holds it.  Repeated rows and items each give their
own result rows.  Texts of any length are read whole, and repeated words cost no more than others.  Empty tables give no
rows, and further columns of the documents are kept as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import saved, table, token_hashes

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+")
#: Thai, kana and Chinese characters, which are written without spaces, and the punctuation between them.
_UNSPACED = re.compile("[\u0e00-\u0e7f\u3041-\u9fff]")
_UNSPACED_MARKS = re.compile("[\u3000-\u3040\uff01-\uff0f\uff1a-\uff1f]")


@dataclass(frozen=True)
class TilingSettings:
    """``block_words`` bounds the test items that tasks hold at once."""

    least: int = 5
    coverage: float = 0.5
    block_words: int = 2_000_000


def words(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    if _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _UNSPACED_MARKS.sub(" ", text))
    return token_hashes(text, _TOKEN)


def rolling_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2**64, of all runs of ``length`` words."""
    n = len(h) - length + 1
    if n <= 0:
        return np.array([], np.uint64)
    h = h.astype(np.uint64) + np.uint64(1)
    out = h[:n].copy()
    for k in range(1, length):
        out *= _FACTOR
        out += h[k : k + n]
    return out


class _Runs:
    """The Karp-Rabin hashes of a text's unmarked runs, for any length."""

    def __init__(self, h: np.ndarray, powers: np.ndarray):
        self.powers = powers
        self.sums = np.zeros(len(h) + 1, np.uint64)
        self.sums[1:] = np.cumsum((h.astype(np.uint64) + np.uint64(1)) * powers[: len(h)], dtype=np.uint64)
        self.free = np.ones(len(h), bool)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``length`` words without a marked word."""
        marked = np.r_[0, np.cumsum(~self.free)]
        starts = np.flatnonzero(marked[length:] == marked[: max(0, len(marked) - length)])
        # The difference of two sums, brought to the same power wherever the run starts.
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts]

    def keep(self, starts: np.ndarray, length: int) -> None:
        """Mark all words outside the runs of ``length`` words that begin at ``starts``."""
        inside = np.zeros(len(self.free) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + length, -1)
        self.free &= np.cumsum(inside)[:-1] > 0


def greedy_tiles(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start in doc, start in item, words) of the tiles, longest first; tiles never overlap.

    Of equally long passages the one first in the item, then first in the document, is marked.  The greatest length
    is found by halving, since a shared passage holds shared ones of every smaller length.
    """
    longest = min(len(doc), len(item))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(max(len(doc), len(item)), _FACTOR)], dtype=np.uint64)
    in_doc, in_item = _Runs(doc, powers), _Runs(item, powers)
    if longest >= least:
        # Tiles are made of shared runs of the least length; all other words are out from the start.
        (at_doc, seeds), (at_item, runs) = in_doc.unmarked(least), in_item.unmarked(least)
        in_doc.keep(at_doc[np.isin(seeds, runs)], least)
        in_item.keep(at_item[np.isin(runs, seeds)], least)
    tiles = []
    while True:
        low = least - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(in_item.unmarked(middle)[1], in_doc.unmarked(middle)[1]).any():
                low = middle
            else:
                longest = middle - 1
        if low < least:
            return tiles
        at_doc, seeds = in_doc.unmarked(low)
        order = np.argsort(seeds, kind="stable")
        at_doc, seeds = at_doc[order], seeds[order]
        # A place in the document that is taken stays taken, so each is tried once for all equal runs of the item.
        places: dict[int, Iterator[int]] = {}
        for start, run in zip(*in_item.unmarked(low), strict=True):
            first, last = np.searchsorted(seeds, run), np.searchsorted(seeds, run, "right")
            untried = places.setdefault(int(run), iter(at_doc[first:last].tolist()))
            if first == last or not in_item.free[start : start + low].all():
                continue
            place = next((p for p in untried if in_doc.free[p : p + low].all()), None)
            if place is not None:
                in_doc.free[place : place + low] = in_item.free[start : start + low] = False
                tiles.append((place, int(start), low))


class ItemBlock:
    """Test items with an index from the hashes of their runs to the items that hold them."""

    def __init__(self, items: list[tuple[int, np.ndarray]], least: int, coverage: float):
        self.ids = [i for i, _ in items]
        self.words = [w for _, w in items]
        self.least, self.coverage = least, coverage
        self.short: dict[int, list[tuple[int, int]]] = {}
        runs, owner, place = [], [], []
        for k, w in enumerate(self.words):
            if 0 < len(w) < least:
                self.short.setdefault(len(w), []).append((int(rolling_hashes(w, len(w))[0]), k))
            hashes = rolling_hashes(w, least)
            runs.append(hashes)
            owner.append(np.full(len(hashes), k))
            place.append(np.arange(len(hashes)))
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.runs, self.owner, self.place = (np.concatenate(x)[order] for x in (runs, owner, place))
        # Most runs of most documents are ruled out by the leading bits of their hash.
        self.leading = np.zeros(1 << 22, bool)
        self.leading[self.runs >> np.uint64(42)] = True

    def matches(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """(item id, coverage, tiles, words of the longest tile) of the items that the text holds."""
        doc = words(text)
        if len(doc) in self.short:
            whole = int(rolling_hashes(doc, len(doc))[0])
            yield from ((self.ids[k], 1.0, 1, len(doc)) for run, k in self.short[len(doc)] if run == whole)
        if not len(self.runs):
            return
        seeds = rolling_hashes(doc, self.least)
        seeds = np.unique(seeds[self.leading[seeds >> np.uint64(42)]])
        low = np.searchsorted(self.runs, seeds)
        low[low == len(self.runs)] = 0
        seeds = seeds[self.runs[low] == seeds]
        if not len(seeds):
            return
        low, high = (np.searchsorted(self.runs, seeds, side) for side in ("left", "right"))
        hits = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
        for k in np.unique(self.owner[hits]):
            item = self.words[k]
            # Tiles are made of shared runs: what these leave open no tile can cover.
            reach = np.zeros(len(item) + 1, int)
            starts = self.place[hits[self.owner[hits] == k]]
            np.add.at(reach, starts, 1)
            np.add.at(reach, starts + self.least, -1)
            if (np.cumsum(reach)[:-1] > 0).sum() < self.coverage * len(item):
                continue
            tiles = greedy_tiles(doc, item, self.least)
            covered = sum(t[2] for t in tiles) / len(item)
            if covered >= self.coverage:
                yield self.ids[k], covered, len(tiles), tiles[0][2]


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = words(row["text"])
        if block and held + len(item) > size:
            yield block
            block, held = [], 0
        block.append((row["item_id"], item))
        held += len(item)
    if block:
        yield block


def _matches(shared: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf("array<struct<item_id:long,coverage:double,n_tiles:int,longest_tile:int>>")
    def matches(texts: pd.Series) -> pd.Series:
        names = ("item_id", "coverage", "n_tiles", "longest_tile")
        return texts.map(lambda t: [dict(zip(names, m, strict=True)) for m in shared.value.matches(t)])

    return matches


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """(key, item_id, coverage, n_tiles, longest_tile) of every test item that a document holds."""
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, coverage double, n_tiles int, longest_tile int"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, settings.block_words):
        shared = spark.sparkContext.broadcast(ItemBlock(items, settings.least, settings.coverage))
        rows = docs.select(key, F.explode(_matches(shared)(F.coalesce("text", F.lit("")))).alias("m"))
        rows = rows.select(key, "m.*")
        found = found.unionAll(saved(rows, "benchmark-matches"))
        shared.unpersist()
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()) -> DataFrame:
    """The documents that hold no test item, columns unchanged."""
    key = "text_digest_of_row"
    keyed = docs.withColumn(key, F.md5("text"))
    held = benchmark_matches(keyed, benchmark, key, settings).select(key).distinct()
    return keyed.join(held, key, "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
