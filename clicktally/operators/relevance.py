"""Relevance of clicked pages, corrected for their position in the results.

People click what stands first, so clicks alone say little about a page further down.  The model is that of
examination: a result is clicked if it is looked at, which depends on its position only, and if it is relevant to
the topic.  Both are fitted by expectation-maximisation over grouped counts.

The log holds clicks, not the results that were shown.  All clicks of a user on one topic within a period, such as an
hour, are taken as one search, and a topic's results as unchanged within a period: a page clicked at a position was
there in all searches of that period, or in its share of them if several pages were clicked there.  Pages that move to
another position between periods are what tells position and relevance apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.session import written

#: Clicks and skips that every page starts with, so that a single click doesn't make a page perfect.
PRIOR_CLICKS, PRIOR_SKIPS = 0.5, 0.5
#: Steps in which a page's relevance settles while the positions stay as they are.
_STEPS = 12


def position_counts(clicks: DataFrame) -> DataFrame:
    """``(name, url, places)`` from clicks ``(period, search, name, url, position)``; a repeated click in a search counts once.

    ``places`` is an array of (position, clicks, shown).
    """
    pages = clicks.distinct().groupBy("name", "period", "position", "url").agg(F.count(F.lit(1)).cast("double").alias("clicks"))
    pages = written(pages, "position-clicks")
    by_place = pages.groupBy("name", "period", "position").agg(F.sum("clicks").alias("all_clicks"))
    searches = clicks.select("name", "period", "search").distinct().groupBy("name", "period").agg(F.count(F.lit(1)).alias("searches"))
    rows = pages.join(by_place, ["name", "period", "position"]).join(searches, ["name", "period"])
    shown = F.greatest(F.col("searches") * F.col("clicks") / F.col("all_clicks"), F.col("clicks"))
    places = rows.groupBy("name", "url", "position").agg(F.sum("clicks").alias("clicks"), F.sum(shown).alias("shown"))
    return places.groupBy("name", "url").agg(F.sort_array(F.collect_list(F.struct("position", "clicks", "shown"))).alias("places"))


def _relevance(examined: Column) -> Column:
    """A page's relevance given how often each position is examined: a skipped page was relevant but not seen, or not."""

    def step(relevance: Column, _: Column) -> Column:
        expected = F.aggregate(
            "places",
            F.lit(PRIOR_CLICKS),
            lambda total, p: total
            + p["clicks"]
            + (p["shown"] - p["clicks"]) * relevance * (1 - examined[p["position"]]) / (1 - relevance * examined[p["position"]] + 1e-12),
        )
        shown = F.aggregate("places", F.lit(PRIOR_CLICKS + PRIOR_SKIPS), lambda total, p: total + p["shown"])
        return expected / shown

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), F.lit(0.5), step)


def fit_relevance(counts: DataFrame, rounds: int = 30, tolerance: float = 5e-3) -> tuple[DataFrame, dict[int, float]]:
    """``(name, url, clicks, shown, relevance)`` of every page, and how often each position is examined.

    ``counts`` is what ``position_counts`` returns.  Each round is one pass over it; only one number per position
    comes back.  Examination is relative to the position that is examined most.
    """
    counts = written(counts, "relevance-counts")
    positions = [r[0] for r in counts.select(F.explode("places.position")).distinct().collect()]
    examined = {position: 0.5 for position in positions}

    def lookup() -> Column:
        if not examined:
            return F.create_map().cast("map<int,double>")
        return F.create_map(*(F.lit(x) for pair in sorted(examined.items()) for x in pair))

    for _ in range(rounds if positions else 0):
        seen = lookup()
        pages = counts.select("places", _relevance(seen).alias("relevance")).select(F.explode("places").alias("p"), "relevance")
        before = seen[F.col("p.position")]
        unseen = before * (1 - F.col("relevance")) / (1 - before * F.col("relevance") + 1e-12)
        looked = F.sum(F.col("p.clicks") + (F.col("p.shown") - F.col("p.clicks")) * unseen) / F.sum("p.shown")
        new = dict(pages.groupBy("p.position").agg(looked).collect())
        most = max(new.values())
        new = {position: value / most for position, value in new.items()}
        moved = max(abs(new[p] - examined[p]) for p in positions)
        examined = new
        if moved < tolerance:
            break
    pages = counts.select(
        "name",
        "url",
        F.aggregate("places", F.lit(0.0), lambda t, p: t + p["clicks"]).cast("bigint").alias("clicks"),
        F.aggregate("places", F.lit(0.0), lambda t, p: t + p["shown"]).alias("shown"),
        _relevance(lookup()).alias("relevance"),
    )
    return pages, examined
