"""Quality rules by weak supervision: rules vote, and their accuracies are learned from their agreement.

Each rule reads a few measures of a text and votes good or bad, or abstains where the measure says little.
Nobody labels anything: expectation-maximisation finds, over all documents, how each rule votes on good and on
bad ones, from how it agrees with the others.  A document's votes then give the posterior probability that it
is good, so one odd measure alone doesn't remove a document.  The learning needs only the number of documents
per combination of votes, a table whose size depends on the number of rules.

Two hard limits stand beside the votes: texts of fewer than 20 words, and texts with more than 30% of their
words in repeated passages of eight words, are never kept.  Null texts have no words.  Repeated rows get equal
verdicts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import WORD, bound, saved, table

_WINDOW = 8


@dataclass(frozen=True)
class VotingRule:
    """Votes good up to ``good`` and bad from ``bad`` on; abstains between them and where the measure is null."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        measure = F.expr(self.measure)
        return F.when(measure <= self.good, 1).when(measure >= self.bad, -1).otherwise(0)


RULES = (
    VotingRule("symbols", "try_divide(n_symbols, word_chars)", 0.005, 0.03),
    VotingRule("capitals", "try_divide(n_capitals, word_chars)", 0.08, 0.25),
    VotingRule("exclamations", "try_divide(n_exclamations, n_words)", 0.02, 0.15),
    VotingRule("other characters", "try_divide(n_others, word_chars)", 0.06, 0.12),
    VotingRule("punctuation runs", "try_divide(n_runs, n_words)", 0.02, 0.15),
    VotingRule("repeated words", "try_divide(n_repeat_words, n_words)", 0.05, 0.3),
    VotingRule("repeated lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.5),
    VotingRule("word length", "abs(try_divide(word_chars, n_words) - 6)", 2.5, 5.0),
    VotingRule("sentences", "try_divide(n_words, n_stops)", 40.0, 120.0),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def starts(sorted_pairs: Column) -> Column:
            def repeated(pair: Column, i: Column) -> Column:
                near = [F.get(sorted_pairs, i + step)["hash"] == pair["hash"] for step in (-1, 1)]
                return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

            return F.sort_array(F.transform(F.filter(sorted_pairs, repeated), lambda pair: pair["at"]))

        def union(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(_WINDOW)), F.lit(_WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return bound(bound(pairs, starts), union)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))
    some = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= _WINDOW, 0).otherwise(some)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules read, all as long."""
    text = F.coalesce("text", F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
        )

    counts = docs.select(
        "doc_id",
        bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("words"),
        bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"[^\p{L}\s]")).alias("n_others"),
        F.regexp_count(text, F.lit(r"[\p{P}\p{S}]{2,}|(?<=\s)[\p{P}\p{S}](?=\s)")).alias("n_runs"),
        F.regexp_count(text, F.lit(r"[.!?。]")).alias("n_stops"),
    )
    counts = counts.select("doc_id", "words.*", "lines.*", *counts.columns[3:])
    return counts.select("doc_id", *(F.col(c).cast("long") for c in counts.columns[1:]))


_VOTES = (1, 0, -1)


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents; per rule, the chances of a good vote, none and a bad one, on good and on bad ones."""

    good_share: float
    on_good: tuple[tuple[float, ...], ...]
    on_bad: tuple[tuple[float, ...], ...]

    def weights(self) -> list[dict[int, float]]:
        """Per rule and vote, what it adds to the log odds that a document is good."""
        return [
            {vote: math.log(g / b) for vote, g, b in zip(_VOTES, good, bad, strict=True)}
            for good, bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        odds = math.log(self.good_share / (1 - self.good_share))
        return odds + sum(weight[vote] for vote, weight in zip(votes, self.weights(), strict=True))


def learn_accuracies(counts: dict[tuple[int, ...], int], rounds: int = 60) -> VoteModel:
    """Expectation-maximisation over the number of documents per combination of votes.

    It starts from rules that are mostly right.  A few imagined documents that vote like the start keep the
    chances away from 0 and 1 and the classes in their places where a rule hardly ever votes.
    """
    rules = len(next(iter(counts), ()))
    start = {"good": (0.9, 0.08, 0.02), "bad": (0.5, 0.2, 0.3)}
    model = VoteModel(0.85, (start["good"],) * rules, (start["bad"],) * rules)
    for _ in range(rounds):
        good = {votes: 1 / (1 + math.exp(-model.log_odds(votes))) for votes in counts}

        def chances(rule: int, kind: str, belongs: dict[tuple[int, ...], float]) -> tuple[float, ...]:
            cast = [4 * chance for chance in start[kind]]
            for votes, n in counts.items():
                cast[_VOTES.index(votes[rule])] += n * belongs[votes]
            return tuple(c / sum(cast) for c in cast)

        bad = {votes: 1 - p for votes, p in good.items()}
        share = (sum(n * good[votes] for votes, n in counts.items()) + 4) / (sum(counts.values()) + 5)
        model = VoteModel(
            share,
            tuple(chances(r, "good", good) for r in range(rules)),
            tuple(chances(r, "bad", bad) for r in range(rules)),
        )
    return model


def quality_verdicts(docs: DataFrame, rules: tuple[VotingRule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """Measures of every document with ``base_failed``, the posterior ``quality`` and ``kept``."""
    measured = text_measures(docs)
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    measured = saved(measured.select("*", votes), "text-measures")
    counts = {tuple(row["votes"]): row["count"] for row in measured.groupBy("votes").count().collect()}
    model = learn_accuracies(counts)
    odds = F.lit(math.log(model.good_share / (1 - model.good_share)))
    for r, weight in enumerate(model.weights()):
        odds += F.when(F.col("votes")[r] > 0, weight[1]).when(F.col("votes")[r] < 0, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document, with the measures behind it."""
    return quality_verdicts(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )
