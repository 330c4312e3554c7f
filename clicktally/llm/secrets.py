"""Secret scans with an inverted index of trigrams.

Every rule is a regular expression.  From its mandatory literal parts follows a Boolean query of trigrams: an
OR over the alternatives of the expression, each an AND of the trigrams in it.  ``password|token`` asks for
(pas AND ass AND ...) OR (tok AND oke AND ken).  The index holds a posting, trigram and text, for every trigram that a rule
asks for.  Intersecting postings gives each rule's candidates, and only these are read by the expression itself; a rule
without a mandatory trigram, such as a long run of hex digits, reads all texts.

Texts are known to the index by a 64-bit hash.  Two texts with the same hash share their postings, which makes more
candidates but loses none.

Matches are leftmost and don't overlap within a rule; those with too short a value are dropped after matching.
Positions count code points.  Null and empty texts have no spans.  Repeated rows each give a result row.  Texts are read
whole, in a time that follows their length and number of matches.  An empty table gives no rows, and further columns are
not looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import bound, saved, table

_GAP = "\0"
#: Matches whose positions are summed up together.
_BLOCK = 128


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; the text of ``group`` needs ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
FURTHER_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"ghp_[A-Za-z0-9]{36,}"),
)


def _literals(parsed: regex.SubPattern) -> list[str]:
    """The alternatives of an expression as literal text, with a gap for everything that varies."""
    texts = [""]
    for op, value in parsed:
        if op is ops.LITERAL:
            parts = [chr(value)]
        elif op is ops.SUBPATTERN:
            parts = _literals(value[3])
        elif op is ops.BRANCH:
            parts = [text for branch in value[1] for text in _literals(branch)]
        elif op is ops.MAX_REPEAT and value[0] > 0:
            parts = [text + _GAP for text in _literals(value[2])]
        elif op is ops.MAX_REPEAT and value[1] == 1 and all(o is ops.LITERAL for o, _ in value[2]):
            parts = ["", *_literals(value[2])]
        else:
            parts = [_GAP]
        texts = [text + part for text in texts for part in parts]
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams that a matching text must hold, in lower case; empty if there are none."""
    alternatives = [
        frozenset(run[i : i + 3] for run in text.lower().split(_GAP) for i in range(len(run) - 2))
        for text in _literals(regex.parse(pattern))
    ]
    return alternatives if all(alternatives) else []


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """(start, rank, end) of the rule's matches, from the lengths of the matches and of what lies between.

    Positions are running sums.  They are taken over blocks first and then within each, since a list that grows match by
    match is copied every time.
    """
    pattern = F.lit(rule.pattern)
    parts = F.transform(
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        ),
        lambda part: F.struct(
            F.char_length(part["gap"]).alias("gap"),
            F.coalesce(F.char_length(part["found"]), F.lit(0)).alias("found"),
            F.coalesce(F.char_length(part["value"]) >= rule.least, F.lit(False)).alias("long"),
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,long:boolean>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["found"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["long"].alias("long"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def within(block: Column) -> Column:
        start = F.struct(block["start"].alias("at"), none.alias("spans"))
        return F.aggregate(block["parts"], start, add, lambda done: done["spans"])

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda sum_, part: sum_ + part["gap"] + part["found"])

    def placed(blocks: Column) -> Column:
        starts = F.aggregate(
            blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + length(block)))
        )
        starts = F.slice(starts, 1, F.size(blocks))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("parts"), starts.alias("start")), within))

    def in_blocks(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(every), F.lit(_BLOCK))
        return bound(F.transform(firsts, lambda first: F.slice(every, first, _BLOCK)), placed)

    return F.transform(F.filter(bound(parts, in_blocks), lambda s: s["long"]), lambda s: F.struct(s["start"], s["rank"], s["end"]))


def candidates(texts: DataFrame, queries: list[list[frozenset[str]]]) -> DataFrame:
    """(key, rules): the texts that answer any of the trigram queries, with the places of these queries.

    ``texts`` has a key and a text; rows with equal keys count as one text.
    """
    alternatives = [(rule, trigrams) for rule, query in enumerate(queries) for trigrams in query]
    asked = sorted({trigram for _, trigrams in alternatives for trigram in trigrams})
    held = bound(F.lower("text"), lambda t: F.array(*(F.when(F.contains(t, F.lit(g)), F.lit(g)) for g in asked)))
    postings = texts.select("key", F.explode(F.array_compact(held)).alias("trigram")).distinct()

    # What each trigram is part of: (rule, alternative, number of trigrams that the alternative needs).
    def uses(trigram: str) -> Column:
        found = [(rule, i, len(trigrams)) for i, (rule, trigrams) in enumerate(alternatives) if trigram in trigrams]
        return F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("rule", "alternative", "need"), use, strict=True))) for use in found))

    part_of = F.create_map(*(c for trigram in asked for c in (F.lit(trigram), uses(trigram))))
    # A text lies in the intersection of an alternative's postings if it has one for each of its trigrams.
    return (
        postings.select("key", F.explode(part_of[F.col("trigram")]).alias("use"))
        .groupBy("key", "use.rule", "use.alternative", "use.need")
        .count()
        .where("count = need")
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """(doc_id, found): the spans (start, rank, end) of every document in order; rank is the rule's place in ``rules``."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    if any(queries):
        # Written first, so that Spark knows their size: few candidates go to the texts, many meet them in a shuffle.
        texts = texts.join(saved(candidates(texts, queries), "secret-candidates"), "key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = []
    for rank, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        read = F.array_contains("rules", rank) if query else F.lit(True)
        found.append(F.when(read & F.col("text").rlike(rule.pattern), _spans(F.col("text"), rule, rank)).otherwise(none))
    return texts.select("doc_id", F.sort_array(F.concat(*found)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document; ``base_sha256`` is a digest of the base rules' spans."""
    rules = BASE_RULES + FURTHER_RULES
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return secret_spans(table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
