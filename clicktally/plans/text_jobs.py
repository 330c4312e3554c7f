"""Word-count jobs over ``text_lines`` and ``documents``.

The DuckDB SQL below rebuilds each tokenizer with DuckDB's regular
expressions (RE2), independently of the Java regular expressions Spark uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.tokens import split_lines, split_nonempty
from clicktally.operators import sketches
from clicktally.operators import words as word_ops
from clicktally.session import run_folder
from clicktally.sinks.files import write_pair_text, write_tab_text
from clicktally.sources.files import read_table

# DuckDB token arrays of a line ``value`` for the three tokenizers.
WS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_TOKENS_SQL_EXPR = (
    f"CASE WHEN value = '' THEN [''] WHEN regexp_full_match(value, '{WS}+') THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(value, '{WS}+$', ''), '{WS}+') END"
)
SPACE_TOKENS_SQL_EXPR = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)
NONEMPTY_TOKENS_SQL_EXPR = "regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')"


def _count_sql(expr: str, table: str = "text_lines") -> str:
    return f"SELECT word, count(*) AS count FROM (SELECT unnest({expr}) AS word FROM {table}) GROUP BY word"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``text_lines`` table: one row per line of the plain-text files."""
    return read_table(spark, data_dir, "text_lines")


# -- tokens -------------------------------------------------------------------

SPLIT_WHITESPACE_TOKENS_SQL = f"SELECT line_id, {WHITESPACE_TOKENS_SQL_EXPR} AS tokens FROM text_lines"
SPLIT_SPACE_TOKENS_SQL = f"SELECT line_id, {SPACE_TOKENS_SQL_EXPR} AS tokens FROM text_lines"
SPLIT_NONEMPTY_TOKENS_SQL = f"SELECT line_id, {NONEMPTY_TOKENS_SQL_EXPR} AS tokens FROM text_lines"


def split_whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its tokens split at runs of whitespace (legacy empty-token rules)."""
    return word_ops.tokens(text_lines(spark, data_dir), "whitespace")


def split_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its tokens split at each single space, as the socket word counts do."""
    return word_ops.tokens(text_lines(spark, data_dir), "space")


def split_nonempty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its non-empty tokens split at space, tab, LF, CR and FF."""
    return word_ops.tokens(text_lines(spark, data_dir), "nonempty")


WORD_PAIRS_SQL = f"SELECT unnest({WHITESPACE_TOKENS_SQL_EXPR}) AS word, CAST(1 AS BIGINT) AS count FROM text_lines"


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per whitespace-split token."""
    return word_ops.word_pairs(text_lines(spark, data_dir), "whitespace")


# -- counts -------------------------------------------------------------------

WORD_COUNT_WHITESPACE_SQL = _count_sql(WHITESPACE_TOKENS_SQL_EXPR)
WORD_COUNT_NONEMPTY_SQL = _count_sql(NONEMPTY_TOKENS_SQL_EXPR)
WORD_COUNT_SPACE_SQL = _count_sql(SPACE_TOKENS_SQL_EXPR)


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with whitespace-run splitting; the empty token counts as a word."""
    return word_ops.word_count(text_lines(spark, data_dir), "whitespace")


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of non-empty tokens; the partial counts combine before the shuffle."""
    return word_ops.word_count(text_lines(spark, data_dir), "nonempty")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with single-space splitting over the whole text, in batch."""
    return word_ops.word_count(text_lines(spark, data_dir), "space")


WORDS_BY_FREQUENCY_SQL = (
    "SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM ("
    + WORD_COUNT_WHITESPACE_SQL
    + ")"
)


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace-split word with its rank by frequency."""
    return word_ops.words_by_frequency(word_count_whitespace(spark, data_dir))


TOP_WORDS_TAKE_SQL = WORD_COUNT_WHITESPACE_SQL + " ORDER BY count DESC, word LIMIT 3"
TOP_WORDS_SQL_SQL = WORD_COUNT_WHITESPACE_SQL + " ORDER BY count DESC, word LIMIT 5"


def top_words_take(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent whitespace-split words."""
    return word_ops.top_words(word_count_whitespace(spark, data_dir), 3)


def top_words_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent whitespace-split words, through SQL with a limit."""
    return word_ops.top_words_sql(word_count_whitespace(spark, data_dir), 5)


# -- written output -------------------------------------------------------------

WORD_COUNT_TO_PAIR_TEXT_SQL = (
    "SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS value FROM (" + WORD_COUNT_WHITESPACE_SQL + ")"
)
WORD_COUNT_TO_TAB_TEXT_SQL = (
    "SELECT word || chr(9) || CAST(count AS VARCHAR) AS value FROM (" + WORD_COUNT_NONEMPTY_SQL + ")"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written text files, split at LF only so that other control characters survive."""
    return spark.read.option("lineSep", "\n").text(path)


def word_count_to_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write whitespace word counts as ``(word,count)`` lines; returns the written lines."""
    path = f"{run_folder(spark, 'pair-text')}/counts"
    write_pair_text(word_count_whitespace(spark, data_dir), path)
    return read_lines(spark, path)


def word_count_to_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write non-empty word counts as ``word<TAB>count`` lines sorted by word; returns the lines."""
    path = f"{run_folder(spark, 'tab-text')}/counts"
    write_tab_text(word_count_nonempty(spark, data_dir), path)
    # Files come back in no particular order; a token holds no tab.
    return read_lines(spark, path).orderBy(F.substring_index("value", "\t", 1))


# -- documents and estimates --------------------------------------------------

_DOC_LINES = (
    "SELECT unnest(CASE WHEN text IS NULL OR text = '' THEN []::VARCHAR[] "
    "WHEN regexp_replace(text, '(\\r\\n|\\r|\\n)$', '') = '' THEN [''] "
    "ELSE regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END) AS value "
    "FROM documents"
)
DOCUMENT_WORD_COUNT_SQL = _count_sql(WHITESPACE_TOKENS_SQL_EXPR, f"({_DOC_LINES})")


def document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """The lines of every document as rows of ``value``."""
    return documents.select(F.explode(split_lines(text)).alias("value"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word counts over every line of every document."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return word_ops.word_count(document_lines(docs), "whitespace")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-empty words."""
    tokens = text_lines(spark, data_dir).select(F.explode(split_nonempty("value")).alias("word"))
    return sketches.approx_distinct(tokens, "word", "words_estimate")
