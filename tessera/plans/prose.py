"""Text jobs over ``prose_lines``: token counts, phrase counts, user tokenizers and file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.text import PHRASE_DELIMITERS, WHITESPACE_DELIMITERS
from tessera.operators.custom import RecordFunction, map_records
from tessera.operators.text import collocations
from tessera.operators.text import phrase_count as count_phrases
from tessera.operators.text import term_weights
from tessera.operators.text import word_count as count_words
from tessera.plans.common import table, write_tsv_and_read
from tessera.session import run_path
from tessera.sources.sinks import compact_lines, read_back_lines

WORD_COUNT_SQL = """
SELECT tok AS token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS tok FROM prose_lines) GROUP BY tok
"""

USER_TOKENS_SQL = """
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT file, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM prose_lines)
"""

COMPACTED_LINES_SQL = "SELECT value FROM prose_lines"

WORD_COUNT_FILES = 4
COMPACT_FILES = 1


def prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "prose_lines")


def word_count(spark: SparkSession, data_dir: str, num_files: int = WORD_COUNT_FILES) -> DataFrame:
    """Occurrences of every white-space-separated token, case and punctuation kept, written as
    ``token<TAB>count`` lines into ``num_files`` files, each sorted by token, and read back."""
    counts = count_words(prose_lines(spark, data_dir), "value", WHITESPACE_DELIMITERS)
    return write_tsv_and_read(counts, "word_count", ["token", "n"], ["string", "bigint"],
                              num_files=num_files, sort_by=["token"])


def phrase_count(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Lower-cased phrases between punctuation (spaces kept), seen at least ``min_count`` times."""
    return count_phrases(prose_lines(spark, data_dir), "value", PHRASE_DELIMITERS, min_count)


def speech_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words set each speech apart: the TF-IDF weight of every word in every prose file."""
    return term_weights(prose_lines(spark, data_dir), "file", "value").withColumnRenamed("n_documents", "n_files")


def speech_collocations(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Words that belong together in the speeches: adjacent pairs seen at least ``min_count`` times, and how
    much more often they meet than by chance."""
    return collocations(prose_lines(spark, data_dir), "value", min_count)


class WhitespaceTokens(RecordFunction):
    """Example record function: emits ``(file, line_no, position, token)`` for each token of a line.
    Its per-task setup compiles the token pattern once; teardown releases it."""

    def setup(self):
        import re
        return re.compile("[^" + "".join("\\" + c if c in "\\]^-" else c for c in WHITESPACE_DELIMITERS) + "]+")

    def process(self, row, state):
        text = row["value"] or ""
        for i, m in enumerate(state.finditer(text)):
            yield (row["file"], row["line_no"], i, m.group(0))

    def teardown(self, state):
        return None


USER_TOKENS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("token", T.StringType()),
])


def user_mapped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every line with a user record function run on the workers in Arrow batches."""
    return map_records(prose_lines(spark, data_dir).select("file", "line_no", "value"), WhitespaceTokens(),
                       USER_TOKENS_SCHEMA)


def compact_prose_files(spark: SparkSession, data_dir: str, num_files: int = COMPACT_FILES) -> DataFrame:
    """Rewrite all prose lines into exactly ``num_files`` text files and read the lines back."""
    path = run_path(spark, "compact_prose_files")
    compact_lines(prose_lines(spark, data_dir), path, num_files)
    return read_back_lines(spark, path)


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "compact_prose_files",
    "phrase_count",
    "speech_collocations",
    "speech_term_weights",
    "user_mapped_tokens",
    "word_count",
)
