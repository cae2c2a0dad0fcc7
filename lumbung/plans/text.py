"""Text jobs over log lines: three word counts, token rows, hashed term frequencies, TF-IDF,
and the reduce step that sums ``word<TAB>count`` mapper output.

All counting is a grouped aggregate with a map-side partial step, so a word
that makes up a third of the text is pre-summed in every task before the
shuffle.  Tokenizing and hashing stay on the JVM (no Python workers).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.text import explode_tokens, ml_tokens, space_tokens, whitespace_words
from lumbung.operators.features import hashed_term_counts, idf_weights
from lumbung.operators.stats import top_k
from lumbung.session import materialize, store
from lumbung.sources.documents import write_clustered
from lumbung.sources.files import binary_lines, write_tab_lines
from lumbung.sources.tables import read_table, scan_text

HASH_BUCKETS = 20
TOP_WORDS = 10
BLOCK_LINES = 10_000
PAIR_COUNT_FOLDER = "/wordcount-map/"
# A count is good when, after trimming ASCII white space, it is an optional sign and digits.
GOOD_COUNT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*\z"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Lower-cased words split at runs of Unicode white space, counted over all lines."""
    words = explode_tokens(lines, whitespace_words(F.lower(F.col(text_col))))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def word_count_mapreduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(read_lines(spark, data_dir))


def word_count_rdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at single spaces, empty tokens counted as ''."""
    lines = read_lines(spark, data_dir)
    tokens = explode_tokens(lines, space_tokens(F.lower("value")))
    return tokens.groupBy("word").agg(F.count("*").alias("count"))


def word_count_top10(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent case-sensitive space-separated words, ties by binary order."""
    lines = read_lines(spark, data_dir)
    tokens = explode_tokens(lines, space_tokens(F.col("value"))).where(F.col("word") != "")
    counts = tokens.groupBy("word").agg(F.count("*").alias("count"))
    top = top_k(counts, [F.desc("count"), F.asc("word")], k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def compare_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Per token, its count under each of the three word-count methods.

    ``mapreduce``: lower-cased words split at runs of white space;
    ``rdd``: lower-cased pieces split at single spaces, empty pieces kept;
    ``dataframe``: case-kept pieces split at single spaces, empty pieces dropped.
    All three token lists come from one pass over the lines and are counted
    in one grouped aggregate (one shuffle); a method that never yields a
    token counts 0 for it.
    """
    text = F.col(text_col)

    def tagged(tokens, method: int):
        return F.transform(tokens, lambda w: F.struct(w.alias("word"), F.lit(method).alias("method")))

    every = F.concat(
        tagged(whitespace_words(F.lower(text)), 0),
        tagged(space_tokens(F.lower(text)), 1),
        tagged(F.filter(space_tokens(text), lambda w: w != F.lit("")), 2),
    )
    tokens = lines.select(F.inline(every))
    return tokens.groupBy("word").agg(
        *[F.count_if(F.col("method") == i).alias(name) for i, name in enumerate(("mapreduce", "rdd", "dataframe"))]
    )


def word_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_word_counts(read_lines(spark, data_dir))


def text_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space separated piece of each line, with its position."""
    lines = read_lines(spark, data_dir)
    return lines.select(
        "file_name", "line_no", F.posexplode(whitespace_words(F.col("value"))).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def _line_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir).select("file_name", "line_no", ml_tokens(F.col("value")).alias("tokens"))
    return hashed_term_counts(lines.where(F.col("tokens").isNotNull()), "tokens", "tf", HASH_BUCKETS)


def _bucket_rows(df: DataFrame, out: str, weights: list[float] | None = None) -> DataFrame:
    """One row per non-zero bucket of the ``tf`` vector, valued by its count or weighted count."""
    pairs = df.select("file_name", "line_no", F.posexplode(vector_to_array("tf")).alias("bucket", "tf"))
    value = F.col("tf")
    if weights is not None:
        value = value * F.element_at(F.array(*[F.lit(w) for w in weights]), F.col("bucket") + 1)
    return pairs.where(F.col("tf") > 0).select(
        "file_name", "line_no", F.col("bucket").cast("int").alias("bucket"), value.alias(out)
    )


def text_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each line in 20 hashed buckets, one row per non-empty bucket."""
    return _bucket_rows(_line_term_counts(spark, data_dir), "tf")


def text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of each line over 20 hashed buckets, one row per non-empty bucket."""
    counts = _line_term_counts(spark, data_dir)
    return _bucket_rows(counts, "tfidf", idf_weights(counts, "tf", HASH_BUCKETS))


def pair_lines(landed: DataFrame, folder: str = PAIR_COUNT_FOLDER) -> DataFrame:
    """The ``word<TAB>count`` lines of every landed file under ``folder``."""
    files = landed.where(F.col("path").contains(folder))
    return binary_lines(files, "content").select("line")


def reduce_counts(lines: DataFrame) -> DataFrame:
    """Sum counts per word; any line with a bad count discards its whole word.

    A line's key is the text before its first tab; a line without a tab is a
    bad line for the key equal to its whole text.
    """
    tab = F.instr(F.col("line"), "\t")
    key = F.when(tab > 0, F.substring_index(F.col("line"), "\t", 1)).otherwise(F.col("line"))
    rest = F.when(tab > 0, F.expr("substr(line, instr(line, '\t') + 1)"))
    good = rest.isNotNull() & rest.rlike(GOOD_COUNT)
    value = F.when(good, F.regexp_extract(rest, GOOD_COUNT, 1).try_cast("decimal(38,0)"))
    parsed = lines.select(key.alias("word"), value.isNotNull().alias("good"), value.alias("n"))
    sums = parsed.groupBy("word").agg(F.bool_and("good").alias("ok"), F.sum("n").alias("total"))
    return sums.where("ok").select("word", F.col("total").cast("bigint").alias("count"))


def reduce_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce_counts(pair_lines(read_table(spark, data_dir, "landed_files")))


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Job: count the words of every text file under ``input_dir``; write word TAB count lines."""
    write_tab_lines(count_words(scan_text(spark, input_dir)), ["word", "count"], output_dir)


def run_reduce_pair_counts(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Job: reduce the landed mapper output and write word TAB count lines."""
    write_tab_lines(reduce_pair_counts(spark, data_dir), ["word", "count"], output_dir)


def word_index(lines: DataFrame) -> DataFrame:
    """Per word and file: how often and in which lines it occurs, and how many files hold the word."""
    # A stored file of compressed lines holds very many words; blocks of lines give each task a bounded share of them.
    lines = lines.repartition("file_name", F.floor(F.col("line_no") / BLOCK_LINES))
    # Equal words of a line stand side by side once sorted; only the first of them brings the line's number.
    sorted_lines = lines.select("file_name", "line_no", F.sort_array(whitespace_words(F.lower("value"))).alias("words"))
    pairs = F.inline(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words"))).alias("word", "previous")
    words = sorted_lines.select("file_name", "line_no", pairs).where(F.col("word").isNotNull())
    words = words.select("word", "file_name", F.when(F.col("word") != F.col("previous"), F.col("line_no")).alias("number"))
    index = materialize(
        words.groupBy("word", "file_name").agg(
            F.count("*").alias("occurrences"), F.sort_array(F.array_distinct(F.collect_list("number"))).alias("lines")
        )
    )
    return index.join(index.groupBy("word").agg(F.count("*").alias("files")), "word")


def log_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_index(read_lines(spark, data_dir))


def run_log_search_index(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Job: write the index sorted by word, so that a lookup reads a small part of one file."""
    write_clustered(log_search_index(spark, data_dir), output_dir, "word")


def neighbour_pairs(lines: DataFrame) -> DataFrame:
    """How often two words stand next to each other, and how much more often than by chance (``lift``)."""
    words = lines.select(whitespace_words(F.lower("value")).alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first_word"), F.expr("slice(words, 2, size(words))").alias("second_word"))
    counts = words.select(F.inline(pairs).alias("first_word", "second_word")).groupBy("first_word", "second_word")
    counts = store(counts.agg(F.count("*").alias("occurrences")), "word-pairs")
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    firsts, seconds = (counts.groupBy(side).agg(F.sum("occurrences").alias(side[0])) for side in ("first_word", "second_word"))
    lift = F.col("occurrences") * F.lit(float(total)) / (F.col("f").cast("double") * F.col("s"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "occurrences", lift.alias("lift")
    )


def log_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_pairs(read_lines(spark, data_dir))


# Reference SQL (DuckDB dialect).  The class below is Java's Unicode white space.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

WHITESPACE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split_regex(lower(value), '{_WS}')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

SPACE_TOKEN_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(lower(value), ' ')) AS word FROM text_lines)
GROUP BY word
"""

TOP_TEN_CASED_WORDS_SQL = """
WITH c AS (SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
           WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""

WORD_COUNTS_BY_METHOD_SQL = f"""
WITH t AS (
  SELECT unnest(string_split_regex(lower(value), '{_WS}')) AS word, 0 AS m FROM text_lines
  UNION ALL SELECT unnest(string_split(lower(value), ' ')), 1 FROM text_lines
  UNION ALL SELECT unnest(string_split(value, ' ')), 2 FROM text_lines)
SELECT word, count(*) FILTER (WHERE m = 0) AS mapreduce, count(*) FILTER (WHERE m = 1) AS rdd,
       count(*) FILTER (WHERE m = 2) AS dataframe
FROM t WHERE m = 1 OR word <> '' GROUP BY word
"""

TOKEN_POSITIONS_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  list_filter(string_split_regex(value, '{_WS}'), lambda x: x <> '') AS t FROM text_lines),
p AS (SELECT file_name, line_no, t, unnest(range(1, len(t) + 1)) AS i FROM l)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS position, t[i] AS token FROM p
"""

PAIR_COUNT_SUMS_SQL = r"""
WITH f AS (SELECT string_split(decode(content), chr(10)) AS l FROM landed_files WHERE contains(path, '/wordcount-map/')),
t AS (SELECT list_slice(l, 1, CASE WHEN l[-1] = '' THEN len(l) - 1 ELSE len(l) END) AS l FROM f),
x AS (SELECT unnest(l) AS line FROM t),
p AS (SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS word,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS rest FROM x),
g AS (SELECT word, rest IS NOT NULL AND regexp_full_match(rest, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') AS good,
             rest FROM p)
SELECT word, CAST(sum(CASE WHEN good THEN CAST(trim(rest, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                                            AS HUGEINT) END) AS BIGINT) AS count
FROM g GROUP BY word HAVING bool_and(good)
"""

WORD_PLACES_SQL = f"""
WITH w AS (SELECT file_name, line_no, unnest(string_split_regex(lower(value), '{_WS}')) AS word FROM text_lines),
i AS (SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines
      FROM w WHERE word <> '' GROUP BY word, file_name)
SELECT *, count(*) OVER (PARTITION BY word) AS files FROM i
"""

PAIRS_AGAINST_CHANCE_SQL = f"""
WITH l AS (SELECT list_filter(string_split_regex(lower(value), '{_WS}'), lambda w: w <> '') AS w FROM text_lines),
p AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM l)),
c AS (SELECT first_word, second_word, count(*) AS occurrences FROM p GROUP BY ALL)
SELECT *, occurrences * CAST(sum(occurrences) OVER () AS DOUBLE)
          / (sum(occurrences) OVER (PARTITION BY first_word) * sum(occurrences) OVER (PARTITION BY second_word)) AS lift FROM c
"""
