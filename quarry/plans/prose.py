"""Term counts over text lines and publishing of line datasets.

A line matches a term when the term occurs in it as a literal, case-sensitive
substring (``'K.'`` does not match ``'k.'``; the dot is not a wildcard).
Lines are counted, not occurrences.  All terms are counted in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_lines_with
from quarry.operators.filters import with_columns_once
from quarry.schemas import LINE_SCHEMA
from quarry.session import ensure_checkpoint_dir, job_dir
from quarry.sources.files import read_table
from quarry.sources.sinks import publish_dataset

# The terms the text job looks for.
TERMS = ["K.", "trial"]

#: Runs of letters, marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: Lines of a file whose words are counted together to place the lines after them.
LINES_PER_BLOCK = 10_000


def read_prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines", LINE_SCHEMA)


def term_counts_by_file(lines: DataFrame, k_term: str = "K.", trial_term: str = "trial") -> DataFrame:
    """Per file: lines, and lines containing each of the two terms."""
    value = F.col("value")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(value.contains(F.lit(k_term))).alias("k_lines"),
        F.count_if(value.contains(F.lit(trial_term))).alias("trial_lines"),
    )


def word_positions(lines: DataFrame) -> DataFrame:
    """Where every word stands: ``word``, ``file_name``, ``position`` among all words of its file, and ``line_no``.

    Words are counted per line, then per block of lines, so a very long file is
    placed by many tasks.
    """
    place = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    words = F.coalesce(F.regexp_extract_all("value", F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    split = with_columns_once(lines.select("file_name", "line_no", "value"), {"words": words}).drop("value").withColumn("block", place)
    counted = split.withColumn("n", F.size("words"))
    before = lambda *keys: Window.partitionBy("file_name", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("file_name", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("file_name", "block", F.coalesce(F.sum("n").over(before("block")), F.lit(0)).alias("earlier"))
    placed = counted.withColumn("in_block", F.coalesce(F.sum("n").over(before("block", "line_no")), F.lit(0))).join(blocks, ["file_name", "block"])
    found = placed.select("file_name", "line_no", "earlier", "in_block", F.posexplode("words").alias("place", "word"))
    position = F.col("earlier") + F.col("in_block") + F.col("place")
    return found.select("word", "file_name", position.alias("position"), "line_no")


def write_positions(lines: DataFrame, path: str) -> DataFrame:
    """Write the positions of all words in order of the words, and return them read back.

    A search then skips the parts of the files that hold none of its words.
    """
    word_positions(lines).repartitionByRange("word", "file_name").sortWithinPartitions("word").write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def find_phrase(positions: DataFrame, phrase: str) -> DataFrame:
    """Files that contain a phrase, also across line ends, with the number of occurrences, the first line and their rank.

    ``positions`` comes from :func:`word_positions`; only those of the phrase's
    words are read.  Each points to the place where the phrase would start, and
    where all words agree, it does.  Case counts, punctuation doesn't.  A phrase
    without words is found nowhere.
    """
    spark = positions.sparkSession
    words = spark.range(1).select(F.regexp_extract_all(F.lit(phrase), F.lit(WORD), F.lit(0))).first()[0]
    places = [F.when(F.col("word") == word, F.lit(k)) for k, word in enumerate(words)]
    place = F.explode(F.array_compact(F.array(*places).cast("array<int>"))).alias("place")
    found = (
        positions.filter(F.col("word").isin(words))
        .select("file_name", "position", "line_no", place)
        .groupBy("file_name", (F.col("position") - F.col("place")).alias("start"))
        .agg(F.count(F.lit(1)).alias("words"), F.min(F.when(F.col("place") == 0, F.col("line_no"))).alias("line_no"))
        .filter(F.col("words") == len(words))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
    )
    # Ranks come from how many files have each count, so no task orders all files.
    more = Window.orderBy(F.col("occurrences").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = found.groupBy("occurrences").agg(F.count(F.lit(1)).alias("files"))
    ranks = ranks.select("occurrences", (F.coalesce(F.sum("files").over(more), F.lit(0)) + 1).alias("rank"))
    return found.join(ranks, "occurrences").select("file_name", "occurrences", "first_line", "rank")


def prose_phrase_search(spark: SparkSession, data_dir: str, phrase: str = "the trial", index: str | None = None) -> DataFrame:
    """Rank the text files by a phrase, through an index of word positions written to ``index``."""
    positions = write_positions(read_prose_lines(spark, data_dir), index or job_dir(spark, "word_positions"))
    return find_phrase(positions, phrase)


def word_index(lines: DataFrame) -> DataFrame:
    """Where every word occurs: one row per word and file, with its weight there.

    Words are runs of letters, marks and numbers; case counts.  ``weight`` is
    the number of occurrences times the logarithm of all files over the files
    with the word, so a word found everywhere weighs nothing.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    words = F.array_sort(F.regexp_extract_all("value", F.lit(WORD), F.lit(0)))
    # Sorted, the first of equal words counts the line.
    marked = F.transform(
        "words", lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).alias("new_line"))
    )
    entries = (
        lines.select("file_name", "line_no", words.alias("words"))
        .select("file_name", "line_no", F.inline(marked))
        .groupBy("word", "file_name")
        .agg(
            F.count(F.lit(1)).alias("occurrences"), F.count_if("new_line").alias("lines"), F.min("line_no").alias("first_line")
        )
        .checkpoint()
    )
    n_files = lines.select("file_name").distinct().count()
    spread = entries.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("occurrences") * F.log(F.lit(n_files) / F.col("files"))
    return entries.join(spread, "word").select("word", "file_name", "occurrences", "lines", "first_line", weight.alias("weight"))


def prose_word_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the word index of all text files and return it read back."""
    output = output or job_dir(spark, "prose_word_index")
    return publish_dataset(word_index(read_prose_lines(spark, data_dir)), output)


def line_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_lines_with(read_prose_lines(spark, data_dir), TERMS)


def term_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts_by_file(read_prose_lines(spark, data_dir))


def lines_publish(spark: SparkSession, data_dir: str, destination: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish the lines under ``destination``, replacing what was there, and read them back."""
    destination = destination or job_dir(spark, "lines_publish")
    return publish_dataset(read_prose_lines(spark, data_dir), destination, fmt)


LINE_TERM_COUNTS_SQL = (
    "SELECT 'K.' AS term, (count(*) FILTER (WHERE contains(value, 'K.')))::BIGINT AS lines FROM prose_lines "
    "UNION ALL SELECT 'trial', (count(*) FILTER (WHERE contains(value, 'trial')))::BIGINT FROM prose_lines"
)

TERM_COUNTS_PER_FILE_SQL = (
    "SELECT file_name, count(*)::BIGINT AS lines, (count(*) FILTER (WHERE contains(value, 'K.')))::BIGINT AS k_lines, "
    "(count(*) FILTER (WHERE contains(value, 'trial')))::BIGINT AS trial_lines FROM prose_lines GROUP BY file_name"
)

PROSE_PHRASE_SEARCH_SQL = (
    "WITH w AS (SELECT file_name, line_no, regexp_extract_all(value, '[\\p{L}\\p{M}\\p{N}]+') AS words FROM prose_lines), "
    "p AS (SELECT file_name, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM w), "
    "n AS (SELECT *, lead(word) OVER (PARTITION BY file_name ORDER BY line_no, place) AS after FROM p) "
    "SELECT file_name, count(*)::BIGINT AS occurrences, min(line_no) AS first_line, rank() OVER (ORDER BY count(*) DESC) AS rank "
    "FROM n WHERE word = 'the' AND after = 'trial' GROUP BY file_name"
)

LINES_PUBLISH_SQL = "SELECT file_name, line_no, value FROM prose_lines"

PROSE_WORD_INDEX_SQL = (
    "WITH w AS (SELECT file_name, line_no, row_number() OVER () AS line, "
    "regexp_extract_all(value, '[\\p{L}\\p{M}\\p{N}]+') AS words FROM prose_lines), "
    "e AS (SELECT unnest(words) AS word, file_name, line_no, line FROM w), "
    "i AS (SELECT word, file_name, count(*)::BIGINT AS occurrences, count(DISTINCT line)::BIGINT AS lines, min(line_no) AS first_line "
    "FROM e GROUP BY word, file_name) "
    "SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM prose_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM i"
)
