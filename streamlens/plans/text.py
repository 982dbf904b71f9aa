"""Word counts over lines of text files: tokens with positions, windowed
word and space-token counts, and the watched-folder word-count job that
writes its counts as text lines in hourly folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import space_tokens, word_tokens
from streamlens.operators import windows
from streamlens.sources.tables import read_table
from streamlens.sources.text import watch_text
from streamlens.streaming import jobs


def line_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return lines.select("file", "line_no",
                        F.posexplode(word_tokens("line")).alias("pos", "word")
                        ).withColumn("pos", F.col("pos").cast("int"))


def window_word_counts(lines: DataFrame, ts: str = "arrived_at", size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window of ``ts``."""
    words = lines.select(ts, F.explode(word_tokens("line")).alias("word"))
    return windows.tumbling_count(words, ts, size, keys=["word"], out="cnt")


def window_space_token_counts(lines: DataFrame, ts: str = "arrived_at",
                              size: str = "5 seconds") -> DataFrame:
    """Occurrences of each single-space token per tumbling window."""
    toks = lines.select(ts, F.explode(space_tokens("line")).alias("token"))
    return windows.tumbling_count(toks, ts, size, keys=["token"], out="cnt")


def watched_word_count(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                       size: str = "5 seconds", files_per_batch: int | None = 1) -> None:
    """The word-count job on a watched folder: each new file is read once,
    its lines are counted per window of the file's modification time, and the
    counts are written as UTF-8 lines ``window_start,word,count`` into hourly folders
    (``hour=yyyy-MM-dd-HH``) below ``out_root``. Files of one window that are
    found at different times give a line each, to be summed: a file that comes
    with an old time is counted like any other. The checkpoint makes a restart
    neither lose nor repeat output."""
    lines = watch_text(spark, folder, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        text = window_word_counts(batch, size=size).select(
            F.date_format("window_start", "yyyy-MM-dd-HH").alias("hour"),
            F.concat_ws(",", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), "word",
                        F.col("cnt").cast("string")).alias("value"))
        text.write.mode("overwrite").partitionBy("hour").text(f"{out_root}/batch={batch_id}")

    jobs.run_available(lines.writeStream.foreachBatch(write)
                       .option("checkpointLocation", checkpoint))


# -- jobs over stored tables -------------------------------------------------

def word_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_words(read_table(spark, base_dir, "text_lines", spread_rows=True))


def file_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_word_counts(read_table(spark, base_dir, "text_lines", spread_rows=True)).select(
        "window_start", "window_end", "word", "cnt")


def space_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_space_token_counts(read_table(spark, base_dir, "text_lines", spread_rows=True)).select(
        "window_start", "window_end", "token", "cnt")


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "word_tokens_job",
    "file_word_count",
    "space_token_count",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

WORD_TOKENS_SQL = """
SELECT file, line_no, (p - 1)::INTEGER AS pos, words[p] AS word
FROM (SELECT file, line_no, regexp_extract_all(lower(line), '[a-z0-9_]+') AS words FROM text_lines) t,
     LATERAL (SELECT unnest(range(1, len(t.words) + 1)) AS p)
"""

FILE_WORD_COUNT_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5 + 5) AS window_end,
       word, count(*)::BIGINT AS cnt
FROM (SELECT arrived_at, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY 1, 2, 3
"""

SPACE_TOKEN_COUNT_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5 + 5) AS window_end,
       token, count(*)::BIGINT AS cnt
FROM (SELECT arrived_at,
             unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS token
      FROM text_lines)
GROUP BY 1, 2, 3
"""
