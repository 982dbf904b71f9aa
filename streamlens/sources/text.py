"""Text files: bounded reads with line numbers, and watched folders.

Works on any Hadoop file system or object store path Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.sources.tables import ANY_AGE


def read_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Every line of the text files below ``path`` with its file and 1-based
    line number: file_path, line_no, line (plus any partition columns of the
    folder layout). Nothing is trimmed or skipped; only a line feed ends a
    line.

    Large files are split across tasks. Each line belongs to the split it
    starts in and splits are read in order, so a line's number is the count
    of lines in earlier splits of its file plus its position in its own
    split. Only one row per split is ranked per file; no task holds a whole
    file.
    """
    raw = spark.read.options(**{"lineSep": "\n", **options}).text(path)
    extra = [c for c in raw.columns if c != "value"]
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("__blk"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"), *extra)
    splits = rows.groupBy("file_path", "__blk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_path").orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "__blk",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy("file_path", "__blk").orderBy("__pos")
    numbered = rows.withColumn("__i", F.row_number().over(inside)).join(
        splits, ["file_path", "__blk"])
    return numbered.select("file_path", (F.col("__off") + F.col("__i")).cast("bigint").alias("line_no"),
                           "line", *extra)


def watch_text(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of each new file dropped into ``folder``, with the
    file's path and modification time (the time the file arrived)."""
    reader = spark.readStream.format("text").options(lineSep="\n", maxFileAge=ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("arrived_at"),
                        F.col("value").alias("line"))
