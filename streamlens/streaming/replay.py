"""Replay stored rows as a stream of file drops in arrival order.

A stored table can be fed through the same streaming code that runs on live
input (to backfill, or to test a stream job on history): rows are cut into
consecutive slices of their arrival column and each slice is written as its
own drop into a folder a file stream watches. Slice bounds come from
approximate quantiles, so only ``slices`` numbers reach the driver; rows
with equal arrival times always land in the same slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def order_value(df: DataFrame, order: str):
    """The order column as a number: epoch microseconds for timestamps."""
    dtype = df.schema[order].dataType.typeName()
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(order).cast("timestamp"))
    return F.col(order).cast("bigint")


def slice_bounds(df: DataFrame, arrival: str, slices: int) -> list[int]:
    """Cut points of the arrival column (epoch microseconds for timestamps)
    for ``slices`` slices."""
    if slices <= 1:
        return []
    us = df.select(order_value(df, arrival).cast("double").alias("u"))
    qs = us.approxQuantile("u", [i / slices for i in range(1, slices)], 0.001)
    return sorted({int(q) for q in qs})


def write_slices(df: DataFrame, arrival: str, folder: str, slices: int = 8,
                 fmt: str = "parquet") -> int:
    """Append ``df`` to ``folder`` as successive drops, earliest arrivals
    first; returns the number of drops written. A drop has as many files as
    tasks that hold its rows, and each drop scans ``df`` once."""
    cuts = slice_bounds(df, arrival, slices)
    edges = [None, *cuts, None]
    us = order_value(df, arrival)
    written = 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us >= F.lit(lo))
        if hi is not None:
            cond = cond & (us < F.lit(hi))
        df.where(cond).write.mode("append").format(fmt).save(folder)
        written += 1
    return written


def watch(spark: SparkSession, folder: str, schema, files_per_batch: int | None = 1,
          fmt: str = "parquet") -> DataFrame:
    """Stream the drops of ``folder``; with ``files_per_batch`` each
    micro-batch takes at most that many new files, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)
