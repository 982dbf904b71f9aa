"""Structured Streaming jobs.

Every job takes a streaming DataFrame, a sink location and a checkpoint
folder, and writes exactly once across restarts:

* built-in sinks (file, table) commit through the checkpoint's offset and
  commit logs;
* ``foreachBatch`` sinks write each micro-batch into a folder named by its
  batch id, overwriting it, so a batch replayed after a failure replaces
  its own earlier output instead of adding to it.

Tables with one current row per key (durations, positions) are kept as merged
parts (:mod:`streamlens.sinks.merged`), so no batch rewrites the whole table and
readers merge a bounded number of parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.operators import graph, ranking, windows
from streamlens.plans import geo, logs
from streamlens.session import finished_folders
from streamlens.sinks.merged import MergedTable
from streamlens.sinks.tables import overwrite


def run_available(writer: DataStreamWriter, table: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed."""
    w = writer.trigger(availableNow=True)
    q = w.toTable(table) if table else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


# -- appends and counts ------------------------------------------------------

def append_to_table(stream: DataFrame, table: str, checkpoint: str,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append every row to ``table`` (created if absent, in format ``fmt``)
    exactly once; a restart on the same checkpoint resumes without
    duplicates."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
                    .option("checkpointLocation", checkpoint))
    return run_available(writer, table)


def running_row_count(stream: DataFrame, result_table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``result_table`` holding the total row count, rewritten after
    every micro-batch from a complete-mode count. The table stays in the
    catalog while its row is replaced."""
    counts = stream.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.sparkSession.catalog.tableExists(result_table):
            overwrite(batch, result_table)
        else:
            batch.write.saveAsTable(result_table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    return run_available(writer)


# -- event-time windows ------------------------------------------------------

def windowed_sums(stream: DataFrame, ts: str, size: str, delay: str, value: str,
                  keys: list[str] | None = None, slide: str | None = None) -> DataFrame:
    """Watermarked window sums in append mode: each window is emitted once,
    when the watermark passes its end; rows for windows already closed are
    dropped (Spark reports them as ``numRowsDroppedByWatermark``)."""
    keys = keys or []
    timed = stream.withWatermark(ts, delay)
    return windows.window_agg(timed, ts, size, [F.sum(F.col(value).cast("bigint")).alias("total")],
                              keys, slide)


def closed_window_top_k(stream: DataFrame, ts: str, size: str, slide: str, delay: str,
                        token: str, k: int, out_root: str, checkpoint: str) -> StreamingQuery:
    """Top ``k`` tokens of each sliding window, emitted once when the
    window closes. Window counts are an append-mode aggregation, so all of a
    window's counts arrive in one micro-batch, where they are ranked."""
    counts = windows.window_agg(stream.withWatermark(ts, delay), ts, size,
                                [F.count(F.lit(1)).alias("cnt")], [token], slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        top = ranking.top_k_by_count(batch, k, ["window_start"], item=token)
        top.select("window_start", "window_end", "rnk", F.col(token).alias("tag"), "cnt") \
            .write.mode("overwrite").parquet(_batch_dir(out_root, batch_id))

    writer = (counts.writeStream.outputMode("append").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    return run_available(writer)


def write_each(stream: DataFrame, callback: Callable[[int, object], None],
               checkpoint: str) -> StreamingQuery:
    """Hand every row of every micro-batch to ``callback(batch_id, row)`` on
    the executors. The batch id lets the callback drop a batch it already
    handled when a failed batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        def each(rows: Iterator) -> None:
            for row in rows:
                callback(batch_id, row)
        batch.foreachPartition(each)

    writer = stream.writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer)


# -- per-key state: running averages ------------------------------------------

_AVG_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("key", T.IntegerType()),
    T.StructField("value", T.IntegerType()), T.StructField("running_avg", T.LongType())])
_AVG_STATE = T.StructType([T.StructField("total", T.LongType()), T.StructField("n", T.LongType())])


def _running_avg_update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total, n = state.get if state.exists else (0, 0)
    batch = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable")
    vals = batch["value"]
    present = vals.notna().to_numpy()
    v = np.where(present, vals.fillna(0).to_numpy(dtype="int64"), 0)
    sums = np.cumsum(v, dtype="int64") + np.int64(total)
    counts = np.cumsum(present.astype("int64")) + np.int64(n)
    safe = np.where(counts == 0, 1, counts)
    # Integer division truncating toward zero.
    q = np.where(sums >= 0, sums // safe, -((-sums) // safe))
    avg = pd.array(q, dtype="Int64")
    avg[counts == 0] = pd.NA
    state.update((int(sums[-1]), int(counts[-1])))
    yield pd.DataFrame({"seq": batch["seq"].astype("int64"), "key": batch["key"].astype("int32"),
                        "value": vals.astype("Int32"), "running_avg": avg})


def running_average_stream(stream: DataFrame) -> DataFrame:
    """For every keyed event, the integer mean of its key's values so far,
    with (sum, count) kept in per-key state; state never expires. Rows of a
    key are ordered by ``seq`` within each micro-batch, so the result equals
    the batch computation when batches arrive in ``seq`` order."""
    keyed = stream.where(F.col("key").isNotNull()).select("seq", "key", "value")
    return keyed.groupBy("key").applyInPandasWithState(
        _running_avg_update, _AVG_OUT, _AVG_STATE, "append", GroupStateTimeout.NoTimeout)


# -- per-key state: count windows -------------------------------------------------

_CW_OUT = T.StructType([
    T.StructField("key", T.IntegerType()), T.StructField("grp", T.LongType()),
    T.StructField("first_seq", T.LongType()), T.StructField("last_seq", T.LongType()),
    T.StructField("total", T.LongType())])
_CW_STATE = T.StructType([
    T.StructField("grp", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("first_seq", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("valued", T.LongType())])


def _count_window_update(size: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        grp, n, first, total, valued = state.get if state.exists else (0, 0, None, 0, 0)
        batch = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable")
        seq = batch["seq"].to_numpy(dtype="int64")
        present = batch["value"].notna().to_numpy()
        vals = np.where(present, batch["value"].fillna(0).to_numpy(dtype="int64"), 0)
        # Position of each row in the key's sequence since the open group began.
        pos = n + np.arange(len(seq), dtype="int64")
        offset = pos // size
        starts = np.flatnonzero(np.r_[True, offset[1:] != offset[:-1]])
        sums = np.add.reduceat(vals, starts)
        counts = np.add.reduceat(present.astype("int64"), starts)
        firsts = seq[starts]
        lasts = seq[np.r_[starts[1:], len(seq)] - 1]
        # The open group's earlier rows belong to the first group here.
        sums[0] += total
        counts[0] += valued
        if n > 0:
            firsts[0] = first
        full = (np.r_[starts[1:], len(seq)] - starts + np.where(np.arange(len(starts)) == 0, n, 0)) == size
        done = pd.DataFrame({
            "key": np.full(int(full.sum()), key[0], dtype="int32"),
            "grp": grp + offset[starts][full],
            "first_seq": firsts[full], "last_seq": lasts[full],
            "total": pd.array(np.where(counts[full] > 0, sums[full], 0), dtype="Int64")})
        done.loc[counts[full] == 0, "total"] = pd.NA
        if full[-1]:
            state.update((int(grp + offset[-1] + 1), 0, None, 0, 0))
        else:
            state.update((int(grp + offset[-1]), int(pos[-1] - offset[-1] * size + 1),
                          int(firsts[-1]), int(sums[-1]), int(counts[-1])))
        yield done
    return update


def count_windows_stream(stream: DataFrame, size: int = 10) -> DataFrame:
    """Per key, the sum of each consecutive group of ``size`` events in
    ``seq`` order, emitted as soon as a group is full; the open group's
    count and partial sum are the only state per key."""
    keyed = stream.where(F.col("key").isNotNull()).select("seq", "key", "value")
    return keyed.groupBy("key").applyInPandasWithState(
        _count_window_update(size), _CW_OUT, _CW_STATE, "append", GroupStateTimeout.NoTimeout)


# -- closed windows to a per-row callback ------------------------------------------

def window_lists_to_callback(tokens: DataFrame, ts: str, size: str, slide: str, delay: str,
                             callback: Callable[[int, object], None], checkpoint: str,
                             token: str = "tag") -> StreamingQuery:
    """Count tokens per sliding window and, when a window closes, hand its
    whole frequency list, unrolled to one ``(window_start, tag, cnt)`` row
    per token, to ``callback(batch_id, row)`` on the executors."""
    counts = windows.window_agg(tokens.withWatermark(ts, delay), ts, size,
                                [F.count(F.lit(1)).alias("cnt")], [token], slide)
    rows = counts.select("window_start", F.col(token).alias("tag"), "cnt")
    return write_each(rows, callback, checkpoint)


# -- task durations as a changelog ----------------------------------------------

def _task_times(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, lambda parts: parts.groupBy("task_id", "application_id", "task_type").agg(
        F.max("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")))


def task_durations_stream(lines: DataFrame, out_root: str, quarantine_root: str,
                          checkpoint: str) -> StreamingQuery:
    """Parse log lines as they arrive. Bad lines go to ``quarantine_root``;
    the latest start and end of every task are kept below ``out_root``. Read the
    current durations with :func:`current_task_durations`."""
    times = _task_times(lines.sparkSession, out_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = logs.split_lines(batch)
        invalid.write.mode("overwrite").parquet(_batch_dir(quarantine_root, batch_id))
        times.add(logs.task_times(valid).drop("start_lines", "end_lines"), batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer)


def current_task_durations(spark: SparkSession, out_root: str) -> DataFrame:
    """Durations of all tasks whose start and end have both come."""
    done = _task_times(spark, out_root).read().where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    ms = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1000)
    return done.select("task_id", "application_id", "task_type", "start_ts", "end_ts",
                       F.floor(ms).cast("bigint").alias("duration_ms"))


# -- latest positions ---------------------------------------------------------------

def positions_stream(pings: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Keep every cab's latest position current below ``out_root``. Read the map
    with :func:`current_positions`."""
    positions = MergedTable(pings.sparkSession, out_root, geo.latest_positions)

    def write(batch: DataFrame, batch_id: int) -> None:
        positions.add(geo.latest_positions(batch), batch_id)

    writer = pings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer)


def current_positions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest position per cab of all batches so far, in whatever order
    the pings came."""
    return MergedTable(spark, out_root, geo.latest_positions).read()


# -- graph components recomputed per batch ----------------------------------------

def components_stream(changes: DataFrame, state_root: str, labels_root: str,
                      checkpoint: str) -> StreamingQuery:
    """Keep the last change of every edge as state (a folder per batch) and
    recompute component labels after each batch. Late changes are ordered by
    (ts, change_id), so arrival order does not matter. Read the labels with
    :func:`current_components`."""
    spark = changes.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = graph.normalized_changes(batch)
        prev = _latest_version(spark, state_root, before=batch_id)
        merged = fresh if prev is None else prev.unionByName(fresh)
        state = merged.groupBy("node_a", "node_b").agg(
            F.max_by(F.struct("op", "ts", "change_id"), F.struct("ts", "change_id")).alias("l")
        ).select("node_a", "node_b", "l.op", "l.ts", "l.change_id")
        state.write.mode("overwrite").parquet(_batch_dir(state_root, batch_id))
        saved = spark.read.parquet(_batch_dir(state_root, batch_id))
        live = saved.where(F.col("op") == "add").select("node_a", "node_b")
        graph.components(live).write.mode("overwrite").parquet(_batch_dir(labels_root, batch_id))

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches whose folder below ``root`` is complete."""
    return sorted(int(name.removeprefix("batch=")) for name in finished_folders(spark, root))


def _latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return spark.read.parquet(_batch_dir(root, vs[-1])) if vs else None


def current_components(spark: SparkSession, labels_root: str) -> DataFrame | None:
    """Component labels after the latest completed batch."""
    return _latest_version(spark, labels_root)


# -- de-duplication ----------------------------------------------------------------

def first_copies_stream(stream: DataFrame, key: str, arrived_at: str, out_root: str,
                        checkpoint: str, wait: str | None = None) -> StreamingQuery:
    """Emit each ``key`` once: within a micro-batch the copy with the
    earliest arrival, and only if no earlier batch emitted the key. Earlier
    keys are all looked up, however long ago they came. ``wait`` bounds the
    lookup to arrivals that long before the batch, for senders that never
    re-send later."""
    spark = stream.sparkSession
    cols = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(arrived_at)).alias("r"))
                      .select("r.*"))
        earlier = [v for v in _versions(spark, out_root) if v < batch_id]
        if earlier:
            seen = spark.read.parquet(out_root).where(F.col("batch") < batch_id)
            if wait:
                lo = batch.agg(F.min(arrived_at)).first()[0]
                seen = seen.where(F.col(arrived_at) >= F.lit(lo) - F.expr(f"INTERVAL {wait}"))
            first = first.join(seen.select(key), key, "left_anti")
        first.write.mode("overwrite").parquet(_batch_dir(out_root, batch_id))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer)
