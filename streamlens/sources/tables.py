"""Declared schemas of the raw input tables and a reader that applies them.

Inputs are always read with an explicit schema, never inferred, so a job
fails loudly when an upstream writer changes a column instead of silently
computing on a new type. Timestamps named ``*_at`` and event times are UTC
instants (``timestamp``); the click table keeps local wall time
(``timestamp_ntz``) as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWEETS = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ])),
    T.StructField("arrived_at", T.TimestampType()),
])

ALLOWED_TAGS = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

INT_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SIGNAL_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

CLICK_COUNTS = T.StructType([
    T.StructField("cnt", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("inserted_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TASK_LOG = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("log", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

API_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

EDGE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("op", T.StringType()),
])

CAB_PINGS = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("cab_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "tweets": TWEETS,
    "allowed_tags": ALLOWED_TAGS,
    "sensor_readings": SENSOR_READINGS,
    "int_events": INT_EVENTS,
    "signal_events": SIGNAL_EVENTS,
    "click_counts": CLICK_COUNTS,
    "text_records": TEXT_RECORDS,
    "text_lines": TEXT_LINES,
    "task_log": TASK_LOG,
    "api_payloads": API_PAYLOADS,
    "edge_changes": EDGE_CHANGES,
    "cab_pings": CAB_PINGS,
}


# File streams otherwise skip files a week older than the newest one seen.
ANY_AGE = "36500d"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's task slots when a scan yields fewer
    partitions than that (a file of one large row group is read by a single
    task). Large inputs split into many partitions already and pass through
    unchanged, so this never adds a shuffle at scale.

    Rows are dealt by a number that they get where they are scanned. Without a
    key, Spark sorts all rows of a task first, and a task that reads a large row
    group would hold all of it."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.withColumn("__row", F.monotonically_increasing_id()).repartition(slots, "__row").drop("__row")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema.

    Jobs with heavy work per row (tokenizing text, parsing JSON) pass
    ``spread_rows`` so a scan of few splits does not leave that work to one
    task; light jobs skip the extra exchange.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df) if spread_rows else df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` as a stream of appends.

    A table written as a folder of Parquet files is picked up file by file;
    each new file becomes part of the next micro-batch. A single file is read
    as one append.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that matches the table alone: a plain path has to be a folder.
    return reader.parquet(f"{table_path(base_dir, name)[:-1]}[t]")
