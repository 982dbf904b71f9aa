"""Sensor jobs: Celsius conversion, windowed averages with late-row
dropping, hourly statistics and quantiles, de-duplication and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import render_sensor_line
from streamlens.functions.time import as_utc, from_epoch_ms, micros
from streamlens.operators import late, windows
from streamlens.session import LineageCutter, new_work_dir
from streamlens.sinks.files import set_aside
from streamlens.sinks.merged import MergedTable
from streamlens.sources.tables import read_table


def to_celsius(fahrenheit: Column | str) -> Column:
    """Degrees Fahrenheit to Celsius, with real division."""
    f = F.col(fahrenheit) if isinstance(fahrenheit, str) else fahrenheit
    return (f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def celsius(readings: DataFrame) -> DataFrame:
    """Every reading in Celsius with an event-time column."""
    return readings.select("sensor_id", from_epoch_ms("ts_ms").alias("ts"),
                           to_celsius("temperature").alias("celsius"))


def mark_late(readings: DataFrame, size_us: int = 1_000_000,
              delay_us: int = 5_000_000) -> DataFrame:
    """Flag readings a watermarked stream would drop: their window closed
    (ends at or before watermark - delay) before they arrived. Adds
    ``seen_max_us`` and ``is_late``."""
    seen = late.with_seen_max(readings, from_epoch_ms("ts_ms"), "arrived_at")
    end_us = late.tumbling_end_us(F.col("ts_ms") * F.lit(1000), size_us)
    return seen.withColumn("is_late", late.window_is_late(end_us, F.col("seen_max_us"), delay_us))


def window_averages(readings: DataFrame, size: str = "1 second", size_us: int = 1_000_000,
                    delay_us: int = 5_000_000,
                    observation: Observation | None = None) -> DataFrame:
    """Mean Celsius per sensor and event-time window, stamped with the
    window end, over readings that were not late. With ``observation``, the
    number of dropped readings is reported as metric ``late_dropped``."""
    marked = mark_late(readings, size_us, delay_us)
    if observation is not None:
        marked = marked.observe(observation,
                                F.sum(F.col("is_late").cast("bigint")).alias("late_dropped"))
    kept = marked.where(~F.col("is_late")).select(
        "sensor_id", from_epoch_ms("ts_ms").alias("ts"), to_celsius("temperature").alias("c"))
    avg = windows.tumbling_avg(kept, "ts", size, "c", keys=["sensor_id"], out="avg_celsius")
    return avg.select("sensor_id", "window_end", "avg_celsius")


def window_corrections(readings: DataFrame, size: str = "1 second", size_us: int = 1_000_000,
                       delay_us: int = 5_000_000) -> DataFrame:
    """Every sensor and window that late temperatures belong to: its mean
    Celsius without them, as :func:`window_averages` published it (null if all
    were late), the mean with them, and how many were late."""
    timed = mark_late(readings, size_us, delay_us).where(F.col("temperature").isNotNull()).select(
        "sensor_id", from_epoch_ms("ts_ms").alias("ts"), to_celsius("temperature").alias("c"), "is_late")
    sums = windows.window_agg(timed, "ts", size, [
        F.avg(F.when(~F.col("is_late"), F.col("c"))).alias("published_avg"), F.avg("c").alias("corrected_avg"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_readings")], keys=["sensor_id"])
    return sums.where(F.col("late_readings") > 0).select(
        "sensor_id", "window_end", "published_avg", "corrected_avg", "late_readings")


class StoredAverages:
    """Window averages below ``root``, as published and then repaired. A repair
    adds its corrections as a part of their own, which takes the place of the
    same part of an earlier repair, so repairing twice changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.stored = MergedTable(spark, root, lambda parts: parts.groupBy("sensor_id", "window_end").agg(
            F.max_by("avg_celsius", "repair").alias("avg_celsius"), F.max("repair").alias("repair")))

    def publish(self, readings: DataFrame) -> None:
        """Store the averages of the readings that were not late."""
        self.stored.add(window_averages(readings).withColumn("repair", F.lit(0)), 0)

    def repair(self, corrections: DataFrame) -> None:
        """Put the corrected averages in place of the published ones."""
        self.stored.add(corrections.select("sensor_id", "window_end", F.col("corrected_avg").alias("avg_celsius"),
                                           F.lit(1).alias("repair")), 1)

    def read(self) -> DataFrame:
        return self.stored.read().drop("repair")


def late_readings(readings: DataFrame, size_us: int = 1_000_000,
                  delay_us: int = 5_000_000) -> DataFrame:
    """The readings :func:`window_averages` drops, with how far behind the
    watermark each one was."""
    marked = mark_late(readings, size_us, delay_us)
    lag = (F.floor(F.col("seen_max_us") / F.lit(1000)) - F.col("ts_ms")).cast("bigint")
    return marked.where("is_late").select("sensor_id", "ts_ms", "temperature", "arrived_at",
                                          lag.alias("lag_ms"))


def lateness_per_sensor(readings: DataFrame, size_us: int = 1_000_000,
                        delay_us: int = 5_000_000) -> DataFrame:
    """Per sensor: readings, readings a watermarked stream would drop, their
    share, and the largest lag behind the watermark of a dropped reading, so
    senders with clock or network trouble stand out."""
    marked = mark_late(readings, size_us, delay_us)
    lag = (F.floor(F.col("seen_max_us") / F.lit(1000)) - F.col("ts_ms")).cast("bigint")
    out = marked.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_readings"),
        F.max(F.when(F.col("is_late"), lag)).alias("max_lag_ms"))
    return out.select("sensor_id", "readings", "late_readings",
                      (F.col("late_readings") / F.col("readings")).alias("late_share"), "max_lag_ms")


def hourly_stats(readings: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per sensor and hour: readings (nulls included) and mean, minimum and
    maximum Celsius of the non-null ones."""
    c = celsius(readings)
    out = windows.window_agg(c, "ts", size, [
        F.count(F.lit(1)).alias("readings"), F.avg("celsius").alias("avg_celsius"),
        F.min("celsius").alias("min_celsius"), F.max("celsius").alias("max_celsius")],
        keys=["sensor_id"])
    return out.select("sensor_id", "window_start", "window_end", "readings",
                      "avg_celsius", "min_celsius", "max_celsius")


def hourly_quantiles(readings: DataFrame, size: str = "1 hour",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile Celsius per sensor and hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    sensor is combined map-side; rank error is at most n / accuracy.
    """
    c = celsius(readings).where(F.col("celsius").isNotNull())
    q = F.percentile_approx("celsius", [0.5, 0.95], accuracy)
    out = windows.window_agg(c, "ts", size, [F.count("celsius").alias("readings"), q.alias("q")],
                             keys=["sensor_id"])
    return out.select("sensor_id", "window_start", "readings",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per identical reading (sensor, time and temperature, nulls
    equal), keeping the earliest arrival."""
    return (readings.groupBy("sensor_id", "ts_ms", "temperature")
                    .agg(F.min("arrived_at").alias("arrived_at")))


def silences(readings: DataFrame, limit_ms: int = 120_000) -> DataFrame:
    """Stretches of ``limit_ms`` or more in which a sensor sent nothing, up to
    its next reading or, still open, to the latest reading of all sensors.

    No such stretch fits between two readings of one block of ``limit_ms``, so
    the first and last reading of each block are enough: a busy sensor is
    reduced before the shuffle to one row per block.
    """
    sent = readings.where(F.col("ts_ms").isNotNull())
    block = F.floor(F.col("ts_ms") / F.lit(limit_ms)).alias("block")
    blocks = sent.groupBy("sensor_id", block).agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("block"))
    gaps = blocks.select("sensor_id", "last", following.alias("next"))
    end = F.coalesce("next", sent.select(F.max("ts_ms")).scalar())
    return gaps.where(end - F.col("last") >= limit_ms).select(
        "sensor_id", from_epoch_ms("last").alias("silent_from"), from_epoch_ms("next").alias("resumed_at"),
        (end - F.col("last")).alias("silent_ms"))


def rendered_lines(readings: DataFrame) -> DataFrame:
    """Each reading as the text line ``[id,ts,temp]``."""
    return readings.select(render_sensor_line("sensor_id", "ts_ms", "temperature").alias("line"))


def late_row_report(spark: SparkSession, base_dir: str,
                    delays_s: tuple[int, ...] = (0, 5, 60, 600)) -> DataFrame:
    """How many rows of each timed table a stream would drop per delay."""
    sensors = read_table(spark, base_dir, "sensor_readings")
    ints = read_table(spark, base_dir, "int_events")
    clicks = read_table(spark, base_dir, "click_counts")
    parts = [
        late.late_report(sensors, "sensor_readings", from_epoch_ms("ts_ms"), "arrived_at",
                         list(delays_s)),
        late.late_report(ints, "int_events", "ts", "arrived_at", list(delays_s)),
        late.late_report(clicks, "click_counts", as_utc("ts"), "arrived_at",
                         list(delays_s)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over stored tables -------------------------------------------------

def celsius_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return celsius(read_table(spark, base_dir, "sensor_readings"))


def rendered_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rendered_lines(read_table(spark, base_dir, "sensor_readings"))


def sensor_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius per sensor and second; the number of late readings it
    dropped is set aside as ``late_count``."""
    dropped = Observation()
    averages = LineageCutter(spark, "sensor-averages")(
        window_averages(read_table(spark, base_dir, "sensor_readings"), observation=dropped))
    set_aside(spark.range(1).select(F.lit(dropped.get["late_dropped"] or 0).cast("bigint").alias("late_dropped")),
              "sensor_window_average", "late_count")
    return averages


def sensor_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    return silences(read_table(spark, base_dir, "sensor_readings"))


def sensor_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the window averages, then repair every window that late readings
    belong to; the corrections made."""
    readings = read_table(spark, base_dir, "sensor_readings")
    work = new_work_dir(spark, "sensor_repair")
    averages = StoredAverages(spark, f"{work}/averages")
    averages.publish(readings)
    window_corrections(readings).write.parquet(f"{work}/corrections")
    corrections = spark.read.parquet(f"{work}/corrections")
    averages.repair(corrections)
    return corrections


def late_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_readings(read_table(spark, base_dir, "sensor_readings"))


def sensor_hourly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_stats(read_table(spark, base_dir, "sensor_readings"))


def approx_sensor_hourly_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_quantiles(read_table(spark, base_dir, "sensor_readings"))


def deduplicated_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_arrivals(read_table(spark, base_dir, "sensor_readings"))


def event_time_late_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_row_report(spark, base_dir)


def late_readings_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness_per_sensor(read_table(spark, base_dir, "sensor_readings"))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "celsius_readings",
    "rendered_sensor_lines",
    "sensor_window_average",
    "late_sensor_readings",
    "sensor_window_corrections",
    "sensor_hourly_average",
    "approx_sensor_hourly_quantiles",
    "deduplicated_sensor_readings",
    "event_time_late_report",
    "late_readings_per_sensor",
    "sensor_silences",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

CELSIUS_READINGS_SQL = """
SELECT sensor_id, make_timestamp(ts_ms * 1000) AS ts, (temperature - 32) * 5 / 9 AS celsius
FROM sensor_readings
"""

SENSOR_HOURLY_AVERAGE_SQL = """
SELECT sensor_id, to_timestamp((floor(ts_ms / 3600000) * 3600)::BIGINT) AS window_start,
       to_timestamp((floor(ts_ms / 3600000) * 3600 + 3600)::BIGINT) AS window_end,
       count(*)::BIGINT AS readings, avg((temperature - 32) * 5 / 9) AS avg_celsius,
       min((temperature - 32) * 5 / 9) AS min_celsius, max((temperature - 32) * 5 / 9) AS max_celsius
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_SILENCES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts_ms FROM sensor_readings WHERE ts_ms IS NOT NULL),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS nxt, max(ts_ms) OVER () AS latest FROM r)
SELECT sensor_id, make_timestamp(ts_ms * 1000) AS silent_from, make_timestamp(nxt * 1000) AS resumed_at,
       coalesce(nxt, latest) - ts_ms AS silent_ms
FROM n WHERE coalesce(nxt, latest) - ts_ms >= 120000
"""

DEDUPLICATED_SENSOR_READINGS_SQL = """
SELECT sensor_id, ts_ms, temperature, min(arrived_at) AS arrived_at
FROM sensor_readings GROUP BY sensor_id, ts_ms, temperature
"""

# The watermark seen by each row: largest event time of rows that arrived
# strictly earlier.
_SENSOR_SEEN_SQL = """
  SELECT *, max(ts_ms) OVER (ORDER BY arrived_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w
  FROM sensor_readings
"""

SENSOR_WINDOW_AVERAGE_SQL = f"""
SELECT sensor_id, make_timestamp((floor(ts_ms / 1000) * 1000 + 1000)::BIGINT * 1000) AS window_end,
       avg((temperature - 32) * 5 / 9) AS avg_celsius
FROM ({_SENSOR_SEEN_SQL}) s
WHERE w IS NULL OR floor(ts_ms / 1000) * 1000 + 1000 > w - 5000
GROUP BY 1, 2
"""

LATE_SENSOR_READINGS_SQL = f"""
SELECT sensor_id, ts_ms, temperature, arrived_at, (w - ts_ms)::BIGINT AS lag_ms
FROM ({_SENSOR_SEEN_SQL}) s
WHERE floor(ts_ms / 1000) * 1000 + 1000 <= w - 5000
"""

SENSOR_WINDOW_CORRECTIONS_SQL = f"""
SELECT sensor_id, make_timestamp((floor(ts_ms / 1000) * 1000 + 1000)::BIGINT * 1000) AS window_end,
       avg((temperature - 32) * 5 / 9) FILTER (NOT late) AS published_avg, avg((temperature - 32) * 5 / 9) AS corrected_avg,
       count(*) FILTER (late) AS late_readings
FROM (SELECT *, coalesce(floor(ts_ms / 1000) * 1000 + 1000 <= w - 5000, false) AS late FROM ({_SENSOR_SEEN_SQL}) s)
WHERE temperature IS NOT NULL GROUP BY 1, 2 HAVING late_readings > 0
"""

RENDERED_SENSOR_LINES_SQL = """
SELECT '[' || sensor_id || ',' || ts_ms::VARCHAR || ',' ||
       coalesce(CASE WHEN temperature::VARCHAR LIKE '%.%' OR temperature::VARCHAR LIKE '%e%'
                     THEN temperature::VARCHAR ELSE temperature::VARCHAR || '.0' END, 'null') || ']' AS line
FROM sensor_readings
"""

LATE_READINGS_PER_SENSOR_SQL = f"""
SELECT sensor_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE floor(ts_ms / 1000) * 1000 + 1000 <= w - 5000)::BIGINT AS late_readings,
       count(*) FILTER (WHERE floor(ts_ms / 1000) * 1000 + 1000 <= w - 5000) / count(*) AS late_share,
       max(w - ts_ms) FILTER (WHERE floor(ts_ms / 1000) * 1000 + 1000 <= w - 5000)::BIGINT AS max_lag_ms
FROM ({_SENSOR_SEEN_SQL}) s GROUP BY sensor_id
"""
