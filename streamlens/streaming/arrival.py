"""Streams whose results do not depend on how their input is cut into batches.

Spark moves a stream's watermark once per micro-batch, so which rows it drops
as late depends on the batches. Here a row is late by one rule: by the largest
event time among rows that arrived strictly before it. Each micro-batch stores
that maximum for the next one to start from, next to its open state; results
are written once, when no later row can change them. Rows have to come in
arrival order from batch to batch.

Everything a batch writes lies in folders named by its id, so a batch that is
replayed after a failure replaces what it wrote before.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.time import duration_us, micros
from streamlens.operators import late, scans
from streamlens.session import OwnFolders
from streamlens.streaming.jobs import run_available

_CLOCK = "last_arrival long, seen_before long, largest long, late long"


class ArrivalJob(ABC):
    """A stream job with the exact late rule. ``ts`` and ``arrived_at`` name
    timestamps of the input; a row is dropped once rows that came before it are
    more than ``delay`` ahead."""

    def __init__(self, ts: str, arrived_at: str, delay: str):
        self.ts, self.arrived_at, self.delay_us = ts, arrived_at, duration_us(delay)

    @abstractmethod
    def is_late(self, bound: Column) -> Column:
        """Whether a row is late: ``bound`` is the largest event time seen
        before it, minus the delay, in microseconds, or null."""

    @abstractmethod
    def state(self, rows: DataFrame) -> DataFrame:
        """State rows of new input rows, which have their ``bound``."""

    def merged(self, states: DataFrame) -> DataFrame:
        """One state from the rows of several."""
        return states

    @abstractmethod
    def still_open(self, state: DataFrame, bound: int) -> DataFrame:
        """The state that rows with a later event time than ``bound`` can need."""

    @abstractmethod
    def results(self, state: DataFrame, bound: int) -> DataFrame:
        """Results that only rows with an event time up to ``bound`` could change."""

    def end_bound(self, largest: int) -> int:
        """Up to where results count when the input ends at ``largest``."""
        return largest - self.delay_us

    def run(self, stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
        """Process all that is available; a restart on the same folders goes on
        after the last finished batch."""
        own = OwnFolders(stream.sparkSession)

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            clock = self._clock(spark, root, batch_id - 1) if batch_id else (None, None, None, 0)
            last, before, largest, dropped = clock
            arrived, event = micros(self.arrived_at), micros(self.ts)
            value = lambda v: F.lit(v).cast("long")
            carried = F.when(arrived > value(last), value(largest)).otherwise(value(before))
            seen = late.with_seen_max(batch, self.ts, self.arrived_at, out="seen")
            seen = seen.withColumn("seen", F.greatest("seen", carried)).withColumn("bound", F.col("seen") - self.delay_us)
            found = Observation()
            seen = seen.observe(
                found, F.max(arrived).alias("last"), F.max(event).alias("largest"),
                F.max_by("seen", arrived).alias("before"),
                F.count(F.when(self.is_late(F.col("bound")), 1)).alias("late"))
            state = self.state(seen.where(~self.is_late(F.col("bound"))))
            if batch_id:
                kept = spark.read.schema(state.schema).parquet(f"{root}/state/batch={batch_id - 1}")
                state = state.unionByName(kept if before is None else self.still_open(kept, before - self.delay_us))
            own.write(self.merged(state), f"{root}/state/batch={batch_id}")
            # Nothing is observed where no row comes by.
            new = {"last": None, "late": 0} if batch.isEmpty() else found.get
            if new["last"] is not None:
                last, before = new["last"], new["before"]
                largest = max(x for x in (largest, new["largest"], before) if x is not None)
            spark.createDataFrame([(last, before, largest, dropped + new["late"])], _CLOCK) \
                 .coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
            saved = spark.read.schema(state.schema).parquet(f"{root}/state/batch={batch_id}")
            done = saved.where("false") if before is None else saved
            self.results(done, (before or 0) - self.delay_us).write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")
            # The one before is needed should this batch be replayed.
            own.remove(f"{root}/state/batch={batch_id - 2}")

        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return run_available(writer)

    @staticmethod
    def _clock(spark: SparkSession, root: str, batch_id: int) -> tuple:
        return tuple(spark.read.schema(_CLOCK).parquet(f"{root}/clock/batch={batch_id}").first())

    def finished(self, spark: SparkSession, root: str) -> DataFrame:
        """All results so far: those written, and those that are due if nothing
        more comes."""
        written = spark.read.parquet(f"{root}/out").drop("batch")
        last_id = spark.read.parquet(f"{root}/clock").agg(F.max("batch")).first()[0]
        _, before, largest, _ = self._clock(spark, root, last_id)
        if largest is None:
            return written
        state = spark.read.parquet(f"{root}/state/batch={last_id}")
        if before is not None:
            state = self.still_open(state, before - self.delay_us)
        return written.unionByName(self.results(state, self.end_bound(largest)))

    def late_rows(self, spark: SparkSession, root: str) -> int:
        """How many rows have been dropped as late."""
        return spark.read.parquet(f"{root}/clock").agg(F.max("late")).first()[0]


class ArrivalWindows(ArrivalJob):
    """Sums per event-time window and ``keys``, each window written once, when
    it closes. A row counts in those of its windows that end after the bound.

    ``sums`` names what is summed per row. ``expand`` may turn each row into
    several (its words) before that, and must keep the columns ``first`` and
    ``last``; ``finish`` makes the result from window_start, window_end, the
    keys and the sums of closed windows."""

    def __init__(self, ts: str, arrived_at: str, delay: str, size: str, sums: Mapping[str, str],
                 keys: Sequence[str] = (), slide: str | None = None,
                 expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 finish: Callable[[DataFrame], DataFrame] = lambda windows: windows):
        super().__init__(ts, arrived_at, delay)
        self.size_us, self.slide_us = duration_us(size), duration_us(slide or size)
        self.sums, self.keys, self.expand, self.finish = dict(sums), list(keys), expand, finish

    def _place(self, us: Column) -> Column:
        """Number of the last window that starts at or before a time."""
        return ((us - F.pmod(us, F.lit(self.slide_us))) / self.slide_us).cast("long")

    def _first(self, bound: Column) -> Column:
        """The first of a row's windows that end after it and after the bound."""
        return self._place(F.greatest(micros(self.ts), bound) - self.size_us) + 1

    def is_late(self, bound: Column) -> Column:
        return self._first(bound) > self._place(micros(self.ts))

    def state(self, rows: DataFrame) -> DataFrame:
        placed = rows.withColumn("first", self._first(F.col("bound"))).withColumn("last", self._place(micros(self.ts)))
        values = [F.sum(F.expr(value)).alias(name) for name, value in self.sums.items()]
        # Rows with the same windows are summed before they are copied into each.
        panes = self.expand(placed).groupBy("first", "last", *self.keys).agg(*values)
        return panes.select(F.explode(F.sequence("first", "last")).alias("place"), *self.keys, *self.sums)

    def merged(self, states: DataFrame) -> DataFrame:
        return states.groupBy("place", *self.keys).agg(*(F.sum(name).alias(name) for name in self.sums))

    def _end(self) -> Column:
        return F.col("place") * self.slide_us + self.size_us

    def still_open(self, state: DataFrame, bound: int) -> DataFrame:
        return state.where(self._end() > bound)

    def results(self, state: DataFrame, bound: int) -> DataFrame:
        start = F.timestamp_micros(F.col("place") * self.slide_us)
        return self.finish(state.where(self._end() <= bound).select(
            start.alias("window_start"), F.timestamp_micros(self._end()).alias("window_end"), *self.keys, *self.sums))


class SignalFunnel(ArrivalJob):
    """For each event a, whether a b and then a c of its source follow within
    ``within``; counted per hour. Three streams by kind share the state: each
    keeps the events that an undecided a can still need."""

    def __init__(self, delay: str = "30 minutes", within: str = "2 minutes", stages: tuple[str, str, str] = ("a", "b", "c")):
        super().__init__("ts", "arrived_at", delay)
        self.within_us, self.stages = duration_us(within), stages

    def is_late(self, bound: Column) -> Column:
        return F.coalesce(micros(self.ts) < bound, F.lit(False))

    def state(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("kind").isin(*self.stages)).select("source_id", "kind", micros(self.ts).alias("t"))

    def still_open(self, state: DataFrame, bound: int) -> DataFrame:
        return state.where(F.col("t") > F.lit(bound - self.within_us))

    def results(self, state: DataFrame, bound: int) -> DataFrame:
        first, second, third = self.stages
        kind = F.col("kind")
        # The earliest b leaves most time for a c.
        ahead = scans.next_min(state, "t", F.when(kind == third, F.col("t")), "then", keys=["source_id"])
        ahead = scans.next_min(ahead, "t", F.when(kind == second, F.struct("t", "then")), "next", keys=["source_id"])
        limit = F.col("t") + self.within_us
        decided = ahead.where((kind == first) & (limit <= F.lit(bound)))
        hour = F.date_trunc("hour", F.timestamp_micros("t")).alias("hour_start")
        count = lambda reached, name: F.count(F.when(reached, 1)).alias(name)
        return decided.groupBy(hour).agg(F.count(F.lit(1)).alias("started"), count(F.col("next.t") < limit, "reached_b"),
                                         count((F.col("next.t") < limit) & (F.col("next.then") < limit), "reached_c"))

    def end_bound(self, largest: int) -> int:
        return largest

    def finished(self, spark: SparkSession, root: str) -> DataFrame:
        parts = super().finished(spark, root)
        return parts.groupBy("hour_start").agg(*(F.sum(c).alias(c) for c in ("started", "reached_b", "reached_c")))
