"""Tables kept current by micro-batches, stored as few merged parts.

A stream that updates one row per key (an item, a cab, a task) stores what each
micro-batch says about its keys, and readers merge these parts. So that a reader
does not face one part per batch for ever, every ``fanout``-th batch merges the
last parts into one, every ``fanout``-th of those merges the larger ones, and so
on, like carries in a counter. After n batches there are at most ``fanout - 1``
parts for each digit of n, and a row has been written about log(n) times.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import OwnFolders, finished_folders


def first_merged(batch_id: int, fanout: int) -> int:
    """The first batch of the part that ``batch_id`` completes."""
    span = 1
    while (batch_id + 1) % (span * fanout) == 0:
        span *= fanout
    return batch_id + 1 - span


class MergedTable:
    """Parts of a table below ``root``, one folder ``<first>-<last>`` for a run
    of batches.

    ``merge`` takes rows of several parts to one row per key. It must give the
    same result in whatever order and grouping parts are merged, and return the
    columns it was given. A part is used once its folder is complete, so readers
    never see half a merge, and a batch that is replayed after a failure writes
    its own part anew from the same earlier ones. Parts that went into a larger
    one stay for ``keep_for`` seconds, for readers that still use them; those
    that an earlier run left behind are ignored, not removed.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame],
                 fanout: int = 8, keep_for: float = 3600):
        self.spark, self.root, self.merge = spark, root.rstrip("/"), merge
        self.fanout, self.keep_for = fanout, keep_for
        self.folders = OwnFolders(spark)
        self.replaced: list[tuple[float, int, str]] = []

    def parts(self, before: int | None = None) -> list[str]:
        """Folders that together hold all batches so far, or those below
        ``before``, each batch once."""
        found = []
        for name in finished_folders(self.spark, self.root):
            first, last = map(int, name.split("-"))
            if before is None or last < before:
                found.append((first, -last, name))
        chosen, reached = [], -1
        for first, last, name in sorted(found):
            if first > reached:
                chosen.append(f"{self.root}/{name}")
                reached = -last
        return chosen

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows, merged with the parts that it completes."""
        self._remove_replaced(batch_id)
        first = first_merged(batch_id, self.fanout)
        older = [p for p in self.parts(before=batch_id) if int(p.rsplit("/", 1)[1].split("-")[0]) >= first]
        if older:
            rows = self.merge(self.spark.read.schema(rows.schema).parquet(*older).unionByName(rows))
        self.folders.write(rows, f"{self.root}/{first:012d}-{batch_id:012d}")
        self.replaced += [(time.monotonic(), batch_id, p) for p in older]

    def _remove_replaced(self, batch_id: int) -> None:
        """Remove parts merged long enough ago. A batch may be replayed until
        the next one begins, so what it merged stays that long in any case."""
        due = [r for r in self.replaced if r[1] < batch_id and time.monotonic() - r[0] >= self.keep_for]
        for entry in due:
            self.folders.remove(entry[2])
            self.replaced.remove(entry)

    def read(self) -> DataFrame:
        """The table after the latest complete batch."""
        parts = self.parts()
        if not parts:
            raise ValueError(f"no batch has been stored below {self.root} yet")
        return self.merge(self.spark.read.parquet(*parts))
