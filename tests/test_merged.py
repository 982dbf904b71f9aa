import pytest
from pyspark.sql import functions as F

from streamlens.session import finished_folders, new_work_dir
from streamlens.sinks.merged import MergedTable, first_merged


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def batch(spark, i):
    return spark.createDataFrame([(i % 3, i * 7 % 11), (100 + i, i)], "k long, v long").coalesce(1)


def expected(n):
    found = {100 + i: i for i in range(n)}
    for i in range(n):
        found[i % 3] = max(found.get(i % 3, 0), i * 7 % 11)
    return found


def test_few_parts_after_many_batches():
    parts = []
    for n in range(1000):
        first = first_merged(n, 8)
        parts = [p for p in parts if p[1] < first] + [(first, n)]
        assert [b for a, z in parts for b in range(a, z + 1)] == list(range(n + 1))
        assert len(parts) <= 7 * 4


def test_reads_the_same_while_parts_merge(spark):
    root = new_work_dir(spark, "merged")
    table = MergedTable(spark, root, largest, fanout=2, keep_for=0)
    for i in range(9):
        reader = table.read() if i else None
        table.add(batch(spark, i), i)
        # A reader that began before the batch still finds its parts.
        if reader:
            assert {r.k: r.v for r in reader.collect()} == expected(i)
        assert {r.k: r.v for r in table.read().collect()} == expected(i + 1)
        assert len(table.parts()) == (i + 1).bit_count()
    # The parts merged by earlier batches are gone.
    assert len(finished_folders(spark, root)) == 2


def test_a_batch_may_be_replayed_by_a_new_run(spark):
    root = new_work_dir(spark, "replayed")
    table = MergedTable(spark, root, largest, fanout=2)
    for i in range(4):
        table.add(batch(spark, i), i)
    again = MergedTable(spark, root, largest, fanout=2, keep_for=0)
    for i in range(3, 6):
        again.add(batch(spark, i), i)
    assert {r.k: r.v for r in again.read().collect()} == expected(6)
    assert len(again.parts()) == 2


def test_nothing_stored_yet(spark):
    with pytest.raises(ValueError):
        MergedTable(spark, new_work_dir(spark, "none"), largest).read()
