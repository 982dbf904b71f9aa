"""Blocked ordered scans equal their brute-force definitions for any block
width, key skew and ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamlens.operators import scans

ROWS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(i, k, o, v) for i, (k, o, v) in enumerate(rows)]
    return spark.createDataFrame(data, "rid long, k int, o long, v long")


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 50))
def test_prior_max_and_next_min(spark, rows, block):
    df = _df(spark, rows)
    got = {r.rid: (r.pm, r.nm) for r in scans.next_min(
        scans.prior_max(df, "o", "v", "pm", keys=["k"], block=block), "o", "v", "nm", keys=["k"],
        block=block).collect()}
    for i, (k, o, v) in enumerate(rows):
        before = [vv for kk, oo, vv in rows if kk == k and oo < o and vv is not None]
        after = [vv for kk, oo, vv in rows if kk == k and oo > o and vv is not None]
        assert got[i] == (max(before) if before else None, min(after) if after else None)


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 50))
def test_ordinal_and_running_totals(spark, rows, block):
    # Unique order per key: use the row index as the order column.
    data = [(i, k, v) for i, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "o long, k int, v long")
    got = {r.o: (r.pos, r.s, r.c) for r in scans.running_sum_count(
        scans.ordinal(df, "o", "pos", keys=["k"], block=block), "o", "v", "s", "c", keys=["k"],
        block=block).collect()}
    for i, (k, _, v) in enumerate(rows):
        mine = [(j, vv) for j, (kk, _, vv) in enumerate(rows) if kk == k and j <= i]
        vals = [vv for _, vv in mine if vv is not None]
        assert got[i] == (len(mine) - 1, sum(vals), len(vals))
