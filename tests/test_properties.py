"""CDC laws on generated change feeds: order, split and replay never change the result."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import cdc

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "k bigint, v string, seq timestamp, op string, arrived_at timestamp, file_path string, line_no int"

event = st.tuples(
    st.integers(1, 3),                      # key
    st.sampled_from(["a", "b", None]),       # payload
    st.integers(0, 4),                       # sequence hour (ties are frequent)
    st.sampled_from(["NEW", "UPDATE", "DELETE", "delete", None]),
    st.integers(0, 6),                       # arrival hour
)


def feed():
    return cdc.ChangeFeed(keys=("k",), sequence="seq", delete_when=F.col("op") == "DELETE",
                          tiebreak=("arrived_at", "file_path", "line_no"),
                          control=("op", "arrived_at", "file_path", "line_no"))


def frame(spark, events):
    rows = [(k, v, T0 + dt.timedelta(hours=s), op, T0 + dt.timedelta(hours=a), f"f{a}", i)
            for i, (k, v, s, op, a) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def state(df):
    return sorted((r.k, r.v, r.seq) for r in cdc.scd1(df, feed()).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12), st.integers(0, 10_000))
def test_order_split_and_replay_do_not_matter(spark, events, seed):
    df = frame(spark, events)
    expected = state(df)
    rows = df.collect()
    rnd = random.Random(seed)
    shuffled = rows + rnd.sample(rows, min(3, len(rows)))   # replay some events
    rnd.shuffle(shuffled)
    assert state(spark.createDataFrame(shuffled, SCHEMA)) == expected
    cut = rnd.randint(0, len(rows))
    first = cdc.compact(spark.createDataFrame(rows[:cut], SCHEMA), feed()).drop(cdc.DELETED)
    assert state(first.unionByName(spark.createDataFrame(rows[cut:], SCHEMA))) == expected
    hist = cdc.scd2(df, feed())
    open_rows = sorted((r.k, r.v, r.seq) for r in hist.where(F.col("__END_AT").isNull()).collect())
    assert open_rows == expected
    assert hist.where(F.col("__END_AT") <= F.col("__START_AT")).count() == 0
