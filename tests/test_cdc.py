"""CDC on small hand-built change feeds: late, tied, deleted, revived and replayed events."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cdc

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "k bigint, v string, seq timestamp, op string, arrived_at timestamp, file_path string, line_no int"


def ts(h):
    return T0 + dt.timedelta(hours=h)


def feed():
    return cdc.ChangeFeed(
        keys=("k",), sequence="seq", delete_when=F.col("op") == "DELETE",
        tiebreak=("arrived_at", "file_path", "line_no"), control=("op", "arrived_at", "file_path", "line_no"),
    )


# Made-up change events for the tests: (key, value, hour, op, arrival hour, file, line).
EVENTS = [
    (1, "a", 1, "NEW", 1, "f1", 1),
    (1, "b", 3, "UPDATE", 3, "f2", 1),
    (1, "late", 2, "UPDATE", 9, "f5", 1),      # late update older than the current one
    (2, "x", 1, "NEW", 1, "f1", 2),
    (2, None, 4, "DELETE", 4, "f3", 1),
    (2, "revive?", 3, "UPDATE", 10, "f6", 1),  # late upsert older than the delete: stays deleted
    (3, "p", 1, "NEW", 1, "f1", 3),
    (3, None, 2, "DELETE", 2, "f2", 2),
    (3, "q", 5, "NEW", 5, "f4", 1),            # re-insert after the delete
    (4, None, 2, "DELETE", 2, "f2", 3),        # delete of a key never created
    (5, "t1", 6, "UPDATE", 6, "f4", 2),        # tie on sequence: later landing wins
    (5, "t2", 6, "UPDATE", 6, "f4", 3),
    (6, "u", 6, "UPDATE", 6, "f4", 4),         # tie between an upsert and a delete: the delete wins
    (6, None, 6, "DELETE", 6, "f4", 5),
    (7, "n", 1, "NEW", 1, "f1", 4),
    (7, None, 2, "UPDATE", 2, "f2", 4),        # update to null replaces the whole row
]


def rows(spark, events):
    return spark.createDataFrame(
        [(k, v, ts(h), op, ts(a), f, n) for k, v, h, op, a, f, n in events], SCHEMA
    )


def current(spark, events):
    return {r.k: r.v for r in cdc.scd1(rows(spark, events), feed()).collect()}


def test_scd1_semantics(spark):
    assert current(spark, EVENTS) == {1: "b", 3: "q", 5: "t2", 7: None}


def test_scd1_any_order_split_or_replay(spark):
    expected = current(spark, EVENTS)
    rnd = random.Random(3)
    for _ in range(3):
        shuffled = EVENTS[:] + rnd.sample(EVENTS, 5)  # replayed events
        rnd.shuffle(shuffled)
        assert current(spark, shuffled) == expected


def test_compaction_then_later_events_equals_all_events(spark):
    early, later = EVENTS[:9], EVENTS[9:]
    compacted = cdc.compact(rows(spark, early), feed()).drop(cdc.DELETED)
    combined = compacted.unionByName(rows(spark, later))
    got = {r.k: r.v for r in cdc.scd1(combined, feed()).collect()}
    assert got == current(spark, EVENTS)


def test_scd2_intervals(spark):
    hist = cdc.scd2(rows(spark, EVENTS), feed()).collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.k, []).append((r.v, r["__START_AT"], r["__END_AT"]))
    for k in by_key:
        by_key[k].sort(key=lambda x: x[1])
    assert by_key[1] == [("a", ts(1), ts(2)), ("late", ts(2), ts(3)), ("b", ts(3), None)]
    assert by_key[2] == [("x", ts(1), ts(3)), ("revive?", ts(3), ts(4))]
    assert by_key[3] == [("p", ts(1), ts(2)), ("q", ts(5), None)]
    assert 4 not in by_key
    assert by_key[5] == [("t2", ts(6), None)]
    assert 6 not in by_key


def test_scd2_open_rows_equal_scd1(spark):
    hist = cdc.scd2(rows(spark, EVENTS), feed())
    open_rows = {r.k: r.v for r in hist.where(F.col("__END_AT").isNull()).collect()}
    assert open_rows == current(spark, EVENTS)


def test_scd2_bucketed_equals_plain(spark):
    df = rows(spark, EVENTS)
    plain = cdc.scd2(df, feed()).collect()
    bucketed = cdc.scd2(df, feed(), bucket=F.date_trunc("hour", "seq")).collect()
    key = lambda r: (r.k, r["__START_AT"])
    assert sorted(plain, key=key) == sorted(bucketed, key=key)


def test_as_of(spark):
    df = rows(spark, EVENTS)
    at = {r.k: r.v for r in cdc.as_of(df, feed(), F.lit(ts(2)).cast("timestamp")).collect()}
    assert at == {1: "late", 2: "x", 7: None}


def test_composite_key(spark):
    f = cdc.ChangeFeed(keys=("a", "b"), sequence="s", delete_when=F.lit(False))
    df = spark.createDataFrame([(1, 1, 1, "x"), (1, 1, 2, "y"), (1, 2, 1, "z")], "a int, b int, s int, v string")
    got = sorted((r.a, r.b, r.v) for r in cdc.scd1(df, f).collect())
    assert got == [(1, 1, "y"), (1, 2, "z")]


def test_null_key_is_an_error(spark):
    df = rows(spark, EVENTS).unionByName(rows(spark, [(1, "z", 7, "UPDATE", 7, "f9", 1)]).withColumn("k", F.lit(None).cast("bigint")))
    with pytest.raises(ValueError):
        cdc.check_keys(df, feed())


def test_empty_feed(spark):
    assert cdc.scd1(rows(spark, []), feed()).count() == 0
    assert cdc.scd2(rows(spark, []), feed()).count() == 0
