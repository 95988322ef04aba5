"""Skew-safe ordering operators against brute-force answers on generated rows with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.asof import asof_join
from tidemark.operators.ordering import latest_by, with_neighbor

T0 = dt.datetime(2026, 1, 1)


def gen(seed, n, keys):
    rnd = random.Random(seed)
    # Key 0 is hot: about a third of the rows, spread over several days.
    return [(0 if rnd.random() < 0.34 else rnd.randint(1, keys), T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)))
            for _ in range(n)]


def test_asof_join_matches_brute_force(spark):
    left = [(k, t, i) for i, (k, t) in enumerate(gen(1, 300, 6))] + [(None, T0, 999), (3, None, 998)]
    right = [(k, t, f"v{i}") for i, (k, t) in enumerate(gen(2, 120, 6))]
    right = list({(k, t): (k, t, v) for k, t, v in right}.values())  # one right row per key and instant
    ldf = spark.createDataFrame(left, "k bigint, t timestamp, id int")
    rdf = spark.createDataFrame(right, "k bigint, rt timestamp, v string")
    got = {r.id: r.v for r in asof_join(ldf, rdf, ["k"], "t", "rt", ["v"]).collect()}

    def brute(k, t):
        if k is None or t is None:
            return None
        cands = [(rt, v) for rk, rt, v in right if rk == k and rt <= t]
        return max(cands)[1] if cands else None

    assert got == {i: brute(k, t) for k, t, i in left}


def test_neighbor_bucketed_matches_plain(spark):
    rows = [(k, t, i) for i, (k, t) in enumerate(gen(3, 400, 4))]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, i int")
    for direction in ("next", "prev"):
        plain = with_neighbor(df, ["k"], ["t", "i"], ["i"], direction)
        bucketed = with_neighbor(df, ["k"], ["t", "i"], ["i"], direction, bucket=F.to_date("t"))
        a = sorted(tuple(r) for r in plain.collect())
        b = sorted(tuple(r) for r in bucketed.collect())
        assert a == b


def test_latest_by_matches_brute_force(spark):
    rows = [(k, t, i) for i, (k, t) in enumerate(gen(4, 300, 5))]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, i int")
    got = {r.k: r.i for r in latest_by(df, ["k"], ["t", "i"]).collect()}
    expected = {}
    for k, t, i in rows:
        if k not in expected or (t, i) > expected[k][0]:
            expected[k] = ((t, i), i)
    assert got == {k: v[1] for k, v in expected.items()}
