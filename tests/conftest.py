import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark.session import local_session

FEED_TABLES = (
    "order_feed", "status_feed", "customer_feed", "employee_feed", "product_files",
    "product_catalog", "catalog_updates", "order_item_feed", "shipment_feed",
)


@pytest.fixture(scope="session")
def spark():
    s = local_session("tidemark-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


# Columns whose values are the load instant and so differ run to run.
OPEN_COLUMNS = ("processing_time", "ingestion_time", "file_name")


def assert_same(df, folder, sql):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    keep = [i for i, c in enumerate(cols) if c not in OPEN_COLUMNS]
    df = df.select(*[df.columns[i] for i in keep])
    expected = [tuple(r[i] for i in keep) for r in expected]
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=sort_key)
    got = rows_of(df)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
