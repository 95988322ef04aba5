"""File names are the last parts of landing paths, however long the paths are."""

import time

from tidemark.functions.text import file_name


def test_file_name_takes_time_in_proportion_to_the_path(spark):
    paths = ["landing/orders/a.json", "a.json", "landing/", "", None, "a/b c\n", f"{'x' * 200_000}/b.json"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").coalesce(1)
    rows.count()
    start = time.monotonic()
    assert [r[0] for r in rows.select(file_name("path")).collect()] == ["a.json", "a.json", "", "", None, "b c\n", "b.json"]
    assert time.monotonic() - start < 10
