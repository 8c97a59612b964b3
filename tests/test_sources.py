"""Parameterized extraction queries, time slicing and series files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hourcast.sources import external, tables


def test_time_slices_cover_window():
    s, e = dt.datetime(2025, 3, 27), dt.datetime(2025, 3, 28)
    sl = external.time_slices(s, e, 5)
    assert sl[0][0] == s and sl[-1][1] == e and all(a[1] == b[0] for a, b in zip(sl, sl[1:]))


def test_parameterized_query_names_two_columns(spark, sf_dir, duck):
    tables.read(spark, sf_dir, "operations").createOrReplaceTempView("operations")
    sql = ("SELECT DISTINCT ts, oper_id FROM operations "
           "WHERE ts >= :start AND ts < :end AND series_id = :sid")
    args = {"start": dt.datetime(2025, 3, 27), "end": dt.datetime(2025, 3, 28), "sid": "TP000000"}
    got = external.run_query(spark, sql, args, names=("time", "value"))
    assert got.columns == ["time", "value"]
    want = duck.sql("SELECT count(DISTINCT (ts, oper_id)) FROM operations WHERE ts >= '2025-03-27' "
                    "AND ts < '2025-03-28' AND series_id = 'TP000000'").fetchall()[0][0]
    assert got.count() == want


def test_csv_series_file(spark):
    folder = tempfile.mkdtemp(prefix="series-csv-")
    path = os.path.join(folder, "s.csv")
    with open(path, "w") as f:  # made-up two-hour series for the test
        f.write("date_start,fact\n2025-01-01 00:00:00,3\n2025-01-01 01:00:00,5\n")
    rows = external.read_series_file(spark, path, fmt="csv", series_id="s1").orderBy("date_start").collect()
    assert [(r.series_id, r.fact) for r in rows] == [("s1", 3.0), ("s1", 5.0)]
    assert rows[1].date_start == dt.datetime(2025, 1, 1, 1)
