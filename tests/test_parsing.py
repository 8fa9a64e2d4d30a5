"""Lenient parsers on invented dirty values."""

import datetime as dt
from decimal import Decimal

from requestlake.functions import (
    hours_label,
    null_tokens_to_null,
    parse_double,
    parse_long,
    parse_point,
    parse_timestamp,
    resolution_hours,
    thousands_label,
    to_coordinate_decimal,
)


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_null_tokens(spark):
    vals = ["NA", "N/A", "", "na", "n/a", " NA", "Unspecified", "0", "  ", None, "x"]
    got = [r[0] for r in one_col(spark, vals).select(null_tokens_to_null("v")).collect()]
    assert got == [None, None, None, "na", "n/a", " NA", "Unspecified", "0", "  ", None, "x"]
    twice = one_col(spark, vals).select(null_tokens_to_null(null_tokens_to_null("v"))).collect()
    assert [r[0] for r in twice] == got


def test_integers(spark):
    vals = ["07", "x", "12.5", "1,000", " 7", "7 ", "-3", "+4", "99999999999999999999", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_long("v")).collect()]
    assert got == [7, None, None, None, None, None, -3, 4, None, None]


def test_doubles(spark):
    vals = ["40.5", "NaN", "0", "x", "1e3", "-.5", "Infinity", "nan", " 1.5", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_double("v")).collect()]
    assert got[0] == 40.5 and got[1] != got[1] and got[2] == 0.0 and got[3] is None
    assert got[4] == 1000.0 and got[5] == -0.5 and got[6:] == [None, None, None, None]


def test_timestamps_keep_wall_clock(spark):
    vals = [
        "2024-01-05T10:11:12.123",
        "2024-01-05T10:11:12",
        "2024-03-10T02:30:00.000",
        "2024-02-30T00:00:00.000",
        "2024-01-05 10:11:12",
        "2024-01-05T10:11:12.123Z",
        "",
        None,
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in one_col(spark, vals).select(parse_timestamp("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[:3] == [
        dt.datetime(2024, 1, 5, 10, 11, 12, 123000),
        dt.datetime(2024, 1, 5, 10, 11, 12),
        dt.datetime(2024, 3, 10, 2, 30),
    ]
    assert got[3:] == [None] * 5


def test_coordinate_decimal(spark):
    df = spark.createDataFrame([(40.1234567895,), (float("nan"),), (float("inf"),), (None,)], "v double")
    got = [r[0] for r in df.select(to_coordinate_decimal("v")).collect()]
    assert got == [Decimal("40.123456790"), None, None, None]
    ints = spark.createDataFrame([(978469,)], "v long").select(to_coordinate_decimal("v")).first()[0]
    assert ints == Decimal("978469.000000000")


def test_points(spark):
    vals = [
        "POINT (-73.9 40.7)",
        "point(-73.9 40.7)",
        "POINT ( -73.9 40.7 )",
        "(40.7, -73.9)",
        "POINT (0 95)",
        "POINT EMPTY",
        "POINT (NaN 40)",
        "LINESTRING (0 0, 1 1)",
        None,
    ]
    got = [r[0] for r in one_col(spark, vals).select(parse_point("v")).collect()]
    assert [(p.longitude, p.latitude) if p else None for p in got] == [
        (-73.9, 40.7), (-73.9, 40.7), (-73.9, 40.7), None, None, None, None, None, None,
    ]


def test_hours_truncate_toward_zero_in_any_zone(spark):
    rows = [
        (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 4, 0)),
        (dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)),
        (dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 10, 30)),
        (dt.datetime(2024, 1, 1, 12, 0), None),
    ]
    df = spark.createDataFrame(rows, "created_date timestamp_ntz, closed_date timestamp_ntz")
    for zone in ["UTC", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(resolution_hours()).collect()] == [1, 0, -1, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels(spark):
    df = spark.createDataFrame([(1234567, 1234.5), (0, None), (12, 2.675)], "n long, x double")
    got = [(r[0], r[1]) for r in df.select(thousands_label("n"), hours_label("x")).collect()]
    assert got == [("1,234,567", "1234.50 Hours"), ("0", None), ("12", f"{2.675:.2f} Hours")]
