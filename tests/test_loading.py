"""Loading of trip lines and delimited text, with lines made up for these tests."""

import datetime as dt

import pytest

from spacetile.operators.zones import locate
from spacetile.plans.trips import ingest_lines
from spacetile.sources.delimited import read_boxes_text, read_points_text, write_delimited
from spacetile.sources.storage import new_work_dir
from spacetile.sources.trips import first_bad_lines, parse_trip_lines, read_trips

GOOD = "1,2024-01-05 10:00:00,x,1,2.5,-73.98,40.75"


def _lines(spark, *lines):
    return spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")


def test_quotes_and_numbers(spark):
    lines = _lines(
        spark,
        GOOD + ',note with a stray " quote',
        '1,"2024-01-05 10:00:00","a, b",1,2.5,"-73.98",40.75',
        GOOD.replace("40.75", "40.75d"),
        GOOD.replace("40.75", "0x1p5"),
        GOOD.replace("40.75", "4.075e1"),
        GOOD.replace("40.75", "NaN"),
    )
    got = {r.line_no: (r.status, r.lat) for r in parse_trip_lines(lines).collect()}
    assert got[1] == got[2] == got[5] == ("valid", 40.75)
    assert {got[i][0] for i in (3, 4, 6)} == {"bad_coord"}


def test_strict_load_names_the_first_bad_line(spark):
    lines = _lines(spark, "VendorID,a,b", GOOD, "", "1,2")
    assert first_bad_lines(parse_trip_lines(lines)).collect() == [("f.csv", 3, "blank", 1)]
    with pytest.raises(ValueError, match="f.csv, line 3: blank"):
        read_trips(lines, strict=True)


def test_ingest_starts_with_a_header_only_file_and_can_be_repeated(spark, tmp_path):
    out = str(tmp_path / "table")
    typed, quarantine = ingest_lines(_lines(spark, "VendorID,a,b"), out)
    assert typed.count() == quarantine.count() == 0
    for _ in range(2):
        typed, quarantine = ingest_lines(_lines(spark, "VendorID,a,b", GOOD, "junk"), out)
        assert [r.pickup_ts for r in typed.collect()] == [dt.datetime(2024, 1, 5, 10)]
        assert [(r.line_no, r.reason) for r in quarantine.collect()] == [(3, "short")]


def test_points_text_round_trip(spark, tmp_path):
    rows = [
        (0.1 + 0.2, -1e-9, 1, ' a, "b" \\ ', "line\nbreak\r\nnext"),
        (1.0, 2.0, 2, "", None),
        (1.0, 2.0, 3, None, ""),
        (None, 2.0, 4, "k", "n"),
        (float("nan"), 2.0, 5, "k", "n"),
        (float("inf"), 2.0, 6, "k", "n"),
    ]
    path = str(tmp_path / "points")
    write_delimited(spark.createDataFrame(rows, "x double, y double, point_id long, kind string, name string"), path)
    assert sorted(map(tuple, read_points_text(spark, path).collect()), key=lambda r: r[2]) == rows[:3]
    with pytest.raises(ValueError, match="3 records"):
        read_points_text(spark, path, strict=True)


def test_boxes_text_with_other_column_order(spark, tmp_path):
    path = str(tmp_path / "boxes")
    write_delimited(spark.createDataFrame([(7, 3.0, 1.0, 2.0, 5.0, "01234")], "rect_id long, x1 double, y1 double, x2 double, y2 double, zcta string"), path, ";")
    assert read_boxes_text(spark, path, first=1, delimiter=";").collect() == [(7, "01234", 2.0, 1.0, 3.0, 5.0)]


def test_left_zone_lookup_without_zones(spark):
    points = spark.createDataFrame([(1, 0.5, 0.5, "a")], "point_id long, x double, y double, own string")
    zones = spark.createDataFrame([], "zone_id int, xmin double, ymin double, xmax double, ymax double")
    assert locate(points, zones, keep=("own",), how="left").collect() == [(1, "a", None)]
    assert locate(points, zones, keep=("own",)).count() == 0


def test_only_plain_decimal_numbers_load_as_coordinates(spark):
    path = new_work_dir(spark, "numbers")
    texts = ["1.5", "-2", "1e3", "1.5d", "0x1p3", "2f", "NaN", "Infinity", "", "five"]
    spark.createDataFrame([(t, "7", str(i)) for i, t in enumerate(texts)], "x string, y string, point_id string").write.csv(path)
    assert {(r.point_id, r.x) for r in read_points_text(spark, path, kept="point_id long").collect()} == {(0, 1.5), (1, -2.0), (2, 1000.0)}
