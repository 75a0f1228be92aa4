"""The hot-spot job as a command, with trips made up for these tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from spacetile.plans.hotspots import main
from spacetile.sources.sinks import read_hotspots

GOOD = "1,2024-01-05 10:00:00,x,1,2.5,-73.985,40.755"


def _best(spark, path):
    return tuple(read_hotspots(spark, path).first())[:3]


def test_text_files_and_typed_trips_give_the_same_hotspot(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(f"VendorID,a,b\n{GOOD}\njunk\n{GOOD}\n")
    trips = [(i, dt.datetime(2024, 1, 5, 10), -73.985, 40.755) for i in (1, 1, 2)]
    schema = "trip_id long, pickup_ts timestamp_ntz, pickup_lon double, pickup_lat double"
    spark.createDataFrame(trips, schema).write.parquet(f"{tmp_path}/trips.parquet")
    for source in ("csv", "trips.parquet"):
        assert main([f"{tmp_path}/{source}", f"{tmp_path}/out-{source}"]) == 0
    assert _best(spark, f"{tmp_path}/out-csv") == _best(spark, f"{tmp_path}/out-trips.parquet")
    assert _best(spark, f"{tmp_path}/out-csv")[2] in (3, 4, 5)


def test_missing_input_fails(spark, tmp_path):
    assert main([]) == 2
    with pytest.raises(AnalysisException):
        main([f"{tmp_path}/nothing", f"{tmp_path}/out"])
