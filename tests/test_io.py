"""Sources and sinks: exact round trips and the published layouts (hub names are made up)."""

import datetime as dt

import pytest

from conftest import normalise
from routecast.operators import panel
from routecast.operators.features import calendar_features
from routecast.plans import jobs
from routecast.sources.history import HEADERS_SETTING, load_history, read_table
from routecast.sources.storage import write_and_read, write_table
from routecast.streaming import ingest

ROWS = [
    ("Ağrı Merkez", "İzmir", dt.date(2026, 5, 11), 12.5),
    ("AĞRI MERKEZ", "", dt.date(2026, 5, 12), 0.0),
    ("x", "y, z", dt.date(2026, 5, 13), -3.25),
]
SCHEMA = "origin string, destination string, day date, forecast double"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_forecast_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    back = write_and_read(df, str(tmp_path / f"out_{fmt}"), fmt)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert normalise(back.collect()) == normalise(ROWS)
    # Writing again replaces the earlier output.
    back = write_and_read(df.limit(1), str(tmp_path / f"out_{fmt}"), fmt)
    assert back.count() == 1


def test_history_from_csv_binds_by_position(spark, tmp_path):
    raw = spark.createDataFrame(
        [(" A\t", "B", "2026-01-05", "5", "note"), ("A", "B", "2026-01-06", "12,5", None)],
        "c1 string, c2 string, c3 string, c4 string, c5 string",
    )
    write_table(raw, str(tmp_path / "raw"), "csv")
    clean = load_history(spark, str(tmp_path / "raw"), "csv")
    assert sorted(tuple(r) for r in clean.collect()) == [
        ("A", "B", dt.date(2026, 1, 5), 5.0),
        ("A", "B", dt.date(2026, 1, 6), 0.0),
    ]
    assert read_table(spark, str(tmp_path / "raw"), "csv").columns == ["c1", "c2", "c3", "c4", "c5"]


def test_forecast_layout_and_orders(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    native = panel.forecast_layout(df, panel.NATIVE_FORECAST_HEADERS)
    assert native.columns == list(panel.NATIVE_FORECAST_HEADERS)
    by_day = [(r.day, r.origin, r.destination) for r in panel.sort_by_day(df).collect()]
    assert by_day == sorted(by_day)
    by_route = [(r.origin, r.destination, r.day) for r in panel.sort_by_route(df).collect()]
    assert by_route == sorted(by_route)
    assert panel.forecast_window(df, "2026-05-12", "2026-05-13").count() == 2
    assert panel.route_rows(df, "x", "y, z").count() == 1


def test_jobs_bind_the_history_by_the_headers_of_the_session(spark, tmp_path):
    """The four columns stand among others; the session names them."""
    rows = [(7, "12.5", "A", dt.datetime(2026, 5, 1, 9), "B")]
    raw = spark.createDataFrame(rows, "record_id long, `Toplam, Desi` string, from_hub string, day timestamp_ntz, to_hub string")
    raw.write.parquet(str(tmp_path / "desi_records.parquet"))
    spark.conf.set(HEADERS_SETTING, '["from_hub", "to_hub", "day", "Toplam, Desi"]')
    try:
        assert [tuple(r) for r in jobs.history(spark, str(tmp_path)).collect()] == [("A", "B", dt.date(2026, 5, 1), 12.5)]
        arrivals = ingest.read_arrivals(spark, str(tmp_path / "desi_records.parquet"))
        assert arrivals.columns == ["from_hub", "to_hub", "day", "Toplam, Desi", "record_id"]
        spark.conf.set(HEADERS_SETTING, '["from_hub", "to_hub", "day", "demand"]')
        with pytest.raises(ValueError, match="demand"):
            jobs.history(spark, str(tmp_path))
    finally:
        spark.conf.unset(HEADERS_SETTING)


def test_calendar_features_leave_a_frame_without_days_alone(spark):
    frame = spark.createDataFrame([(1, "x")], "id long, name string")
    assert calendar_features(frame).collect() == frame.collect() and calendar_features(frame).columns == ["id", "name"]
