"""Trips under way and expected pickups, on small made-up trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmart.jobs import common, models
from tripmart.operators.activity import peak_trips_under_way
from tripmart.operators.forecast import forecast_hourly_pickups

TRIP = "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def test_peaks_across_midnight_gaps_and_equal_times(spark):
    trips = [
        (1, _at(1, 9), _at(1, 10)), (1, _at(1, 10), _at(1, 11)),  # one ends as the next begins
        (1, _at(2, 23), _at(6)), (1, _at(2, 23, 30), _at(3, 0, 10)),  # one runs over days without other trips
        (2, _at(1, 9), _at(1, 9)),  # never under way
        (None, _at(10, 8), _at(10, 9)), (None, _at(10, 8), _at(10, 9)),  # a repeated row
    ]
    found = peak_trips_under_way(spark.createDataFrame(trips, TRIP)).collect()
    assert {(r["vendor_id"], r["day"].day): (r["peak_trips"], r["peak_at"]) for r in found} == {
        (1, 1): (1, _at(1, 9)), (1, 2): (2, _at(2, 23, 30)), (1, 3): (2, _at(3)), (1, 4): (1, _at(4)), (1, 5): (1, _at(5)),
        (None, 10): (2, _at(10, 8)),
    }
    assert peak_trips_under_way(spark.createDataFrame([], TRIP)).isEmpty()


def test_forecast_covers_every_hour_and_ignores_the_month_itself(spark):
    zones = spark.createDataFrame([(1,), (2,)], "location_id bigint")
    schema = "pu_location_id bigint, pickup_datetime timestamp_ntz"
    # Zone 1 has ten trips at 8 each morning of February; zone 2 has none.
    past = [(1, dt.datetime(2024, 2, day, 8, minute)) for day in range(1, 30) for minute in range(10)]
    later = [(1, _at(1, 8, 5)), (2, _at(31, 23, 59)), (1, dt.datetime(2024, 4, 1))]
    month = dt.date(2024, 3, 1)
    rows = forecast_hourly_pickups(spark.createDataFrame(past + later, schema), zones, month).collect()
    assert len(rows) == len({(r["location_id"], r["hour_start"]) for r in rows}) == 2 * 31 * 24
    by_key = {(r["location_id"], r["hour_start"]): r for r in rows}
    assert (by_key[1, _at(1, 8)]["pickups"], by_key[1, _at(1, 8)]["last_week"]) == (1, 10)
    assert by_key[1, _at(1, 8)]["forecast"] == pytest.approx(10, rel=0.25)
    assert by_key[2, _at(31, 23)]["pickups"] == 1 and by_key[2, _at(31, 23)]["forecast"] == 0
    without = forecast_hourly_pickups(spark.createDataFrame(past, schema), zones, month).collect()
    assert {(r["location_id"], r["hour_start"], r["forecast"]) for r in without} == {(r["location_id"], r["hour_start"], r["forecast"]) for r in rows}


def test_forecast_beats_last_week(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    error = lambda guess: F.sum((F.col(guess) - F.col("pickups")) ** 2)
    sums = models.forecast_hourly_pickups(spark, tables_dir).agg(
        error("forecast"), error("last_week"), F.sum("forecast"), F.sum("pickups"), F.count("*"), F.min("forecast")
    ).first()
    assert sums[0] <= 0.7 * sums[1]
    assert sums[2] == pytest.approx(sums[3], rel=0.25)
    assert sums[4] == common.zones(spark, tables_dir).count() * 30 * 24 and sums[5] >= 0
    june = common.fact(spark, tables_dir).filter("pickup_datetime >= '2025-06-01' and pickup_datetime < '2025-07-01'")
    assert sums[3] == june.count()
