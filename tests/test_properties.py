"""Properties of the split, checked on generated trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import golden
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import revenue_by_borough_hour
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips

moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=60))
def test_split_partitions_staging_when_times_are_known(spark, pairs):
    trips = [
        ("2024-01", 1, p.isoformat(sep=" "), d.isoformat(sep=" "), 4, 4, 1.0, 10.0, 0.0, 10.0)
        for p, d in pairs
    ]
    staged = stage_trips(golden.raw_trips(spark, trips))
    valid = valid_trips(staged, golden.AS_OF)
    quarantined = quarantined_trips(staged, golden.AS_OF)
    rows = Counter(tuple(r) for r in staged.collect())
    split = Counter(tuple(r) for r in valid.collect()) + Counter(tuple(r) for r in quarantined.collect())
    assert split == rows
    horizon = dt.datetime(2026, 9, 1)
    expected_valid = sum(1 for p, d in pairs if d >= p and dt.datetime(2020, 1, 1) <= p < horizon)
    assert valid.count() == expected_valid


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.permutations(list(range(len(golden.TRIPS)))))
def test_marts_do_not_depend_on_row_order(spark, order):
    shuffled = [golden.TRIPS[i] for i in order]
    zones = dim_zones(golden.zone_lookup(spark))

    def mart(rows):
        staged = stage_trips(golden.raw_trips(spark, rows).repartition(3))
        return sorted(tuple(r) for r in revenue_by_borough_hour(fact_trips(valid_trips(staged, golden.AS_OF), zones)).collect())

    assert mart(shuffled) == mart(golden.TRIPS)
