"""The data dictionary of the published tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose values are counted together before they are shuffled, and values that one task compares after it.
ROWS_AT_ONCE = 131_072
VALUES_PER_TASK = 8_000_000

VALUE_SCHEMA = "position int, number long, text string, copies long"

# What each published column means; a name means the same in every table that has it.
DESCRIPTIONS = {
    "location_id": "Taxi zone id",
    "borough": "Borough of the zone; 'Unknown' and 'N/A' are values",
    "zone": "Name of the zone; several ids may share one",
    "service_zone": "Service area the zone belongs to",
    "vendor_id": "Id of the vendor that recorded the trip",
    "vendor_name": "Name of the vendor",
    "pickup_datetime": "Local time at which the meter was switched on",
    "dropoff_datetime": "Local time at which the meter was switched off",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Distance in miles, from the meter",
    "rate_code_id": "Code of the rate in force at the end of the trip",
    "store_and_fwd_flag": "'Y' when the record was held in the vehicle before it was sent",
    "pu_location_id": "Zone id of the pickup",
    "do_location_id": "Zone id of the dropoff",
    "payment_type": "Code of how the passenger paid",
    "fare_amount": "Metered fare in dollars; negative for refunds",
    "extra_charges": "Extras and surcharges in dollars",
    "mta_tax": "Transit tax in dollars",
    "tip_amount": "Tip in dollars; recorded for card payments only",
    "tolls_amount": "Tolls in dollars",
    "improvement_surcharge": "Improvement surcharge in dollars",
    "total_amount": "Everything charged, in dollars; cash tips are not included",
    "congestion_surcharge": "Congestion surcharge in dollars",
    "airport_fee": "Airport pickup fee in dollars",
    "cbd_congestion_fee": "Congestion zone fee in dollars; empty before 2025",
    "ingested_at": "When the row was loaded",
    "source_file": "Landing file that the row came from",
    "file_start_date": "First day of the file's month",
    "file_end_date": "First day after the file's month",
    "pu_borough": "Borough of the pickup",
    "pu_zone": "Zone name of the pickup",
    "do_borough": "Borough of the dropoff",
    "do_zone": "Zone name of the dropoff",
    "pickup_hour": "Hour of day of the pickup, 0 to 23",
    "trip_count": "Number of trips",
    "total_revenue": "Sum of the total amounts, in dollars",
    "avg_trip_minutes": "Mean length of the trips, in minutes",
    "avg_tip_percentage": "Mean of the trips' tips as percentages of their fares",
}


def _comparable(values: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Any column's values as (number, text), one of them NULL; equal values become equal pairs.

    Times count as numbers.  Fractions are told apart by their bits, with one zero and one NaN.
    """
    if pa.types.is_floating(values.type):
        exact = pc.add(values.cast(pa.float64()), 0.0)  # turns -0.0 into 0.0
        values = pc.if_else(pc.is_nan(exact), float("nan"), exact).view(pa.int64())
    elif pa.types.is_date32(values.type):
        values = values.cast(pa.int32())
    elif not (pa.types.is_integer(values.type) or pa.types.is_temporal(values.type)):
        return pa.nulls(len(values), pa.int64()), values.cast(pa.string())
    return values.cast(pa.int64()), pa.nulls(len(values), pa.string())


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values of every column with their numbers of rows, for some rows at a time, so that memory stays bounded."""

    def counted(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, column in enumerate(pa.Table.from_batches(rows).columns):
            values, copies = pc.value_counts(column).flatten()
            position = pa.repeat(pa.scalar(i + 1, pa.int32()), len(values))
            yield pa.RecordBatch.from_arrays([position, *_comparable(values), copies], ["position", "number", "text", "copies"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield from counted(held)
            held = []
    if held:
        yield from counted(held)


def describe_columns(relation: DataFrame, name: str) -> DataFrame:
    """One row per column of ``relation``: type, meaning, gaps and exact distinct values.

    Repeated values are combined before the shuffle, so a value that fills a
    column costs few rows.  The values are dealt over as many tasks as their
    number asks for, and no task holds more of them when the relation grows.
    """
    columns = [(name, column, i + 1, kind, DESCRIPTIONS[column]) for i, (column, kind) in enumerate(relation.dtypes)]
    schema = "relation string, column_name string, position int, data_type string, description string"
    tasks = max(1, math.ceil(relation.count() * len(columns) / VALUES_PER_TASK))
    value = ["position", "number", "text"]
    values = relation.mapInArrow(_count_values, VALUE_SCHEMA).repartition(tasks, *value).groupBy(*value).agg(F.sum("copies").alias("copies"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    counts = values.groupBy("position").agg(
        F.sum("copies").alias("row_count"), F.sum(F.when(missing, F.col("copies"))).alias("null_count"), F.count_if(~missing).alias("distinct_count")
    )
    found = relation.sparkSession.createDataFrame(columns, schema).join(F.broadcast(counts), "position", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return found.select("relation", "column_name", "position", "data_type", "description", *numbers)


def data_dictionary(relations: dict[str, DataFrame]) -> DataFrame:
    """The dictionary of several relations, by name."""
    return reduce(DataFrame.unionByName, [describe_columns(df, name) for name, df in relations.items()])
