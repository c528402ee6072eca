"""The gated model build: staging, split, dimensions, fact and marts, each
followed by its data tests; a failed test skips everything downstream.

Staging and the split are published as views.  Dimensions, the fact and the
marts are written as new table versions and then replace the current ones in
one switch; a skipped model keeps its previous table.  The fact is written once and both
marts read it back, so the trips are scanned once for the whole mart layer.

All staging, split and not-null figures come from one aggregate pass over
staging: the split's counts are conditional counts of the same validity rule
the views filter on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.dimensions import dim_vendors, dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import revenue_by_borough_hour, vendor_performance
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips
from tripmart.plans.publish import publish_view, switch_tables, write_version
from tripmart.schemas import REQUIRED_STAGING_COLUMNS, REQUIRED_VALID_COLUMNS

NODE_SCHEMA = "node string, kind string, status string, rows bigint"


def split_profile(staging: DataFrame, valid: DataFrame, quarantined: DataFrame) -> dict[str, int]:
    """Row counts and NULL counts of the three relations as they are, in one aggregate."""
    columns = sorted({*REQUIRED_STAGING_COLUMNS, *REQUIRED_VALID_COLUMNS})
    layers = {"staging": staging, "valid": valid, "quarantined": quarantined}
    tagged = [df.select(F.lit(name).alias("_layer"), *[F.col(c).isNull().alias(c) for c in columns]) for name, df in layers.items()]
    within = lambda name: F.col("_layer") == name
    aggs = [F.count_if(within(name)).alias(f"{name}_rows") for name in layers]
    aggs += [F.count_if(within("staging") & F.col(c)).alias(f"null_staging_{c}") for c in REQUIRED_STAGING_COLUMNS]
    aggs += [F.count_if(within("valid") & F.col(c)).alias(f"null_valid_{c}") for c in REQUIRED_VALID_COLUMNS]
    row = tagged[0].union(tagged[1]).union(tagged[2]).agg(*aggs).collect()[0]
    return {k: int(v) for k, v in row.asDict().items()}


@dataclass
class BuildReport:
    nodes: list[tuple[str, str, str, int | None]] = field(default_factory=list)
    tables: dict[str, str] = field(default_factory=dict)

    def add(self, node: str, kind: str, status: str, rows: int | None) -> None:
        self.nodes.append((node, kind, status, rows))

    def passed(self) -> bool:
        return all(status != "fail" and status != "skipped" for _, kind, status, _ in self.nodes if kind == "test")

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)


def build_models(
    spark: SparkSession,
    raw: DataFrame,
    zone_lookup: DataFrame,
    vendor_lookup: DataFrame,
    as_of: dt.date,
    warehouse: str,
    publish_gated: bool = True,
    table_prefix: str = "",
    skip_failed: bool = True,
) -> BuildReport:
    """Build, test and publish every model; return one row per node.

    With ``skip_failed`` a failed test skips every model it gates (skipped
    models keep their previous tables); without it every model is built and
    counted whatever the tests say.  All tables built are switched in together
    at the end, with ``publish_gated`` only when every test passed.  The
    session's catalog knows them as ``table_prefix + model``.
    """
    report = BuildReport()
    staging = publish_view(stage_trips(raw), table_prefix + "stg_trips")
    valid, quarantined = valid_trips(staging, as_of), quarantined_trips(staging, as_of)
    profile = split_profile(staging, valid, quarantined)
    report.add("staging", "model", "built", profile["staging_rows"])

    staging_ok = True
    for column in REQUIRED_STAGING_COLUMNS:
        failures = profile[f"null_staging_{column}"]
        report.add(f"not_null_staging_{column}", "test", "pass" if failures == 0 else "fail", failures)
        staging_ok &= failures == 0

    split_ok = staging_ok
    if staging_ok or not skip_failed:
        publish_view(valid, table_prefix + "int_trips_valid")
        publish_view(quarantined, table_prefix + "int_trips_quarantined")
        report.add("valid", "model", "built", profile["valid_rows"])
        report.add("quarantined", "model", "built", profile["quarantined_rows"])
        for column in REQUIRED_VALID_COLUMNS:
            failures = profile[f"null_valid_{column}"]
            report.add(f"not_null_valid_{column}", "test", "pass" if failures == 0 else "fail", failures)
            split_ok &= failures == 0
        combined = profile["valid_rows"] + profile["quarantined_rows"]
        partition_failures = 0 if combined == profile["staging_rows"] else 1
        report.add("partition", "test", "pass" if partition_failures == 0 else "fail", partition_failures)
        split_ok &= partition_failures == 0
    else:
        for node, kind in [("valid", "model"), ("quarantined", "model")]:
            report.add(node, kind, "skipped", None)
        for column in REQUIRED_VALID_COLUMNS:
            report.add(f"not_null_valid_{column}", "test", "skipped", None)
        report.add("partition", "test", "skipped", None)

    pending: dict[str, str] = {}

    def store(name: str, df: DataFrame) -> int:
        path = write_version(df, warehouse, name)
        pending[name] = path
        return spark.read.parquet(path).count()

    zones = dim_zones(zone_lookup)
    report.add("dim_zones", "model", "built", store("dim_zones", zones))
    report.add("dim_vendors", "model", "built", store("dim_vendors", dim_vendors(vendor_lookup)))

    if split_ok or not skip_failed:
        fact_rows = store("fact", fact_trips(valid, zones))
        report.add("fact", "model", "built", fact_rows)
        fact = spark.read.parquet(pending["fact"])
        report.add("revenue_by_borough_hour", "model", "built", store("revenue_by_borough_hour", revenue_by_borough_hour(fact)))
        vendors = spark.read.parquet(pending["dim_vendors"])
        report.add("vendor_performance", "model", "built", store("vendor_performance", vendor_performance(fact, vendors)))
    else:
        for node in ["fact", "revenue_by_borough_hour", "vendor_performance"]:
            report.add(node, "model", "skipped", None)

    if report.passed() or not publish_gated:
        switch_tables(spark, warehouse, pending, table_prefix)
    report.tables = pending
    return report
