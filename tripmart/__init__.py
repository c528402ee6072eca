"""tripmart: a Spark-native ELT library for monthly trip files.

Monthly Parquet files of cab trips land in a landing zone, are loaded once
each into a raw table despite drifting file schemas, are staged, split into
plausible and quarantined trips, and feed a star schema (zone and vendor
dimensions, a trip fact) with two marts: revenue by pickup borough and hour,
and vendor trip time and tipping.  Data-quality checks gate every publish.

Everything is expressed as DataFrame transformations so that Catalyst plans
it and the work scales with the cluster:

* ``tripmart.functions``  -- column expressions (validity rule, time fields,
  file-name parsing, money arithmetic)
* ``tripmart.sources``    -- landing listings, layout conformance, raw table,
  seeds, publisher calendar
* ``tripmart.operators``  -- staging, split, dimensions, fact, marts, data
  tests and audit reports
* ``tripmart.plans``      -- view and table publishing, gated model builds,
  incremental refreshes and the monthly run
* ``tripmart.streaming``  -- Structured Streaming loads and live marts
* ``tripmart.jobs``       -- ready-made jobs that read a folder of tables
"""

__version__ = "0.1.0"
