"""Model operators: staging, the validity split, dimensions, fact, marts,
data tests and audit reports.  Pure ``DataFrame -> DataFrame`` functions."""
