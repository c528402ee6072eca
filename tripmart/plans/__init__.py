"""Composed jobs: landing months, publishing views and tables, the gated
model build, incremental refreshes and the monthly run."""
