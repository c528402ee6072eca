"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` (``<tables_dir>/<name>.parquet``), runs one pipeline step or
report with the run's pinned as-of date and load time (see
``tripmart.settings``) and returns the result as a lazy DataFrame.  Jobs that
store layers write them under a fresh folder of the shared checkpoint root
and return what they read back.
"""
