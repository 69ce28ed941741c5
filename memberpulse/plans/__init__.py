"""Named batch queries and end-to-end jobs over a folder of tables.

Every query takes `(spark, base)` where `base` is a folder holding the tables
as `<name>.parquet`, reads them with declared schemas, and returns a lazy
DataFrame. Jobs additionally write their outputs.
"""
