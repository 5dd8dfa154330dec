"""Job definitions. Each job is a function that takes `(spark, data)` and returns a DataFrame.

`data` is a directory of Parquet tables, or a mapping from table name to DataFrame. Jobs that write
tables take an `output` directory, which defaults to a temporary directory that lasts until the
application ends.
"""
