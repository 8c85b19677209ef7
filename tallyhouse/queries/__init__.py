"""Ready-to-run queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the input tables defined in `tallyhouse.schemas.INPUT_TABLE_SCHEMAS`. Queries that
write tables use a fresh scratch warehouse, so they never modify a real one. To run the same job
against real locations, call the underlying function in `plans` or `streaming` directly.

Most queries have a matching `..._SQL` constant: an independent reference implementation in DuckDB
SQL over the same tables. Tests compare the results of the two.
"""
