"""Named queries over a directory of stored tables.

Every public function takes `(spark, data_dir)`, returns a DataFrame, and can be run with
`python -m earshot query`. Queries that write tables or models also accept `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `_sql` module with equivalent DuckDB queries, used by the tests.
"""
