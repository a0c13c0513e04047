"""Named queries over a directory containing the shop's tables as `<table>.parquet`.

Each query is a function of `(spark, data_dir)`. Queries that run a job give it a new work directory
in shared storage and return the output written there. Each module has a companion `_sql` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""
