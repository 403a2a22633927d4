"""Batch jobs. Each takes a session and folders, and returns its result as a DataFrame.

`data_dir` is a warehouse that the loader made, or a folder with one `<table>.parquet` for each
table. Jobs with an `output_dir` also write tables there, in a new sub-folder for every run.

The .sql files beside the jobs state the same results in plain DuckDB SQL. They are a second
definition for the tests to compare with; no job runs them.
"""
