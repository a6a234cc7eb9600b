"""Named queries: every job and report as a function of a session and a data folder.

A data folder holds one Parquet dump per store (see `dataset.Dataset`) and is never written to. Jobs run in a
`dataset.Sandbox` and return what they wrote. The folder `sql` states the results again in DuckDB's SQL, for
the tests to compare with.
"""
