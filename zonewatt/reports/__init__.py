"""Read-only reports. Each takes one or more DataFrames and returns a DataFrame.

By convention, `readings` holds usable readings, `messages` valid messages, `snapshots` the latest message per zone
and hour, `records` raw topic records and `calls` recorded web service calls.
"""
