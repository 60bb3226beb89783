"""The batch jobs, by stage of the lake.

Every job takes a session and `source`, the root of the lake that it reads, and returns a DataFrame.
A job that stores tables also takes `target`, the root of the lake that it writes to. This may be
`source` itself; left out, it is a new folder in the cluster's shared scratch space.

A `.sql` file beside a job states the same result in DuckDB SQL, for the tests to compare with.
"""
