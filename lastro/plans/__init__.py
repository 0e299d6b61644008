"""Jobs and queries, organised by domain.

A job takes DataFrames or directories and a `Warehouse` to write to. A query takes `(spark, data_dir)`, where
`data_dir` contains the input tables, and returns a DataFrame. A query that runs a job uses a scratch
warehouse, so it returns the job's result without modifying its inputs.
"""
