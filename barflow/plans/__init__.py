"""Predefined pipelines over a data directory: functions of (spark, data_dir) that return a DataFrame.

A data directory holds one `<table>.parquet` for each table in `barflow.schemas.TABLES`. A plan that runs a job gives it
a new output directory under `spark.checkpoint.dir` and returns the job's output. Each module has a companion
`<module>_sql` that independently defines the expected results in DuckDB SQL, for the tests.
"""
