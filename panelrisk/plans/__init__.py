"""Named queries. Each takes a Spark session and a directory of tables, and returns a DataFrame.

A query that runs a job writes the job's output to a new directory under ``spark.checkpoint.dir``; call the job
directly to choose the output path. Each module has a companion ``_sql`` module with a reference implementation in
plain DuckDB SQL, written for clarity rather than scale. The tests compare the two.
"""
