"""Batch jobs, grouped by domain.

A job is a function `(spark, data_dir, ...)` that reads input tables from `data_dir` and returns a DataFrame.
Jobs that persist output take an `out_dir`, which defaults to a new subfolder of the shared folder.
If a job can be expressed in SQL, the equivalent query is stored next to its code under the job's name.
"""
