"""Runnable jobs. Every job takes ``(spark, base_dir)`` -- the folder holding the entity
tables as ``<name>.parquet`` -- and returns a DataFrame; jobs that publish results write
them under the session's shared folder first and return the written table."""
